"""Streaming lookups: resolve, label, publish and count as requests arrive.

    python -m meterflow.streaming.lookups --source DIR --directory PATH --out DIR \
        --state DIR --checkpoint DIR [--kafka-servers HOSTS --topic T]

Micro-batches hold requests in ``seq`` order. Each batch is resolved against
the fixed directory (``<out>/resolved``, ``<out>/not_found``). What follows
depends on the task:

* ``label``: Hit or Miss, telemetry and running totals (``<out>/events``). The
  carried state is the totals (``<state>/totals``) and the last use of the few
  keys the cache can hold (``<state>/tail``).
* ``repeats``: each request whose key was used within the TTL before it
  (``<out>/repeats``). The state is the last use of every key in the TTL before
  the newest request; older keys expire.
* ``resolve``: nothing more.

Outputs are written per batch (``version=<batch>``) before the state, so a
retried batch rewrites the same files from the same inputs and a restart neither
repeats nor skips events. A stream removes the older states it wrote itself.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.rounding import percentage_half_even, round_half_even
from meterflow.operators import access as ac
from meterflow.operators import lookup as lk
from meterflow.operators.cache import DEFAULT_CHUNK_ROWS, CachePolicy, cache_timeline, chunk_buckets, micros, previous_uses, running_totals, status
from meterflow.session import build_session
from meterflow.sources import snapshots
from meterflow.sources.telemetry import write_telemetry_batch

REQUEST_SCHEMA = "seq bigint, ts timestamp_ntz, city string, latency_ms double"
TASKS = ("label", "repeats", "resolve")
#: States that a running stream keeps of those it wrote.
KEPT_STATES = 3
TAIL_COLUMNS = ["seq", "ts", "city", "cache_key", "country_code", "latency_ms"]


def process_lookup_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    directory: DataFrame,
    out_dir: str,
    state_dir: str,
    policy: CachePolicy = CachePolicy(),
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    kafka_servers: str | None = None,
    topic: str | None = None,
    index: lk.DirectoryIndex | None = None,
    task: str = "label",
    states: dict[str, snapshots.RecentVersions] | None = None,
) -> None:
    """Resolve one batch, then label it or find its repeats."""
    out, state = out_dir.rstrip("/"), state_dir.rstrip("/")
    states = states or state_tables(state)
    requests = batch.select("seq", "ts", "city", "latency_ms").persist()
    resolved_all = lk.resolve(requests, directory, index).persist()
    try:
        snapshots.write_version(
            resolved_all.select("seq", "ts", "city", "cache_key", "matches", "id", "country_code"), f"{out}/resolved", batch_id
        )
        snapshots.write_version(resolved_all.where(F.col("matches") == 0).select("seq", "ts", "city"), f"{out}/not_found", batch_id)
        if task == "resolve":
            return
        resolved = resolved_all.where(F.col("matches") > 0).select(*TAIL_COLUMNS)

        prev = snapshots.latest_before(spark, f"{state}/tail", batch_id)
        tail = snapshots.read_version(spark, f"{state}/tail", prev) if prev is not None else None
        if task == "repeats":
            _find_repeats(requests, resolved, tail, f"{out}/repeats", batch_id, policy, chunk_rows, states["tail"])
            return
        before = snapshots.read_version(spark, f"{state}/totals", prev).first() if prev is not None else None
        req0, hits0 = (before["requests"], before["hits"]) if before else (0, 0)

        tl = cache_timeline(resolved, chunk_buckets(requests, chunk_rows), policy, earlier=tail, log=requests).persist()
        try:
            run = running_totals(tl, stage=False)
            total_req = F.col("total_requests") + F.lit(req0)
            total_hits = F.col("total_hits") + F.lit(hits0)
            events = run.select(
                "seq", "ts", "city", "cache_key", "country_code",
                status(F.col("hit")).alias("cache_status"),
                round_half_even(F.col("latency_ms")).alias("response_time_ms"),
                total_req.alias("total_requests"), total_hits.alias("total_hits"),
                percentage_half_even(total_hits, total_req).alias("cache_hit_percentage"),
            ).withColumn(
                "value", ac.telemetry_value(F.col("response_time_ms"), F.col("cache_status"), F.col("cache_hit_percentage"))
            )
            snapshots.write_version(events, f"{out}/events", batch_id)
            written = snapshots.read_version(spark, f"{out}/events", batch_id)
            write_telemetry_batch(
                written.select(F.col("seq").cast("string").alias("key"), "value"), f"{out}/telemetry", batch_id, kafka_servers, topic
            )
            agg = written.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("cache_status") == "Hit").alias("h")).first()
            totals = spark.createDataFrame([(req0 + agg["n"], hits0 + agg["h"])], "requests bigint, hits bigint")
            # The next batch's first request may find no key in the cache beyond these.
            nearest = _last_uses(resolved, tail).orderBy(F.desc("seq")).limit(policy.capacity)
            states["tail"].write(nearest, batch_id)
            states["totals"].write(totals, batch_id)
        finally:
            tl.unpersist()
    finally:
        resolved_all.unpersist()
        requests.unpersist()


def _last_uses(resolved: DataFrame, tail: DataFrame | None) -> DataFrame:
    pool = resolved if tail is None else tail.select(*TAIL_COLUMNS).unionByName(resolved)
    return pool.groupBy("cache_key").agg(F.max_by(F.struct(*TAIL_COLUMNS), "seq").alias("last")).select("last.*")


def _find_repeats(
    requests: DataFrame, resolved: DataFrame, tail: DataFrame | None, out: str, batch_id: int,
    policy: CachePolicy, chunk_rows: int, state: snapshots.RecentVersions,
) -> None:
    """Write the batch's repeats within the TTL, then each key's last use that has not expired."""
    uses = previous_uses(resolved if tail is None else tail.select(*TAIL_COLUMNS).unionByName(resolved), chunk_buckets(requests, chunk_rows))
    if tail is not None:
        uses = uses.join(tail.select("seq"), "seq", "left_anti")
    snapshots.write_version(uses.where(F.col("age_us") < policy.ttl_us).select("seq", "cache_key", "prev_seq", "age_us"), out, batch_id)
    last = _last_uses(resolved, tail)
    live = last.where(micros(F.col("ts")) > last.select(F.max(micros(F.col("ts")))).scalar() - policy.ttl_us)
    state.write(live, batch_id)


def state_tables(state_dir: str) -> dict[str, snapshots.RecentVersions]:
    return {name: snapshots.RecentVersions(f"{state_dir.rstrip('/')}/{name}", KEPT_STATES) for name in ("tail", "totals")}


def start_lookup_stream(
    spark: SparkSession,
    source: str,
    directory: DataFrame,
    out_dir: str,
    state_dir: str,
    checkpoint: str,
    policy: CachePolicy = CachePolicy(),
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    kafka_servers: str | None = None,
    topic: str | None = None,
    task: str = "label",
) -> StreamingQuery:
    if task not in TASKS:
        raise ValueError(f"the task must be one of {', '.join(TASKS)}")
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    # The directory is fixed for the life of the stream: index it once.
    index = lk.staged_index(directory)
    states = state_tables(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_lookup_batch(
            spark, batch, batch_id, directory, out_dir, state_dir, policy, chunk_rows, kafka_servers, topic, index, task, states
        )

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """All batches of one output (resolved, not_found, events or repeats)."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}").drop("version")


def read_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The running totals after the newest complete batch."""
    root = f"{state_dir.rstrip('/')}/totals"
    versions = snapshots.complete_versions(spark, root)
    if not versions:
        return spark.createDataFrame([(0, 0)], "requests bigint, hits bigint")
    return snapshots.read_version(spark, root, versions[-1])


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Resolve, label and publish lookups as they arrive.")
    ap.add_argument("--source", required=True)
    ap.add_argument("--directory", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--state", required=True)
    ap.add_argument("--checkpoint", required=True)
    ap.add_argument("--task", choices=TASKS, default="label")
    ap.add_argument("--kafka-servers")
    ap.add_argument("--topic")
    args = ap.parse_args(argv)
    spark = build_session("lookup-stream")
    directory = spark.read.parquet(args.directory)
    start_lookup_stream(
        spark, args.source, directory, args.out, args.state, args.checkpoint,
        kafka_servers=args.kafka_servers, topic=args.topic, task=args.task,
    ).awaitTermination()


if __name__ == "__main__":
    main()
