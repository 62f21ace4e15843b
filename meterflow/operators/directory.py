"""The city -> country-code directory: bulk import, write validation, upserts.

The directory is a snapshot table ``id bigint, name string, country_code
string`` with unique, case-sensitive names. Writes are applied in ``seq``
order: an exact name match takes the new code and keeps its id, the last
write of a name wins, and each new name gets the next id above the largest
one, in order of its first write. Nothing is deleted.

As Parquet has no MERGE, an upsert reads one snapshot and produces the next;
jobs write it to a new location and never overwrite the snapshot they read,
so a retried batch recomputes the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.strict_json import is_one_value, json_members
from meterflow.functions.text import strip_unicode_space
from meterflow.operators.ordering import RangeBuckets, global_positions, range_buckets
from meterflow.sources.schemas import IMPORT_CITY, IMPORT_CODE

# ---------------------------------------------------------------------------
# Bulk import


def _present(col: Column) -> Column:
    return col.isNotNull() & (F.length(col) > 0)


def import_accepted(imports: DataFrame) -> Column:
    """A line is written when city and countyCode are non-empty before trimming."""
    return _present(F.col(IMPORT_CITY)) & _present(F.col(IMPORT_CODE))


def clean_import(imports: DataFrame) -> DataFrame:
    """Accepted import lines as directory writes: ``line_no, name, country_code``.

    Emptiness is tested before trimming, so a whitespace-only value passes and
    becomes the empty string; trimming removes Unicode white space at both ends.
    """
    return imports.where(import_accepted(imports)).select(
        "line_no",
        strip_unicode_space(F.col(IMPORT_CITY)).alias("name"),
        strip_unicode_space(F.col(IMPORT_CODE)).alias("country_code"),
    )


def skipped_import_lines(imports: DataFrame) -> DataFrame:
    """Lines skipped for a missing city or country code, with the reason."""
    return imports.where(~import_accepted(imports)).select(
        "line_no",
        IMPORT_CITY,
        IMPORT_CODE,
        F.when(~_present(F.col(IMPORT_CITY)), F.lit("city")).otherwise(F.lit("countyCode")).alias("reason"),
    )


def import_summary(imports: DataFrame) -> DataFrame:
    """One row: lines written, lines skipped and lines whose write failed validation."""
    accepted = import_accepted(imports)
    name = strip_unicode_space(F.col(IMPORT_CITY))
    code = strip_unicode_space(F.col(IMPORT_CODE))
    return imports.agg(
        F.count_if(accepted).cast("bigint").alias("success_count"),
        F.count_if(~accepted).cast("bigint").alias("skipped_count"),
        F.count_if(accepted & (name.isNull() | code.isNull())).cast("bigint").alias("error_count"),
    )


def import_conflicts(imports: DataFrame) -> DataFrame:
    """Names given different codes on several accepted lines, with the winning code."""
    clean = clean_import(imports)
    return (
        clean.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("country_code").alias("codes"),
            F.max_by("country_code", "line_no").alias("winning_code"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .where(F.col("codes") >= 2)
    )


def import_as_writes(clean: DataFrame) -> DataFrame:
    """Import lines in the shape of directory writes, ordered by line number."""
    return clean.select(F.col("line_no").alias("seq"), "name", "country_code")


# ---------------------------------------------------------------------------
# Write validation

_STRING = "STRING"


def parse_writes(writes: DataFrame) -> DataFrame:
    """Decode raw write bodies: ``seq, received_at, body, name, country_code, reason``.

    A body is valid when it is a JSON object whose ``name`` and
    ``country_code`` members are both JSON strings (empty strings pass, other
    members are ignored, the last of a repeated member counts). ``reason`` is null for valid bodies. Repeated
    deliveries of a seq are identical rows and are kept once.
    """
    distinct = writes.dropDuplicates(["seq"])
    parsed = distinct.withColumn("_v", json_members(F.col("body"), "name", "country_code"))
    name_t = F.schema_of_variant("_v.name")
    code_t = F.schema_of_variant("_v.country_code")
    reason = (
        F.when(F.col("body").isNull(), F.lit("empty body"))
        .when(F.col("_v").isNull(), F.when(is_one_value(F.col("body")), "not a JSON object").otherwise("not valid JSON"))
        .when(name_t.isNull(), F.lit("missing name"))
        .when(code_t.isNull(), F.lit("missing country_code"))
        .when(~name_t.eqNullSafe(F.lit(_STRING)), F.concat(F.lit("name is "), F.lower(name_t)))
        .when(~code_t.eqNullSafe(F.lit(_STRING)), F.concat(F.lit("country_code is "), F.lower(code_t)))
    )
    return parsed.select(
        F.col("seq").cast("bigint").alias("seq"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        "body",
        F.try_variant_get(F.col("_v.name"), "$", "string").alias("name"),
        F.try_variant_get(F.col("_v.country_code"), "$", "string").alias("country_code"),
        reason.alias("reason"),
    )


def valid_writes(writes: DataFrame) -> DataFrame:
    """Well-formed writes: ``seq, received_at, name, country_code``."""
    return parse_writes(writes).where(F.col("reason").isNull()).select("seq", "received_at", "name", "country_code")


def write_rejects(writes: DataFrame) -> DataFrame:
    """Quarantine of bodies that fail validation: ``seq, received_at, body, reason``."""
    return parse_writes(writes).where(F.col("reason").isNotNull()).select("seq", "received_at", "body", "reason")


# ---------------------------------------------------------------------------
# Upserts


def latest_writes(valid: DataFrame) -> DataFrame:
    """Last write per exact name: ``name, country_code, first_seq, last_seq, writes``.

    A partial aggregate per task before the shuffle keeps a hot name cheap.
    """
    return valid.groupBy("name").agg(
        F.max_by("country_code", "seq").alias("country_code"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("writes"),
    )


def _max_id(directory: DataFrame) -> Column:
    """Largest id of the directory as a scalar subquery (0 when empty)."""
    return F.coalesce(directory.select(F.max("id")).scalar(), F.lit(0)).cast("bigint")


def new_name_ids(directory: DataFrame, latest: DataFrame, buckets: RangeBuckets) -> DataFrame:
    """Ids for names not yet in the directory, dense from the largest id + 1.

    New names are numbered in order of their first write through a global
    position (range buckets of ``first_seq``), never a single-partition window.
    """
    new = latest.join(directory.select("name"), "name", "left_anti")
    ranked = global_positions(new, buckets.bucket(F.col("first_seq")), [F.col("first_seq")], out="_rank")
    return ranked.withColumn("id", _max_id(directory) + F.col("_rank")).drop("_rank")


def write_buckets(writes: DataFrame, target_rows: int | None = None) -> RangeBuckets:
    """Range buckets of write ``seq`` values for numbering new names."""
    if target_rows is None:
        return range_buckets(writes, "seq")
    return range_buckets(writes, "seq", target_rows)


def upsert(directory: DataFrame, latest: DataFrame, buckets: RangeBuckets) -> DataFrame:
    """The directory after applying ``latest`` writes: ``id, name, country_code``."""
    base = directory.select("id", "name", "country_code")
    changes = latest.select("name", F.col("country_code").alias("_new_code"))
    kept = base.join(changes, "name", "left").select(
        "id", "name", F.coalesce("_new_code", "country_code").alias("country_code")
    )
    inserted = new_name_ids(base, latest, buckets).select("id", "name", "country_code")
    return kept.unionByName(inserted)


def directory_changes(directory: DataFrame, latest: DataFrame, buckets: RangeBuckets) -> DataFrame:
    """Change log of a write batch: insert, update or same per written name."""
    base = directory.select("id", "name", F.col("country_code").alias("old_country_code"))
    written = latest.select("name", F.col("country_code").alias("new_country_code"), "first_seq")
    existing = written.join(base, "name", "inner").select(
        "name", "id", "old_country_code", "new_country_code",
        F.when(F.col("old_country_code") == F.col("new_country_code"), F.lit("same"))
        .otherwise(F.lit("update"))
        .alias("change"),
    )
    inserted = new_name_ids(directory, latest, buckets).select(
        "name",
        "id",
        F.lit(None).cast("string").alias("old_country_code"),
        F.col("country_code").alias("new_country_code"),
        F.lit("insert").alias("change"),
    )
    return existing.unionByName(inserted)


def upsert_responses(directory: DataFrame, valid: DataFrame, buckets: RangeBuckets) -> DataFrame:
    """The id each valid write is answered with, alongside the name and code written."""
    latest = latest_writes(valid)
    ids = directory.select("name", "id").unionByName(new_name_ids(directory, latest, buckets).select("name", "id"))
    return valid.join(ids, "name", "left").select("seq", "id", "name", "country_code")


def directory_history(directory: DataFrame, valid: DataFrame, buckets: RangeBuckets) -> DataFrame:
    """Every code each name has held: ``name, version, id, country_code, valid_from, valid_to, from_seq``.

    A write starts a version when its code differs from the one in force. The
    writes of a name are compared within ranges of ``seq``, and one summary row
    per name and range carries the code, the version number and the next start
    across ranges, so a name with very many writes never lands in one task.
    """
    ranges = ["name", "_range"]
    in_range = Window.partitionBy(*ranges).orderBy("seq")
    writes = valid.withColumn("_range", buckets.bucket(F.col("seq"))).withColumn("_before", F.lag("country_code").over(in_range))
    changed = F.col("_before") != F.col("country_code")
    summary = writes.groupBy(*ranges).agg(
        F.min_by("country_code", "seq").alias("_first_code"),
        F.max_by("country_code", "seq").alias("_last_code"),
        F.min("received_at").alias("_first_at"),
        F.min(F.when(changed, F.col("received_at"))).alias("_change_at"),
        F.count_if(changed).alias("_changes"),
    )

    stored = directory.select("name", F.col("country_code").alias("_stored_code"))
    by_range = Window.partitionBy("name").orderBy("_range")
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    later = by_range.rowsBetween(1, Window.unboundedFollowing)
    in_force = F.coalesce(F.lag("_last_code").over(by_range), F.col("_stored_code"))
    summary = (
        summary.join(stored, "name", "left")
        .withColumn("_opens", ~in_force.eqNullSafe(F.col("_first_code")))
        .withColumn("_start", F.when(F.col("_opens"), F.col("_first_at")).otherwise(F.col("_change_at")))
        .withColumn("_next_start", F.min("_start").over(later))
        .withColumn(
            "_versions_before",
            F.coalesce(F.sum(F.col("_changes") + F.col("_opens").cast("int")).over(earlier), F.lit(0))
            + F.col("_stored_code").isNotNull().cast("int"),
        )
    )

    starts = (
        writes.where(changed | F.col("_before").isNull())
        .join(summary.select(*ranges, "_opens", "_next_start", "_versions_before"), ranges)
        .where(F.col("_before").isNotNull() | F.col("_opens"))
    )
    ids = directory.select("name", "id").unionByName(new_name_ids(directory, latest_writes(valid), buckets).select("name", "id"))
    written = starts.select(
        "name",
        (F.col("_versions_before") + F.row_number().over(in_range)).cast("int").alias("version"),
        "country_code",
        F.col("received_at").alias("valid_from"),
        F.coalesce(F.lead("received_at").over(in_range), "_next_start").alias("valid_to"),
        F.col("seq").alias("from_seq"),
    ).join(ids, "name")
    first_starts = summary.groupBy("name").agg(F.min("_start").alias("valid_to"))
    stored_versions = directory.join(first_starts, "name", "left").select(
        "name",
        F.lit(1).alias("version"),
        "id",
        "country_code",
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        "valid_to",
        F.lit(None).cast("bigint").alias("from_seq"),
    )
    return stored_versions.unionByName(written)


# ---------------------------------------------------------------------------
# Directory checks


def case_collisions(directory: DataFrame) -> DataFrame:
    """Names that differ only in letter case, and which row a lookup returns.

    Groups are the few rows sharing a lower-cased name, so the window is
    partitioned by that key and stays small per task.
    """
    keyed = directory.withColumn("name_key", F.lower("name"))
    w = Window.partitionBy("name_key")
    return (
        keyed.withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("_min_id", F.min("id").over(w))
        .where(F.col("_n") > 1)
        .select("name_key", "id", "name", "country_code", (F.col("id") == F.col("_min_id")).alias("wins"))
    )
