"""The corpus operators applied to a folder of tables (``documents``, ``pages``, ``benchmark``, ``labels``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.decontamination import benchmark_overlaps
from meterflow.llm.jaccard import similar_groups
from meterflow.llm.language import identify_language, learn_languages
from meterflow.llm.mixing import mix_sources
from meterflow.llm.pii import SEEDS, find_personal_data
from meterflow.llm.quality import resample
from meterflow.llm.scoring import learn, score_texts
from meterflow.llm.simhash import near_duplicates
from meterflow.llm.urls import judge_urls

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    mixed = mix_sources(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    rows = F.array(*(F.struct(*(F.lit(x).alias(name) for x, name in zip(rule, ("host", "path", "verdict")))) for rule in URL_RULES))
    rules = spark.range(1).select(F.inline(rows))
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    grouped = near_duplicates(table(spark, folder, "documents").select("doc_id", "text"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and extent of the overlap."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return benchmark_overlaps(docs, table(spark, folder, "benchmark")).drop("text").withColumnRenamed("item", "item_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language predicted for every document; a quarter of the documents is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out)
    found = identify_language(docs.drop("lang"), learn_languages(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log weight towards documents labelled good and harmless, and whether it is selected."""
    good = table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return resample(table(spark, folder, "documents").select("doc_id", "text"), good).drop("text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data: counts and a digest of exact matches, and all spans."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("seed_spans", lambda s: s["kind"] == kind)).cast("long")
    counts = {f"n_{kind}": count(kind) for kind in SEEDS}
    digests = {"base_sha256": F.sha2(listed(F.col("seed_spans")), 256), "spans": listed(F.col("spans"))}
    return found.select("doc_id", *(c.alias(name) for name, c in (counts | digests).items()))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a seventh of the documents is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = learn(docs.where("not held_out"))
    keys = docs.select("doc_id", "held_out", F.md5(F.coalesce("text", F.lit(""))).alias("text_md5"))
    scores = score_texts(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return keys.join(scores, "text_md5").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of five-word shingles and the group it shares four fifths of them with."""
    return similar_groups(table(spark, folder, "documents").select("doc_id", "text"))
