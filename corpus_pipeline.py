"""Cleaning a corpus in five steps, each of which reads what the one before kept.

``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) pass through language identification,
near-duplicate removal, benchmark decontamination, redaction of personal data and source mixing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.decontamination import decontaminate
from meterflow.llm.language import UNKNOWN, identify_language, learn_languages
from meterflow.llm.mixing import mix_sources
from meterflow.llm.pii import find_personal_data, redact
from meterflow.llm.simhash import near_duplicates
from meterflow.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts that are null or have no letters go."""
    found = identify_language(docs, learn_languages(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the least ``doc_id``, once if it is repeated."""
    return near_duplicates(docs).where("doc_id <=> component_id").dropDuplicates(["component"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no item of ``benchmark`` is found."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    found = find_personal_data(docs).withColumn("text", redact())
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` to train on."""
    return mix_sources(docs).where("copies > 0")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read back as the next one's input."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
