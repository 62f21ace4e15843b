"""Directory import, validation and upsert views over a data folder.

Tables: ``cities`` (the stored directory), ``city_imports`` (bulk-import
lines), ``city_writes`` (raw write request bodies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import directory as dr
from meterflow.plans.tables import read_table
from meterflow.session import settle


def import_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.clean_import(read_table(spark, data_dir, "city_imports"))


def import_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.skipped_import_lines(read_table(spark, data_dir, "city_imports"))


def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.import_summary(read_table(spark, data_dir, "city_imports"))


def import_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.import_conflicts(read_table(spark, data_dir, "city_imports"))


def city_import_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory after applying every accepted import line in file order."""
    imports = read_table(spark, data_dir, "city_imports")
    cities = read_table(spark, data_dir, "cities")
    writes = dr.import_as_writes(dr.clean_import(imports))
    return dr.upsert(cities, dr.latest_writes(writes), dr.write_buckets(imports.withColumnRenamed("line_no", "seq")))


def write_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.valid_writes(read_table(spark, data_dir, "city_writes"))


def write_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.write_rejects(read_table(spark, data_dir, "city_writes"))


def latest_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.latest_writes(dr.valid_writes(read_table(spark, data_dir, "city_writes")))


def _upsert_inputs(spark: SparkSession, data_dir: str):
    writes = read_table(spark, data_dir, "city_writes")
    cities = read_table(spark, data_dir, "cities")
    valid = dr.valid_writes(writes)
    return cities, valid, dr.write_buckets(writes)


def directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    cities, valid, buckets = _upsert_inputs(spark, data_dir)
    return dr.upsert(cities, dr.latest_writes(valid), buckets)


def upsert_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    cities, valid, buckets = _upsert_inputs(spark, data_dir)
    return dr.upsert_responses(cities, valid, buckets)


def directory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    cities, valid, buckets = _upsert_inputs(spark, data_dir)
    return dr.directory_changes(cities, dr.latest_writes(valid), buckets)


def directory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every code each name has held and when, for audits and as-of lookups."""
    writes = read_table(spark, data_dir, "city_writes")
    return dr.directory_history(
        read_table(spark, data_dir, "cities"), settle(dr.valid_writes(writes)), dr.write_buckets(writes)
    )


def directory_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.case_collisions(read_table(spark, data_dir, "cities"))
