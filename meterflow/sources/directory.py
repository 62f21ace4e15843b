"""Directory snapshots (Parquet) and the relational copy the service reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources import snapshots

DIRECTORY_SCHEMA = "id bigint, name string, country_code string"


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """The directory at ``path``; an absent table starts empty."""
    if not snapshots.exists(spark, path):
        return spark.createDataFrame([], DIRECTORY_SCHEMA)
    return spark.read.parquet(path).select(
        F.col("id").cast("bigint"), F.col("name").cast("string"), F.col("country_code").cast("string")
    )


def write_directory(df: DataFrame, path: str, read_from: str | None = None) -> None:
    """Write a new snapshot; refuses to replace the snapshot it was computed from."""
    if read_from is not None and path.rstrip("/") == read_from.rstrip("/"):
        raise ValueError("a directory snapshot must not overwrite the snapshot it was read from")
    df.select("id", "name", "country_code").write.mode("overwrite").parquet(path)


def sync_to_database(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a relational table's content with the snapshot.

    Rows go to ``<table>_staging`` through Spark's JDBC writer (in parallel),
    then one transaction on the database swaps the content, so readers never
    see a half-written directory. The target needs ``id`` as primary key and
    a unique, non-null ``name``.
    """
    staging = f"{table}_staging"
    df.select("id", "name", "country_code").write.mode("overwrite").jdbc(url, staging, properties=properties)
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"DELETE FROM {table}")
        stmt.executeUpdate(f"INSERT INTO {table} (id, name, country_code) SELECT id, name, country_code FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_from_database(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)
