"""The bulk-import CSV: read by header name, in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.ordering import global_positions
from meterflow.sources import snapshots
from meterflow.sources.schemas import IMPORT_CITY, IMPORT_CODE


class ImportFileError(FileNotFoundError):
    """The import file or one of its header columns is missing."""


def read_import_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Lines of the import file as ``row_number, city, countyCode``.

    Columns bind by header name; a UTF-8 byte-order mark is dropped, doubled
    quotes unescape, quoted empty strings stay empty and unquoted empty cells
    are null. ``row_number`` is the 1-based position among data lines: file
    splits are ordered by path and offset, and rows inside a split by their
    position in it. ``multi_line`` allows quoted line breaks but makes each
    file one split.
    """
    if not snapshots.exists(spark, path):
        raise ImportFileError(f"import file not found: {path}")
    raw = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        # With null matching a NUL cell instead of "", a quoted "" stays an
        # empty string while an unquoted empty cell is still null.
        .option("nullValue", "\u0000")
        .csv(path)
    )
    names = [c.lstrip("\ufeff") for c in raw.columns]
    raw = raw.toDF(*names)
    missing = [c for c in (IMPORT_CITY, IMPORT_CODE) if c not in names]
    if missing:
        raise ImportFileError(f"import file {path} lacks header column(s): {', '.join(missing)}")
    lines = raw.select(
        IMPORT_CITY,
        IMPORT_CODE,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    bucket = F.struct(F.col("_file"), F.col("_block"))
    ordered = global_positions(lines, bucket, [F.col("_pos")], out="row_number", bucket_order=["_file", "_block"])
    return ordered.select("row_number", IMPORT_CITY, IMPORT_CODE)


def write_import_csv(df: DataFrame, path: str) -> None:
    """Write import lines as one CSV file with a header (no byte-order mark)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).option("quoteAll", False).option(
        "escape", '"'
    ).csv(path)
