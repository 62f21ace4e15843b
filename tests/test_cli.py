"""The command-line entry points, run in-process on small inputs."""

import os
import tempfile

from meterflow.plans import city_import_job
from meterflow.sources.imports import write_import_csv


def test_import_cli_starts_from_an_absent_directory(spark):
    root = tempfile.mkdtemp(prefix="meterflow-cli-")
    lines = spark.createDataFrame([("Paris", "FR"), (" Lyon ", "FR"), ("", "DE"), ("Paris", "US")], "city string, countyCode string")
    write_import_csv(lines, os.path.join(root, "import"))
    city_import_job.main(["--import-file", os.path.join(root, "import"), "--directory", os.path.join(root, "none"), "--out", os.path.join(root, "v1")])
    out = sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "v1")).collect())
    assert out == [(1, "Paris", "US"), (2, "Lyon", "FR")]
