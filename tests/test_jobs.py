"""Batch jobs end to end on the sf0.01 tables, writing to a scratch folder."""

import os
import tempfile

import pytest

from meterflow.plans import directory as pd_
from meterflow.plans import telemetry as pt
from meterflow.plans.directory_upsert_job import run_upsert
from meterflow.plans.telemetry_job import read_topic, run_telemetry


def test_upsert_job_writes_new_snapshot(spark, sf001):
    root = tempfile.mkdtemp(prefix="meterflow-job-")
    directory = os.path.join(root, "v1")
    spark.read.parquet(os.path.join(sf001, "cities.parquet")).write.parquet(directory)
    run_upsert(spark, os.path.join(sf001, "city_writes.parquet"), directory, os.path.join(root, "v2"), os.path.join(root, "rejects"))
    new = spark.read.parquet(os.path.join(root, "v2"))
    assert new.exceptAll(pd_.directory_upsert(spark, sf001)).count() == 0
    assert spark.read.parquet(directory).count() == spark.read.parquet(os.path.join(sf001, "cities.parquet")).count()
    assert spark.read.parquet(os.path.join(root, "rejects")).count() == pd_.write_rejects(spark, sf001).count()
    with pytest.raises(ValueError):
        run_upsert(spark, os.path.join(sf001, "city_writes.parquet"), directory, directory, os.path.join(root, "rejects_again"))


def test_telemetry_job(spark, sf001):
    root = tempfile.mkdtemp(prefix="meterflow-job-")
    run_telemetry(spark, read_topic(spark, os.path.join(sf001, "cache_telemetry.parquet")), root)
    assert spark.read.parquet(os.path.join(root, "messages")).exceptAll(pt.telemetry_parse(spark, sf001)).count() == 0
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == pt.telemetry_quarantine(spark, sf001).count()
