"""Values that look right at their beginning only, exact percentages and records that must not get lost."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from meterflow.functions.rounding import percentage_half_even
from meterflow.functions.strict_json import is_one_value, json_members
from meterflow.functions.timefmt import parse_record_time
from meterflow.operators import directory as dr
from meterflow.operators.ordering import range_buckets


def test_text_after_a_json_value_is_rejected(spark):
    whole = ['{"a": 1}', " [1, 2] ", '"x"', "3", "null"]
    broken = ['{"a": 1} x', '{"a": 1}{"b": 2}', "1, 2", '1], [2', '{"a": 1}, "b": 2', '1}, {"b": 2', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(whole + broken)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(is_one_value(F.col("t"))).collect()]
    assert got == [True] * len(whole) + [False] * len(broken)


def test_members_of_whole_objects(spark):
    whole = ['{"a": "x"}', ' {"b": {"a": 1}, "a": "x"}\n', '{"a": 1, "a": "x"}', '{"a": "x", "b": 1, "b": 2, "c": [{"d": 1, "d": 2}]}']
    broken = ['{"a": "x"} x', '{"a": "x"}, {"a": "x"}', '{"a": "x"}], [{"a": "x"}', '{"a": "x"}}, {"b": {}', '1, "value": {"a": "x"}']
    broken += ["{'a': 'x'}", '{"a": "x",}', '{a: "x"}', '{"a": "x", "b": NaN}', '["a"]', '"a"', "null", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(whole + broken)], "i int, t string")
    got = df.orderBy("i").select(F.try_variant_get(json_members(F.col("t"), "a")["a"], "$", "string")).collect()
    assert [r[0] for r in got] == ["x"] * len(whole) + [None] * len(broken)


def test_write_with_repeated_members_is_accepted(spark):
    bodies = ['{"name": "a", "country_code": "b", "x": 1, "x": 2}', '{"name": 1, "name": "a", "country_code": "b"}', '{"name": "a", "name": 1, "country_code": "b"}']
    writes = spark.createDataFrame(list(enumerate(bodies)), "seq long, body string").withColumn("received_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    assert sorted((r.seq, r.name, r.country_code) for r in dr.valid_writes(writes).collect()) == [(0, "a", "b"), (1, "a", "b")]


def test_write_with_trailing_text_is_quarantined(spark):
    body = '{"name": "a", "country_code": "b"}'
    writes = spark.createDataFrame([(1, body), (2, body + " x")], "seq long, body string").withColumn("received_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    assert [r.seq for r in dr.valid_writes(writes).collect()] == [1]
    assert [(r.seq, r.reason) for r in dr.write_rejects(writes).collect()] == [(2, "not valid JSON")]


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("2026/02/08 09:34:60",), ("2026/02/08 09:34:59",)], "t string")
    assert [r[0] is None for r in df.select(parse_record_time(F.col("t"))).collect()] == [True, False]


def test_percentages_agree_with_fractions(spark):
    pairs = [(6318, 18919), (1, 32), (3, 32), (0, 7), (7, 7)]
    pairs += [(part * 7919 % whole, whole) for part, whole in zip(range(1, 2001), range(1_000_000, 1_000, -499))]
    df = spark.createDataFrame(pairs, "part long, whole long")
    got = df.select("part", "whole", percentage_half_even(F.col("part"), F.col("whole")).alias("p")).collect()
    assert all(r.p == float(round(Fraction(100 * r.part, r.whole), 2)) for r in got)


def test_ranges_hold_as_many_rows_despite_an_outlier(spark):
    df = spark.range(10_000).union(spark.range(10**15, 10**15 + 1)).toDF("seq")
    buckets = range_buckets(df, "seq", 1_000)
    rows = df.groupBy(buckets.bucket(F.col("seq")).alias("b")).agg(F.count("*").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high")).orderBy("b").collect()
    assert len(rows) >= 10 and max(r.n for r in rows) <= 1_200
    assert all(a.high < b.low for a, b in zip(rows, rows[1:]))
