"""Column helpers against Python's own behaviour."""

import random

from pyspark.sql import functions as F

from meterflow.functions.rounding import percentage_half_even
from meterflow.functions.text import strip_unicode_space

WHITE = [chr(c) for c in range(0x110000) if chr(c).isspace()]


def test_white_space_set_is_pythons():
    assert len(WHITE) == 29


def test_strip_matches_python(spark):
    rnd = random.Random(3)
    pool = WHITE + ["a", "b", " ", "\u200b", "\u180e", "é", "\ufeff"]
    texts = ["".join(rnd.choice(pool) for _ in range(rnd.randint(0, 8))) for _ in range(400)] + WHITE
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", strip_unicode_space(F.col("t")).alias("s")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == t.strip(), repr(t)


def test_strip_long_inner_runs_in_linear_time(spark):
    text = "a" + " " * 300_000 + "b"
    assert spark.createDataFrame([(f" {text}\n",)], "t string").select(strip_unicode_space(F.col("t"))).first()[0] == text


def test_percentage_half_even(spark):
    cases = [(1, 32, 3.12), (3, 32, 9.38), (1, 3, 33.33), (2, 3, 66.67), (0, 5, 0.0), (5, 5, 100.0), (1, 8, 12.5), (1, 0, None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a long, b long")
    got = [r.p for r in df.select(percentage_half_even(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [c for _, _, c in cases]
