"""Import clean-up, write validation and upsert laws."""

from pyspark.sql import functions as F

from meterflow.operators import directory as dr
from meterflow.operators.ordering import range_buckets

IMPORT_LINES = [
    (1, "Paris", "FR"),
    (2, " Lyon ", "FR"),
    (3, "paris", "US"),
    (4, "", "DE"),
    (5, "Oslo", ""),
    (6, "Oslo", "SE"),
    (7, "Oslo", "NO"),
    (8, " ", "XX"),
    (9, None, "AA"),
    (10, "\u3000Bergen\xa0\t", "\x1cNO\x1f"),
]


def imports(spark):
    return spark.createDataFrame(IMPORT_LINES, "line_no long, city string, countyCode string")


def empty_directory(spark):
    return spark.createDataFrame([], "id long, name string, country_code string")


def test_import_clean_and_summary(spark):
    clean = sorted(tuple(r) for r in dr.clean_import(imports(spark)).collect())
    assert clean == [
        (1, "Paris", "FR"), (2, "Lyon", "FR"), (3, "paris", "US"), (6, "Oslo", "SE"), (7, "Oslo", "NO"),
        (8, "", "XX"), (10, "Bergen", "NO"),
    ]
    summary = dr.import_summary(imports(spark)).first()
    assert (summary.success_count, summary.skipped_count, summary.error_count) == (7, 3, 0)
    skipped = {r.line_no: r.reason for r in dr.skipped_import_lines(imports(spark)).collect()}
    assert skipped == {4: "city", 5: "countyCode", 9: "city"}


def test_import_upsert_from_empty(spark):
    writes = dr.import_as_writes(dr.clean_import(imports(spark)))
    buckets = range_buckets(writes, "seq", 2)
    out = sorted(tuple(r) for r in dr.upsert(empty_directory(spark), dr.latest_writes(writes), buckets).collect())
    assert out == [(1, "Paris", "FR"), (2, "Lyon", "FR"), (3, "paris", "US"), (4, "Oslo", "NO"), (5, "", "XX"), (6, "Bergen", "NO")]


# Made-up request bodies for the test.
BODIES = [
    (1, '{"name":"","country_code":"X","extra":1}', True),
    (2, '{"country_code":"X"}', False),
    (3, '{"name":null,"country_code":"X"}', False),
    (4, '{"name":5,"country_code":"X"}', False),
    (5, '{"name":"a","country_code":"X"', False),
    (6, '["name","country_code"]', False),
    (7, '  {"name":"\\u0041b","country_code":"Y"}  ', True),
    (8, '{"name":"a","country_code":true}', False),
    (9, None, False),
]


def test_write_validation_partitions_seqs(spark):
    rows = [(s, b) for s, b, _ in BODIES] + [(1, BODIES[0][1])]
    writes = spark.createDataFrame(rows, "seq long, body string").withColumn(
        "received_at", F.lit("2026-02-01 00:00:00").cast("timestamp_ntz")
    )
    valid = {r.seq: (r.name, r.country_code) for r in dr.valid_writes(writes).collect()}
    assert valid == {1: ("", "X"), 7: ("Ab", "Y")}
    rejects = {r.seq: r.reason for r in dr.write_rejects(writes).collect()}
    assert set(rejects) == {s for s, _, ok in BODIES if not ok}
    assert all(rejects.values())


def _writes(spark, rows):
    return spark.createDataFrame(rows, "seq long, name string, country_code string")


def test_upsert_laws(spark):
    base = spark.createDataFrame([(1, "Tavimor", "TV"), (2, "tavimor", "TV"), (7, "Oskelund", "OK")], "id long, name string, country_code string")
    writes = [(10, "Tavimor", "AA"), (11, "New", "N1"), (12, "tavimor", "BB"), (13, "New", "N2"), (14, "Other", "O"), (15, "Tavimor ", "S")]
    all_w = _writes(spark, writes)
    buckets = range_buckets(all_w, "seq", 2)
    once = dr.upsert(base, dr.latest_writes(all_w), buckets)
    expected = [(1, "Tavimor", "AA"), (2, "tavimor", "BB"), (7, "Oskelund", "OK"), (8, "New", "N2"), (9, "Other", "O"), (10, "Tavimor ", "S")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    # Applying the same writes again changes nothing.
    twice = dr.upsert(once, dr.latest_writes(all_w), buckets)
    assert sorted(tuple(r) for r in twice.collect()) == expected
    # Seq-ordered batches applied in turn give the same directory.
    first, second = _writes(spark, writes[:3]), _writes(spark, writes[3:])
    step = dr.upsert(base, dr.latest_writes(first), range_buckets(first, "seq", 1))
    step = dr.upsert(step, dr.latest_writes(second), range_buckets(second, "seq", 1))
    assert sorted(tuple(r) for r in step.collect()) == expected
    changes = {r.name: (r.id, r.old_country_code, r.new_country_code, r.change) for r in dr.directory_changes(base, dr.latest_writes(all_w), buckets).collect()}
    assert changes["Tavimor"] == (1, "TV", "AA", "update")
    assert changes["New"] == (8, None, "N2", "insert")
    assert changes["Tavimor "] == (10, None, "S", "insert")
    responses = {r.seq: r.id for r in dr.upsert_responses(base, all_w, buckets).collect()}
    assert responses == {10: 1, 11: 8, 12: 2, 13: 8, 14: 9, 15: 10}


def test_case_collisions(spark):
    base = spark.createDataFrame([(3, "Tavimor", "TV"), (2, "tavimor", "XX"), (5, "tavimor ", "YY"), (9, "Lone", "L")], "id long, name string, country_code string")
    rows = {r.id: (r.name_key, r.wins) for r in dr.case_collisions(base).collect()}
    assert rows == {3: ("tavimor", False), 2: ("tavimor", True)}
