"""The stream of directory writes: several batches, a restart, repeated deliveries and the quarantine."""

import json

import pytest

from meterflow.sources import snapshots
from meterflow.streaming import directory_writes as dw


def body(name, code):
    return json.dumps({"name": name, "country_code": code})


@pytest.fixture()
def stream(spark, tmp_path):
    """Lands one file of (seq, body) writes and runs the stream until it has read it."""
    initial = str(tmp_path / "initial")
    spark.createDataFrame([(4, "Oslo", "no"), (9, "Bergen", "NO")], "id bigint, name string, country_code string").write.parquet(initial)
    snaps, rejected = str(tmp_path / "snapshots"), str(tmp_path / "rejected")

    def land(rows):
        full = [(seq, None, text) for seq, text in rows]
        spark.createDataFrame(full, dw.WRITE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "source"))
        query = dw.start_directory_writes(
            spark, str(tmp_path / "source"), initial, snaps, rejected, str(tmp_path / "checkpoint"), available_now=True
        )
        query.awaitTermination()
        return {r["name"]: (r["id"], r["country_code"]) for r in dw.current_directory(spark, snaps, initial).collect()}

    land.snapshots, land.rejected = snaps, rejected
    return land


def test_restarts_continue_from_the_last_snapshot(spark, stream):
    # The bodies, broken ones included, are made up for the test.
    first = stream([(1, body("Oslo", "NO")), (3, body("Turku", "FI")), (2, body("Vaasa", "fi")), (4, "{broken")])
    assert first == {"Oslo": (4, "NO"), "Bergen": (9, "NO"), "Vaasa": (10, "fi"), "Turku": (11, "FI")}

    # Each call starts the query anew. Write 1 comes again after write 5 has replaced its code.
    second = stream([(5, body("Oslo", "XX")), (6, body("Vaasa", "FI"))])
    third = stream([(1, body("Oslo", "NO")), (7, body("Lund", "SE")), (8, body("Lund", "se")), (9, body("a", "b") + " x")])
    assert second["Oslo"] == third["Oslo"] == (4, "XX")
    assert third == {"Oslo": (4, "XX"), "Bergen": (9, "NO"), "Vaasa": (10, "FI"), "Turku": (11, "FI"), "Lund": (12, "se")}

    assert snapshots.complete_versions(spark, stream.snapshots) == [0, 1, 2]
    rejected = {r["seq"]: r["version"] for r in spark.read.parquet(stream.rejected).collect()}
    assert rejected == {4: 0, 9: 2}
