"""Blocked scans against plain per-key loops, with blocks small enough that keys span many blocks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from evlog.operators.scan import blocked_row_number, global_positions, last_before, small_positions


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        marker = rnd.choice([None, None, rnd.randint(0, 9)])
        out.append((key, i * 3 + rnd.randint(0, 2), marker))
    return out


def _expected(rows, inclusive):
    out = {}
    for key in {r[0] for r in rows}:
        last = None
        for _, order, marker in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            if inclusive and marker is not None:
                last = marker
            out[(key, order)] = last
            if not inclusive and marker is not None:
                last = marker
    return out


def test_last_before_across_blocks(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "k string, o long, m int").withColumn(
        "mark", F.when(F.col("m").isNotNull(), F.struct(F.col("m").alias("v"))))
    for inclusive in (False, True):
        got = {(r.k, r.o): r.v for r in last_before(df, ["k"], "o", ["mark"], inclusive=inclusive, block=7)
               .select("k", "o", F.col("mark_last.v").alias("v")).collect()}
        assert got == _expected(rows, inclusive)


def test_blocked_row_number_across_blocks(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice(["hot", "hot", "x"]), rnd.randint(0, 50), f"e{i:04d}") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, id string")
    got = {r.id: r.n for r in blocked_row_number(df, ["k"], ["t", "id"], (F.col("t") / 5).cast("long"), "n").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        for pos, r in enumerate(sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])), start=1):
            want[r[2]] = pos
    assert got == want


def test_positions(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 30), f"id{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "t int, id string")
    want = [r[1] for r in sorted(rows)]
    got = [r.id for r in global_positions(df, ["t", "id"], partitions=5).orderBy("position").collect()]
    assert got == want
    assert [r.position for r in global_positions(df, ["t", "id"], partitions=5).orderBy("position").collect()] \
        == list(range(1, 201))
    assert [r.id for r in small_positions(df, ["t", "id"], 7).orderBy("position").collect()] == want[:7]


def test_quarantine_with_tiny_blocks_equals_reference_sql(spark, sf001, monkeypatch):
    from compare import duck, rows_of_duck, rows_of_spark
    from evlog.operators import scan
    from evlog.plans import log
    from evlog.plans.sql import reference_sql
    monkeypatch.setattr(scan, "BLOCK", 2)
    got = rows_of_spark(log.quarantine_faulted_keys(spark, sf001))
    assert got == rows_of_duck(duck(sf001), reference_sql("quarantine_faulted_keys"))


def test_missing_versions_with_tiny_blocks_equals_reference_sql(spark, sf001, monkeypatch):
    from compare import duck, rows_of_duck, rows_of_spark
    from evlog.operators import scan
    from evlog.plans import reconcile
    from evlog.plans.sql import reference_sql
    monkeypatch.setattr(scan, "BLOCK", 2)
    got = rows_of_spark(reconcile.missing_versions(spark, sf001))
    assert got == rows_of_duck(duck(sf001), reference_sql("missing_versions"))
