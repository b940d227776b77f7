"""Dense numbering, quantiles, folds and splits against brute force on small rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from civiq.operators.feed import next_batch
from civiq.operators.ordering import exact_quantiles, ordered_index, prior_running_max
from civiq.plans.splits import assign_folds, split_by_ticket, split_rows_by_value, validation_batches


def test_ordered_index_ignores_partitioning(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), rnd.randint(0, 50), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    expected = {}
    for g in "abc":
        for pos, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))):
            expected[r[2]] = pos
    for parts in (1, 5):
        got = ordered_index(df.repartition(parts), ["v", "id"], ["g"], name="i", num_partitions=4)
        assert {r["id"]: r["i"] for r in got.collect()} == expected


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in (4, 1, 3, 2)], "v double")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, "v", (0.25, 0.5, 0.75)).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 3.25}


def test_prior_running_max_matches_brute_force(spark):
    rnd = random.Random(3)
    # one key holds most rows, as a hot ticket would
    rows = [("hot" if rnd.random() < 0.7 else f"k{rnd.randint(0, 5)}", seq, rnd.randint(0, 100))
            for seq in range(400)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    got = {r["seq"]: r["m"] for r in prior_running_max(df, "k", "seq", "v", "m", buckets=16).collect()}
    for k, seq, _ in rows:
        before = [v for kk, s, v in rows if kk == k and s < seq]
        assert got[seq] == (max(before) if before else None)


def test_folds_are_contiguous_with_larger_first_folds(spark):
    # 12 train tickets need 18 tickets in all: ceil(0.3 * 18) = 6 go to test
    rows = spark.createDataFrame([(f"t{i:02d}", 0, 1.0) for i in range(18)],
                                 "ticket_id string, label_pos int, duration double")
    folds = assign_folds(rows).groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in folds] == [3, 3, 2, 2, 2]


def test_split_keeps_tickets_whole_and_sizes_exact(spark):
    rows = spark.createDataFrame([(f"t{i}", p, 1.0) for i in range(101) for p in range(i % 3 + 1)],
                                 "ticket_id string, label_pos int, duration double")
    s = split_by_ticket(rows)
    sides = s.groupBy("ticket_id").agg(F.countDistinct("split").alias("n")).filter("n > 1").count()
    n_test = s.filter("split = 'test'").select("ticket_id").distinct().count()
    assert sides == 0 and n_test == 31
    again = split_by_ticket(rows.repartition(7)).select("ticket_id", "label_pos", "split")
    assert again.exceptAll(s.select("ticket_id", "label_pos", "split")).count() == 0


def test_validation_batches(spark):
    rows = spark.createDataFrame([(f"t{i}", p, 1.0) for i in range(95) for p in range(2)],
                                 "ticket_id string, label_pos int, duration double")
    b = validation_batches(rows)
    sizes = {(r["split"], r["batch_id"]): r["count"] for r in b.groupBy("split", "batch_id").count().collect()}
    assert sizes[("valid", 0)] == 18                  # floor(0.1 * 95) = 9 tickets, 2 rows each
    assert sorted(v for (s, _), v in sizes.items() if s == "train") == [12, 32, 32, 32, 32, 32]


def test_value_split_is_exact_and_stable(spark):
    rows = [(float(i % 7), i % 3) for i in range(41)]          # repeated rows on purpose
    df = spark.createDataFrame(rows, "x double, y int")
    a = split_rows_by_value(df)
    assert a.filter("split = 'test'").count() == 11            # ceil(41 / 4)
    b = split_rows_by_value(df.repartition(5))
    assert a.exceptAll(b).count() == 0


def test_keyset_batches_resume_after_last_row(spark):
    rows = [(i, f"T{i % 4}", f"2023-07-0{1 + i % 3} 00:00:0{i % 10}+00") for i in range(30)]
    feed = spark.createDataFrame(rows, "seq long, ticket_id string, last_activity string")
    seen, after = [], None
    while True:
        batch = next_batch(feed, after, cap=7).collect()
        if not batch:
            break
        seen += [r["seq"] for r in batch]
        last = batch[-1]
        from civiq.functions import parse_instant
        la = spark.createDataFrame([(last["last_activity"],)], "v string").select(
            parse_instant("v")).first()[0]
        after = (la, last["ticket_id"], last["seq"])
    assert sorted(seen) == list(range(30)) and len(seen) == 30


@pytest.mark.parametrize("n", [10, 30, 1000])
def test_ceil_share_is_exact(spark, n):
    from civiq.operators.ordering import exact_ceil_share
    got = spark.range(1).select(exact_ceil_share(F.lit(n), 3, 10).alias("c")).first()["c"]
    assert got == -(-3 * n // 10)
