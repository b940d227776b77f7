"""Hand-made edge-case tickets through ingest, training rows and encoding.

The rows are made up for the test: one ticket per odd case (an empty label list,
repeated padded labels, a late incomplete update, a local-time offset, an NA
token, an unresolved ticket).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civiq.plans import features, ingest, training
from civiq.schema import FEED_SCHEMA, RAW_COLUMNS
from civiq.session import scratch_path
from civiq.sources.snapshots import SnapshotTable

DONE = "เสร็จสิ้น"

EDGE = [
    # seq, ticket, type, state, timestamp, last_activity, star
    (1, "A", "{road,flood}", DONE, "2023-01-01 00:00:00+00", "2023-01-02 12:00:00+00", "5"),
    (2, "B", "{}", DONE, "2023-01-01 00:00:00+00", "2023-01-01 01:30:00+00", "4"),
    (3, "C", "{light}", "open", "2023-01-02 23:00:00+00", "2023-01-02 23:00:00+00", "3"),
    (4, "D", "{ a , a }", DONE, "2023-01-02 10:00:00+00", "2023-01-02 09:00:00+00", "1"),
    (5, "A", "{road}", DONE, "2023-01-01 00:00:00+00", "2023-01-05 00:00:00+00", None),
    (6, "C", "{light}", DONE, "2023-01-02 23:00:00+00", "2023-01-03T08:00:00+07:00", "3"),
    (7, "E", "NA", DONE, "2023-01-01 00:00:00+00", "2023-01-01 01:00:00+00", "2"),
    (8, "F", "{road}", "open", "2023-01-01 00:00:00+00", "2023-01-01 01:00:00+00", "2"),
]


def edge_feed(spark):
    rows = []
    for seq, tid, typ, state, ts, la, star in EDGE:
        values = {c: f"{c}-{seq}" for c in RAW_COLUMNS}
        values.update(ticket_id=tid, type=typ, state=state, timestamp=ts, last_activity=la, star=star,
                      coords="100.5,13.7", district="d1", province="p1", count_reopen="0")
        rows.append((seq, None, *[values[c] for c in RAW_COLUMNS]))
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    return df.withColumn("fetched_at", F.to_timestamp(F.lit("2023-01-06 00:00:00")))


@pytest.fixture(scope="module")
def stored(spark):
    store = SnapshotTable(spark, scratch_path(spark, "edge-store"))
    result = ingest.ingest(spark, edge_feed(spark), store)
    return ingest.read_store(store, result.version), result


def test_store_keeps_complete_winners(stored):
    table, result = stored
    got = {r["ticket_id"]: r for r in table.collect()}
    assert sorted(got) == ["A", "B", "C", "D", "F"]
    assert got["A"]["type"] == "{road,flood}"          # the incomplete later row replaced nothing
    assert got["C"]["state"] == DONE
    assert (got["A"]["longitude"], got["A"]["latitude"]) == ("100.5", "13.7")
    assert result.rows_read == 8 and result.dropped == 2 and result.inserted == 5


def test_training_rows_and_encoding(spark, stored):
    table, _ = stored
    rows = training.training_table(table, "hours")
    got = sorted((r["ticket_id"], r["label_pos"], r["type"], round(r["duration"], 6)) for r in rows.collect())
    assert got == [("A", 0, "road", 36.0), ("A", 1, "flood", 36.0), ("B", 0, "", 1.5),
                   ("C", 0, "light", 2.0), ("D", 0, "a", -1.0), ("D", 1, "a", -1.0)]
    days = {(r["ticket_id"], r["label_pos"]): r["duration"] for r in training.training_table(table, "days").collect()}
    assert days[("A", 0)] == 1 and days[("D", 0)] == -1 and days[("C", 0)] == 0
    encoder = features.fit_encoder(rows)
    names = features.encoder_feature_names(encoder)
    assert names[:5] == ["type_", "type_a", "type_flood", "type_light", "type_road"]
    flood = names.index("type_flood")
    encoded = features.one_hot(rows, encoder).collect()
    # the row carrying the flood label keeps its own ticket's duration
    assert [r["duration"] for r in encoded if flood in r["feature_indices"]] == [36.0]


def test_unseen_values_encode_as_zeros(spark):
    fit = spark.createDataFrame([("b", "d", "p"), ("a", "d", "p")], "type string, district string, province string")
    enc = features.fit_encoder(fit)
    probe = spark.createDataFrame([("a", "d", "p"), ("b", "d", "p"), ("z", "d", "p")],
                                  "type string, district string, province string")
    vectors = [r["features"].toArray().tolist()[:2] for r in enc.transform(probe).collect()]
    assert vectors == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_replaying_a_load_changes_nothing(spark):
    store = SnapshotTable(spark, scratch_path(spark, "edge-replay"))
    feed = edge_feed(spark)
    first = ingest.ingest(spark, feed, store)
    second = ingest.ingest(spark, feed, store)
    a = ingest.read_store(store, first.version)
    b = ingest.read_store(store, second.version)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert second.inserted == 0 and second.replaced == 0


def test_loads_in_pieces_equal_one_load(spark):
    feed = edge_feed(spark)
    whole = SnapshotTable(spark, scratch_path(spark, "edge-whole"))
    ingest.ingest(spark, feed, whole)
    pieces = SnapshotTable(spark, scratch_path(spark, "edge-pieces"))
    # later rows first: the kept seq still decides
    ingest.ingest(spark, feed.filter("seq > 4"), pieces)
    ingest.ingest(spark, feed.filter("seq <= 4"), pieces)
    a, b = ingest.read_store(whole), ingest.read_store(pieces)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_newest_wins_ignores_a_late_stale_row(spark):
    feed = edge_feed(spark)
    # a made-up late arrival: seq 9 carries an older last_activity for ticket A
    late = feed.filter("seq = 1").withColumn("seq", F.lit(9).cast("long")).withColumn(
        "last_activity", F.lit("2023-01-01 06:00:00+00")).withColumn("type", F.lit("{stale}"))
    by_arrival = SnapshotTable(spark, scratch_path(spark, "edge-arrival"))
    ingest.ingest(spark, feed.unionByName(late), by_arrival)
    newest = SnapshotTable(spark, scratch_path(spark, "edge-newest"))
    ingest.ingest(spark, feed.unionByName(late), newest, newest_wins=True)
    arrival_type = ingest.read_store(by_arrival).filter("ticket_id = 'A'").first()["type"]
    newest_type = ingest.read_store(newest).filter("ticket_id = 'A'").first()["type"]
    assert arrival_type == "{stale}" and newest_type == "{road,flood}"


def test_stream_restart_applies_nothing_twice(spark):
    from civiq.schema import FEED_SCHEMA as schema
    from civiq.streaming.ingest import feed_stream, run_ingest_stream
    landing = scratch_path(spark, "edge-landing")
    edge_feed(spark).repartition(3).write.parquet(landing)
    root = scratch_path(spark, "edge-stream")
    store = SnapshotTable(spark, root)
    run_ingest_stream(spark, feed_stream(spark, landing, schema, max_files_per_trigger=1), store, f"{root}/_cp")
    versions = store.versions()
    # a restart over the same checkpoint finds nothing new and writes nothing
    run_ingest_stream(spark, feed_stream(spark, landing, schema, max_files_per_trigger=1), store, f"{root}/_cp")
    assert store.versions() == versions
    batch = SnapshotTable(spark, scratch_path(spark, "edge-batch"))
    ingest.ingest(spark, edge_feed(spark), batch)
    a, b = ingest.read_store(store), ingest.read_store(batch)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
