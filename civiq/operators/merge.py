"""Validation and keyed merges of feed rows into the current-state table.

Every merge here is a single keyed plan: feed rows are reduced to one winner per
normalised key with an aggregate that combines map-side (so a hot ticket costs
one partial row per task), then joined to the stored rows on the same key.  The
result replaces whole rows, inserts new keys and deletes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq import sql as S
from civiq.functions import (
    coords_latitude_text,
    coords_longitude_text,
    norm_key,
    parse_instant,
)
from civiq.operators.cleaning import complete_condition
from civiq.schema import RAW_COLUMNS, STORE_COLUMNS, width_of
from civiq.session import shared_dir

#: Internal column kept in written snapshots: the ``seq`` of the feed row a
#: stored row came from (null for rows loaded from elsewhere).  It makes a
#: replayed batch a no-op and the result independent of how loads are cut.
SEQ_COL = "_seq"


def width_violations(df: DataFrame) -> F.Column:
    """Array of (column_name, length) structs for a null key or any raw value
    longer than its stored width, counted in Unicode characters."""
    items = [F.when(F.col("ticket_id").isNull(),
                    F.struct(F.lit("ticket_id").alias("column_name"),
                             F.lit(None).cast("int").alias("length")))]
    for c in RAW_COLUMNS:
        n = F.length(F.col(c))
        items.append(F.when(n > F.lit(width_of(c)),
                            F.struct(F.lit(c).alias("column_name"), n.cast("int").alias("length"))))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def conform_violations(feed: DataFrame) -> DataFrame:
    """One row per broken rule: ``seq, column_name, length`` (length null for a
    null key).  Exact repeats count once."""
    # copies share seq and values, so distinct violation rows count each once
    return (feed.select("seq", F.explode(width_violations(feed)).alias("v"))
                .select("seq", "v.column_name", "v.length")
                .distinct())


def split_accepted(feed: DataFrame):
    """(accepted, rejected): complete rows within the stored widths, and complete
    rows that break a width or key rule, with a ``reason`` text.  Incomplete rows
    (a raw field null or an NA token) are dropped before either."""
    complete = feed.filter(complete_condition(RAW_COLUMNS))
    flagged = complete.withColumn("_violations", width_violations(complete))
    accepted = flagged.filter(F.size("_violations") == 0).drop("_violations")
    rejected = flagged.filter(F.size("_violations") > 0).select(
        *feed.columns,
        F.concat_ws("; ", F.transform("_violations", lambda v: F.concat(
            v["column_name"], F.lit(" length "), F.coalesce(v["length"].cast("string"), F.lit("null"))
        ))).alias("reason"))
    return accepted, rejected


def winners_by_seq(rows: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """One row per normalised key: the row with the greatest ``seq`` (copies share
    a seq and are identical).  Columns: ``_nk, _wseq`` and ``columns``."""
    keyed = rows.filter(F.col("ticket_id").isNotNull()).withColumn("_nk", norm_key("ticket_id"))
    best = keyed.groupBy("_nk").agg(
        F.max_by(F.struct(F.col("seq").alias("_wseq"), *columns), F.col("seq")).alias("_w"))
    return best.select("_nk", "_w.*")


def with_coordinate_text(df: DataFrame) -> DataFrame:
    """Add the stored ``latitude`` and ``longitude`` halves of ``coords``."""
    return df.withColumn("latitude", coords_latitude_text("coords")).withColumn(
        "longitude", coords_longitude_text("coords"))


def changes_by_seq(store: DataFrame, winners: DataFrame, columns=STORE_COLUMNS,
                   derive=with_coordinate_text) -> DataFrame:
    """The rows that ``winners`` (one per key, from :func:`winners_by_seq`) change in ``store``.

    A winner replaces every stored row of its key unless the stored row itself
    came from a feed row with a seq at least as great (a replayed load).  New
    keys are inserted.  The result has ``columns``, ``_seq``, ``_wseq`` (the
    winning feed seq) and ``_matched`` (whether a stored row had the key).  Only
    the stored keys and their seq are read, not whole stored rows.
    """
    shared_dir(store.sparkSession)
    if SEQ_COL not in store.columns:
        store = store.withColumn(SEQ_COL, F.lit(None).cast("bigint"))
    # one row per key of the stored side: the newest feed seq it already holds
    held = store.groupBy(norm_key("ticket_id").alias("_nk")).agg(F.max(SEQ_COL).alias("_held"), F.count(F.lit(1)).alias("_nstored"))
    effective = (winners.join(held, "_nk", "left")
                 .filter(F.col("_held").isNull() | (F.col("_wseq") > F.col("_held"))))
    return derive(effective).select(
        *columns, F.col("_wseq").alias(SEQ_COL), "_wseq",
        F.col("_nstored").isNotNull().alias("_matched"))


def merge_newest(store: DataFrame, accepted: DataFrame, columns=STORE_COLUMNS,
                 derive=with_coordinate_text) -> DataFrame:
    """Newest-wins merge: per key, among the stored row and the accepted feed
    rows, the latest ``last_activity`` wins; ties go to the greater seq and the
    stored row loses ties to feed rows.  Accepted rows must have a readable
    ``last_activity``.  Planned as one union and one aggregate on the key, which
    combines map-side."""
    if SEQ_COL not in store.columns:
        store = store.withColumn(SEQ_COL, F.lit(None).cast("bigint"))
    stored = store.select(
        norm_key("ticket_id").alias("_nk"),
        F.struct(parse_instant("last_activity").alias("la"), F.lit(0).alias("src"),
                 F.coalesce(F.col(SEQ_COL), F.lit(None).cast("bigint")).alias("seq")).alias("_o"),
        F.struct(*columns, F.col(SEQ_COL).alias("_row_seq"),
                 F.lit(None).cast("bigint").alias("_wseq")).alias("_r"))
    feed_rows = derive(accepted).select(
        norm_key("ticket_id").alias("_nk"),
        F.struct(parse_instant("last_activity").alias("la"), F.lit(1).alias("src"),
                 F.col("seq").alias("seq")).alias("_o"),
        F.struct(*columns, F.col("seq").alias("_row_seq"), F.col("seq").alias("_wseq")).alias("_r"))
    both = stored.withColumn("_s", F.lit(1)).unionByName(feed_rows.withColumn("_s", F.lit(0)))
    best = both.groupBy("_nk").agg(F.max_by("_r", "_o").alias("_r"),
                                   (F.max("_s") > 0).alias("_matched"))
    return best.select(*[F.col(f"_r.{c}") for c in columns],
                       F.col("_r._row_seq").alias(SEQ_COL), F.col("_r._wseq"), "_matched")


def upsert_raw(store: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge feed rows into the stored table with no cleaning: per key the feed
    row with the greatest seq replaces the 16 raw columns, nulls included."""
    # read for the stored rows that stay and for the new ones: reduce the feed once
    changed = changes_by_seq(store, winners_by_seq(feed), columns=RAW_COLUMNS, derive=lambda d: d).checkpoint()
    keys = changed.select(norm_key("ticket_id").alias("_nk"))
    kept = store.withColumn("_nk", norm_key("ticket_id")).join(keys, "_nk", "left_anti")
    return kept.select(*RAW_COLUMNS).unionByName(changed.select(*RAW_COLUMNS))


def merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Audit a merge: per ticket of ``after`` (which carries ``_wseq``), whether it
    was 'inserted' (no stored row matched its key), 'replaced' (matched and some
    value differs) or 'unchanged', and the winning feed seq."""
    prior = before.select(
        norm_key("ticket_id").alias("_nk"),
        F.struct(*[F.col(c).alias(f"_b_{c}") for c in STORE_COLUMNS]).alias("_b"))
    # one stored row per key (keys are unique in a conformed table)
    prior = prior.groupBy("_nk").agg(F.min("_b").alias("_b"))
    joined = after.withColumn("_nk", norm_key("ticket_id")).join(prior, "_nk", "left")
    differs = reduce(lambda a, b: a | b, [
        ~F.col(c).eqNullSafe(F.col(f"_b._b_{c}")) for c in STORE_COLUMNS])
    action = (F.when(F.col("_b").isNull(), F.lit("inserted"))
               .when(differs, F.lit("replaced")).otherwise(F.lit("unchanged")))
    return joined.select("ticket_id", action.alias("action"), F.col("_wseq").alias("winner_seq"))


# ---------------------------------------------------------------- reference SQL

_ACCEPTED_SQL = (
    "SELECT * FROM ticket_feed WHERE "
    + " AND ".join(f"NOT {S.is_missing(c)}" for c in RAW_COLUMNS) + " AND "
    + " AND ".join(f"length({c}) <= {width_of(c)}" for c in RAW_COLUMNS)
)

_RAW = ", ".join(f'"{c}"' for c in RAW_COLUMNS)
_RAW_W = ", ".join(f'w."{c}"' for c in RAW_COLUMNS)

INGEST_DAILY_FEED_SQL = f"""
WITH acc AS ({_ACCEPTED_SQL}),
w AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, {S.norm_key('ticket_id')} AS nk,
               row_number() OVER (PARTITION BY {S.norm_key('ticket_id')} ORDER BY seq DESC) AS rn
        FROM acc) WHERE rn = 1)
SELECT {", ".join(f's."{c}"' for c in STORE_COLUMNS)} FROM ticket_store s
WHERE {S.norm_key('s.ticket_id')} NOT IN (SELECT nk FROM w)
UNION ALL
SELECT {_RAW_W},
  CASE WHEN strpos(w.coords, ',') > 0 THEN substr(w.coords, strpos(w.coords, ',') + 1) ELSE '' END AS latitude,
  CASE WHEN strpos(w.coords, ',') > 0 THEN substr(w.coords, 1, strpos(w.coords, ',') - 1) ELSE w.coords END
    AS longitude
FROM w
"""

FIRST_FULL_LOAD_SQL = f"""
WITH acc AS ({_ACCEPTED_SQL}),
w AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY {S.norm_key('ticket_id')} ORDER BY seq DESC) AS rn
        FROM acc) WHERE rn = 1)
SELECT {_RAW_W},
  CASE WHEN strpos(w.coords, ',') > 0 THEN substr(w.coords, strpos(w.coords, ',') + 1) ELSE '' END AS latitude,
  CASE WHEN strpos(w.coords, ',') > 0 THEN substr(w.coords, 1, strpos(w.coords, ',') - 1) ELSE w.coords END
    AS longitude
FROM w
"""

UPSERT_FEED_RAW_SQL = f"""
WITH w AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, {S.norm_key('ticket_id')} AS nk,
               row_number() OVER (PARTITION BY {S.norm_key('ticket_id')} ORDER BY seq DESC) AS rn
        FROM ticket_feed WHERE ticket_id IS NOT NULL) WHERE rn = 1)
SELECT {", ".join(f's."{c}"' for c in RAW_COLUMNS)} FROM ticket_store s
WHERE {S.norm_key('s.ticket_id')} NOT IN (SELECT nk FROM w)
UNION ALL
SELECT {_RAW_W} FROM w
"""

INGEST_NEWEST_WINS_SQL = f"""
WITH acc AS (SELECT * FROM ({_ACCEPTED_SQL}) WHERE {S.instant('last_activity')} IS NOT NULL),
cand AS (
  SELECT {", ".join(f'"{c}"' for c in STORE_COLUMNS)}, {S.instant('last_activity')} AS la, 0 AS src,
         CAST(NULL AS BIGINT) AS seq
  FROM ticket_store
  UNION ALL
  SELECT {_RAW},
    CASE WHEN strpos(coords, ',') > 0 THEN substr(coords, strpos(coords, ',') + 1) ELSE '' END,
    CASE WHEN strpos(coords, ',') > 0 THEN substr(coords, 1, strpos(coords, ',') - 1) ELSE coords END,
    {S.instant('last_activity')}, 1, seq
  FROM acc)
SELECT {", ".join(f'"{c}"' for c in STORE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {S.norm_key('ticket_id')}
                               ORDER BY la DESC NULLS LAST, src DESC, seq DESC NULLS LAST) AS rn
  FROM cand) WHERE rn = 1
"""

CONFORM_FEED_ROWS_SQL = f"""
SELECT seq, column_name, length FROM (
  SELECT DISTINCT ON (seq) * FROM ticket_feed) f,
  LATERAL (SELECT unnest([
    {", ".join(
        "CASE WHEN ticket_id IS NULL THEN {'column_name': 'ticket_id', 'length': NULL::INTEGER} END"
        if c == "ticket_id_null" else
        f"CASE WHEN length({c}) > {width_of(c)} THEN {{'column_name': '{c}', 'length': length({c})::INTEGER}} END"
        for c in ["ticket_id_null", *RAW_COLUMNS])}
  ]) AS v)
  , LATERAL (SELECT v.column_name AS column_name, v.length AS length)
WHERE v IS NOT NULL
"""

ADVANCE_CHECKPOINT_SQL = f"""
SELECT max(la) AS last_update FROM (SELECT {S.instant('last_activity')} AS la FROM ({_ACCEPTED_SQL}))
HAVING max(la) IS NOT NULL
"""

FEED_TO_STORE_CHANGES_SQL = f"""
WITH acc AS ({_ACCEPTED_SQL}),
w AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, {S.norm_key('ticket_id')} AS nk,
               row_number() OVER (PARTITION BY {S.norm_key('ticket_id')} ORDER BY seq DESC) AS rn
        FROM acc) WHERE rn = 1),
after AS (
  SELECT {", ".join(f's."{c}"' for c in STORE_COLUMNS)}, CAST(NULL AS BIGINT) AS wseq FROM ticket_store s
  WHERE {S.norm_key('s.ticket_id')} NOT IN (SELECT nk FROM w)
  UNION ALL
  SELECT {_RAW_W},
    CASE WHEN strpos(w.coords, ',') > 0 THEN substr(w.coords, strpos(w.coords, ',') + 1) ELSE '' END,
    CASE WHEN strpos(w.coords, ',') > 0 THEN substr(w.coords, 1, strpos(w.coords, ',') - 1) ELSE w.coords END,
    w.seq
  FROM w),
before AS (SELECT {S.norm_key('ticket_id')} AS nk, * FROM ticket_store)
SELECT a.ticket_id,
  CASE WHEN b.nk IS NULL THEN 'inserted'
       WHEN {" OR ".join(f'a."{c}" IS DISTINCT FROM b."{c}"' for c in STORE_COLUMNS)} THEN 'replaced'
       ELSE 'unchanged' END AS action,
  a.wseq AS winner_seq
FROM after a LEFT JOIN before b ON {S.norm_key('a.ticket_id')} = b.nk
"""
