"""Category vocabulary and one-hot encoding of training rows.

The vocabulary is the sorted (code point) distinct values of ``type``, then
``district``, then ``province``; a value's feature is ``<column>_<value>`` and
features are numbered across the three columns in that order.  Encoding happens
in place on each training row, so a row's features and its duration always come
from the same ticket.

The fitted encoder is a Spark ML ``PipelineModel`` (prefixing, string indexing
with the saved vocabulary, one-hot, assembly), so it is saved with the model and
applied -- never refitted -- when scoring.  Unseen values encode as all zeros.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiq.schema import CATEGORICAL_COLUMNS


def vocabulary(rows: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """``column_name, value, feature_name, position, feature_index``.

    Distinct (column, value) pairs come from one aggregate that combines
    map-side; numbering runs over the vocabulary only (one window per column
    and one over the per-column sizes), never over data rows.
    """
    order = {c: i for i, c in enumerate(columns)}
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull()).distinct()
    col_no = F.element_at(F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(order[c]))]),
                          F.col("column_name"))
    numbered = pairs.withColumn("_col_no", col_no).withColumn(
        "position", (F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1).cast("int"))
    sizes = numbered.groupBy("column_name", "_col_no").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        Window.orderBy("_col_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return numbered.join(offsets.select("column_name", "_offset"), "column_name").select(
        "column_name", "value", F.concat_ws("_", "column_name", "value").alias("feature_name"),
        "position", (F.col("position") + F.col("_offset")).cast("int").alias("feature_index"))


def _prefix_stage(columns) -> SQLTransformer:
    exprs = ", ".join(f"concat('{c}_', CAST(`{c}` AS STRING)) AS `_f_{c}`" for c in columns)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def fit_encoder(train_rows: DataFrame, columns=CATEGORICAL_COLUMNS, numeric=(),
                output: str = "features") -> PipelineModel:
    """Fit the one-hot encoder on ``train_rows``: one 0/1 feature per value seen,
    in vocabulary order, unseen values giving zeros.  ``numeric`` columns (already
    scaled) are appended after the one-hot blocks.

    Values are prefixed with their column name before indexing (an empty label
    becomes ``type_``), and the indexer sorts them alphabetically, which is code
    point order for the Basic Multilingual Plane -- the vocabulary's order.  An
    unseen value gets the index one past the vocabulary, which is exactly the
    category ``dropLast`` removes, so it encodes as zeros."""
    indexer = StringIndexer(inputCols=[f"_f_{c}" for c in columns],
                            outputCols=[f"_i_{c}" for c in columns],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"_i_{c}" for c in columns],
                           outputCols=[f"_v_{c}" for c in columns],
                           dropLast=True, handleInvalid="error")
    assembler = VectorAssembler(inputCols=[f"_v_{c}" for c in columns] + list(numeric),
                                outputCol=output)
    return Pipeline(stages=[_prefix_stage(columns), indexer, onehot, assembler]).fit(train_rows)


def encoder_feature_names(encoder: PipelineModel) -> list[str]:
    indexer = next(s for s in encoder.stages if isinstance(s, StringIndexerModel))
    return [name for labels in indexer.labelsArray for name in labels]


def feature_indices(encoder: PipelineModel, columns=CATEGORICAL_COLUMNS) -> F.Column:
    """Ascending indices of a row's ones, from the encoder's index columns
    (``_i_<column>``); unseen values contribute nothing."""
    indexer = next(s for s in encoder.stages if isinstance(s, StringIndexerModel))
    sizes = [len(labels) for labels in indexer.labelsArray]
    parts, offset = [], 0
    for c, size in zip(columns, sizes):
        idx = F.col(f"_i_{c}")
        parts.append(F.when(idx < F.lit(size), (idx + F.lit(offset)).cast("int")))
        offset += size
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def encode(encoder: PipelineModel, rows: DataFrame) -> DataFrame:
    return encoder.transform(rows)


def attach_features(encoded: DataFrame, rows: DataFrame, key=("ticket_id", "label_pos")) -> DataFrame:
    """Left-join encoded columns to their rows on an explicit unique key (never
    on position).  The jobs here encode in place and do not need it; it serves
    encodings computed elsewhere."""
    return rows.join(encoded, list(key), "left")


def one_hot(rows: DataFrame, encoder: PipelineModel | None = None) -> DataFrame:
    """``ticket_id, label_pos, feature_indices, duration`` for every training row,
    with the vocabulary fitted on all rows unless an encoder is given."""
    encoder = encoder or fit_encoder(rows)
    return encoder.transform(rows).select(
        "ticket_id", "label_pos", feature_indices(encoder).alias("feature_indices"), "duration")


# ---------------------------------------------------------------- reference SQL

def _vocab_sql(source: str) -> str:
    return f"""
WITH tt AS ({source}),
pairs AS (
  SELECT DISTINCT 'type' AS column_name, 0 AS col_no, type AS value FROM tt
  UNION SELECT DISTINCT 'district', 1, district FROM tt
  UNION SELECT DISTINCT 'province', 2, province FROM tt),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS position
  FROM pairs WHERE value IS NOT NULL),
sizes AS (SELECT col_no, count(*) AS size FROM numbered GROUP BY col_no),
offsets AS (SELECT col_no, coalesce(sum(size) OVER (ORDER BY col_no ROWS BETWEEN UNBOUNDED PRECEDING
                                                     AND 1 PRECEDING), 0) AS off FROM sizes)
SELECT column_name, value, column_name || '_' || value AS feature_name, position,
       CAST(position + off AS INTEGER) AS feature_index
FROM numbered JOIN offsets USING (col_no)
"""


def _category_vocabulary_sql() -> str:
    from civiq.plans.training import TRAINING_TABLE_HOURS_SQL
    return _vocab_sql(TRAINING_TABLE_HOURS_SQL)


CATEGORY_VOCABULARY_SQL = _category_vocabulary_sql()


def _one_hot_sql() -> str:
    from civiq.plans.training import TRAINING_TABLE_HOURS_SQL
    return f"""
WITH tt AS ({TRAINING_TABLE_HOURS_SQL}),
v AS ({CATEGORY_VOCABULARY_SQL})
SELECT tt.ticket_id, tt.label_pos,
       list_sort([vt.feature_index, vd.feature_index, vp.feature_index]) AS feature_indices, tt.duration
FROM tt
JOIN v vt ON vt.column_name = 'type' AND vt.value = tt.type
JOIN v vd ON vd.column_name = 'district' AND vd.value = tt.district
JOIN v vp ON vp.column_name = 'province' AND vp.value = tt.province
"""


ONE_HOT_TICKETS_SQL = _one_hot_sql()


# ------------------------------------------------------ jobs over a data folder

def category_vocabulary(spark, data_dir: str) -> DataFrame:
    from civiq.plans.training import training_table_hours
    return vocabulary(training_table_hours(spark, data_dir))


def one_hot_tickets(spark, data_dir: str) -> DataFrame:
    """Encoded training rows; the fitted encoder is saved as a new version for scoring."""
    from civiq.plans.duration import registry
    from civiq.plans.registry import signature_of
    from civiq.plans.training import training_table_hours
    rows = training_table_hours(spark, data_dir)
    encoder = fit_encoder(rows)
    registry(spark, data_dir).save("ticket_encoder", encoder, signature_of(rows, CATEGORICAL_COLUMNS))
    return one_hot(rows, encoder)
