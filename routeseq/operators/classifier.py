"""Failure classifier: score units by their probability of failing final inspection.

Features per unit, all built with Spark's own functions:

* from the packed sequence: event count, truncation, the sum and largest of
  the gaps, and for every station whether the unit visited it;
* from the measurement export: every measurement column, averaged over the
  unit's rows (repeated rows of a unit are copies), with NULL and NaN as 0
  plus a presence count.

Training and scoring use Spark ML's gradient-boosted trees with a fixed seed,
so a run over the same data gives the same scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from routeseq.functions.names import FEATURE_PATTERN, feature_columns
from routeseq.functions.sql import quote
from routeseq.operators.ordering import tasks_for

ID = "Id"
#: Units whose features one training task holds: about 100 MB at 280 features.
UNITS_PER_PART = 50_000


def unit_measurements(numeric: DataFrame, pattern: str = FEATURE_PATTERN) -> tuple[DataFrame, list[str]]:
    """One row per unit: each measurement averaged over its rows (NaN and NULL as 0)."""
    types = {f.name: f.dataType for f in numeric.schema.fields}
    cols = [c.name for c in feature_columns(numeric.schema, pattern) if isinstance(types[c.name], (DoubleType, FloatType))]
    names = [f"m{i}" for i in range(len(cols))] + ["m_present"]
    clean = [f"CASE WHEN isnan({quote(c)}) OR {quote(c)} IS NULL THEN 0.0 ELSE {quote(c)} END AS m{i}" for i, c in enumerate(cols)]
    present = " + ".join(f"CASE WHEN isnan({quote(c)}) OR {quote(c)} IS NULL THEN 0 ELSE 1 END" for c in cols) or "0"
    cleaned = numeric.selectExpr(quote(ID), *clean, f"CAST({present} AS DOUBLE) AS m_present")
    per_unit = cleaned.groupBy(ID).avg(*names).toDF(ID, *names)
    return per_unit, names


def sequence_features(sequences: DataFrame, stations: list[int]) -> tuple[DataFrame, list[str]]:
    """Per labelled sequence: its ``Response``, length features, gap features and a visit flag per station token."""
    visited = [f"CAST(array_contains(slice(tokens, 1, length), {int(s)}) AS DOUBLE) AS s{int(s)}" for s in stations]
    out = sequences.selectExpr(
        quote(ID),
        "Response",
        "CAST(length_orig AS DOUBLE) AS f_len",
        "CAST(truncated AS DOUBLE) AS f_trunc",
        "aggregate(slice(dt, 1, length), 0.0D, (a, x) -> a + x) AS f_dt_sum",
        "coalesce(array_max(slice(dt, 1, length)), 0.0D) AS f_dt_max",
        *visited,
    )
    return out, ["f_len", "f_trunc", "f_dt_sum", "f_dt_max"] + [f"s{int(s)}" for s in stations]


def train_and_score(
    sequences: DataFrame,
    numeric: DataFrame,
    stations: list[int],
    holdout: Column,
    work_dir: str,
    seed: int = 7,
    max_iter: int = 10,
    max_depth: int = 5,
) -> DataFrame:
    """Train on labelled units outside ``holdout`` and score every sequence inside it.

    ``sequences`` carries ``Response``; ``holdout`` is a predicate on ``Id``.
    The feature table is written once below ``work_dir`` and read back, so the
    boosting passes scan a small stored table instead of re-running the
    sequence chain.  Returns ``Id`` and ``score`` in [0, 1], higher meaning
    likelier failure.
    """
    spark = sequences.sparkSession
    seq_f, seq_cols = sequence_features(sequences, stations)
    meas, meas_cols = unit_measurements(numeric)
    data = seq_f.join(meas, ID, "left").fillna(0.0, subset=meas_cols).withColumn("is_holdout", holdout)
    path = f"{work_dir.rstrip('/')}/features"
    data.write.mode("overwrite").parquet(path)
    data = spark.read.parquet(path)
    # Training keeps all features in memory, uncompressed, so a large table needs small parts.  Sorted ones give the same scores every time.
    tasks = tasks_for(data, UNITS_PER_PART)
    if tasks > spark.sparkContext.defaultParallelism:
        data = data.repartition(tasks, ID).sortWithinPartitions(ID)
    train = data.where(~F.col("is_holdout") & F.col("Response").isNotNull()).withColumn(
        "label", F.col("Response").cast("double")
    )
    scored_rows = data.where(F.col("is_holdout"))
    assembler = VectorAssembler(inputCols=seq_cols + meas_cols, outputCol="features", handleInvalid="keep")
    booster = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=seed)
    model = Pipeline(stages=[assembler, booster]).fit(train)
    return model.transform(scored_rows).select(
        ID, vector_to_array(F.col("probability")).getItem(1).cast("double").alias("score")
    )


def roc_auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``Response`` over labelled scored units."""
    rows = scored.join(labels.select(ID, F.col("Response").cast("double").alias("label")), ID).where(
        F.col("label").isNotNull()
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(rows)
