"""Usage forecast: will a dataset be used next week, from its weekly usage history.

A random forest (``pyspark.ml``, trained across the executors) learns "used in week
n" from the counts of weeks 1..n-1 over all datasets, then scores each dataset's
window of weeks 2..n to forecast the week after. The forecast week is upserted into
the weekly usage table with a task count of 0 for new keys.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _features(weeks: Column) -> Column:
    return array_to_vector(F.transform(weeks, lambda n: n.cast("double"))).alias("features")


def fit_usage(sequences: DataFrame, trees: int = 300, seed: int = 7,
              max_depth: int = 10) -> RandomForestClassificationModel:
    """Learn "used in the last week" from the weeks before it, over ``usage_sequences`` rows.

    All sequences must have the same length, of at least two weeks.
    """
    train = sequences.select(_features(F.col("train_sequence")), F.col("label").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=seed,
                                  featuresCol="features", labelCol="label").fit(train)


def _chance(prediction: DataFrame) -> Column:
    """Probability of use; a model that never saw use has no such class."""
    return F.coalesce(F.get(vector_to_array(prediction["probability"]), 1), F.lit(0.0))


def score_last_week(model: RandomForestClassificationModel, sequences: DataFrame) -> DataFrame:
    """Predict the last known week from the weeks before it, next to what happened in it.

    Meant for datasets that the model was not fitted on, to measure how well it forecasts.
    """
    pred = model.transform(sequences.select("datasetname", "label", _features(F.col("train_sequence"))))
    p = _chance(pred)
    return pred.select("datasetname", p.alias("p_used"), (p >= 0.5).cast("long").alias("forecast"),
                       F.col("label").cast("long").alias("used"))


def numbered(sequences: DataFrame, staging: str) -> DataFrame:
    """Add ``position``, each dataset's place (from 1) by name.

    Names are split into ranges, counted and numbered range by range, so no task orders
    them all; only one count per range reaches the driver.
    """
    ranged = sequences.repartitionByRange("datasetname").withColumn("part", F.spark_partition_id())
    ranged.write.parquet(staging)
    stored = sequences.sparkSession.read.schema(ranged.schema).parquet(staging)
    before, starts = 0, [F.lit(-1), F.lit(0)]
    for row in stored.groupBy("part").count().orderBy("part").collect():
        starts += [F.lit(row["part"]), F.lit(before)]
        before += row["count"]
    place = F.row_number().over(Window.partitionBy("part").orderBy("datasetname"))
    return stored.withColumn("position", place + F.create_map(*starts)[F.col("part")]).drop("part")


def score_usage(model: RandomForestClassificationModel, sequences: DataFrame, at: date) -> DataFrame:
    """Forecast next-week use of any datasets, whether or not the model was fitted on them.

    Returns ``datasetname``, ``week`` (= at + 7 days), ``p_used`` (probability of use) and
    ``used`` (1 when ``p_used >= 0.5``). Sequences must be as long as those fitted on.
    """
    last_weeks = F.slice("sequence", 2, model.numFeatures)
    pred = model.transform(sequences.select("datasetname", _features(last_weeks)))
    p = _chance(pred)
    return pred.select("datasetname", F.lit(at + timedelta(days=7)).cast("date").alias("week"), p.alias("p_used"),
                       F.when(p >= 0.5, 1).otherwise(0).cast("long").alias("used"))


def forecast_usage(sequences: DataFrame, at: date, trees: int = 300, seed: int = 7,
                   max_depth: int = 10) -> DataFrame:
    """Fit on all ``usage_sequences`` rows and forecast the same datasets (see ``score_usage``).

    Fewer than two weeks of history give no forecast; sequences of unequal length are an error.
    """
    r = sequences.agg(F.min(F.size("sequence")).alias("least"), F.max(F.size("sequence")).alias("most")).first()
    if r.most is None or r.most < 2:
        return sequences.select("datasetname", F.lit(at + timedelta(days=7)).cast("date").alias("week"),
                                F.lit(None).cast("double").alias("p_used"),
                                F.lit(None).cast("long").alias("used")).limit(0)
    if r.least != r.most:
        raise ValueError(f"usage sequences must cover the same weeks, found {r.least} to {r.most}")
    return score_usage(fit_usage(sequences, trees, seed, max_depth), sequences, at)


def upsert_forecast_week(grid: DataFrame, forecast: DataFrame) -> DataFrame:
    """Add the forecast week to a weekly usage table: new (dataset, week) keys get
    ``n_tasks`` 0, existing rows keep their counts."""
    new = forecast.select("datasetname", "week", F.lit(0).cast("long").alias("n_tasks"))
    return grid.unionByName(new.join(grid.select("datasetname", "week"), ["datasetname", "week"], "left_anti"))
