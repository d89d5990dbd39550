"""The usage forecast learns a planted weekly pattern and scores held-out datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from conftest import data_dir
from gridlens.operators import forecast, popularity
from gridlens.plans import reports


def _grid(spark, n_datasets: int, weeks: int, offset: int = 0):
    """Made-up weekly usage: dataset i is used in week w exactly when (w + i) is even,
    so each week's use is the opposite of the week before. Every tenth dataset is never
    used, an odd but valid history."""
    rows = []
    first = date(2025, 1, 6)
    for i in range(offset, offset + n_datasets):
        for w in range(weeks):
            used = 0 if i % 10 == 0 else (1 if (w + i) % 2 == 0 else 0)
            rows.append((f"ds{i}", date.fromordinal(first.toordinal() + 7 * w), used * (1 + i % 3)))
    return spark.createDataFrame(rows, "datasetname string, week date, n_tasks long")


def test_forecast_recovers_an_alternating_pattern(spark):
    weeks = 8
    at = date.fromordinal(date(2025, 1, 6).toordinal() + 7 * weeks)
    train = popularity.usage_sequences(_grid(spark, 60, weeks), at)
    held_out = popularity.usage_sequences(_grid(spark, 30, weeks, offset=1000), at)
    fc = forecast.forecast_usage(train.unionByName(held_out), at, trees=20, seed=3, max_depth=4)
    got = fc.join(held_out.select("datasetname"), "datasetname")
    # the week after the last one is used when the last week was not (and the dataset lives)
    expect = held_out.select("datasetname", F.when(F.col("label") == 1, 0).otherwise(1).alias("exp"),
                             (F.aggregate("sequence", F.lit(0).cast("long"), lambda a, x: a + x) > 0).alias("alive"))
    j = got.join(expect, "datasetname")
    alive = j.filter("alive")
    right = alive.filter(F.col("used") == F.col("exp")).count()
    assert alive.count() > 0 and right / alive.count() >= 0.9
    assert j.filter(~F.col("alive") & (F.col("used") == 1)).count() == 0
    assert fc.filter((F.col("p_used") < 0) | (F.col("p_used") > 1)).count() == 0
    assert fc.select("week").distinct().collect()[0]["week"] == date.fromordinal(at.toordinal() + 7)


def test_forecast_needs_two_weeks(spark):
    at = date(2025, 1, 13)
    seqs = popularity.usage_sequences(_grid(spark, 5, 1), at)
    assert forecast.forecast_usage(seqs, at, trees=5).count() == 0


def test_a_model_ranks_datasets_it_was_not_fitted_on(spark):
    weeks = 8
    at = date.fromordinal(date(2025, 1, 6).toordinal() + 7 * weeks)
    fitted = popularity.usage_sequences(_grid(spark, 60, weeks), at)
    unseen = popularity.usage_sequences(_grid(spark, 40, weeks, offset=1000), at)
    scored = forecast.score_usage(forecast.fit_usage(fitted, trees=20, seed=3, max_depth=4), unseen, at)
    # the pattern goes on: use in the next week is the opposite of the last week's
    number = F.substring("datasetname", 3, 9).cast("int")
    truth = (number % 10 != 0) & ((number + weeks) % 2 == 0)
    rows = scored.select("p_used", truth.alias("used_next")).collect()
    yes, no = [r.p_used for r in rows if r.used_next], [r.p_used for r in rows if not r.used_next]
    area = sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))
    assert len(rows) == 40 and area >= 0.6


def test_held_out_datasets_are_forecast_by_a_stored_model(spark):
    rows = reports.usage_forecast_holdout(spark, data_dir("sf0.1")).collect()
    yes, no = [r.p_used for r in rows if r.used], [r.p_used for r in rows if not r.used]
    area = sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))
    assert len({r.datasetname for r in rows}) == len(rows) >= 50 and area >= 0.55
    assert sum((r.p_used - r.used) ** 2 for r in rows) / len(rows) <= 0.3


def test_positions_follow_the_names(spark, tmp_path):
    names = [f"{i * 7919 % 1000:03d}" for i in range(1000)]
    df = spark.createDataFrame([(n,) for n in names], "datasetname string")
    placed = forecast.numbered(df, str(tmp_path / "names")).collect()
    assert {r.datasetname: r.position for r in placed} == {n: i + 1 for i, n in enumerate(sorted(names))}
