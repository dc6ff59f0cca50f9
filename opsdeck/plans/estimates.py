"""Point-estimate suggestions for unestimated issues.

Features come only from the issue itself and its team: the team, the first
word of the title (issue titles start with the kind of work, such as
"cleanup", "sync" or "renewal", which shifts the size within every team) and
the priority.  The model is multiplicative: the team's mean estimate, times a
per-word factor ``(sum of estimates + k) / (sum of team means + k)`` over
training issues with that first word, times a per-priority factor fitted the
same way on what team and word leave unexplained; ``k`` shrinks rare values
toward 1.  The raw value is snapped to the nearest value of the point scale.
Fitting is three grouped aggregates, so it scales with the issue table; the
fitted tables hold one row per team, word and priority.

``evaluate_estimates`` holds out a random 20% of estimated issues and reports
the model's mean absolute error next to the team-median baseline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tracker import live_issues

POINT_SCALE = [0.0, 1.0, 2.0, 3.0, 5.0, 8.0]


def issue_features(tracker_issues: DataFrame) -> DataFrame:
    """Live issues with team, first title word and their (possibly NULL) estimate."""
    first_word = F.lower(F.get(F.split(F.trim(F.coalesce("title", F.lit(""))), r"\s+"), 0))
    return live_issues(tracker_issues).select("id", "estimate", "team_id", "priority",
                                              first_word.alias("first_word"))


@dataclass
class EstimateModel:
    team_means: DataFrame
    word_factors: DataFrame
    priority_factors: DataFrame
    overall_mean: Column


def _factor(rows: DataFrame, key: str, base: str, name: str, shrink: float) -> DataFrame:
    return rows.groupBy(key).agg(
        ((F.sum("estimate") + F.lit(shrink)) / (F.sum(base) + F.lit(shrink))).alias(name))


def fit(labeled: DataFrame, shrink: float = 5.0) -> EstimateModel:
    teams = labeled.groupBy("team_id").agg(F.avg("estimate").alias("team_mean"))
    with_mean = labeled.join(teams, "team_id")
    words = _factor(with_mean, "first_word", "team_mean", "word_factor", shrink)
    with_word = with_mean.join(words, "first_word").withColumn("_base", F.col("team_mean") * F.col("word_factor"))
    priorities = _factor(with_word, "priority", "_base", "priority_factor", shrink)
    return EstimateModel(teams, words, priorities, labeled.select(F.avg("estimate")).scalar())


def snap_to_scale(c: Column) -> Column:
    """The nearest value of the point scale (ties go to the smaller value)."""
    best = F.lit(POINT_SCALE[0])
    for v in POINT_SCALE[1:]:
        best = F.when(F.abs(c - F.lit(v)) < F.abs(c - best), F.lit(v)).otherwise(best)
    return best


def predict(model: EstimateModel, rows: DataFrame) -> DataFrame:
    raw = (F.coalesce(F.col("team_mean"), model.overall_mean) * F.coalesce(F.col("word_factor"), F.lit(1.0))
           * F.coalesce(F.col("priority_factor"), F.lit(1.0)))
    return (rows.join(model.team_means, "team_id", "left").join(model.word_factors, "first_word", "left")
            .join(model.priority_factors, "priority", "left")
            .withColumn("predicted_estimate", snap_to_scale(raw)))


def team_median_baseline(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Training median of the issue's team, else the overall training median."""
    per_team = train.groupBy("team_id").agg(F.percentile_approx("estimate", 0.5, 10_000).alias("_team_median"))
    overall = train.select(F.percentile_approx("estimate", 0.5, 10_000)).scalar()
    return rows.join(per_team, "team_id", "left").withColumn(
        "baseline", F.coalesce(F.col("_team_median"), overall)).drop("_team_median")


def evaluate_estimates(tracker_issues: DataFrame, seed: int = 7, shrink: float = 5.0) -> DataFrame:
    """Held-out mean absolute error of the model and of the team-median baseline."""
    labeled = issue_features(tracker_issues).where(F.col("estimate").isNotNull())
    train, test = labeled.randomSplit([0.8, 0.2], seed=seed)
    scored = team_median_baseline(train, predict(fit(train, shrink), test))
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.avg(F.abs(F.col("predicted_estimate") - F.col("estimate"))).alias("model_mae"),
                      F.avg(F.abs(F.col("baseline") - F.col("estimate"))).alias("baseline_mae")).withColumn(
        "ratio", F.try_divide("model_mae", "baseline_mae"))


def issue_estimate_model(tracker_issues: DataFrame) -> DataFrame:
    """Suggested estimate for every unestimated live issue, trained on all estimated ones."""
    rows = issue_features(tracker_issues)
    model = fit(rows.where(F.col("estimate").isNotNull()))
    return predict(model, rows.where(F.col("estimate").isNull())).select(
        F.col("id").alias("issue_id"), "predicted_estimate")
