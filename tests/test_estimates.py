"""The estimate model must beat the team-median baseline on held-out issues."""

import os

from opsdeck.plans.estimates import POINT_SCALE, evaluate_estimates, issue_estimate_model
from opsdeck.sources.tables import scan_table


def test_beats_team_median_baseline(spark):
    issues = scan_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "tracker_issues")
    ev = evaluate_estimates(issues).collect()[0]
    assert ev.test_rows > 500
    assert ev.model_mae <= 0.9 * ev.baseline_mae


def test_predictions_are_on_the_point_scale(spark, sf001):
    preds = issue_estimate_model(scan_table(spark, sf001, "tracker_issues")).collect()
    assert preds and all(p.predicted_estimate in POINT_SCALE for p in preds)
