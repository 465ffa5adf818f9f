import pytest

from linecast.plans import scoring
from linecast.plans.reference_sql import statement

from compare import assert_same

QUERIES = [
    ("expected_value", scoring.expected_value_query),
    ("bet_ledger", scoring.bet_ledger_query),
    ("backtest_summary", scoring.backtest_summary_query),
    ("threshold_sweep", scoring.threshold_sweep_query),
    ("walk_forward_summary", scoring.walk_forward_summary_query),
    ("best_threshold_per_season", scoring.best_threshold_per_season_query),
    ("bankroll_curve", scoring.bankroll_curve_query),
    ("line_shopping_backtest", scoring.line_shopping_backtest_query),
    ("accuracy_base_rate", scoring.accuracy_base_rate_query),
    ("roc_auc", scoring.roc_auc_query),
    ("brier_score", scoring.brier_score_query),
    ("season_model_metrics", scoring.season_model_metrics_query),
    ("calibration_curve", scoring.calibration_curve_query),
    ("probability_histogram", scoring.probability_histogram_query),
    ("probability_density", scoring.probability_density_query),
]


@pytest.mark.parametrize("name,query", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, query):
    root = request.getfixturevalue(which)
    n = assert_same(query(spark, root), root, statement(name))
    assert n > 0
