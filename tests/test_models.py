"""Tests for scoring and for the share models, using row-level coordinate descent as the reference."""

import numpy as np
import pytest

from tests.builders import create_df, table, values
from walletlens.operators import elastic_net, narratives, portfolio, scoring
from walletlens.operators.elastic_net import Hyperparams
from walletlens.operators.moments import compute_moments

TRAINING_SCHEMA = "target string, entity_name string, fiscal_year int, x1 double, x2 double, x3 double, label double"
FX, TRADE = "fx_foreign_revenue", "trade_payables"


def fit_coordinate_descent(x, y, setting):
    """Fit a reference elastic net by coordinate descent and return its prediction function."""
    mean = x.mean(axis=0)
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    z, w = (x - mean) / scale, np.zeros(x.shape[1])
    l1 = setting.alpha * setting.l1_ratio
    l2 = setting.alpha * (1 - setting.l1_ratio)
    for _ in range(20_000):
        prev_w = w.copy()
        for j in range(len(w)):
            rho = z[:, j] @ (y - y.mean() - z @ w + z[:, j] * w[j]) / len(y)
            w[j] = np.sign(rho) * max(abs(rho) - l1, 0) / (1 + l2)
        if np.allclose(w, prev_w, rtol=1e-13, atol=1e-15):
            break
    return lambda rows: y.mean() + (rows - mean) / scale @ w


def create_training_df(spark, x, y, target=FX):
    """Create a training DataFrame with two fiscal years per company."""
    rows = [
        (target, f"C{n // 2:02}", n % 2, *map(float, features), float(y[n]))
        for n, features in enumerate(x)
    ]
    return create_df(spark, TRAINING_SCHEMA, rows)


def held_out(x, y, setting):
    company_ids = np.arange(len(y)) // 2
    test_masks = (company_ids == company_id for company_id in np.unique(company_ids))
    return np.concatenate(
        [
            fit_coordinate_descent(x[~mask], y[~mask], setting)(x[mask])
            for mask in test_masks
        ]
    )


def sample(seed, rows=24):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rows, 3)) @ rng.normal(size=(3, 3))
    return x, x @ rng.normal(size=3) * 0.05 + rng.normal(size=rows) * 0.05


def test_solutions_satisfy_kkt_conditions_even_with_collinear_features(spark):
    problems = {
        f"problem {seed}": sample(seed, rows=2 + seed % 9) for seed in range(300)
    }
    rows = [
        (name, "C", 0, *map(float, features), float(label))
        for name, (x, y) in problems.items()
        for features, label in zip(x, y)
    ]
    moments_grid_df = elastic_net.cross_join_hyperparams(
        compute_moments(create_df(spark, TRAINING_SCHEMA, rows)),
        elastic_net.SEARCH_GRID,
    )
    solutions = values(
        elastic_net.solve_coefficients(moments_grid_df),
        "target",
        "alpha",
        "l1_ratio",
        "w_x1",
        "w_x2",
        "w_x3",
    )

    sign_patterns = set()
    for name, alpha, l1_ratio, *weights in solutions:
        (x, y), w = problems[name], np.array(weights)
        z = (x - x.mean(axis=0)) / x.std(axis=0)
        neg_gradient = (
            z.T @ (y - y.mean() - z @ w) / len(y) - alpha * (1 - l1_ratio) * w
        )
        kkt_violation = np.where(
            w == 0,
            abs(neg_gradient) - alpha * l1_ratio,
            abs(neg_gradient - alpha * l1_ratio * np.sign(w)),
        )
        assert kkt_violation.max() < 1e-12
        sign_patterns.add(tuple(np.sign(w)))
    assert len(sign_patterns) == 27


def test_holding_out_outlier_that_is_sole_source_of_feature_variance_matches_refit(
    spark,
):
    x, y = sample(1)
    x[:, 2] = 0.1
    x[0], y[0] = (1e13, -1e13, 7), 1e6
    hyperparams = Hyperparams(0.01, 0.5)
    predictions_df = elastic_net.predict_leave_one_company_out(
        create_training_df(spark, x, y), [hyperparams]
    )
    actual = [
        prediction
        for _, _, prediction in values(
            predictions_df, "entity_name", "fiscal_year", "prediction"
        )
    ]
    assert actual[:2] == pytest.approx(
        fit_coordinate_descent(x[2:], y[2:], hyperparams)(x[:2]), rel=1e-8
    )


def test_grid_search_pools_held_out_errors_and_selects_best_hyperparams(spark):
    x, y = sample(2, rows=30)
    grid = [Hyperparams(0.0001, 0.9), Hyperparams(0.01, 0.25), Hyperparams(0.1, 0.9)]
    expected_mses = [
        np.mean((y - held_out(x, y, hyperparams)) ** 2) for hyperparams in grid
    ]
    training_df = create_training_df(spark, x, y)

    scores = values(elastic_net.evaluate_grid(training_df, grid), "alpha", "mse", "r2")
    assert np.array(scores) == pytest.approx(
        np.array(
            [
                (params.alpha, mse, 1 - mse / y.var())
                for params, mse in zip(grid, expected_mses)
            ]
        )
    )

    model = elastic_net.tune_models(training_df, grid).first()
    best_params = grid[int(np.argmin(expected_mses))]
    predicted = (
        model.intercept
        + (x - model.feature_means) / model.feature_scales @ model.coefficients
    )
    assert (model.alpha, model.l1_ratio, model.companies, model.log_space) == (
        best_params.alpha,
        best_params.l1_ratio,
        15,
        True,
    )
    assert predicted == pytest.approx(fit_coordinate_descent(x, y, best_params)(x))


def test_held_out_company_labels_do_not_leak_into_its_predictions(spark):
    x, y = sample(3)

    def predict_held_out_company(labels):
        predictions_df = elastic_net.predict_leave_one_company_out(
            create_training_df(spark, x, labels)
        )
        return values(predictions_df.filter("entity_name = 'C03'"), "prediction")

    assert predict_held_out_company(
        np.where(np.arange(len(y)) // 2 == 3, 1e12, y)
    ) == pytest.approx(predict_held_out_company(y), rel=1e-10)


def test_training_handles_constant_labels_and_single_company_targets(spark):
    constant_label_rows = [
        (TRADE, f"C{n}", 2025, float(n), 0.3, None, 0.1) for n in range(12)
    ]
    training_df = create_df(
        spark,
        TRAINING_SCHEMA,
        [*constant_label_rows, (FX, "Only", 2025, 1.0, 2.0, 3.0, -2.0)],
    )

    fitted = values(
        elastic_net.fit_models(training_df),
        "target",
        "coefficients",
        "feature_scales[1]",
        "intercept",
    )
    assert fitted == [(FX, [0.0, 0.0, 0.0], 1.0, -2.0), (TRADE, [0.0, 0.0], 1.0, 0.1)]
    assert values(
        elastic_net.tune_models(training_df), "target", "r2", "alpha", "l1_ratio"
    ) == [(TRADE, 1.0, 0.00001, 0.1)]


def test_rejects_hyperparams_without_unique_minimum():
    with pytest.raises(ValueError, match="unique"):
        Hyperparams(0.1, 1.0)


def create_constant_models(spark, **shares):
    """Fit models that predict a constant response for each target."""
    return elastic_net.fit_models(
        create_df(
            spark,
            TRAINING_SCHEMA,
            [
                (target, "C", 0, 0.0, 0.0, 0.0, share)
                for target, share in shares.items()
            ],
        )
    )


def test_wallet_requires_positive_share_and_scoring_requires_all_features(spark):
    models_df = create_constant_models(
        spark,
        trade_receivables=0.1,
        trade_payables=0.0,
        transactional_revenue=2.0,
        fx_foreign_revenue=0.0,
    )
    features = dict.fromkeys(
        ("trade_receivables", "trade_payables", "collections", "supplier_payments"), 2e6
    )
    prospects = [
        {"prospect_id": 1, **features},
        {"prospect_id": 2, "collections": 1.0, "cross_border_inflows": 0.0},
    ]
    reference_df = create_df(
        spark,
        "entity_name string, fiscal_year int, txn_count long, n_countries long",
        [("C", 0, 4, 2)],
    )

    scored_df = scoring.score_prospects(
        table(spark, "prospects", prospects), models_df, reference_df
    )
    assert values(scored_df.drop("entity_name", "pillar", "internal_zar")) == [
        (1, "trade_payables", 0.0, None, None),
        (1, "trade_receivables", 10.0, 20.0, 18.0),
        (1, "transactional_revenue", 200.0, 1.0, -1.0),
        (2, "fx_foreign_revenue", 100.0, 0.0, 0.0),
    ]


@pytest.fixture
def predictions(spark):
    schema = (
        "entity_name string, target string, pillar int, internal_zar double, predicted_share_pct double,"
        "predicted_total_wallet_zar_m double, predicted_gap_zar_m double"
    )
    rows = [
        ("Tied", "transactional_revenue", 1, 5e8, 25.0, 2000.0, 1500.0),
        ("Tied", "trade_payables", 2, 1.5e9, 50.0, 3000.0, 1500.0),
        ("Tied", "trade_receivables", 2, 1e6, -1.0, None, None),
        ("Idle", "trade_payables", 2, 0.0, 5.0, 0.0, 0.0),
        ("Negative", "trade_payables", 2, 1e6, -5.0, None, None),
    ]
    return create_df(spark, schema, rows)


def test_zero_wallet_counts_as_opportunity_but_not_toward_live_portfolio_totals(
    predictions,
):
    opportunities_df = portfolio.aggregate_opportunities(predictions)
    live_portfolio_df = portfolio.build_live_portfolio(predictions)
    assert values(opportunities_df, "entity_name", "predicted_share_pct") == [
        ("Idle", None),
        ("Tied", 40.0),
    ]
    assert values(live_portfolio_df, "entity_name", "total_gap_zar_m") == [
        ("Idle", None),
        ("Negative", None),
        ("Tied", 3000.0),
    ]


def test_ties_are_broken_by_first_target_and_lowest_pillar(predictions):
    assert values(portfolio.compute_gap_breakdown(predictions), "largest_target") == [
        None,
        "trade_payables",
        "trade_payables",
    ]
    assert values(portfolio.recommend_pillar(predictions), "entity_name", "pillar") == [
        ("Idle", 2),
        ("Tied", 1),
    ]


def test_narratives_cover_every_outcome(spark, predictions):
    clients_df = create_df(
        spark, "entity_name string", [("Tied",), ("Negative",), ("Unseen",)]
    )
    negative, tied, unseen = values(
        narratives.describe_predictions(clients_df, predictions),
        "entity_name",
        "outcome",
        "narrative",
    )
    assert (negative[1], tied[1], unseen[1]) == (
        "not_computable",
        "described",
        "no_data",
    )
    assert (
        "Negative" in negative[2]
        and "trade payables" in negative[2]
        and "Unseen" in unseen[2]
    )
    assert tied[2] == (
        "For Tied, the largest predicted gap is in trade payables: of a R3.0bn wallet the bank holds 50.0%, leaving"
        " R1.5bn. Other targets: transactional revenue, a gap of R1.5bn at a share of 25.0%. Left out because the"
        " predicted share is not positive: trade receivables."
    )
