"""The modelling jobs from end to end on the smallest exports, with small forests."""

import pytest
from churnlens.plans import modelling, staging


def test_account_models(spark, small_dir):
    profile = modelling.modeling_frame_profile(spark, small_dir).collect()
    assert sum(r.role == "numeric" for r in profile) == 63
    rows = {r.experiment: r for r in modelling.account_churn_experiments(spark, small_dir).collect()}
    assert {e: rows[e].feature_count for e in ("logreg_all", "logreg_no_leakage", "majority_baseline")} == {"logreg_all": 63, "logreg_no_leakage": 50, "majority_baseline": 0}
    assert set(rows) == {"logreg_all", "logreg_no_leakage", "logreg_pruned", "forest_pruned", "LogReg_Base", "LogReg_ROS", "LogReg_SMOTE", "RF_ROS", "RF_SMOTE", "majority_baseline"}
    assert rows["majority_baseline"].roc_auc == 0.5 and rows["majority_baseline"].accuracy == modelling.majority_baseline(spark, small_dir).first().accuracy
    compared = modelling.model_comparison(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in compared] == [1, 2, 3, 4, 5] and all(a.roc_auc >= b.roc_auc for a, b in zip(compared, compared[1:]))
    assert all(r.roc_auc == pytest.approx(rows[r.model].roc_auc) for r in compared)


def test_rankings_follow_the_fitted_models(spark, small_dir):
    weights = dict(modelling._logistic(spark, small_dir).coefficients())
    ranked = modelling.coefficient_ranking(spark, small_dir).collect()
    lists = {name: [r.feature for r in sorted(ranked, key=lambda r: r["rank"]) if r.ranking == name] for name in ("magnitude", "highest", "lowest")}
    assert lists["magnitude"] == sorted(weights, key=lambda f: (-abs(weights[f]), f))[:15]
    assert lists["highest"] == sorted(weights, key=lambda f: (-weights[f], f))[:10] and lists["lowest"] == sorted(weights, key=lambda f: (weights[f], f))[:10]
    shares = [r.importance for r in modelling.importance_ranking(spark, small_dir).orderBy("rank").collect()]
    assert shares == sorted(shares, reverse=True) and 0 < sum(shares) <= 1 + 1e-9


def test_subscription_models(spark, small_dir):
    rows = {r.experiment: r for r in modelling.subscription_churn_experiments(spark, small_dir).collect()}
    assert {e: r.feature_count for e, r in rows.items()} == {"logreg": 52, "forest": 52, "majority_baseline": 0}
    assert rows["logreg"].roc_auc > 0.5


def test_staging_job_publishes_its_tables(spark, small_dir):
    wide = staging.staging_build(spark, small_dir)
    assert len(wide.columns) == 42 and spark.table("analytical_customer_base").count() == wide.count()
    assert spark.table("typed_accounts").count() == staging.typed_accounts(spark, small_dir).count()


def test_resampled_rows_are_made_once(spark, small_dir, monkeypatch):
    """Every fit reads its rows several times, so it must not search for neighbours or draw rows again."""
    seen, fit = [], modelling.fit_forest
    monkeypatch.setattr(modelling, "fit_forest", lambda train, *args, **known: seen.append(train) or fit(train, *args, **known))
    monkeypatch.setattr(modelling, "_MEMO", {k: v for k, v in modelling._MEMO.items() if k[2] != "comparison"})
    assert modelling.model_comparison(spark, small_dir).count() == 5
    assert len(seen) == 2 and not any("Join" in train._jdf.queryExecution().analyzed().toString() for train in seen)
