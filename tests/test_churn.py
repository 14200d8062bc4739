"""Churn jobs: statistics against DuckDB, and model behaviour on the subscriber extract."""

import pytest
from tessera.plans import churn, churn_sql
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (churn.profile_columns, churn_sql.PROFILE_COLUMNS),
    (churn.distributions, churn_sql.DISTRIBUTIONS),
    (churn.correlation_matrix, churn_sql.CORRELATION_MATRIX),
    (churn.impute_mean, churn_sql.IMPUTE_MEAN),
    (churn.impute_mode, churn_sql.IMPUTE_MODE),
    (churn.index_categories, churn_sql.INDEX_CATEGORIES),
    (churn.subscriber_joined, churn_sql.SUBSCRIBER_JOINED),
    (churn.accuracy_f1, churn_sql.ACCURACY_F1),
    (churn.roc_auc, churn_sql.ROC_AUC),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, sf):
    root = data_root(sf)
    assert_same(fn(spark, root), root, sql)


def test_saved_once(spark, scratch_dir):
    root = data_root("odd")
    target = scratch_dir + "/joined"
    first = churn.subscriber_joined(spark, root, target).count()
    other = data_root("sf0.01")
    assert churn.subscriber_joined(spark, other, target).count() == first


def test_feature_table_names_and_no_missing(spark):
    table = churn.churn_feature_table(spark, data_root("odd"))
    assert "contract_Month-to-month" in table.columns
    assert "paymentMethod_Banktransfer-automatic" in table.columns
    assert table.columns[-1] == "churn"
    assert table.na.drop().count() == table.count()
    assert set(r["churn"] for r in table.select("churn").distinct().collect()) <= {0, 1}


def test_logistic_quality_and_reload(spark, scratch_dir):
    root = data_root("sf0.1")
    table = churn.churn_feature_table(spark, root)
    _, scored, metrics = churn.train_churn_model(table, scratch_dir + "/m")
    assert metrics["auc"] >= 0.75
    labels = [r["churn"] for r in scored.select("churn").collect()]
    majority = max(labels.count(0), labels.count(1)) / len(labels)
    assert metrics["accuracy"] >= majority
    assert scored.where("(prediction = 1.0) != (probability > 0.5)").count() == 0
    again = churn.batch_score(table, scratch_dir + "/m")
    before = {r["customerID"]: r["probability"] for r in scored.collect()}
    after = {r["customerID"]: r["probability"] for r in again.collect()}
    for k, v in before.items():
        assert abs(after[k] - v) < 1e-12


def test_model_search_picks_one_best(spark, scratch_dir):
    root = data_root("sf0.01")
    trials = churn.churn_model_search(spark, root, budget_seconds=120, model_path=scratch_dir + "/best").collect()
    assert sum(t["is_best"] for t in trials) == 1
    assert {t["family"] for t in trials} >= {"logistic_regression", "random_forest", "gradient_boosted_trees"}
    best = max(t["f1_validation"] or 0 for t in trials)
    assert [t for t in trials if t["is_best"]][0]["f1_validation"] == best
