"""Churn jobs: joined extract, profiles, features, model training, evaluation, search and batch scoring."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleanse import number_from_text
from tessera.operators import features as feat
from tessera.operators import models, profile
from tessera.session import checkpoint_root, work_dir
from tessera.sources.tables import Tables

log = logging.getLogger(__name__)

KEY = "customerID"
LABEL = "churn"
PROFILE_EXTRA = ["Name", "AccountCreation", "email", "Age"]


def join_subscribers(subscribers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Subscriber contract extract joined to profiles on customerID (exact match); unmatched rows on either side drop out."""
    return subscribers.join(profiles, KEY, "inner")


def save_once(df: DataFrame, path: str) -> DataFrame:
    """Create the table only when absent; a rerun leaves the earlier rows as they are."""
    df.write.mode("ignore").parquet(path)
    return df.sparkSession.read.parquet(path)


def subscriber_joined(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return save_once(join_subscribers(t.subscribers, t.subscriber_profiles), target or work_dir(spark, "subscribers-joined"))


def save_named(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Save ``df`` in ``folder`` as the named table ``name``, in place of an earlier one, and return that table."""
    df.write.mode("overwrite").option("path", f"{folder}/{name}").saveAsTable(name)
    return df.sparkSession.table(name)


def subscriber_table_tasks(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Cleanse the contracts into the table ``customer_contract``, then join it with the profiles into ``customers_table``.

    Both tables are read and saved by name; their files are in ``folder``.  Contracts whose total isn't a finite number are dropped.
    """
    t, place = Tables(spark, root), folder or work_dir(spark, "subscriber-tables")
    total = number_from_text("totalCharges")
    finite = F.when(F.abs(total) < float("inf"), total)
    contracts = t.subscribers.withColumn("totalCharges", finite).withColumnRenamed("churnString", LABEL)
    save_named(contracts.where("totalCharges is not null"), "customer_contract", place)
    t.subscriber_profiles.createOrReplaceTempView("subscriber_profiles")
    joined = join_subscribers(spark.table("customer_contract"), spark.table("subscriber_profiles"))
    return save_named(joined, "customers_table", place)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile(Tables(spark, root).subscribers, tiebreak=[KEY])


def distributions(spark: SparkSession, root: str) -> DataFrame:
    return profile.histograms(Tables(spark, root).subscribers, "tenure", "monthlyCharges", bins=10)


def _numeric_churn(subscribers: DataFrame) -> DataFrame:
    label = F.when(F.col("churnString") == "Yes", 1).when(F.col("churnString") == "No", 0)
    return subscribers.select(
        "seniorCitizen", "tenure", "monthlyCharges",
        number_from_text("totalCharges").alias("totalCharges"), label.alias("churn"),
    )


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    cols = ["seniorCitizen", "tenure", "monthlyCharges", "totalCharges", "churn"]
    return profile.correlations(_numeric_churn(Tables(spark, root).subscribers), cols)


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    subs = Tables(spark, root).subscribers.select(KEY, "monthlyCharges", number_from_text("totalCharges").alias("totalCharges"))
    return profile.impute_mean(subs, ["monthlyCharges", "totalCharges"])


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    return profile.impute_mode(Tables(spark, root).subscribers.select(KEY, "gender"), ["gender"])


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    return feat.index_values(Tables(spark, root).subscribers, "paymentMethod")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    subs = Tables(spark, root).subscribers
    return feat.assemble_features(
        subs, ["contract", "internetService", "paymentMethod"], ["tenure", "monthlyCharges", "seniorCitizen"], key=KEY
    )


def churn_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready subscriber rows shared by the churn jobs: dummies, 0/1 churn, clean names, no missing values."""
    return feat.churn_feature_table(Tables(spark, root).subscribers)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return feat.hash_split(churn_feature_table(spark, root), KEY, train_share=0.7, seed=2018)


def train_churn_model(table: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame, dict]:
    """Fit logistic regression (at most 10 iterations) on the train split, save it, score the test split."""
    checkpoint_root(table.sparkSession)
    split = feat.with_split(table, KEY).checkpoint(eager=True)
    train = split.where("split = 'train'")
    test = split.where("split = 'test'")
    cols = models.feature_columns(table, KEY, LABEL)
    model = models.churn_pipeline(cols, LABEL, models.logistic(max_iter=10)).fit(train)
    model.write().overwrite().save(model_path)
    scored = models.score(model, test, KEY, keep=[LABEL])
    metrics = models.confusion(scored, LABEL, "prediction").first().asDict()
    metrics["auc"] = models.exact_auc(scored, LABEL, "probability").first()["auc"]
    log.info("churn model test metrics: %s", metrics)
    return model, scored.select(KEY, LABEL, "prediction", "probability"), metrics


def churn_logistic(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    _, scored, _ = train_churn_model(churn_feature_table(spark, root), model_path or work_dir(spark, "churn-model"))
    return scored


def rule_predictions(table: DataFrame) -> DataFrame:
    """Baseline predictions: month-to-month contract and tenure under a year."""
    rule = (F.col("contract_Month-to-month") == 1) & (F.col("tenure") < 12)
    return table.select(F.col(LABEL).alias("label"), F.when(rule, 1).otherwise(0).alias("prediction"))


def accuracy_f1(spark: SparkSession, root: str) -> DataFrame:
    return models.confusion(rule_predictions(churn_feature_table(spark, root)), "label", "prediction")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    table = churn_feature_table(spark, root)
    scored = table.select(F.col(LABEL).alias("label"), (F.col("monthlyCharges") / (F.col("tenure") + 1)).alias("score"))
    return models.exact_auc(scored, "label", "score")


def churn_model_search(spark: SparkSession, root: str, budget_seconds: float = 300.0, model_path: str | None = None) -> DataFrame:
    """Trials of several classifier families ranked by validation F1 of class 1; the best model is saved."""
    t = Tables(spark, root)
    joined = join_subscribers(t.subscribers, t.subscriber_profiles)
    checkpoint_root(spark)
    # Every trial reads these rows again: materialise them once and cut the lineage.
    table = feat.churn_feature_table(joined, exclude=PROFILE_EXTRA).checkpoint(eager=True)
    train = feat.with_split(table, KEY).where("split = 'train'").drop("split")
    inner = feat.with_split(train, KEY, train_share=0.8, seed=7)
    fit_rows = inner.where("split = 'train'").drop("split").cache()
    valid_rows = inner.where("split = 'test'").drop("split").cache()
    cols = models.feature_columns(table, KEY, LABEL)
    trials = models.model_search(fit_rows, valid_rows, KEY, LABEL, cols, budget_seconds=budget_seconds)
    best = models.best_trial(trials)
    if best is not None:
        best.model.write().overwrite().save(model_path or work_dir(spark, "churn-best-model"))
    rows = [(tr.trial_id, tr.family, tr.f1_validation, best is not None and tr.trial_id == best.trial_id) for tr in trials]
    fit_rows.unpersist()
    valid_rows.unpersist()
    return spark.createDataFrame(rows, "trial_id int, family string, f1_validation double, is_best boolean")


def batch_score(table: DataFrame, model_path: str, target: str | None = None) -> DataFrame:
    """Load a saved pipeline and score every row on the executors; rows keep their customerID."""
    model = PipelineModel.load(model_path)
    scored = models.score(model, table, KEY)
    if target:
        scored.write.mode("errorifexists").parquet(target)
        return table.sparkSession.read.parquet(target)
    return scored


def churn_batch_score(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    table = churn_feature_table(spark, root)
    if model_path is None:
        model_path = work_dir(spark, "churn-model")
        train_churn_model(table, model_path)
    return batch_score(table, model_path, work_dir(spark, "churn-scores"))
