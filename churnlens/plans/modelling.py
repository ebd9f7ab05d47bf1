"""Feature, testing and modelling jobs for account and subscription churn.

The account modelling frame (account table, 29 features, target and segments) is written
once to shared storage and read back, so every later step starts from a short lineage.
One stratified split of it is shared by every model; resampling only ever touches the
training rows.  Fitted models are kept per session and input folder, so reports that need
the same model (metrics, confusion matrix, coefficients) fit it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.operators import analytics as A
from churnlens.operators import evaluation as EV
from churnlens.operators import features as FE
from churnlens.operators import selection as SEL
from churnlens.operators import stats as ST
from churnlens.operators.frames import union_all
from churnlens.operators.models import fit_forest, fit_logistic
from churnlens.operators.sampling import (
    MedianImputer, class_weights as class_weights_op, group_disjoint_split, random_oversample, smote, stratified_split,
)
from churnlens.operators.tuning import choose_model
from churnlens.plans.tables import account_table, subscription_table
from churnlens.schemas import TABLES
from churnlens.session import ensure_checkpoint_dir, new_run_dir
from churnlens.sources.sinks import publish

LABEL = "target_churn"
SUB_LABEL = "target_churn_subscription"
_MEMO: dict[tuple, tuple[object, object]] = {}


def _input_version(spark: SparkSession, source_dir: str) -> tuple:
    """Path, length and modification time of every input file, from a listing without contents."""
    paths = [f"{source_dir.rstrip('/')}/{table}.parquet" for table in TABLES]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", F.unix_micros("modificationTime"))
    return tuple(sorted(tuple(f) for f in files.collect()))


def _memo(spark: SparkSession, source_dir: str, name: str, build):
    """What ``build`` returned for the input files as they are now; built anew once they change."""
    key, version = (spark.sparkContext.applicationId, source_dir.rstrip("/"), name), _input_version(spark, source_dir)
    if key not in _MEMO or _MEMO[key][0] != version:
        _MEMO[key] = (version, build())
    return _MEMO[key][1]


# ------------------------------------------------------------------------- features


def account_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.account_features(account_table(spark, source_dir))


def subscription_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.subscription_features(subscription_table(spark, source_dir))


def _account_feature_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return FE.with_account_features(account_table(spark, source_dir))


def feature_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    acc = FE.account_features(account_table(spark, source_dir))
    sub = FE.subscription_features(subscription_table(spark, source_dir))
    return FE.feature_quality({
        "account": (acc, list(FE.ACCOUNT_FEATURES)),
        "subscription": (sub, list(FE.SUBSCRIPTION_FEATURES)),
    })


def bounded_rate_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    acc = FE.account_features(account_table(spark, source_dir))
    sub = FE.subscription_features(subscription_table(spark, source_dir))
    return FE.bounded_checks({
        "account": (acc, list(FE.ACCOUNT_RATE_FEATURES)),
        "subscription": (sub, list(FE.SUBSCRIPTION_RATE_FEATURES)),
    })


# ------------------------------------------------------------------------- tests


def mann_whitney_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    return ST.mann_whitney(account_features(spark, source_dir), ST.MANN_WHITNEY_FEATURES, LABEL)


def chi_square_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    return ST.chi_square(account_features(spark, source_dir), ST.CHI_SQUARE_FLAGS, LABEL)


def significance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    feats = account_features(spark, source_dir)
    return ST.significance_summary(
        ST.mann_whitney(feats, ST.MANN_WHITNEY_FEATURES, LABEL),
        ST.chi_square(feats, ST.CHI_SQUARE_FLAGS, LABEL),
    )


def adjusted_churn_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account flag's odds ratio for churn, crude and among accounts of the same kind."""
    alike = ["industry", "country", "referral_source", "plan_tier"]
    return ST.adjusted_odds(_account_feature_frame(spark, source_dir), ST.CHI_SQUARE_FLAGS, LABEL, alike)


# ------------------------------------------------------------------------- account frame


def modelling_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account table, features, target and segments, written once and read back."""
    def build():
        frame = A.account_segments(
            _account_feature_frame(spark, source_dir),
            keep=[c for c in _account_feature_frame(spark, source_dir).columns if c != "account_id"],
        )
        ordered = list(account_table(spark, source_dir).columns) + list(FE.ACCOUNT_FEATURES) + [LABEL] + [
            c for c, _ in A.SEGMENT_SOURCES]
        return publish(frame.select(ordered), "account_modelling_frame", new_run_dir(spark, "account_modelling"))
    return _memo(spark, source_dir, "frame", build)


def candidates(frame: DataFrame) -> list[str]:
    return SEL.numeric_candidates(frame.schema, SEL.ACCOUNT_EXCLUDED)


def modeling_frame_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return SEL.modeling_frame_profile(modelling_frame(spark, source_dir))


def _selection(spark, source_dir):
    frame = modelling_frame(spark, source_dir)
    return _memo(spark, source_dir, "selection", lambda: SEL.select_features(frame, candidates(frame)))


def feature_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.createDataFrame(_selection(spark, source_dir), "column_name string, position int, status string")


def kept(spark, source_dir) -> list[str]:
    return [c for c, _, s in _selection(spark, source_dir) if s == "kept"]


def split_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The modelling frame with numeric candidates as doubles and a shared split column."""
    def build():
        frame = modelling_frame(spark, source_dir)
        numeric = SEL.as_numeric(frame, candidates(frame))
        return publish(stratified_split(numeric, LABEL, "account_id"), "account_split",
                       new_run_dir(spark, "account_modelling"))
    return _memo(spark, source_dir, "split", build)


def _train(spark, source_dir):
    return split_frame(spark, source_dir).where(F.col("split") == "train")


def _test(spark, source_dir):
    return split_frame(spark, source_dir).where(F.col("split") == "test")


def stratified_split_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_frame(spark, source_dir).select("account_id", LABEL, "split")


def account_disjoint_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions split for training and testing with no account on both sides."""
    table = subscription_table(spark, source_dir).select("subscription_id", "account_id", SUB_LABEL)
    return group_disjoint_split(table, SUB_LABEL, "account_id")


def log_transform_skewness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strongly skewed account features before and after their logarithm, interactions included."""
    chosen = kept(spark, source_dir)
    frame = SEL.as_numeric(modelling_frame(spark, source_dir), candidates(modelling_frame(spark, source_dir)))
    made = FE.interaction_ratios(chosen)
    return FE.log_skewness(frame.withColumns(made), [*chosen, *made])


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return class_weights_op(_train(spark, source_dir), LABEL)


def median_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    frame = modelling_frame(spark, source_dir)
    return MedianImputer.fit(_train(spark, source_dir), candidates(frame)).to_frame(spark)


def random_oversample_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return random_oversample(_train(spark, source_dir), LABEL, "account_id").select("account_id", LABEL, "copy")


def _enriched(spark, source_dir):
    """Split frame plus features derived from the pruned ones, measured on training rows."""
    def build():
        enrichment = FE.fit_enrichment(_train(spark, source_dir), kept(spark, source_dir), LABEL)
        df = enrichment.transform(split_frame(spark, source_dir))
        return publish(df, "account_enriched", new_run_dir(spark, "account_modelling")), enrichment.features
    return _memo(spark, source_dir, "enriched", build)


def account_enriched_features(spark: SparkSession, source_dir: str) -> DataFrame:
    df, feats = _enriched(spark, source_dir)
    return df.select("account_id", *feats, LABEL)


def _smote_rows(spark, source_dir, features):
    train = _train_of(_enriched(spark, source_dir)[0])
    filled = MedianImputer.fit(train, features).transform(train)
    return smote(filled, features, LABEL, "account_id")


def _train_of(df):
    return df.where(F.col("split") == "train")


def smote_oversample(spark: SparkSession, source_dir: str) -> DataFrame:
    _, feats = _enriched(spark, source_dir)
    return _smote_rows(spark, source_dir, feats)


# ------------------------------------------------------------------------- models


def _logistic(spark, source_dir):
    return _memo(spark, source_dir, "logistic",
                 lambda: fit_logistic(_train(spark, source_dir), kept(spark, source_dir), LABEL))


def _forest(spark, source_dir):
    return _memo(spark, source_dir, "forest",
                 lambda: fit_forest(_train(spark, source_dir), kept(spark, source_dir), LABEL))


def _scored(spark, source_dir, which: str) -> DataFrame:
    model = _logistic(spark, source_dir) if which == "logistic" else _forest(spark, source_dir)
    return model.score(_test(spark, source_dir), keep=["account_id", LABEL])


def logistic_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scored(spark, source_dir, "logistic")


def forest_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return _scored(spark, source_dir, "forest")


def _both_scored(spark, source_dir) -> DataFrame:
    return union_all([
        _scored(spark, source_dir, m).withColumn("model", F.lit(m)) for m in ("logistic", "forest")
    ])


def binary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return EV.binary_metrics(_both_scored(spark, source_dir), LABEL)


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return EV.confusion_matrix(_both_scored(spark, source_dir), LABEL)


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return EV.classification_report(_both_scored(spark, source_dir), LABEL)


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    return EV.threshold_sweep(_scored(spark, source_dir, "logistic"), LABEL)


def majority_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    return EV.majority_baseline(_test(spark, source_dir), LABEL)


def coefficient_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    pairs = _logistic(spark, source_dir).coefficients()
    return EV.ranking_frame(spark, pairs, "coefficient",
                            [("magnitude", 15, "abs_desc"), ("highest", 10, "desc"), ("lowest", 10, "asc")])


def churn_risk_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account's churn probability with the three measures that raise it most."""
    return _logistic(spark, source_dir).reasons(split_frame(spark, source_dir), ["account_id"])


def importance_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    pairs = _forest(spark, source_dir).importances()
    return EV.ranking_frame(spark, pairs, "importance", [("importance", 15, "desc")]).select(
        "rank", "feature", "importance")


def tuned_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Choose a churn model and its cut-off on the training accounts and judge it once on the others."""
    return choose_model(_train(spark, source_dir), _test(spark, source_dir), kept(spark, source_dir), LABEL, "account_id",
                        new_run_dir(spark, "tuned_churn_model"))


def _comparison_scores(spark, source_dir) -> DataFrame:
    """Scores of the five resampling experiments on the shared untouched test rows."""
    def build():
        df, feats = _enriched(spark, source_dir)
        train, test = _train_of(df), df.where(F.col("split") == "test")
        imputer = MedianImputer.fit(train, feats)
        filled = imputer.transform(train)
        # Every fit reads its rows several times, so resampled rows are made once and kept.
        ensure_checkpoint_dir(spark)
        ros = random_oversample(train, LABEL, "account_id").select(*feats, LABEL).checkpoint(eager=True)
        synthetic = smote(filled, feats, LABEL, "account_id")
        smote_train = filled.select(*feats, LABEL).unionByName(synthetic.select(*feats, LABEL)).checkpoint(eager=True)
        ros_imputer, smote_imputer = MedianImputer.fit(ros, feats), MedianImputer.fit(smote_train, feats)
        models = {
            "LogReg_Base": fit_logistic(train, feats, LABEL, imputer=imputer),
            "LogReg_ROS": fit_logistic(ros, feats, LABEL, weighted=False, imputer=ros_imputer),
            "LogReg_SMOTE": fit_logistic(smote_train, feats, LABEL, weighted=False, imputer=smote_imputer),
            "RF_ROS": fit_forest(ros, feats, LABEL, weighted=False, imputer=ros_imputer),
            "RF_SMOTE": fit_forest(smote_train, feats, LABEL, weighted=False, imputer=smote_imputer),
        }
        scored = union_all([
            m.score(test, keep=[LABEL]).withColumn("model", F.lit(name)) for name, m in models.items()
        ])
        return publish(scored, "resampling_scores", new_run_dir(spark, "account_modelling")), len(feats)
    return _memo(spark, source_dir, "comparison", build)


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    scored, _ = _comparison_scores(spark, source_dir)
    metrics = EV.binary_metrics(scored, LABEL)
    # Five rows, one per model.
    w = Window.orderBy(F.desc_nulls_last("roc_auc"), F.asc("model"))
    return metrics.withColumn("rank", F.row_number().over(w))


def _experiment_rows(metrics: DataFrame, names: dict[str, tuple[str, int]]) -> DataFrame:
    mapping = metrics.sparkSession.createDataFrame(
        [(m, e, n) for m, (e, n) in names.items()], "model string, experiment string, feature_count int")
    return metrics.join(F.broadcast(mapping), "model").select(
        "experiment", "feature_count", "accuracy", "precision", "recall", "f1", "roc_auc")


def _baseline_row(test: DataFrame, label: str) -> DataFrame:
    """Metrics of always predicting the commoner test class, with every score tied."""
    majority = EV.majority_baseline(test, label).select("majority_class")
    constant = test.select(label).withColumn("_one", F.lit(1)).join(
        F.broadcast(majority.withColumn("_one", F.lit(1))), "_one"
    ).select(label, F.lit(0.5).alias("probability"), F.col("majority_class").alias("prediction"),
             F.lit("majority_baseline").alias("model"))
    return _experiment_rows(EV.binary_metrics(constant, label), {"majority_baseline": ("majority_baseline", 0)})


def account_churn_experiments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account modelling job: logistic on all, leakage-free and pruned features, a pruned
    forest, the five resampling models on the enriched features, and the majority baseline."""
    frame = modelling_frame(spark, source_dir)
    all_feats = candidates(frame)
    no_leak = SEL.leakage_free(all_feats)
    pruned = kept(spark, source_dir)
    train, test = _train(spark, source_dir), _test(spark, source_dir)
    fits = {
        "logreg_all": (fit_logistic(train, all_feats, LABEL), len(all_feats)),
        "logreg_no_leakage": (fit_logistic(train, no_leak, LABEL), len(no_leak)),
        "logreg_pruned": (_logistic(spark, source_dir), len(pruned)),
        "forest_pruned": (_forest(spark, source_dir), len(pruned)),
    }
    scored = union_all([
        m.score(test, keep=[LABEL]).withColumn("model", F.lit(name)) for name, (m, _) in fits.items()
    ])
    rows = _experiment_rows(EV.binary_metrics(scored, LABEL), {k: (k, n) for k, (_, n) in fits.items()})
    comp, n_enriched = _comparison_scores(spark, source_dir)
    comp_rows = _experiment_rows(
        EV.binary_metrics(comp, LABEL),
        {m: (m, n_enriched) for m in ("LogReg_Base", "LogReg_ROS", "LogReg_SMOTE", "RF_ROS", "RF_SMOTE")},
    )
    return union_all([rows, comp_rows, _baseline_row(test, LABEL)])


def subscription_churn_experiments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription modelling job: logistic and forest on the numeric subscription
    features, one stratified split, and the majority baseline."""
    table = FE.with_subscription_features(subscription_table(spark, source_dir))
    run_dir = new_run_dir(spark, "subscription_modelling")
    table = publish(table, "subscription_feature_table", run_dir)
    feats = SEL.numeric_candidates(table.schema, SEL.SUBSCRIPTION_EXCLUDED)
    numeric = SEL.as_numeric(table, feats)
    split = publish(stratified_split(numeric, SUB_LABEL, "subscription_id"), "subscription_split", run_dir)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    fits = {
        "logreg": fit_logistic(train, feats, SUB_LABEL),
        "forest": fit_forest(train, feats, SUB_LABEL),
    }
    scored = union_all([
        m.score(test, keep=[SUB_LABEL]).withColumn("model", F.lit(name)) for name, m in fits.items()
    ])
    rows = _experiment_rows(EV.binary_metrics(scored, SUB_LABEL), {k: (k, len(feats)) for k in fits})
    return union_all([rows, _baseline_row(test, SUB_LABEL)])
