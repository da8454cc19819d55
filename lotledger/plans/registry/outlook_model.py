"""Predict the probability that an absent product is registered without a reminder.

A logistic regression is trained on the products absent from the earliest snapshot, labelled by
whether they appear in the latest one. The features are the coverage rates of the product's
supplier, brand and type in the earliest snapshot, which avoids data leakage from later snapshots.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    get,
    lit,
    xxhash64,
)

from lotledger.functions.holdout import TEST, TRAIN, holdout_split
from lotledger.operators.joins import lookup_join, measure
from lotledger.plans.registry.snapshots import ListingHistory, build_listing_history
from lotledger.rules.catalogue import MASTER_KEY
from lotledger.sinks.models import load_model, save_model
from lotledger.workspace import materialize_with_metrics

PEER_GROUPS = ("nom_fournisseur", "node_name", "type_de_produit")

# Pseudo-count used to smooth each group's coverage towards the catalogue-wide mean.
_PRIOR_PRODUCTS = 4


def _build_absent_product_features(
    master: DataFrame,
    history: ListingHistory,
    feature_date: date | None,
    label_date: date | None,
) -> DataFrame:
    """Build features and labels for the products absent from the `feature_date` snapshot.

    `coverages` holds the peer group coverage rates on `feature_date`, and `registered` indicates
    whether the product is listed on `label_date`.
    """

    def is_listed(snapshot_date: date | None) -> Column:
        return coalesce(
            array_contains("listed_on", lit(snapshot_date).cast("date")), lit(False)
        )

    # Hashing treats null and '' as separate groups and keeps the shuffle keys small.
    group_keys = [xxhash64(lit(name), name).alias(name) for name in PEER_GROUPS]
    listing_flags = (
        is_listed(feature_date).alias("was_listed"),
        is_listed(label_date).alias("registered"),
    )
    products_df, catalogue_metrics = materialize_with_metrics(
        history.of_products(master).select(MASTER_KEY, *group_keys, *listing_flags),
        coverage=avg(col("was_listed").cast("double")),
    )
    # Leave-one-out: exclude the product being scored from its own peer group.
    smoothed_coverage = (
        count_if("was_listed") + _PRIOR_PRODUCTS * (catalogue_metrics["coverage"] or 0)
    ) / (count("*") - 1 + _PRIOR_PRODUCTS)
    group_coverage = measure(
        products_df.withColumn("group", explode(array(*PEER_GROUPS)))
        .groupBy("group")
        .agg(smoothed_coverage.alias("coverage"))
    )
    absent_df = products_df.filter("NOT was_listed")
    for name in PEER_GROUPS:
        coverage_lookup = group_coverage.bounding(
            group_coverage.rows.toDF(name, f"{name}_coverage")
        )
        absent_df = lookup_join(
            absent_df, coverage_lookup, [name], spread_by=MASTER_KEY
        )
    features = array(*(f"{name}_coverage" for name in PEER_GROUPS))
    return absent_df.select(MASTER_KEY, "registered", features.alias("coverages"))


def _fit_model(examples_df: DataFrame) -> LogisticRegressionModel:
    features = array_to_vector(col("coverages"))
    label = col("registered").cast("double")
    train_df = examples_df.select(features.alias("features"), label.alias("label"))
    return LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)


def _score_products(
    products_df: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add the predicted probability as `score`, using a native expression over the coefficients."""
    terms = (
        get("coverages", i) * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return products_df.withColumn("score", 1 / (1 + exp(-sum(terms) - model.intercept)))


def _compute_auc(scored_df: DataFrame) -> float:
    labelled_df = scored_df.withColumn("label", col("registered").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled_df)


def train_outlook_model(
    master: DataFrame, pages: DataFrame, model_folder: str
) -> DataFrame:
    """Train and save the model, and score every product absent from the earliest snapshot.

    The saved metrics include the ROC AUC on the test set. If the training set does not contain
    both classes, no model is trained or saved and every product scores 0.5.
    """
    history = build_listing_history(pages)
    snapshot_dates = history.snapshot_dates or [None]
    is_training = col("split") == TRAIN
    is_registered = col("registered")
    examples_df, counts = materialize_with_metrics(
        _build_absent_product_features(
            master, history, snapshot_dates[0], snapshot_dates[-1]
        ).withColumn("split", holdout_split(MASTER_KEY)),
        entered=count_if(is_training & is_registered),
        stayed_out=count_if(is_training & ~is_registered),
        test_rows=count_if(~is_training),
    )
    output_columns = [MASTER_KEY, "registered", "split", "score"]
    if not (counts["entered"] and counts["stayed_out"]):
        return examples_df.withColumn("score", lit(0.5)).select(*output_columns)
    model = _fit_model(examples_df.filter(is_training))
    scored_df = _score_products(examples_df, model)
    test_df = scored_df.filter(col("split") == TEST)
    auc = _compute_auc(test_df) if counts["test_rows"] else None
    metrics = {"test_rows": counts["test_rows"], "test_area_under_roc": auc}
    save_model(master.sparkSession, model_folder, model, metrics)
    return scored_df.select(*output_columns)


def score_absent_products(
    master: DataFrame, pages: DataFrame, model_folder: str
) -> DataFrame:
    """Load the saved model and score the products absent from the latest snapshot."""
    model = load_model(master.sparkSession, model_folder, LogisticRegressionModel)
    history = build_listing_history(pages)
    latest_date = max(history.snapshot_dates, default=None)
    absent_df = _build_absent_product_features(
        master, history, latest_date, latest_date
    )
    return _score_products(absent_df, model).select(MASTER_KEY, "score")
