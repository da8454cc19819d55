"""Category suggestions for products whose type excludes them from every export.

A multinomial naive Bayes model is trained on the tokenized names and descriptions of products
whose type exactly matches a category code. It trains in one pass and has a fixed size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    concat_ws,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from lotledger.functions.holdout import TEST, TRAIN, holdout_split
from lotledger.functions.products import exact_category
from lotledger.rules.catalogue import MASTER_KEY
from lotledger.rules.templates import CATEGORIES
from lotledger.sinks.models import load_model, save_model
from lotledger.workspace import materialize_with_metrics

UNLABELLED = "unlabelled"
_NUM_HASH_FEATURES = 2**15


def _tokenize() -> Column:
    text = lower(concat_ws(" ", "nom_du_produit", "description"))
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def _build_examples(master: DataFrame) -> DataFrame:
    label = exact_category(col("type_de_produit"))
    split = when(isnull("label"), UNLABELLED).otherwise(holdout_split(MASTER_KEY))
    return (
        master.filter(isnotnull("nom_du_produit"))
        .select(MASTER_KEY, label.alias("label"), _tokenize().alias("words"))
        .withColumn("split", split)
    )


def _score_examples(examples_df: DataFrame, model: PipelineModel) -> DataFrame:
    labels = lit(model.stages[0].labels)
    return model.transform(examples_df).select(
        MASTER_KEY,
        "label",
        "split",
        get(labels, col("prediction").cast("int")).alias("predicted"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def train_category_model(master: DataFrame, model_folder: str) -> DataFrame:
    """Train and save the model, and return a prediction for every product with a name.

    The saved metrics include holdout accuracy and a majority-class baseline. If the training set
    is empty, no model is saved and every product gets the same default prediction.
    """
    examples_df = _build_examples(master)
    train_df = examples_df.filter(col("split") == TRAIN)
    if train_df.isEmpty():
        default_prediction = {
            "predicted": lit(CATEGORIES[0]),
            "confidence": lit(1 / len(CATEGORIES)),
        }
        return examples_df.drop("words").withColumns(default_prediction)
    stages = [
        StringIndexer(inputCol="label", outputCol="target", handleInvalid="keep"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="target", smoothing=0.1),
    ]
    model = Pipeline(stages=stages).fit(train_df)

    def compute_accuracy(prediction: Column | str) -> Column:
        return avg(
            when(col("split") == TEST, (col("label") == prediction).cast("double"))
        )

    majority_label = model.stages[0].labels[0]
    scored_df, metrics = materialize_with_metrics(
        _score_examples(examples_df, model),
        test_rows=count_if(col("split") == TEST),
        test_accuracy=compute_accuracy(col("predicted")),
        baseline_accuracy=compute_accuracy(majority_label),
    )
    save_model(master.sparkSession, model_folder, model, metrics)
    return scored_df


def suggest_categories(master: DataFrame, model_folder: str) -> DataFrame:
    """Predict categories with the saved model, without retraining."""
    return _score_examples(
        _build_examples(master),
        load_model(master.sparkSession, model_folder, PipelineModel),
    )
