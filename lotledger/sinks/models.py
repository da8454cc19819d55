"""Persist trained models with their evaluation metrics so later runs can score without training."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import SparkSession

from lotledger import filesystem
from lotledger.sinks.versions import VersionedFolder, generate_label

logger = logging.getLogger(__name__)


def save_model(
    spark: SparkSession,
    folder: str,
    model: MLWritable,
    metrics: Mapping[str, float | None],
) -> str:
    """Publish `model` and its `metrics.json` as the folder's current version."""
    with VersionedFolder(spark, folder).new_version(generate_label("model")) as path:
        model.save(f"{path}/model")
        filesystem.write_text(spark, f"{path}/metrics.json", json.dumps(metrics))
    logger.info("stored the model in %s with %s", path, metrics)
    return path


def load_model(spark: SparkSession, folder: str, model_class: type[MLReadable]):
    """Load the current model version from `folder`."""
    version = VersionedFolder(spark, folder).current()
    if version is None:
        raise LookupError(f"{folder} holds no trained model")
    return model_class.load(f"{version.path}/model")
