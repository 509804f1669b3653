"""Shared helpers for assembling feature vectors and for fitting and saving models."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit

from paged_events.storage.editions import next_version_path
from paged_events.storage.files import Location

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """The result of training a model on an earlier period and evaluating it on a later one."""

    predictions: DataFrame
    quality: Mapping[str, float | None]
    model_path: str


def assemble_features(features: Mapping[str, Column]) -> Column:
    """Assemble the features into a vector, encoding both false and null as 0."""
    return array_to_vector(
        array(
            *(coalesce(value.cast("double"), lit(0.0)) for value in features.values())
        )
    )


def fit_model(estimator: Estimator, examples: DataFrame) -> PipelineModel:
    """Fit ``estimator``. If all labels are equal, return a model that predicts that label, or 0.5 if there are none."""
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        constant = 0.5 if min_label is None else min_label
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, double({constant}) AS prediction FROM __THIS__"
                )
            ]
        )
    return PipelineModel([estimator.fit(examples)])


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    model_dir: str,
    features: Mapping[str, Column],
    metrics: Mapping,
) -> str:
    """Save the model as the next version in ``model_dir``, with a model card listing its features and metrics.

    Returns the path for `PipelineModel.load`.
    """
    version_dir = Location(spark, next_version_path(spark, model_dir))
    model_path = (version_dir / "model").uri
    model.save(model_path)
    (version_dir / "card.json").write_text(
        json.dumps({"features": list(features), "quality": dict(metrics)}, indent=1)
    )
    (version_dir / "_SUCCESS").write_text("")
    _log.info("saved a model with %s to %s", metrics, model_path)
    return model_path
