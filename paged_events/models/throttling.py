"""Predict the probability that a request is throttled, using only its run's history at send time."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    posexplode,
    struct,
    try_divide,
    unix_millis,
    when,
)

from paged_events.functions import replies
from paged_events.functions.expressions import floor_div
from paged_events.functions.timestamps import MINUTE_MS
from paged_events.models.training import (
    Backtest,
    assemble_features,
    fit_model,
    save_model,
)
from paged_events.operators.keyed import deduplicate_by_key
from paged_events.operators.ordered import (
    forward_fill,
    running_sum,
    with_running_aggregates,
)
from paged_events.schemas import REQUESTS
from paged_events.storage.scratch import materialize


def backtest_throttling(
    requests: DataFrame, cutoff: datetime, model_dir: str
) -> Backtest:
    """Train a logistic regression on requests sent before ``cutoff``, score the rest, and save the model.

    The evaluation metric is the area under the ROC curve of the scored requests.
    """
    features = _build_features()
    examples = materialize(build_throttling_examples(requests))
    is_train = col("sent_at") < lit(cutoff)
    # Regularize strongly: throttling occurs in bursts, so there are fewer independent samples than rows.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.02, tol=1e-3)
    model = fit_model(estimator, examples.where(is_train))
    predictions = score_examples(model, examples.where(~is_train))
    metrics = {"area_under_roc": area_under_roc(predictions)}
    return Backtest(
        predictions,
        metrics,
        save_model(requests.sparkSession, model, model_dir, features, metrics),
    )


def build_throttling_examples(requests: DataFrame) -> DataFrame:
    """Return each distinct request with its ``label`` and ``features`` derived from earlier requests in its run.

    Each request is exploded into a request row and a response row. Responses sort after all requests with the
    same timestamp, which prevents label leakage from a request's own response or that of a simultaneous request.
    """
    response = struct(
        replies.is_throttled().alias("throttled"),
        unix_millis("sent_at").alias("sent_ms"),
        replies.parse_numeric_header("rate_remaining")
        .cast("double")
        .alias("remaining"),
        replies.reset_at_ms().alias("reset_at_ms"),
        (replies.replied_at_ms() + replies.retry_after_ms()).alias("retry_at_ms"),
    )
    timeline = deduplicate_by_key(requests, REQUESTS).select(
        "request_id",
        "run_id",
        "sent_at",
        "attempt",
        replies.is_throttled().cast("double").alias("label"),
        posexplode(array(lit(None), response)).alias("turn", "answer"),
    )
    response = col("answer")
    history = with_running_aggregates(
        timeline,
        ["run_id"],
        ["sent_at", "turn", "request_id"],
        last_answer=forward_fill(response),
        last_quota=forward_fill(
            when(
                response.remaining.isNotNull() & response.reset_at_ms.isNotNull(),
                response,
            )
        ),
        last_refusal=forward_fill(when(response.throttled, response)),
    )
    request_rows = history.where(col("turn") == 0)
    return request_rows.select(
        "request_id",
        "sent_at",
        "label",
        assemble_features(_build_features()).alias("features"),
    )


def score_examples(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score `build_throttling_examples` output, returning the actual ``throttled`` flag and predicted ``risk``."""
    return model.transform(examples).select(
        "request_id",
        (col("label") == 1).alias("throttled"),
        col("prediction").alias("risk"),
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that a throttled request outscores an unthrottled one. Ties count as half."""
    counts_by_risk = predictions.groupBy("risk").agg(
        count_if("throttled").cast("double").alias("hits"),
        count_if(~col("throttled")).alias("others"),
    )
    ranked = with_running_aggregates(
        counts_by_risk, [], ["risk"], others_through=running_sum(col("others"))
    )
    u_statistic = F.sum(col("hits") * (col("others_through") - col("others") / 2))
    return ranked.agg(try_divide(u_statistic, F.sum("hits") * F.sum("others"))).first()[
        0
    ]


def _build_features() -> dict[str, Column]:
    now_ms = unix_millis("sent_at")
    quota = col("last_quota")
    last_throttle = col("last_refusal")
    is_quota_active = quota.reset_at_ms > now_ms
    since_throttle_ms = now_ms - last_throttle.sent_ms
    return {
        "quota_spent": is_quota_active & (quota.remaining < 1),
        "quota_left": when(is_quota_active, log1p(greatest(quota.remaining, lit(0.0)))),
        "told_to_wait": last_throttle.retry_at_ms > now_ms,
        "refused_last": col("last_answer.throttled"),
        "refused_seconds_ago": exp(-since_throttle_ms / 5000),
        "refused_this_minute": floor_div(last_throttle.sent_ms, MINUTE_MS)
        == floor_div(now_ms, MINUTE_MS),
        "is_retry": col("attempt") > 1,
    }
