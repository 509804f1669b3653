"""Model request latency as a fixed overhead plus a term proportional to response size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, regr_slope, sqrt, when

from paged_events.functions.replies import is_success
from paged_events.operators.keyed import join_summary
from paged_events.storage.scratch import materialize


def fit_latency_regressions(requests: DataFrame) -> DataFrame:
    """Fit ``latency_ms = base_ms + ms_per_kb * kilobytes`` per endpoint by least squares and report the RMSE.

    The RMSE is computed in a second pass over the residuals, because the one-pass formula loses
    precision when the fit is good.
    """
    valid_requests = requests.where(
        is_success() & isnotnull("latency_ms") & isnotnull("response_bytes")
    )
    kilobytes = (col("response_bytes") / 1000).alias("kilobytes")
    samples = materialize(
        valid_requests.select(
            "request_id", "endpoint", "latency_ms", kilobytes
        ).distinct()
    )

    slope = when(
        F.min("kilobytes") < F.max("kilobytes"), regr_slope("latency_ms", "kilobytes")
    ).otherwise(0.0)
    coefficients = samples.groupBy("endpoint").agg(
        (avg("latency_ms") - slope * avg("kilobytes")).alias("base_ms"),
        slope.alias("ms_per_kb"),
    )
    residual = col("latency_ms") - col("base_ms") - col("ms_per_kb") * col("kilobytes")
    return (
        join_summary(samples, coefficients, ["endpoint"])
        .groupBy("endpoint")
        .agg(
            count("*").alias("request_count"),
            F.max("base_ms").alias("base_ms"),
            F.max("ms_per_kb").alias("ms_per_kb"),
            sqrt(avg(residual * residual)).alias("rmse_ms"),
        )
    )
