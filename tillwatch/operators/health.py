"""Volume, error and latency metrics for the scoring service. Input calls must already be deduplicated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, percentile_approx, when

from tillwatch.functions.clock import period_start
from tillwatch.functions.numbers import finite
from tillwatch.operators.quantiles import SKETCH_ACCURACY

ENDPOINTS = ("/predict", "/health")
LATENCY_PERCENTILES = (50, 95, 99)
ALERT_PERIOD = timedelta(minutes=5)
MAX_ERROR_RATE = 0.05


def hourly_health(calls: DataFrame) -> DataFrame:
    """Aggregate call counts, errors and approximate latency percentiles per endpoint and hour."""
    endpoint = when(col("route").isin(*ENDPOINTS), col("route")).otherwise("other")
    percentiles = percentile_approx(
        _valid_latency(), [pct / 100 for pct in LATENCY_PERCENTILES], SKETCH_ACCURACY
    )
    hour = period_start("called_at", timedelta(hours=1))
    return calls.groupBy(hour.alias("hour_start"), endpoint.alias("endpoint")).agg(
        count("*").alias("n"),
        count_if(col("status_code").between(400, 499)).alias("n_rejected"),
        *_failure_aggregates(),
        count(_valid_latency()).alias("n_timed"),
        *(
            percentiles[i].alias(f"p{pct}_ms")
            for i, pct in enumerate(LATENCY_PERCENTILES)
        ),
    )


def period_health(
    calls: DataFrame,
    period: timedelta = ALERT_PERIOD,
    max_error_rate: float = MAX_ERROR_RATE,
) -> DataFrame:
    """Aggregate throughput, errors and latency across all routes per tumbling window, and flag high error rates.

    Supports streaming DataFrames.
    """
    metrics_df = calls.groupBy(
        period_start("called_at", period).alias("period_start")
    ).agg(
        count("*").alias("n"),
        (count("*") / period.total_seconds()).alias("calls_per_second"),
        *_failure_aggregates(),
        avg(_valid_latency()).alias("mean_latency_ms"),
        F.max(_valid_latency()).alias("max_latency_ms"),
    )
    return metrics_df.withColumn("alert", col("error_rate") > max_error_rate)


def _valid_latency() -> Column:
    return when(col("latency_ms") >= 0, finite("latency_ms"))


def _failure_aggregates() -> list[Column]:
    n_failed = count_if(col("status_code").between(500, 599))
    return [n_failed.alias("n_failed"), (n_failed / count("*")).alias("error_rate")]
