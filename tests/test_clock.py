"""Test that timestamp arithmetic is exact to the microsecond over the full datetime range, regardless of session time zone."""

from datetime import datetime, timedelta

from pyspark.sql.functions import col

from tillwatch.functions.clock import EPOCH, from_micros, period_start, to_micros
from tillwatch.sources.records import create_small_df

TICK = timedelta.resolution
DST_GAP_TIME = datetime(2026, 3, 8, 2, 30, 0, 999_999)
EDGE_CASE_TIMES = [
    datetime.min + TICK,
    EPOCH - TICK,
    EPOCH,
    EPOCH + TICK,
    DST_GAP_TIME,
    datetime.max,
]


def test_microsecond_conversion_round_trips_exactly(spark):
    df = create_small_df(
        spark,
        [(ts, (ts - EPOCH) // TICK) for ts in EDGE_CASE_TIMES],
        "ts timestamp_ntz, micros bigint",
    )
    is_exact = (to_micros("ts") == col("micros")) & (
        from_micros(col("micros")) == col("ts")
    )
    assert df.filter(is_exact).count() == len(EDGE_CASE_TIMES)


def test_period_start_rounds_timestamps_down(spark):
    records = [(ts, ts.replace(microsecond=0)) for ts in EDGE_CASE_TIMES]
    df = create_small_df(spark, records, "ts timestamp_ntz, second timestamp_ntz")
    assert df.filter(
        period_start("ts", timedelta(seconds=1)) == col("second")
    ).count() == len(EDGE_CASE_TIMES)
