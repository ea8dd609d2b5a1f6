"""Group alerts from multiple monitors into actionable incidents."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit


class MonitorSignal(NamedTuple):
    """A monitor's output, with one row per subject and period, and its mapping to the common schema."""

    name: str
    action: str
    rows: DataFrame
    subject: Column
    start: str
    period: timedelta
    alert: str
    value: Column

    def periods(self) -> DataFrame:
        """Return the monitor's rows in the schema shared by all monitors."""
        start = col(self.start).cast("timestamp_ntz")
        return self.rows.select(
            lit(self.name).alias("signal"),
            lit(self.action).alias("action"),
            self.subject.alias("subject"),
            start.alias("started_at"),
            (start + lit(self.period)).alias("ended_at"),
            col(self.alert).alias("alert"),
            self.value.alias("value"),
        )


def incidents(signals: Sequence[MonitorSignal]) -> DataFrame:
    """Merge consecutive alerting periods of each signal and subject into one incident row with its worst value.

    A non-alerting or missing period ends an incident. It is `ongoing` if the monitor has no later period for
    the subject. Window partitions hold one row per period, so their size is bounded by the time range.
    """
    subject_window = Window.partitionBy("signal", "subject")
    ordered_window = subject_window.orderBy("started_at")
    is_incident_start = (
        ~lag("ended_at").over(ordered_window).eqNullSafe(col("started_at"))
    )
    return (
        reduce(DataFrame.union, (signal.periods() for signal in signals))
        .withColumn(
            "_is_last", col("started_at") == F.max("started_at").over(subject_window)
        )
        .filter("alert")
        .withColumn("_opens", is_incident_start)
        .withColumn("_incident", count_if("_opens").over(ordered_window))
        .groupBy("signal", "subject", "_incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            count("*").alias("n_periods"),
            F.max("value").alias("worst_value"),
            F.max("action").alias("action"),
            F.max("_is_last").alias("ongoing"),
        )
        .drop("_incident")
    )
