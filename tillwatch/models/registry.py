"""Registry of deployed model releases, so that scoring needs only the registry path."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.clock import timestamp_lit
from tillwatch.functions.verdicts import decision
from tillwatch.models.artefact import FraudModel, MissingModelError, load_deployed_model
from tillwatch.sources.records import Int32, collect_small, create_small_df
from tillwatch.sources.store import Table

# Extra decision columns added when scoring with a registry rather than a single model.
RELEASE_COLUMNS = ("release_no", "raw_score")


class Release(NamedTuple):
    """A saved model with its preprocessing, optional calibration, and the threshold for calibrated scores."""

    release_no: Int32
    in_service_from: datetime
    model_path: str
    threshold: float
    slope: float | None
    intercept: float | None


def select_with_release_columns(decisions_df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, plus the `RELEASE_COLUMNS` present when the rows were scored with a registry."""
    return decisions_df.select(
        *columns, *(name for name in RELEASE_COLUMNS if name in decisions_df.columns)
    )
