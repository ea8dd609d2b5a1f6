"""Read and write labelled scores as CSV, the interchange format used with other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.sources import files
from tillwatch.sources.tables import SchemaError

REQUIRED_COLUMNS = ("y", "score_a")
OPTIONAL_COLUMNS = ("score_b",)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with the header `y,score_a[,score_b]`. Non-numeric values become null."""
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"no scores at {path}: expected CSV with the header y,score_a[,score_b]"
        )
    raw_df = spark.read.csv(
        path, header=True, enforceSchema=False, ignoreLeadingWhiteSpace=True
    )
    if missing := [name for name in REQUIRED_COLUMNS if name not in raw_df.columns]:
        raise SchemaError(
            f"the scores at {path} lack the column {' and '.join(missing)}"
        )
    return raw_df.select(
        *(
            col(name).try_cast("double").alias(name)
            for name in _get_score_columns(raw_df)
        )
    )


def write_scores(scores_df: DataFrame, path: str) -> None:
    """Write labelled scores to a new directory in the format that `read_scores` expects."""
    scores_df.select(_get_score_columns(scores_df)).write.csv(path, header=True)


def _get_score_columns(df: DataFrame) -> list[str]:
    return [
        name for name in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS) if name in df.columns
    ]
