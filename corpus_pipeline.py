"""Pipeline from raw documents to training shards: quality filtering, near-dedup, decontamination, mixing, sharding.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All stages except
the last preserve their input columns, regardless of name. Null text is treated as empty, a null source is
mixed as a separate source, IDs may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.jobs import N_SHARDS
from tillwatch.llm.mixing import SourceWeights, mix_sources
from tillwatch.llm.near_dedup import drop_near_duplicates
from tillwatch.llm.quality import RuleCascade, load_corpus_rules
from tillwatch.llm.sharding import assign_shards
from tillwatch.llm.tables import read_corpus_table
from tillwatch.sources.workspace import materialise


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule. Null and empty texts are rejected as too short."""
    return RuleCascade.fit(docs, load_corpus_rules(spark, sf_dir)).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (80% shingle similarity). Duplicate rows are kept once."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    flagged_df = find_contamination(
        _mask_passthrough_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.filter(~col("contaminated")), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the longest mixture in interleaved order, weighting each source by the square root of its size."""
    mixed_df = mix_sources(
        _mask_passthrough_columns(docs), SourceWeights.tempered(docs)
    )
    return _restore_columns(mixed_df.filter("selected").orderBy("position"), docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns, overwriting any existing ones. Each row gets a unique slot in its shard."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _mask_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns to placeholders so that operator output columns cannot overwrite them."""
    input_cols = ("doc_id", "text", "source")
    return docs.toDF(
        *(
            name if name in input_cols else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(_mask_passthrough_columns(docs).columns).toDF(*docs.columns)
