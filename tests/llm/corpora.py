"""Small synthetic corpora, and pure-Python reference implementations of logic shared by several operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tillwatch.llm.tables import SCHEMAS
from tillwatch.sources.records import create_small_df

# Column names that collide with the operators' intermediate columns or that require quoting.
CLASHING_NAMES = (
    "row_key",
    "_key_0",
    "_note_0",
    "_value_0",
    "_part_0",
    "_group_0",
    "_stretch_0",
    "_features_0",
    "node",
    "digest",
    "size",
    "line",
    "words",
    "count",
    "features",
    "prediction",
    "owner",
    "stream",
    "a.b",
    "odd name",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def random_text(seed: object, n_words: int) -> str:
    """Generate words from random letters, including non-ASCII ones. Texts from different seeds share no phrases."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéßж", k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def documents(
    spark,
    texts: Iterable[str | None],
    ids: Sequence[int | None] = (),
    sources: Sequence = (),
) -> DataFrame:
    """Create a documents DataFrame. IDs default to a sequence starting at 0."""
    records = [
        (
            ids[i] if ids else i,
            text,
            "en",
            sources[i] if sources else "web",
            text and len(text) or None,
        )
        for i, text in enumerate(texts)
    ]
    return create_small_df(spark, records, SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def assert_clashing_columns_preserved(rows: Sequence[Row]) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def read_table_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    return {row[key]: row for row in df.collect()}


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.sql(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()
