"""Group near-duplicate documents using MinHash LSH with tensored banding.

Identical shingle sets are deduplicated first. A first pass verifies a few candidates per set, which
connects most of each group, and a second pass verifies all candidate pairs still in different groups.
The result matches verifying every candidate, without enumerating all pairs in a large duplicate group.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    xxhash64,
)

from tillwatch.llm.banding import BLOCK_SETS, LshBuckets
from tillwatch.llm.components import connected_components
from tillwatch.llm.frames import (
    ROW_KEY,
    row_key,
    row_salt,
    unique_column_name,
    text_or_empty,
    join_annotations,
)
from tillwatch.llm.minhash import SimilarityConfig
from tillwatch.operators.joins import broadcast_if_small, lookup_join
from tillwatch.sources.workspace import materialise

# Maximum number of candidate keys (24 bytes each) to broadcast when fetching texts. Above this, use a regular join.
MAX_BROADCAST_KEYS = 500_000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `group_size` and `kept` for each row of `docs`.

    Similar documents are linked, and every link is verified against the full shingle sets. `component_id`
    is the minimum id in the document's connected component, and the document with that id is `kept`.
    The similarity threshold is inclusive.

    A text that is null or has no words has an empty shingle set and is never linked. Linking depends only
    on text, not on ids. A row with a null id is `kept` only if every id in its group is null.
    """
    groups = _assign_duplicate_groups(docs, similarity, block_sets)
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", "group_size", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with its columns unchanged.

    The row with the lowest id is kept. Ties, including all-null ids, are broken by a hash of the text.
    """
    groups = _assign_duplicate_groups(docs, similarity, BLOCK_SETS).filter(
        "group_size > 1"
    )
    is_first = col("doc_id").eqNullSafe(col("component_id"))
    annotations = materialise(
        groups.select(ROW_KEY, "component", is_first.alias("is_first")).distinct()
    )
    group_col = unique_column_name(docs, "group")
    rank_col = unique_column_name(docs, "rank")
    annotated = join_annotations(
        docs,
        broadcast_if_small(annotations, MAX_BROADCAST_KEYS),
        lambda annotation: {group_col: annotation},
    )
    group_window = Window.partitionBy(col(group_col)["component"]).orderBy(
        xxhash64("text")
    )
    min_id_rows = annotated.filter(col(group_col)["is_first"]).withColumn(
        rank_col, row_number().over(group_window)
    )
    return (
        annotated.filter(col(group_col).isNull())
        .union(min_id_rows.filter(col(rank_col) == 1).drop(rank_col))
        .drop(group_col)
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_sets: int
) -> DataFrame:
    signatures = docs.select(
        "doc_id", row_key(), similarity.signature(text_or_empty()).alias("signature")
    )
    doc_signatures = materialise(
        signatures.select("doc_id", ROW_KEY, "signature.*", row_salt().alias("scatter"))
    )
    sets = materialise(_distinct_shingle_sets(doc_signatures.drop("scatter")))
    buckets = LshBuckets.of(sets, similarity, block_sets)
    verifier = _ExactSetVerifier(docs, sets, similarity)

    edges = verifier.confirmed(buckets.first_pairs())
    components = connected_components(edges)
    extra_edges = verifier.confirmed(buckets.open_pairs(components, verifier.may_link))
    if not extra_edges.isEmpty():
        components = connected_components(edges.union(extra_edges))

    labelled = sets.select("digest", "node", "first_id", "n_rows").join(
        components, "node", "left"
    )
    labelled = materialise(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("first_id").alias("lowest"), F.sum("n_rows").alias("size")
    )
    set_groups = lookup_join(
        labelled.select("digest", "node", "component"),
        component_stats,
        ["component"],
        "node",
        "inner",
    )
    rows = doc_signatures.select("doc_id", ROW_KEY, "digest", "n_shingles", "scatter")
    return lookup_join(rows, set_groups, ["digest"], "scatter", "left").withColumns(
        {
            "component_id": coalesce("lowest", "doc_id"),
            "group_size": coalesce("size", lit(1)),
        }
    )


def _distinct_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate non-empty shingle sets, giving each a `node` id and the key of one representative row."""
    first_values = (
        first(name).alias(name) for name in signatures.drop("doc_id", "digest").columns
    )
    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    sets = by_digest.agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_rows"), *first_values
    )
    return sets.withColumn("node", monotonically_increasing_id())


@dataclass(frozen=True)
class _ExactSetVerifier:
    """Exact similarity checks on full shingle sets.

    Shingle sets are larger than their texts, so they are recomputed only for the nodes being checked.
    """

    docs: DataFrame
    sets: DataFrame
    similarity: SimilarityConfig

    def confirmed(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate node pairs (`a`, `b`) that meet the Jaccard threshold, materialised."""
        candidates = materialise(candidates)
        n_candidates = candidates.count()
        if not n_candidates:
            return candidates
        shingles = self._of(
            candidates.select(explode(array("a", "b")).alias("node")).distinct(),
            2 * n_candidates,
        )
        pairs = candidates.join(shingles.toDF("a", "of_a"), "a").join(
            shingles.toDF("b", "of_b"), "b"
        )
        numerator, denominator = self.similarity.ratio
        n_common = size(array_intersect("of_a", "of_b"))
        n_total = size("of_a") + size("of_b")
        is_similar = (
            n_common.cast("long") * (denominator + numerator)
            >= n_total.cast("long") * numerator
        )
        return materialise(pairs.filter(is_similar).select("a", "b"))

    def may_link(self, nodes: DataFrame) -> DataFrame:
        """Keep nodes that share enough shingles with all other sides combined to possibly match a node in one."""
        nodes = materialise(nodes)
        node_shingles = self._of(nodes, nodes.count()).select(
            "node",
            "side",
            size("shingles").cast("long").alias("size"),
            explode("shingles").alias("shingle"),
        )
        common = (
            node_shingles.groupBy("shingle")
            .agg((F.min("side") < F.max("side")).alias("is_common"))
            .filter("is_common")
        )
        overlap_counts = (
            lookup_join(node_shingles, common, ["shingle"], "node", "left_semi")
            .groupBy("node", "size")
            .count()
        )
        numerator, denominator = self.similarity.ratio
        return overlap_counts.filter(
            col("count") * denominator >= col("size") * numerator
        )

    def _of(self, nodes: DataFrame, max_nodes: int) -> DataFrame:
        """Add `shingles` to the nodes, returning one row per node even if its source row is duplicated."""
        node_keys = self.sets.select("node", ROW_KEY, "n_rows").join(nodes, "node")
        if max_nodes <= MAX_BROADCAST_KEYS:
            node_keys = broadcast(node_keys)
        texts = self.docs.select(row_key(), "text").join(node_keys, ROW_KEY)
        shingles = self.similarity.shingles(text_or_empty()).alias("shingles")
        shingled = materialise(texts.select(*nodes.columns, shingles, "n_rows"))
        return (
            shingled.filter("n_rows = 1")
            .union(shingled.filter("n_rows > 1").dropDuplicates(["node"]))
            .drop("n_rows")
        )
