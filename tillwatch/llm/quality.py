"""Filter low-quality documents with a rule cascade that runs the most cost-effective rule first. SQL functions only."""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from tillwatch.llm.frames import select_fields, with_derived_columns
from tillwatch.llm.tables import read_corpus_table
from tillwatch.llm.text_measures import (
    MEASURES,
    MeasureColumns,
    bind_measures,
    get_required_measures,
)
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.sources import files
from tillwatch.sources.tables import table_path
from tillwatch.sources.workspace import materialise

# A rule is true for texts to reject. Its parameter names select the measures it needs (see `text_measures`).
Rule = Callable[..., Column]

BASE_RULES: Mapping[str, Rule] = {
    "too_short": lambda n_words: n_words < 10,
    "repeated_phrases": lambda n_words, n_repeat_words: 100 * n_repeat_words
    > 20 * n_words,
}

RULES: Mapping[str, Rule] = {
    **BASE_RULES,
    "repeated_lines": lambda lines, n_dup_lines: 2 * n_dup_lines > size(lines),
    "many_symbols": lambda n_symbols, n_chars: 100 * n_symbols > 3 * n_chars,
    "odd_word_length": lambda n_words, word_chars: ~word_chars.between(
        2 * n_words, 25 * n_words
    ),
    "few_letters": lambda n_non_letters, word_chars: 100 * n_non_letters
    > 70 * word_chars,
    "abusive": lambda n_insults, n_chars: _is_abusive(n_insults, n_chars),
}

# Maximum number of labels to broadcast. Above this, the join shuffles the texts.
MAX_BROADCAST_LABELS = 1_000_000

# Lower bound on a rule's cost, so that timing noise on a cheap rule can't cause division by zero.
_MIN_COST_SECONDS = 1e-3


class RuleEstimate(NamedTuple):
    """A rule's run time and rejected row ids, measured on a sample."""

    rule: str
    seconds: float
    rejected: frozenset[int]


@dataclass(frozen=True)
class RuleCascade:
    """Rules in evaluation order. The order affects the cost, but never which documents are kept."""

    rules: Mapping[str, Rule]

    @classmethod
    def fit(
        cls, docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_docs: int = 2000
    ) -> Self:
        """Order the rules by profiling them on a random sample of about `sample_docs` documents."""
        return cls(
            {
                name: rules[name]
                for name in order_rules_by_efficiency(
                    estimate_rules(docs, rules, sample_docs)
                )
            }
        )

    def judge(self, docs: DataFrame, report: Sequence[str] = ()) -> DataFrame:
        """Add `kept`, `rejected_by` (the first failed rule, or null) and the measures named in `report`.

        Reported measures are computed for all rows. Other measures are computed only for rows that reach
        the first rule requiring them, and are reused by later rules. No shuffle is needed.

        Each row is evaluated on its text alone, so ids may be null or duplicated. A null or empty text has no
        words and no lines. A text passes a rule if it is exactly at the threshold or the rule evaluates to null.
        """

        def build_result(measures: MeasureColumns) -> Column:
            reported = (measures[name].alias(name) for name in report)
            return struct(
                *reported,
                _first_failed_rule(list(self.rules.items()), measures).alias(
                    "rejected_by"
                ),
            )

        def unpack_result(result: Column) -> dict[str, Column]:
            return {
                **select_fields(*report, "rejected_by")(result),
                "kept": result["rejected_by"].isNull(),
            }

        return with_derived_columns(
            docs, bind_measures(report, {}, build_result), unpack_result
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass every rule, with their columns unchanged."""
        return docs.filter(_first_failed_rule(list(self.rules.items()), {}).isNull())


def load_corpus_rules(spark: SparkSession, data_dir: str) -> Mapping[str, Rule]:
    """Return `RULES`, extended with toxic terms learnt from the labelled documents in `data_dir`, if any."""
    table_names = ("documents", "labels")
    if not all(files.exists(spark, table_path(data_dir, name)) for name in table_names):
        return RULES
    toxic_terms = learn_toxic_terms(
        *(read_corpus_table(spark, data_dir, name) for name in table_names)
    )

    def abusive(terms: Column, n_insults: Column, n_chars: Column) -> Column:
        return _is_abusive(
            n_insults + size(F.filter(terms, lambda term: term.isin(toxic_terms))),
            n_chars,
        )

    return {**RULES, "abusive": abusive} if toxic_terms else RULES


def learn_toxic_terms(
    docs: DataFrame, labels: DataFrame, min_docs: int = 3, min_share: float = 0.9
) -> list[str]:
    """Return the terms, in any language, that predict the `toxic` label and are not already listed as insults.

    A term must appear in at least `min_docs` toxic documents, and these must make up at least `min_share` of
    the labelled documents containing it. A document with multiple labels is toxic if any of them is.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1))
    doc_labels = materialise(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(doc_labels, MAX_BROADCAST_LABELS), "doc_id"
    )
    doc_terms = labelled.select(
        "toxic", explode(array_distinct(MEASURES["terms"]())).alias("text")
    )
    term_stats = doc_terms.groupBy("text").agg(
        F.sum("toxic").alias("n_toxic"), avg("toxic").alias("share")
    )
    toxic_terms = materialise(
        term_stats.filter((col("n_toxic") >= min_docs) & (col("share") >= min_share))
    )
    return sorted(
        row.text for row in toxic_terms.filter(MEASURES["n_insults"]() == 0).collect()
    )


def estimate_rules(
    docs: DataFrame, rules: Mapping[str, Rule], sample_docs: int
) -> list[RuleEstimate]:
    """Profile each rule separately on a materialised sample. Its cost excludes the baseline time to scan the sample."""
    sampled_texts = docs.select("text").sample(
        min(1.0, sample_docs / max(docs.count(), 1)), seed=0
    )
    n_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism, sample_docs // 500 + 1
    )
    sample = materialise(
        sampled_texts.repartition(n_partitions).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    def profile_rule(name: str, rule: Rule) -> RuleEstimate:
        rejected = sample.filter(
            _first_failed_rule([(name, rule)], {}).isNotNull()
        ).select("row")
        start_time = time.perf_counter()
        row_ids = frozenset(row_id for (row_id,) in rejected.collect())
        return RuleEstimate(name, time.perf_counter() - start_time, row_ids)

    baseline_seconds = min(
        profile_rule("empty", lambda n_chars: n_chars == 0).seconds for _ in range(2)
    )
    estimates = [profile_rule(name, rule) for name, rule in rules.items()]
    return [
        estimate._replace(
            seconds=max(estimate.seconds - baseline_seconds, _MIN_COST_SECONDS)
        )
        for estimate in estimates
    ]


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[str]:
    """Greedily order rules by rejections per second, ignoring rows already rejected. Ties go to the cheaper rule."""
    remaining, rejected, order = list(estimates), frozenset(), []
    while remaining:
        best = max(
            remaining,
            key=lambda estimate: (
                len(estimate.rejected - rejected) / estimate.seconds,
                -estimate.seconds,
            ),
        )
        remaining.remove(best)
        rejected |= best.rejected
        order.append(best.rule)
    return order


def _is_abusive(n_insults: Column, n_chars: Column) -> Column:
    return (n_insults >= 2) & (2000 * n_insults > n_chars)


def _first_failed_rule(
    rules: Sequence[tuple[str, Rule]], measures: MeasureColumns
) -> Column:
    if not rules:
        return lit(None).cast("string")
    (name, rule), *remaining_rules = rules

    def apply_rule(measures: MeasureColumns) -> Column:
        return when(
            rule(*(measures[measure] for measure in get_required_measures(rule))), name
        ).otherwise(_first_failed_rule(remaining_rules, measures))

    return bind_measures(get_required_measures(rule), measures, apply_rule)
