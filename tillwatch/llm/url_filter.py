"""Allow or block pages by URL, using rules where one matches and falling back to a trained classifier."""

import string
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from tillwatch.functions.numbers import nested_lit
from tillwatch.llm.frames import unique_column_name, with_derived_columns

ALLOW, BLOCK = "allow", "block"

NGRAM_LENGTHS = (3, 4, 5)

# Rules are hand-written and matched by linear scan. Longer lists belong in the labelled table.
MAX_RULES = 10_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on the hashed character n-grams of host and path.

    With empty or single-class training data no model is fitted, and every URL gets the blocked fraction (0 or 1).
    """

    model: LogisticRegressionModel | None
    blocked_share: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        n_features: int = 2**18,
        penalty: float = 1.0,
        max_iter: int = 40,
    ) -> Self:
        """Train on all rows of `url` and `blocked` (true or 1), ignoring rows with a null in either column.

        Class weights are balanced, because the class ratio of a hand-labelled table is not representative of
        the web. The regularisation penalty is relative to the summed loss.
        """
        train_df = labelled_df.select(
            "url", col("blocked").cast("double").alias("label")
        ).dropna()
        n_rows, blocked_share = train_df.agg(
            count("*"), coalesce(avg("label"), lit(0.0))
        ).first()
        if blocked_share in (0.0, 1.0):
            return cls(None, blocked_share)
        weighted_df = train_df.withColumn(
            "weight",
            when(col("label") == 1, 0.5 / blocked_share).otherwise(
                0.5 / (1 - blocked_share)
            ),
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=penalty / n_rows,
            maxIter=max_iter,
            tol=1e-4,
            standardization=False,
        )
        return cls(
            estimator.fit(
                _with_features(with_host_and_path(weighted_df), "features", n_features)
            ),
            blocked_share,
        )

    def score(self, pages: DataFrame) -> DataFrame:
        """Add `block_probability` to a DataFrame with `host` and `path` columns."""
        if self.model is None:
            return pages.withColumn("block_probability", lit(self.blocked_share))
        features_col = unique_column_name(pages, "features")
        probability_col = unique_column_name(pages, "chances")
        model = (
            self.model.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        scored_df = (
            model.setRawPredictionCol("")
            .setPredictionCol("")
            .transform(_with_features(pages, features_col, model.numFeatures))
        )
        return scored_df.withColumn(
            "block_probability", vector_to_array(probability_col)[1]
        ).drop(features_col, probability_col)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add `host` (after the first `://`, with A-Z lower-cased) and `path` (up to the query or fragment).

    Both are empty if `url` is null or has no `://`.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def filter_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Mapping[str, str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `block_probability`, the matching `rule` (if any) and the `verdict`.

    `rules` maps a host and path prefix, such as `example.com/en/`, to `allow` or `block`. A rule matches its
    host and all subdomains when the URL path starts with its prefix. The longest rule takes precedence, with
    ties broken by the longer host. If no rule matches, a probability above the threshold blocks the page.

    Runs in a single pass with no shuffle and reads only `url`. A null or malformed URL has an empty host and
    path, matches no rule and gets the classifier's verdict for those values. Duplicate rows get the same verdict.
    """
    ranked_rules = nested_lit(
        _parse_and_rank_rules(rules or {}),
        "array<struct<rule string, host string, path string, verdict string>>",
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    classifier_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return with_derived_columns(
        classifier.score(with_host_and_path(pages)),
        get(F.filter(ranked_rules, matches_rule), 0),
        lambda best_match: {
            "rule": best_match["rule"],
            "verdict": coalesce(best_match["verdict"], classifier_verdict),
        },
    )


def _parse_and_rank_rules(rules: Mapping[str, str]) -> list[dict[str, str]]:
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can be given")
    parsed_rules = []
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        if not host or verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"the rule {rule!r} needs a host and the verdict {ALLOW!r} or {BLOCK!r}"
            )
        parsed_rules.append(
            {
                "rule": rule,
                "host": host.lower(),
                "path": slash + path,
                "verdict": verdict,
            }
        )
    return sorted(
        parsed_rules, key=lambda entry: (-len(entry["rule"]), -len(entry["host"]))
    )


def _with_features(pages: DataFrame, output_col: str, n_features: int) -> DataFrame:
    ngrams_col = unique_column_name(pages, "grams")
    all_ngrams = concat(
        *(
            _char_ngrams(col_name, length)
            for col_name in ("host", "path")
            for length in NGRAM_LENGTHS
        )
    )
    hashing_tf = HashingTF(
        inputCol=ngrams_col, outputCol=output_col, numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(pages.withColumn(ngrams_col, all_ngrams)).drop(
        ngrams_col
    )


def _char_ngrams(col_name: str, length: int) -> Column:
    """Return n-grams with boundary markers, prefixed with the column name so host and path don't share weights."""
    padded = concat(lit("^"), col_name, lit("$"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."))
    return transform(ngrams, lambda ngram: concat(lit(col_name), ngram))
