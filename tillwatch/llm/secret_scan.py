"""Detect credentials in text and distinguish copied examples from likely live keys. SQL functions only.

A regex can't distinguish a tutorial key from a leaked one, but corpus frequency can: a tutorial key
appears in the repositories of many owners, while a leaked key appears under a single owner.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.frames import (
    ROW_KEY,
    let,
    row_key,
    shuffle_partitions,
    text_or_empty,
    join_annotations,
)
from tillwatch.sources.workspace import materialise

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


class SecretDetector(NamedTuple):
    """A regex for one kind of secret. A match is valid if capture `group`, the secret, is at least `min_chars` long.

    `cues` are prefilter substrings: every match contains one, so texts without any are skipped.
    """

    kind: str
    pattern: str
    cues: Sequence[str] = ()
    group: int = 0
    min_chars: int = 1


GENERIC_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        cues=("=", ":"),
        group=2,
        min_chars=6,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{16,}", cues=("AKIA",)),
    SecretDetector("hex", r"[0-9a-f]{24,}"),
)

DETECTORS = (
    *GENERIC_DETECTORS,
    SecretDetector(
        "service_token",
        r"\b(?:gh[pousr]_|[sr]k_live_|xox[abprs]-)[A-Za-z0-9-]{20,}",
        cues=("_", "xox"),
    ),
    SecretDetector(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}",
        cues=(".eyJ",),
    ),
    SecretDetector(
        "url_password",
        r"://[^\s/:@]++:([^\s/@]++)@",
        cues=("://",),
        group=1,
        min_chars=6,
    ),
    SecretDetector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]*PRIVATE KEY-----",
        cues=("PRIVATE KEY",),
        group=1,
    ),
)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your|password|xxxx|123456"
)
_MIN_DISTINCT_CHARS = 5


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    detectors: Sequence[SecretDetector] = DETECTORS,
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Add `secrets`, an array of the matches in each text, sorted by start offset and then by detector order.

    Each match has its `kind`, the `start` and `end` of the full match in code points (end exclusive), the
    `secret_sha256`, the `n_repositories` and `n_owners` that contain the secret across `docs`, and a `verdict`:

    - `example`: appears under at least `example_owners` owners and in `example_repositories` repositories;
    - `placeholder`: not an example, and doesn't look generated;
    - `shared`: looks generated and appears under more than one owner;
    - `live`: looks generated and appears under a single owner, any number of times.

    Matches of one kind are leftmost and non-overlapping. Only hashes are materialised or shuffled, never secrets.
    `repository` and `owner` name the columns that identify a document's origin. Same-named repositories of
    different owners are distinct, and null is treated as its own value. A null or empty text has no secrets,
    duplicate rows count once, and ids may be null.
    """
    matches = materialise(_find_matches(docs, repository, owner, detectors))
    secret_repos = (
        matches.filter("counts")
        .select("secret_sha256", "looks_generated", "owner", "repository")
        .distinct()
    )
    by_owner = secret_repos.groupBy("secret_sha256", "looks_generated", "owner").count()
    secret_stats = by_owner.groupBy("secret_sha256", "looks_generated").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )
    verdict = (
        when(
            (col("n_owners") >= example_owners)
            & (col("n_repositories") >= example_repositories),
            EXAMPLE,
        )
        .when(~col("looks_generated"), PLACEHOLDER)
        .when(col("n_owners") > 1, SHARED)
        .otherwise(LIVE)
    )
    # A common example key can skew the join. Salt the matches and replicate each secret's stats to the salts in use.
    salt = pmod(xxhash64(ROW_KEY), lit(shuffle_partitions(docs))).alias("salt")
    salted_stats = (
        matches.select("secret_sha256", salt)
        .distinct()
        .join(secret_stats, "secret_sha256")
    )
    enriched = (
        _resolve_match_offsets(matches)
        .select("*", salt)
        .join(salted_stats, ["secret_sha256", "salt"])
    )
    secret = struct(
        "kind",
        "start",
        "end",
        "secret_sha256",
        "n_repositories",
        "n_owners",
        verdict.alias("verdict"),
    )
    sorted_matches = sort_array(
        collect_list(struct("start", "detector", secret.alias("secret")))
    )
    annotations = materialise(
        enriched.groupBy(ROW_KEY).agg(sorted_matches["secret"].alias("secrets"))
    )
    return join_annotations(
        docs,
        annotations,
        lambda annotation: {"secrets": coalesce(annotation["secrets"], array())},
    )


def _find_matches(
    docs: DataFrame, repository: str, owner: str, detectors: Sequence[SecretDetector]
) -> DataFrame:
    """Return one row per match. Matches below the minimum length are included, as later offsets depend on them."""
    matches = concat(
        *(
            _extract_detector_matches(index, detector)
            for index, detector in enumerate(detectors)
        )
    )
    ownership_cols = [col(repository).alias("repository"), col(owner).alias("owner")]
    secret = col("secret")
    has_varied_chars = size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARS
    is_mixed_or_long = secret.rlike("[0-9]") & secret.rlike("[A-Za-z]") | (
        length(secret) >= 20
    )
    derived_cols = {
        "secret_sha256": sha2(secret, 256),
        "looks_generated": has_varied_chars
        & is_mixed_or_long
        & ~secret.rlike(_PLACEHOLDER_PATTERN),
    }
    keyed = docs.select(row_key(), *ownership_cols, matches.alias("found"))
    return (
        keyed.select(ROW_KEY, "repository", "owner", inline("found"))
        .withColumns(derived_cols)
        .drop("secret")
    )


def _extract_detector_matches(detector_index: int, detector: SecretDetector) -> Column:
    """Extract a detector's matches from the text, each with its length and the length of the preceding gap."""
    text = text_or_empty()
    pattern = lit(detector.pattern)

    def build_match_structs(matches: Column) -> Column:
        secrets = regexp_extract_all(text, pattern, detector.group)
        segments = arrays_zip(
            matches.alias("match"),
            secrets.alias("secret"),
            split(text, detector.pattern).alias("gap"),
        )
        return transform(
            F.slice(segments, 1, size(matches)),
            lambda segment, ordinal: struct(
                lit(detector_index).alias("detector"),
                lit(detector.kind).alias("kind"),
                ordinal.alias("ordinal"),
                length(segment["gap"]).alias("gap"),
                length(segment["match"]).alias("length"),
                segment["secret"].alias("secret"),
                (length(segment["secret"]) >= detector.min_chars).alias("counts"),
            ),
        )

    matches = regexp_extract_all(text, pattern, 0)
    if detector.cues:
        matches = when(
            exists(lit(list(detector.cues)), lambda cue: text.contains(cue)), matches
        )
    return let(
        matches,
        lambda extracted: when(
            size(extracted) > 0, build_match_structs(extracted)
        ).otherwise(array()),
    )


def _resolve_match_offsets(matches: DataFrame) -> DataFrame:
    """Return valid matches, deduplicated per document, with offsets from a running sum of gap and match lengths."""
    distinct_matches = matches.drop("repository", "owner", "looks_generated").distinct()
    match_window = Window.partitionBy(ROW_KEY, "detector").orderBy("ordinal")
    with_end = distinct_matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(match_window)
    )
    return with_end.filter("counts").withColumn("start", col("end") - col("length"))
