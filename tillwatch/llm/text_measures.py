"""Text measures for quality rules, as SQL expressions that are evaluated only where needed."""

import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.frames import let, text_or_empty

MeasureColumns = Mapping[str, Column]

PHRASE_WORDS = 5

# Common English insults. Several also have harmless uses, so rules check their density.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot imbecile jerk loser moron pathetic "
    "scum scumbag slut stupid trash whore worthless"
).split()

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once in the text.

    In most texts all n-gram hashes are distinct, so the result short-circuits to 0. Otherwise, n-grams are
    sorted as longs, with the hash in the upper 32 bits and the position in the lower 32. Only the few that
    share a hash are then built as strings and sorted by text.
    """

    def ngram_at(position: Column) -> list[Column]:
        # Index each word individually because `slice` copies the whole array on every call.
        return [words[position + i] for i in range(PHRASE_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(position)).alias("text"), position.alias("place")
        )

    def count_covered_words(positions: Column) -> Column:
        new_word_counts = transform(
            positions,
            lambda position, i: least(
                position - get(positions, i - 1), lit(PHRASE_WORDS)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        packed_ngrams = transform(
            hashes, lambda ngram_hash, position: shiftleft(ngram_hash, 32) + position
        )
        candidates = _filter_duplicate_keys(
            packed_ngrams, lambda packed: shiftright(packed, 32)
        )
        duplicates = _filter_duplicate_keys(
            transform(candidates, unpack_ngram), lambda entry: entry["text"]
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sort_array(duplicates["place"]), count_covered_words)
        )

    starts = sequence(lit(0), size(words) - PHRASE_WORDS)
    n_covered = let(
        transform(starts, lambda position: xxhash64(*ngram_at(position))),
        count_from_hashes,
    )
    return when(size(words) > PHRASE_WORDS, n_covered).otherwise(0).cast("long")


def _filter_duplicate_keys(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key_fn(entry).isin(
                *(key_fn(get(sorted_entries, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(entries), filter_adjacent_duplicates)


def _match_counter(pattern: str) -> Callable[[], Column]:
    return lambda: regexp_count(text_or_empty(), lit(pattern)).cast("long")


def _build_terms_pattern(terms: Sequence[str]) -> str:
    """Build a case-insensitive regex for the terms and their plurals. A lookahead rejects most other words early."""
    prefix_pattern = "".join(
        f"[{''.join(sorted(set(letters)))}]" for letters in zip(*terms, strict=False)
    )
    return rf"(?i)(?<![a-z])(?={prefix_pattern})(?:{'|'.join(terms)})s?\b"


# A measure's parameter names declare the other measures it depends on.
MEASURES: Mapping[str, Callable[..., Column]] = {
    "words": lambda: regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0),
    "terms": lambda: regexp_extract_all(lower(text_or_empty()), lit(r"\p{L}+"), 0),
    "lines": lambda: F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD_PATTERN)
    ),
    "n_chars": lambda: length(text_or_empty()).cast("long"),
    "n_words": lambda words: size(words).cast("long"),
    "word_chars": lambda words: length(concat_ws("", words)).cast("long"),
    "n_dup_lines": lambda lines: (size(lines) - size(array_distinct(lines))).cast(
        "long"
    ),
    "n_repeat_words": _count_repeated_phrase_words,
    "n_symbols": _match_counter(r"[#*$%&|<>]"),
    "n_non_letters": _match_counter(r"[\x21-\x40\x5B-\x60\x7B-\x7E]"),
    "n_insults": _match_counter(_build_terms_pattern(INSULTS)),
}


def get_required_measures(func: Callable[..., Column]) -> list[str]:
    """Return the names of the measures that a rule or another measure depends on."""
    return list(inspect.signature(func).parameters)


def bind_measures(
    names: Sequence[str],
    bound_measures: MeasureColumns,
    body: Callable[[MeasureColumns], Column],
) -> Column:
    """Apply `body` to the bound measures plus the named ones. Each is computed once, when this expression is reached."""
    missing_name = next((name for name in names if name not in bound_measures), None)
    if missing_name is None:
        return body(bound_measures)
    measure_fn = MEASURES[missing_name]

    def bind(bound_measures: MeasureColumns) -> Column:
        value = measure_fn(
            *(bound_measures[name] for name in get_required_measures(measure_fn))
        )
        return let(
            value,
            lambda bound_value: bind_measures(
                names, {**bound_measures, missing_name: bound_value}, body
            ),
        )

    return bind_measures(get_required_measures(measure_fn), bound_measures, bind)
