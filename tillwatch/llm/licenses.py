"""License detection using an inverted index of the rare words in license templates.

Each template is indexed by its anchors, the words with the highest inverse document frequency (IDF) across
the templates. Each anchor found in a text votes for a template start position. Only positions with enough
votes become candidates, which are then verified against the template's key phrases and remaining words.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.frames import select_fields, text_or_empty, with_derived_columns
from tillwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from tillwatch.llm.postings import PostingsIndex
from tillwatch.llm.words import PUNCTUATION_SPLIT_TABLE, TokenizedTexts, map_texts

ANCHOR_FRACTION = 1 / 3
MIN_MATCHING_ANCHORS = 2

# Word position tolerance, as a fraction of template length. Names, years and clause numbers shift the rest of a notice.
SLACK_FRACTION = 1 / 8

# The index is serialized with every task, so its size is capped. All common licenses fit well within this limit.
MAX_TEMPLATE_WORDS = 2_000_000

_MATCH_ARROW_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int32(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_SCHEMA = (
    "n_words bigint, licenses array<string>, "
    "matches array<struct<label string, template int, first_word bigint, end_word bigint, score double>>"
)


class LicenseMatch(NamedTuple):
    """A template match in a text. Word positions are zero-based and `end_word` is exclusive."""

    label: str
    template: int
    first_word: int
    end_word: int
    score: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.75,
) -> DataFrame:
    """Add `n_words`, `matches` (ordered by position) and `licenses` (the sorted labels of detected licenses).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A match references its
    template by index in `templates`. Its score is the IDF-weighted fraction of template words found near
    their expected positions. A match nested in a longer one, such as CC BY-NC in CC BY-NC-SA, appears in
    `matches` but does not contribute to `licenses`; matches with identical spans all contribute.

    Runs in a single pass with no shuffle. Each result depends only on the row's text, so IDs may be null or
    duplicated. A null or empty text has no words and no matches.
    """
    index = LicenseIndex(templates, min_score)
    return with_derived_columns(
        docs,
        map_texts(index.scan, _SCAN_SCHEMA, text_or_empty()),
        select_fields("n_words", "licenses", "matches"),
    )


class _TokenizedTemplate(NamedTuple):
    """A template split into words, with the offset of each key phrase."""

    label: str
    words: list[bytes]
    key_phrases: list[tuple[int, list[bytes]]]
    slack: int


class LicenseIndex:
    """Inverted index from each anchor word to the templates and offsets where it occurs."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_score: float) -> None:
        words = TokenizedTexts(
            [template.text.encode() for template in templates], PUNCTUATION_SPLIT_TABLE
        )
        if len(words.starts) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"the templates may hold {MAX_TEMPLATE_WORDS} words at most"
            )
        self.min_score = min_score
        self.wordings = [_tokenize_template(template) for template in templates]
        doc_freqs = Counter(
            word for template in self.wordings for word in set(template.words)
        )
        self.idf = {
            word: math.log(1 + len(templates) / doc_freq)
            for word, doc_freq in doc_freqs.items()
        }
        anchors = [
            (i, offset)
            for i, template in enumerate(self.wordings)
            for offset in self._anchors(template.words)
        ]
        self.template, self.offset = np.array(anchors, np.int64).reshape(-1, 2).T
        self.postings = PostingsIndex.of(
            words.hashes[words.bounds[self.template] + self.offset]
        )
        self.needed = np.minimum(words.counts, MIN_MATCHING_ANCHORS)

    def scan(self, texts: list[bytes]) -> pa.Array:
        """Return the word count, licenses and matches for each text."""
        words = TokenizedTexts(texts, PUNCTUATION_SPLIT_TABLE)
        best_matches = [{} for _ in texts]
        for text_idx, template_idx, start in self._candidates(words):
            if result := self._verify(words, text_idx, template_idx, start):
                pos, match = result
                current_best = best_matches[text_idx].get((template_idx, pos), match)
                best_matches[text_idx][template_idx, pos] = max(
                    current_best, match, key=lambda m: m.score
                )
        matches = [
            sorted(best.values(), key=lambda m: (m.first_word, -m.end_word, m.template))
            for best in best_matches
        ]
        licenses = pa.array(
            [_outermost_labels(text_matches) for text_matches in matches],
            pa.list_(pa.string()),
        )
        columns = [
            words.counts,
            licenses,
            pa.array(matches, pa.list_(_MATCH_ARROW_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "licenses", "matches"])

    def _anchors(self, words: list[bytes]) -> list[int]:
        rarest_first = sorted(
            range(len(words)),
            key=lambda offset: (-self.idf[words[offset]], -len(words[offset])),
        )
        return rarest_first[
            : max(MIN_MATCHING_ANCHORS, round(len(words) * ANCHOR_FRACTION))
        ]

    def _candidates(self, words: TokenizedTexts) -> list[list[int]]:
        """Return the (text index, template index, start position) candidates with enough anchor votes."""
        word_idx, posting_idx = self.postings.look_up(words.hashes)
        text_idx = words.text_of[word_idx]
        votes = np.column_stack(
            [
                text_idx,
                self.template[posting_idx],
                word_idx - words.bounds[text_idx] - self.offset[posting_idx],
            ]
        )
        candidates, n_votes = np.unique(votes, axis=0, return_counts=True)
        return candidates[n_votes >= self.needed[candidates[:, 1]]].tolist()

    def _verify(
        self, words: TokenizedTexts, text_idx: int, template_idx: int, start: int
    ) -> tuple[int, LicenseMatch] | None:
        """Verify a candidate near `start`. Return its first key phrase's position and the match, or None."""
        label, template_words, key_phrases, slack = self.wordings[template_idx]
        low = max(start - slack, 0)
        high = min(start + len(template_words) + slack, words.counts[text_idx])
        window = words.spelt(
            words.bounds[text_idx] + low, words.bounds[text_idx] + high
        )
        word_positions = defaultdict(list)
        for pos, word in enumerate(window, low):
            word_positions[word].append(pos)

        def find_nearest(offset: int, phrase: list[bytes]) -> int | None:
            within_slack = (
                pos
                for pos in word_positions[phrase[0]]
                if abs(pos - start - offset) <= slack
            )
            full_matches = (
                pos
                for pos in within_slack
                if window[pos - low : pos - low + len(phrase)] == phrase
            )
            return min(
                full_matches, key=lambda pos: abs(pos - start - offset), default=None
            )

        phrase_positions = [find_nearest(*phrase) for phrase in key_phrases]
        if None in phrase_positions:
            return None
        hits = [
            (pos, word)
            for i, word in enumerate(template_words)
            if (pos := find_nearest(i, [word])) is not None
        ]
        score = sum(self.idf[word] for _, word in hits) / sum(
            self.idf[word] for word in template_words
        )
        match = LicenseMatch(label, template_idx, min(hits)[0], max(hits)[0] + 1, score)
        return (phrase_positions[0], match) if score >= self.min_score else None


def _tokenize_template(template: LicenseTemplate) -> _TokenizedTemplate:
    texts = (template.text, *template.key_phrases)
    words, *phrases = (
        text.encode().translate(PUNCTUATION_SPLIT_TABLE).split() for text in texts
    )
    key_phrases = [
        (next(_find_phrase_offsets(phrase, words), None), phrase)
        for phrase in phrases or [words]
    ]
    if any(offset is None or not phrase for offset, phrase in key_phrases):
        raise ValueError(
            f"a template of {template.label} is empty or lacks one of its own key phrases"
        )
    return _TokenizedTemplate(
        template.label,
        words,
        key_phrases,
        math.ceil(len(words) * SLACK_FRACTION) if phrases else 0,
    )


def _find_phrase_offsets(phrase: list[bytes], words: list[bytes]) -> Iterator[int]:
    return (
        offset
        for offset in range(len(words))
        if words[offset : offset + len(phrase)] == phrase
    )


def _outermost_labels(matches: list[LicenseMatch]) -> list[str]:
    """Return the labels of matches not nested in a longer one. Input must be sorted by start, then longest first."""
    labels, outer_span = set(), (0, 0)
    for match in matches:
        if (
            match.end_word > outer_span[1]
            or (match.first_word, match.end_word) == outer_span
        ):
            labels.add(match.label)
            outer_span = (match.first_word, match.end_word)
    return sorted(labels)
