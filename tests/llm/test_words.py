"""Compare the vectorised word tokenizer and its n-gram hashes with a regex reference."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import lower, plain_words, split_on_whitespace
from tillwatch.llm.postings import PostingsIndex
from tillwatch.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    TokenizedTexts,
    slice_by_size,
)

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "É",
    "😀",
    " ",
    "\n",
    "\x0b",
    "\x00",
    "\x1c",
    "\xa0",
    "-",
    "_",
    "7",
    "abcdefgh",
    "x" * 31,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, length):
    for split_table, split in (
        (WHITESPACE_SPLIT_TABLE, lambda text: split_on_whitespace(lower(text))),
        (PUNCTUATION_SPLIT_TABLE, plain_words),
    ):
        tokenized = TokenizedTexts([text.encode() for text in texts], split_table)
        expected = [
            tuple(words[i : i + length])
            for words in map(split, texts)
            for i in range(len(words) - length + 1)
        ]
        starts, hashes = tokenized.windows(length)
        assert tokenized.counts.tolist() == [len(split(text)) for text in texts]
        assert [
            tuple(word.decode() for word in tokenized.spelt(start, start + length))
            for start in starts
        ] == expected
        assert (
            len(set(hashes.tolist()))
            == len(set(expected))
            == len(set(zip(hashes.tolist(), expected, strict=True)))
        )


@settings(deadline=None)
@given(*[st.lists(st.sampled_from([0, 1, 2**63, 2**63 + 1, 2**64 - 1]))] * 2)
def test_postings_lookup_returns_all_matching_pairs(entries, queries):
    matches = PostingsIndex.of(np.array(entries, np.uint64)).look_up(
        np.array(queries, np.uint64)
    )
    expected = [
        (q, e)
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
        if query == entry
    ]
    assert list(zip(*matches, strict=True)) == expected


def test_slices_cover_all_items_and_respect_size_budget():
    sizes = np.array([3, 0, 4, 50, 1, 1, 9, 0])
    parts = [sizes[part] for part in slice_by_size(sizes, 6)]
    assert np.concatenate(parts).tolist() == sizes.tolist()
    assert all(part[:-1].sum() < 6 for part in parts)
