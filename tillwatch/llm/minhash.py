"""Shingle sets and MinHash signatures, computed on the executors.

Standard LSH banding with eight minhashes per band needs eight new hashes per table. Tensoring reuses
hashes across tables: it builds two collections of `m` half-band keys with four minhashes each, and every
(left, right) pair forms the key of one table. This yields `m * m` tables from `8 * m` minhashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tillwatch.llm.words import WHITESPACE_SPLIT_TABLE, TokenizedTexts, map_texts, mix64

HASHES_PER_HALF_BAND = 4

PARITY_BITS_PER_SHINGLE = 2
MIN_PARITY_BITS = 512

_SIGNATURE_SCHEMA = "digest binary, n_shingles bigint, lefts array<bigint>, rights array<int>, parity array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and false negative rate for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of `shingle_words` words; a shorter text forms a single
    shingle. Words are split on ASCII whitespace, with A-Z lowercased. Two texts are near duplicates if their
    Jaccard similarity is at least `threshold`. A pair exactly at the threshold fails to collide in any LSH
    table with probability at most `miss_rate`; more similar pairs are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold < 1
            and self.shingle_words >= 1
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "the threshold must be in [0.5, 1), the miss rate in (0, 1), and a shingle needs a word"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for comparisons without rounding error."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    @property
    def n_halves(self) -> int:
        """The number of half-band keys per collection. A pair is missed if all keys differ in either collection."""
        return math.ceil(
            math.log(self.miss_rate / 2)
            / math.log(1 - self.threshold**HASHES_PER_HALF_BAND)
        )

    def shingles(self, text: Column) -> Column:
        """Return the text's full shingle set as an array of 64-bit hashes."""

        def build_shingle_lists(texts: list[bytes]) -> pa.Array:
            shingles, offsets = self._sets(texts)
            return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

        return map_texts(build_shingle_lists, "array<bigint>", text)

    def signature(self, text: Column) -> Column:
        """Return the shingle set's `digest`, size, half-band keys (`lefts`, `rights`) and `parity` bitmap."""
        return map_texts(self._sign, _SIGNATURE_SCHEMA, text)

    def _sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted shingle sets of all texts as one flat array, along with the offsets delimiting them."""
        words = TokenizedTexts(texts, WHITESPACE_SPLIT_TABLE)
        window_starts, hashes = words.windows(self.shingle_words)
        short_indices = np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        )
        short_shingles = (
            b" ".join(words.spelt(words.bounds[i], words.bounds[i + 1]))
            for i in short_indices
        )
        insert_positions = np.searchsorted(window_starts, words.bounds[short_indices])
        hashes = np.insert(
            mix64(hashes),
            insert_positions,
            np.fromiter(map(xxhash.xxh3_64_intdigest, short_shingles), np.uint64),
        )
        offsets = np.searchsorted(
            np.insert(window_starts, insert_positions, words.bounds[short_indices]),
            words.bounds,
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = np.ones(len(hashes) + 1, bool)
        is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
        is_first_occurrence[offsets] = True
        distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
        return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def _sign(self, texts: list[bytes]) -> pa.Array:
        shingles, offsets = self._sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        left_keys, right_keys = np.hsplit(self._half_keys(shingles, offsets), 2)
        key_offsets = np.arange(len(offsets)) * self.n_halves
        columns = {
            "digest": pa.array(digests, pa.binary()),
            "n_shingles": pa.array(np.diff(offsets)),
            "lefts": pa.ListArray.from_arrays(
                key_offsets, left_keys.ravel().astype(np.int64)
            ),
            "rights": pa.ListArray.from_arrays(
                key_offsets, right_keys.ravel().astype(np.int32)
            ),
            "parity": _parity_bitmaps(shingles, np.diff(offsets)),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())

    def _half_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return both collections' half-band keys, one row per set. Each key hashes its minhashes and its index."""
        n_keys = 2 * self.n_halves
        non_empty = np.flatnonzero(np.diff(offsets))
        multipliers = (
            mix64(
                np.arange(1, n_keys * HASHES_PER_HALF_BAND + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        high_bits = (shingles >> 32).astype(np.uint32)
        starts = offsets[non_empty]
        minhashes = np.array(
            [
                np.minimum.reduceat(high_bits * multiplier, starts)
                for multiplier in multipliers
            ],
            np.uint64,
        )
        keys = np.tile(
            np.arange(1, n_keys + 1, dtype=np.uint64) << 32, (len(offsets) - 1, 1)
        )
        for minhash_block in np.split(minhashes, HASHES_PER_HALF_BAND):
            keys[non_empty] = mix64(keys[non_empty] ^ minhash_block.T)
        return keys


def _parity_bitmaps(shingles: np.ndarray, set_sizes: np.ndarray) -> pa.Array:
    """Build a parity bitmap for each set, in which every shingle toggles one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the
    sets' symmetric difference. Widths are powers of two so a wider bitmap can be XOR-folded to match a narrower one.
    """
    min_widths = np.maximum(PARITY_BITS_PER_SHINGLE * set_sizes, MIN_PARITY_BITS)
    widths = 2 ** np.ceil(np.log2(min_widths)).astype(np.int64)
    bit_offsets = np.concatenate([[0], np.cumsum(widths)])
    bit_positions = np.repeat(bit_offsets[:-1], set_sizes) + (
        shingles.view(np.int64) & np.repeat(widths - 1, set_sizes)
    )
    toggle_counts = np.bincount(bit_positions, minlength=bit_offsets[-1]).astype(
        np.uint8
    )
    return pa.ListArray.from_arrays(
        bit_offsets // 64, np.packbits(toggle_counts & 1).view(np.int64)
    )
