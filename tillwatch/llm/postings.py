"""A compact hash index for batched lookups where nearly all queries miss."""

from typing import NamedTuple, Self

import numpy as np

from tillwatch.llm.words import concat_ranges

_MIN_SLOT_BITS = 16
_EXTRA_SLOT_BITS = 3


class PostingsIndex(NamedTuple):
    """Sorted 64-bit hashes, their original entry indices, and an occupancy mask of hash prefixes for prefiltering."""

    hashes: np.ndarray
    entries: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Self:
        """Build an index from the entries' hashes, which may contain duplicates."""
        slot_bits = max(_MIN_SLOT_BITS, len(hashes).bit_length() + _EXTRA_SLOT_BITS)
        occupied = np.zeros(2**slot_bits, bool)
        occupied[hashes >> (64 - slot_bits)] = True
        entries = np.argsort(hashes, kind="stable").astype(np.int32)
        return cls(hashes[entries], entries, occupied)

    def runs(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matching queries, with the start and length of each one's run in `entries`."""
        shift = 65 - len(self.occupied).bit_length()
        candidates = np.flatnonzero(self.occupied[(queries >> shift).view(np.int64)])
        starts, ends = (
            np.searchsorted(self.hashes, queries[candidates], side)
            for side in ("left", "right")
        )
        is_match = ends > starts
        return candidates[is_match], starts[is_match], (ends - starts)[is_match]

    def look_up(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of every pair with equal hashes."""
        query_indices, starts, lengths = self.runs(queries)
        return (
            np.repeat(query_indices, lengths),
            self.entries[concat_ranges(starts, lengths)],
        )
