"""Compare the divide-and-conquer scheduler with a sequential earliest-deadline-first reference."""

import random

from tests.support import collect_as_pandas
from tillwatch.llm import scheduling
from tillwatch.sources.records import create_small_df


def test_pending_blocks_carry_over_between_spans(spark, monkeypatch):
    monkeypatch.setattr(scheduling, "GROUP_BITS", 5)
    monkeypatch.setattr(scheduling, "SPAN_ROWS", 70)
    rng = random.Random(0)
    releases = [0] * 100 + [rng.randrange(500) for _ in range(300)] + [10**12] * 90
    blocks = [
        (n, release, release + rng.randrange(1, 200))
        for n, release in enumerate(releases)
    ]
    pending, slot, expected = (
        sorted(blocks, key=lambda block: (block[2], block[0])),
        -1,
        [None] * len(blocks),
    )
    while pending:
        slot = max(slot + 1, min(block[1] for block in pending))
        next_block = next(block for block in pending if block[1] <= slot)
        pending.remove(next_block)
        expected[next_block[0]] = slot
    blocks_df = create_small_df(
        spark, blocks, "id bigint, release bigint, deadline bigint"
    )
    assert (
        collect_as_pandas(scheduling.assign_slots(blocks_df, "id"), "id").slot.tolist()
        == expected
    )


def test_materialisation_count_does_not_grow_with_block_count(spark, monkeypatch):
    monkeypatch.setattr(scheduling, "GROUP_BITS", 3)
    monkeypatch.setattr(scheduling, "SPAN_ROWS", 20)
    original_materialise = scheduling.materialise
    call_counts = []

    def spy_materialise(df):
        call_counts[-1] += 1
        return original_materialise(df)

    monkeypatch.setattr(scheduling, "materialise", spy_materialise)
    for n_blocks in (12, 200):
        call_counts.append(0)
        blocks_df = spark.range(n_blocks).selectExpr(
            "id", "0L AS release", "1000 - id AS deadline"
        )
        assert collect_as_pandas(
            scheduling.assign_slots(blocks_df, "id"), "id"
        ).slot.tolist() == list(reversed(range(n_blocks)))
    assert call_counts[0] == call_counts[1]
