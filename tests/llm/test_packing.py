import random
from collections import Counter

import numpy as np
import pytest

from quayside.llm.packing import (
    NUM_LENGTH_GROUPS,
    LARGE_CHUNK_FRACTIONS,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from quayside.llm.packing_plan import plan_packing, round_up_in_groups
from quayside.llm.tokens import tokenizer_file
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import row_multiset, make_df


def count_planned_sequences(
    lengths, capacity, large_shares=LARGE_CHUNK_FRACTIONS, num_groups=NUM_LENGTH_GROUPS
):
    plan = plan_packing(Counter(lengths), capacity, large_shares, num_groups)
    chunks = [(step, i) for step in plan for i in range(step.sequences * step.each)]
    ranks = [
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    ]
    assert sorted((step.length, step.first_rank + i) for step, i in chunks) == sorted(
        ranks
    )
    placements = [
        (
            step.first_sequence + i // step.each,
            step.offset + i % step.each * step.length,
            step.length,
        )
        for step, i in chunks
    ]
    return brute_force.count_valid_sequences(placements, capacity)


def test_length_groups_are_equal_sized_and_keyed_by_max_length():
    assert round_up_in_groups({9: 1, 8: 3, 6: 1, 5: 4}, 3) == {
        9: {9: 1, 8: 2},
        8: {8: 1, 6: 1, 5: 1},
        5: {5: 3},
    }


def test_best_fit_decreasing_worst_case_is_packed_optimally():
    lengths = [510] * 600 + [270] * 600 + [260] * 600 + [230] * 1200
    assert brute_force.best_fit_decreasing(lengths, 1000) == 1100
    assert count_planned_sequences(lengths, 1000, large_shares=[0.2]) == 900


@pytest.mark.parametrize("seed", range(30))
def test_random_plans_are_valid(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 64, 300])
    lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 500))]
    large_fraction = rng.choice([0.05, 0.25, 0.6])
    num_groups = rng.choice([1, 5, 64])
    assert count_planned_sequences(
        lengths, capacity, [large_fraction], num_groups
    ) <= len(lengths)


def test_typical_web_page_lengths_pack_with_minimal_padding():
    rng = random.Random(4)
    lengths = [int(rng.lognormvariate(6.5, 1)) % 4096 + 1 for _ in range(30_000)]
    assert count_planned_sequences(lengths, 4096) <= 1.002 * sum(lengths) / 4096


def test_plan_size_does_not_grow_with_corpus_size():
    counts = {length: 10**9 + length for length in range(1, 513)}
    plan = plan_packing(counts, 512, [0.25], 64)
    assert len(plan) < 10 * 512
    assert sum(step.sequences * step.each for step in plan) == sum(counts.values())


def test_skewed_lengths_and_duplicate_rows_pack_without_overlap(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, 0, rng.choice([37, rng.randint(1, 100)]), "stale")
        for doc_id in range(3000)
    ]
    rows += rows[:20]
    packed_rows = pack_chunks(
        make_df(spark, "doc_id bigint, piece int, length bigint, offset string", *rows),
        100,
    ).collect()
    assert row_multiset(row[:3] for row in packed_rows) == row_multiset(
        row[:3] for row in rows
    )
    num_sequences = brute_force.count_valid_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 100
    )
    assert (
        num_sequences
        <= brute_force.best_fit_decreasing([row[2] for row in rows], 100) + 2
    )


def test_assembled_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    packed_df = pack_chunks(
        tokenize_and_chunk(
            make_edge_case_documents(spark), tokenizer_file("word_bpe_49k.json"), 1
        )
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in packed_df.drop("ids").collect()
    ]
    assert row_multiset(actual) == row_multiset(brute_force.pieces(EDGE_CASE_ROWS))


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(documents(spark), tokenizer_file("word_bpe_49k.json"), 1)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            make_df(
                spark,
                "doc_id bigint, piece int, length bigint",
                (1, 0, 11),
                (2, 0, None),
                (3, 0, 10),
            ),
            10,
        )
