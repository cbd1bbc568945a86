import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import jaccard, joins, tiles
from quayside.llm.batches import select_texts
from quayside.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from quayside.llm.shingles import (
    Similarity,
    bitmap_of,
    exact_overlap,
    fold_bitmaps,
    overlap_upper_bound,
    shingle_sets,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    words,
)
from tests.support import row_multiset


def edited(rng, original, edit_count):
    tokens = list(original)
    for _ in range(edit_count):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
    return tokens


def make_near_duplicates(seed):
    """Generate edit chains near the similarity threshold and size band boundaries; about half share a long footer."""
    rng = random.Random(seed)
    footer, texts = words(rng, 40), []
    for size in [1, 2, 4, 6, 9, 17, 33, 36, 64, 70, 130, 140, 260, 300]:
        variants = [words(rng, size) + footer * rng.randint(0, 1)]
        for _ in range(rng.choice([3, 30, 60])):
            parent = rng.choice(variants)
            prefix_length = len(parent) - rng.choice(
                [0, 0, rng.randint(0, len(parent) // 4)]
            )
            variants.append(
                edited(rng, parent[:prefix_length], rng.randint(0, 1 + size // 30))
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def test_bitmaps_of_any_width_never_underestimate_overlap():
    texts = make_near_duplicates(0)[:120]
    sets = shingle_sets(pa.array(texts), 3)
    expected = [brute_force.shingles(text, 3) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        bitmaps = fold_bitmaps([bitmap_of(sets[a]), bitmap_of(sets[b])])
        bound = overlap_upper_bound(
            bitmaps[0], bitmaps[1:], np.array([len(sets[a]) + len(sets[b])])
        )
        assert (
            bound[0]
            >= exact_overlap(sets[a], sets[b])
            == len(expected[a] & expected[b])
        )


@pytest.mark.parametrize(
    "similarity", [Similarity(3, 90), Similarity(5, 80), Similarity(1, 40)], ids=str
)
def test_pairs_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "CELL_SIDE", 16)
    texts = make_near_duplicates(similarity.words)
    sets = [brute_force.shingles(text, similarity.words) for text in texts]
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs, membership = find_similar_pairs(
        make_numbered_documents(spark, texts), similarity
    )
    assert row_multiset(membership) == row_multiset(enumerate(canonical_ids))
    expected = brute_force.similar_links(sets, similarity.percent)
    assert row_multiset(pairs) == row_multiset(
        pair for pair in expected if {*pair[:2]} <= {*canonical_ids}
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, crowded):
    similarity = Similarity(5, 80) if crowded else Similarity(3, 90)
    if crowded:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(tiles, "LEAST_COMMON_COUNT", 4)
        monkeypatch.setattr(jaccard, "AFFORDABLE_COMPARISONS_PER_MEMBER", 1)
    texts = make_near_duplicates(10 + crowded)
    actual = find_near_duplicate_groups(
        make_numbered_documents(spark, texts), similarity
    )
    assert row_multiset(actual) == row_multiset(
        brute_force.find_similar_groups(texts, similarity)
    )


def test_large_duplicate_group_verifies_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(12)
    original = words(rng, 200)
    texts = [
        " ".join(edited(rng, original, rng.randint(0, 3))) for _ in range(2000)
    ] + ["tiny"] * 1000
    candidate_counts = []
    original_verify = jaccard._verify

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    assert sorted(
        row.doc_id
        for row in drop_near_duplicates(make_numbered_documents(spark, texts)).collect()
    ) == [0, 2000]
    assert sum(candidate_counts) < 4 * len(texts)


def test_shared_footer_assigns_no_tiles_even_if_sketch_misses_it(spark, monkeypatch):
    monkeypatch.setattr(tiles, "LEAST_COMMON_COUNT", 10**6)
    rng = random.Random(13)
    footer = words(rng, 20)
    texts = select_texts(
        make_numbered_documents(
            spark, [" ".join(words(rng, 200) + footer) for _ in range(300)]
        )
    )
    assert (
        tiles.assign_tiles(
            texts, Similarity(), tiles.compute_shingle_stats(texts, Similarity())[1]
        ).count()
        == 0
    )


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (20, "ONE"),
        (21, "a row that has no id at all"),
        (22, "one id with a first text"),
    ]
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, *extra_rows), allowMissingColumns=True
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert row_multiset(deduplicated.select("doc_id", "text")) == row_multiset(
        [*EDGE_CASE_ROWS, extra_rows[1]]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark)).count() == 0
