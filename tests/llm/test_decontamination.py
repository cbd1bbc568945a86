import random
import re

import numpy as np
import pytest

from quayside.llm import decontamination, joins
from quayside.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    words,
)
from tests.support import row_multiset, make_df

COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def benchmark(spark, *items):
    return make_df(spark, "item_id bigint, text string", *items)


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items, window=13):
    ngram_index = {}
    for item_id, text in items:
        item_tokens = split(text)
        for start in range(max(len(item_tokens) - window, 0) + 1 if item_tokens else 0):
            ngram_index.setdefault(
                tuple(item_tokens[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in rows:
        tokens = split(text)
        hits = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(tokens), len(hits), sorted(map(str, matched_ids)), bool(
            hits
        ) and 20 * len(hits) >= len(tokens)


def test_winnow_selects_minimum_hash_per_window():
    hashes = np.random.default_rng(0).integers(0, 9, 500).astype(np.uint64)
    assert winnow(hashes, 6).tolist() == sorted(
        {start + hashes[start : start + 6].argmin() for start in range(495)}
    )
    assert len(winnow(hashes[:5], 6)) == 0


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_matches_brute_force_on_repetitive_texts_and_short_items(
    spark, monkeypatch, large_benchmark
):
    if large_benchmark:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "FILTER_BITS_PER_FINGERPRINT", 1)
    rng = random.Random(6)

    def make_text(word_count):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", "_", ", "])
            for _ in range(word_count)
        )

    items = [
        (item_id, make_text(length))
        for item_id, length in enumerate([6, 7, 8, 9, 11, 12, 13, 14, *[40] * 12])
    ]
    rows = [(doc_id, make_text(rng.randint(0, 90))) for doc_id in range(300)]
    actual = find_contamination(documents(spark, *rows), benchmark(spark, *items))
    assert row_multiset(actual.select(COLUMNS)) == row_multiset(
        brute_force(rows, items)
    )


def test_detects_13_word_overlap_at_any_offset_but_not_12(spark):
    rng = random.Random(7)
    item = [f"w{i}" for i in range(60)]
    texts = [
        " ".join(words(rng, start) + item[start : start + size])
        for size in (13, 12)
        for start in range(48)
    ]
    actual = collect_by_id(
        find_contamination(
            make_numbered_documents(spark, texts), benchmark(spark, (1, " ".join(item)))
        )
    )
    assert [list(map(tuple, actual[start].spans)) for start in range(48)] == [
        [(n, n + 13)] for n in range(48)
    ]
    assert not any(actual[doc_id].n_hit for doc_id in range(48, 96))


def test_contamination_threshold_is_five_percent(spark):
    docs = make_numbered_documents(spark, ["answer" + " x" * 19, "answer" + " x" * 20])
    assert [
        row.doc_id
        for row in drop_contaminated(docs, benchmark(spark, (1, "Answer!"))).collect()
    ] == [1]


def test_handles_edge_case_rows(spark):
    items = [
        (1, None),
        (2, "..."),
        (None, "One"),
        (4, "second text"),
        (4, "second text"),
        (10, "has no id"),
        (9, "at"),
    ]
    items.append((11, "long"))
    docs = make_edge_case_documents(spark)
    expected = list(brute_force(EDGE_CASE_ROWS, items))
    assert row_multiset(
        find_contamination(docs, benchmark(spark, *items)).select(COLUMNS)
    ) == row_multiset(expected)
    clean_docs = drop_contaminated(docs, benchmark(spark, *items))
    assert clean_docs.dtypes == docs.dtypes
    assert row_multiset(clean_docs.select("doc_id", "text")) == row_multiset(
        row for row, result in zip(EDGE_CASE_ROWS, expected) if not result[-1]
    )


def test_handles_empty_inputs(spark):
    assert find_contamination(documents(spark), benchmark(spark, (1, "a"))).count() == 0
    assert (
        drop_contaminated(
            make_numbered_documents(spark, ["a"]), benchmark(spark)
        ).count()
        == 1
    )
