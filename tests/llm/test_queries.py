"""Validate each corpus job on the shared dataset against reference SQL, a brute-force implementation or held-out labels."""

import hashlib
import re
import zlib
from itertools import accumulate

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.shingles import Similarity
from tests.llm import brute_force
from tests.llm.support import collect_by_id
from tests.support import row_multiset, get_physical_plan, run_sql


def fetch_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        fetch_sql_rows(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id", data_dir
        )
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["duplicates", "contamination"],
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    actual_df = job(spark, data_dir)
    expected = run_sql(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert row_multiset(actual_df) == row_multiset(expected)


def test_near_duplicate_components(spark, data_dir, texts):
    doc_ids = list(texts)
    groups = brute_force.find_similar_groups(list(texts.values()), Similarity(3, 90))
    assert row_multiset(
        queries.near_duplicate_components(spark, data_dir)
    ) == row_multiset((doc_ids[a], n, doc_ids[b]) for a, n, b in groups)


def test_stored_token_ids(spark, data_dir, texts):
    encoded = [
        [*ids, 2]
        for ids in brute_force.reference_token_ids("byte_bpe_50k.json", texts.values())
    ]
    expected = zip(
        texts,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(crc32, encoded),
    )
    assert row_multiset(queries.stored_token_ids(spark, data_dir)) == row_multiset(
        expected
    )


def test_packed_sequences(spark, data_dir, texts):
    packed_rows = queries.packed_sequences(spark, data_dir).collect()
    expected = [
        (*chunk_key, len(ids), crc32(ids))
        for *chunk_key, ids in brute_force.pieces(texts.items())
    ]
    assert row_multiset(row[:5] for row in packed_rows) == row_multiset(expected)
    num_sequences = brute_force.count_valid_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 4096
    )
    assert (
        num_sequences
        <= brute_force.best_fit_decreasing([row.length for row in packed_rows], 4096)
        + 1
    )


def test_archived_pages(spark, data_dir):
    records = brute_force.archive_records(
        fetch_sql_rows("SELECT page_id, url, html FROM pages", data_dir)
    )
    expected = (
        (page_id, size, digest, record_type, refers_to)
        for page_id, record_type, size, digest, refers_to, _ in records
    )
    assert row_multiset(queries.archived_pages(spark, data_dir)) == row_multiset(
        expected
    )


def test_personal_data(spark, data_dir, texts):
    pii_by_id = collect_by_id(queries.personal_data(spark, data_dir))
    assert pii_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = brute_force.pattern_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert pii_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(pii_by_id[doc_id].spans.split(","))
        assert bool(pii_by_id[doc_id].spans) == bool(
            spans or re.search("AKIA|password=|token = ", text)
        )


def test_document_licenses(spark, data_dir, texts, capsys):
    licenses_df = queries.document_licenses(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(licenses_df, capsys))
    notice_pattern = re.compile("(?i)licensed under|released under|all rights")
    expected = (
        (doc_id, bool(notice_pattern.search(text))) for doc_id, text in texts.items()
    )
    assert row_multiset(
        licenses_df.selectExpr("doc_id", "license IS NOT NULL")
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    ("job", "verdict", "truth", "least_f1"),
    [
        (queries.toxicity_scores, "predicted = 1", "toxic = 1", 0.93),
        (queries.quality_scores, "NOT kept", "quality = 0", 0.97),
    ],
    ids=["toxicity", "quality"],
)
def test_classifiers_meet_min_f1_on_held_out_labels(
    spark, data_root, job, verdict, truth, least_f1
):
    data_dir = str(data_root / "sf0.1")
    predictions = collect_by_id(
        job(spark, data_dir).selectExpr("doc_id", "held_out", f"{verdict} AS flagged")
    )
    assert (
        len(predictions)
        == fetch_sql_rows("SELECT count(*) FROM documents", data_dir)[0][0]
    )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    labels = fetch_sql_rows(f"SELECT doc_id, {truth} FROM labels", data_dir)
    y_pred, y_true = np.array(
        [
            (predictions[doc_id].flagged, label)
            for doc_id, label in labels
            if predictions[doc_id].held_out
        ]
    ).T
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) >= least_f1
