import random

import pytest

import corpus_pipeline
from quayside.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import row_multiset, make_df


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rng = random.Random(24)
    passage = random_text(rng, 30)
    clean_texts = {doc_id: random_text(rng, 200) for doc_id in range(100, 200)} | {
        200: f"{random_text(rng, 900)} {passage}"
    }
    expected_drops = {
        # "gruffwart" is a synthetic insult.
        "toxicity": {
            doc_id: f"{random_text(rng, 80)} gruffwart {random_text(rng, 20)}"
            for doc_id in range(300, 330)
        },
        "exact_dedup": {
            400: clean_texts[100].replace(" ", " \n"),
            401: clean_texts[100],
        },
        "jaccard_join": {
            500: f"{clean_texts[101]} and more",
            501: clean_texts[101].upper().replace("É", "é"),
        },
        "decontamination": {600: f"{random_text(rng, 100)} {passage}"},
    }
    rows = [
        row
        for texts in (clean_texts, *expected_drops.values())
        for row in texts.items()
    ]
    docs_df = make_edge_case_documents(spark).unionByName(
        documents(spark, *rows), allowMissingColumns=True
    )
    label_rows = [
        (doc_id, int(doc_id >= 300)) for doc_id in [*range(100, 180), *range(300, 320)]
    ]
    make_df(spark, "doc_id bigint, toxic int", *label_rows).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    make_df(spark, "item_id bigint, text string", (1, passage)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    expected, expected_dtypes = row_multiset([*rows, *EDGE_CASE_ROWS]), docs_df.dtypes
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        expected -= row_multiset(expected_drops[name].items())
        if name == "exact_dedup":
            expected = row_multiset(set(expected) - {(2, "")})
        assert (
            docs_df.dtypes == expected_dtypes
            and row_multiset(docs_df.select("doc_id", "text")) == expected
        ), name
    packed_df = pack(spark, docs_df, str(tmp_path)).select(
        "doc_id", "piece", "start", "length"
    )
    assert row_multiset(packed_df) == row_multiset(
        (*chunk_key, len(ids)) for *chunk_key, ids in brute_force.pieces(expected)
    )


@pytest.mark.parametrize("empty", [True, False])
def test_pipeline_runs_end_to_end(spark, data_root, empty_data_dir, empty):
    packed_df = corpus_pipeline.run(
        spark, empty_data_dir if empty else str(data_root / "sf0.001")
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty() == empty
