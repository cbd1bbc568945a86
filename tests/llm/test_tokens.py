import json
import random
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from quayside.llm import tokens
from quayside.llm.token_files import read_stripes, read_token_files, write_token_files
from quayside.llm.tokens import WordEncoder, tokenizer_file
from quayside.session import session_settings
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import row_multiset

FRAGMENTS = [
    *"abZ1 ..,,\n\t'<=",
    "  ",
    "'s",
    "'ll",
    "é",
    "é",
    "̸",
    "İ",
    "Σ",
    "漢",
    "😀",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\x00",
    "\r\n",
    "<|endoftext|>",
    " the",
]


def count_decoded_rows(spark, token_dir, doc_id):
    """Return the number of rows the ORC scan outputs for a single doc_id lookup."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lookup_df = read_token_files(spark, token_dir, [doc_id])
        lookup_df.collect()
    return (
        lookup_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 500)
    rng = random.Random(2)
    encoder = WordEncoder(Path(tokenizer_file(name)).read_text("utf-8"))
    for _ in range(2):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(4000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == brute_force.reference_token_ids(name, texts)


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(
        Path(tokenizer_file("byte_bpe_50k.json")).read_text("utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = WordEncoder(json.dumps(tokenizer_config)).encode(pa.array(["One, two."]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(json.dumps(tokenizer_config)).encode("One, two.").ids
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    write_token_files(
        make_edge_case_documents(spark),
        str(tmp_path),
        tokenizer_file("byte_bpe_50k.json"),
        2,
    )
    stored_rows = read_stripes(spark, str(tmp_path)).orderBy("start").collect()
    expected = brute_force.reference_token_ids(
        "byte_bpe_50k.json", (text or "" for _, text in EDGE_CASE_ROWS)
    )
    assert row_multiset((row.doc_id, row.ids) for row in stored_rows) == row_multiset(
        (doc_id, np.array([*ids, 2], "<u4").tobytes())
        for (doc_id, _), ids in zip(EDGE_CASE_ROWS, expected)
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]


def test_orc_files_have_stripes_and_lookups_use_indexes(spark, tmp_path):
    rng = random.Random(3)
    rows = [(3 * i, random_text(rng, 40)) for i in rng.sample(range(12_000), 12_000)]
    write_token_files(
        documents(spark, *rows),
        str(tmp_path),
        tokenizer_file("byte_bpe_50k.json"),
        2,
        stripe_bytes=4096,
    )
    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/*.orc"))]
    assert 1 < len(files) < sum(file.nstripes for file in files)
    assert {(file.row_index_stride, file.file_version) for file in files} == {
        (1000, "0.12")
    }
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == sorted(dict(rows))

    expected_ids = brute_force.reference_token_ids(
        "byte_bpe_50k.json", (text for _, text in sorted(rows))
    )
    lookup_df = read_token_files(spark, str(tmp_path), [30_000, 30_001])
    start = sum(len(ids) + 1 for ids in expected_ids[:10_000])
    assert row_multiset(lookup_df) == row_multiset(
        [(30_000, start, len(expected_ids[10_000]) + 1, [*expected_ids[10_000], 2])]
    )
    assert (
        read_stripes(spark, str(tmp_path)).filter("doc_id = 30000").first()[:3]
        == lookup_df.first()[:3]
    )
    # The missing ID falls within a row group's min/max range, so only the Bloom filter can skip that group.
    assert 0 < count_decoded_rows(spark, str(tmp_path), 30_000) <= 1000
    assert count_decoded_rows(spark, str(tmp_path), 30_001) == 0


def test_write_accepts_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_token_files(
        documents(spark), str(tmp_path), tokenizer_file("byte_bpe_50k.json"), 2
    )
    assert read_stripes(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, (1, "a")),
            str(tmp_path),
            tokenizer_file("byte_bpe_50k.json"),
            2,
        )
