import pytest
from pyspark.sql import functions as F

from quayside.llm import bloom, joins
from quayside.llm.joins import MaterializedTable
from quayside.session import session_settings
from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import row_multiset, make_df, get_physical_plan


@pytest.fixture(params=["broadcast", "filtered", "shuffled"])
def each_plan(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    if request.param == "shuffled":
        monkeypatch.setattr(bloom, "MOST_KEYS", -1)


def test_all_join_strategies_match_reference_join(spark, each_plan):
    rows = [
        (key, key and key % 2, f"text {key}") for key in [*range(-300, 300), 3, 3, None]
    ]
    facts_by_key = {
        (key, key and 1): f"fact {key}" for key in [*range(-3000, 3000, 3), None]
    }
    texts = make_df(spark, "key int, side int, text string", *rows)
    lookup = MaterializedTable(
        make_df(
            spark,
            "key bigint, side int, fact string",
            *((*key, fact) for key, fact in facts_by_key.items()),
        )
    )
    assert row_multiset(lookup.join_to_texts(texts, ["key", "side"])) == row_multiset(
        (*row, facts_by_key.get(row[:2])) for row in rows
    )
    assert (
        row_multiset(row for row in rows if row[:2] in facts_by_key)
        <= row_multiset(lookup.thin_out(texts, ["key", "side"]))
        <= row_multiset(rows)
    )


def test_semi_and_anti_joins_handle_edge_case_rows(spark, each_plan):
    docs = make_edge_case_documents(spark)
    ids = [6, None, 2**62, 99]
    lookup = MaterializedTable(make_df(spark, "doc_id bigint", *zip(ids)))
    for how, keep_matches in (("left_semi", True), ("left_anti", False)):
        filtered = lookup.filter(docs, how, doc_id=F.col("doc_id"))
        assert filtered.dtypes == docs.dtypes
        assert row_multiset(filtered.select("doc_id", "text")) == row_multiset(
            row for row in EDGE_CASE_ROWS if (row[0] in ids) == keep_matches
        )


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(
    spark, capsys
):
    bloom_filter = bloom.BloomFilter(spark.range(0, 200_000, 10), "id", 20_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        candidates, unmatched = bloom_filter.split(spark.range(200_000))
        assert "hashpartitioning" not in get_physical_plan(
            candidates.union(unmatched), capsys
        )
        true_positives, candidate_count = candidates.agg(
            F.count_if(F.col("id") % 10 == 0), F.count("*")
        ).first()
        assert candidate_count + unmatched.count() == 200_000
    assert true_positives == 20_000
    assert candidate_count - true_positives < 0.02 * 180_000
