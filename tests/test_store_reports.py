from datetime import date

from quayside.operators import store_reports
from tests.support import (
    APR,
    EARLY,
    FEB,
    JAN,
    LATE,
    LISTING_SCHEMA,
    MAR,
    row_multiset,
    make_df,
    listed,
    get_physical_plan,
)


def make_duplicated_listing(spark, *rows):
    """Build a listing DataFrame in which every row appears twice."""
    return make_df(spark, LISTING_SCHEMA, *rows, *rows)


def test_bucket_summary_includes_empty_and_unregistered_buckets(spark):
    listings_df = make_duplicated_listing(
        spark,
        listed("gone", day=JAN, bucket="old"),
        listed("a", 262_144, day=FEB),
        listed("marker/", 0, day=FEB, modified=LATE),
        listed("a", 5, day=FEB, bucket="Raw"),
    )
    buckets_df = make_df(spark, "bucket_name string", ("raw",), ("unused",))
    assert row_multiset(
        store_reports.summarize_buckets(
            store_reports.get_latest_listing(listings_df), buckets_df
        )
    ) == row_multiset(
        [
            ("raw", True, 2, 1, 262_144, 0.2, LATE),
            ("Raw", False, 1, 0, 5, 0.0, EARLY),
            ("unused", True, 0, 0, 0, 0.0, None),
        ]
    )


def test_size_ranking_breaks_ties_by_code_point_and_uses_partial_window_limit(
    spark, capsys
):
    listing_df = make_duplicated_listing(
        spark,
        listed("\U0001f695", 5),
        listed("\uffff", 5),
        listed("a", 5),
        listed("B", 5),
        listed("z", 9),
    )
    largest_df = store_reports.get_largest_per_bucket(listing_df, 4)
    assert row_multiset(largest_df.select("size_rank", "object_key")) == row_multiset(
        enumerate(["z", "B", "a", "\uffff"], 1)
    )
    assert "row_number(), 4, Partial" in get_physical_plan(largest_df, capsys)


def test_folder_summary_uses_literal_key_prefixes(spark):
    listing_df = make_duplicated_listing(
        spark, listed("top", 1), listed("a//b", 2), listed("a/", 4), listed("/ñ/x", 8)
    )
    assert row_multiset(
        store_reports.summarize_folders(listing_df).drop("bucket_name")
    ) == row_multiset(
        [
            ("", 0, 4, 1, 15),
            ("a/", 1, 2, 1, 6),
            ("a//", 2, 1, 1, 2),
            ("/", 1, 1, 0, 8),
            ("/ñ/", 2, 1, 1, 8),
        ]
    )


def test_finds_gaps_between_first_and_last_monthly_file(spark):
    non_monthly_keys = [
        "ñ_2025-13.parquet",
        "ñ_2025-01.PARQUET",
        "ñ_2025-01.parquet\n",
        "ñ_2100-01.parquet",
        "x",
    ]
    listing_df = make_duplicated_listing(
        spark,
        listed("ñ_2024-11.parquet"),
        listed("ñ_2025-02.parquet", 0),
        listed("ñ_2025-01.parquet", bucket="bronze"),
        listed("_2025-03.parquet", 0),
        *map(listed, non_monthly_keys),
    )
    assert row_multiset(
        store_reports.find_monthly_gaps(listing_df).drop("bucket_name")
    ) == row_multiset(
        [
            ("ñ", date(2024, 12, 1), "absent"),
            ("ñ", JAN, "absent"),
            ("ñ", FEB, "empty"),
            ("", MAR, "empty"),
        ]
    )


def test_diff_listings_compares_consecutive_snapshots(spark):
    listings_df = make_duplicated_listing(
        spark,
        *(listed("steady", day=day) for day in (JAN, FEB, APR)),
        listed("returns", 0, day=JAN),
        listed("returns", 0, day=APR),
        listed("edited", day=JAN),
        listed("edited", day=FEB, modified=LATE),
        listed("edited", day=APR, modified=LATE, etag="f"),
        listed("grows", day=FEB),
        listed("grows", 2, day=APR),
    )
    assert row_multiset(
        store_reports.diff_listings(listings_df).drop("bucket_name")
    ) == row_multiset(
        [
            (FEB, "returns", "removed", 0, None),
            (APR, "returns", "added", None, 0),
            (FEB, "edited", "touched", 1, 1),
            (APR, "edited", "rewritten", 1, 1),
            (FEB, "grows", "added", None, 1),
            (APR, "grows", "rewritten", 1, 2),
        ]
    )


def test_duplicate_detection_treats_earliest_copy_as_original(spark):
    listing_df = make_duplicated_listing(
        spark,
        listed("a", bucket="archive", modified=LATE),
        listed("z", bucket="bronze"),
        listed("a"),
        listed("other size", 2),
        listed("other tag", etag="E"),
        listed("empty", 0),
        listed("also empty", 0),
    )
    assert row_multiset(
        store_reports.find_duplicate_objects(listing_df)
    ) == row_multiset(
        [("archive", "a", 1, "bronze", "z", 3), ("raw", "a", 1, "bronze", "z", 3)]
    )


def test_latest_load_is_selected_by_modification_time(spark):
    listing_df = make_duplicated_listing(
        spark,
        listed("n/t/load-9/a", 1),
        listed("n/t/load-1/a", 2, modified=LATE),
        listed("n/t/load-2/deep/a", 4, modified=LATE),
        listed("n/t/load-2/", 0),
        listed("n/t/load-3", 8),
        listed("n/t/Load-4/a", 8),
        listed("n/T/load-1/a", 16),
        listed("n/t/load-5/a", 32, bucket="scratch"),
    )
    assert row_multiset(
        store_reports.summarize_superseded_storage(listing_df, ["raw"])
    ) == row_multiset(
        [
            ("raw", "n", "t", "load-2", 3, 4, 2, 3),
            ("raw", "n", "T", "load-1", 1, 16, 0, 0),
        ]
    )
