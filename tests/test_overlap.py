import random
from datetime import datetime
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.operators import overlap
from quayside.operators.components import connected_components
from quayside.operators.overlap import find_overlap_groups, find_overlapping_trip_files
from quayside.scratch import materialize
from quayside.session import session_settings
from quayside.trips import TRIP_KEY
from tests import brute_force
from tests.support import NAN, make_archive_df, row_multiset, make_df, parquet_bytes


@pytest.mark.parametrize(("seed", "trip_count"), [(1, 25), (2, 250)])
def test_groups_and_counts_match_pairwise_comparison(spark, seed, trip_count):
    rng = random.Random(seed)
    trips_by_file = {
        f"f{n}": set(rng.sample(range(trip_count), rng.randrange(5))) for n in range(70)
    }
    trips_by_file |= {
        f"copy {n}": trips_by_file[f"f{n % 4}"] | {-1 - n % 3} for n in range(20)
    }
    file_trips_df = make_df(
        spark,
        "object_key string, trip int",
        *((key, trip) for key, trips in trips_by_file.items() for trip in trips),
    )
    groups_df = find_overlap_groups(
        make_df(spark, "object_key string", *zip(trips_by_file)), file_trips_df
    )
    assert row_multiset(groups_df) == row_multiset(
        brute_force.overlap_groups(trips_by_file)
    )


def test_skewed_trip_keys_do_not_explode_into_file_pairs(spark):
    file_count = 60_000
    files_df = spark.range(file_count).select(
        "id", F.format_string("%05d", "id").alias("object_key")
    )
    # Two hot trip keys appear in half and a third of the files; each pair of adjacent files also shares one trip.
    trip_ids = F.expr(
        "array_compact(array(if(id % 2 = 0, -1, NULL), if(id % 3 = 0, -2, NULL), id DIV 2))"
    )
    groups_df = find_overlap_groups(
        files_df.select("object_key"),
        files_df.select("object_key", F.explode(trip_ids).alias("trip")),
    )
    report = {
        row.object_key: tuple(row)[1:]
        for row in groups_df.filter("object_key < '00006'").collect()
    }
    expected_counts = [
        file_count * 2 // 3,
        1,
        file_count // 2,
        file_count // 3,
        file_count // 2,
        1,
    ]
    assert report == {
        f"{n:05d}": ("00000", file_count, count)
        for n, count in enumerate(expected_counts)
    }


@pytest.mark.parametrize("size", [300, 50_000])
def test_overlap_counts_with_many_hot_trip_keys(spark, monkeypatch, size):
    if size == 300:
        for name, value in {
            "FILES_PER_BLOCK": 100,
            "BLOCK_BITS": 64,
            "PATHS_PER_TILE": 50,
        }.items():
            monkeypatch.setattr(overlap, name, value)
    incidence_matrix = np.random.default_rng(5).random((size, 40)) < 0.25
    file_ids, trip_ids = np.nonzero(incidence_matrix)
    file_trips_df = spark.createDataFrame(
        pa.table({"object_key": file_ids.astype(str), "trip": trip_ids})
    )
    groups_df = find_overlap_groups(
        spark.range(size).selectExpr("string(id) AS object_key"),
        materialize(file_trips_df),
    )
    counts = dict(groups_df.select("object_key", "overlap_count").collect())
    masks = incidence_matrix @ (1 << np.arange(40))
    assert len(counts) == size
    assert all(
        counts[str(n)] == max(np.count_nonzero(masks & masks[n]) - 1, 0)
        for n in range(0, size, size // 300)
    )


def test_connected_components_span_arrow_batches(spark):
    rng = random.Random(4)
    chain = rng.sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((100 + n, 150) for n in range(10)),
        (7, 7),
        (200, 201),
        (201, 200),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        roots_df = connected_components(make_df(spark, "a int, b int", *edges))
    expected = [
        *((n, 0) for n in range(1, 40)),
        *((n, 100) for n in [*range(101, 110), 150]),
        (201, 200),
    ]
    assert row_multiset(roots_df) == row_multiset(expected)


def test_trip_keys_match_across_types_and_incomplete_keys_are_ignored(spark):
    def make_trip_file(vendor_ids, dtype=None, rename_column=str):
        timestamps = [datetime(2025, 1, 1)]
        row_count = len(vendor_ids)
        values = [
            timestamps * row_count,
            timestamps * row_count,
            pa.array(vendor_ids, dtype or pa.int64()),
            [1] * row_count,
            [2] * row_count,
        ]
        return parquet_bytes(dict(zip(map(rename_column, TRIP_KEY), values)))

    files = {
        "b.parquet": make_trip_file([1, 1, None]),
        "a.parquet": make_trip_file([1.0, 2.0, NAN], pa.float64(), str.upper),
        "c.parquet": make_trip_file([2], pa.int32()),
        "incomplete.parquet": make_trip_file([None]),
        "no rows.parquet": make_trip_file([]),
        "_hidden.parquet": make_trip_file([1]),
        # Deliberately truncated to simulate a corrupt file.
        "cut.parquet": make_trip_file([1])[:-9],
    }
    assert row_multiset(
        find_overlapping_trip_files(make_archive_df(spark, files))
    ) == row_multiset(
        [
            ("a.parquet", "a.parquet", 3, 2),
            ("b.parquet", "a.parquet", 3, 1),
            ("c.parquet", "a.parquet", 3, 1),
            ("incomplete.parquet", "incomplete.parquet", 1, 0),
            ("no rows.parquet", "no rows.parquet", 1, 0),
        ]
    )
