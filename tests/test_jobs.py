"""Check each built-in job on the shared dataset against its reference SQL or a brute-force implementation."""

import hashlib
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from quayside import scan_table
from quayside.plans import get_job_sql
from quayside.plans.registry import discover_jobs
from quayside.trips import MEASURES, PICKUP, TRIP_KEY
from tests import brute_force
from tests.support import row_multiset, run_sql, try_read

JOBS = discover_jobs()
SQL = get_job_sql()

SPARK_TYPES = {
    "int32": "int",
    "int64": "bigint",
    "double": "double",
    "string": "string",
}

ROWS_FROM_EMPTY_TABLES = {
    "reconcile_load": 1,
    "load_table": 1,
    "load_trip_file_again": 3,
    "verify_catalog_tables": 6,
    "reconcile_counts": 1,
    "row_count": 1,
    "preview_schema": 55,
    "column_profile": 21,
    "plausible_value_limits": 4,
}


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return lambda name: JOBS[name](spark, data_dir)


def run_jobs(spark, job_names, data_dir):
    """Run the jobs and return their completed futures. Jobs in one module may share a table, so they run serially."""
    executors = defaultdict(lambda: ThreadPoolExecutor(1))
    futures = {
        name: executors[JOBS[name].__module__].submit(
            lambda job: job(spark, data_dir).toArrow(), JOBS[name]
        )
        for name in job_names
    }
    for executor in executors.values():
        executor.shutdown()
    return futures


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_jobs(spark, SQL, data_dir)


@pytest.fixture(scope="module")
def results_from_empty_tables(spark, empty_data_dir):
    return run_jobs(spark, JOBS, empty_data_dir)


@pytest.fixture(scope="module")
def records(data_dir):
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def zone(records):
    return {row["object_key"]: row["content"] for row in records("raw_objects")}


@pytest.fixture(scope="module")
def data_files(zone):
    """Map each data file's key to its Arrow table, or to None if the file is unreadable."""
    data_keys = (
        key for key in zone if brute_force.is_safe(key) and key.endswith(".parquet")
    )
    return {key: try_read(zone[key]) for key in data_keys}


@pytest.fixture(scope="module")
def served(records):
    ok_responses = [row for row in records("source_files") if row["http_status"] == 200]
    return {
        row["source_uri"]: row["content"]
        for row in ok_responses
        if row["content"] is not None
    }


@pytest.fixture(scope="module")
def requests(records):
    return sorted(records("load_requests"), key=lambda request: request["request_id"])


@pytest.fixture(scope="module")
def yellow(data_dir):
    return pq.read_table(f"{data_dir}/yellow_trips.parquet")


def rows_with_lowercase_columns(table):
    return table.rename_columns(
        [name.lower() for name in table.column_names]
    ).to_pylist()


def target_of(request):
    names = (request["namespace_name"], request["table_name"])
    if all(
        re.fullmatch("[A-Za-z0-9_]+", name or "") for name in names
    ) and brute_force.is_safe(request["object_key"]):
        return ".".join(names).lower()
    return None


def test_every_sql_query_has_a_registered_job():
    assert SQL.keys() <= JOBS.keys()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(name, results, data_dir):
    result = results[name].result()
    expected = run_sql(SQL[name], data_dir)
    assert result.column_names == expected.column_names
    assert row_multiset(result) == row_multiset(expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(name, results_from_empty_tables):
    assert results_from_empty_tables[
        name
    ].result().num_rows == ROWS_FROM_EMPTY_TABLES.get(name, 0)


def test_file_inventory(run, zone):
    expected = [
        (key, len(content), round(len(content) / 2**20, 1))
        for key, content in zone.items()
    ]
    assert row_multiset(run("file_inventory")) == row_multiset(expected)


def test_verify_raw_zone(run, zone):
    expected = []
    for key, content in zone.items():
        table = try_read(content)
        metadata = (
            (None, None) if table is None else (table.num_rows, table.column_names)
        )
        expected.append(
            (key, round(len(content) / 2**20, 1), table is not None, *metadata)
        )
    assert row_multiset(run("verify_raw_zone")) == row_multiset(expected)


def test_repair_raw_zone(run, zone, served, requests):
    def count_rows(content):
        return None if (table := try_read(content)) is None else table.num_rows

    latest_uris = {
        row["object_key"]: row["source_uri"]
        for row in requests
        if row["source_uri"] is not None
    }
    expected = []
    for key in latest_uris.keys() & zone.keys():
        old, new = zone[key], served.get(latest_uris[key])
        if new is None or new == old or count_rows(new) is None:
            action = (
                "source_gone"
                if new is None
                else "same" if new == old else "source_broken"
            )
            new = old
        else:
            action = "repaired" if count_rows(old) is None else "refreshed"
        expected.append(
            (
                key,
                latest_uris[key],
                action,
                count_rows(old),
                count_rows(new),
                hashlib.sha256(new).hexdigest(),
            )
        )
    assert row_multiset(run("repair_raw_zone")) == row_multiset(expected)


@pytest.mark.parametrize("name", ["scan_raw_files", "stream_load_raw_files"])
def test_reads_all_rows_from_valid_files(name, run, data_files, yellow):
    columns = yellow.drop("file_month").column_names
    expected = [
        (key, *map(row.get, columns))
        for key, table in data_files.items()
        if table is not None
        for row in rows_with_lowercase_columns(table)
    ]
    result_df = run(name)
    assert result_df.columns == ["object_key", *columns]
    assert row_multiset(result_df) == row_multiset(expected)


def test_load_with_file_quarantine(run, zone, data_files):
    expected = []
    for key, table in data_files.items():
        if table is None:
            status = (
                "damaged"
                if zone[key].startswith(b"PAR1")
                else "not_parquet" if zone[key] else "empty"
            )
            expected.append((key, status, 0, None, None))
        else:
            pickups = table[PICKUP].drop_null().to_pylist()
            expected.append(
                (
                    key,
                    "loaded",
                    table.num_rows,
                    min(pickups, default=None),
                    max(pickups, default=None),
                )
            )
    assert row_multiset(run("load_with_file_quarantine")) == row_multiset(expected)


def test_schema_drift_report(run, data_files, yellow):
    target_types = {
        field.name: SPARK_TYPES.get(str(field.type))
        for field in yellow.drop("file_month").schema
    }
    expected = []
    for key, table in data_files.items():
        if table is None:
            continue
        fields = {
            field.name.lower(): (field.name, SPARK_TYPES.get(str(field.type)))
            for field in table.schema
        }
        expected += [
            (key, name, "missing", None, None, target_types[name])
            for name in target_types.keys() - fields.keys()
        ]
        for name, (original_name, dtype) in fields.items():
            drift = (
                "extra"
                if name not in target_types
                else "retyped" if dtype != target_types[name] else "recased"
            )
            if drift != "recased" or original_name != name:
                expected.append(
                    (key, name, drift, original_name, dtype, target_types.get(name))
                )
    assert row_multiset(run("schema_drift_report")) == row_multiset(expected)


def test_overlapping_file_groups(run, data_files):
    trips_by_file = {
        key: {
            trip
            for row in rows_with_lowercase_columns(table)
            if None not in (trip := tuple(map(row.get, TRIP_KEY)))
        }
        for key, table in data_files.items()
        if table is not None
    }
    assert row_multiset(run("overlapping_file_groups")) == row_multiset(
        brute_force.overlap_groups(trips_by_file)
    )


def test_load_requested_tables(run, spark, zone, served, requests):
    files = dict(zone)
    keys_by_target = defaultdict(set)
    for request in filter(target_of, requests):
        keys_by_target[target_of(request)].add(request["object_key"])
        if request["source_uri"] in served:
            files.setdefault(request["object_key"], served[request["source_uri"]])
    report = {
        row.target: tuple(row)[1:] for row in run("load_requested_tables").collect()
    }
    assert report.keys() == keys_by_target.keys()
    for target, target_keys in keys_by_target.items():
        tables = [try_read(files.get(key, b"")) for key in target_keys]
        if invalid_count := sum(table is None for table in tables):
            assert report[target] == (
                "failed",
                len(target_keys),
                invalid_count,
                None,
                None,
            )
        else:
            rows, loaded_df = [
                row for table in tables for row in rows_with_lowercase_columns(table)
            ], scan_table(spark, target)
            assert report[target] == (
                "loaded",
                len(target_keys),
                0,
                len(rows),
                len(rows),
            )
            assert row_multiset(loaded_df) == row_multiset(
                tuple(row.get(name.lower()) for name in loaded_df.columns)
                for row in rows
            )


def test_load_remote_file_to_catalog_matches_sequential_loads(
    run, spark, served, requests
):
    files = {}
    request_counts = defaultdict(int)
    latest_loads = {}
    for request in filter(target_of, requests):
        uri = request["source_uri"] or ""
        key = request["object_key"]
        if uri.startswith("https://") and " " not in uri:
            request_counts[target_of(request)] += 1
            if uri in served:
                files.setdefault(key, served[uri])
            if (table := try_read(files.get(key, b""))) is not None:
                latest_loads[target_of(request)] = (
                    request["request_id"],
                    key,
                    table.num_rows,
                    table.num_rows,
                )
    expected = [
        (
            target,
            "loaded" if target in latest_loads else "failed",
            count,
            *latest_loads.get(target, [None] * 4),
        )
        for target, count in request_counts.items()
    ]
    assert row_multiset(run("load_remote_file_to_catalog")) == row_multiset(expected)
    for target, (_, key, *_) in latest_loads.items():
        assert scan_table(spark, target).columns == try_read(files[key]).column_names
        assert row_multiset(scan_table(spark, target)) == row_multiset(
            try_read(files[key])
        )


def test_stream_land_requests(run, zone, served, requests):
    uris_by_key = defaultdict(list)
    for request in requests:
        if brute_force.is_safe(request["object_key"]):
            uris_by_key[request["object_key"]].append(request["source_uri"])
    report = run("stream_land_requests").collect()
    assert sorted(row.object_key for row in report) == sorted(uris_by_key)
    for key, status, request_count, digest in report:
        bodies = (
            [zone[key]]
            if key in zone
            else [served[uri] for uri in uris_by_key[key] if uri in served]
        )
        assert status == ("kept" if key in zone else "landed" if bodies else "failed")
        assert request_count == len(uris_by_key[key])
        assert digest in (
            [hashlib.sha256(body).hexdigest() for body in bodies] or [None]
        )


def test_reconcile_fingerprints(run, records):
    datasets = [defaultdict(list), defaultdict(list)]
    for rows_by_month, name in zip(datasets, ("reissued_trips", "yellow_trips")):
        for row in records(name):
            rows_by_month[row["file_month"]].append(row)
    source, target = datasets
    expected = [
        (
            month,
            len(source[month]),
            len(target[month]),
            row_multiset(source[month]) == row_multiset(target[month]),
        )
        for month in source.keys() | target.keys()
    ]
    assert row_multiset(
        run("reconcile_fingerprints").drop("source_fingerprint", "target_fingerprint")
    ) == row_multiset(expected)


def test_preview_any_rows(run, yellow):
    preview_rows = row_multiset(run("preview_any_rows"))
    assert preview_rows.total() == 5
    assert preview_rows <= row_multiset(yellow)


def test_sample_preview(run, yellow):
    sample = run("sample_preview").toArrow()
    assert row_multiset(sample) <= row_multiset(yellow)
    samples_by_month = dict(list(sample.to_pandas().groupby("file_month")))
    for month, population in yellow.to_pandas().groupby("file_month"):
        assert len(samples_by_month[month]) == min(1000, len(population))
        for name in (PICKUP, "trip_distance", "total_amount"):
            assert (
                brute_force.ks_distance(
                    samples_by_month[month][name].dropna(), population[name].dropna()
                )
                < 0.1
            )


def test_approx_distinct_profile(run, records):
    values = defaultdict(list)
    for row in records("yellow_trips"):
        month = row.pop("file_month")
        for name, value in row.items():
            values[month, name] += [] if value is None else [value]
    profile = run("approx_distinct_profile").collect()
    assert len(profile) == len(values)
    for month, name, value_count, estimate in profile:
        distinct_count = len(row_multiset(values[month, name]))
        assert value_count == len(values[month, name])
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_approx_quantile_profile(run, yellow):
    trips_by_month = dict(list(yellow.to_pandas().groupby("file_month")))
    profile = run("approx_quantile_profile").collect()
    assert len(profile) == len(trips_by_month) * len(MEASURES) * 5
    for month, name, percentile, value_count, estimate in profile:
        values = trips_by_month[month][name][lambda column: np.isfinite(column)]
        rank = len(values) * percentile / 100
        tolerance = 0.001 * len(values) + 1
        assert value_count == len(values)
        assert (values == estimate).any()
        assert (values < estimate).sum() <= rank + tolerance
        assert (values <= estimate).sum() >= rank - tolerance


def test_plausible_value_limits(run, yellow):
    limits = {
        row.column_name: tuple(row)[1:]
        for row in run("plausible_value_limits").collect()
    }
    assert limits == {
        name: pytest.approx(brute_force.clip(yellow[name].to_pylist()), rel=1e-11)
        for name in MEASURES
    }


def test_learned_fare_check(run, data_dir):
    valid_trips = run_sql(
        """
        SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
               file_month = (SELECT max(file_month) FROM yellow_trips) AS is_newest
        FROM yellow_trips
        WHERE ratecodeid = 1 AND trip_distance > 0 AND trip_distance <= 100
          AND isfinite(fare_amount) AND fare_amount > 0
          AND epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) BETWEEN 60 AND 10800
        """,
        data_dir,
    )
    result = run("learned_fare_check").toArrow()
    assert row_multiset(result.drop(["expected_fare", "suspect"])) == row_multiset(
        valid_trips.filter(valid_trips["is_newest"]).drop("is_newest")
    )
    predictions = result.to_pandas()
    baseline_fare = valid_trips.to_pandas().query("not is_newest").fare_amount.median()
    errors = (predictions.fare_amount - predictions.expected_fare).abs()
    assert (
        errors.median()
        <= 0.15 * (predictions.fare_amount - baseline_fare).abs().median()
    )
    assert (predictions.suspect == (errors > 15)).all()
