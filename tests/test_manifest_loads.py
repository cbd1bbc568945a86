import io
import sys
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from quayside import land_missing, load_table, scan_table
from quayside.errors import InvalidSourceFiles, CountMismatch
from quayside.operators import landing, manifest_loads, tables
from quayside.operators.loading import publish_verified
from quayside.operators.manifest_loads import load_latest_files, load_targets
from quayside.plans.manifests import load_remote_file_to_catalog
from quayside.sources import publishers
from tests.support import (
    REQUEST_SCHEMA,
    row_multiset,
    make_df,
    make_mirror_df,
    parquet_bytes,
    get_physical_plan,
    read_stored_files,
    corrupt_last_row_group,
    write_files,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALID_PARQUET = parquet_bytes({"id": list(range(200))}, row_group_size=100)


class FakeExternalCatalog:
    """In-memory fake of a catalog with native table replacement. Set ``lost_rows`` to simulate data loss."""

    def __init__(self, spark, monkeypatch):
        self.tables, self.lost_rows = {}, 0
        monkeypatch.setattr(tables, "create_namespace", lambda *_: None)
        monkeypatch.setattr(
            type(spark.range(0)), "writeTo", lambda df, name: self._writer(df, name)
        )
        monkeypatch.setattr(
            SparkSession,
            "table",
            lambda session, name: session.createDataFrame(self.tables[name]),
        )

    def _writer(self, df, name):
        return SimpleNamespace(
            createOrReplace=lambda: self.tables.update(
                {name: df.toArrow()[self.lost_rows :]}
            )
        )


def over_https(address):
    """Run the real fetcher against a mocked HTTPS response."""
    response = io.BytesIO(VALID_PARQUET)
    response.status, response.headers = 200 if "sound" in address else 404, {
        "Content-Length": str(len(VALID_PARQUET))
    }
    with patch("urllib.request.urlopen", return_value=response):
        yield from publishers.Fetcher()(address)


@pytest.mark.parametrize("name", ["object_key", "Object_Key"])
def test_loads_all_source_columns_with_native_parquet_reader(
    spark, raw, namespace, warehouse, monkeypatch, capsys, name
):
    plans = []
    original_publish = manifest_loads.publish_verified

    def capture_plan_and_publish(df, *args, **kwargs):
        plans.append(get_physical_plan(df, capsys))
        return original_publish(df, *args, **kwargs)

    def make_request_df(table):
        return make_df(
            spark,
            REQUEST_SCHEMA,
            (1, "https://a.example/t.parquet", "k.parquet", namespace, table),
        )

    monkeypatch.setattr(manifest_loads, "publish_verified", capture_plan_and_publish)
    mirror_df = make_mirror_df(
        spark,
        {"https://a.example/t.parquet": parquet_bytes({"id": [1], name: ["own"]})},
    )
    load_table(spark, make_request_df("a"), raw, f"{namespace}.a", warehouse, mirror_df)
    load_targets(make_request_df("b"), raw, warehouse, mirror_df)
    load_latest_files(make_request_df("c"), raw, warehouse, mirror_df)
    for table in "abc":
        assert scan_table(spark, f"{namespace}.{table}").first().asDict() == {
            "id": 1,
            name: "own",
        }
    assert all("Scan parquet" in plan and "MapInArrow" not in plan for plan in plans)


def test_source_folder_expands_to_its_data_files(
    spark, tmp_path, raw, table, warehouse
):
    root = write_files(
        tmp_path / "in",
        {
            "dir/a": VALID_PARQUET,
            "dir/sub/b": VALID_PARQUET,
            "dir/_SUCCESS": b"",
            "single": VALID_PARQUET,
        },
    )
    manifest_df = make_df(
        spark,
        "source_uri string, object_key string",
        (f"{root}/dir", "k"),
        (f"{root}/single", "one"),
    )
    assert tuple(load_table(spark, manifest_df, raw, table, warehouse).first()) == (
        600,
        600,
        True,
    )
    assert read_stored_files(raw).keys() == {"k/a", "k/sub/b", "one"}


def test_detects_corrupt_pages_with_valid_footer_after_write_failure(
    spark, raw, namespace, warehouse
):
    write_files(
        raw,
        {
            "sound.parquet": VALID_PARQUET,
            "rotten.parquet": corrupt_last_row_group(VALID_PARQUET),
        },
    )
    keys = enumerate(["sound.parquet", "rotten.parquet"])
    requests_df = make_df(
        spark,
        REQUEST_SCHEMA,
        *((n, f"https://a.example/{key}", key, namespace, "t") for n, key in keys),
    )
    with pytest.raises(InvalidSourceFiles, match="1 of the 2"):
        load_table(spark, requests_df, raw, f"{namespace}.t", warehouse)
    assert load_targets(requests_df, raw, warehouse).first()[1:] == (
        "failed",
        2,
        1,
        None,
        None,
    )
    assert not tables.table_exists(spark, f"{namespace}.t")
    assert load_latest_files(requests_df, raw, warehouse).first()[1:] == (
        "loaded",
        2,
        0,
        "sound.parquet",
        200,
        200,
    )


@pytest.mark.parametrize("mirrored", [True, False])
def test_file_folder_conflict_resolves_to_earliest_fetchable_request(
    spark, tmp_path, raw, mirrored
):
    source = write_files(tmp_path / "in", {"s": b"1"}) + "/s"
    key_pairs = [[f"a{n}/f", f"a{n}"] for n in range(6)] + [
        [f"b{n}", f"b{n}/x/f"] for n in range(6)
    ]
    requests = [
        (source, key, status)
        for pair in key_pairs
        for key, status in zip(pair, ["landed", "failed"])
    ]
    requests += [
        ("/gone", "c", "failed"),
        (source, "c/x/f", "landed"),
        (source, "c", "failed"),
    ]
    requests += [(source, "c/x", "failed"), (source, "c/x/g", "landed")]
    rows = ((n, address, key) for n, (address, key, _) in enumerate(requests))
    manifest_df = make_df(
        spark, "request_id bigint, source_uri string, object_key string", *rows
    )
    report_df = land_missing(
        manifest_df, raw, make_mirror_df(spark, {source: b"1"}) if mirrored else None
    )
    assert [row.status for row in sorted(report_df.collect())] == [
        status for _, _, status in requests
    ]


def test_deployed_job_fetches_over_https_and_writes_to_external_catalog(
    spark, tmp_path, raw, monkeypatch
):
    names = enumerate(["sound", "gone"])
    requests = [
        (n, f"https://a.example/{name}.parquet", f"{name}.parquet", "nyc", name)
        for n, name in names
    ]
    pq.write_table(
        make_df(spark, REQUEST_SCHEMA, *requests).toArrow(),
        tmp_path / "load_requests.parquet",
    )
    for name, value in {
        "RAW_ZONE": raw,
        "WAREHOUSE": str(tmp_path / "unused"),
        "CATALOG": "lake",
    }.items():
        monkeypatch.setenv(f"QUAYSIDE_{name}", value)
    monkeypatch.setattr(landing, "default_fetcher", lambda _: over_https)
    catalog = FakeExternalCatalog(spark, monkeypatch)
    report_df = load_remote_file_to_catalog(spark, str(tmp_path)).select(
        "target", "status", "target_rows"
    )
    assert row_multiset(report_df) == row_multiset(
        [("nyc.sound", "loaded", 200), ("nyc.gone", "failed", None)]
    )
    assert read_stored_files(raw) == {"sound.parquet": VALID_PARQUET}
    assert row_multiset(catalog.tables["`lake`.`nyc`.`sound`"]) == row_multiset(
        zip(range(200))
    )


def test_external_catalog_audit_checks_written_rows(spark, warehouse, monkeypatch):
    FakeExternalCatalog(spark, monkeypatch).lost_rows = 1
    counts = []
    tables.replace_table(
        spark.range(5),
        "lake.nyc.t",
        warehouse,
        audit=lambda written_df: counts.append(written_df.count()),
    )
    assert counts == [4]
    with pytest.raises(CountMismatch):
        publish_verified(spark.range(5), "lake.nyc.t", warehouse)
