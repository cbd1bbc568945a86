import pyarrow as pa
import pytest

from quayside import load_table, replace_table, scan_table
from quayside.errors import InvalidSourceFiles
from quayside.operators.manifest_loads import load_latest_files, load_targets
from quayside.operators.manifests import (
    audit_landed_zone,
    plan_landing,
    validate_requests,
)
from quayside.sources.publishers import Fetcher
from tests.support import (
    REQUEST_SCHEMA,
    make_archive_df,
    row_multiset,
    make_df,
    make_mirror_df,
    parquet_bytes,
    read_stored_files,
    write_files,
)

ONE = "https://files.example/1"
TWO = "https://files.example/2"
GONE = "https://files.example/gone"
FIRST = parquet_bytes({"VendorID": pa.array([1, 1], pa.int32()), "Fee": [0.5, None]})
SECOND = parquet_bytes({"vendorid": [2.5]})


def test_validate_requests_assigns_first_matching_status(spark):
    cases = [
        ((1, None, "_k", None, "t"), ("bad_source", None, None)),
        ((2, ONE + " ", "k", "n", "t"), ("bad_source", None, None)),
        ((3, "http://files.example/1", "k", "n", "t"), ("bad_source", None, None)),
        ((4, TWO, "k/", "n;", "t"), ("bad_key", None, None)),
        ((5, TWO, "k", "n", "t\n"), ("bad_name", None, None)),
        ((6, ONE, "k", "N", "t"), ("ok", "n.t", 6)),
        ((7, ONE, "k", "n", "T"), ("repeat", "n.t", 6)),
        ((8, ONE, "k", "n", "u"), ("ok", "n.u", 6)),
        ((9, TWO, "k", "n", "t"), ("key_conflict", "n.t", 6)),
        ((10, TWO, "k", "n", "t"), ("key_conflict", "n.t", 6)),
        ((11, TWO, "K", "n", "t"), ("ok", "n.t", 11)),
    ]
    requests_df = make_df(
        spark, REQUEST_SCHEMA, *(request for request, _ in reversed(cases))
    )
    assert row_multiset(validate_requests(requests_df)) == row_multiset(
        (request[0], *expected) for request, expected in cases
    )


def test_landing_plan_covers_requested_and_stored_keys(spark):
    requests = [
        (ONE, "new"),
        (ONE, "new"),
        (None, "new"),
        (TWO, "held"),
        (ONE, "_unsafe"),
        (ONE, None),
    ]
    inventory_df = make_df(
        spark, "object_key string, size_bytes bigint", ("held", 0), ("_unsafe", 5)
    )
    assert row_multiset(
        plan_landing(
            make_df(spark, "source_uri string, object_key string", *requests),
            inventory_df,
        )
    ) == row_multiset(
        [
            ("new", "land", 3, 1, None),
            ("held", "skip", 1, 1, 0),
            ("_unsafe", "unrequested", 0, 0, 5),
        ]
    )


def test_audit_compares_landed_and_source_bytes(spark):
    landed_files = {
        "same": b"abcd",
        "cut": b"ab",
        "nothing": b"",
        "other": b"ax",
        "longer": b"abcde",
        "lost": b"a",
        "x": b"",
    }
    requests = [(n, ONE, key) for n, key in enumerate(landed_files.keys() - {"x"})] + [
        (20, GONE, "lost"),
        (21, None, "same"),
    ]
    report_df = audit_landed_zone(
        make_archive_df(spark, landed_files),
        make_df(
            spark, "request_id bigint, source_uri string, object_key string", *requests
        ),
        make_mirror_df(spark, {ONE: b"abcd", GONE: (404, b"a")}),
    )
    assert row_multiset(report_df) == row_multiset(
        [
            ("same", ONE, "same", 4, 4),
            ("cut", ONE, "cut_off", 2, 4),
            ("nothing", ONE, "cut_off", 0, 4),
            ("other", ONE, "differs", 2, 4),
            ("longer", ONE, "differs", 5, 4),
            ("lost", GONE, "source_gone", 1, None),
            ("x", None, "unrequested", 0, None),
        ]
    )


def test_load_table_reads_only_manifest_keys(spark, tmp_path, raw, table, warehouse):
    root = write_files(tmp_path / "sources", {"1": FIRST, "2": SECOND})
    write_files(raw, {"bystander.parquet": FIRST})

    def load(*entries):
        return load_table(
            spark,
            make_df(spark, "source_uri string, object_key string", *entries),
            raw,
            table,
            warehouse,
        )

    for _ in range(2):
        assert row_multiset(
            load((f"{root}/1", "a"), (f"{root}/1", "a"), (f"{root}/2", "ñ/b"))
        ) == row_multiset([(3, 3, True)])
    with pytest.raises(InvalidSourceFiles):
        load((f"{root}/1", "a"), (f"{root}/absent", "c"))
    with pytest.raises(ValueError):
        load((f"{root}/1", "d"), (f"{root}/1", "../a"))
    assert read_stored_files(raw).keys() == {"bystander.parquet", "a", "ñ/b"}
    assert row_multiset(
        scan_table(spark, table).select("vendorid", "Fee")
    ) == row_multiset([(1, 0.5), (1, None), (2.5, None)])


def test_failed_target_does_not_block_other_targets(spark, raw, namespace, warehouse):
    replace_table(spark.range(9), f"{namespace}.broken", warehouse)
    mirror_df = make_mirror_df(
        spark,
        {
            ONE: FIRST,
            TWO: SECOND,
            "html": b"<html>",
            "text": parquet_bytes({"vendorid": ["x"]}),
        },
    )
    requests = [
        (TWO, "a", "ill-named"),
        (ONE, "a", "Good"),
        (ONE, "a", "good"),
        (TWO, "b", "good"),
        (ONE, "a", "broken"),
        ("html", "c", "broken"),
        (GONE, "d", "broken"),
        (ONE, "a", "clashing"),
        ("text", "e", "clashing"),
    ]
    requests_df = make_df(
        spark,
        REQUEST_SCHEMA,
        *(
            (n, *request[:2], namespace, request[2])
            for n, request in enumerate(requests)
        ),
    )
    assert row_multiset(
        load_targets(requests_df, raw, warehouse, mirror_df)
    ) == row_multiset(
        [
            (f"{namespace}.good", "loaded", 2, 0, 3, 3),
            (f"{namespace}.broken", "failed", 3, 2, None, None),
            (f"{namespace}.clashing", "failed", 2, 0, None, None),
        ]
    )
    assert scan_table(spark, f"{namespace}.broken").count() == 9


def test_loads_latest_valid_file_per_table(spark, tmp_path, raw, namespace, warehouse):
    root = write_files(tmp_path / "web", {"1": FIRST, "2": SECOND})
    requests = [
        (TWO, "b", "t"),
        (ONE, "a", "t"),
        (GONE, "c", "t"),
        (GONE, "d", "too_early"),
        (TWO, "d", "u"),
    ]
    requests_df = make_df(
        spark,
        REQUEST_SCHEMA,
        *(
            (n, *request[:2], namespace, request[2])
            for n, request in enumerate(requests)
        ),
    )

    def fetch(uri):
        return Fetcher()(uri.replace("https://files.example", root))

    assert row_multiset(
        load_latest_files(requests_df, raw, warehouse, fetch)
    ) == row_multiset(
        [
            (f"{namespace}.t", "loaded", 3, 1, "a", 2, 2),
            (f"{namespace}.too_early", "failed", 1, None, None, None, None),
            (f"{namespace}.u", "loaded", 1, 4, "d", 1, 1),
        ]
    )
    assert scan_table(spark, f"{namespace}.t").dtypes == [
        ("VendorID", "int"),
        ("Fee", "double"),
    ]
