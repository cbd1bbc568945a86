import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import quayside
from quayside import scan_table
from quayside.cli import main
from tests.support import (
    FEB,
    REQUEST_SCHEMA,
    row_multiset,
    make_df,
    parquet_bytes,
    read_stored_files,
    trip,
    trips,
    write_files,
)

pytestmark = pytest.mark.usefixtures("spark")

CONTENT = parquet_bytes({"fare": [12.5, 7.25]})


@pytest.fixture
def source(tmp_path, raw, warehouse, namespace, monkeypatch):
    for name, value in {
        "RAW_ZONE": raw,
        "WAREHOUSE": warehouse,
        "NAMESPACE": namespace,
    }.items():
        monkeypatch.setenv(f"QUAYSIDE_{name}", value)
    return write_files(tmp_path / "sources", {"t.parquet": CONTENT}) + "/t.parquet"


def test_load_and_post_load_checks(source, tmp_path, raw, namespace, capsys):
    assert main(["load", "--source", source]) == 0
    assert main(["load", "--source", source, "--unattended", "--retries", "0"]) == 0
    assert read_stored_files(raw) == {"nyc/yellow_tripdata_2025-01.parquet": CONTENT}
    assert main(["zones", str(tmp_path)]) == 0
    assert main(["inventory", raw]) == 0
    assert (
        main(["check-zone", raw, "--show", "nyc/yellow_tripdata_2025-01.parquet"]) == 0
    )
    assert main(["check-tables", namespace, "yellow_tripdata"]) == 0
    assert main(["check-tables", namespace, "green_tripdata"]) == 1
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "landed, 2 rows",
            "skipped, 2 rows",
            "raw\nsources\nwarehouse",
            "7.25",
        )
    )


def test_show_and_promote_commands(spark, source, table, capsys):
    assert main(["show", source, "--rows", "1", "--order-by", "fare"]) == 0
    assert "12.5" not in capsys.readouterr().out
    assert main(["promote", source, table]) == 0
    assert scan_table(spark, table).count() == 2


def test_failed_requests_return_nonzero_exit_code(spark, source, tmp_path, namespace):
    manifest_path = str(tmp_path / "manifest.parquet")
    report_path = str(tmp_path / "report")
    requests_df = make_df(
        spark,
        REQUEST_SCHEMA,
        (1, source, "a", namespace, "good"),
        (2, "/gone", "b", namespace, "bad"),
    )
    pq.write_table(requests_df.toArrow(), manifest_path)
    assert main(["land", manifest_path, "--output", report_path]) == 1
    assert row_multiset(
        pq.read_table(report_path, columns=["request_id", "status"])
    ) == row_multiset([(1, "landed"), (2, "failed")])
    assert main(["load-manifest", manifest_path]) == 1
    assert scan_table(spark, f"{namespace}.good").count() == 2


def test_incremental_updates_to_month_partitioned_table(spark, source, table, capsys):
    def run_update(mode, *rows):
        pq.write_table(trips(spark, *rows).toArrow(), source)
        assert main(["update", source, table, "--how", mode]) == 0

    run_update("append", trip(), trip(vendor=2))
    run_update("replace", trip(month=FEB))
    run_update("replace-unless-shrunk", trip(fare=1.0))
    run_update("merge", trip(vendor=2, fare=99.0))
    assert main(["compact", table]) == 0
    assert main(["storage", table]) == 0
    assert "in_use" in capsys.readouterr().out
    assert row_multiset(scan_table(spark, table)) == row_multiset(
        [trip(), trip(vendor=2, fare=99.0), trip(month=FEB)]
    )


def test_runs_job_by_name(data_dir, capsys):
    assert main(["run", "bucket_overview", data_dir]) == 0
    assert "warehouse" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["load"], ["run", "no_such_job", "."], ["zones", ".", "--conf", "x"]]
)
def test_invalid_arguments_print_usage_error(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert "error:" in capsys.readouterr().err


def test_update_in_new_process_does_not_recreate_table(spark, source, table, warehouse):
    pq.write_table(trips(spark, trip()).toArrow(), source)
    arguments = ["update", source, table, "--how", "append"]
    assert main(arguments) == 0
    files_before = read_stored_files(warehouse)
    root = Path(quayside.__file__).parents[1]
    rerun = subprocess.run(
        [sys.executable, "-m", "quayside", *arguments],
        cwd=root,
        capture_output=True,
        text=True,
    )
    assert rerun.returncode == 1 and "has lost" in rerun.stderr
    assert read_stored_files(warehouse) == files_before
