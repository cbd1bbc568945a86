"""Check physical plans for column pruning, shuffles and predicate pushdown, which small-data results do not reveal."""

import re

import pytest

from quayside.plans.registry import discover_jobs
from tests.support import get_physical_plan

JOBS = discover_jobs()


@pytest.fixture
def plan(spark, data_dir, capsys):
    return lambda name: get_physical_plan(JOBS[name](spark, data_dir), capsys)


def columns_read(plan):
    return set(re.findall(r"(\w+):", "".join(re.findall("ReadSchema: (.*)", plan))))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("row_count", set()),
        ("reconcile_counts", {"file_month"}),
        (
            "reconcile_daily_totals",
            {"file_month", "tpep_pickup_datetime", "total_amount"},
        ),
        ("learned_volume_check", {"file_month", "tpep_pickup_datetime"}),
        ("vendor_reporting_gaps", {"file_month", "tpep_pickup_datetime", "vendorid"}),
        ("zone_coverage", {"pulocationid", "dolocationid", "locationid", "zone_name"}),
        (
            "folder_size_rollup",
            {"bucket_name", "object_key", "listed_on", "size_bytes"},
        ),
    ],
)
def test_prunes_unused_columns(plan, name, columns):
    assert columns_read(plan(name)) == columns


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("preview_any_rows", 0),
        ("schema_drift_report", 0),
        ("reconcile_row_contents", 1),
        ("reconcile_daily_totals", 1),
        ("approx_distinct_profile", 1),
        ("approx_quantile_profile", 1),
        ("reconcile_changed_columns", 2),
    ],
)
def test_shuffle_count(plan, name, count):
    assert count_shuffles(plan(name)) == count


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("bucket_overview", "EqualTo(listed_on"),
        ("plan_landing", "EqualTo(bucket_name,raw)"),
        ("reconcile_row_contents", "In(file_month"),
        ("preview_first_rows", "LessThanOrEqual(tpep_pickup_datetime"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(plan, name, pushed):
    assert pushed in "".join(re.findall("PushedFilters: .*", plan(name)))
