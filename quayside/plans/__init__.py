"""Predefined jobs that run on a dataset folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

If a job can be expressed in SQL, ``sql/<job>.sql`` contains the equivalent DuckDB query over
views named after the dataset's tables. The tests compare the two results.
"""

from importlib import resources


def get_job_sql() -> dict[str, str]:
    """Return the reference SQL for each job that has it, keyed by job name."""
    files = (resources.files(__name__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
