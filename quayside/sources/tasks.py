"""Running work on files inside Spark tasks."""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside import errors

MIN_TASK_BYTES = 16 * 1024 * 1024
MAX_TASK_BYTES = 256 * 1024 * 1024
OPEN_COST_BYTES = 64 * 1024
BATCH_ROWS = 10_000


def map_records(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Give each task's rows to ``work`` as tuples, and make a DataFrame of the tuples it yields.

    Meant for rows that each stand for a file or a folder, where storage takes the time.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        for results in batched(work(records), BATCH_ROWS):
            yield pa.record_batch(
                [list(values) for values in zip(*results)], schema=arrow_schema
            )

    return rows.mapInArrow(task, struct)


def for_each_record(rows: DataFrame, action: Callable[..., bool]) -> int:
    """Call ``action`` on executors with the values of each row, and count how often it returned true."""

    def work(records: Iterator[tuple]) -> Iterator[tuple]:
        yield (sum(action(*record) for record in records),)

    try:
        return sum(
            task.done for task in map_records(rows, work, "done bigint").collect()
        )
    except PythonException as error:
        # Spark hands a task's failure back as text. The library's own errors get their type again.
        if own := re.findall(
            rf"^{errors.__name__}\.(\w+): (.*)$", str(error), re.MULTILINE
        ):
            name, message = own[-1]
            raise getattr(errors, name)(message) from error
        raise


def repartition_by_file_size(files: DataFrame, size_bytes: Column) -> DataFrame:
    """Deal rows that stand for files out to tasks, by the bytes behind them.

    Spark would size the tasks by the rows themselves, and give terabytes of files to one task.
    ``files`` is read twice, so it should be materialized.
    """
    count, total = files.agg(
        F.count("*"), F.zeroifnull(F.sum(size_bytes + OPEN_COST_BYTES))
    ).first()
    cores = files.sparkSession.sparkContext.defaultParallelism
    # Several tasks per core even out files of different sizes, as long as the tasks stay worth starting.
    task_bytes = min(MAX_TASK_BYTES, max(MIN_TASK_BYTES, total / (4 * cores)))
    tasks = max(cores, math.ceil(total / task_bytes))
    return files.repartition(max(1, min(count, tasks)))
