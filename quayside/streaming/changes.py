"""Streaming upserts whose cost scales with batch size rather than table size.

The session catalog uses merge-on-read: changes are appended to the current load, exposed through a view that
aggregates them by key, and periodically compacted into a new load. Other catalogs use their native MERGE.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import LoadError
from quayside.operators import session_catalog
from quayside.operators.table_names import TableName
from quayside.operators.tables import replace_table, scan_table, table_exists
from quayside.session import create_report_df
from quayside.streaming.arrivals import has_committed_batch

BATCHES_BETWEEN_CHECKS = 32
MAX_APPENDED_BATCHES = 4096


@dataclass(frozen=True)
class UpsertTable:
    """A streaming upsert target. ``combined`` maps each column not in ``keys`` to an idempotent SQL aggregate."""

    spark: SparkSession
    table: str
    warehouse_root: str
    keys: Sequence[str]
    combined: Mapping[str, str]

    def create_if_absent(self, schema: str, checkpoint: str) -> None:
        if table_exists(self.spark, self.table):
            if not self._name.catalog:
                session_catalog.require_absent_or_owned(
                    self.spark, self._name, "view_text", self._grouping
                )
        elif has_committed_batch(self.spark, checkpoint):
            raise LoadError(
                f"the catalog has lost {self.table}; a new one would lack the batches that are done"
            )
        elif self._name.catalog:
            replace_table(
                create_report_df(self.spark, [], schema),
                self.table,
                self.warehouse_root,
            )
        else:
            self._start_load(create_report_df(self.spark, [], schema))

    def combine(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy(*self.keys).agg(*map(F.expr, self._aggregates))

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert changes, which must have at most one row per key. Full and partial replays are idempotent."""
        changes = changes.select(*self.keys, *self.combined)
        if self._name.catalog:
            self._merge(changes)
            return
        load = session_catalog.get_current_load(self.spark, self._name)
        changes.withColumn("batch_id", F.lit(batch_id)).write.insertInto(load.sql)
        # The stream runs in a cloned session, so the original session's cached file listing is now stale.
        self.spark.catalog.refreshTable(load.sql)
        if (batch_id + 1) % BATCHES_BETWEEN_CHECKS == 0:
            counts = F.count("*"), F.count("batch_id"), F.count_distinct("batch_id")
            total_rows, appended_rows, batch_count = (
                self.spark.table(load.sql).agg(*counts).first()
            )
            # Waiting until appended rows outnumber base rows caps total compaction cost at twice the append cost.
            if 2 * appended_rows > total_rows or batch_count >= MAX_APPENDED_BATCHES:
                self._start_load(scan_table(self.spark, self.table))

    @property
    def _name(self) -> TableName:
        return TableName.parse(self.table)

    @property
    def _aggregates(self) -> list[str]:
        return [f"{aggregate} AS {name}" for name, aggregate in self.combined.items()]

    @property
    def _grouping(self) -> str:
        return f"GROUP BY {', '.join(self.keys)}"

    def _start_load(self, rows: DataFrame) -> None:
        compacted = rows.selectExpr(
            *self.keys, *self.combined, "bigint(NULL) AS batch_id"
        )
        load = session_catalog.write_load(
            compacted, self._name, self.warehouse_root, None
        )
        view_sql = f"SELECT {', '.join([*self.keys, *self._aggregates])} FROM {load.sql} {self._grouping}"
        session_catalog.publish_load_view(self.spark, self._name, load, view_sql)

    def _merge(self, changes: DataFrame) -> None:
        target = scan_table(changes.sparkSession, self.table)
        matched = target.join(
            changes,
            [target[key].eqNullSafe(changes[key]) for key in self.keys],
            "left_semi",
        )
        merged = self.combine(matched.unionByName(changes))
        merge_condition = F.expr(
            " AND ".join(
                f"merged.{key} <=> {self._name.sql}.{key}" for key in self.keys
            )
        )
        writer = merged.alias("merged").mergeInto(self._name.sql, merge_condition)
        writer.whenMatched().updateAll().whenNotMatched().insertAll().merge()
