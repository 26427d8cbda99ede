"""Table sinks with exactly-once semantics for micro-batch writes.

Each batch writes a version numbered with its batch ID and depends only on earlier versions.
When Spark replays a batch after a restart, the same version is written again with the same
content, and readers use only one of the two copies.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallymill.operators.merging import latest_per_key, upsert_by_key
from tallymill.sources.scratch import literal_path
from tallymill.sources.store import TableStore

COMPACT_EVERY = 16


class AppendTable:
    """An append-only table with one version per batch. ``schema`` is a DDL string."""

    def __init__(self, store: TableStore, name: str, schema: str):
        self.store = store
        self.name = name
        self.schema = schema

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return the written rows."""
        return self.store.write_version(self.name, batch_id, df)

    def versions(self, start: int = 0, through: float = math.inf) -> dict[int, str]:
        """Map each stored batch ID in the inclusive range to its directory, in batch order."""
        return {
            version: path
            for version, path in self.store.versions(self.name).items()
            if start <= version <= through
        }

    def folders(self, start: int = 0, through: float = math.inf) -> list[str]:
        """Return the directories for an inclusive range of batches."""
        return list(self.versions(start, through).values())

    def read(self, start: int = 0, through: float = math.inf) -> DataFrame:
        """Read an inclusive range of batches."""
        return self.read_folders(self.folders(start, through))

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories using this table's schema."""
        df = self.store.spark.read.schema(self.schema).parquet(
            *map(literal_path, paths)
        )
        # ``limit(0)`` lets the optimizer detect an empty relation and eliminate joins against it.
        return df if paths else df.limit(0)


class CompactingTable:
    """An append-only table with tiered compaction, always read in full.

    Every ``COMPACT_EVERY`` batches are compacted into one version, and each higher tier is compacted the same
    way. Both the number of directories to read and write amplification grow logarithmically with batch count.
    """

    def __init__(self, store: TableStore, name: str, schema: str):
        self.batches = AppendTable(store, name, schema)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch and run any compactions that are due."""
        self.batches.append(batch_id, df)
        span = COMPACT_EVERY
        while (batch_id + 1) % span == 0:
            to_compact = self._bundles(span // COMPACT_EVERY).read(
                batch_id + 1 - span, batch_id
            )
            self._bundles(span).append(batch_id, to_compact.hint("rebalance"))
            span *= COMPACT_EVERY

    def read(self) -> DataFrame:
        """Read all rows from the highest compaction tiers that contain them."""
        return self.batches.read_folders(self._sort_folders(math.inf)[0])

    def superseded(self) -> list[str]:
        """Return the directories compacted before the latest batch, which are not needed even to replay it."""
        return self._sort_folders(max(self.batches.versions(), default=0) - 1)[1]

    def _bundles(self, span: int) -> AppendTable:
        base = self.batches
        return (
            base
            if span == 1
            else AppendTable(base.store, f"{base.name}_by_{span}", base.schema)
        )

    def _sort_folders(self, through: float) -> tuple[list[str], list[str]]:
        """Split the directories up to batch ``through`` into active ones and those superseded by a higher tier."""
        n_batches = max(self.batches.versions(), default=-1) + 1
        spans = [1]
        while spans[-1] * COMPACT_EVERY <= n_batches:
            spans.append(spans[-1] * COMPACT_EVERY)
        active, superseded, covered_through = [], [], -1
        for tier in map(self._bundles, reversed(spans)):
            for last_batch_id, path in tier.versions(through=through).items():
                (active if last_batch_id > covered_through else superseded).append(path)
                covered_through = max(covered_through, last_batch_id)
        return active, superseded


class UpsertTable:
    """A merge-on-read table that upserts each batch by key, with write cost proportional to the changes.

    Only changed rows are written. Every ``COMPACT_EVERY`` batches they are compacted into a snapshot,
    so a read merges one snapshot with a bounded number of change sets.
    """

    def __init__(self, store: TableStore, name: str, schema: str, key: Sequence[str]):
        self.key = list(key)
        self.changes = AppendTable(store, f"{name}/changes", f"{schema}, _batch bigint")
        self.snapshots = AppendTable(store, f"{name}/snapshots", schema)

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert a batch and return the written rows. ``df`` must have at most one row per key."""
        written_df = self.changes.append(
            batch_id, df.withColumn("_batch", lit(batch_id).cast("long"))
        )
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.snapshots.append(batch_id, self.read(through=batch_id))
        return written_df.drop("_batch")

    def read(self, through: float = math.inf) -> DataFrame:
        """Return the latest row per key, optionally as of batch ``through``."""
        snapshots = self.snapshots.versions(through=through)
        snapshot_id = max(snapshots, default=-1)
        change_paths = self.changes.folders(snapshot_id + 1, through)
        changes_df = self.changes.read_folders(change_paths)
        if len(change_paths) > 1:
            changes_df = latest_per_key(changes_df, self.key, "_batch")
        if snapshot_id < 0:
            return changes_df.drop("_batch")
        return upsert_by_key(
            self.snapshots.read_folders([snapshots[snapshot_id]]),
            changes_df.drop("_batch"),
            self.key,
        )

    def superseded(self) -> list[str]:
        """Return the directories superseded by the second-latest snapshot, which are not needed even on replay."""
        retained_ids = list(self.snapshots.versions())[-2:]
        if len(retained_ids) < 2:
            return []
        return self.snapshots.folders(
            through=retained_ids[0] - 1
        ) + self.changes.folders(through=retained_ids[0])
