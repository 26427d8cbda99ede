"""Versioned storage for a job's output tables."""

import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.scratch import (
    resolve_hadoop_path,
    literal_path,
    new_scratch_path,
)

CONCURRENT_WRITES = 8

_VERSION_NAME_PATTERN = re.compile(
    r"v(?P<number>\d+)-\w+(?P<label>(?:-(?P<run>[\w.-]+)(?:~\w+)?)?(?:@(?P<group>\w+))?)"
)


class TableStore:
    """A store of versioned Parquet tables, where each overwrite adds a new version.

    Each version is a directory ``<root>/<table>/v<number>-<attempt>`` and is committed once Spark writes its
    ``_SUCCESS`` marker. Readers use the latest committed version, so they never see partial writes,
    an interrupted job loses no data, and a job can overwrite a table it is reading. Versions
    are never deleted; :meth:`superseded` lists those that a retention policy may remove.

    ``root`` defaults to a new directory in shared scratch storage. If given, the ``run`` id is included
    in each version name, making retries idempotent: they write only the tables that were not completed.
    ``inputs`` are the run's tables and parameters. Reusing a run id with different inputs raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        run: str | None = None,
        inputs: Sequence = (),
    ):
        if run is not None and not re.fullmatch(r"[\w.-]+", run):
            raise ValueError(
                f"a run id may hold only letters, digits, dots, dashes and underscores: {run!r}"
            )
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        self.run = run
        self._label = (
            f"-{run}~{_digest([_fingerprint(value) for value in inputs])}"
            if run
            else ""
        )

    def versions(self, table: str) -> dict[int, str]:
        """Map each committed version number to its directory, oldest first."""
        return {
            int(match["number"]): f"{self.root}/{table}/{match[0]}"
            for match in self._published(table)
        }

    def location(self, table: str) -> str:
        """Return the directory of the table's latest version."""
        versions = self.versions(table)
        if not versions:
            raise FileNotFoundError(f"{self.root} holds no table named {table}")
        return versions[max(versions)]

    def superseded(self, table: str) -> list[str]:
        """Return the directories of the table's earlier versions."""
        return list(self.versions(table).values())[:-1]

    def read(self, table: str) -> DataFrame:
        """Read the table's latest version."""
        return self.spark.read.parquet(literal_path(self.location(table)))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with a new version and return the written data."""
        return self._write_unless_done(
            table, self._version_to_write(table), df, self._label
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently, so that small writes do not leave the cluster idle."""
        return self._side_by_side(self.write, tables)

    def write_together(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite all tables atomically. The new versions become visible once their shared commit marker exists."""
        versions = {table: self._version_to_write(table) for table in tables}
        group_id = _digest([self._label or uuid4(), versions])

        def write(table: str, df: DataFrame) -> DataFrame:
            return self._write_unless_done(
                table, versions[table], df, f"{self._label}@{group_id}"
            )

        written = self._side_by_side(write, tables)
        filesystem, marker = resolve_hadoop_path(
            self.spark, f"{self.root}/_groups/{group_id}"
        )
        filesystem.createNewFile(marker)
        return written

    def write_version(
        self, table: str, version: int, df: DataFrame, label: str = ""
    ) -> DataFrame:
        """Write ``df`` as the given version and return the written data."""
        version_dir = f"{self.root}/{table}/v{version:08d}-{uuid4().hex[:12]}{label}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(literal_path(version_dir))

    def seed(self, table: str, df: DataFrame) -> DataFrame:
        """Read the table's latest version, initializing the table from ``df`` if it has none."""
        return (
            self.read(table)
            if self.versions(table)
            else self.write_version(table, 0, df)
        )

    def _matching(self, pattern: str) -> list:
        filesystem, path = resolve_hadoop_path(
            self.spark, f"{literal_path(self.root)}/{pattern}"
        )
        return [status.getPath() for status in filesystem.globStatus(path) or []]

    def _written(self, table: str) -> list[re.Match]:
        names = sorted(
            marker.getParent().getName()
            for marker in self._matching(f"{table}/v*/_SUCCESS")
        )
        return [match for match in map(_VERSION_NAME_PATTERN.fullmatch, names) if match]

    def _published(self, table: str) -> list[re.Match]:
        written = self._written(table)
        return [
            match
            for match in written
            if not match["group"] or self._matching(f"_groups/{match['group']}")
        ]

    def _version_to_write(self, table: str) -> int:
        """Return the next version number, or the current one if this run wrote it."""
        published = self._published(table)
        if not published:
            return 1
        current = published[-1]
        is_same_run = self.run is not None and current["run"] == self.run
        if is_same_run and not current["label"].startswith(self._label):
            raise ValueError(
                f"run {self.run} wrote {table} from other input or parameters; use a new run id"
            )
        return int(current["number"]) + (not is_same_run)

    def _write_unless_done(
        self, table: str, version: int, df: DataFrame, label: str
    ) -> DataFrame:
        for match in self._written(table) if self.run else ():
            if (int(match["number"]), match["label"]) == (version, label):
                return self.spark.read.schema(df.schema).parquet(
                    literal_path(f"{self.root}/{table}/{match[0]}")
                )
        return self.write_version(table, version, df, label)

    def _side_by_side(
        self, write: Callable[..., DataFrame], tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(self.spark)(write), table, df
                )
                for table, df in tables.items()
            }
        return {table: future.result() for table, future in futures.items()}


def _fingerprint(value: object) -> object:
    """Fingerprint a DataFrame by its input file paths and total size. Return other values unchanged."""
    if not isinstance(value, DataFrame):
        return value
    return sorted(value.inputFiles()), str(
        value._jdf.queryExecution().analyzed().stats().sizeInBytes()
    )


def _digest(values: list) -> str:
    return sha256(repr(values).encode()).hexdigest()[:12]
