"""Scratch space on storage shared by all cluster nodes."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_leased: ContextVar[list] = ContextVar("leased")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tallymill-{purpose}-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty scratch directory under the checkpoint directory. It is deleted on application exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    filesystem, path = resolve_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    _leased.get([]).append((filesystem, path))
    return scratch_dir


@contextmanager
def scratch_lease() -> Iterator[Callable[[], None]]:
    """Yield a callback that deletes the scratch directories created within the block.

    Call it only once nothing will read from those directories again.
    """
    created_dirs = []

    def release() -> None:
        for filesystem, path in created_dirs:
            filesystem.delete(path, True)

    token = _leased.set(created_dirs)
    try:
        yield release
    finally:
        _leased.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives the optimizer accurate size statistics and allows column pruning.
    """
    scratch_dir = create_scratch_dir(df.sparkSession)
    df.write.mode("append").parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and let Spark clean up the upstream shuffle files.

    The materialized table survives executor loss, so those files are never needed again.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def literal_path(location: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``location`` as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
