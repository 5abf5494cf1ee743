"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhaul import filesystem
from tallyhaul.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhaul-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for persistent output."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate the lineage, preserving partitioning and row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in shared storage that is deleted when its scope or the application ends."""
    folder = filesystem.make_temporary_folder(spark, get_shared_folder(spark), label)
    if (scope := _SCOPE.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit instead of at application shutdown.

    A long-running process would otherwise accumulate a copy of every load.
    """
    token = _SCOPE.set(folders := [])
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            filesystem.remove_temporary_folder(spark, folder)


def scratch_table(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write `rows` to a folder from `create_scratch_folder` and read them back.

    Iterative algorithms use this instead of `checkpoint`: a checkpoint inherits its plan's size
    estimate, which every self-join squares, whereas a written table is planned using its actual
    size. `options` are passed to the Parquet writer.
    """
    return _write_and_read(
        rows, create_scratch_folder(rows.sparkSession, label), **options
    )


def _write_and_read(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **measures: Column
) -> tuple[DataFrame, dict]:
    """Return a `scratch_table` and the metrics collected during its write, with no extra scan."""
    observed_df, observation = observe_metrics(rows, **measures)
    return scratch_table(observed_df, label), observation.get


def observe_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, Observation]:
    """Return `rows` with an `Observation` that collects `measures` during the first action."""
    observation = Observation()
    return (
        rows.observe(observation, *(col.alias(name) for name, col in measures.items())),
        observation,
    )


class IterationTables:
    """Scratch tables for an iterative algorithm, each retained only until the next is written."""

    def __init__(self, label: str):
        self._label = label
        self._path: str | None = None

    def store(self, rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
        """Write `rows` as in `materialize_with_metrics`, then delete the previous table."""
        observed_df, observation = observe_metrics(rows, **measures)
        prev_path, self._path = self._path, create_scratch_folder(
            rows.sparkSession, self._label
        )
        materialized_df = _write_and_read(observed_df, self._path)
        if prev_path:
            filesystem.remove_temporary_folder(rows.sparkSession, prev_path)
        return materialized_df, observation.get
