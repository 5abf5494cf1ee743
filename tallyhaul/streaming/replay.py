"""Replay historical data through a streaming job to backfill its state before it goes live."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from tallyhaul import filesystem
from tallyhaul.functions.dates import dated_before, dated_from
from tallyhaul.streaming.runner import StreamJob


def split_into_loads(
    df: DataFrame, column: str, bounds: Sequence[date]
) -> list[DataFrame]:
    """Split `df` into loads at the date `bounds` of `column`. Null dates go in the last load."""
    conditions = [
        dated_before(bounds[0], column),
        *(
            dated_from(start, column) & dated_before(end, column)
            for start, end in pairwise(bounds)
        ),
        dated_from(bounds[-1], column) | isnull(column),
    ]
    return [df.filter(condition) for condition in conditions]


def replay_loads(
    job: StreamJob,
    loads_by_inbox: Mapping[str, Sequence[DataFrame]],
    name: str = "history",
) -> DataFrame:
    """Replay each inbox's loads in order and return the job's final result.

    After each round of loads, the job restarts from its checkpoint and processes all available
    data. Loads are identified by `name` and position, so a replay is idempotent and resumable.
    """
    for load_number, load_dfs in enumerate(
        zip_longest(*loads_by_inbox.values()), start=1
    ):
        for inbox, df in zip(loads_by_inbox, load_dfs):
            if df is not None:
                deliver_load(df, inbox, f"{name}-{load_number}")
        job.catch_up()
    return job.result()


def deliver_load(df: DataFrame, inbox: str, name: str) -> None:
    """Write `df` to the subdirectory `name` of `inbox`, unless it already exists.

    The data is staged in a hidden directory so that the stream never reads a partial write.
    """
    spark = df.sparkSession
    if not filesystem.exists(spark, f"{inbox}/{name}"):
        staging_path = f"{inbox}/_{name}-{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        filesystem.publish(spark, staging_path, f"{inbox}/{name}")
