"""Filter word-level corpus rows against a hash lookup table without shuffling those rows."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, lit, pmod

from tallyhaul.workspace import materialize_with_metrics

# Approximate maximum number of 64-bit hashes per broadcast.
HASHES_PER_SCAN = 8_000_000


def filter_by_hashes(
    df: DataFrame, lookup_df: DataFrame, hashes_per_scan: int = HASHES_PER_SCAN
) -> DataFrame:
    """Return the rows of `df` whose hash is in `lookup_df`, whose only column is the join key.

    A large lookup table is broadcast in batches, and `df` is recomputed for each batch. Rescanning
    the corpus is much cheaper than shuffling several rows per word.
    """
    (join_key,) = lookup_df.columns
    hashes, metrics = materialize_with_metrics(
        lookup_df.distinct(), "hashes", all=count("*")
    )
    num_scans = max(math.ceil(metrics["all"] / hashes_per_scan), 1)
    batches = (
        hashes.filter(pmod(join_key, lit(num_scans)) == scan)
        for scan in range(num_scans)
    )
    return reduce(
        DataFrame.union, (df.join(broadcast(batch), join_key) for batch in batches)
    )
