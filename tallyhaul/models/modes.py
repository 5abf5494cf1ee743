"""Impute transport modes that are missing from an export."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    log2,
    lower,
    trim,
    when,
)

from tallyhaul.functions.dates import dated_before
from tallyhaul.functions.numbers import is_valid_weight, nan_to_null
from tallyhaul.operators.joins import attach
from tallyhaul.workspace import checkpoint

# Feature combinations that each produce a candidate mode.
CONTEXT_KEYS = (
    ("carrier_key", "weight_band"),
    ("carrier_key",),
    ("weight_band", "charge_band"),
)

BANDS_PER_DOUBLING = 2
UNKNOWN_BAND = -9999


def predict_modes(details: DataFrame, cutoff: date) -> DataFrame:
    """Train on rows with a mode before `cutoff` and return all other rows with `predicted_mode`.

    The model is a decision list. Each value of each feature combination gets a rule predicting its
    most frequent mode. A row uses its highest-confidence matching rule, falling back to the most
    frequent mode overall.
    """
    features = {
        "carrier_key": lower(trim("cleaned_carrier")),
        "weight_band": _log_bucket("total_weight", is_valid_weight()),
        "charge_band": _log_bucket("charge", col("charge") > 0),
    }
    rows = details.withColumns(
        {**features, "total_weight": nan_to_null("total_weight")}
    )
    is_training = col("mode").isNotNull() & dated_before(cutoff)
    counts = checkpoint(rows.filter(is_training).groupBy(*features, "mode").count())

    default_rule = _build_decision_rules(counts, ()).first().suggestion
    default_mode = lit(default_rule and default_rule.mode).cast("string")
    rows = rows.filter(~is_training.eqNullSafe(True))
    for i, keys in enumerate(CONTEXT_KEYS):
        rules = _build_decision_rules(counts, keys).withColumnRenamed(
            "suggestion", f"vote_{i}"
        )
        rows = attach(rows, rules, keys)
    best_rule = greatest(*(f"vote_{i}" for i in range(len(CONTEXT_KEYS))))
    prediction = coalesce(best_rule["mode"], default_mode)
    return rows.select(*details.columns, prediction.alias("predicted_mode"))


def _log_bucket(column: str, is_valid: Column) -> Column:
    bucket = when(is_valid, floor(log2(column) * BANDS_PER_DOUBLING))
    return coalesce(bucket, lit(UNKNOWN_BAND))


def _build_decision_rules(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's most frequent mode and its share, smoothed to penalize small groups."""
    rule_sql = """
        IF(count(*) = 0, NULL, struct(max(times) / (sum(times) + 2) AS reliability,
                                      max_by(mode, struct(times, mode)) AS mode))
    """
    mode_counts = counts.groupBy(*keys, "mode").agg(F.sum("count").alias("times"))
    return mode_counts.groupBy(*keys).agg(expr(rule_sql).alias("suggestion"))
