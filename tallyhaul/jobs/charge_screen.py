"""Incremental charge outlier detection using exact IQR fences over the full history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct, when

from tallyhaul.operators import rank_sketches
from tallyhaul.operators.joins import attach
from tallyhaul.operators.outliers import FENCE_DISTANCE
from tallyhaul.operators.quantiles import (
    QUARTILES,
    bucket_aggregates,
    quantiles_from_buckets,
)
from tallyhaul.session import run_concurrently
from tallyhaul.sources.commits import Commit
from tallyhaul.sources.segments import SegmentedTable
from tallyhaul.sources.tables import (
    SHIPMENT_COLUMNS,
    SHIPMENT_SCHEMA,
    conform_to_schema,
    write_table,
)
from tallyhaul.workspace import materialize_with_metrics, scratch_scope, scratch_table

# This scale is enough to represent quartiles of two-decimal charges, and their fences, exactly.
DECIMAL_TYPE = "DECIMAL(24, 5)"

HISTORY_SCHEMA = f"{SHIPMENT_SCHEMA}, load_no INT"
OUTLIER_SCHEMA = f"{HISTORY_SCHEMA}, copies LONG"
MODE_STATE_SCHEMA = f"mode STRING, sketch BINARY, lower_fence {DECIMAL_TYPE}, upper_fence {DECIMAL_TYPE}"
LOAD_STATS_SCHEMA = f"""mode STRING, charges LONG, q1 {DECIMAL_TYPE}, q3 {DECIMAL_TYPE}, new_outliers LONG, raised LONG,
              cleared LONG, open_outliers LONG"""

_MODE_KEY = ["mode"]
_QUARTILES = dict(zip(("q1", "q3"), QUARTILES))
_OUTLIER_CONDITION = "charge < lower_fence OR charge > upper_fence"


class ChargeOutlierDetector:
    """Tracks charge outliers per transport mode, with state in `<output_dir>/charge_screen`.

    A stored quantile sketch per mode bounds the new quartiles, and therefore the new fences. A
    single scan of the history then aggregates the counts for the exact quartiles and selects the
    few candidate outliers. If a quartile falls outside its bounds, extra scans keep results exact.
    """

    def __init__(self, output_dir: str, margin: float = rank_sketches.MARGIN):
        self._history = SegmentedTable(f"{output_dir}/charge_screen", HISTORY_SCHEMA)
        self._margin = margin

    def add(self, shipments: DataFrame, load: int) -> None:
        """Detect outliers in a numbered load and reclassify earlier rows.

        Already committed loads are skipped. Rows with a null mode or charge are dropped. An
        interrupted load leaves the committed state unchanged.
        """
        spark = shipments.sparkSession
        path = self._history.path
        commit = Commit.latest(spark, path)
        if commit.has(load):
            return
        rows = conform_to_schema(
            shipments.withColumn("load_no", lit(load)), HISTORY_SCHEMA
        )
        rows = rows.filter("mode IS NOT NULL AND charge IS NOT NULL")
        with scratch_scope(spark):
            mode_stats, candidates = self._measure(commit, rows, load)
            flagged_rows = _flag_outliers(
                _read_state(commit, "outliers", OUTLIER_SCHEMA), candidates, mode_stats
            )
            load_stats = conform_to_schema(
                _compute_load_stats(flagged_rows, mode_stats, load), LOAD_STATS_SCHEMA
            )
            state_dir = _next_state_folder(path, commit.number + 1)
            folders, *_ = run_concurrently(
                spark,
                lambda: self._history.stage(commit, rows),
                lambda: write_table(
                    conform_to_schema(mode_stats, MODE_STATE_SCHEMA),
                    f"{state_dir}/modes",
                ),
                lambda: write_table(
                    conform_to_schema(flagged_rows.filter("now"), OUTLIER_SCHEMA),
                    f"{state_dir}/outliers",
                ),
                lambda: write_table(load_stats, f"{path}/figures/load_no={load}"),
            )
        commit.follow_with(folders, load)

    def outliers(self, spark: SparkSession) -> DataFrame:
        """Return each distinct current outlier with its `load_no` and row count (`copies`)."""
        return _read_state(
            Commit.latest(spark, self._history.path), "outliers", OUTLIER_SCHEMA
        )

    def figures(self, spark: SparkSession) -> DataFrame:
        """Return the quartiles and outlier counts after each load, for every mode seen so far.

        `new_outliers` counts outliers in the load itself, `raised` and `cleared` count earlier rows
        that became or stopped being outliers, and `open_outliers` is the total after the load.
        """
        commit = Commit.latest(spark, self._history.path)
        return commit.read_by_load(
            f"{commit.path}/figures", LOAD_STATS_SCHEMA, "load_no"
        )

    def _measure(
        self, commit: Commit, rows: DataFrame, load: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return each mode's sketch, quartiles and fences, along with the candidate outliers."""
        bounds = self._plan(_read_state(commit, "modes", MODE_STATE_SCHEMA), rows)
        values = (
            self._history.read(commit.spark)
            .union(rows)
            .withColumn("value", col("charge"))
        )
        with_bounds = attach(values, bounds.drop("sketch"), _MODE_KEY, "inner")
        is_unflagged = (col("load_no") == load) | ~expr(_OUTLIER_CONDITION)
        is_candidate = is_unflagged & expr(
            "(charge BETWEEN safe_from AND safe_to) IS NOT TRUE"
        )
        candidate = when(is_candidate, struct(*rows.columns)).alias("suspect")
        grouped = with_bounds.groupBy(
            *_MODE_KEY, *rank_sketches.bucket_keys(len(QUARTILES)), candidate
        )
        bucket_stats = scratch_table(grouped.agg(*bucket_aggregates()), "tallies")

        ranked = rank_sketches.rank_buckets(bucket_stats, _MODE_KEY)
        quartiles = quantiles_from_buckets(values, ranked, _MODE_KEY, _QUARTILES)
        q1, q3 = (col(name).cast(DECIMAL_TYPE) for name in _QUARTILES)
        fences = dict(zip(("lower_fence", "upper_fence"), _compute_iqr_fences(q1, q3)))
        mode_stats, metrics = materialize_with_metrics(
            bounds.join(quartiles, _MODE_KEY).withColumns(fences),
            "modes",
            missed=expr("count_if(lower_fence > safe_from OR upper_fence < safe_to)"),
        )
        if metrics["missed"]:
            unflagged_groups = with_bounds.filter(is_unflagged).groupBy(*rows.columns)
            return mode_stats, unflagged_groups.agg(count("*").alias("copies"))
        return mode_stats, bucket_stats.filter("suspect IS NOT NULL").selectExpr(
            "suspect.*", "size AS copies"
        )

    def _plan(self, previous_state: DataFrame, rows: DataFrame) -> DataFrame:
        """Return each mode's previous fences, updated sketch, quartile bounds and inlier range."""
        new_sketches = rank_sketches.build_sketches(
            rows.withColumn("value", col("charge")), _MODE_KEY
        )
        sketches = rank_sketches.merge_sketches(
            new_sketches.union(previous_state.select(*new_sketches.columns)), _MODE_KEY
        )
        inlier_range = _compute_iqr_fences(
            expr("brackets[0].high"), expr("brackets[1].low")
        )
        bounds = (
            sketches.withColumn(
                "brackets", rank_sketches.brackets(QUARTILES, self._margin)
            )
            .withColumns(dict(zip(("safe_from", "safe_to"), inlier_range)))
            .join(previous_state.drop("sketch"), _MODE_KEY, "left")
        )
        # Sketches are nondeterministic, so materialize them to keep downstream steps consistent.
        return scratch_table(bounds, "brackets")


def _compute_iqr_fences(q1: Column, q3: Column) -> list[Column]:
    offset = expr(str(FENCE_DISTANCE)) * (q3 - q1)
    return [fence.try_cast(DECIMAL_TYPE) for fence in (q1 - offset, q3 + offset)]


def _flag_outliers(
    previous_outliers: DataFrame, candidates: DataFrame, mode_stats: DataFrame
) -> DataFrame:
    """Return rows that are outliers before or after the load, with `before` and `now` flags."""
    rows = previous_outliers.selectExpr("*", "true AS before").union(
        candidates.selectExpr("*", "false")
    )
    with_fences = attach(
        rows, mode_stats.select(*_MODE_KEY, "lower_fence", "upper_fence"), _MODE_KEY
    )
    flagged_rows = with_fences.selectExpr(
        *SHIPMENT_COLUMNS, *rows.columns[-3:], f"{_OUTLIER_CONDITION} AS now"
    )
    return scratch_table(flagged_rows.filter("before OR now"), "verdicts")


def _compute_load_stats(
    flagged_rows: DataFrame, mode_stats: DataFrame, load: int
) -> DataFrame:
    conditions = {
        "new_outliers": f"now AND load_no = {load}",
        "raised": f"now AND NOT before AND load_no <> {load}",
        "cleared": "before AND NOT now",
        "open_outliers": "now",
    }
    counts = flagged_rows.groupBy(*_MODE_KEY).agg(
        *(
            expr(f"sum(IF({condition}, copies, 0)) AS {name}")
            for name, condition in conditions.items()
        )
    )
    joined = mode_stats.join(counts, _MODE_KEY, "left").withColumnRenamed(
        "value_count", "charges"
    )
    return joined.fillna(0, list(conditions))


def _next_state_folder(path: str, commit_number: int) -> str:
    """Return a commit's state directory, alternating so writes never touch the active one."""
    return f"{path}/state-{commit_number % 2}"


def _read_state(commit: Commit, name: str, schema: str) -> DataFrame:
    folders = (
        [f"{_next_state_folder(commit.path, commit.number)}/{name}"]
        if commit.number
        else []
    )
    return commit.spark.read.schema(schema).parquet(*folders)
