"""Tables that are updated incrementally with each new load of shipments."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tallyhaul.operators.activity import daily_activity
from tallyhaul.operators.bills import BILL_KEY
from tallyhaul.operators.bloom import BloomFilter
from tallyhaul.operators.joins import fits_broadcast
from tallyhaul.operators.ordering import last_per_key
from tallyhaul.operators.repeats import merge_repeats
from tallyhaul.sources.layered import MAX_LAYERS, LayeredTable
from tallyhaul.sources.stored import UpsertTable, by_month
from tallyhaul.sources.tables import SHIPMENT_COLUMNS, write_table
from tallyhaul.workspace import scratch_scope


class DailyTotals:
    """Bill counts and charges per company and day, stored in `<output_dir>/daily_activity`."""

    SCHEMA = """company STRING, ship_date DATE, shipment_count LONG, total_charge DECIMAL(28, 2),
                last_load INT"""

    def __init__(self, output_dir: str):
        self._table = UpsertTable(
            f"{output_dir}/daily_activity",
            ("company", "ship_date"),
            by_month("ship_date"),
        )

    def merge(self, shipments: DataFrame, load: int) -> None:
        """Merge a numbered load, including late-arriving rows, unless it was already applied."""
        self._table.add(daily_activity(shipments), load)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current totals, each with the highest load number that contributed to it."""
        return self._table.read(spark, self.SCHEMA)


class CurrentBills:
    """The latest version of every bill, stored in `<output_dir>/current_bills`.

    A bill's date can change, so no partitioning would confine a load to part of the table. The
    table is merge-on-read instead: each load appends its latest versions, which supersede older
    ones at read time. Most bills have a single version and are rarely shuffled on write or read.
    """

    SCHEMA = """company STRING, bill_of_lading STRING, mode STRING, charge DECIMAL(18, 2),
                date_generated TIMESTAMP_NTZ, week_num INT, loaded_at TIMESTAMP_NTZ"""

    # The trailing columns are tiebreakers that make the result independent of load order.
    NEWEST_BY = ("loaded_at", "date_generated", "charge", "mode", "week_num")

    def __init__(self, output_dir: str, max_layers: int = MAX_LAYERS):
        path = f"{output_dir}/current_bills"
        self._table = LayeredTable(
            path, self.SCHEMA, self._arrange, max_layers=max_layers
        )
        self._set_aside = f"{output_dir}/unidentified_bills"

    def upsert(self, shipments: DataFrame, load: int) -> None:
        """Insert new bills and replace superseded ones. Rows with a null key are quarantined."""
        rows = shipments.select(*SHIPMENT_COLUMNS, "loaded_at")
        has_key = expr("company IS NOT NULL AND bill_of_lading IS NOT NULL")
        write_table(rows.filter(~has_key), f"{self._set_aside}/load={load}")
        with scratch_scope(rows.sparkSession):
            self._table.append(rows.filter(has_key), load)

    def compact(self, spark: SparkSession) -> None:
        """Remove superseded versions to make reads cheaper."""
        with scratch_scope(spark):
            self._table.compact(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest version of each bill."""
        base, *deltas = self._table.layers(spark)
        if not deltas:
            return base
        updates = reduce(DataFrame.union, deltas)
        keys = updates.select(*BILL_KEY)
        if fits_broadcast(keys):
            unchanged = base.join(broadcast(keys), keys.columns, "left_anti")
            merge_candidates = base.join(broadcast(keys), keys.columns, "left_semi")
        else:
            bloom_filter = BloomFilter(keys, keys.count())
            unchanged = bloom_filter.strangers(base)
            merge_candidates = bloom_filter.suspects(base)
        return unchanged.union(self._newest(merge_candidates.union(updates)))

    def _arrange(self, versions: DataFrame) -> DataFrame:
        return merge_repeats(versions, BILL_KEY, self._newest, versions.count())

    def _newest(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, BILL_KEY, self.NEWEST_BY)
