"""The dashboard feed for when the company status table is too large to broadcast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhaul.operators.companies import company_lifespan
from tallyhaul.operators.volume_checks import company_statuses
from tallyhaul.sources.bucketed import ROWS_PER_BUCKET, BucketedTable
from tallyhaul.sources.tables import SHIPMENT_SCHEMA


class StatusFeed(BucketedTable):
    """The six core columns of all shipments, bucketed by company in `<output_dir>/status_feed`.

    Statuses change on every run, but shipment rows do not. Rows are therefore shuffled only when
    they are added or merged, so joining statuses onto them does not shuffle them again.
    """

    def __init__(self, output_dir: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        super().__init__(
            f"{output_dir}/status_feed", SHIPMENT_SCHEMA, "company", rows_per_bucket
        )

    def with_lifespan(self, spark: SparkSession) -> DataFrame:
        """Return every row with its company's `first_date` and `last_date`."""
        return self.attach(company_lifespan(self.read(spark)))

    def with_statuses(self, spark: SparkSession, run_date: date) -> DataFrame:
        """Return every row with its company's lifespan and five statuses as of `run_date`."""
        return self.attach(company_statuses(self.read(spark), run_date))
