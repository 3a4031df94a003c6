"""Streaming ingestion of source files as they land."""

from pyspark.sql import DataFrame

from chandlery.functions import aliased_columns
from chandlery.functions.dates import to_utc_date
from chandlery.ingest import feeds
from chandlery.ingest.deliveries import Deliveries
from chandlery.ingest.load import write_records
from chandlery.sources.lake import BatchTable
from chandlery.sources.tables import LANDING_FILES
from chandlery.streaming.runner import StreamingJob


class FileStream(StreamingJob):
    """Routes each file's records to its bronze table or quarantine, and updates the load report."""

    source = LANDING_FILES
    order = "file_id"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return feeds.read_all_feeds(Deliveries(stream_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        write_records(
            batch_df,
            feeds.FEEDS,
            lambda table, df: BatchTable(self.lake, table).write(batch_id, df),
        )

    def daily_report(self) -> DataFrame:
        """Return the file and record counts so far, per dataset and UTC landing date."""
        counts = aliased_columns(
            n_files="count(*)",
            n_loaded="count_if(status = 'loaded')",
            n_failed="count_if(status = 'failed')",
            n_missing="count_if(status = 'missing')",
            n_good="sum(n_good)",
            n_quarantined="sum(n_records - n_good)",
        )
        report_df = BatchTable(self.lake, feeds.LOAD_REPORT).read()
        return report_df.groupBy(
            "dataset", *aliased_columns(drop_date=to_utc_date("dropped_at"))
        ).agg(*counts)
