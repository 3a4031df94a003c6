"""Base class for streaming jobs that read from a directory or replay a stored table."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chandlery.sources.lake import BatchTable, Lake
from chandlery.sources.scratch import materialize
from chandlery.sources.tables import Table

REPLAY_BATCHES = 3


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint in a dedicated lake.

    `source` defines the input schema, and `order` names the column that gives the arrival order.
    """

    source: Table
    order: str

    def __init__(self, lake: Lake):
        self.lake = lake

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless transformations to the stream before `process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the output of one micro-batch. Must be idempotent, as a batch may be retried."""

    def start(self, input_dir: str, **trigger_options: object) -> StreamingQuery:
        """Start streaming Parquet files from a directory, resuming from the last checkpoint."""
        reader = self.lake.spark.readStream.schema(self.source.ddl)
        stream_df = reader.parquet(input_dir, recursiveFileLookup=True)
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.process)
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.start(checkpointLocation=f"{self.lake.root}/_progress")

    def replay(self, df: DataFrame, batches: int = REPLAY_BATCHES) -> None:
        """Stream a stored table in order, skipping rows delivered by an earlier replay.

        Late rows are delivered regardless of their position in the order. Each range of rows is
        fully written to an inbox table before the stream reads it.
        """
        if batches < 1:
            raise ValueError(f"a replay needs at least one batch, not {batches}")
        inbox = BatchTable(self.lake, Table("inbox", self.source.columns))
        order_col = F.col(self.order)
        if inbox.last_number() >= 0:
            df = materialize(df.join(inbox.read(), self.order, "left_anti"))
        low, high = df.agg(F.min(order_col), F.max(order_col)).first()
        # With no new rows, run one empty range so that an interrupted stream can still finish.
        ranges = [(0, -1)] if low is None else _split_range(low, high, batches)
        for batch_id, (start, end) in enumerate(ranges, inbox.last_number() + 1):
            inbox.write(batch_id, df.filter(order_col.between(start, end)))
            self.start(inbox.path, availableNow=True).awaitTermination()


def _split_range(low: int, high: int, n_splits: int) -> list[tuple[int, int]]:
    step = (high - low) // n_splits + 1
    return [
        (start, min(start + step - 1, high)) for start in range(low, high + 1, step)
    ]
