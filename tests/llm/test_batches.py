"""Test the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa

from chandlery.llm import arrays


def test_batches_of_long_texts_respect_byte_limit(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    texts_df = (
        spark.newSession()
        .range(3000, numPartitions=1)
        .selectExpr("rpad(id, 10000) AS text")
    )
    sizes = arrays.map_batches(
        texts_df, measure_batch_sizes, "n_rows long, n_bytes long"
    ).collect()
    assert sum(size.n_rows for size in sizes) == 3000
    assert max(size.n_bytes for size in sizes) < 1.1 * arrays.BATCH_BYTES
