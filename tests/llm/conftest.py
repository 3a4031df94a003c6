import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample):
    """Return the document texts in the smallest generated dataset, keyed by doc_id."""
    table = pq.read_table(f"{sample}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def small_batches(configure):
    """Reduce the Arrow batch size so that even tiny tables span multiple batches."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "23"})
