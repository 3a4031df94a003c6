"""Test that the key shuffle finds the same duplicates at any fan-out and keeps blocks compact."""

from collections import Counter

import numpy as np
import pytest

from chandlery.llm import shared_keys as exchange
from chandlery.llm.arrays import mix
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("fan_out", [4096, 8, 3])
def test_returns_each_duplicate_key_occurrence_exactly_once(
    spark, monkeypatch, configure, fan_out
):
    def extract_keys(batch):
        return mix(batch["number"].to_numpy().astype(np.uint64)), batch["id"].to_numpy()

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    monkeypatch.setattr(exchange, "BUCKET_KEYS", 100)
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    number_expr = "if(id % 3 = 0, 1, pmod(xxhash64(id), 9000)) AS number"
    df = spark.range(6000, numPartitions=4).selectExpr("id", number_expr, "'' AS text")
    numbers = dict(collect_sorted_rows(df, "id", "number"))
    counts = Counter(numbers.values())
    duplicates = collect_sorted_rows(
        exchange.find_duplicate_keys(df, extract_keys, ["id"], 6000), "id", "key"
    )
    assert [row_id for row_id, _ in duplicates] == [
        row_id for row_id in numbers if counts[numbers[row_id]] > 1
    ]
    assert len({(numbers[row_id], key) for row_id, key in duplicates}) == len(
        {numbers[row_id] for row_id, _ in duplicates}
    )


def test_bytes_per_key_less_than_doubles_from_100_to_10_million_buckets():
    def bytes_per_key(n_buckets, span, n_keys=300_000):
        hashes = mix(np.arange(n_keys, dtype=np.uint64))
        keys = (hashes % np.uint64(n_buckets << 32)).view(np.int64)
        entries = [np.zeros(n_keys, np.int64), keys, np.arange(n_keys) // 300]
        return exchange._encode_blocks(entries, 7, span).nbytes / n_keys

    assert bytes_per_key(3163**2, span=3163) < 2 * bytes_per_key(100, span=1)
