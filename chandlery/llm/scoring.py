"""Score whole documents with a recurrent language model trained on the corpus itself.

The most frequent words each have their own symbol. Every other word maps to a symbol by hashing its
suffix, and its share of that symbol's probability comes from exact corpus counts, so the vocabulary
size is unbounded. The network (`recurrent`) sees every training token once: replicas train on
different partitions of the corpus and their weights are averaged, in rounds that grow eightfold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import column_map, literal, aliased_columns
from chandlery.llm import arrays
from chandlery.llm.corpus import get_document_texts
from chandlery.llm.recurrent import END, Network, NetworkConfig
from chandlery.operators.joins import lookup
from chandlery.sources.scratch import materialize

# Limits on the number and byte length of broadcast words; all other words are looked up by a join.
BROADCAST_WORDS = 1 << 18
BROADCAST_WORD_BYTES = 32
REPLICA_TOKENS = 1 << 22
MAX_REPLICAS = 4096
TREE_FAN_IN = 32
_TEXT_BYTES = 8 << 20
_FIXED_POINT_SCALE = 1 << 24
_WEIGHT_SUMS_SCHEMA = "replica int, n long, weights array<long>"


@dataclass(frozen=True)
class _Vocabulary:
    """Maps words to symbols. `frequent` holds the top words and counts, most frequent first."""

    frequent: Broadcast
    symbols: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words not in `frequent`."""
        frequent_words, counts = self.frequent.value
        ranks = pc.index_in(words, frequent_words).fill_null(-1).to_numpy()
        data, offsets = arrays.get_bytes_and_offsets(words)
        last = data[offsets[1:] - 1]
        second_last = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
        n_buckets = self.symbols // 4
        suffix_bucket = arrays.mix(
            second_last.astype(np.uint64) << 8 | last
        ) % np.uint64(n_buckets)
        first_suffix_symbol = self.symbols - n_buckets
        has_own_symbol = (ranks >= 0) & (ranks + 1 < first_suffix_symbol)
        symbols = np.where(
            has_own_symbol,
            ranks + 1,
            first_suffix_symbol + suffix_bucket.view(np.int64),
        )
        return symbols.astype(np.uint16), np.append(counts, 0)[ranks]


def score_documents(
    documents: DataFrame,
    held_out: str = "false",
    shape: NetworkConfig = NetworkConfig(),
    replica_tokens: int = REPLICA_TOKENS,
    max_replicas: int = MAX_REPLICAS,
) -> DataFrame:
    """Return a `score` per `doc_id`: the log10 probability of the whole text under the model.

    Tokens are the words with A-Z lower-cased, followed by an end token; a null or empty text has
    only the end token. Documents matching `held_out`, a SQL predicate on `doc_id`, are scored but
    excluded from training. The output also has `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `perplexity`, and `base_score` (a unigram baseline with add-one smoothing). Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored.

    Each training round uses one replica per `replica_tokens` tokens, up to `max_replicas`. Beyond
    that, each replica streams through a larger partition, so every token is still trained on.
    """
    if not 4 <= shape.symbols <= 1 << 16:
        raise ValueError(f"a network has from 4 to 65,536 symbols, not {shape.symbols}")
    sc = documents.sparkSession.sparkContext
    texts = get_document_texts(documents).withColumns(
        column_map(held_out=f"coalesce({held_out}, false)")
    )
    train_texts = texts.filter("NOT held_out")
    word_counts = materialize(_count_words(train_texts))
    n_train_docs = train_texts.count()
    n_words, n_distinct = word_counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    total = n_words + n_train_docs
    vocab_size = n_distinct + (n_train_docs > 0) + 1

    vocabulary = _Vocabulary(
        sc.broadcast(_frequent_words(word_counts, total)), shape.symbols
    )
    masses = _symbol_masses(word_counts, vocabulary)
    masses[END] = n_train_docs + 1
    encoded = materialize(_encode(texts, vocabulary))
    network = Network.untrained(shape, masses)
    network = _train(
        network, encoded.filter("NOT held_out"), total, replica_tokens, max_replicas
    )

    rare_words = encoded.selectExpr("doc_id", "explode(rare_words) AS word")
    rare_counts = (
        lookup(rare_words, word_counts, "word", "inner")
        .groupBy("doc_id")
        .agg(*aliased_columns(n_rare="count(*)", rare_logs="sum(log10(n + 1))"))
    )
    log_counts_expr = f"frequent_logs + coalesce(rare_logs, 0) + {literal(math.log10(n_train_docs + 1))}"
    scored = _score_symbols(encoded, network, masses).join(
        rare_counts, "doc_id", "left"
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        f"n_frequent + coalesce(n_rare, 0) + {int(n_train_docs > 0)} AS n_known",
        f"{total}L AS train_tokens",
        f"{log_counts_expr} - n_tokens * {literal(math.log10(total + vocab_size))} AS base_score",
        f"{log_counts_expr} + symbol_logs AS score",
    ).withColumns(column_map(perplexity="pow(10, -score / n_tokens)"))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, limit=_TEXT_BYTES):
            counts = pc.value_counts(arrays.split_lowercase_words(batch["text"])[0])
            yield pa.record_batch(counts.flatten(), ["word", "n"])

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, n long"
    )
    return partial_counts.groupBy("word").agg(*aliased_columns(n="sum(n)"))


def _frequent_words(word_counts: DataFrame, total: int) -> tuple[pa.Array, np.ndarray]:
    candidates = word_counts.filter(
        f"n > {total // (16 * BROADCAST_WORDS)} AND octet_length(word) <= {BROADCAST_WORD_BYTES}"
    )
    top_words = candidates.orderBy(F.desc("n"), "word").limit(BROADCAST_WORDS).toArrow()
    return top_words["word"].combine_chunks(), top_words["n"].to_numpy()


def _symbol_masses(word_counts: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """Sum add-one word counts per symbol. Each suffix symbol gets 1 extra for an unseen word."""

    def map_to_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = vocabulary.look_up(batch["word"])[0].astype(np.int64)
            yield pa.record_batch({"symbol": symbols, "n": batch["n"]})

    n_symbols = vocabulary.symbols
    masses = (np.arange(n_symbols) >= n_symbols - n_symbols // 4).astype(np.float64)
    by_symbol = word_counts.mapInArrow(map_to_symbols, "symbol long, n long").groupBy(
        "symbol"
    )
    for symbol, mass in by_symbol.agg(F.sum(F.col("n") + 1)).collect():
        masses[symbol] += mass
    return masses


def _encode(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode each text as `symbols`, summing frequent words' log counts and listing rare words."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, limit=_TEXT_BYTES // 2):
            words, lengths = arrays.split_lowercase_words(batch["text"])
            symbols, counts = vocabulary.look_up(words)
            offsets = arrays.lengths_to_offsets(lengths)
            doc_indices = arrays.lengths_to_run_ids(lengths)
            stream = np.insert(symbols, offsets[1:], END)
            rare_offsets = arrays.lengths_to_offsets(counts == 0)[offsets]
            log_counts = np.bincount(
                doc_indices, np.log10(counts + 1), len(batch)
            ).astype(np.float64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "symbols": arrays.to_binary_array(
                        stream, arrays.lengths_to_offsets(lengths + 1)
                    ),
                    "n_frequent": lengths - np.diff(rare_offsets),
                    "frequent_logs": log_counts,
                    "rare_words": arrays.to_list_array(
                        words.filter(counts == 0), rare_offsets
                    ),
                }
            )

    return texts.mapInArrow(
        encode_partition,
        "doc_id long, held_out boolean, symbols binary, n_frequent long, frequent_logs double, "
        "rare_words array<string>",
    )


def _train(
    network: Network,
    encoded: DataFrame,
    total: int,
    replica_tokens: int,
    max_replicas: int,
) -> Network:
    """Train in rounds, assigning documents to rounds by a hash of `doc_id`.

    The first round uses a single replica so that all later replicas share its trained weights.
    """
    bucketed = encoded.selectExpr(
        "doc_id", "symbols", f"pmod(xxhash64(doc_id), {max(total, 1)}) AS lot"
    )
    offset = 0
    round_size = max(replica_tokens // 8, 1)
    rate = 0.03
    while offset < total:
        round_size = min(round_size, total - offset)
        round_docs = bucketed.filter(f"lot >= {offset} AND lot < {offset + round_size}")
        replicas = min(math.ceil(round_size / replica_tokens), max_replicas)
        replica_weights = _train_replicas(
            network, round_docs, replicas, rate, 2 * replica_tokens
        )
        network = _average_replicas(replica_weights, replicas, network)
        offset = offset + round_size
        round_size = 8 * round_size
        rate = max(rate / 2, 0.005)
    return network


def _train_replicas(
    network: Network, part: DataFrame, replicas: int, rate: float, stretch_tokens: int
) -> DataFrame:
    """Train one replica on each non-empty partition of `part` and return each one's weights."""
    shape, weights = network.shape, network.weights

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        replica = Network(shape, weights.copy())
        for stream in _iter_symbol_chunks(
            chain([first_batch], batches), stretch_tokens
        ):
            replica.train(stream, rate)
        # Use fixed-point integers so that the sum does not depend on the order of addition.
        quantized = np.rint(
            replica.weights.astype(np.float64) * _FIXED_POINT_SCALE
        ).astype(np.int64)
        yield pa.record_batch(
            {"replica": first_batch["replica"][:1], "n": [1], "weights": [quantized]}
        )

    assigned = part.withColumns(column_map(replica=f"pmod(hash(doc_id), {replicas})"))
    partitioned = assigned.repartitionById(replicas, "replica").sortWithinPartitions(
        "lot", "doc_id"
    )
    return partitioned.mapInArrow(train_partition, _WEIGHT_SUMS_SCHEMA)


def _iter_symbol_chunks(
    batches: Iterator[pa.RecordBatch], chunk_tokens: int
) -> Iterator[np.ndarray]:
    """Yield the concatenated symbols of whole documents, about `chunk_tokens` at a time."""
    buffer, n_buffered = [], 0
    for batch in arrays.rebatch_by_text_size(batches, "symbols", chunk_tokens):
        buffer.append(arrays.get_bytes_and_offsets(batch["symbols"])[0].view(np.uint16))
        n_buffered += len(buffer[-1])
        if n_buffered >= chunk_tokens:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _average_replicas(sums: DataFrame, replicas: int, start: Network) -> Network:
    """Average replica weights by tree aggregation. Return `start` if no replica had documents."""

    def sum_weights(rows: pa.Table) -> pa.Table:
        total = (
            rows["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
            .sum(0)
        )
        n = pc.sum(rows["n"]).as_py()
        return pa.table({"replica": rows["replica"][:1], "n": [n], "weights": [total]})

    while replicas > 1:
        branches = sums.withColumns(
            column_map(replica=f"int(replica div {TREE_FAN_IN})")
        )
        sums = branches.groupBy("replica").applyInArrow(
            sum_weights, _WEIGHT_SUMS_SCHEMA
        )
        replicas = math.ceil(replicas / TREE_FAN_IN)
    root = sums.toArrow()
    if not len(root):
        return start
    mean = (
        root["weights"][0].values.to_numpy() / root["n"][0].as_py() / _FIXED_POINT_SCALE
    )
    return Network(start.shape, mean.astype(np.float32))


def _score_symbols(
    encoded: DataFrame, network: Network, masses: np.ndarray
) -> DataFrame:
    """Add `n_tokens` and `symbol_logs`, the sum of log10(probability / mass) over the symbols."""
    shape, weights = network.shape, network.weights
    log_masses = np.log10(np.maximum(masses, 1)).astype(np.float32)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, "symbols", 2 * _TEXT_BYTES):
            data, offsets = arrays.get_bytes_and_offsets(batch["symbols"])
            stream = data.view(np.uint16)
            offsets = offsets // 2
            log_probs = Network(shape, weights).log_likelihoods(
                stream, offsets
            ) / math.log(10)
            log_probs -= np.add.reduceat(
                log_masses[stream], offsets[:-1], dtype=np.float64
            )
            with_counts = batch.drop_columns("symbols").append_column(
                "n_tokens", np.diff(offsets)
            )
            yield with_counts.append_column("symbol_logs", log_probs)

    return encoded.drop("rare_words").mapInArrow(
        score_partition,
        "doc_id long, held_out boolean, n_frequent long, frequent_logs double, n_tokens long, "
        "symbol_logs double",
    )
