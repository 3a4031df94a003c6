"""Rank all documents against a set of query items with BM25, without building an index.

The items are split into blocks of bounded size. Each block's terms are compiled into one automaton,
which is broadcast and scans the corpus twice: once for corpus statistics and once for scores. No
text is shuffled; each task emits one count per term, and then its local top-k documents per item.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions import aliased_columns
from chandlery.llm import arrays
from chandlery.llm.automaton import TermMatches, TermAutomaton
from chandlery.llm.corpus import deduplicate_by_id, get_document_texts
from chandlery.operators.ranking import with_global_rank, top_k
from chandlery.operators.reshape import union_all
from chandlery.sources.scratch import materialize

BLOCK_BYTES = 2 << 20
# Fixed overhead added to each item's text size, so the number of items per block is also bounded.
_ITEM_BYTES = 32
_MAX_CELLS_PER_BATCH = 1 << 18
# Reserved term indices used to aggregate the corpus totals along with the document frequencies.
_DOCUMENTS, _LENGTH = -1, -2


class CorpusStatistics(NamedTuple):
    """The number of documents with any terms, their total term count, and query term IDF weights."""

    n_documents: int
    total_length: int
    weights: np.ndarray


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that sums and ties do not depend on term order."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def gains(self, matches: TermMatches, stats: CorpusStatistics) -> np.ndarray:
        """Return each match's contribution to its document's score for any item with that term."""
        # Use Python integers because this product can overflow 64 bits.
        scaled = matches.lengths.astype(object) * (self.b_percent * stats.n_documents)
        norms = (
            100
            - self.b_percent
            + (scaled // max(stats.total_length, 1)).astype(np.int64)
        )
        denominator = 1000 * matches.frequency + self.k1_tenths * norms[matches.text]
        return stats.weights[matches.term] * (
            1_000_000_000 * matches.frequency // denominator
        )


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    formula: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the `rank`, `doc_id` and `score` of the top `k` documents for each `item_id`.

    Terms are the runs of ASCII letters, digits and non-ASCII characters in `text`, with A-Z
    lower-cased. Each item's terms are deduplicated. Only positive scores are returned, and ties go
    to the smaller `doc_id`. Texts that are null or have no terms never match and are excluded from
    the corpus statistics. Long texts are not truncated. In both inputs, rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. If either input is empty,
    so is the result. A block holds up to `block_bytes` of item text plus one more item; the block
    size does not affect the result.
    """
    if k < 1:
        raise ValueError(f"a list must have at least one place, not {k}")
    texts = get_document_texts(documents)
    items = deduplicate_by_id(items.select("item_id", "text"), "item_id").selectExpr(
        "item_id", "binary(coalesce(text, '')) AS text"
    )
    size_expr = f"length(text) + {_ITEM_BYTES}"
    items = with_global_rank(items, ["item_id"], "number", so_far=size_expr).selectExpr(
        "item_id",
        "text",
        "number",
        f"(so_far - ({size_expr})) DIV {block_bytes} AS block",
    )
    items = materialize(items)

    def rank_block(block: int) -> DataFrame:
        block_items = (
            items.filter(f"block = {block}")
            .select("number", "text")
            .toArrow()
            .sort_by("number")
        )
        automaton = texts.sparkSession.sparkContext.broadcast(
            TermAutomaton(block_items["text"].to_pylist())
        )
        scored = _top_k_per_task(
            texts, automaton, _compute_corpus_statistics(texts, automaton), formula, k
        )
        top_docs = materialize(
            top_k(scored, k, [F.desc("score"), "doc_id"], by=["item"])
        )
        automaton.destroy()
        item_offset = block_items["number"][0].as_py() if block_items else 0
        return top_docs.selectExpr("*", f"item + {item_offset} AS number")

    blocks = sorted(row.block for row in items.select("block").distinct().collect())
    rankings = union_all(map(rank_block, blocks or [0]))
    return rankings.join(items, "number").select("item_id", "rank", "doc_id", "score")


def _compute_corpus_statistics(
    texts: DataFrame, automaton: Broadcast
) -> CorpusStatistics:
    """Compute the IDF weights and the corpus totals needed for length normalization."""
    n_terms = automaton.value.n_terms

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms + 2, np.int64)
        for batch in arrays.rebatch_by_text_size(batches):
            matches = automaton.value.scan(batch["text"])
            np.add.at(counts, matches.term, 1)
            counts[_DOCUMENTS] += np.count_nonzero(matches.lengths)
            counts[_LENGTH] += matches.lengths.sum()
        yield pa.record_batch({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "term long, n long"
    )
    term_counts = (
        partial_counts.groupBy("term").agg(*aliased_columns(n="sum(n)")).toArrow()
    )
    totals = np.zeros(n_terms + 2, np.int64)
    totals[term_counts["term"].to_numpy()] = term_counts["n"].to_numpy()
    idf = np.log((2 * totals[_DOCUMENTS] + 2) / (2 * totals[:n_terms] + 1))
    weights = np.floor(1000 * idf).astype(np.int64)
    return CorpusStatistics(int(totals[_DOCUMENTS]), int(totals[_LENGTH]), weights)


def _top_k_per_task(
    texts: DataFrame,
    automaton: Broadcast,
    stats: CorpusStatistics,
    formula: Bm25,
    k: int,
) -> DataFrame:
    """Return each task's local top `k` documents for every `item` in the block."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulator = _TopKAccumulator(automaton.value.n_items, k)
        for batch in arrays.rebatch_by_text_size(batches):
            matches = automaton.value.scan(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            for start, scores in _iter_score_matrices(
                automaton.value, matches, formula.gains(matches, stats)
            ):
                accumulator.offer(doc_ids[start : start + len(scores)], scores)
        yield pa.record_batch(list(accumulator.settle()), ["item", "doc_id", "score"])

    return texts.mapInArrow(score_partition, "item long, doc_id long, score long")


def _iter_score_matrices(
    automaton: TermAutomaton, matches: TermMatches, term_scores: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start index and score matrix (texts x items) of each chunk of texts."""
    fanouts = automaton.n_holders[matches.term]
    n_items = automaton.n_items
    offsets = np.searchsorted(matches.text, np.arange(len(matches.lengths) + 1))
    costs = np.diff(arrays.lengths_to_offsets(fanouts)[offsets]) + n_items
    for start, end in arrays.split_by_size(costs, _MAX_CELLS_PER_BATCH):
        chunk = slice(offsets[start], offsets[end])
        row_offsets = np.repeat((matches.text[chunk] - start) * n_items, fanouts[chunk])
        scores = np.zeros((end - start, n_items), np.int64)
        flat_indices = row_offsets + automaton.items_of(matches.term[chunk])
        np.add.at(
            scores.ravel(), flat_indices, np.repeat(term_scores[chunk], fanouts[chunk])
        )
        yield start, scores


class _TopKAccumulator:
    """Tracks the top `k` documents per item, buffering up to `k * n_items` candidates at a time."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.floors = np.ones(n_items, np.int64)
        self.entries = [np.empty((3, 0), np.int64)]
        self.waiting = 0

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        rows, items = np.nonzero(scores >= self.floors)
        if len(rows):
            self.entries.append(np.stack((items, doc_ids[rows], scores[rows, items])))
            self.waiting += len(rows)
        if self.waiting > self.k * len(self.floors):
            self.settle()

    def settle(self) -> np.ndarray:
        """Prune to the top `k` entries per item and return their items, doc ids and scores."""
        items, doc_ids, scores = entries = np.concatenate(self.entries, axis=1)
        items, doc_ids, scores = entries = entries[
            :, np.lexsort((doc_ids, -scores, items))
        ]
        ranks = arrays.concat_ranges(1, np.diff(arrays.find_run_offsets(items)))
        self.floors[items[ranks == self.k]] = scores[ranks == self.k]
        self.entries, self.waiting = [
            np.ascontiguousarray(entries[:, ranks <= self.k])
        ], 0
        return self.entries[0]
