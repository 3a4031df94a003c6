"""Test language model scoring: token counts, gradients and improvement on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from chandlery.llm import jobs, scoring
from chandlery.llm.recipe import HELD_OUT
from chandlery.llm.recurrent import END, Network, NetworkConfig
from tests.llm.samples import (
    collect_by_id,
    documents,
    tokenize_lowercase,
    generate_text,
)

SMALL_SHAPE = NetworkConfig(hidden=3, classes=3, class_size=4, window=4)
UNIGRAM_COLUMNS = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score")


def compute_reference_unigram_scores(texts):
    tokens_by_doc = {
        doc_id: [*tokenize_lowercase(text), None] for doc_id, text in texts.items()
    }
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts
    }
    counts = Counter(
        token
        for doc_id in texts
        if not is_held_out[doc_id]
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    smoothed_total = total + len(counts) + 1
    return {
        doc_id: (
            is_held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(
                sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens)
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    }


def make_random_network():
    n_weights = len(
        Network.untrained(SMALL_SHAPE, np.ones(SMALL_SHAPE.symbols)).weights
    )
    return Network(SMALL_SHAPE, np.random.default_rng(1).normal(size=n_weights))


def compute_reference_log_likelihood(network, symbols):
    """Compute a text's log-likelihood one symbol at a time using the standard GRU equations."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(network.shape.hidden)
    prev_symbol = END
    total = 0.0
    for symbol in symbols:
        input_proj = np.split(
            network.from_input @ np.append(network.embedding[:, prev_symbol], 1), 3
        )
        hidden_proj = np.split(network.from_state @ state, 3)
        update_gate, reset_gate = (
            1 / (1 + np.exp(-input_proj[i] - hidden_proj[i])) for i in (0, 1)
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, class_offset = divmod(symbol, network.shape.class_size)
        total += log_softmax(network.to_class @ np.append(state, 1))[class_id]
        total += log_softmax(network.to_symbol[class_id] @ np.append(state, 1))[
            class_offset
        ]
        prev_symbol = symbol
    return total


def test_scores_match_reference_forward_pass(spark, monkeypatch):
    def spy_train(*args):
        trained_networks.append(original_train(*args))
        return trained_networks[-1]

    trained_networks = []
    original_train = scoring._train
    rng = random.Random(4)
    monkeypatch.setattr(scoring, "_train", spy_train)
    texts = {
        n: " ".join(rng.choices("abcde", [16, 8, 4, 2, 1], k=7 * n)) for n in range(20)
    }
    scores = collect_by_id(
        scoring.score_documents(documents(spark, texts), shape=SMALL_SHAPE), "score"
    )
    for doc_id, text in texts.items():
        symbols = [*(" abcde".index(word) for word in text.split()), END]
        assert scores[doc_id] == pytest.approx(
            compute_reference_log_likelihood(*trained_networks, symbols) / math.log(10),
            rel=1e-4,
        )


def test_gradients_match_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    inputs, targets = rng.integers(0, SMALL_SHAPE.symbols, (2, 6, 5))
    state = rng.normal(size=(SMALL_SHAPE.hidden, 5))
    gradient = Network(SMALL_SHAPE, np.ones_like(network.weights))
    network.run(inputs, targets, state, gradient)

    def compute_loss(delta):
        return (
            -Network(SMALL_SHAPE, network.weights + delta)
            .run(inputs, targets, state)[0]
            .sum()
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert gradient.weights == pytest.approx(numerical_gradient, abs=1e-5)


def test_symbol_probabilities_sum_to_one():
    targets = np.arange(SMALL_SHAPE.symbols)[None]
    state = np.full((SMALL_SHAPE.hidden, SMALL_SHAPE.symbols), 0.3)
    log_probs, _ = make_random_network().run(np.full_like(targets, 5), targets, state)
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_batched_windowed_likelihoods_match_sequential_pass():
    network = make_random_network()
    rng = np.random.default_rng(3)
    lengths = [0, 700, *rng.integers(0, 9, 900)]
    texts = [
        np.append(rng.integers(1, SMALL_SHAPE.symbols, length), END)
        for length in lengths
    ]
    expected = [compute_reference_log_likelihood(network, text) for text in texts]
    offsets = np.cumsum([0, *map(len, texts)])
    assert network.log_likelihoods(np.concatenate(texts), offsets) == pytest.approx(
        expected
    )


@pytest.mark.usefixtures("small_batches")
def test_counts_are_exact_for_broadcast_and_joined_words(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BROADCAST_WORDS", 50)
    edge_cases = [
        None,
        "",
        " \n",
        "É é A a",
        "x" * 5000,
        "x" * 5000,
        generate_text(20_000, 0),
    ]
    texts = dict(
        enumerate(
            [*edge_cases, *(generate_text(n, n) for n in range(40)), *edge_cases], -9
        )
    )
    scored_df = scoring.score_documents(documents(spark, texts), HELD_OUT).cache()
    assert collect_by_id(
        scored_df, *UNIGRAM_COLUMNS
    ) == compute_reference_unigram_scores(texts)
    assert all(
        -math.inf < score < 0 for score in collect_by_id(scored_df, "score").values()
    )


def test_averaged_replicas_learn_word_order(spark):
    rng = random.Random(0)
    words_by_doc = {
        n: [f"w{(n + step) % 40}" for step in range(60)] for n in range(1500)
    }
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()}
    texts |= {-1: texts[7], -2: " ".join(rng.sample(words_by_doc[7], 60))}
    scored_df = scoring.score_documents(
        documents(spark, texts), "doc_id < 0", replica_tokens=30_000
    )
    scores = collect_by_id(scored_df.filter("held_out"), "score", "base_score")
    assert scores[-1][1] == pytest.approx(scores[-2][1])
    assert scores[-1][0] > 0.1 * scores[-1][1] > scores[-2][0]


@pytest.mark.usefixtures("small_batches")
def test_replicas_stream_all_tokens_and_are_averaged_by_tree_aggregation(
    spark, monkeypatch
):
    class TokenCountingNetwork(Network):
        """Stub that records the total token count and longest chunk instead of training."""

        def train(self, stream, rate):
            self.weights[0] += len(stream)
            self.weights[1] = max(self.weights[1], len(stream))

    monkeypatch.setattr(scoring, "Network", TokenCountingNetwork)
    monkeypatch.setattr(scoring, "TREE_FAN_IN", 2)
    initial_network = Network(SMALL_SHAPE, np.zeros_like(make_random_network().weights))
    ten_symbols_expr = "binary(repeat('ab', 10)) AS symbols"
    train_df = spark.range(1000).selectExpr(
        "id AS doc_id", "id AS lot", ten_symbols_expr
    )
    trained_replicas = scoring._train_replicas(
        initial_network, train_df, replicas=5, rate=0.1, stretch_tokens=100
    )
    mean_tokens, mean_longest_chunk = scoring._average_replicas(
        trained_replicas, 5, initial_network
    ).weights[:2]
    assert 5 * mean_tokens == 10_000
    assert 100 <= mean_longest_chunk <= 150


def test_model_beats_unigram_baseline_on_held_out_documents(spark, larger_sample):
    held_out_df = jobs.language_model_scores(spark, larger_sample).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.15
    )


@pytest.mark.parametrize("texts", [{}, {1: "nothing to learn from", 2: None}])
def test_scores_corpus_with_empty_training_set(spark, texts):
    scored_rows = scoring.score_documents(
        documents(spark, texts), held_out="true"
    ).collect()
    assert [(row.n_known, row.base_score) for row in scored_rows] == [(0, 0.0)] * len(
        texts
    )
    assert all(math.isfinite(row.score) for row in scored_rows)
