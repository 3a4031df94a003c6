"""A gated recurrent unit (GRU) network over a stream of symbols (Cho et al., 2014).

The output softmax is factored by class (Goodman, 2001): a symbol's probability is the probability
of its class times its probability within that class. Arrays hold features along the first axis.
The stream is split into parallel lanes (the batch dimension) and read one window of steps at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from chandlery.llm.arrays import lengths_to_offsets, split_by_size, find_run_offsets

END = 0
MAX_LANES = 512
_TARGET_UPDATES = 400


@dataclass(frozen=True)
class NetworkConfig:
    """Layer sizes and the window length for truncated backpropagation through time."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 64
    window: int = 16

    @property
    def symbols(self) -> int:
        """The number of symbols, including `END`, which terminates each document."""
        return self.classes * self.class_size

    @property
    def matrices(self) -> list[tuple[int, ...]]:
        """The weight matrix shapes. Where there are `hidden + 1` columns, the last is the bias."""
        hidden_size = self.hidden
        return [
            (hidden_size, self.symbols),
            (3 * hidden_size, hidden_size + 1),
            (3 * hidden_size, hidden_size),
            (self.classes, hidden_size + 1),
            (self.classes, self.class_size, hidden_size + 1),
        ]


class _StepState(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


class Network:
    """A GRU language model whose weight matrices are views into one flat `weights` vector."""

    def __init__(self, shape: NetworkConfig, weights: np.ndarray):
        self.shape, self.weights = shape, weights
        parts = np.split(
            weights, lengths_to_offsets([np.prod(m) for m in shape.matrices])[1:-1]
        )
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_symbol,
        ) = (
            part.reshape(matrix_shape)
            for part, matrix_shape in zip(parts, shape.matrices)
        )

    @classmethod
    def untrained(cls, shape: NetworkConfig, frequencies: np.ndarray) -> "Network":
        """Initialize a network that predicts the unigram distribution regardless of context."""
        network = cls(
            shape, np.zeros(sum(np.prod(m) for m in shape.matrices), np.float32)
        )
        rng = np.random.default_rng(0)
        for matrix in (network.embedding, network.from_input, network.from_state):
            matrix[:] = rng.normal(0, shape.hidden**-0.5, matrix.shape)
        # Spread the update gate biases so that units range from short-term to long-term memory.
        network.from_input[: shape.hidden, -1] = np.linspace(-1, 3, shape.hidden)
        by_class = frequencies.reshape(shape.classes, shape.class_size) + 1e-9
        network.to_class[:, -1] = np.log(by_class.sum(1) / by_class.sum())
        network.to_symbol[:, :, -1] = np.log(by_class / by_class.sum(1, keepdims=True))
        return network

    def log_likelihoods(self, stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each document delimited by `offsets`."""
        lane_size = -(-len(stream) // MAX_LANES)
        lanes = offsets[np.array(list(split_by_size(np.diff(offsets), lane_size)))]
        starts, ends = lanes[np.argsort(lanes[:, 0] - lanes[:, 1])].T
        state = np.zeros((self.shape.hidden, len(starts)), self.weights.dtype)
        log_probs = np.zeros(len(stream), self.weights.dtype)
        for positions in _iter_position_windows(
            starts, ends, self.shape.window * len(starts)
        ):
            is_valid = positions < ends[: positions.shape[1]]
            inputs, targets = (
                stream.take(positions - lag, mode="wrap") for lag in (1, 0)
            )
            window_log_probs, state = self.run(
                inputs, targets, state[:, : positions.shape[1]]
            )
            log_probs[positions[is_valid]] = window_log_probs[is_valid]
        return np.add.reduceat(log_probs, offsets[:-1], dtype=np.float64)

    def train(self, stream: np.ndarray, learning_rate: float) -> None:
        """Train for one epoch with Adam. State is carried across windows; gradients are not."""
        n_lanes = int(
            np.clip(len(stream) // (self.shape.window * _TARGET_UPDATES), 1, MAX_LANES)
        )
        lane_size = -(-len(stream) // n_lanes)
        starts = np.arange(n_lanes) * lane_size
        state = np.zeros((self.shape.hidden, n_lanes), self.weights.dtype)
        gradient = Network(self.shape, np.zeros_like(self.weights))
        moment1 = np.zeros_like(self.weights)
        moment2 = np.zeros_like(self.weights)
        windows = _iter_position_windows(
            starts, starts + lane_size, self.shape.window * n_lanes
        )
        for update, positions in enumerate(windows, 1):
            inputs, targets = (
                stream.take(positions - lag, mode="wrap") for lag in (1, 0)
            )
            _, state = self.run(inputs, targets, state, gradient)
            moment1 += 0.1 * (gradient.weights - moment1)
            moment2 += 0.01 * (gradient.weights**2 - moment2)
            # Warm up the learning rate over the first updates and decay it to zero over the epoch.
            step_size = (
                learning_rate
                * min(update / 20, 1)
                * (1 - int(positions[0, 0]) / lane_size)
            )
            self.weights -= (
                step_size * moment1 / (np.sqrt(moment2 / (1 - 0.99**update)) + 1e-6)
            )

    def run(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        gradient: "Network | None" = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one window's target log-probabilities (steps x lanes) and final hidden state.

        If `gradient` is given, it is overwritten with the gradient of the negative log-likelihood.
        """
        dim, (n_steps, n_lanes) = self.shape.hidden, inputs.shape
        embedded, states = np.ones((2, dim + 1, n_steps * n_lanes), self.weights.dtype)
        self.embedding.take(inputs.ravel(), axis=1, out=embedded[:dim], mode="clip")
        state_mask = (inputs != END).astype(self.weights.dtype)
        cache = []
        for step in range(n_steps):
            cols = slice(step * n_lanes, (step + 1) * n_lanes)
            prev_state = state * state_mask[step]
            input_proj = self.from_input @ embedded[:, cols]
            state_proj = self.from_state @ prev_state
            gates = _sigmoid(input_proj[: 2 * dim] + state_proj[: 2 * dim])
            candidate = np.tanh(
                input_proj[2 * dim :] + gates[dim:] * state_proj[2 * dim :]
            )
            state = states[:dim, cols] = candidate + gates[:dim] * (
                prev_state - candidate
            )
            cache.append(
                _StepState(prev_state, gates, state_proj[2 * dim :], candidate)
            )

        log_probs, d_outputs = self._predict(states, targets.ravel(), gradient)
        if gradient is not None:
            self._backpropagate(
                cache, d_outputs, embedded, inputs, state_mask, gradient
            )
        return log_probs.reshape(n_steps, n_lanes), state

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None"
    ) -> tuple[np.ndarray, np.ndarray | None]:
        classes, slots = np.divmod(targets, self.shape.class_size)
        order = np.argsort(classes, kind="stable")
        classes = classes[order]
        slots = slots[order]
        states = states.take(order, 1, mode="clip")
        log_probs, d_logits = _softmax(
            self.to_class @ states, classes, gradient is not None
        )
        if gradient is not None:
            gradient.to_symbol[:] = 0
            gradient.to_class[:] = d_logits @ states.T
            d_outputs = self.to_class[:, :-1].T @ d_logits
        class_offsets = find_run_offsets(classes).tolist()
        for cols in map(slice, class_offsets, class_offsets[1:]):
            weights = self.to_symbol[classes[cols.start]]
            slot_log_probs, d_logits = _softmax(
                weights @ states[:, cols], slots[cols], gradient is not None
            )
            log_probs[cols] += slot_log_probs
            if gradient is not None:
                gradient.to_symbol[classes[cols.start]] = d_logits @ states[:, cols].T
                d_outputs[:, cols] += weights[:, :-1].T @ d_logits
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        return log_probs[inverse], (
            None if gradient is None else d_outputs.take(inverse, 1, mode="clip")
        )

    def _backpropagate(
        self,
        cache: list[_StepState],
        d_outputs: np.ndarray,
        embedded: np.ndarray,
        inputs: np.ndarray,
        state_mask: np.ndarray,
        gradient: "Network",
    ) -> None:
        dim, n_lanes = self.shape.hidden, inputs.shape[1]
        gradient.from_input[:] = gradient.from_state[:] = 0
        d_proj = np.empty((3 * dim, n_lanes), d_outputs.dtype)
        d_embedded, d_state = np.empty_like(d_outputs), 0
        for step, (prev_state, gates, state_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            cols = slice(step * n_lanes, (step + 1) * n_lanes)
            d_state = d_state + d_outputs[:, cols]
            d_carry = d_state * gates[:dim]
            d_proj[2 * dim :] = (d_state - d_carry) * (1 - candidate * candidate)
            d_proj[dim : 2 * dim] = d_proj[2 * dim :] * state_proj
            d_proj[:dim] = d_state * (prev_state - candidate)
            d_proj[: 2 * dim] *= gates * (1 - gates)
            gradient.from_input += d_proj @ embedded[:, cols].T
            d_embedded[:, cols] = self.from_input[:, :-1].T @ d_proj
            d_proj[2 * dim :] *= gates[dim:]
            gradient.from_state += d_proj @ prev_state.T
            d_state = (d_carry + self.from_state.T @ d_proj) * state_mask[step]
        symbols = inputs.ravel().astype(np.intp)
        for feature, row in enumerate(d_embedded):
            gradient.embedding[feature] = np.bincount(symbols, row, self.shape.symbols)


def _iter_position_windows(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Yield about `size` positions at a time (steps x active lanes). Lanes must be longest first."""
    lengths, steps_done = ends - starts, 0
    while len(active_starts := starts[lengths > steps_done]):
        steps = np.arange(
            steps_done, min(steps_done + size // len(active_starts), lengths[0])
        )
        steps_done += len(steps)
        yield steps[:, None] + active_starts


def _sigmoid(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


def _softmax(
    logits: np.ndarray, targets: np.ndarray, with_gradient: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's target log-probability, along with `logits`, which is overwritten.

    If `with_gradient` is set, `logits` holds the gradient of the cross-entropy loss on return.
    """
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(0)
    target_logits = logits.take(target_indices)
    exp_sums = np.exp(logits, out=logits).sum(0)
    if with_gradient:
        logits *= 1 / exp_sums
        logits.ravel()[target_indices] -= 1
    return target_logits - np.log(exp_sums), logits
