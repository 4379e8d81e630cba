"""A GRU language model with a class-factored softmax, for training or scoring within a single task.

Symbol IDs are assigned by descending frequency, and each class is a contiguous range of IDs. Activations
have one row per hidden unit and one column per sequence in the batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from headroom.llm.words import run_ids, run_starts

WINDOW = 16

_MAX_LANES = 1024
_MIN_UPDATES = 128
_LEARNING_RATE = 0.15

# Unit in which the softmax measures each logit's gap below the maximum logit.
_LOGIT_STEP = 1 / 1024
# Lookup table of the slope magnitude of exp(-_LOGIT_STEP * gap) at each integer gap.
_EXP_SLOPE_TABLE = (_LOGIT_STEP * np.exp(-np.arange(0, 32, _LOGIT_STEP))).astype(
    np.float32
)


class _ClassBatch(NamedTuple):
    """Softmax intermediates for one class. ``odds`` has a column per target, with class rows followed by symbol rows.

    ``gaps`` holds the logit gaps behind ``odds``. ``class_row`` and the flat ``symbol_cells`` index the true labels.
    """

    cases: np.ndarray
    states: np.ndarray
    symbols: slice
    matrix: np.ndarray
    gaps: np.ndarray
    odds: np.ndarray
    class_row: int
    symbol_cells: np.ndarray


@dataclass(frozen=True)
class Layout:
    """Network dimensions. The flat state vector holds all weights, then their AdaGrad squared-gradient sums."""

    class_starts: tuple[int, ...]
    n_symbols: int
    end_symbol: int
    n_hidden: int

    @classmethod
    def for_frequencies(
        cls, frequencies: np.ndarray, end_symbol: int, n_hidden: int, n_classes: int
    ) -> "Layout":
        """Bin symbols into classes of equal total square-root frequency, so frequent symbols get small classes."""
        sqrt_freqs = np.sqrt(frequencies)
        class_ids = (run_starts(sqrt_freqs) / sqrt_freqs.sum() * n_classes).astype(int)
        return cls(
            tuple(np.flatnonzero(np.diff(class_ids, prepend=-1)).tolist()),
            len(sqrt_freqs),
            end_symbol,
            n_hidden,
        )

    def shapes(self) -> dict[str, tuple[int, int]]:
        """Return the weight shapes. Gate rows are reset, update, candidate; output matrices end with a bias column."""
        return {
            "embedding": (self.n_symbols, self.n_hidden),
            "from_input": (3 * self.n_hidden, self.n_hidden),
            "from_state": (3 * self.n_hidden, self.n_hidden),
            "gate_bias": (3 * self.n_hidden, 1),
            "to_class": (len(self.class_starts), self.n_hidden + 1),
            "to_symbol": (self.n_symbols, self.n_hidden + 1),
        }

    def matrices(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Return the weight matrices as views into a flat vector."""
        parts = np.split(
            vector,
            np.cumsum([rows * columns for rows, columns in self.shapes().values()]),
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.shapes().items(), parts)
        }

    def initial_state(self, frequencies: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialise a state vector that predicts the unigram distribution regardless of context."""
        n_params = sum(rows * columns for rows, columns in self.shapes().values())
        rng = np.random.default_rng(seed)
        state = np.concatenate(
            [np.zeros(n_params, np.float32), np.ones(n_params, np.float32)]
        )
        weights = self.matrices(state)
        for name in ("embedding", "from_input", "from_state"):
            weights[name][:] = rng.normal(
                0, 0.5 / np.sqrt(self.n_hidden), weights[name].shape
            )
        weights["gate_bias"][self.n_hidden : 2 * self.n_hidden] = -0.5
        weights["to_class"][:, -1] = np.log(
            np.add.reduceat(frequencies, self.class_starts) / frequencies.sum()
        )
        weights["to_symbol"][:, -1] = np.log(frequencies / frequencies.sum())
        return state


class Network:
    """A GRU backed by a flat state vector, which training updates in place."""

    def __init__(self, layout: Layout, state: np.ndarray):
        self._layout = layout
        self._flat, self._squares = np.split(state, 2)
        self._weights = layout.matrices(self._flat)
        self._class_ranges = list(pairwise([*layout.class_starts, layout.n_symbols]))
        self._class_of = run_ids(
            np.diff([*layout.class_starts, layout.n_symbols])
        ).astype(np.int16)
        self._softmaxes = slice(len(layout.class_starts)), slice(
            len(layout.class_starts), None
        )

    def train(self, symbols: np.ndarray) -> None:
        """Run one epoch of truncated backpropagation through time over concatenated documents.

        The input is split into a batch of sequences. The hidden state carries across windows; gradients do not.
        """
        batch_size = int(
            np.clip(len(symbols) // (WINDOW * _MIN_UPDATES), 1, _MAX_LANES)
        )
        n_steps = -(-len(symbols) // batch_size)
        inputs, targets = (
            np.resize(sequence, (batch_size, n_steps)).T
            for sequence in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self._layout.n_hidden, batch_size), self._flat.dtype)
        for start in range(0, n_steps, WINDOW):
            gradient, state = self.gradient(
                inputs[start : start + WINDOW], targets[start : start + WINDOW], state
            )
            self._squares += gradient**2
            self._flat -= _LEARNING_RATE * gradient / np.sqrt(self._squares)

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability, carrying the hidden state through the whole document."""
        totals = np.zeros(len(lengths))
        starts = run_starts(lengths)
        inputs = np.roll(symbols, 1)
        length_order = np.argsort(-lengths)
        for batch_start in range(0, len(lengths), _MAX_LANES):
            active_docs = length_order[batch_start : batch_start + _MAX_LANES]
            offset = 0
            state = np.zeros(
                (self._layout.n_hidden, len(active_docs)), self._flat.dtype
            )
            while len(active_docs := active_docs[lengths[active_docs] > offset]):
                steps = np.arange(
                    offset,
                    min(
                        offset + WINDOW * _MAX_LANES // len(active_docs),
                        lengths[active_docs[0]],
                    ),
                )[:, None]
                positions = np.minimum(starts[active_docs] + steps, len(symbols) - 1)
                hidden, state = self._recur(
                    inputs[positions], state[:, : len(active_docs)]
                )
                log_probs = self._predict(hidden, symbols[positions].ravel()).reshape(
                    positions.shape
                )
                totals[active_docs] += log_probs.sum(
                    axis=0, dtype=np.float64, where=steps < lengths[active_docs]
                )
                offset += len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's negative log-likelihood and the final hidden state."""
        weights = self._weights
        flat_gradient = np.zeros_like(self._flat)
        tape = []
        n = self._layout.n_hidden
        gradients = self._layout.matrices(flat_gradient)
        hidden, state = self._recur(inputs, state, tape)
        d_hidden = self._output_gradients(hidden, targets.ravel(), gradients).reshape(
            *inputs.shape, n
        )
        d_state = np.zeros_like(state)
        d_symbol_proj = np.zeros((3 * n, self._layout.n_symbols), state.dtype)
        row_starts = np.arange(0, d_symbol_proj.size, self._layout.n_symbols)[:, None]
        d_gates = np.empty((3 * n, state.shape[1]), state.dtype)
        for step in reversed(range(len(inputs))):
            carry_mask, prev_state, gates, state_proj, candidate = tape[step]
            d_state += d_hidden[step].T
            d_candidate = d_state * gates[n:]
            np.multiply(d_candidate, 1 - candidate * candidate, out=d_gates[2 * n :])
            np.multiply(d_gates[2 * n :], state_proj, out=d_gates[:n])
            np.multiply(d_state, candidate - prev_state, out=d_gates[n : 2 * n])
            d_gates[: 2 * n] *= 2 * (gates - gates * gates)
            np.add.at(
                d_symbol_proj.ravel(),
                (row_starts + inputs[step].astype(np.intp)).ravel(),
                d_gates.ravel(),
            )
            d_gates[2 * n :] *= gates[:n]
            gradients["from_state"] += d_gates @ prev_state.T
            d_state = (
                d_state - d_candidate + weights["from_state"].T @ d_gates
            ) * carry_mask
        gradients["embedding"] += d_symbol_proj.T @ weights["from_input"]
        gradients["from_input"] += d_symbol_proj @ weights["embedding"]
        gradients["gate_bias"] += d_symbol_proj.sum(axis=1, keepdims=True)
        return flat_gradient, state

    def _recur(
        self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass over a window. Return one hidden state row per input and the final state.

        Each row ends with a constant 1 for the bias. The hidden state is reset at document boundaries.
        """
        weights, n = self._weights, self._layout.n_hidden
        hidden = np.ones((*inputs.shape, n + 1), state.dtype)
        carry_masks = (inputs != self._layout.end_symbol).astype(state.dtype, order="C")
        # Precompute each symbol's input projection, since it does not depend on position.
        symbol_proj = (
            weights["from_input"] @ weights["embedding"].T + weights["gate_bias"]
        )
        for symbols, carry_mask, out in zip(
            inputs.astype(np.intp, order="C"), carry_masks, hidden
        ):
            prev_state = state * carry_mask
            input_proj = symbol_proj.take(symbols, axis=1, mode="clip")
            state_proj = weights["from_state"] @ prev_state
            gates = np.tanh(input_proj[: 2 * n] + state_proj[: 2 * n])
            gates += 1
            gates *= 0.5
            candidate = np.tanh(input_proj[2 * n :] + gates[:n] * state_proj[2 * n :])
            state = prev_state + gates[n:] * (candidate - prev_state)
            out[:, :n] = state.T
            if tape is not None:
                tape.append(
                    (carry_mask, prev_state, gates, state_proj[2 * n :], candidate)
                )
        return hidden.reshape(-1, n + 1), state

    def _predict(self, hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each target's log probability: log P(class) + log P(target | class)."""
        log_probs = np.empty(len(targets), hidden.dtype)
        for batch in self._tiles(hidden, targets):
            target_gaps = batch.gaps[batch.class_row] + batch.gaps.take(
                batch.symbol_cells
            )
            class_sums, symbol_sums = (
                batch.odds[rows].sum(axis=0) for rows in self._softmaxes
            )
            log_probs[batch.cases] = -_LOGIT_STEP * target_gaps - np.log(
                class_sums * symbol_sums
            )
        return log_probs

    def _output_gradients(
        self, hidden: np.ndarray, targets: np.ndarray, gradients: dict
    ) -> np.ndarray:
        """Accumulate the output layer's gradients in ``gradients`` and return the hidden state gradients."""
        d_hidden = np.empty((len(hidden), self._layout.n_hidden), hidden.dtype)
        inverse_order = np.empty(len(hidden), np.intp)
        stop = 0
        for batch in self._tiles(hidden, targets):
            d_logits = batch.odds
            for rows in self._softmaxes:
                d_logits[rows] *= 1 / d_logits[rows].sum(axis=0)
            d_logits[batch.class_row] -= 1
            d_logits.ravel()[batch.symbol_cells] -= 1
            d_weights = d_logits @ batch.states
            gradients["to_class"] += d_weights[self._softmaxes[0]]
            gradients["to_symbol"][batch.symbols] += d_weights[self._softmaxes[1]]
            start, stop = stop, stop + len(batch.cases)
            np.matmul(d_logits.T, batch.matrix[:, :-1], out=d_hidden[start:stop])
            inverse_order[batch.cases] = np.arange(start, stop)
        return d_hidden.take(inverse_order, axis=0)

    def _tiles(self, hidden: np.ndarray, targets: np.ndarray) -> Iterator[_ClassBatch]:
        """Batch targets by class, so one matmul serves both softmaxes and its result stays in the CPU cache."""
        class_ids = self._class_of.take(targets)
        n_classes = len(self._class_ranges)
        order = class_ids.argsort(kind="stable")
        boundaries = np.bincount(class_ids).cumsum().tolist()
        for class_id, (start, stop) in enumerate(pairwise([0, *boundaries])):
            if start == stop:
                continue
            symbols = slice(*self._class_ranges[class_id])
            indices = order[start:stop]
            weights = np.concatenate(
                [self._weights["to_class"], self._weights["to_symbol"][symbols]]
            )
            states = hidden.take(indices, axis=0)
            gaps = weights / -_LOGIT_STEP @ states.T
            for rows in self._softmaxes:
                gaps[rows] -= gaps[rows].min(axis=0)
            symbol_rows = targets.take(indices).astype(np.intp) + (
                n_classes - symbols.start
            )
            symbol_cells = symbol_rows * len(indices) + np.arange(len(indices))
            yield _ClassBatch(
                indices,
                states,
                symbols,
                weights,
                gaps,
                logit_gaps_to_odds(gaps),
                class_id,
                symbol_cells,
            )


def logit_gaps_to_odds(gaps: np.ndarray) -> np.ndarray:
    """Convert gaps below the maximum logit to unnormalised probabilities, ``exp(-_LOGIT_STEP * gaps)``.

    ``np.exp`` is not vectorised on ARM processors, where it would be the network's bottleneck. For
    float32 input, use the nearest lookup table entry with a first-order Taylor correction instead,
    which is accurate to float32 precision.
    """
    if gaps.dtype != _EXP_SLOPE_TABLE.dtype:
        return np.exp(-_LOGIT_STEP * gaps)
    steps = np.rint(gaps)
    odds = _EXP_SLOPE_TABLE.take(steps.astype(np.intp), mode="clip")
    steps -= gaps
    steps += 1 / _LOGIT_STEP
    odds *= steps
    return odds
