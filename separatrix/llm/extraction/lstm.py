"""A bidirectional LSTM that predicts a probability for each time step of a sequence.

Variable-length sequences are packed without padding. They are sorted longest first, so the
sequences still active at a time step are the leading rows of the previous step. The first axis of
the recurrent weights and of all states is the direction.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from separatrix.llm.batches import lengths_to_offsets, concat_ranges

Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _ForwardCache:
    """Forward-pass activations for both directions, each stored in its processing ``order``."""

    order: np.ndarray
    steps: list[slice]
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class BiLSTM:
    """A bidirectional LSTM with gate weights ordered as input, forget, output and candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def random(cls, width: int, units: int, rng: np.random.Generator) -> BiLSTM:
        """Create a network initialised with small random weights."""
        shapes = (
            (2, width, 4 * units),
            (2, units, 4 * units),
            (2, 1, 4 * units),
            (2, units, 1),
            1,
        )
        return cls(*(rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes))

    def probabilities(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one probability per row for concatenated sequences of the given ``lengths``."""
        return self._decide(self._read(vectors, lengths))

    def fit(self, batches: Iterable[Batch], n_batches: int, lr: float = 0.03) -> None:
        """Train on (vectors, lengths, labels) batches using Adam with learning rate decay."""
        weights = list(vars(self).values())
        moments1, moments2 = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step, batch in zip(range(1, n_batches + 1), batches):
            lr_t = (
                lr
                * (1 - step / (n_batches + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, m, v, grad in zip(
                weights, moments1, moments2, self.gradients(*batch)
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                weight -= lr_t * (m / (np.sqrt(v) + 1e-6) + 0.05 * weight)

    def gradients(
        self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate the mean cross-entropy through time and return each weight's gradient."""
        cache = self._read(vectors, lengths)
        error = (self._decide(cache) - labels) / len(labels)
        d_logits = error[cache.order][..., None]
        d_hidden = d_logits * self.output.mT
        d_cells = np.zeros_like(cache.cells)
        d_gates = np.zeros_like(cache.gates)
        d_recurrent = np.zeros_like(self.recurrent)
        for prev_step, step in reversed(list(pairwise([None, *cache.steps]))):
            i_gate, f_gate, o_gate, candidate = np.split(
                cache.gates[:, step], 4, axis=2
            )
            tanh_cell = np.tanh(cache.cells[:, step])
            d_cell = d_cells[:, step] + d_hidden[:, step] * o_gate * (1 - tanh_cell**2)
            prev_idx = prev_step and _previous_step_slice(prev_step, step)
            d_gates[:, step] = np.concatenate(
                [
                    d_cell * candidate * i_gate * (1 - i_gate),
                    d_cell
                    * (cache.cells[:, prev_idx] if prev_idx else 0)
                    * f_gate
                    * (1 - f_gate),
                    d_hidden[:, step] * tanh_cell * o_gate * (1 - o_gate),
                    d_cell * i_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            if prev_idx:
                d_cells[:, prev_idx] = d_cell * f_gate
                d_hidden[:, prev_idx] += d_gates[:, step] @ self.recurrent.mT
                d_recurrent += cache.hidden[:, prev_idx].mT @ d_gates[:, step]
        return [
            vectors[cache.order].mT @ d_gates,
            d_recurrent,
            d_gates.sum(axis=1, keepdims=True),
            cache.hidden.mT @ d_logits,
            error.sum(keepdims=True),
        ]

    def _read(self, vectors: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        seq_len = np.repeat(lengths, lengths)
        position = concat_ranges(0, lengths)
        order = np.stack(
            [np.lexsort((-seq_len, t)) for t in (position, seq_len - 1 - position)]
        )
        steps = [
            slice(*span)
            for span in pairwise(lengths_to_offsets(np.bincount(position)).tolist())
        ]
        gates = np.take_along_axis(
            vectors @ self.inputs + self.bias, order[..., None], axis=1
        )
        units = self.recurrent.shape[1]
        cells, hidden = np.zeros((2, 2, len(vectors), units), gates.dtype)
        for prev_step, step in pairwise([None, *steps]):
            gates_t = gates[:, step]
            prev_idx = prev_step and _previous_step_slice(prev_step, step)
            if prev_idx:
                gates_t += hidden[:, prev_idx] @ self.recurrent
            gates_t[..., :-units] = _sigmoid(gates_t[..., :-units])
            gates_t[..., -units:] = np.tanh(gates_t[..., -units:])
            i_gate, f_gate, o_gate, candidate = np.moveaxis(
                gates_t.reshape(2, -1, 4, units), 2, 0
            )
            cells[:, step] = i_gate * candidate + (
                f_gate * cells[:, prev_idx] if prev_idx else 0
            )
            hidden[:, step] = o_gate * np.tanh(cells[:, step])
        return _ForwardCache(order, steps, gates, cells, hidden)

    def _decide(self, cache: _ForwardCache) -> np.ndarray:
        logits = np.empty(cache.order.shape, cache.hidden.dtype)
        np.put_along_axis(
            logits, cache.order, (cache.hidden @ self.output)[..., 0], axis=1
        )
        return _sigmoid(logits.sum(axis=0) + self.offset)


def _previous_step_slice(prev_step: slice, step: slice) -> slice:
    """Return the rows of ``prev_step`` whose sequences are still active at ``step``."""
    return slice(prev_step.start, prev_step.start + step.stop - step.start)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
