"""NumPy forward and backward passes for a small causal self-attention model.

Each token is embedded with its position, attends to the preceding tokens, and predicts the next.
The output is a two-level hierarchical softmax: first a frequency class, then the token within that
class. This covers the full vocabulary at a fraction of the cost of a flat softmax.

The hidden size is small, so arrays store one position per column and NumPy vectorizes across
positions. The computation is memory-bound, so small buffers are reused instead of reallocated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfclock.llm.arrays import BufferPool, expand_counts, with_small_ufunc_buffer

# Logits are converted to base 2 because exp2 is cheaper than exp.
_BITS_PER_NAT = math.log2(math.e)
# Clip logits to this bound so their exponentials, and ratios of those, do not overflow float32.
_MAX_LOGIT_BITS = 50.0
# Chunk sizes are chosen to fit in a core's cache. They do not affect the results.
_WINDOWS_PER_BLOCK = 43
_ODDS_AT_ONCE = 80_000
# Number of float32 values per cache line. Matrix products are fastest on cache-aligned rows.
_FLOATS_PER_CACHE_LINE = 16
# The attention weights are shared by all tokens and saturate at the full learning rate.
_ATTENTION_RATE = 0.25


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters: hidden size, context length and number of softmax classes."""

    width: int = 12
    context: int = 32
    classes: int = 32


class Windows(NamedTuple):
    """A batch of input windows, their next-token targets, and the loss mask (``counted``)."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Windows":
        return Windows(*(array[rows] for array in self))


class _AttentionOutput(NamedTuple):
    """Activations for one block of windows. The last four fields have one position per column."""

    embedded: np.ndarray
    odds: np.ndarray
    values: np.ndarray
    scale: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray


class _ClassSortedLayout(NamedTuple):
    """Positions sorted by target class, with masked positions last.

    ``order`` is the sort permutation. Padding positions, indexed after the real ones, align each
    class to whole cache lines. ``bounds`` delimits each class's columns, ``answers`` holds the
    candidate index of each column's target, and ``columns`` maps each real position to its column.
    """

    order: np.ndarray
    bounds: list[int]
    answers: np.ndarray
    columns: np.ndarray


def split_into_windows(
    tokens: np.ndarray, bounds: np.ndarray, context: int, overlap: int
) -> Windows:
    """Split documents into sliding windows that predict every token exactly once, in order.

    Each window after a document's first starts with ``overlap`` context-only tokens. Every document
    must finish with the same end token, which doubles as the start token of the next.
    """
    stride = context - overlap
    doc_idx, window_idx = expand_counts(
        np.maximum(1, -((overlap - np.diff(bounds)) // stride))
    )
    starts = bounds[doc_idx] + window_idx * stride
    positions = np.arange(context)
    loss_mask = positions < (bounds[doc_idx + 1] - starts)[:, None]
    loss_mask[window_idx > 0, :overlap] = False
    # A window may run past the end of its document; the causal mask hides those tokens.
    spans = sliding_window_view(np.pad(tokens, (1, context), "wrap"), context + 1)[
        starts
    ]
    return Windows(spans[:, :-1], spans[:, 1:], loss_mask)


class Network:
    """Model weights stored as rows of one matrix, with a per-row Adagrad accumulator (``squares``).

    Tokens are indexed by descending frequency, so each class is a range given by ``class_bounds``.
    """

    def __init__(
        self, weights: np.ndarray, squared_grads: np.ndarray, class_bounds: np.ndarray
    ):
        self.weights = weights
        self.squares = squared_grads
        self.class_bounds = class_bounds
        self.width = weights.shape[1]
        vocab_size = class_bounds[-1]
        n_classes = len(class_bounds) - 1
        self.class_of = np.repeat(
            np.arange(n_classes, dtype=np.uint16), np.diff(class_bounds)
        )
        # Token embeddings come first. With a single head, a key projection would be redundant.
        bounds = [
            *np.cumsum([vocab_size, vocab_size, n_classes, self.width, self.width]),
            len(weights),
        ]
        row_slices = map(slice, bounds, bounds[1:])
        self.outputs, self.classes, self.to_query, self.to_value, self.positions = (
            row_slices
        )
        self.context = len(weights[self.positions])
        # Causal mask with keys as rows and queries as columns: a query cannot attend to later keys.
        self.visible = np.triu(np.ones((self.context, self.context), weights.dtype))
        self._ones = np.ones(max(len(weights), _WINDOWS_PER_BLOCK), weights.dtype)
        self._work = BufferPool(weights.dtype)
        # A position's softmax candidates are all classes, then the tokens in its target's class.
        rows = np.arange(len(weights))
        rows_by_class = np.split(rows[self.outputs], class_bounds[1:-1])
        self._options = np.hstack(
            [np.append(rows[self.classes], members) for members in rows_by_class]
        )
        self._option_bounds = (
            class_bounds + n_classes * np.arange(n_classes + 1)
        ).tolist()
        is_class = self._options >= self.classes.start
        self._levels = np.array([is_class, ~is_class], weights.dtype)
        self._class_options, self._token_options = map(np.flatnonzero, self._levels)
        self._option_of = (
            n_classes + np.arange(vocab_size) - class_bounds[self.class_of]
        )

    @classmethod
    def untrained(cls, counts: np.ndarray, arch: Architecture, seed: int) -> "Network":
        """Initialize a network to the unigram distribution of ``counts``, which must be positive."""
        # Equal sqrt(count) mass per class minimizes the average cost of the token-level softmax.
        mass = np.cumsum(np.sqrt(counts))
        split_points = (
            np.searchsorted(mass, mass[-1] * np.arange(1, arch.classes) / arch.classes)
            + 1
        )
        bounds = np.unique([0, *split_points, len(counts)])
        n_rows = 2 * len(counts) + len(bounds) - 1 + 2 * arch.width + arch.context
        weights = np.random.default_rng(seed).normal(
            0, 0.5 / arch.width**0.5, (n_rows, arch.width)
        )
        network = cls(weights.astype(np.float32), np.ones(n_rows, np.float32), bounds)
        class_counts = np.add.reduceat(counts, bounds[:-1])
        for row_slice, priors in (
            (network.classes, class_counts / counts.sum()),
            (network.outputs, counts / class_counts[network.class_of]),
        ):
            network.weights[row_slice] = 0
            network.weights[row_slice, -1] = np.log(priors)
        return network

    @with_small_ufunc_buffer
    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each unmasked target, in order."""
        _, hidden = self._attend_all(windows.inputs, keep=False)
        layout = self._line_up(windows)
        numerators, denominators = np.ones((2, 2, len(layout.order)), hidden.dtype)
        weights = self.weights.take(self._options, axis=0)
        sorted_hidden = self._gather("ordered", hidden, layout.order)
        for class_id, candidates, cols, exp_logits, target_idx in self._odds(
            weights, sorted_hidden, layout
        ):
            np.matmul(
                self._levels[:, candidates], exp_logits, out=denominators[:, cols]
            )
            numerators[0, cols], numerators[1, cols] = exp_logits[
                class_id
            ], exp_logits.take(target_idx)
        log_probs = np.add(*np.log(numerators / denominators), dtype=float)
        return log_probs.take(layout.columns[windows.counted.ravel()])

    def learn(self, windows: Windows, rate: float) -> None:
        """Apply one sparse Adagrad step, updating only the rows that the windows use."""
        for rows, gradient in self.gradients(windows):
            is_shared = isinstance(rows, slice) and rows.start >= self.to_query.start
            step_size = rate * _ATTENTION_RATE if is_shared else rate
            self.squares[rows] += (
                np.square(gradient) @ self._ones[: self.width] / self.width
            )
            gradient *= (step_size / np.sqrt(self.squares[rows]))[:, None]
            current = (
                self.weights[rows]
                if isinstance(rows, slice)
                else self.weights.take(rows, 0)
            )
            self.weights[rows] = np.subtract(current, gradient, out=current)

    @with_small_ufunc_buffer
    def gradients(
        self, windows: Windows
    ) -> list[tuple[np.ndarray | slice, np.ndarray]]:
        """Return (weight rows, gradient) pairs for the negative log-likelihood of the windows."""
        inputs = windows.inputs.astype(np.intp)
        blocks, hidden = self._attend_all(inputs, keep=True)
        layout = self._line_up(windows)
        gradients, d_sorted_hidden = self._predict_back(hidden, layout)

        w_query = self.weights[self.to_query]
        w_value = self.weights[self.to_value]
        identity = np.eye(self.width, dtype=hidden.dtype)
        back_projection = np.hstack([w_query, w_value, w_query.T, identity])
        d_hidden = self._gather("d_hidden", d_sorted_hidden, layout.columns)
        block_size = _WINDOWS_PER_BLOCK * self.context
        d_projections = sum(
            self._attend_back(
                block, d_hidden[:, start : start + block_size], back_projection
            )
            for block, start in zip(blocks, range(0, inputs.size, block_size))
        )
        d_embedded = hidden[:, : inputs.size]
        d_positions = np.ones(len(inputs), hidden.dtype) @ d_embedded.reshape(
            -1, *inputs.shape
        )
        shared_rows = slice(self.to_query.start, len(self.weights))
        gradients.append(
            (shared_rows, np.hstack([*np.vsplit(d_projections, 2), d_positions]).T)
        )

        tokens = inputs.ravel()
        is_used = np.bincount(tokens) > 0
        d_tokens = np.zeros((self.width, len(is_used)), d_embedded.dtype)
        for d_by_token, d_by_position in zip(d_tokens, d_embedded):
            np.add.at(d_by_token, tokens, d_by_position)
        used_tokens = np.flatnonzero(is_used)
        return [*gradients, (used_tokens, d_tokens.take(used_tokens, axis=1).T.copy())]

    def _attend_all(
        self, inputs: np.ndarray, keep: bool
    ) -> tuple[list[_AttentionOutput], np.ndarray]:
        """Run attention block by block and return the activations and all hidden states.

        Blocks overwrite each other's buffers unless ``keep`` is set. The hidden states are followed
        by enough zero columns to cover the padding of any ``_ClassSortedLayout``.
        """
        max_padding = _FLOATS_PER_CACHE_LINE * len(self.class_bounds)
        hidden = self._work.array("hidden", self.width, inputs.size + max_padding)
        hidden[:, inputs.size :] = 0
        w_query = self.weights[self.to_query]
        w_value = self.weights[self.to_value]
        projections = np.hstack([w_query * _BITS_PER_NAT, w_value]).T
        blocks, start = [], 0
        for block_inputs in _blocks(inputs):
            block_hidden = hidden[:, start : start + block_inputs.size]
            blocks.append(
                self._attend(
                    block_inputs, projections, block_hidden, len(blocks) if keep else 0
                )
            )
            start += block_inputs.size
        return blocks, hidden

    def _attend(
        self, inputs: np.ndarray, projections: np.ndarray, hidden: np.ndarray, slot: int
    ) -> _AttentionOutput:
        """Compute causal attention for one block of windows, writing the output to ``hidden``."""
        get_buffer = self._work.array
        by_window = self._by_window
        width = self.width
        embedded = get_buffer(("embedded", slot), *inputs.shape, width)
        self.weights.take(inputs, axis=0, out=embedded, mode="wrap")
        embedded += self.weights[self.positions]
        residual = get_buffer("columns", *hidden.shape)
        residual[:] = _flatten_vectors(embedded).T
        projected = get_buffer(("projected", slot), 2 * width, inputs.size)
        np.matmul(projections, residual, out=projected)
        queries = projected[:width]
        values = projected[width:]
        logits = get_buffer(("attention", slot), *inputs.shape, self.context)
        np.matmul(embedded, by_window(queries), out=logits)
        exp_logits = _exponentiate_logits(logits, max(logits.max(), -logits.min()))
        exp_logits *= self.visible
        # The last hidden unit is constant, so the last weight of each output acts as its bias.
        # That frees the last value dimension to accumulate the softmax denominator.
        values[-1] = 1
        attended = queries
        np.matmul(by_window(values), exp_logits, out=by_window(attended))
        scale = 1 / attended[-1]
        attended *= scale
        residual += attended
        np.tanh(residual[:-1], out=hidden[:-1])
        hidden[-1] = 1
        return _AttentionOutput(embedded, exp_logits, values, scale, attended, hidden)

    def _attend_back(
        self, block: _AttentionOutput, d_hidden: np.ndarray, back_projection: np.ndarray
    ) -> np.ndarray:
        """Backpropagate through a block, overwriting its hidden states with embedding gradients.

        Return the gradients of the query and value weights, transposed and stacked in that order.
        """
        embedded, exp_logits, values, scale, attended, hidden = block
        get_buffer = self._work.array
        by_window = self._by_window
        width = self.width
        d_all = get_buffer("d_all", 4 * width, len(scale))
        d_queries, d_values, d_keys, d_residual = d_all.reshape(4, width, -1)
        np.subtract(1, np.square(hidden, out=d_residual), out=d_residual)
        d_residual *= d_hidden
        d_attended = np.multiply(
            d_residual, scale, out=get_buffer("columns", *hidden.shape)
        )
        d_attended[-1] = -(
            self._ones[:width] @ np.multiply(d_attended, attended, out=d_keys)
        )
        d_attended = by_window(d_attended)
        d_logits = np.matmul(
            by_window(values).mT, d_attended, out=get_buffer("odds", *exp_logits.shape)
        )
        d_logits *= exp_logits
        np.matmul(d_attended, exp_logits.mT, out=by_window(d_values))
        d_values[-1] = 0
        np.matmul(embedded.mT, d_logits, out=by_window(d_queries))
        np.matmul(embedded.mT, d_logits.mT, out=by_window(d_keys))
        np.matmul(back_projection, d_all, out=hidden)
        return d_all[: 2 * width] @ _flatten_vectors(embedded)

    def _line_up(self, windows: Windows) -> _ClassSortedLayout:
        targets = windows.targets.astype(np.intp).ravel()
        n_classes = len(self.class_bounds) - 1
        classes = self.class_of.take(targets)
        classes[~windows.counted.ravel()] = n_classes
        counts = np.bincount(classes, minlength=n_classes + 1)
        padding = -counts % _FLOATS_PER_CACHE_LINE
        padded_classes = np.append(
            classes, np.arange(len(counts), dtype=classes.dtype).repeat(padding)
        )
        order = np.argsort(padded_classes, kind="stable")
        columns = np.empty_like(order)
        columns[order] = np.arange(len(order))
        labels = np.append(self._option_of.take(targets), 0).take(order, mode="clip")
        bounds = [0, *np.cumsum(counts + padding)[:-1].tolist()]
        return _ClassSortedLayout(order, bounds, labels, columns[: len(targets)])

    def _odds(
        self, weights: np.ndarray, sorted_hidden: np.ndarray, layout: _ClassSortedLayout
    ) -> Iterator[tuple]:
        """Yield (class id, candidate slice, column slice, exp logits, flat target indices) per chunk."""
        weights = weights * _BITS_PER_NAT
        # Hidden units lie in [-1, 1], so a row's L1 norm bounds the magnitude of its logit.
        l1_norms = np.abs(weights) @ self._ones[: self.width]
        max_logits = np.maximum.reduceat(l1_norms, self._option_bounds[:-1]).tolist()
        chunks = []
        for class_id, (start, stop) in enumerate(pairwise(layout.bounds)):
            low, high = self._option_bounds[class_id : class_id + 2]
            chunk_size = (
                max(1, _ODDS_AT_ONCE // (high - low) // _FLOATS_PER_CACHE_LINE)
                * _FLOATS_PER_CACHE_LINE
            )
            chunks += [
                (class_id, slice(low, high), offset)
                for offset in range(start, stop, chunk_size)
            ]
        offsets = np.array([*(offset for *_, offset in chunks), layout.bounds[-1]])
        sizes = np.diff(offsets)
        target_idx = layout.answers[: offsets[-1]] * sizes.repeat(sizes)
        target_idx += np.arange(offsets[-1]) - offsets[:-1].repeat(sizes)
        for (class_id, candidates, offset), size in zip(chunks, sizes.tolist()):
            rows = weights[candidates]
            cols = slice(offset, offset + size)
            logits = np.matmul(
                rows, sorted_hidden[:, cols], self._work.array("odds", len(rows), size)
            )
            yield class_id, candidates, cols, _exponentiate_logits(
                logits, max_logits[class_id]
            ), target_idx[cols]

    def _predict_back(
        self, hidden: np.ndarray, layout: _ClassSortedLayout
    ) -> tuple[list, np.ndarray]:
        """Return the gradients of both softmax levels' weights and of the sorted hidden states."""
        weights = self.weights.take(self._options, axis=0)
        n_classes = len(self.class_bounds) - 1
        sorted_hidden = self._gather("ordered", hidden, layout.order)
        d_weights = np.zeros_like(weights)
        one = np.ones((), weights.dtype)
        for class_id, candidates, cols, probs, target_idx in self._odds(
            weights, sorted_hidden, layout
        ):
            scales = np.reciprocal(self._levels[:, candidates] @ probs)
            class_probs = probs[:n_classes]
            token_probs = probs[n_classes:]
            chunk_hidden = sorted_hidden[:, cols]
            class_probs *= scales[0]
            token_probs *= scales[1]
            target_class_probs = probs[class_id]
            d_candidates = d_weights[candidates]
            target_class_probs -= one
            np.subtract.at(probs.ravel(), target_idx, one)
            d_candidates += probs @ chunk_hidden.T
            np.matmul(weights[candidates].T, probs, out=chunk_hidden)
        sorted_hidden[:, layout.bounds[-1] :] = 0
        d_classes = d_weights.take(self._class_options, axis=0).reshape(
            n_classes, n_classes, -1
        )
        d_outputs = d_weights.take(self._token_options, axis=0)
        return [
            (self.classes, d_classes.sum(axis=0)),
            (self.outputs, d_outputs),
        ], sorted_hidden

    def _gather(self, name: str, matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
        # All indices are in range, so use mode="wrap" to skip NumPy's bounds check.
        gathered = self._work.array(name, len(matrix), len(columns))
        return matrix.take(columns, axis=1, out=gathered, mode="wrap")

    def _by_window(self, columns: np.ndarray) -> np.ndarray:
        """Return a view of ``columns`` with shape (windows, width, context)."""
        return columns.reshape(self.width, -1, self.context).swapaxes(0, 1)


def _blocks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[i : i + _WINDOWS_PER_BLOCK]
        for i in range(0, len(rows), _WINDOWS_PER_BLOCK)
    )


def _flatten_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(-1, vectors.shape[-1])


def _exponentiate_logits(logits: np.ndarray, max_abs_logit: float) -> np.ndarray:
    """Exponentiate base-2 logits in place, clipping first if ``max_abs_logit`` exceeds the limit."""
    if max_abs_logit > _MAX_LOGIT_BITS:
        logits.clip(-_MAX_LOGIT_BITS, _MAX_LOGIT_BITS, out=logits)
    return np.exp2(logits, out=logits)
