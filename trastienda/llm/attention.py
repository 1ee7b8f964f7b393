"""Single-layer causal self-attention, with forward and backward passes over batches of windows.

With a single head, the query and key matrices only appear as their product. The query matrix
represents that product, and the input embeddings serve as the keys. Each input is the sum of a
token and a position embedding, so its query and value decompose the same way: the projections are
applied once per distinct token and position in a batch rather than once per occurrence.
"""

from dataclasses import dataclass
from functools import lru_cache
from math import prod, sqrt
from typing import NamedTuple, Self

import numpy as np

from trastienda.llm.arrays import counts_to_bounds

# Logits this close to each other and to 0 cannot overflow, underflow or produce slow subnormals.
_MAX_LOGIT_SPREAD = 60.0
# Otherwise, subtract the row maximum and clip to this lower bound.
_MIN_EXPONENT = -30.0
# Positions per attention block. A block never attends to a later one.
_POSITIONS_PER_BLOCK = 32
# Sized so that a chunk's activations fit in the CPU cache.
_POSITIONS_PER_CHUNK = 1024
# Sized so that a chunk's weights and moment estimates stay in the CPU cache during an update.
_WEIGHTS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions: vocabulary size, output classes, embedding width and context length.

    The default `context` covers about a paragraph. The default `outputs` is roughly the square
    root of a tokenizer's vocabulary size, which balances a two-level hierarchical softmax.
    Training sets `inputs` to the number of distinct tokens in the training texts.
    """

    inputs: int = 1
    outputs: int = 256
    width: int = 64
    context: int = 128

    def layout(self) -> dict[str, tuple[int, ...]]:
        square = (self.width, self.width)
        return {
            "embedding": (self.inputs, self.width),
            "position": (self.context, self.width),
            "query": square,
            "value": square,
            "output": (self.width, self.outputs),
            "bias": (self.outputs,),
        }


class _EmbeddingTable(NamedTuple):
    """Embeddings (`vectors`) of a batch's distinct tokens (`symbols`), then of the positions.

    `roles` stacks their key, query and value projections. `codes` holds the batch's inputs as
    indices into `symbols`.
    """

    symbols: np.ndarray
    codes: np.ndarray
    vectors: np.ndarray
    roles: np.ndarray


class _AttentionBlock(NamedTuple):
    """Unnormalised attention weights (`odds`) for one block of queries.

    There is one column per query position in `asking` and one row per key position in `read`.
    """

    asking: slice
    read: slice
    odds: np.ndarray


class _Activations(NamedTuple):
    """Forward-pass activations, cached for the backward pass.

    `keys` and `values` start at the first position of each window; the other arrays cover only
    `span`. Multiplying a position's `odds` by its `scale` gives its normalised attention weights.
    """

    span: slice
    keys: np.ndarray
    queries: np.ndarray
    values: np.ndarray
    blocks: list[_AttentionBlock]
    scale: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray


class AttentionModel:
    """Attention model stored as one flat `weights` vector, which training updates and averages."""

    def __init__(self, shape: ModelShape, weights: np.ndarray) -> None:
        self.shape = shape
        self.weights = weights.astype(np.float32)
        self._parts = self._named(self.weights)

    @classmethod
    def untrained(cls, shape: ModelShape, output_priors: np.ndarray) -> Self:
        """Create a seeded model with uniform attention that always predicts `output_priors`."""
        size = sum(map(prod, shape.layout().values()))
        model = cls(
            shape, np.random.default_rng(0).normal(0, 1 / sqrt(shape.width), size)
        )
        model._parts["query"][:] = model._parts["output"][:] = 0
        model._parts["bias"][:] = np.log(output_priors)
        return model

    def log_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray | None = None
    ) -> np.ndarray:
        """Return ln P(target | inputs up to that position) for each position of each window.

        If `mask` is given, predict only the positions it selects and return a flat array.
        """
        if mask is None:
            full_mask = np.ones(targets.shape, bool)
            return self.log_probabilities(inputs, targets, full_mask).reshape(
                targets.shape
            )
        table = self._table(inputs)
        probs = [np.empty(0, np.float32)]
        for chunk in self._lots(len(inputs)):
            cache = _attention_forward(table, chunk, mask[chunk])
            hidden = _rows(cache.hidden)
            selected = mask[chunk, cache.span].ravel()
            exp_logits = self._odds(
                hidden if selected.all() else hidden.compress(selected, axis=0)
            )
            target_exp_logits = exp_logits[
                np.arange(len(exp_logits)), targets[chunk][mask[chunk]]
            ]
            probs.append(target_exp_logits / _row_sums(exp_logits))
        return np.log(np.concatenate(probs))

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean cross-entropy over the positions selected by `mask`."""
        gradient = np.zeros_like(self.weights)
        grads = self._named(gradient)
        params = self._parts
        width = self.shape.width
        loss_weights = (mask / mask.sum()).astype(np.float32)
        # Batch short windows together so that their padding can be skipped.
        order = np.argsort(mask.sum(axis=1), kind="stable")
        table = self._table(inputs[order])
        targets = targets[order]
        loss_weights = loss_weights[order]
        d_kqv = np.zeros((3, inputs.size + 1, width), np.float32)
        d_windows = d_kqv[:, :-1].reshape(3, *inputs.shape, width)
        for chunk in self._lots(len(inputs)):
            cache = _attention_forward(table, chunk, loss_weights[chunk] > 0)
            # The logit gradient is `errors` times `scale`; apply `scale` to the narrower matrices.
            errors = self._odds(_rows(cache.hidden))
            totals = _row_sums(errors)
            errors[np.arange(len(errors)), targets[chunk, cache.span].ravel()] -= totals
            scale = loss_weights[chunk, cache.span].ravel() / totals
            grads["output"] += (errors.T @ (_rows(cache.hidden) * scale[:, None])).T
            grads["bias"] += scale @ errors
            d_hidden = errors @ params["output"].T
            d_hidden *= scale[:, None]
            _attention_backward(
                cache, d_hidden.reshape(cache.hidden.shape), d_windows[:, chunk]
            )

        d_tokens = _sum_by_code(table.codes.ravel(), d_kqv)
        d_vectors, d_queries, d_values = np.concatenate(
            [d_tokens, d_windows.sum(axis=1)], axis=1
        )
        grads["query"][:] = table.vectors.T @ d_queries / width
        grads["value"][:] = table.vectors.T @ d_values
        d_vectors += d_queries @ (params["query"].T / width)
        d_vectors += d_values @ params["value"].T
        grads["embedding"][table.symbols] = d_vectors[: len(table.symbols)]
        grads["position"][:] = d_vectors[len(table.symbols) :]
        return gradient

    def _lots(self, n_windows: int) -> list[slice]:
        return _chunk_slices(
            n_windows, max(_POSITIONS_PER_CHUNK // self.shape.context, 1)
        )

    def _table(self, inputs: np.ndarray) -> _EmbeddingTable:
        params = self._parts
        is_present = np.bincount(inputs.ravel()) > 0
        tokens = np.flatnonzero(is_present)
        kqv = np.empty(
            (3, len(tokens) + self.shape.context, self.shape.width), np.float32
        )
        vectors = np.concatenate(
            [params["embedding"][tokens], params["position"]], out=kqv[0]
        )
        # Scaling by only sqrt(width) saturates the softmax before it learns where to attend.
        np.matmul(vectors, params["query"] / self.shape.width, out=kqv[1])
        np.matmul(vectors, params["value"], out=kqv[2])
        return _EmbeddingTable(tokens, (is_present.cumsum() - 1)[inputs], vectors, kqv)

    def _odds(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self._parts["output"]
        logits += self._parts["bias"]
        return _exponentiate(
            logits if _are_exponents_stable(logits) else _stabilise_exponents(logits)
        )

    def _named(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        layout = self.shape.layout()
        views = np.split(
            vector, np.cumsum([prod(shape) for shape in layout.values()])[:-1]
        )
        return {
            name: view.reshape(layout[name])
            for name, view in zip(layout, views, strict=True)
        }


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._slopes = np.zeros_like(weights)
        self._squares = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        step_size = self._rate * sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for chunk in _chunk_slices(len(gradient), _WEIGHTS_PER_CHUNK):
            # These decayed sums are 10x and 100x the usual moments; the factors cancel on division.
            first_moment = self._slopes[chunk]
            second_moment = self._squares[chunk]
            # The offset stops the moments of unused weights from decaying into slow subnormals.
            update = gradient[chunk] + 1e-15
            first_moment *= 0.9
            first_moment += update
            second_moment *= 0.99
            second_moment += np.square(update, out=update)
            np.sqrt(second_moment, out=update)
            update += 10 * 1e-8
            np.divide(first_moment, update, out=update)
            update *= step_size
            self._weights[chunk] -= update


def _attention_forward(
    table: _EmbeddingTable, lot: slice, mask: np.ndarray
) -> _Activations:
    """Run the forward pass from the first to the last position selected by `mask`.

    Earlier positions serve only as context, and later positions are skipped.
    """
    needed = mask.any(axis=0)
    span = slice(int(needed.argmax()), len(needed) - int(needed[::-1].argmax()))
    kqv = table.roles.take(table.codes[lot, : span.stop], axis=1)
    kqv += table.roles[:, None, len(table.symbols) :][:, :, : span.stop]
    keys = kqv[0]
    queries = kqv[1, :, span]
    values = kqv[2]
    output = np.empty(queries.shape, np.float32)
    totals = np.empty(queries.shape[:-1], np.float32)
    ones, blocks = np.ones(span.stop, np.float32), []
    for query_slice in _chunk_slices(span.stop - span.start, _POSITIONS_PER_BLOCK):
        key_slice = slice(span.start + query_slice.stop)
        scores = keys[:, key_slice] @ queries[:, query_slice].mT
        diagonal_block = scores[:, -scores.shape[2] :]
        causal_mask = _causal_mask(scores.shape[2])
        if not _are_exponents_stable(scores):
            np.copyto(diagonal_block, -np.inf, where=causal_mask == 0)
            _stabilise_exponents(scores.mT)
        _exponentiate(scores)
        diagonal_block *= causal_mask
        totals[:, query_slice] = ones[key_slice] @ scores
        np.matmul(scores.mT, values[:, key_slice], out=output[:, query_slice])
        blocks.append(_AttentionBlock(query_slice, key_slice, scores))
    scale = 1 / totals[..., None]
    output *= scale
    return _Activations(
        span, keys, queries, values, blocks, scale, output, output + keys[:, span]
    )


def _attention_backward(
    cache: _Activations, d_hidden: np.ndarray, d_kqv: np.ndarray
) -> None:
    """Write each position's key, query and value gradients into the zero-initialised `d_kqv`."""
    d_keys = d_kqv[0]
    d_queries = d_kqv[1, :, cache.span]
    d_values = d_kqv[2]
    d_keys[:, cache.span] = d_hidden
    d_output = d_hidden * cache.scale
    means = np.vecdot(d_output, cache.mixed)
    for query_slice, key_slice, exp_scores in cache.blocks:
        d_scores = cache.values[:, key_slice] @ d_output[:, query_slice].mT
        d_scores -= means[:, None, query_slice]
        d_scores *= exp_scores
        np.matmul(d_scores.mT, cache.keys[:, key_slice], out=d_queries[:, query_slice])
        d_keys[:, key_slice] += d_scores @ cache.queries[:, query_slice]
        d_values[:, key_slice] += exp_scores @ d_output[:, query_slice]


def _sum_by_code(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum the rows of each matrix in `rows` by code. Each matrix must end with an extra zero row.

    Codes of similar frequency are padded with that row and summed together, which is several
    times faster than summing each code separately.
    """
    counts = np.bincount(codes)
    order = np.argsort(codes.astype(np.min_scalar_type(len(counts))), kind="stable")
    starts, (_, buckets) = counts_to_bounds(counts), np.frexp(counts - 1)
    totals = np.empty((len(rows), len(counts), rows.shape[-1]), rows.dtype)
    for bucket in np.flatnonzero(np.bincount(buckets)):
        members = np.flatnonzero(buckets == bucket)
        offsets = np.arange(counts[members].max())[:, None]
        indices = np.where(
            offsets < counts[members],
            order.take(starts[members] + offsets, mode="clip"),
            -1,
        )
        totals[:, members] = rows.take(indices, axis=1).sum(axis=1)
    return totals


def _chunk_slices(total: int, length: int) -> list[slice]:
    return [
        slice(start, min(start + length, total)) for start in range(0, total, length)
    ]


@lru_cache
def _causal_mask(n_places: int) -> np.ndarray:
    """Return a square mask that is 1 where a query (column) may attend to a key (row)."""
    return np.triu(np.ones((n_places, n_places), np.float32))


def _are_exponents_stable(exponents: np.ndarray) -> bool:
    """Check whether it is safe to skip `_stabilise_exponents`, which costs more than `np.exp`."""
    return exponents.max(initial=0) - exponents.min(initial=0) < _MAX_LOGIT_SPREAD


def _stabilise_exponents(exponents: np.ndarray) -> np.ndarray:
    exponents -= exponents.max(axis=-1, keepdims=True)
    return np.maximum(exponents, _MIN_EXPONENT, out=exponents)


def _exponentiate(values: np.ndarray) -> np.ndarray:
    return np.exp(values, out=values)


def _rows(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matrix product, which is much faster for short rows."""
    return (_rows(values) @ np.ones(values.shape[-1], values.dtype)).reshape(
        values.shape[:-1]
    )
