"""The log-bilinear language model of Mnih and Hinton, trained by noise-contrastive estimation.

The embeddings of the last few tokens are projected linearly to a predicted vector. A token's logit
is the dot product of that vector with its target embedding, plus its bias. Training only has to
distinguish observed tokens from a few noise samples. Scoring normalises over the full vocabulary,
so it yields true probabilities.

A vocabulary too large for a single softmax uses a two-level hierarchy. The upper level predicts a
parent token shared by all lower-level tokens, and the lower level predicts the specific token with
a softmax within its family.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from varve.llm.arrays import RaggedArray, run_start_mask, sigmoid

BATCH = 2048
# Number of examples that share the same noise samples.
GROUP = 64
NOISE_TOKENS = 16
LEARNING_RATE = 0.05
INIT_SCALE = 0.1
LOGITS_PER_BLOCK = 1 << 17
# Logits up to this magnitude can be exponentiated safely in float32.
MAX_SAFE_LOGIT = 60
FACTORS_AT_ONCE = 20 << 20
PAIRS_PER_BLOCK = 64
# A dense matrix product computes about this many pairs for the cost of one individual context.
PAIRS_PER_CONTEXT = 4
FAMILY = 128
NO_TOKENS = np.empty(0)


@dataclass(frozen=True)
class HalfContexts:
    """Deduplicated partial predictions from a subset of the context positions.

    The contribution to context `i` is `vectors[which[i]]`. Vectors are sorted in descending order
    of `counts`, the number of contexts that use each one.
    """

    vectors: np.ndarray
    counts: np.ndarray
    which: np.ndarray

    def at(self, indices: slice | np.ndarray) -> np.ndarray:
        return self.vectors.take(self.which[indices], 0)


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model over zero-based token IDs, with unigram frequencies in `noise`.

    All weights are stored as rows of `table`: the context embeddings, then the target embeddings,
    then the projection matrix. The last column holds the target biases.

    The last `n_lower` tokens form the lower level, with frequencies normalised within that level.
    The preceding token is their upper-level parent, and its context embedding is added to theirs.
    """

    table: np.ndarray
    noise: np.ndarray
    n_lower: int = 0

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        context: int,
        width: int,
        seed: int,
        lower: np.ndarray = NO_TOKENS,
    ) -> LogBilinear:
        """Initialise a model that predicts the unigram frequencies of upper and `lower` tokens."""
        noise = np.append(counts / counts.sum(), lower / lower.sum())
        shape = (2 * len(noise) + context * width, width + 1)
        table = (
            np.random.default_rng(seed).normal(0, INIT_SCALE, shape).astype(np.float32)
        )
        table[len(counts) : 2 * len(noise)] = 0
        model = cls(table, noise, len(lower))
        model._targets[:, -1] = np.log(noise)
        return model

    @property
    def context(self) -> int:
        return len(self._map) // self._map.shape[1]

    def learn(
        self, examples: np.ndarray, grad_sq_sums: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad epoch, updating `table` in place.

        Each example is a row of context tokens followed by a target. `grad_sq_sums` has the same
        shape as the table and accumulates its squared gradients across calls.
        """
        n_groups = math.ceil(len(examples) / GROUP)
        order = np.resize(rng.permutation(len(examples)), n_groups * GROUP)
        noise_samples = [
            rng.choice(level, (n_groups, NOISE_TOKENS), p=self.noise[level])
            for level in np.split(np.arange(len(self.noise)), [self._parent + 1])
            if len(level)
        ]
        log_noise = self._log_chances(NOISE_TOKENS)
        for start in range(0, len(order), BATCH):
            batch = examples.take(order[start : start + BATCH], 0)
            groups = slice(start // GROUP, (start + BATCH) // GROUP)
            rows, updates = self._row_gradients(
                batch, [level[groups] for level in noise_samples], log_noise
            )
            row_sq_sums = grad_sq_sums.take(rows, 0)
            row_sq_sums += np.square(updates)
            _put_rows(grad_sq_sums, rows, row_sq_sums)
            updates *= LEARNING_RATE
            updates /= np.sqrt(row_sq_sums, row_sq_sums)
            updates += self.table.take(rows, 0)
            _put_rows(self.table, rows, updates)

    def gradient(self, examples: np.ndarray, *noise_samples: np.ndarray) -> np.ndarray:
        """Return the dense gradient of the noise-contrastive log-likelihood.

        Pass one array of `noise_samples` per level, with one row per group of examples.
        """
        log_noise = self._log_chances(noise_samples[0].shape[1])
        rows, values = self._row_gradients(examples, list(noise_samples), log_noise)
        gradient = np.zeros_like(self.table)
        gradient[rows] = values
        return gradient

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each row's last token given its context.

        A lower-level token gets its parent's value; `log_lifts` gives the token-specific term.
        """
        return self.logits(examples) - self.log_normalisers(examples[:, :-1])

    def logits(self, examples: np.ndarray) -> np.ndarray:
        """Return the target logits: `log_probabilities` before subtracting `log_normalisers`."""
        logits, (far, near) = np.empty(len(examples)), self._halves(examples[:, :-1])
        for start in range(0, len(examples), BATCH):
            batch = slice(start, start + BATCH)
            targets = self._targets.take(
                np.minimum(examples[batch, -1], self._parent), 0
            )
            logits[batch] = np.einsum(
                "ij,ij->i", far.at(batch) + near.at(batch), targets
            )
        return logits

    def log_normalisers(self, contexts: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp of all upper-level logits for each context."""
        return _paired_log_normalisers(
            *self._halves(contexts), self._targets[: self._parent + 1]
        )

    def log_lifts(self, examples: np.ndarray) -> np.ndarray:
        """Return log(P(target | parent, context) / frequency) for lower-level targets, else 0.

        Each block of `FAMILY` consecutive lower-level tokens has a fixed probability given the
        parent, equal to the sum of their frequencies.
        """
        lifts = np.zeros(len(examples))
        lower_rows = np.flatnonzero(examples[:, -1] > self._parent)
        families, order = _sort_with_indices(
            (examples[lower_rows, -1] - self._parent - 1) // FAMILY
        )
        lower_rows = lower_rows[order]
        examples = examples.take(lower_rows, 0)
        far, near = self._halves(examples[:, :-1])
        for run in _run_slices(families):
            first_id = self._parent + 1 + families[run.start] * FAMILY
            family, noise = (
                array[first_id : first_id + FAMILY]
                for array in (self._targets, self.noise)
            )
            far_ids, near_ids, inverse = _unique_pairs(far.which[run], near.which[run])
            predicted = far.vectors.take(far_ids, 0) + near.vectors.take(near_ids, 0)
            local_ids = examples[run, -1] - first_id
            logits = np.einsum(
                "ij,ij->i", predicted.take(inverse, 0), family.take(local_ids, 0)
            )
            log_priors = np.log(noise / noise.sum())[local_ids]
            lifts[lower_rows[run]] = (
                logits - _log_normalisers(predicted, family)[inverse] - log_priors
            )
        return lifts

    @property
    def _parent(self) -> int:
        return len(self.noise) - self.n_lower - 1

    @property
    def _targets(self) -> np.ndarray:
        return self.table[len(self.noise) : 2 * len(self.noise)]

    @property
    def _map(self) -> np.ndarray:
        return self.table[2 * len(self.noise) :, :-1]

    def _log_chances(self, n_samples: int) -> np.ndarray:
        """Return the log of each token's expected count in `n_samples` noise samples."""
        return np.log(n_samples * self.noise, dtype=np.float32)

    def _halves(self, contexts: np.ndarray) -> tuple[HalfContexts, HalfContexts]:
        """Split each prediction into a far half (earlier tokens) and a near half (last token).

        The far half includes the constant 1 that multiplies the target biases.
        """
        far = self._half(contexts, 0, self.context - 1)
        far.vectors[:, -1] = 1
        return far, self._half(contexts, self.context - 1, self.context)

    def _half(self, contexts: np.ndarray, start: int, stop: int) -> HalfContexts:
        half_ids = (
            contexts[:, start].astype(int)
            if start < stop
            else np.zeros(len(contexts), int)
        )
        for position in range(start + 1, stop):
            *_, half_ids = _unique_pairs(half_ids, contexts[:, position])
        counts = np.bincount(half_ids)
        by_count = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        representatives, ranks = np.empty((2, len(counts)), np.int32)
        representatives[half_ids], ranks[by_count] = np.arange(
            len(contexts)
        ), np.arange(len(by_count))
        tokens = contexts[representatives[by_count], start:stop]

        inputs = self.table.take(tokens, 0)[..., :-1]
        width = self._map.shape[1]
        inputs[tokens > self._parent] += self.table[self._parent, :-1]
        projection = self._map[start * width : stop * width]
        vectors = np.zeros((len(tokens), width + 1), self.table.dtype)
        vectors[:, :-1] = inputs.reshape(len(tokens), len(projection)) @ projection
        return HalfContexts(vectors, counts[by_count], ranks.take(half_ids))

    def _row_gradients(
        self,
        examples: np.ndarray,
        noise_samples: list[np.ndarray],
        log_noise: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `gradient` in sparse form: the affected table row indices and their gradients."""
        n_tokens = len(self.noise)
        width = self._map.shape[1]
        parent = self._parent
        contexts = examples[:, :-1]
        target_ids = examples[:, -1]
        parent_emb = self.table[parent, :-1]
        projections = self._map.reshape(-1, width, width)

        # Context embeddings have no bias, so that column flags tokens that inherit the parent's embedding.
        inputs = self.table.take(contexts, 0)
        inputs[..., -1] = contexts > parent
        inputs = inputs.reshape(len(examples), -1)
        augmented = np.zeros((len(projections), width + 1, width + 1), self.table.dtype)
        augmented[:, :-1, :-1], augmented[:, -1, :-1] = (
            projections,
            parent_emb @ projections,
        )
        predicted = inputs @ augmented.reshape(-1, width + 1)
        predicted[:, -1] = 1

        shared_ids = np.column_stack(
            [*noise_samples, np.full(len(noise_samples[0]), parent)]
        )
        proj_rows = np.arange(2 * n_tokens, len(self.table))
        row_ids = (
            n_tokens + target_ids,
            n_tokens + shared_ids.ravel(),
            contexts.ravel(),
            [parent],
            proj_rows,
        )
        offsets = list(accumulate(map(len, row_ids), initial=0))
        grads = np.empty((offsets[-1], width + 1), self.table.dtype)
        d_target, d_shared, d_inputs, d_parent, d_proj = (
            grads[a:b] for a, b in pairwise(offsets)
        )

        target_emb = self._targets.take(target_ids, 0)
        shared_emb = self._targets.take(shared_ids, 0)
        shared_emb[..., -1] -= log_noise[shared_ids]
        d_shared[:], d_predicted = _nce_gradients(
            predicted, shared_emb, noise_samples[0].shape[1], target_ids > parent
        )
        d_target[:] = sigmoid(
            log_noise.take(target_ids) - np.einsum("ij,ij->i", predicted, target_emb)
        )[:, None]
        target_emb *= d_target
        d_predicted += target_emb
        d_target *= predicted

        # The flags and the 1 that multiplies the biases are constants, so they get no gradient.
        d_predicted[:, -1] = augmented[:, -1] = 0
        np.matmul(
            d_predicted,
            augmented.reshape(-1, width + 1).T,
            d_inputs.reshape(inputs.shape),
        )
        d_augmented = (inputs.T @ d_predicted).reshape(augmented.shape)
        d_parent[:] = np.einsum("pij,pj->i", augmented, d_augmented[:, -1])
        d_proj[:] = (
            d_augmented[:, :-1] + parent_emb[:, None] * d_augmented[:, -1:]
        ).reshape(d_proj.shape)
        return _sum_by_row(np.concatenate(row_ids), grads, len(self.table))


def _nce_gradients(
    predicted: np.ndarray, shared_emb: np.ndarray, n_upper: int, is_lower: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of each group's shared targets and their share of the predictions'.

    Dot products with `shared_emb` give log-odds against noise. The first `n_upper` embeddings are
    upper-level noise samples and apply to all examples. Examples with a lower-level target also
    use that level's noise samples and, last, the parent, which is their true upper-level target.
    """
    n_groups, _, n_columns = shared_emb.shape
    grouped = predicted.reshape(n_groups, -1, n_columns)
    halved = 0.5 * shared_emb
    # Twice the derivative at log-odds x is tanh(-x / 2) - 1 for noise, or + 1 for a true target.
    d_logits = -halved @ grouped.mT
    np.tanh(d_logits, d_logits)
    d_logits -= 1
    d_logits[:, -1] += 2
    d_logits[:, n_upper:] *= is_lower.reshape(n_groups, 1, -1).astype(d_logits.dtype)
    d_shared = 0.5 * (d_logits @ grouped)
    d_predicted = d_logits.mT @ halved
    return d_shared.reshape(-1, n_columns), d_predicted.reshape(-1, n_columns)


def _log_normalisers(predicted: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-sum-exp of the logits for each predicted vector."""
    block_size = LOGITS_PER_BLOCK // len(targets) + 1
    targets_t = targets.T.copy()
    sums = np.empty(len(predicted))
    ones = np.ones(len(targets), targets.dtype)
    with np.errstate(all="ignore"):
        for start in range(0, len(predicted), block_size):
            logits = predicted[start : start + block_size] @ targets_t
            sums[start : start + block_size] = np.exp(logits, logits) @ ones
        normalisers = np.log(sums)
    # Training keeps the sums near 1, so few rows need this slower, overflow-safe fallback.
    for row in np.flatnonzero(~(np.abs(normalisers) < MAX_SAFE_LOGIT)):
        normalisers[row] = np.logaddexp.reduce(
            predicted[row] @ targets_t, dtype=np.float64
        )
    return normalisers


def _paired_log_normalisers(
    far: HalfContexts, near: HalfContexts, targets: np.ndarray
) -> np.ndarray:
    """Compute `_log_normalisers` for all contexts from their far and near halves.

    Since exp(a + b) = exp(a) * exp(b), exponentials are computed once per distinct half. There are
    far fewer halves than pairs, and each pair then costs only a dot product.
    """
    # The most frequent halves occur in so many pairs that a dense matrix product is cheaper.
    n_far = np.count_nonzero(far.counts * PAIRS_PER_CONTEXT >= len(near.counts))
    n_near = np.count_nonzero(near.counts * PAIRS_PER_CONTEXT >= len(far.counts))
    rare = np.flatnonzero((far.which >= n_far) & (near.which >= n_near))
    rare_far, rare_near, inverse = _unique_pairs(far.which[rare], near.which[rare])
    batches = [
        (idx, rare_far[idx[:, 0]], rare_near[idx])
        for idx in _batch_equal_runs(rare_far)
    ]

    n_halves = len(far.counts) + len(near.counts)
    n_blocks = min(n_halves * len(targets) // FACTORS_AT_ONCE + 1, len(targets))
    dense_far_sums = dense_near_sums = rare_sums = far_norms = near_norms = np.float64(
        0
    )
    dots = np.empty(len(rare_far), targets.dtype)
    with np.errstate(all="ignore"):
        for block in np.array_split(targets, n_blocks):
            far_exp, near_exp = _exp_logits(far.vectors, block), _exp_logits(
                near.vectors, block
            )
            far_norms += far_exp @ np.ones(len(block), block.dtype)
            near_norms += near_exp @ np.ones(len(block), block.dtype)
            dense_far_sums += far_exp[:n_far] @ near_exp.T
            dense_near_sums += far_exp[n_far:] @ near_exp[:n_near].T
            for idx, far_ids, near_ids in batches:
                dots[idx] = np.matvec(
                    near_exp.take(near_ids, 0), far_exp.take(far_ids, 0)
                )
            rare_sums += dots
            del far_exp, near_exp
        flat_indices = np.where(
            far.which < n_far,
            far.which * np.int64(len(near.counts)),
            (far.which - n_far) * np.int64(n_near) + dense_far_sums.size,
        )
        flat_indices += near.which
        flat_indices[rare] = inverse + np.int64(
            dense_far_sums.size + dense_near_sums.size
        )
        sums = np.concatenate([dense_far_sums, dense_near_sums, rare_sums], axis=None)
        normalisers = np.log(sums, sums).take(flat_indices)
        # Underflow in one factor matters only if the other is very large relative to the sum.
        far_bounds = np.log1p(2 * far_norms) - MAX_SAFE_LOGIT
        near_bounds = np.log1p(2 * near_norms) - MAX_SAFE_LOGIT
    is_safe = (normalisers > far_bounds[far.which]) & (
        normalisers > near_bounds[near.which]
    )
    unsafe = np.flatnonzero(~(is_safe & np.isfinite(normalisers)))
    normalisers[unsafe] = _log_normalisers(far.at(unsafe) + near.at(unsafe), targets)
    return normalisers


def _exp_logits(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    logits = vectors @ targets.T
    return np.exp(logits, logits)


def _unique_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate integer pairs, returning their left values, right values and inverse indices."""
    n_right = np.int64(right.max(initial=0)) + 1
    keys, order = _sort_with_indices(left * n_right + right)
    starts = run_start_mask(keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(starts, dtype=np.int32) - 1
    left, right = np.divmod(keys[starts], n_right)
    return left.astype(np.int32), right.astype(np.int32), inverse


def _batch_equal_runs(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield matrices of indices into sorted `values`, where each row indexes equal values.

    Each matrix has at most `PAIRS_PER_BLOCK` entries.
    """
    runs = RaggedArray(
        values, np.append(np.flatnonzero(run_start_mask(values)), len(values))
    )
    chunk_starts = np.flatnonzero(runs.positions % PAIRS_PER_BLOCK == 0)
    lengths, order = _sort_with_indices(np.diff(chunk_starts, append=len(values)))
    for run in _run_slices(lengths):
        length = lengths[run.start]
        indices, step = (
            chunk_starts[order[run], None] + np.arange(length),
            PAIRS_PER_BLOCK // length,
        )
        yield from (
            indices[start : start + step] for start in range(0, len(indices), step)
        )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers in ascending order and return them with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    order = np.arange(len(keys))
    packed |= order
    packed.sort()
    np.bitwise_and(packed, (1 << index_bits) - 1, order)
    packed >>= index_bits
    return packed, order


def _run_slices(values: np.ndarray) -> list[slice]:
    offsets = [*np.flatnonzero(run_start_mask(values)), len(values)]
    return [slice(start, stop) for start, stop in pairwise(offsets)]


def _sum_by_row(
    rows: np.ndarray, grads: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `rows` and the sum of `grads` for each. Modifies `grads` in place.

    Most rows occur once, so only duplicates are added, into one representative entry per row.
    """
    indices = np.arange(len(rows))
    index_by_row = np.empty(n_rows, np.int64)
    width = grads.shape[1]
    index_by_row[rows] = indices
    representatives = index_by_row[rows]
    unique = np.flatnonzero(representatives == indices)
    duplicates = np.flatnonzero(representatives != indices)
    flat_indices = representatives[duplicates] * width + np.arange(width)[:, None]
    np.add.at(
        grads.reshape(-1), flat_indices.ravel(), grads.take(duplicates, 0).T.ravel()
    )
    return rows[unique], grads.take(unique, 0)


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign `table[rows] = values` with one block copy per row, which is several times faster."""
    row_dtype = np.dtype((np.void, table.strides[0]))
    table.view(row_dtype).put(rows, values.view(row_dtype))
