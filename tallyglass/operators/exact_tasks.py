"""Executor-side code for the exact test: weights of contingency tables with fixed margins.

This module is serialized with the tasks, so it may import only the standard library, NumPy and
Arrow.
"""

import json
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# Tolerance for comparing with the observed table's probability, so rounding does not break ties.
TIE_FACTOR = 1.0000001

# Maximum number of tables to enumerate, and number of tables per work chunk (``share``).
MAX_ENUMERATED, SHARE_TABLES = 2**17, 2**14

# NumPy's hypergeometric sampler requires both ngood and nbad to be below this limit.
MAX_URN = 10**9

# Precomputed ln(k!) - k ln(k) + k for small k.
_REMAINDERS = np.array(
    [math.lgamma(k + 1) - k * math.log(k or 1) + k for k in range(256)]
)


def deal_shares(draws: int, batches: Batches) -> Batches:
    """Expand each ``table`` into one row per work chunk, indexed by ``share``."""
    for batch in batches:
        tables = map(_ContingencyTable, batch["table"].to_pylist())
        n_chunks = np.array(
            [math.ceil((table.listed or draws) / SHARE_TABLES) for table in tables]
        )
        table_indices = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_ids = np.arange(len(table_indices)) - np.searchsorted(
            table_indices, table_indices
        )
        yield pa.record_batch(
            {"table": batch["table"].take(table_indices), "share": chunk_ids}
        )


def weigh_shares(draws: int, seed: int, batches: Batches) -> Batches:
    """Sum the table weights in each work chunk.

    ``total`` covers all tables, and ``extreme`` covers those at least as extreme as the observed
    one.
    """
    for batch in batches:
        rows = batch.to_pylist()
        weights = (
            _ContingencyTable(row["table"]).weigh(row["share"], draws, seed)
            for row in rows
        )
        yield pa.RecordBatch.from_pylist(
            [row | sums for row, sums in zip(rows, weights)]
        )


class _ContingencyTable:
    """An observed contingency table parsed from JSON cells, sorted by ascending margins.

    The last row and column are determined by the other cells. ``listed`` is the number of candidate
    tables, or 0 if there are too many to enumerate. Tail values whose probability underflows are
    excluded.
    """

    def __init__(self, text: str):
        rows, columns, counts = np.array(json.loads(text)).T
        cells = np.zeros((rows.max(), columns.max()), np.int64)
        cells[rows - 1, columns - 1] = counts
        cells = cells[
            np.ix_(*(np.argsort(cells.sum(axis), kind="stable") for axis in (1, 0)))
        ]
        self._rows = cells.sum(axis=1)
        self._columns = cells.sum(axis=0)
        self._name = zlib.crc32(text.encode())
        self._expected = np.outer(self._rows / cells.sum(), self._columns)
        self._bar = _neg_log_probability_terms(cells, self._expected).sum() - math.log(
            TIE_FACTOR
        )

        radius = 40 * np.sqrt(self._expected) + 750
        low = np.maximum(self._expected - radius, 0).astype(np.int64)
        high = np.minimum(
            np.minimum.outer(self._rows, self._columns), self._expected + radius
        )
        self._low = low[:-1, :-1]
        self._widths = (high.astype(np.int64) - low + 1)[:-1, :-1]
        n_candidates = math.prod(self._widths.ravel().tolist())
        self.listed = (
            n_candidates if n_candidates <= MAX_ENUMERATED or cells.size == 4 else 0
        )

    def weigh(self, share: int, draws: int, seed: int) -> dict:
        start = share * SHARE_TABLES
        stop = min(start + SHARE_TABLES, self.listed or draws)
        if self.listed:
            neg_log_p = self._enumerate(np.arange(start, stop))
            weights = np.exp(-neg_log_p)
        else:
            neg_log_p = self._sample(
                stop - start, np.random.default_rng([seed, self._name, share])
            )
            # Count the observed table as an extra draw to keep the Monte Carlo p-value valid.
            neg_log_p = neg_log_p if share else np.append(neg_log_p, self._bar)
            weights = np.ones(len(neg_log_p))
        extreme_weight = weights[neg_log_p >= self._bar].sum()
        return {
            "extreme": extreme_weight,
            "total": weights.sum(),
            "is_exact": self.listed > 0,
        }

    def _enumerate(self, indices: np.ndarray) -> np.ndarray:
        tables = np.zeros((len(indices), *self._expected.shape), np.int64)
        offsets = np.stack(np.unravel_index(indices, self._widths.ravel()), axis=1)
        tables[:, :-1, :-1] = self._low + offsets.reshape(-1, *self._low.shape)
        tables[:, :-1, -1] = self._rows[:-1] - tables[:, :-1].sum(axis=2)
        tables[:, -1] = self._columns - tables.sum(axis=1)
        return _neg_log_probability_terms(
            tables[(tables >= 0).all(axis=(1, 2))], self._expected
        ).sum(axis=(1, 2))

    def _sample(self, draws: int, rng: np.random.Generator) -> np.ndarray:
        """Sample tables cell by cell, equivalent to randomly permuting one variable.

        Returns their negative log-probabilities, up to a constant.
        """
        remaining = np.tile(self._columns[:, None], draws)
        neg_log_p = np.zeros(draws)
        for row_total, expected in zip(self._rows, self._expected):
            to_draw = np.full(draws, row_total)
            in_later_columns = remaining.sum(axis=0)
            for available, mean in zip(remaining, expected):
                in_later_columns -= available
                cell_counts = _sample_hypergeometric(
                    rng, available, in_later_columns, to_draw
                )
                neg_log_p += _neg_log_probability_terms(cell_counts, mean)
                to_draw -= cell_counts
                available -= cell_counts
        return neg_log_p


def _neg_log_probability_terms(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the per-cell terms of a table's negative log-probability.

    Their sum omits a constant that depends only on the margins. Unlike log-factorials, the terms
    stay small, so counts in the billions lose no precision (Loader, 2000).
    """
    k = np.maximum(counts, 1).astype(float)
    stirling = np.log(2 * np.pi * k) / 2 + 1 / (12 * k) - 1 / (360 * k**3)
    remainders = np.where(
        k < len(_REMAINDERS), _REMAINDERS.take(counts, mode="clip"), stirling
    )
    return (
        counts * np.log1p((k - expected) / expected) - (counts - expected) + remainders
    )


def _sample_hypergeometric(
    rng: np.random.Generator,
    n_good: np.ndarray,
    n_bad: np.ndarray,
    n_sample: np.ndarray,
) -> np.ndarray:
    """Draw hypergeometric samples.

    At or above ``MAX_URN``, falls back to a binomial approximation with the same mean and variance
    (Sandiford, 1960).
    """
    if max(n_good.max(), n_bad.max()) < MAX_URN:
        return rng.hypergeometric(n_good, n_bad, n_sample)
    size = (n_good + n_bad).astype(float)
    mean = n_good / size * n_sample
    dispersion = n_bad / size * (size - n_sample) / (size - 1)
    trials = np.maximum(np.rint(mean / np.maximum(1 - dispersion, 1 / size)), 1)
    successes = rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
    return np.clip(successes, n_sample - n_bad, np.minimum(n_good, n_sample))
