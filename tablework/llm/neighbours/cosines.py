"""Rank a block of candidates against a block of queries by exact cosine similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablework.llm import arrays

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

_MAX_PRODUCT_CELLS = 2**21
# Upper bound on the rounding difference between the matrix product and the final cosine score.
_ROUNDING_TOLERANCE = 1e-11


class Vectors(NamedTuple):
    """Ids and their vectors, one per row."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dim: int) -> "Vectors":
        """Build from the ``id`` and ``vector`` columns, zero-padding shorter vectors to ``dim``.

        Each vector is scaled by a power of two, which keeps its squares in range and leaves cosines bit-identical.
        """
        components, offsets = arrays.flatten_lists(rows["vector"])
        values = np.zeros((len(rows), dim))
        values[np.arange(dim) < np.diff(offsets)[:, None]] = components.to_numpy()
        exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        return cls(rows["id"].to_numpy(), np.ldexp(values, -exponents))

    def units(self) -> np.ndarray:
        return self.values / np.linalg.norm(self.values, axis=1, keepdims=True)

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[indices], self.values[indices])


def top_k_matches(queries: Vectors, candidates: Vectors, k: int) -> pa.Table:
    """Return each query's ``k`` nearest candidates, excluding its own id. Ties go to the smaller id."""
    candidates = _drop_excess_duplicates(candidates, k + 1)
    unit_vectors = candidates.units()
    block_size = max(_MAX_PRODUCT_CELLS // len(candidates.ids), 1)
    blocks = [
        queries.take(slice(start, start + block_size))
        for start in range(0, len(queries.ids), block_size)
    ]
    return pa.concat_tables(
        [_rank_candidates(block, candidates, unit_vectors, k) for block in blocks]
    )


def _drop_excess_duplicates(vectors: Vectors, max_copies: int) -> Vectors:
    """Keep the ``max_copies`` smallest ids per distinct vector, since the rest can never be in the top k."""
    vector_bytes = arrays.binary_array(
        vectors.values, np.arange(len(vectors.ids) + 1) * vectors.values.shape[1]
    )
    group_ids = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.lexsort([vectors.ids, group_ids])
    return vectors.take(
        order[arrays.concat_ranges(0, np.bincount(group_ids)) < max_copies]
    )


def _rank_candidates(
    queries: Vectors, candidates: Vectors, unit_vectors: np.ndarray, k: int
) -> pa.Table:
    """Shortlist candidates with a matrix product, then rescore them so that cosines are consistent across blocks."""
    approx_scores = queries.units() @ unit_vectors.T
    is_not_self = queries.ids[:, None] != candidates.ids
    approx_scores[~is_not_self] = -np.inf
    kth = max(len(unit_vectors) - k, 0)
    query_idx, candidate_idx = np.nonzero(
        is_not_self
        & (
            approx_scores
            >= np.partition(approx_scores, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
        )
    )

    dot_products, query_sq_norms, candidate_sq_norms = np.zeros((3, len(query_idx)))
    for query_components, candidate_components in zip(
        queries.values.T, candidates.values.T
    ):
        left = query_components[query_idx]
        right = candidate_components[candidate_idx]
        dot_products += left * right
        query_sq_norms += left * left
        candidate_sq_norms += right * right
    scores = dot_products / (np.sqrt(query_sq_norms) * np.sqrt(candidate_sq_norms))
    top_k = np.lexsort([candidates.ids[candidate_idx], -scores, query_idx])[
        arrays.concat_ranges(0, np.bincount(query_idx)) < k
    ]
    return pa.table(
        [
            queries.ids[query_idx[top_k]],
            candidates.ids[candidate_idx[top_k]],
            scores[top_k],
        ],
        schema=MATCH_SCHEMA,
    )
