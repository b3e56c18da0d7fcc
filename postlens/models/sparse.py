"""Sparse TF-IDF matrices for batches of posts, and sparse-dense matrix multiplication."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ENTRIES_PER_PRODUCT = 512


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix. The entries of row `i` are in the range `starts[i]:starts[i + 1]`."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    def transposed(self, n_columns: int) -> "SparseRows":
        """Return the transpose in CSR format."""
        rows = np.repeat(np.arange(len(self.starts) - 1, dtype=np.int32), self.lengths)
        order = np.argsort(self.columns, kind="stable")
        return SparseRows(
            _row_offsets(self.columns, n_columns), rows[order], self.values[order]
        )

    def dot(self, dense: np.ndarray, add_to: np.ndarray | None = None) -> np.ndarray:
        """Multiply by `dense`. Rows with the same number of entries are batched into chunks sized for the CPU cache."""
        lengths = self.lengths
        result = (
            np.zeros((len(lengths), dense.shape[1]), self.values.dtype)
            if add_to is None
            else add_to
        )
        for length in np.unique(lengths[lengths > 0]):
            same_length_rows = np.flatnonzero(lengths == length)
            chunk_size = max(1, _ENTRIES_PER_PRODUCT // length)
            for start in range(0, len(same_length_rows), chunk_size):
                rows = same_length_rows[start : start + chunk_size]
                entry_indices = self.starts[rows, None] + np.arange(length)
                result[rows] += (
                    self.values[entry_indices][:, None, :]
                    @ dense[self.columns[entry_indices]]
                )[:, 0]
        return result


def tfidf_rows(token_lists: pa.Array, terms: pa.Array, idf: np.ndarray) -> SparseRows:
    """Build a TF-IDF matrix with one L2-normalized row per token list and one column per term in `terms`."""
    term_indices = (
        pc.index_in(token_lists.flatten(), value_set=terms).fill_null(-1).to_numpy()
    )
    lengths = token_lists.value_lengths().fill_null(0).to_numpy()
    token_rows = np.repeat(np.arange(len(token_lists)), lengths)
    packed_coords, term_counts = np.unique(
        (token_rows << 32 | term_indices)[term_indices >= 0], return_counts=True
    )
    rows = packed_coords >> 32
    columns = packed_coords.astype(np.int32)

    weights = (1 + np.log(term_counts)) * idf[columns]
    row_norms = np.sqrt(np.bincount(rows, weights * weights))
    return SparseRows(
        _row_offsets(rows, len(token_lists)), columns, weights / row_norms[rows]
    )


def _row_offsets(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.bincount(row_indices, minlength=n_rows))])
