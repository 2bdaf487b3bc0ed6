"""PCA whitening of embeddings, based on an exact scatter matrix.

Entries are quantised to integers. For each block of rows, a task shifts every dimension to start at zero and packs
each of its bit planes across the rows into 64-bit words. The dot product of two dimensions is then a weighted sum of
population counts: sum over planes p and q of 2**(p + q) * popcount(plane p AND plane q). Spark aggregates the blocks as
decimals, and the sums are centred in integer arithmetic. This avoids catastrophic cancellation, however far the mean is
from zero, and makes the model bit-for-bit reproducible across partitionings and task retries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillcraft.llm.columns import unnest_columns, nest_columns

BLOCK_ROWS = 8192
# Maximum rows and columns of the scatter matrix, which is collected to the driver.
MAX_DIMENSIONS = 4096
# Maximum magnitude of a quantised entry, so that products summed over ten trillion rows fit in 38 digits.
MAX_ENTRY = 2**40

_EXACT_DECIMAL = pa.decimal128(38, 0)
_WHITENED_TYPE = pa.struct(
    {"whitened": pa.list_(pa.float64()), "deviation": _EXACT_DECIMAL}
)
_WORDS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``n`` vectors, quantised as floor(``scale`` * entry).

    Holds their exact ``sums`` and ``total_variance``, and the unit-length ``components`` as columns, with their
    ``variances`` in descending order. Covariances use the divisor ``n``.

    Adding a constant to the quantised entries would change only the sums.
    """

    scale: int
    n: int
    sums: tuple[int, ...]
    total_variance: float
    components: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        column: str = "embedding",
        n_components: int = 8,
        scale: int = 1024,
    ) -> "Whitening":
        """Fit on all rows whose vector is non-null and has only finite entries. Rows are not deduplicated.

        Shorter vectors are zero-padded to the longest. Zero-variance directions cannot be whitened, so there may be
        fewer components than requested, and none for empty input. Each component's largest-magnitude entry is positive;
        components with equal variance form an arbitrary orthogonal basis of their subspace. Only ``column`` is read.
        """

        def compute_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1, 1), object)
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_ROWS):
                    total = _add_padded(
                        total,
                        cross_products(
                            _quantise_vectors(batch[0].slice(start, BLOCK_ROWS), scale)[
                                0
                            ]
                        ),
                    )
            for i, values in enumerate(total):
                yield pa.record_batch(
                    {
                        "line": [i],
                        "sums": pa.array(
                            [_to_decimals(values[i:])], pa.list_(_EXACT_DECIMAL)
                        ),
                    }
                )

        partial_sums = vectors.select(F.col(column).cast("array<double>"))
        partial_sums = partial_sums.mapInArrow(
            compute_moments, "line bigint, sums array<decimal(38,0)>"
        )
        upper_triangle = (
            partial_sums.select("line", F.posexplode("sums"))
            .groupBy("line", "pos")
            .agg(F.sum("col"))
            .toArrow()
        )
        row_idx = upper_triangle[0].to_numpy()
        col_idx = upper_triangle[0].to_numpy() + upper_triangle[1].to_numpy()
        products = np.zeros((col_idx.max(initial=0) + 1,) * 2, object)
        products[row_idx, col_idx] = products[col_idx, row_idx] = np.array(
            [int(value.as_py()) for value in upper_triangle[2]], object
        )

        n, sums = products[0, 0], products[0, 1:]
        scatter = n * products[1:, 1:] - np.outer(sums, sums)
        divisor = max(n * n, 1)
        variances, components = np.linalg.eigh((scatter / divisor).astype(np.float64))
        tolerance = variances.max(initial=0) * len(variances) * np.finfo(np.float64).eps
        top_indices = np.flatnonzero(variances > tolerance)[::-1][:n_components]
        signs = [np.sign(max(components[:, i], key=abs)) for i in top_indices]
        return cls(
            scale,
            n,
            tuple(sums),
            scatter.trace() / divisor,
            components[:, top_indices] * signs,
            variances[top_indices],
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(variance / self.total_variance) for variance in self.variances]

    def transform(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """Add ``whitened``, each vector's centred component coordinates scaled to unit variance, and its exact
        ``deviation``, n**2 times its squared distance from the mean.

        Both are null if the vector is null or has a non-finite entry. Rows are transformed independently and without a
        shuffle, so duplicates are preserved, ids are not used and empty input gives empty output. Other columns are
        preserved unless an added column has the same name.
        """

        @F.arrow_udf(from_arrow_type(_WHITENED_TYPE))
        def whiten(batch: pa.Array) -> pa.Array:
            matrix, is_valid = _quantise_vectors(batch, self.scale, len(self.sums))
            return self._whitened(matrix).take(
                pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
            )

        nested_df = nest_columns(
            vectors, result=whiten(F.col(column).cast("array<double>"))
        )
        return unnest_columns(
            nested_df, {name: F.col("result")[name] for name in _WHITENED_TYPE.names}
        )

    def _whitened(self, matrix: np.ndarray) -> pa.StructArray:
        n, n_fitted_dims = max(self.n, 1), len(self.sums)
        sums = np.array([*self.sums, *[0] * (matrix.shape[1] - n_fitted_dims)], object)
        # Subtract the integer part of the mean exactly, so only its fractional part is subject to rounding.
        shifted = matrix - (sums // n).astype(np.int64)
        remainder = (sums % n).astype(np.int64)
        whitened = (shifted - remainder / n)[:, :n_fitted_dims] @ (
            self.components / np.sqrt(self.variances)
        )

        if max(int(np.abs(shifted).max(initial=0)), n) ** 2 * matrix.shape[1] >= 2**63:
            shifted = shifted.astype(object)
            remainder = remainder.astype(object)
        squared_norms = (shifted * shifted).sum(axis=1).astype(object)
        cross_terms = (shifted @ remainder).astype(object)
        deviation = (
            self.n**2 * squared_norms
            - 2 * self.n * cross_terms
            + int(remainder @ remainder)
        )
        coordinates = pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * whitened.shape[1], whitened.ravel()
        )
        return pa.StructArray.from_arrays(
            [coordinates, pa.array(_to_decimals(deviation), _EXACT_DECIMAL)],
            _WHITENED_TYPE.names,
        )


def identity_error(whitened_df: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the ``whitened`` column's covariance matrix and the identity."""
    vector = F.col("whitened")
    pairs = combinations_with_replacement(range(n_components), 2)
    errors = [F.abs(F.covar_pop(vector[i], vector[j]) - int(i == j)) for i, j in pairs]
    return whitened_df.agg(F.array_max(F.array(F.lit(0.0), *errors))).first()[0]


def cross_products(matrix: np.ndarray) -> np.ndarray:
    """Compute the exact Gram matrix of the columns, with a column of ones prepended."""
    shift = matrix.min(axis=0) if len(matrix) else np.zeros(matrix.shape[1], np.int64)
    shifted = np.zeros((matrix.shape[1], len(matrix) + -len(matrix) % 64), np.int64)
    shifted[:, : len(matrix)] = (matrix - shift).T
    bit_depth = int(shifted.max(initial=0)).bit_length()
    planes = [
        np.packbits(shifted >> bit & 1 == 1, axis=1).view(np.uint64)
        for bit in range(bit_depth)
    ]

    exact_dtype = np.int64 if 2 * bit_depth + len(matrix).bit_length() < 63 else object
    products = np.zeros((len(shift),) * 2, exact_dtype)
    for low, high in combinations_with_replacement(range(bit_depth), 2):
        popcounts = _pairwise_popcount(planes[low], planes[high])
        products += (popcounts if low == high else popcounts + popcounts.T).astype(
            exact_dtype
        ) << (low + high)

    # The ones column is all zeros after a shift of 1, so undoing the shifts also yields the row count and column sums.
    shift = np.array([1, *shift.tolist()], object)
    sums = np.array([0, *shifted.sum(axis=1).tolist()], object)
    result = np.outer(shift, sums + len(matrix) * shift) + np.outer(sums, shift)
    result[1:, 1:] += products.astype(object)
    return result


def _pairwise_popcount(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the set bits in the bitwise AND of each row of ``left`` with each row of ``right``."""
    chunk_size = max(_WORDS_PER_CHUNK // right.size, 1)
    chunks = (
        left[start : start + chunk_size, None] & right
        for start in range(0, len(left), chunk_size)
    )
    return np.concatenate(
        [np.bitwise_count(chunk).sum(axis=2, dtype=np.int64) for chunk in chunks]
    )


def _quantise_vectors(
    vectors: pa.ListArray, scale: int, min_width: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid vectors as a zero-padded integer matrix, and a validity mask over the input."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False, writable=True)
    is_valid[np.repeat(np.arange(len(vectors)), lengths)[~np.isfinite(entries)]] = False
    entries = entries[np.repeat(is_valid, lengths)]
    lengths = lengths[is_valid]
    width = lengths.max(initial=min_width)
    if width > MAX_DIMENSIONS or np.abs(entries).max(initial=0) > MAX_ENTRY / scale:
        raise ValueError(
            f"vectors may have {MAX_DIMENSIONS} entries, and none beyond {MAX_ENTRY} / scale"
        )
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = np.floor(entries * scale)
    return matrix, is_valid


def _add_padded(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    smaller, larger = sorted((left, right), key=len)
    larger[: len(smaller), : len(smaller)] += smaller
    return larger


def _to_decimals(integers: np.ndarray) -> list[Decimal]:
    return [Decimal(value) for value in integers.tolist()]
