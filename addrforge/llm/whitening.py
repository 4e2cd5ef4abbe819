"""PCA whitening: centre embeddings, project onto principal components and scale to unit variance.

Spark computes per-partition sums of the vectors, then of their centred outer products. Only the
covariance matrix, whose size is independent of the row count, is passed to the eigensolver in
:mod:`.feast`.

Rounding error in that matrix obscures components whose variance is tiny relative to the largest,
which a single extreme outlier can cause for all other components. These are recovered in an
additional pass over the residuals, after projecting out the dominant components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from addrforge.errors import RejectedInputError
from addrforge.llm import vectors
from addrforge.llm.batches import RaggedArray, slice_batches
from addrforge.llm.feast import leading_eigenpairs

# Limits the covariance matrix, which is collected to the driver, to 32 MB.
MAX_DIMENSIONS = 2048
_VALUES_PER_SLICE = 1 << 20
# Fractions of total variance: the smallest that one pass resolves accurately, and the noise floor.
_RESOLVED, _NOISE = 1e-7, 1e-20


def _sum_over_blocks(
    df: DataFrame, dimensions: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``block_fn`` over vector blocks, pre-aggregated per partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "embedding", _VALUES_PER_SLICE)
        total = sum(
            block_fn(vectors.to_matrix(s["embedding"], dimensions)) for s in slices
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("cell")["value"].to_numpy()


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @staticmethod
    def of(
        df: DataFrame, column: str = "embedding", less: np.ndarray | None = None
    ) -> Moments:
        """Compute the moments of all finite vectors, centring them before taking products.

        The orthonormal columns of ``less`` are projected out before computing the covariance.
        """
        finite_df = df.select(col(column).alias("embedding")).filter(
            vectors.is_finite()
        )
        count, dimensions = vectors.get_matrix_shape(finite_df)
        if dimensions > MAX_DIMENSIONS:
            raise RejectedInputError(
                f"vectors may have at most {MAX_DIMENSIONS} dimensions"
            )
        if not count:
            return Moments(0, np.zeros(dimensions), np.zeros((dimensions, dimensions)))
        mean = (
            _sum_over_blocks(finite_df, dimensions, lambda block: block.sum(axis=0))
            / count
        )

        def compute_block_stats(block: np.ndarray) -> np.ndarray:
            centred = block - mean
            if less is not None:
                centred -= centred @ less @ less.T
            return np.vstack([centred.sum(axis=0), centred.T @ centred])

        # Any non-zero mean of the centred vectors is rounding error in the original mean.
        mean_error, *scatter = (
            _sum_over_blocks(finite_df, dimensions, compute_block_stats).reshape(
                -1, dimensions
            )
            / count
        )
        covariance = np.array(scatter) - np.outer(mean_error, mean_error)
        if not np.isfinite(covariance).all():
            raise RejectedInputError(
                "the covariance of these vectors is beyond double precision"
            )
        return Moments(count, mean + mean_error, covariance)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: input ``moments``, leading ``variances`` and unit ``axes``."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def fit_whitening(df: DataFrame, components: int) -> Whitening:
    """Fit a whitening model from the leading principal components of the ``embedding`` column.

    Null vectors and vectors with null or non-finite entries are ignored. Shorter vectors are
    zero-padded, and rows are not deduplicated. Zero-variance directions cannot be whitened, so
    low-rank input yields fewer components, and empty input or identical vectors yield none.
    Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    if components < 1:
        raise ValueError("there must be at least one component")
    moments = Moments.of(df)
    variances, axes = leading_eigenpairs(moments.covariance, components, _RESOLVED)
    while 0 < len(variances) < min(components, len(axes), moments.count - 1):
        residual_cov = Moments.of(df, less=axes).covariance
        eigvals, eigvecs = leading_eigenpairs(
            residual_cov, components - len(variances), _RESOLVED
        )
        above_noise = eigvals > _NOISE * np.trace(moments.covariance)
        if not above_noise.any():
            break
        # Re-orthogonalise: even rounding error along a dominant axis would mask a small component.
        eigvecs -= axes @ (axes.T @ eigvecs)
        variances = np.append(variances, eigvals[above_noise])
        axes = np.hstack([axes, eigvecs[:, above_noise]])
    return Whitening(moments, variances, axes)


def whiten(df: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``: the ``embedding`` centred, projected and scaled to unit variance.

    Rows whose vector is null or has a null or non-finite entry are dropped. Every other row is
    returned once with its columns, overwriting any existing ``whitened``. Vectors are zero-padded
    or truncated to the fitted length. Empty input yields empty output. Requires no shuffle.
    """
    mean = model.moments.mean
    projection_bc = df.sparkSession.sparkContext.broadcast(
        model.axes / np.sqrt(model.variances)
    )

    def transform(embeddings: pa.Array) -> pa.Array:
        result = (vectors.to_matrix(embeddings, len(mean)) - mean) @ projection_bc.value
        return RaggedArray(
            result.ravel(), np.arange(len(result) + 1) * result.shape[1]
        ).to_arrow()

    whitened = arrow_udf(transform, "array<double>")("embedding")
    return df.filter(vectors.is_finite()).withColumn("whitened", whitened)


def identity_error(df: DataFrame) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity."""
    covariance = Moments.of(df, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max())
