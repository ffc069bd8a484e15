"""PCA whitening: projects embeddings onto their principal components, scaled to unit variance.

Vectors are quantized to integers, so the scatter matrix is exact and independent of partitioning.
Tasks compute partial moments from bit planes, Spark sums them, and the mean is subtracted in
integer arithmetic. Floating-point error is introduced only at the eigendecomposition step.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    expr,
    lit,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from routepulse.llm.bit_slices import compute_moments
from routepulse.llm.rows import unwrap_columns, wrap_columns
from routepulse.llm.vectors import (
    ALL_FINITE,
    QUANTIZATION_SCALE,
    as_matrix,
    quantize_embedding,
)
from routepulse.relational import aggregate_by
from routepulse.workspace import scratch_table, pickle_by_value

_ROW_BATCH_SIZE = 8192
_LIMB_BITS = 32


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `count` distinct integer vectors with column sums `sums`.

    `axes` has one unit eigenvector per column, ordered by descending `variances`. `explained` holds
    the explained variance ratios. `identity_error` is the measured maximum absolute difference
    between the covariance of the whitened training vectors and the identity matrix.
    """

    scale: int
    count: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the whitened coordinates of the given integer vectors."""
        # Subtract the integer and fractional parts separately so a large mean loses no precision.
        mean_floor = [float(total // self.count) for total in self.sums]
        mean_fraction = [
            (total - self.count * int(m)) / self.count
            for total, m in zip(self.sums, mean_floor)
        ]
        centred = as_matrix(vectors, len(self.sums)) - mean_floor - mean_fraction
        return centred @ (self.axes / np.sqrt(self.variances))

    def deviation(self, vector_col: str = "quantized") -> Column:
        """Return the exact squared distance to the mean times `count` squared; null past 38 digits.

        Only two sums over the offsets from the floored mean vary by row. Both must fit in a long.
        """
        mean_parts = [divmod(total, self.count) for total in self.sums]
        mean_floor, remainders = (
            _long_array_literal(parts[i] for parts in mean_parts) for i in (0, 1)
        )
        truncated = F.slice(vector_col, 1, len(mean_parts))
        deltas = zip_with(
            truncated, mean_floor, lambda x, m: try_subtract(coalesce(x, lit(0)), m)
        )

        def compute_scaled_distance(deltas: Column) -> Column:
            count = _decimal_literal(self.count)
            squares = try_multiply(count, _dot(deltas, deltas))
            row_term = try_multiply(
                count,
                try_subtract(squares, _decimal_literal(2) * _dot(deltas, remainders)),
            )
            return try_add(
                row_term, _decimal_literal(sum(rem * rem for _, rem in mean_parts))
            )

        return transform(array(deltas), compute_scaled_distance)[0]


def _long_array_literal(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def _decimal_literal(value: int) -> Column:
    return lit(str(value)).cast("decimal(38, 0)")


def _dot(a: Column, b: Column) -> Column:
    return aggregate(zip_with(a, b, try_multiply), lit(0).cast("long"), try_add)


def _split_into_limbs(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split big integers into signed 32-bit limbs that can be summed as longs without overflow."""
    cells, limb = np.flatnonzero(values), 0
    signs = np.sign(values[cells])
    magnitudes = np.abs(values[cells])
    while magnitudes.any():
        digits = (signs * (magnitudes % (1 << _LIMB_BITS))).astype(np.int64)
        yield pa.record_batch(
            {"cell": cells, "limb": np.full(len(cells), limb), "digit": digits}
        )
        magnitudes = magnitudes >> _LIMB_BITS
        limb = limb + 1


def compute_moment_matrix(vectors_df: DataFrame, width: int) -> np.ndarray:
    """Apply `compute_moments` to all integer vectors in column `x` and return the exact sum.

    Only this matrix is shuffled or collected.
    """
    upper_indices = np.triu_indices(width + 1)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                moments += compute_moments(
                    as_matrix(batch["x"].slice(start, _ROW_BATCH_SIZE), width, np.int64)
                )
        return _split_into_limbs(moments[np.triu_indices(width + 1)])

    partials_df = vectors_df.select("x").mapInArrow(
        pickle_by_value(compute_partial_moments), "cell long, limb long, digit long"
    )
    sums = aggregate_by(partials_df, ["cell", "limb"], digit="sum(digit)").toArrow()
    cells, limbs, digits = (column.to_numpy() for column in sums.columns)
    moments = np.zeros((width + 1, width + 1), object)
    terms = digits.astype(object) << (_LIMB_BITS * limbs).astype(object)
    np.add.at(moments, (upper_indices[0][cells], upper_indices[1][cells]), terms)
    return moments + np.triu(moments, 1).T


def _fit_from_moments(
    moments: np.ndarray, num_components: int | None, scale: int
) -> WhiteningModel:
    count, sums = moments[0, 0], moments[0, 1:]
    centred = count * moments[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / max(count, 1) ** 2).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    tolerance = len(sums) * np.finfo(float).eps * variances.max(initial=0)
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:num_components]
    variances, axes = variances[top_indices], axes[:, top_indices]
    axes *= [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]
    return WhiteningModel(
        scale, count, tuple(sums), axes, variances, variances / covariance.trace()
    )


def _identity_error(vectors_df: DataFrame, model: WhiteningModel) -> float:
    num_components = len(model.variances)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((num_components + 1, num_components + 1))
        for batch in batches:
            whitened = np.column_stack([np.ones(len(batch)), model.apply(batch["x"])])
            moments += whitened.T @ whitened
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "total": moments.ravel()}
        )

    partials_df = vectors_df.mapInArrow(
        pickle_by_value(compute_partial_moments), "cell long, total double"
    )
    sums = (
        aggregate_by(partials_df, ["cell"], total="sum(total)")
        .toArrow()
        .sort_by("cell")
    )
    means = (
        sums["total"].to_numpy().reshape(num_components + 1, num_components + 1)
        / model.count
    )
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(num_components)).max())


def fit_whitening(
    vectors_df: DataFrame,
    num_components: int | None = None,
    scale: int = QUANTIZATION_SCALE,
) -> WhiteningModel:
    """Fit the top `num_components` components (default: all) to `floor(scale * embedding)`.

    Quantized vectors are deduplicated, so duplicates add no weight. Vectors that are null or
    contain a null or non-finite element are excluded, and shorter ones are zero-padded.
    Zero-variance directions are dropped, so fewer than two vectors yield no components. Components
    with equal variance form an arbitrary orthogonal basis. Signs are normalized so that each
    component's largest-magnitude element is positive.
    """
    width = (
        vectors_df.filter(ALL_FINITE).selectExpr("max(size(embedding))").first()[0] or 0
    )
    quantized_df = vectors_df.selectExpr(f"{quantize_embedding(scale)} AS x")
    padded_df = quantized_df.selectExpr(
        f"concat(x, array_repeat(0L, {width} - array_size(x))) AS x"
    )
    distinct_df = scratch_table(padded_df.distinct()).filter("x IS NOT NULL")
    model = _fit_from_moments(
        compute_moment_matrix(distinct_df, width), num_components, scale
    )
    if not len(model.variances):
        return model
    return replace(model, identity_error=_identity_error(distinct_df, model))


def whiten(vectors_df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add `quantized` and `whitened` columns derived from `embedding`, without a shuffle.

    Both are null if the vector is null or contains a null or non-finite element. Elements beyond
    the fitted dimensions are ignored. Duplicate rows are kept, and existing columns with the same
    names are overwritten.
    """

    def project(quantized: pa.Array) -> pa.Array:
        coordinates = model.apply(quantized)
        offsets = np.arange(len(quantized) + 1) * coordinates.shape[1]
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=quantized.is_null()
        )

    wrapped_df = wrap_columns(
        vectors_df, quantized=expr(quantize_embedding(model.scale))
    )
    truncated = F.slice("quantized", 1, len(model.sums))
    whitened = arrow_udf(pickle_by_value(project), "array<double>")(truncated)
    return unwrap_columns(
        wrapped_df.withColumn("whitened", whitened), "quantized", "whitened"
    )
