import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from routepulse.llm.bit_slices import to_bit_planes, compute_moments
from routepulse.llm.queries import whitened_embeddings
from routepulse.llm.whitening import fit_whitening, compute_moment_matrix, whiten
from tests.helpers import rows, collect_sorted_tuples
from tests.llm.corpus import add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def reference_moments(values: np.ndarray) -> list[list[int]]:
    augmented = np.column_stack([np.ones(len(values), np.int64), values]).astype(object)
    return (augmented.T @ augmented).tolist()


def stored(spark, folder, records: list[tuple]) -> str:
    spark.createDataFrame(records, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@given(
    arrays(np.int64, st.tuples(st.integers(1, 130), st.integers(0, 4))),
    st.integers(0, 63),
)
@settings(deadline=None)
def test_popcount_moments_are_exact_for_any_int64(values, shift):
    assert compute_moments(values >> shift).tolist() == reference_moments(
        values >> shift
    )


def test_bit_planes_pack_64_rows_per_word():
    planes = to_bit_planes(np.array([[5, 0]] * 65, np.uint64))
    assert np.bitwise_count(planes).tolist() == [
        [[64, 1], [0, 0], [64, 1]],
        [[0, 0]] * 3,
    ]


def test_moment_matrix_is_exact_beyond_sql_precision_for_any_partitioning(spark):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, (300, 3))
    df = spark.createDataFrame([(row,) for row in values.tolist()], "x array<long>")
    for num_partitions in (1, 7):
        assert compute_moment_matrix(
            df.repartition(num_partitions), 3
        ).tolist() == reference_moments(values)


def test_whitened_embeddings_match_numpy_eigendecomposition(spark, data):
    records = collect_sorted_tuples(
        spark.read.parquet(f"{data}/embeddings.parquet"), "vec_id", "embedding"
    )
    x = np.floor(256 * np.array([vector for _, vector in records])).astype(np.int64)
    distinct_x = np.unique(x, axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct_x.T, bias=True))
    expected = ((x - distinct_x.mean(axis=0)) @ eigenvectors / np.sqrt(variances))[
        :, :-5:-1
    ]

    report_rows = whitened_embeddings(spark, data).collect()
    actual = sorted(map(tuple, report_rows))
    deviations = ((len(distinct_x) * x - distinct_x.sum(axis=0)) ** 2).sum(axis=1)
    assert [row[:4] for row in actual] == [
        (vec_id, component, len(distinct_x), deviation)
        for (vec_id, _), deviation in zip(records, deviations)
        for component in (1, 2, 3, 4)
    ]
    assert all(row.deviation == row.wide_deviation for row in report_rows)
    whitened, explained, errors = np.array([row[4:7] for row in actual]).T.reshape(
        3, -1, 4
    )
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-9
    )
    assert np.allclose(
        explained, variances[:-5:-1] / variances.sum(), rtol=1e-12, atol=0
    )
    assert errors.min() == errors.max() < 1e-12


def test_fit_is_robust_to_large_mean_and_duplicates(spark):
    rng = np.random.default_rng(1)
    points = 1e11 + rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3))
    points_with_duplicates = points.tolist() + [points[0].tolist()] * 500
    df = spark.createDataFrame(list(enumerate(points_with_duplicates)), SCHEMA)
    model = fit_whitening(df)
    whitened = np.array(
        [
            row[1]
            for row in collect_sorted_tuples(whiten(df, model), "vec_id", "whitened")
        ]
    )
    assert (model.count, len(whitened)) == (200, 700) and model.identity_error < 1e-10
    assert np.cov(whitened[:200].T, bias=True) == pytest.approx(np.eye(3), abs=1e-10)
    assert whitened[:200].mean(axis=0) == pytest.approx(0, abs=1e-10)


@pytest.mark.parametrize("count", [20_000_003, 10**12 + 39])
def test_deviations_are_exact_for_large_vector_counts(spark, count):
    rng = np.random.default_rng(2)
    df = spark.createDataFrame(
        list(enumerate(rng.normal(size=(40, 16)).tolist())), SCHEMA
    )
    sums = tuple(rng.integers(-9 * count, 9 * count, 16).tolist())
    model = replace(fit_whitening(df), count=count, sums=sums)
    for x, deviation in (
        whiten(df, model).select("quantized", model.deviation()).collect()
    ):
        assert (
            int(deviation)
            == sum((count * c - total) ** 2 for c, total in zip(x, sums))
            > 2**63
        )


def test_whitens_edge_case_rows(spark, tmp_path):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.001]),
        (None, [-1.0]),
        (3, []),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [math.inf, 0.0, 0.0]),
    ]
    df = add_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, SCHEMA), "x", "whitened"
    )
    whitened_df = whiten(df, fit_whitening(df))
    assert whitened_df.columns == [*df.columns, "quantized"]
    magnitude = round(math.sqrt(1.5), 9)
    assert collect_sorted_tuples(
        whitened_df, "vec_id", "transform(whitened, c -> round(c, 9))"
    ) == [
        *[(1, [magnitude]), (1, [magnitude]), (2, [magnitude]), (3, [0.0])],
        *[(4, None), (5, None), (6, None), (7, None), (None, [-magnitude])],
    ]
    report_df = whitened_embeddings(
        spark, stored(spark, tmp_path, valid_rows + invalid_rows)
    )
    assert collect_sorted_tuples(
        report_df, "vec_id", "component", "n", "deviation"
    ) == [
        (vec_id, 1, 3, 0 if vec_id == 3 else (3 * 256) ** 2)
        for vec_id in (1, 1, 2, 3, None)
    ]


def test_handles_equal_variances_and_deviation_overflow(spark, tmp_path):
    records = list(enumerate([[1e15, 0.0], [-1e15, 0.0], [0.0, 1e15], [0.0, -1e15]]))
    actual = rows(whitened_embeddings(spark, stored(spark, tmp_path, records)))
    assert {(row["deviation"], row["explained"]) for row in actual} == {(None, 0.5)}
    assert len(actual) == 8 and actual[0]["identity_error"] < 1e-12


@pytest.mark.parametrize("listed", [[], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_zero_variance_returns_no_components(spark, tmp_path, listed):
    assert rows(whitened_embeddings(spark, stored(spark, tmp_path, listed))) == []
