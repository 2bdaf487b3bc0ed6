import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import table, with_conflicting_columns
from tillcraft.llm.queries import whitened_components
from tillcraft.llm.whitening import Whitening, cross_products, identity_error

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_whitening(vectors, n_components):
    """Return deviations, whitened coordinates and explained variance ratios. The offset must not affect them."""
    x = np.array(
        [
            [math.floor(1024 * value) + 100_000 for value in vector]
            for vector in vectors
        ],
        object,
    )
    scaled = len(x) * x - x.sum(axis=0)
    centred = (scaled / len(x)).astype(float)
    variances, components = np.linalg.eigh(centred.T @ centred / len(x))
    top_indices = np.argsort(-variances)[:n_components]
    whitened = centred @ components[:, top_indices] / np.sqrt(variances[top_indices])
    return (
        (scaled**2).sum(axis=1).tolist(),
        whitened,
        variances[top_indices] / variances.sum(),
    )


def assert_equal_up_to_sign(actual, expected):
    assert np.array(actual) * np.sign((actual * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-7
    )


@pytest.mark.parametrize("n_rows", [0, 1, 63, 64, 200])
@pytest.mark.parametrize("bits", [0, 1, 11, 40])
def test_popcount_cross_products_are_exact(n_rows, bits):
    matrix = np.random.default_rng(bits).integers(-(2**bits) + 1, 2**bits, (n_rows, 5))
    augmented = np.column_stack([np.ones(n_rows, int), matrix]).astype(object)
    assert (cross_products(matrix) == augmented.T @ augmented).all()


@pytest.mark.parametrize("mean, spread", [(0, 1), (1e8, 0.01), (0, 1e7)])
def test_whitening_matches_brute_force_regardless_of_partitioning(spark, mean, spread):
    rng = np.random.default_rng(1)
    vectors = (
        mean + spread * rng.normal(size=(150, 6)) @ rng.normal(size=(6, 6))
    ).tolist()
    vectors += vectors[:1] * 75
    df = table(spark, list(enumerate(vectors)), VECTORS_SCHEMA, 5)
    model = Whitening.fit(df, n_components=4)
    assert (
        Whitening.fit(df.coalesce(1), n_components=4).components == model.components
    ).all()

    deviations, whitened, explained = brute_force_whitening(vectors, 4)
    result = model.transform(df).collect()
    assert [row.deviation for row in result] == deviations
    assert_equal_up_to_sign([row.whitened for row in result], whitened)
    assert model.explained == pytest.approx(explained)


def test_identity_error_is_computed_from_whitened_rows(spark):
    assert (
        identity_error(
            table(
                spark,
                [([2.0, 5.0],), ([-2.0, 7.0],), (None,)],
                "whitened array<double>",
            ),
            2,
        )
        == 3
    )


def test_query_matches_brute_force(spark, small):
    vectors = (
        pq.read_table(f"{small}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    deviations, whitened, explained = brute_force_whitening(vectors, 8)
    result = whitened_components(spark, small).orderBy("vec_id", "component").toArrow()
    assert result["deviation"].to_pylist()[::8] == deviations
    assert_equal_up_to_sign(result["whitened"].to_numpy().reshape(-1, 8), whitened)
    assert result["explained"].to_pylist()[:8] == pytest.approx(explained)
    assert (
        set(result["n"].to_pylist()) == {len(vectors)}
        and max(result["identity_error"].to_pylist()) < 1e-9
    )


def test_handles_edge_case_rows(spark):
    invalid = [None, [1.0, None], [math.nan, 0.0], [0.0, 0.0, 0.0, -math.inf]]
    valid = [[1.0, 2.0], [1.0, 2.0], [3.0], []]
    df = with_conflicting_columns(
        table(spark, [(None, vector) for vector in invalid + valid], VECTORS_SCHEMA, 4)
    )
    model = Whitening.fit(df)
    result = model.transform(
        df.selectExpr("*", "1 AS whitened", "2 AS result")
    ).collect()
    deviations, whitened, _ = brute_force_whitening([[1, 2], [1, 2], [3, 0], [0, 0]], 2)
    assert [row.deviation for row in result] == [None] * 4 + deviations
    assert [row.whitened for row in result[:4]] == [None] * 4 and result[0].result == 2
    assert_equal_up_to_sign([row.whitened for row in result[4:]], whitened)


@pytest.mark.parametrize(
    "vectors, rank",
    [([], 0), ([[0.5, 0.5]] * 3, 0), ([[0.0, 0.0], [1.0, 3.0], [2.0, 6.0]], 1)],
)
def test_drops_zero_variance_components(spark, vectors, rank):
    df = table(spark, list(enumerate(vectors)), VECTORS_SCHEMA)
    result = Whitening.fit(df).transform(df)
    assert [len(row.whitened) for row in result.collect()] == [rank] * len(vectors)
    assert identity_error(result, rank) < 1e-12


def test_tied_variances_yield_identity_covariance(spark):
    df = table(
        spark,
        list(enumerate([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])),
        VECTORS_SCHEMA,
    )
    model = Whitening.fit(df)
    assert (
        model.explained == [0.5, 0.5] and identity_error(model.transform(df), 2) < 1e-12
    )
