import random

import pytest

from sparkloom.operators.matrix import matrix_multiply, multiply_blocks
from sparkloom.plans import matrix as P
from sparkloom.plans.dense import matrix_multiply_blocks
from tests.conftest import assert_matches_sql, data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_matches_sql(spark, scale):
    base = data_dir(scale)
    assert_matches_sql(P.matrix_multiply(spark, base), P.MATRIX_MULTIPLY_SQL, base)


def _m(spark, rows):
    return spark.createDataFrame([(i, j, v) for i, r in enumerate(rows) for j, v in enumerate(r)
                                  if v is not None], "i bigint, j bigint, v bigint")


def test_two_by_two(spark):
    c = matrix_multiply(_m(spark, [[1, 2], [3, 4]]), _m(spark, [[5, 6], [7, 8]]))
    assert sorted((r.i, r.j, r.v) for r in c.collect()) == [(0, 0, 19), (0, 1, 22),
                                                            (1, 0, 43), (1, 1, 50)]


def test_identity_and_shuffled_path(spark):
    a = _m(spark, [[1, None, 3], [0, 5, None]])
    ident = _m(spark, [[1, None, None], [None, 1, None], [None, None, 1]])
    for rows in (5_000_000, 0):  # broadcast and shuffled join
        got = sorted((r.i, r.j, r.v) for r in matrix_multiply(a, ident, rows).collect())
        assert got == sorted((r.i, r.j, r.v) for r in a.collect())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_blocks_match_sql(spark, scale):
    assert_matches_sql(matrix_multiply_blocks(spark, data_dir(scale)), P.MATRIX_MULTIPLY_SQL, data_dir(scale))


@pytest.mark.parametrize("side", [1, 3, 256])
def test_blocks_of_any_size_equal_single_products(spark, side):
    rng = random.Random(side)
    make = lambda: spark.createDataFrame([(i, j, rng.choice([-1, 1, 2**30])) for i in range(-4, 7) for j in range(-4, 7)
                                          if rng.random() < 0.4], "i bigint, j bigint, v bigint")
    a, b = make(), make()
    assert sorted(multiply_blocks(a, b, side).collect()) == sorted(matrix_multiply(a, b).collect())


def test_blocks_never_overflow_silently(spark):
    exact = multiply_blocks(_m(spark, [[2**31, 2**31]]), _m(spark, [[2**31], [2**31 - 1]]))
    assert exact.first().v == 2**31 * (2**32 - 1)
    with pytest.raises(Exception, match="OverflowError"):
        multiply_blocks(_m(spark, [[2**32]]), _m(spark, [[2**32]])).collect()
