"""Ordinary least squares regression on integer columns, computed in a single aggregation."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> Column:
    """Regress `target_col` on 32-bit integer `feature_cols` and an intercept, and return the prediction column.

    Spark sums the products exactly and the normal equations are solved with rational arithmetic. The fit is
    therefore independent of partitioning and numerically stable with collinear features or extreme outliers.
    """
    terms = ["1", *feature_cols]
    sum_exprs = [
        f"sum(CAST(bigint({a}) * {b} AS decimal(28, 0)))"
        for a in terms
        for b in (*terms, target_col)
    ]
    sums = [
        Fraction(value or 0)
        for value in df.selectExpr(f"array({', '.join(sum_exprs)})").first()[0]
    ]
    width = len(terms) + 1
    weights = _solve_normal_equations(
        [sums[start : start + width] for start in range(0, len(sums), width)]
    )
    return sum(F.expr(term) * float(weight) for term, weight in zip(terms, weights))


def _solve_normal_equations(matrix: list[list[Fraction]]) -> list[Fraction]:
    """Solve an augmented matrix by Gauss-Jordan elimination. Terms collinear with earlier ones get weight 0."""
    for pivot, pivot_row in enumerate(matrix):
        if not pivot_row[pivot]:
            continue
        for row in matrix:
            if row is not pivot_row:
                factor = row[pivot] / pivot_row[pivot]
                row[:] = [
                    value - factor * pivot_value
                    for value, pivot_value in zip(row, pivot_row)
                ]
    return [
        row[-1] / row[index] if row[index] else Fraction(0)
        for index, row in enumerate(matrix)
    ]
