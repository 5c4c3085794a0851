"""Column expressions for scoring: vector validity, first-maximum argmax and stable cross-entropy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def valid_vector(col, dim: int) -> Column:
    """True where the array is not null, holds exactly ``dim`` values and every value is finite."""
    c = _c(col)
    finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(c.isNotNull() & (F.size(c) == F.lit(dim)) & finite, F.lit(False))


def argmax_first(logits) -> Column:
    """0-based index of the largest value; ties go to the lowest index."""
    z = _c(logits)
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def cross_entropy(logits, label_index) -> Column:
    """``m + ln(sum(exp(z - m))) - z[y]`` with ``m = max(z)``: never overflows, even for huge logits."""
    z = _c(logits)
    m = F.array_max(z)
    sum_exp = F.aggregate(z, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - m))
    return m + F.log(sum_exp) - F.element_at(z, _c(label_index) + 1)
