"""Vector checks and distances as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.schemas import DIM

_INF = float("inf")


def is_valid_vector(col: Column | str, dim: int = DIM) -> Column:
    """True when the vector is non-null, has `dim` elements and all are finite.

    Spark orders NaN above +inf, so the two range tests also reject NaN.
    """
    v = F.col(col) if isinstance(col, str) else col
    finite = F.forall(v, lambda x: x.isNotNull() & (x > F.lit(-_INF)) & (x < F.lit(_INF)))
    return F.coalesce(v.isNotNull() & (F.size(v) == F.lit(dim)) & finite, F.lit(False))


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum of squared element differences, computed in double from the float values."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    diffs = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, d: acc + d)
