"""Joins that stay spread out when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16
"""Groups that the rows of one key are dealt over."""


def join_per_key(
    rows: DataFrame, per_key: DataFrame, keys: list[str], spread_by: str, how: str = "inner", parts: int = PARTS
) -> DataFrame:
    """Join `rows` to a small table with one row per key.

    The rows of a key are dealt over `parts` groups by a hash of `spread_by`, and each
    group gets its own copy of the key's row, so no task receives all rows of a key.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    copies = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [*keys, "_part"], how).drop("_part")
