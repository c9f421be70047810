"""Numbering rows in order at any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.tables import saved


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds `place`, from 0 within the group, and `total`, the rows of the group.

    Rows are sorted by ranges, so that a group of any size is dealt over many tasks;
    only the number of each group's rows in each range is summed up in order.  Group
    columns must not be null.  The rows are read twice: pass in a stored table.
    """
    keys = [*group, *order]
    at = F.monotonically_increasing_id()
    ranged = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at_", at), "ranges")
    ranged = ranged.withColumn("_range_", F.shiftright("_at_", 33))
    runs = ranged.groupBy(*group, "_range_").agg(F.min("_at_").alias("_first_"), F.count("*").alias("_rows_"))
    same = Window.partitionBy(*(group or [F.lit(0)]))
    runs = runs.withColumns({
        "_before_": F.sum("_rows_").over(same.orderBy("_range_")) - F.col("_rows_"),
        "total": F.sum("_rows_").over(same),
    }).drop("_rows_")
    placed = ranged.join(runs, [*group, "_range_"]).withColumn("place", F.expr("_before_ + _at_ - _first_"))
    return placed.select(*rows.columns, "place", "total")
