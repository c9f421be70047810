"""Distinct counts over any period from one small summary per day.

A day's summary holds its number of rows and a sketch each of its chunk ids and source
files.  Sketches of several days merge into that of the whole period, in which a value
written on many days counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14
"""Sketches of 2^14 registers: a standard error below 1 %, and at most 16 KB each."""

DAY_SUMMARY = "processed_dt string, rows bigint, ids binary, sources binary"


def _sketch(value: Column) -> Column:
    # Hashed first, because sketches pass over empty texts.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def day_summaries(history: DataFrame) -> DataFrame:
    """One row per processed_dt: rows, and sketches of the distinct ids and sources."""
    return history.groupBy("processed_dt").agg(
        F.count("*").alias("rows"),
        _sketch(F.col("id")).alias("ids"),
        _sketch(F.col("metadata.source")).alias("sources"),
    )


def day_of(processed_dt: Column) -> Column:
    """The calendar date of a yyyy-MM-dd text; null for anything else."""
    return F.when(processed_dt.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), processed_dt.try_cast("date"))


def growth_by_period(summaries: DataFrame, spans: Sequence[int]) -> DataFrame:
    """For every summarised day and span, what was written in the `span` days that end with it.

    Columns: last_dt, span, rows (exact), approx_ids, approx_sources.  Days that are no
    dates are left out.
    """
    days = summaries.withColumn("_day", day_of(F.col("processed_dt"))).where("_day is not null")
    periods = days.select(F.col("processed_dt").alias("last_dt"), "_day", F.explode(F.lit(list(spans))).alias("span"))
    members = periods.select("last_dt", "span", F.explode(F.sequence(F.date_sub("_day", F.col("span") - 1), "_day")).alias("_day"))
    return (
        members.join(days, "_day")
        .groupBy("last_dt", "span")
        .agg(
            F.sum("rows").alias("rows"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_ids"),
            F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("approx_sources"),
        )
    )
