"""Shared helpers: Arrow text functions, row selection, and the store for intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.sources.storage import stored as saved


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    text_col: str,
    added: str,
    function: Callable[[list[str | None]], list[pa.Array]],
) -> DataFrame:
    """The `keep` columns of every row with columns computed from its whole text.

    `added` is the DDL of the new columns; `function` takes a list of texts and
    returns one Arrow array per new column, in order.  Rows are worked on in groups
    of at most 500, so that memory follows the texts and not the batch.
    """
    source = docs.select(*[F.col(c) for c in keep], F.col(text_col).cast("string").alias("_text_"))
    kept_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    schema = f"{kept_ddl}, {added}" if keep else added

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                arrays = part.columns[:-1] + function(part.column(part.num_columns - 1).to_pylist())
                names = names or [f"c{i}" for i in range(len(arrays))]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    plain = source.toDF(*[f"c{i}" for i in range(len(source.columns) - 1)], "_text_")
    renamed = _numbered(schema, source.sparkSession)
    return plain.mapInArrow(run, renamed[0]).toDF(*renamed[1])


def _numbered(ddl: str, spark: SparkSession) -> tuple[str, list[str]]:
    from pyspark.sql.types import StructType

    fields = StructType.fromDDL(ddl).fields
    return ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(fields)), [f.name for f in fields]


def row_key(*columns: str | Column) -> list[Column]:
    """Two 64-bit hashes that identify a row by `columns`; never null."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return [F.xxhash64(*cols).alias("_row_key_1_"), F.xxhash64(F.lit(1), *reversed(cols)).alias("_row_key_2_")]


KEY_NAMES = ["_row_key_1_", "_row_key_2_"]


def rows_with_keys(docs: DataFrame, keys: DataFrame, columns: Sequence[str], one_each: bool = False) -> DataFrame:
    """The rows of `docs` whose `row_key` over `columns` is among `keys`.

    With `one_each`, rows equal in those columns are reduced to one of them.
    """
    marked = docs.select("*", *row_key(*columns)).join(keys.select(*KEY_NAMES).distinct(), KEY_NAMES, "left_semi")
    if one_each:
        order = Window.partitionBy(*KEY_NAMES).orderBy(F.lit(0))
        marked = marked.withColumn("_row_number_", F.row_number().over(order)).where("_row_number_ = 1")
    return marked.select(*[F.col(f"`{c}`") for c in docs.columns])
