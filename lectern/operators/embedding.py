"""Batch embedding of a text column on the executors.

The embedder is built once per task from a picklable factory and called on
Arrow batches, never per row.  Chunks and questions go through the same
function, so both sides of a search use the same model and method.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.embedders import hash_embedder_factory


def _embed_udf(factory):
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for texts in batches:
            values = texts.tolist()
            present = [i for i, t in enumerate(values) if t is not None and t == t]
            out: list = [None] * len(values)
            if present:
                vecs = np.asarray(model.embed([values[i] for i in present]), dtype=np.float32)
                for row, i in enumerate(present):
                    out[i] = vecs[row]
            yield pd.Series(out, dtype=object)

    return embed


def embed_column(df: DataFrame, input_col: str, output_col: str, embedder_factory=None) -> DataFrame:
    """Add `output_col`, the embedding of `input_col` as given (no prefix); null text gives null."""
    factory = embedder_factory or hash_embedder_factory()
    return df.withColumn(output_col, _embed_udf(factory)(F.col(input_col)))
