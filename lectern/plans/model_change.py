"""Finishing a change of the embedding model that stopped partway."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.vectors import is_valid_vector
from lectern.operators.embedding import embed_column
from lectern.operators.upkeep import vectors_by_other_models
from lectern.operators.versions import latest_per_id
from lectern.schemas import DIM, HISTORY_COLUMNS
from lectern.sources.history import append_history, read_history
from lectern.sources.storage import stored


def renewed_rows(
    history: DataFrame, vector_log: DataFrame, new_model: str, run_ts: datetime, embedder_factory=None, dim: int = DIM
) -> DataFrame:
    """A new history row for every current chunk without a valid vector of `new_model`, and `reused`.

    A text that the new model has already embedded for another chunk takes that vector
    (`reused`); every other distinct text is embedded once.  Chunks without text give no row.
    """
    if run_ts.tzinfo is None:
        raise ValueError("run_ts must be timezone-aware")
    current = latest_per_id(history).where("id is not null and chunk is not null")
    done = F.coalesce(~F.col("other"), F.lit(False)) & is_valid_vector("embeddings", dim)
    judged = current.join(vectors_by_other_models(vector_log, new_model), "id", "left")
    judged = stored(judged.select("id", "chunk", "metadata", "embeddings", done.alias("done")), "judged-chunks")

    todo = judged.where("not done").drop("embeddings", "done")
    known = judged.where("done").groupBy("chunk").agg(F.min("embeddings").alias("embeddings"))
    new = todo.select("chunk").distinct().join(known, "chunk", "left_anti")
    vectors = known.withColumn("reused", F.lit(True)).unionByName(
        embed_column(new, "chunk", "embeddings", embedder_factory).withColumn("reused", F.lit(False))
    )
    stamped = todo.join(vectors, "chunk").withColumns(
        {
            "processed_at": F.lit(run_ts).cast("timestamp"),
            "processed_dt": F.lit(run_ts.astimezone(timezone.utc).strftime("%Y-%m-%d")),
        }
    )
    return stamped.select("id", "chunk", "metadata", "processed_at", "processed_dt", "embeddings", "reused")


def finish_model_change(
    spark, history_path: str, log_path: str, new_model: str, run_ts: datetime, embedder_factory=None
) -> DataFrame:
    """Append the renewed rows to the history and their vectors' model to the log; returns the rows.

    The log is written last: after a stop in between, the next run renews the same chunks again.
    """
    log = spark.read.parquet(log_path)
    rows = stored(renewed_rows(read_history(spark, history_path), log, new_model, run_ts, embedder_factory), "renewed-rows")
    append_history(rows.select(*HISTORY_COLUMNS), history_path)
    written = rows.select("id", F.lit(new_model).alias("model"), F.col("processed_at").alias("written_at"))
    written.write.mode("append").parquet(log_path)
    return rows
