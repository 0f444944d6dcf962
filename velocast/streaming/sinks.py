"""Exactly-once micro-batch output.

Structured Streaming re-runs a micro-batch after a failure with the same
batch id and the same input.  Writing each batch to its own folder named by
that id, with overwrite, makes the re-run replace the earlier attempt instead
of adding to it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

BATCH_COLUMN = "batch_id"


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COLUMN}={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))
