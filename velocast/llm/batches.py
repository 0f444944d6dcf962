"""Running a function over Arrow batches while keeping other columns, and
small helpers shared by the text operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from velocast.session import checkpoint_dir

#: Texts handed to a function together hold about this many bytes.
SLICE_BYTES = 200_000
#: Up to this many narrow rows (ids, hashes) are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 300_000
#: Bytes of a written row group, which a task holds in memory.
ROW_GROUP_BYTES = 32 * 2 ** 20


#: What this Python worker keeps for its next tasks, and what earlier ones kept.
_kept: dict[str, object] = {}
_former: dict[str, object] = {}


def kept_in_worker(key: str, make: Callable[[], object]):
    """The worker's object of this name, made where there is none. A task that
    doesn't ask for it again lets go of it, so that memory doesn't pile up."""
    if key not in _kept:
        _kept[key] = _former.pop(key) if key in _former else make()
    return _kept[key]


def started(start: Callable[[], Callable]) -> Callable:
    """``start()`` at the beginning of a task (see ``kept_in_worker``)."""
    _former.update(_kept)
    _kept.clear()
    function = start()
    _former.clear()
    pa.default_memory_pool().release_unused()  # of the worker's earlier tasks
    return function


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``SLICE_BYTES`` bytes, so that the memory
    of one call does not depend on the size of an Arrow batch."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin, done = 0, 0
    while begin < len(texts):
        end = min(len(texts), int(np.searchsorted(ends, done + SLICE_BYTES)) + 1)
        yield begin, end
        begin, done = end, ends[end - 1]


def map_texts(df: DataFrame, text: str, fields: list[T.StructField],
              start: Callable[[], Callable], keep: list[str] | None = None,
              also: tuple[str, ...] = (), expand: bool = False) -> DataFrame:
    """Add ``fields``, computed from the text column on the executors.

    ``start()`` runs once per task and returns a function that takes a list of
    texts, and a list for each column of ``also``, and returns one list per
    field. With ``expand`` it returns first a list of row numbers: each output
    row repeats the kept columns of that input row. ``keep`` names the columns
    that stay (all by default). A kept column that has the name of a new field
    is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    # Inputs travel under positions, so names cannot clash.
    sent = df.select(*(F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(kept)),
                     F.col(f"`{text}`").alias("t"),
                     *(F.col(f"`{c}`").alias(f"a{i}") for i, c in enumerate(also)))
    types = [to_arrow_type(f.dataType) for f in fields]
    names = [f"k{i}" for i in range(len(kept))] + [f"n{i}" for i in range(len(fields))]
    schema = T.StructType([T.StructField(f"k{i}", df.schema[c].dataType) for i, c in enumerate(kept)]
                          + [T.StructField(f"n{i}", f.dataType) for i, f in enumerate(fields)])
    n_kept, n_also = len(kept), len(also)

    def run(batches):
        function = started(start)
        for batch in batches:
            for a, b in text_slices(batch.column(n_kept)):
                rows = batch.slice(a, b - a)
                out = list(function(*(rows.column(n_kept + i).to_pylist() for i in range(1 + n_also))))
                stay = [rows.column(i) for i in range(n_kept)]
                if expand:  # repeats the kept columns only, never the texts
                    places = pa.array(out.pop(0), pa.int64())
                    stay = [column.take(places) for column in stay]
                yield pa.RecordBatch.from_arrays(
                    stay
                    + [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(out, types)], names)

    return sent.mapInArrow(run, schema).toDF(*kept, *(f.name for f in fields))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder in the session's shared
    checkpoint folder and read again: it survives lost executors, and later
    reads take only the columns they need."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, a written table of narrow rows, marked for a broadcast if it has few."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def id_bucket(id_column: str, buckets: int) -> Column:
    """CRC-32 of the id as text, modulo ``buckets``: a fixed split of documents."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % buckets


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def hashed_share(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by the hash of ``key``; all of
    them if there are no more. The choice doesn't depend on partitioning."""
    parts = 1_000_000
    share = parts * rows // max(1, df.count())
    return df if share >= parts else df.where(F.pmod(F.xxhash64(key), F.lit(parts)) < share)
