"""Packing documents into training sequences along a space-filling curve.

Each document's tokens are hashed into a vector, which a fixed projection
takes to a few dimensions. Its place on a Hilbert curve through that space is
its sort key, so documents with similar words become neighbours. The token
stream in that order is cut every ``length`` tokens: only the last sequence
can need padding.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.batches import map_texts, written
from velocast.llm.pretokens import IDS, whole_text_encoder

SEQUENCE_LENGTH = 1024
END_OF_TEXT = 0
#: Size of the hashed document vector, dimensions of the curve's space, and bits of each coordinate.
HASHED, DIMENSIONS, BITS = 256, 4, 8


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (rows of unsigned coordinates below 2**bits) on
    the Hilbert curve through the grid, by Skilling's transpose method."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):  # undo the rotations, coarse to fine
        low = (1 << level) - 1
        for i in range(dims):
            inverted = (x[i] >> level) & 1 == 1
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swapped)
            x[i] ^= swapped
    for i in range(1, dims):  # Gray code
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flips
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            index = index << 1 | (x[i] >> level) & 1
    return index


def curve_keys(ids: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents given by their token ids."""
    vectors = np.array([np.bincount((i.astype(np.uint64) * np.uint64(2654435761) >> np.uint64(7)) % HASHED,
                                    minlength=HASHED) for i in ids]) ** 0.5
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    projection = np.random.default_rng(0).standard_normal((HASHED, DIMENSIONS))
    # Coordinates of unit vectors under this projection lie within about 4 of 0.
    grid = np.clip((vectors @ projection + 4) * (2 ** BITS / 8), 0, 2 ** BITS - 1)
    return hilbert_index(grid, BITS)


def encode_for_packing(docs: DataFrame, tokenizer_path: str, doc_id: str, text: str) -> DataFrame:
    """Per document: ``packed`` ids (with the closing id), ``doc_tokens``, ``curve``."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    end = np.array([END_OF_TEXT], IDS)

    def start():
        encode = whole_text_encoder(definition)

        def run(texts):
            ids = [np.concatenate([encode(t), end]) for t in texts]
            # Two bytes an id, where all fit, halve what is stored and moved.
            small = [i.astype("<u2") if i.max() < 2 ** 16 else i for i in ids]
            return [i.tobytes() for i in small], [len(i) for i in ids], curve_keys(ids)

        return run

    return map_texts(docs, text, [T.StructField("packed", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
                                  T.StructField("curve", T.LongType())], start, keep=[doc_id])


def stream_offsets(encoded: DataFrame) -> DataFrame:
    """``row`` and ``stream_start``: tokens before each document in curve order.

    The order is cut into ranges. Each range has a running sum, and only one
    total per range meets in one task. Documents with equal keys are ordered
    by row number, so that ranges can split any number of them.
    """
    ranges = written(encoded.select("row", "curve", "doc_tokens").repartitionByRange("curve", "row")
                     .withColumn("range", F.spark_partition_id()), "packing-order")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    bases = ranges.groupBy("range").agg(F.sum("doc_tokens").alias("total")).select(
        "range", F.coalesce(F.sum("total").over(before.orderBy("range")), F.lit(0)).alias("base"))
    within = F.sum("doc_tokens").over(before.partitionBy("range").orderBy("curve", "row"))
    return (ranges.withColumn("within", F.coalesce(within, F.lit(0)))
            .join(F.broadcast(bases), "range")  # one row per partition
            .select("row", (F.col("base") + F.col("within")).alias("stream_start")))


def pack(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
         length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    One row per piece: ``start`` (the document's tokens before it),
    ``length``, ``ids`` (packed little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place there). Each
    document ends with the id 0. A null or empty text is that id alone.
    Repeated rows are packed as often as they occur.
    """
    encoded = written(encode_for_packing(docs, tokenizer_path, doc_id, text)
                      .withColumn("row", F.monotonically_increasing_id()), "packing-tokens")
    placed = encoded.join(stream_offsets(encoded), "row")

    def start():
        def run(packed, doc_tokens, stream_start):
            rows, out = [], [[], [], [], [], []]
            for i, (data, n, begin) in enumerate(zip(packed, doc_tokens, stream_start)):
                ids = np.frombuffer(data, f"<u{len(data) // n}").astype(IDS)
                cuts = [0, *range(length - begin % length, n, length), n]
                for a, b in zip(cuts, cuts[1:]):
                    sequence, offset = divmod(begin + a, length)
                    rows.append(i)
                    for column, value in zip(out, (a, b - a, ids[a:b].tobytes(), sequence, offset)):
                        column.append(value)
            return rows, *out

        return run

    fields = [T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
              T.StructField("ids", T.BinaryType()), T.StructField("sequence_id", T.LongType()),
              T.StructField("offset", T.LongType())]
    return map_texts(placed, "packed", fields, start, keep=[doc_id, "doc_tokens"],
                     also=("doc_tokens", "stream_start"), expand=True)
