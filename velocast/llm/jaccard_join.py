"""Near-duplicate documents: exact Jaccard joins of word shingles.

Documents with equal shingle sets form one class, and only one document of a
class is compared. Pairs of min-hashes bring similar documents together in
blocks, small enough for one task each, where a signature tree finds and
checks the links.

Links join documents into components. A first pass takes a few blocks of each
document and connects most copies. The second takes all blocks that still hold
more than one component, so large groups of copies are not compared pair by
pair. A block too large for one task is split so that every pair of documents
from different components still meets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.batches import broadcast_if_small, map_texts, written
from velocast.llm.components import connected_components
from velocast.llm.shingles import mix, powers, shingle_sets
from velocast.llm.signature_tree import connect

SHINGLE_WORDS, PERCENT = 5, 75
#: Blocks of a document. Two documents of similarity s share no block with
#: probability (1 - s * s) ** BLOCKS: 2 in a thousand million at 0.75.
BLOCKS, FIRST_BLOCKS = 24, 2
#: Documents compared in one task come in two lots of about this size at most.
LOT = 1000


def block_keys(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Keys of each set's blocks: hashes of two of its min-hashes."""
    filled = [s for s in sets if len(s)]
    if not filled:
        return [np.empty(0, np.int64)] * len(sets)
    values = np.concatenate(filled)
    firsts = np.cumsum([0, *map(len, filled[:-1])])
    multipliers = mix(np.arange(1, 2 * BLOCKS + 1, dtype=np.uint64)) | np.uint64(1)
    least = [np.minimum.reduceat(values * m, firsts) for m in multipliers]
    keys = np.array([mix(least[2 * i] * powers(3, 2)[1] + mix(least[2 * i + 1]) + np.uint64(i))
                     for i in range(BLOCKS)]).view(np.int64).T
    rows = iter(keys)
    return [next(rows) if len(s) else np.empty(0, np.int64) for s in sets]


def signatures(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets; a document
    without shingles has its own) and ``blocks``."""
    def start():
        def run(texts, ids):
            sets = shingle_sets(texts, width)
            keys = [hashlib.blake2b(s.tobytes() if len(s) else f"without words: {i}".encode(), digest_size=16).digest()
                    for s, i in zip(sets, ids)]
            return [len(s) for s in sets], keys, block_keys(sets)

        return run

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
              T.StructField("blocks", T.ArrayType(T.LongType()))]
    return map_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", fields, start,
                     keep=["doc_id"], also=("doc_id",))


def first_meetings(classes: DataFrame) -> DataFrame:
    """``doc``, ``component`` and ``tasks`` of documents that share one of
    their first blocks. A large block is dealt out by hash, each time otherwise."""
    rows = classes.select("doc", "component", F.explode(F.slice("blocks", 1, FIRST_BLOCKS)).alias("block"))
    shared = rows.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    lot = F.pmod(F.xxhash64("doc", "block"), F.ceil(F.col("n") / LOT))
    return gathered(rows.join(shared, "block").withColumn("tasks", F.array(F.xxhash64("block", lot))))


def further_meetings(classes: DataFrame) -> DataFrame:
    """``doc``, ``component`` and ``tasks`` of documents in blocks with two or
    more components, so that any two of different components share a task.

    The largest component of a block needs no comparison within itself. Its
    documents are dealt into lots, and the others, mostly few, go to each lot.
    """
    sizes = classes.groupBy("component").agg(F.count("*").alias("size"))
    rows = classes.join(sizes, "component").select("doc", "component", "size", F.explode("blocks").alias("block"))
    mixed = (rows.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.max(F.struct("size", "component")).alias("top"))
             .where("low <> high").select("block", F.col("top.component").alias("largest")))
    rows = rows.join(mixed, "block").withColumn("in_largest", F.col("component") == F.col("largest"))
    counts = rows.groupBy("block").agg(F.count_if("in_largest").alias("n_largest"),
                                       F.count_if(~F.col("in_largest")).alias("n_others"))

    def lots(n: Column) -> Column:
        return F.ceil(n / LOT)

    whole = F.col("n_largest") + F.col("n_others") <= 2 * LOT
    others, largest = lots(F.col("n_others")), lots(F.col("n_largest"))
    own = F.when(F.col("in_largest"), others + F.pmod(F.xxhash64("doc"), largest)).otherwise(
        F.pmod(F.xxhash64("doc"), others))
    partners = F.sequence(F.lit(0).cast("long"), F.when(F.col("in_largest"), others).otherwise(others + largest) - 1)
    tasks = F.when(whole, F.array(F.xxhash64("block"))).otherwise(
        F.transform(partners, lambda i: F.xxhash64("block", F.least(i, "own"), F.greatest(i, "own"))))
    return gathered(rows.join(counts, "block").withColumn("own", own).withColumn("tasks", tasks))


def gathered(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc", "component").agg(F.array_distinct(F.flatten(F.collect_list("tasks"))).alias("tasks"))


def links(docs: DataFrame, meetings: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` between components that hold similar documents."""
    meetings = broadcast_if_small(written(meetings, "meetings"))
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).join(meetings, "doc")

    def hash_sets():
        def run(values, tasks):
            sets = [s.tobytes() for s in shingle_sets(values, width)]
            rows = [i for i, t in enumerate(tasks) for _ in t]
            return rows, [t for own in tasks for t in own], [sets[i] for i in rows]

        return run

    dealt = map_texts(texts, "text", [T.StructField("task", T.LongType()), T.StructField("shingles", T.BinaryType())],
                      hash_sets, keep=["component"], also=("tasks",), expand=True)

    def join_blocks(batches):
        def edges(components, sets):
            groups = np.array(components, np.int64)
            linked = connect(groups, [np.frombuffer(s, np.uint64) for s in sets], percent)
            found = np.unique(np.stack([groups, linked])[:, groups != linked], axis=1)
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

        task, components, sets = None, [], []
        for batch in batches:  # sorted by task
            for t, c, s in zip(*(column.to_pylist() for column in batch.columns)):
                if t != task:
                    if len(sets) > 1:
                        yield edges(components, sets)
                    task, components, sets = t, [], []
                components.append(c)
                sets.append(s)
        if len(sets) > 1:
            yield edges(components, sets)

    return (dealt.select("task", "component", "shingles").repartition("task").sortWithinPartitions("task")
            .mapInArrow(join_blocks, "a long, b long"))


def relabelled(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """``classes`` with the components that the edges between them make."""
    merged = connected_components(edges).select(F.col("node").alias("component"), F.col("component").alias("into"))
    return classes.join(merged, "component", "left").withColumn("component", F.coalesce("into", "component")).drop("into")


def near_duplicate_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                              width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (size of its set of
    distinct ``width``-word shingles) and ``component_id`` (the smallest id
    reachable over links, its own included).

    Two documents are linked if the Jaccard similarity of their sets is at
    least ``percent`` hundredths. Words are in lower case (A-Z). A text with
    fewer words is one shingle. One without words, or null, is linked with
    nothing. Rows with one id count as one document; a null id stays null and
    unlinked.
    """
    found = written(signatures(docs, doc_id, text, width), "signatures")
    classes = (found.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
               .agg(F.min("doc_id").alias("doc"), F.any_value("blocks").alias("blocks")))
    # "set_doc" stands for the class while "component" changes.
    classes = written(classes.withColumn("component", F.col("doc")), "classes")
    classes = written(relabelled(classes, links(docs, first_meetings(classes), doc_id, text, width, percent)), "classes")
    classes = relabelled(classes, links(docs, further_meetings(classes), doc_id, text, width, percent))
    return (found.join(classes.select("set_key", "component"), "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")),
                                                       "doc_id").alias("component_id")))


def without_repeated_rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row for each id and text, null ones included. Only rows that repeat
    are shuffled."""
    # Digests of both, which are never null.
    key = F.md5(F.concat_ws(" ", F.coalesce(F.col(doc_id).cast("string"), F.lit("no id")),
                            F.coalesce(F.md5(F.col(text).cast("binary")), F.lit("no text"))).cast("binary"))
    repeated = written(docs.select(key.alias("row key")).groupBy("row key").count().where("count > 1").select("row key"),
                       "repeated-rows")
    if repeated.isEmpty():
        return docs
    keyed, repeated = docs.withColumn("row key", key), broadcast_if_small(repeated)
    return (keyed.join(repeated, "row key", "left_anti")
            .union(keyed.join(repeated, "row key", "left_semi").dropDuplicates(["row key"])).drop("row key"))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents but for those whose component has a smaller id. Of rows
    that repeat an id and text one stays, also of those without an id. An id
    that stands for different texts doesn't tell which of them is the copy, so
    all of them stay."""
    once = without_repeated_rows(docs, doc_id, text)
    unclear = once.groupBy(doc_id).count().where("count > 1").select(doc_id)
    copies = (near_duplicate_components(docs, doc_id, text).where("doc_id <> component_id")
              .select(F.col("doc_id").alias(doc_id)).join(unclear, doc_id, "left_anti"))
    return once.join(copies, doc_id, "left_anti")
