"""Conversations as one tree of shared beginnings, built from double-array tries.

Every turn gets a key that stands for all turns up to it, so that equal
beginnings have equal keys wherever they are. Conversations are cut into
segments of bounded length, sorted by their turns, and dealt out by ranges. For
each shard, a trie over dense turn numbers is packed into two arrays, BASE and
CHECK. Its nodes carry the sums over the shard's segments. Nodes that several
shards share are merged by their keys.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.batches import written
from velocast.llm.running import in_ranges, running_sums
from velocast.llm.source_mix import n_words

#: Turns of a segment.
SEGMENT_TURNS = 16
FREE, ROOT = -1, 0


class DoubleArray:
    """A trie whose transitions lie in two arrays: from state s, symbol c leads to
    t = base[s] + c if check[t] is s. Symbols are small integers, from 0."""

    def __init__(self):
        self.base, self.check = np.zeros(1, np.int64), np.array([ROOT])
        self.search = 1

    def reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE))

    def place(self, offsets: np.ndarray) -> int:
        """A slot from which slots at all ``offsets`` are free. The search goes
        on where the last one ended, so that it never starts over."""
        tried = 64
        while True:
            self.reserve(self.search + tried + int(offsets[-1]))
            slots = self.search + np.flatnonzero(self.check[self.search:self.search + tried] == FREE)
            fits = slots[(self.check[slots[:, None] + offsets] == FREE).all(axis=1)]
            if len(fits):
                self.search = int(fits[0])
                return self.search
            self.search += tried

    def add(self, states: np.ndarray, symbols: np.ndarray) -> None:
        """Add transitions, sorted by state and symbol, to states that have none yet."""
        parents, begins, counts = np.unique(states, return_index=True, return_counts=True)
        several = counts > 1
        for parent, begin, count in zip(*(v[several].tolist() for v in (parents, begins, counts))):
            own = symbols[begin:begin + count]
            slot = self.place(own - own[0])
            self.base[parent] = slot - own[0]
            self.check[slot + own - own[0]] = parent
        # A single transition fits anywhere, so these fill the gaps.
        parents, begins = parents[~several], begins[~several]
        self.reserve(int((self.check != FREE).sum()) + len(parents))
        slots = np.flatnonzero(self.check == FREE)[:len(parents)]
        self.base[parents] = slots - symbols[begins]
        self.check[slots] = parents

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The states that the symbols lead to, FREE where there is no transition."""
        to = self.base[states] + symbols
        inside = (to > ROOT) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == states), to, FREE)


def dense_symbols(codes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Numbers from 0 for equal codes, in order of the level where each first
    occurs, so that the children of a node have close numbers."""
    order = np.argsort(levels, kind="stable")
    _, first, number = np.unique(codes[order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    symbols = np.empty(len(codes), np.int64)
    symbols[order] = rank[number]
    return symbols


def shard_nodes(codes: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level of the trie over sequences of codes: a place in ``codes``
    where each of its nodes occurs, and the node's number for each sequence that reaches it."""
    levels = np.arange(len(codes)) - np.repeat(begins, lengths)
    symbols = dense_symbols(codes, levels)
    trie, states, out = DoubleArray(), np.zeros(len(begins), np.int64), []
    for level in range(int(lengths.max(initial=0))):
        reach = np.flatnonzero(lengths > level)
        places = begins[reach] + level
        trie.add(*np.divmod(np.unique(states[reach] * len(codes) + symbols[places]), len(codes)))
        states[reach] = trie.step(states[reach], symbols[places])
        _, first, node = np.unique(states[reach], return_index=True, return_inverse=True)
        out.append((places[first], node, reach))
    return out


def node_sums(segments: DataFrame, **sums: Column | str) -> DataFrame:
    """Every node below the root, with the smallest ``conv_id`` and the given
    sums over the segments that pass it."""
    names = list(sums)
    distinct = segments.groupBy("anchor", "end1", "end2").agg(
        F.min("conv_id").alias("conv_id"), F.first("path").alias("path"), *(F.sum(c).alias(n) for n, c in sums.items()))
    shards = distinct.select("anchor", "path", "conv_id", *names).repartitionByRange("anchor", "path").sortWithinPartitions(
        "anchor", "path")

    def shard(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, paths, conv_id = batch.column(0).to_numpy(), batch.column(1), batch.column(2).to_numpy()
            code, key1, key2, words = (v.to_numpy() for v in paths.flatten().flatten())
            begins = paths.offsets.to_numpy()[:-1].astype(np.int64) - paths.offsets[0].as_py()
            lengths = paths.value_lengths().to_numpy().astype(np.int64)
            for level, (places, node, reach) in enumerate(shard_nodes(code, begins, lengths)):
                if level == 0:  # where the segments start: nodes of earlier segments
                    continue
                least = np.full(len(places), np.iinfo(np.int64).max)
                np.minimum.at(least, node, conv_id[reach])
                depth = np.zeros(len(places), np.int64)
                depth[node] = anchor[reach] + level
                out = [depth, key1[places], key2[places], key1[places - 1], key2[places - 1], words[places], least]
                for i in range(len(names)):
                    total = np.zeros(len(places), np.int64)
                    np.add.at(total, node, batch.column(3 + i).to_numpy()[reach])
                    out.append(total)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, out)), columns)

    columns = ["depth", "key1", "key2", "parent1", "parent2", "words", "conv_id", *names]
    return shards.mapInArrow(shard, ", ".join(f"{c} long" for c in columns)).groupBy("depth", "key1", "key2").agg(
        *(F.max(c).alias(c) for c in ("parent1", "parent2", "words")), F.min("conv_id").alias("conv_id"),
        *(F.sum(n).alias(n) for n in names))


def with_prefix_keys(turns: DataFrame) -> DataFrame:
    """Each turn's ``depth`` (from 1), 128-bit key of the turns up to it
    (``key1``, ``key2``) and of those before it (``parent1``, ``parent2``).

    A key sums the hashes of the turns with their places, so that conversations
    of any length can be summed in ranges."""
    order = ["turn", "code", "other_code"]
    placed = written(running_sums(in_ranges(turns, "conv_id", *order, name="turns"), ["conv_id"], order, before=F.lit(1))
                     .withColumn("depth", F.col("before") + 1), "turns")
    low = F.lit(2 ** 32 - 1)
    hashes = {"a": F.xxhash64("depth", "code", "other_code"), "b": F.xxhash64("other_code", "depth", "code")}
    parts = {f"{n}{i}": F.shiftrightunsigned(h, 32 * i).bitwiseAND(low) for n, h in hashes.items() for i in (0, 1)}
    placed = placed.withColumns(parts)
    summed = running_sums(placed, ["conv_id"], ["depth"], **{f"sum_{p}": p for p in parts})

    def key(name: str, own: bool) -> Column:
        high, rest = (F.col(f"sum_{name}{i}") + (F.col(f"{name}{i}") if own else F.lit(0)) for i in (1, 0))
        return F.shiftleft(high.bitwiseAND(low), 32).bitwiseOR(rest.bitwiseAND(low))

    return summed.select("conv_id", "depth", "code", "words", key("a", True).alias("key1"), key("b", True).alias("key2"),
                         key("a", False).alias("parent1"), key("b", False).alias("parent2"))


def in_segments(steps: DataFrame) -> DataFrame:
    """Conversations in segments: ``anchor`` (turns before it), ``path`` (the
    node it starts from and its own nodes) and the key of its last node."""
    own = F.sort_array(F.collect_list(F.struct("depth", "code", "key1", "key2", "words")))
    start = F.struct(F.col("start.parent1").alias("code"), F.col("start.parent1").alias("key1"),
                     F.col("start.parent2").alias("key2"), F.lit(0).cast("long").alias("words"))
    return (steps.groupBy("conv_id", (F.floor((F.col("depth") - 1) / SEGMENT_TURNS) * SEGMENT_TURNS).alias("anchor"))
            .agg(own.alias("own"), F.min(F.struct("depth", "parent1", "parent2")).alias("start"))
            .select("conv_id", "anchor", F.element_at("own", -1).alias("end"), F.concat(F.array(start), F.transform(
                "own", lambda t: F.struct(t["code"], t["key1"], t["key2"], t["words"]))).alias("path"))
            .select("conv_id", "anchor", "path", F.col("end.depth").alias("end_depth"), F.col("end.key1").alias("end1"),
                    F.col("end.key2").alias("end2")))


def id_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids that end there: ascending, joined by commas.

    The ids are sorted and joined in parallel. Only the hash itself has to read a
    node's ids one after the other; it holds one part at a time."""
    node = ["depth", "key1", "key2"]

    def join(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            ids = batch.column(3).to_pylist()
            begins = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1])
            parts = [",".join(map(str, ids[a:b])) for a, b in zip(begins, [*begins[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([*(pa.array(k[begins]) for k in keys), pa.array([ids[a] for a in begins]),
                                              pa.array(parts)], [*node, "first_id", "ids"])

    def digest(batches):
        current, sha = None, None
        for batch in batches:
            done = []
            for *key, part in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4))):
                if key == current:
                    sha.update(b",")
                else:
                    if current:
                        done.append((*current, sha.hexdigest()))
                    current, sha = key, hashlib.sha256()
                sha.update(part.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), [*node, "ends_sha256"])
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*current, sha.hexdigest())], [*node, "ends_sha256"])

    schema = "depth long, key1 long, key2 long"
    parts = (ends.select(*node, "conv_id").repartitionByRange(*node, "conv_id").sortWithinPartitions(*node, "conv_id")
             .mapInArrow(join, f"{schema}, first_id long, ids string"))
    return (parts.repartition(*node).sortWithinPartitions(*node, "first_id")
            .mapInArrow(digest, f"{schema}, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """The tree of all distinct beginnings of conversations.

    A node of depth d stands for a sequence of d turns (role and text); the
    root has none. Its members are the conversations that begin with it. One
    row per node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``
    (that of its parent, null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (words that need not be read again if every node of the
    subtree is read once for all its members) and ``ends_sha256`` (hash of
    the ids of the members that end there: ascending, joined by commas).

    Turns are ordered by ``turn``, null first; turns that share a number, by a
    hash of role and text. A null role or text counts as an empty one, and
    repeated rows as turns of their own. Rows without a conversation id take no part. ``conversations`` may
    name ids of conversations that may have no turns: those are members of
    the root. Without any conversation there is no node.
    """
    said = [F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role, text)]
    known = turns.where(F.col(f"`{conv_id}`").isNotNull())
    steps = with_prefix_keys(known.select(
        F.col(f"`{conv_id}`").cast("long").alias("conv_id"), F.col(f"`{turn}`").alias("turn"), F.xxhash64(*said).alias("code"),
        F.xxhash64(*reversed(said)).alias("other_code"), n_words(text).alias("words")))
    segments = written(in_segments(steps), "conversation-segments")
    end = F.struct(F.col("end_depth").alias("depth"), F.col("end1").alias("key1"), F.col("end2").alias("key2"))
    at_end = segments.select("conv_id", end.alias("end"))
    if conversations is not None:
        none = F.lit(0).cast("long")
        at_end = at_end.union(conversations.where(F.col(f"`{conv_id}`").isNotNull()).select(
            F.col(f"`{conv_id}`").cast("long"), F.struct(none.alias("depth"), none.alias("key1"), none.alias("key2"))))
    ends = written(at_end.groupBy("conv_id").agg(F.max("end").alias("end")).select("conv_id", "end.*"), "conversation-ends")

    node = ["depth", "key1", "key2"]
    zero = {c: F.lit(0).cast("long") for c in ("depth", "key1", "key2", "parent1", "parent2", "words")}
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").withColumns(zero)
    nodes = written(node_sums(segments, n_convs=F.lit(1)).unionByName(root), "prefix-nodes")
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent1").alias("key1"), F.col("parent2").alias("key2")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"),
                           F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    linked = (nodes.join(children, node, "left").join(parents, ["depth", "parent1", "parent2"], "left")
              .withColumns({"n_children": F.coalesce("n_children", F.lit(0)), "saved": (F.col("n_convs") - 1) * F.col("words")})
              .withColumn("leaf", (F.col("n_children") == 0).cast("long")))

    # A conversation owns the nodes of which it is the smallest member: the last part of its path, or nothing. So a
    # subtree's sum is what all members of its top own, less what the top's owner owns above it.
    ranged = in_ranges(linked, "conv_id", "depth", name="owned-nodes")
    owned = ranged.groupBy("conv_id").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    whole = owned.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("subtree")).withColumns(
        {c: zero[c] for c in node})
    below = node_sums(segments.join(owned, "conv_id"), leaves="leaves", subtree="saved").select(
        "leaves", "subtree", *node).union(whole)
    return (running_sums(ranged, ["conv_id"], ["depth"], above="saved").join(below, node)
            .join(id_digests(ends), node, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    (F.col("subtree") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
