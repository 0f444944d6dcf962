"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents, in shuffled order, through a queue that
serves all sources at once, each at a rate proportional to its target. A
document's virtual finish time is the number of its source's words up to its
end, divided by the target. The mix is the start of the queue in order of
finish time, as far as the budget goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.batches import broadcast_if_small, written
from velocast.llm.running import in_ranges, running_sums


def n_words(text: str) -> Column:
    """Runs of characters without white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget: float, most_repeats: int) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    Targets are proportional to the weights and add up to ``budget``, but none
    exceeds ``most_repeats`` times its source's size: what is too much there
    goes to the others by weight. A source without a positive weight gets 0.
    """
    most = F.col("source_size") * F.lit(float(most_repeats))
    weighted = sources.where("weight > 0").withColumns({"most": most, "full_at": most / F.col("weight")})
    # In order of the words per weight at which a source is full, the sources
    # before the first one that the rest of the budget can't fill are full.
    ranged = in_ranges(weighted, "full_at", "source", name="mix-targets")
    all_weights = F.lit(ranged.agg(F.sum("weight")).first()[0])
    level = ((F.lit(float(budget)) - F.col("full_before"))
             / F.nullif(all_weights - F.col("weight_before"), F.lit(0)))
    open_sources = (running_sums(ranged, [], ["full_at", "source"], full_before="most", weight_before="weight")
                    .withColumn("level", level).where("level <= full_at"))
    found = open_sources.agg(F.min_by("level", F.struct("full_at", "source"))).first()[0]
    share = most if found is None else F.least(most, F.col("weight") * F.lit(found))
    return sources.withColumn("target", F.when(F.col("weight") > 0, share).otherwise(F.lit(0.0)))


def mix(docs: DataFrame, weights: DataFrame, budget_share: float = 1.0, most_repeats: int = 2,
        doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    ``weights`` has one row per ``source`` (null for documents without one)
    with its ``weight``. The mix has ``budget_share`` times the words of all
    documents. One row per document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words wanted from its source), ``taken``, and
    ``finish``, the virtual time at which its first pass ends: sorted by it,
    the documents stand in the order of the mix.

    A source with a target above its size is sent again, up to
    ``most_repeats`` times: ``taken`` counts repeats. The document that is being
    sent when a source reaches its target is cut there; its first words are
    taken. A null or empty text has no words and is never taken, nor is a
    document of a source without a weight. Repeated rows count one by one. The
    shuffled order comes from a hash of id and text, so reruns agree.
    """
    rows = written(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source"),
                               n_words(text).alias("size"),
                               F.xxhash64(f"`{doc_id}`", f"`{text}`").alias("shuffled"))
                   .withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    weight = weights.select(F.col("source").alias("weighted_source"), F.col("weight").cast("double").alias("weight"))
    sources = written(rows.groupBy("source").agg(F.sum("size").alias("source_size")).join(
        weight, F.col("source").eqNullSafe(F.col("weighted_source")), "left").drop("weighted_source"), "mix-sources")
    budget = int((sources.agg(F.sum("source_size")).first()[0] or 0) * budget_share)
    targets = written(source_targets(sources, budget, most_repeats), "mix-targets").withColumnRenamed("source", "of")

    order = ["shuffled", "doc_id", "size", "row"]
    ranged = in_ranges(rows, "source", *order, name="mix-order")
    sent = written(running_sums(ranged, ["source"], order, before="size")
                   .join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("of"))).drop("of", "range_no"),
                   "mix-queue")
    begin = F.col("pass") * F.col("source_size") + F.col("before")

    def packet(start: str, end: str) -> Column:
        return F.struct(F.col(start).alias("start"), F.col(end).alias("end"))

    packets = (sent.where("size > 0 AND target > 0")
               .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
               .withColumns({"begin": begin, "end": begin + F.col("size"), "cut": F.floor("target")})
               # Two packets where the target lies within the document.
               .select("row", "source", "target", F.explode(
                   F.when((F.col("begin") < F.col("cut")) & (F.col("cut") < F.col("end")),
                          F.array(packet("begin", "cut"), packet("cut", "end")))
                   .otherwise(F.array(packet("begin", "end")))).alias("packet"))
               .select("row", "source", "packet.end", (F.col("packet.end") / F.col("target")).alias("finish"),
                       (F.col("packet.end") - F.col("packet.start")).alias("words")))
    queue = running_sums(in_ranges(packets, "finish", "source", "end", name="mix-packets"), [],
                         ["finish", "source", "end"], served="words")
    taken = (queue.where(F.col("served") < budget)
             .groupBy("row").agg(F.sum(F.least("words", F.lit(budget) - F.col("served"))).alias("taken")))
    return sent.join(taken, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.when(F.col("target") > 0, (F.col("before") + F.col("size")) / F.col("target")).alias("finish"))
