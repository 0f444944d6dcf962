"""Removal of boilerplate lines that many sites share.

A HyperLogLog sketch per line hash estimates on how many distinct sites a line
stands. Sketches merge in the aggregation, so no task gathers a line's
occurrences. Lines near the threshold are counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.batches import broadcast_if_small, written

#: Sites from which on a line is boilerplate.
MIN_SITES = 8
#: Lines of up to this many words repeat by chance, the more so the larger the
#: corpus. They must also stand on this share of all sites and, as few large
#: sites soon hold every short line, in this share of all documents.
SHORT_WORDS, SHORT_SITES, SHORT_DOCUMENTS = 3, 0.1, 0.005
#: Size of the sketches (2**n registers), and how far from the threshold, as a
#: share of it, an estimate counts as uncertain: over four standard errors.
SKETCH_BITS, UNCERTAIN = 10, 0.15
#: Widespread lines with this many words together in a document are a passage
#: rather than boilerplate. One document keeps them. A single line as long
#: doesn't repeat by chance, so it is widespread from fewer sites on.
PASSAGE_WORDS, PASSAGE_SITES = 50, 2


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def n_words(line: Column) -> Column:
    """Words of a trimmed line. Scripts without spaces count by bytes. The
    pattern is slow, so only lines with other gaps than single spaces need it."""
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    words = F.when(line.contains("  ") | line.contains("\t"), F.regexp_count(line, F.lit(r"\S+"))).otherwise(spaces + 1)
    return F.greatest(words, F.floor(F.octet_length(line) / 12).cast("int"))


def widespread_lines(lines: DataFrame, min_sites: int, n_sites: int, n_docs: int) -> DataFrame:
    """``line`` hashes that stand on at least ``min_sites`` distinct sites, long
    ones on ``PASSAGE_SITES``, and short ones on their share of all ``n_sites``
    and ``n_docs`` too.

    These are mostly few. They then go to the lines, so that the occurrences
    of a very common line stay spread over the tasks that read them.
    """
    short = F.col("words") <= SHORT_WORDS
    least = F.when(short, max(min_sites, math.ceil(SHORT_SITES * n_sites))).when(
        F.col("words") >= PASSAGE_WORDS, min(min_sites, PASSAGE_SITES)).otherwise(min_sites)
    least_docs = F.when(short, math.ceil(SHORT_DOCUMENTS * n_docs)).otherwise(0)
    spread = (lines.groupBy("line").agg(F.count("*").alias("n"), F.max("words").alias("words"),
                                        F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"))
              .withColumn("least", least)
              .where(F.col("n") >= F.greatest("least", least_docs))  # a line has no more sites than documents
              .select("line", "least", F.hll_sketch_estimate("sketch").alias("sites")))
    spread = written(spread, "line-spread")
    near = F.abs(F.col("sites") - F.col("least")) <= F.greatest(F.lit(1.0), UNCERTAIN * F.col("least"))
    exact = (lines.select("line", "site").join(broadcast_if_small(spread.where(near).select("line", "least")), "line")
             .distinct().groupBy("line", "least").agg(F.count("site").alias("sites")))
    return broadcast_if_small(written(
        spread.where(~near).union(exact).where(F.col("sites") >= F.col("least")).select("line"), "widespread-lines"))


def kept_passages(found: DataFrame) -> DataFrame:
    """``passage``: the widespread lines that ``doc`` keeps for all documents.

    A document without other lines goes first, as it stays whole anyway, then
    the one with the smallest id.
    """
    has_own = F.col("n_lines") > F.size("line hashes")
    return (found.where(F.col("words") >= PASSAGE_WORDS)
            .select(F.struct(has_own.alias("has_own"), "doc").alias("keeper"), F.explode("line hashes").alias("line"))
            .groupBy("line").agg(F.min("keeper").alias("keeper"))
            .groupBy(F.col("keeper.doc").alias("doc")).agg(F.collect_set("line").alias("passage")))


def remove_boilerplate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source",
                       min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without the lines that stand on ``min_sites`` or more sites
    (short and long ones: see ``SHORT_WORDS`` and ``PASSAGE_SITES``), plus ``n_removed``, the number of lines
    removed.

    Lines are compared without spaces at their ends; blank ones stay. A
    document without other lines is left whole, for document-level removal. Of
    the documents in which such lines make up a passage (see
    ``PASSAGE_WORDS``), one keeps them, so that no text is lost. Null texts and
    rows without an id are left as they are. Rows that repeat an id share their
    lines. A column ``n_chars`` follows the text.
    """
    value = F.col(f"`{text}`")
    distinct = F.array_distinct(F.filter(F.transform(F.split(value, "\n"), lambda x: F.trim(x)), lambda x: x != ""))
    lines = (docs.where(value.isNotNull())
             .select(F.col(f"`{doc_id}`").alias("doc"), F.col(f"`{site}`").alias("site"), distinct.alias("lines"))
             .select("doc", "site", "lines", F.size("lines").alias("n_lines"))
             .select("doc", "site", "n_lines", F.explode("lines").alias("text"))
             .select("doc", "site", "n_lines", line_hash(F.col("text")).alias("line"), n_words(F.col("text")).alias("words")))
    totals = docs.agg(F.approx_count_distinct(f"`{site}`"), F.count("*")).first()
    found = written(lines.where(F.col("doc").isNotNull())
                    .join(widespread_lines(lines.select("line", "site", "words"), min_sites, *totals), "line")
                    .groupBy("doc").agg(F.collect_set("line").alias("line hashes"), F.sum("words").alias("words"),
                                        F.max("n_lines").alias("n_lines")), "found-lines")
    removed = F.array_except("line hashes", F.coalesce("passage", F.array().cast("array<long>")))
    found = found.join(kept_passages(found), "doc", "left").select("doc", "line hashes", removed.alias("removed lines"))
    parts = F.split(value, "\n")
    own = F.exists(parts, lambda x: (F.trim(x) != "") & ~F.array_contains("line hashes", line_hash(x)))
    kept = F.filter(parts, lambda x: ~F.array_contains("removed lines", line_hash(x)) | (F.trim(x) == ""))
    joined = (docs.drop("n_removed").join(found, F.col(f"`{doc_id}`") == F.col("doc"), "left")
              .withColumn("kept lines", F.when(F.col("doc").isNotNull() & own, kept)))
    changed = F.col("kept lines").isNotNull()
    new = {text: F.when(changed, F.array_join("kept lines", "\n")).otherwise(value),
           "n_removed": F.when(changed, F.size(parts) - F.size("kept lines")).otherwise(0)}
    out = joined.withColumns(new).drop("doc", "line hashes", "removed lines", "kept lines")
    return out.withColumn("n_chars", F.length(text).cast(out.schema["n_chars"].dataType)) if "n_chars" in out.columns else out
