"""Quality rules in a short-circuit cascade.

Every rule rejects documents by a condition on counts of their text. On a
sample, each rule's cost and the share it rejects are measured. The rules then
run in order of rejection per cost, and a document leaves at the first rule
that rejects it. Everything is a column expression.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.batches import hashed_share, written

#: Documents on which the rules are measured.
SAMPLE_ROWS = 2000
WHITE_SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
#: Characters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def rules(text: str = "text") -> dict[str, Column]:
    """Conditions under which a document is rejected, on the columns of ``with_counts``."""
    words = F.col("n_words")
    return {
        "symbols": F.col("n_symbols") > 0.1 * words,
        "repeated lines": F.col("n_dup_lines") > 0.4 * F.size(F.split(text, "\n")),
        # The length between spaces says nothing about a text that is mostly written without them.
        "word length": ~F.col("word_chars").between(2.5 * words, 12 * words)
        & (F.length(F.regexp_replace(text, UNSPACED, "")) > F.length(text) - 0.5 * F.col("word_chars")),
        # Many scripts write vowels as marks on letters.
        "few letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]", "")) < 0.6 * F.col("word_chars"),
        "few different words": F.size(F.array_distinct(F.split(F.lower(text), r"\s+"))) < 0.1 * words,
    }


def too_short_or_repetitive() -> Column:
    """The basic condition: under 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``SYMBOLS``), ``n_dup_lines`` (lines with a word that equal
    an earlier one) and ``n_repeat_words`` (words in three-word windows that
    occur twice or more). Words are runs without white space; a null text has none.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: F.translate(x, WHITE_SPACE, "") != "")
    counted = docs.withColumns({
        "words": F.regexp_extract_all(value, F.lit(r"[^ \t-\r]+"), F.lit(0)),
        "word_chars": F.length(F.translate(value, WHITE_SPACE, "")).cast("long"),
        "n_symbols": (F.length(value) - F.length(F.translate(value, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }).withColumn("n_words", F.size("words").cast("long"))
    # A window's hash and its place share one number: the place has just the
    # bits it needs. Sorted, equal windows are neighbours. As long texts leave the
    # hash fewer bits, neighbours with equal ones are compared by their words.
    place_bits = F.length(F.bin("n_words")).cast("int")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0)))
    windows = counted.withColumn("bits", place_bits).withColumn("windows", F.when(F.col("n_words") >= 3, F.array_sort(
        F.transform(starts, lambda i: F.call_function("shiftleft", F.xxhash64(
            F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)), F.col("bits")).bitwiseOR(i.cast("long"))))))

    def place(x: Column) -> Column:
        return x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)

    def same(a: Column, b: Column) -> Column:
        def window(x: Column) -> Column:
            return F.slice("words", place(x).cast("int") + 1, 3)

        return (F.call_function("shiftright", a.bitwiseXOR(b), F.col("bits")) == 0) & (window(a) == window(b))

    repeated = windows.withColumn("repeated", F.filter("windows", lambda x, k: F.coalesce(
        same(x, F.get("windows", k - 1)), F.lit(False)) | F.coalesce(same(x, F.get("windows", k + 1)), F.lit(False))))
    places = repeated.withColumn("repeated", F.transform("repeated", place))
    covered = F.array_distinct(F.concat("repeated", F.transform("repeated", lambda x: x + 1),
                                        F.transform("repeated", lambda x: x + 2)))
    return (places.withColumn("n_repeat_words", F.coalesce(F.when(F.size("repeated") > 0, F.size(covered)),
                                                           F.lit(0)).cast("long"))
            .drop("words", "bits", "windows", "repeated"))


def measured_order(counted: DataFrame, conditions: dict[str, Column], key: str,
                   sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejected share per second on a sample, best first."""
    sample = written(hashed_share(counted, key, sample_rows), "rule-sample")

    def run(condition: Column) -> int:
        return sample.agg(F.count_if(condition)).first()[0]

    run(F.lit(True))
    worth = {}
    for name, condition in conditions.items():
        begin = time.perf_counter()
        rejected = run(condition)
        worth[name] = rejected / (time.perf_counter() - begin)
    return sorted(worth, key=lambda name: -worth[name])


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the counts of ``with_counts``, ``base_failed``
    (see ``too_short_or_repetitive``) and ``kept``.

    Later rules are only evaluated for documents that passed the earlier ones.
    Whether a document is kept doesn't depend on their order. A null or empty
    text fails the basic condition.
    """
    counted = with_counts(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")))
    conditions = rules()
    order = measured_order(counted, conditions, "doc_id")
    verdict = F.when(too_short_or_repetitive(), False)
    for name in order:
        verdict = verdict.when(conditions[name], False)
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          too_short_or_repetitive().alias("base_failed"), verdict.otherwise(True).alias("kept"))
