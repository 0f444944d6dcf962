"""Language identification, word first.

A word seen in training scores each language by the word's log frequency
there. An unseen word is scored by its character n-grams, the longest size of
which any is known. A text's score is the mean over its words.
"""

from __future__ import annotations

import math
import re
import uuid
from array import array
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.batches import kept_in_worker, map_texts

UNDETERMINED = "und"
#: Character n-gram sizes, tried in this order for unseen words. Size 0 stands for whole words.
GRAM_SIZES = (4, 3, 2, 1)
#: Documents that a model is fitted on, how many of each language it takes at
#: least, and the most frequent words it keeps per language.
SAMPLE_ROWS, LANGUAGE_ROWS, WORDS_KEPT = 3000, 300, 20_000
#: Words, and scores of words by language, that a worker remembers before it starts afresh.
REMEMBERED, REMEMBERED_SCORES = 400_000, 20_000_000
WORD = re.compile(r"[^\W\d_]+")


def grams(word: str, size: int) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


def count_words(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Occurrences (``n``) of each word per language (``code``)."""
    def start():
        def run(texts, langs):
            counts: Counter = Counter()
            for value, code in zip(texts, langs):
                counts.update((code, word) for word in WORD.findall((value or "").lower()))
            codes, words = zip(*counts) if counts else ((), ())
            return [0] * len(counts), codes, words, list(counts.values())

        return run

    fields = [T.StructField("code", T.StringType()), T.StructField("word", T.StringType()),
              T.StructField("n", T.LongType())]
    counted = map_texts(docs, text, fields, start, keep=[], also=(lang,), expand=True)
    return counted.groupBy("code", "word").agg(F.sum("n").alias("n"))


def sample(labelled: DataFrame, doc_id: str, lang: str, rows: int) -> DataFrame:
    """About ``rows`` documents, chosen by the hash of their id, and more of
    each language that has fewer than ``LANGUAGE_ROWS`` among them."""
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}  # one row per language
    if not sizes:
        return labelled
    parts, share = 1_000_000, rows / sum(sizes.values())
    limits = [F.lit(x) for code, n in sizes.items() for x in (code, math.ceil(parts * max(share, LANGUAGE_ROWS / n)))]
    return labelled.where(F.pmod(F.xxhash64(doc_id), F.lit(parts)) < F.create_map(*limits)[F.col(lang)])


class Terms:
    """Log frequencies of words (``size`` 0) or n-grams per language. Only the
    languages that have a term are stored with it."""

    def __init__(self, words: pd.DataFrame, codes: list[str], size: int):
        places = {code: i for i, code in enumerate(codes)}
        self.rows: dict[str, int] = {}
        self.n_codes = len(codes)
        keys, counts = array("q"), array("d")
        for code, word, n in zip(words["code"], words["word"], words["n"]):
            for term in grams(word, size) if size else [word]:
                keys.append(self.rows.setdefault(term, len(self.rows)) * len(codes) + places[code])
                counts.append(n)
        pairs, back = np.unique(np.array(keys), return_inverse=True)
        n, (row, self.codes) = np.bincount(back, counts), np.divmod(pairs, len(codes))
        totals = np.maximum(np.bincount(self.codes, n, len(codes)), 1)
        self.begins = np.searchsorted(row, np.arange(len(self.rows) + 1))
        self.weights = np.log(n / totals[self.codes]).astype(np.float32)
        # A term that a language lacks counts as half an occurrence in the one with the most text,
        # so that a language with little text isn't taken for all that has unknown terms.
        self.unknown = np.float32(np.log(0.5 / totals.max()))

    def of(self, terms: list[str]) -> np.ndarray:
        """Log frequencies of the known ones of ``terms``, a row each."""
        found = [r for r in map(self.rows.get, terms) if r is not None]
        out = np.full((len(found), self.n_codes), self.unknown)
        for i, r in enumerate(found):
            own = slice(self.begins[r], self.begins[r + 1])
            out[i, self.codes[own]] = self.weights[own]
        return out


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
        sample_rows: int = SAMPLE_ROWS, words_kept: int = WORDS_KEPT) -> dict:
    """Learn a model from labelled documents.

    It is fitted on about ``sample_rows`` of them, with some of every language
    (see ``sample``), and keeps the ``words_kept``
    most frequent words of each language, and their n-grams, so its size is
    bounded. Rows without a label or text are left out.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(doc_id, text, lang)
    place = F.row_number().over(Window.partitionBy("code").orderBy(F.desc("n"), "word"))
    kept = (count_words(sample(labelled, doc_id, lang, sample_rows), text, lang).withColumn("place", place)
            .where(F.col("place") <= words_kept).select("code", "word", "n").toPandas())
    codes = sorted(set(kept["code"]))
    return {"codes": codes, "terms": {size: Terms(kept, codes, size) for size in (0, *GRAM_SIZES)} if codes else {}}


class Scorer(dict):
    """Maps a word to its row in ``scores`` and adds words as they come."""

    def __init__(self, model: dict):
        super().__init__()
        self.terms = model["terms"]
        self.most = min(REMEMBERED, REMEMBERED_SCORES // max(1, len(model["codes"])))
        self.scores = np.zeros((1024, len(model["codes"])), np.float32)
        #: Languages that each word could be of: those that know it or, for an unseen word, most of its n-grams.
        self.fits = np.zeros(self.scores.shape, bool)

    def __missing__(self, word: str) -> int:
        place = len(self)
        if place == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.fits = np.concatenate([self.fits, np.zeros_like(self.fits)])
        for size in (0, *GRAM_SIZES):
            terms = self.terms[size]
            found = terms.of(grams(word, size) if size else [word])
            if len(found):
                self.scores[place], self.fits[place] = found.mean(axis=0), (found > terms.unknown).mean(axis=0) > 0.5
                break
        else:
            self.scores[place], self.fits[place] = 0, False
        self[word] = place
        return place

    def mean(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean score of the words per language, and their rows in ``fits``."""
        if len(self) > self.most:
            self.clear()
        places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.scores[places].mean(axis=0, dtype=np.float64), places


def predict(docs: DataFrame, model: dict, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``fit``.

    ``score`` is the language's share when the languages' mean word
    likelihoods are normalised: near 1 for a clear text, lower for a mixed
    one, and lower the more languages there are. ``fit`` is the share of words
    that the predicted language knows, or most of their n-grams: it doesn't
    depend on other languages. A text without letters, an empty or a null one is ``und`` with score
    and fit 0, and so is every text if the model knows no language. Ties go to the
    first language in alphabetical order.
    """
    codes = model["codes"]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by words_kept
    name = f"language scorer {uuid.uuid4().hex}"

    def start():
        scorer = kept_in_worker(name, lambda: Scorer(shared.value))  # with the words scored so far

        def one(value):
            words = WORD.findall((value or "").lower())
            if not codes or not any(any(map(str.isalpha, w)) for w in words):
                return UNDETERMINED, 0.0, 0.0
            mean, places = scorer.mean(words)
            likelihood = np.exp(mean - mean.max())
            best = int(likelihood.argmax())
            return codes[best], float(likelihood[best] / likelihood.sum()), float(scorer.fits[places, best].mean())

        return lambda texts: zip(*map(one, texts))

    return map_texts(docs, text, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                                  T.StructField("fit", T.DoubleType())], start, keep=keep)
