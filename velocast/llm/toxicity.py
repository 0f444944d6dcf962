"""Toxicity by a weighted pattern grammar over clauses.

A lexicon turns the words of a clause into insults, threats, targets,
negations and reports. Small transducers run over these: one marks what is
negated, one what is reported speech, two what is aimed at somebody named
before. They are composed into a single machine. Another one reads from the
end of the clause and marks threats whose target follows. Each mark has a
weight, and a document's score combines those of its matched clauses.

Labelled documents extend the lexicon: by words and word beginnings that set
toxic documents apart, which become insults, and by words that do so only where
they are aimed at somebody, which become threats. They also set the weights.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.llm.batches import hashed_share, map_texts, written
from velocast.llm.shingles import shingle_sets

#: Words the grammar starts from, by class.
WORDS = {
    "insult": "stupid idiot moron loser pathetic scum worthless trash clown disgusting imbecile dumb vermin filth",
    "threat": "kill hurt destroy strangle murder stab",
    "target": "yours him them",
    "addressee": "you your her",  # before a verb, these mostly belong to its subject
    "subject": "he she they",
    "link": "if when whenever before after because while that which who unless until once where as so and or but",
    "negation": "not never no isn't aren't don't didn't without nobody",
    "report": "said says wrote writes quoted called according claimed alleged",
}
#: How many words an effect reaches: negation, reported speech, address.
NEGATION_REACH, REPORT_REACH, TARGET_REACH = 3, 8, 4
#: Chance that a document with such a clause is toxic, before any label is seen,
#: and how many documents this assumption weighs as much as.
PRIOR = {"insult": 0.7, "aimed insult": 0.9, "aimed threat": 0.9, "negated": 0.2, "reported": 0.3}
PRIOR_DOCUMENTS = 2
#: Labelled documents that the lexicon and weights are fitted on.
SAMPLE_ROWS = 6000
#: Least share of toxic documents among those with a learned word, and among
#: those with a learned beginning, which must also hold for words not seen yet.
WORD_PURITY, BEGINNING_PURITY = 0.85, 0.97
#: Terms that may seem telling by chance alone, among all that are tested.
CHANCE_FINDS = 0.1
#: Lengths of word beginnings that are tried besides whole words.
BEGINNINGS = (4, 5, 6)

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]")


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, input) to (state, output); the start state is 0."""

    arcs: dict[tuple[int, str], tuple[int, str]]

    def run(self, symbols: list[str]) -> list[str]:
        state, out = 0, []
        for symbol in symbols:
            state, symbol = self.arcs[state, symbol]
            out.append(symbol)
        return out


def marker(triggers: set[str], marks: dict[str, str], reach: int, alphabet: set[str], end: str = "") -> Transducer:
    """Rewrites symbols by ``marks`` within ``reach`` words after one of
    ``triggers``, but not beyond the symbol ``end``."""
    arcs = {}
    for left in range(reach + 1):
        for symbol in alphabet:
            if symbol in triggers:
                arcs[left, symbol] = reach, symbol
            elif symbol == end:
                arcs[left, symbol] = 0, symbol
            else:
                arcs[left, symbol] = max(0, left - 1), marks.get(symbol, symbol) if left else symbol
    return Transducer(arcs)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The machine that feeds the output of ``first`` to ``second``."""
    numbers, arcs, waiting = {(0, 0): 0}, {}, [(0, 0)]
    inputs = {symbol for _, symbol in first.arcs}
    while waiting:
        pair = waiting.pop()
        for symbol in inputs:
            a, middle = first.arcs[pair[0], symbol]
            b, out = second.arcs[pair[1], middle]
            if (a, b) not in numbers:
                numbers[a, b] = len(numbers)
                waiting.append((a, b))
            arcs[numbers[pair], symbol] = numbers[a, b], out
    return Transducer(arcs)


def clause_machines() -> tuple[Transducer, Transducer]:
    """The machine that reads a clause forwards, and the one that then reads it
    backwards. Who is named before a threat as its subject isn't its target."""
    alphabet = {*WORDS, "other", *PRIOR}
    negation = marker({"negation"}, {"insult": "negated", "threat": "negated"}, NEGATION_REACH, alphabet)
    report = marker({"report"}, {"insult": "reported", "threat": "reported"}, REPORT_REACH, alphabet)
    insulted = marker({"target", "addressee", "subject"}, {"insult": "aimed insult"}, TARGET_REACH, alphabet)
    threatened = marker({"target"}, {"threat": "aimed threat"}, TARGET_REACH, alphabet)
    forwards = compose(compose(compose(negation, report), insulted), threatened)
    return forwards, marker({"target", "addressee"}, {"threat": "aimed threat"}, TARGET_REACH, alphabet, end="link")


class Grammar:
    """Finds and weighs the clauses of a text that hold an insult or threat."""

    def __init__(self, insults: dict[str, float], weights: dict[str, float] = PRIOR, threats: dict[str, float] | None = None):
        """``insults``: learned words, or word beginnings that end in ``*``, and
        how surely each is one. ``threats``: the same for words that threaten.
        ``weights``: chances by mark."""
        import ahocorasick

        self.classes = {word: kind for kind, words in WORDS.items() for word in words.split()}
        self.insults, self.weights, self.threats = insults, weights, threats or {}
        self.forwards, self.backwards = clause_machines()
        self.finder = ahocorasick.Automaton()
        for word in [*(w for w, kind in self.classes.items() if kind in ("insult", "threat")), *insults, *self.threats]:
            self.finder.add_word(word.rstrip("*"), len(word.rstrip("*")))
        self.finder.make_automaton()

    def look_up(self, word: str) -> tuple[str, float]:
        """Class of a word and how sure it is."""
        if word in self.classes:
            return self.classes[word], 1.0
        keys = [word, *(f"{word[:n]}*" for n in BEGINNINGS)]
        sure = max((self.insults.get(k, 0.0) for k in keys))
        if sure:
            return "insult", sure
        return ("threat", self.threats[word]) if word in self.threats else ("other", 1.0)

    def clauses(self, text: str) -> list[tuple[str, float]]:
        """The mark of each insult or threat and the chance that it is toxic. A
        threat that is aimed at nobody has none."""
        text = text.lower()
        found: list[tuple[str, float]] = []
        done = 0
        for end, length in self.finder.iter(text):
            begin = end - length + 1
            if begin < done or begin and text[begin - 1].isalpha():
                continue
            start = max(text.rfind(c, done, begin) for c in ".!?;:\n") + 1
            stop = CLAUSE_END.search(text, end)
            clause_begin, done = max(start, done), stop.start() if stop else len(text)
            classed = [self.look_up(w) for w in WORD.findall(text, clause_begin, done)]
            marks = self.backwards.run(self.forwards.run([kind for kind, _ in classed])[::-1])[::-1]
            found += [(m, self.weights[m] * sure) for m, (_, sure) in zip(marks, classed) if m in self.weights]
        return found


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, rows: int) -> DataFrame:
    """``text`` and ``toxic`` of about ``rows`` labelled documents. Of those that
    share their smallest shingle hash, as copies mostly do, one is taken, so
    that chance words of a copied document don't seem telling."""
    known = labels.where(F.col(label).isNotNull()).select(doc_id, F.col(label).cast("int").alias("toxic"))
    chosen = F.broadcast(hashed_share(known, doc_id, rows))  # about ``rows`` ids and labels
    found = (docs.select(doc_id, text).where(F.col(text).isNotNull()).join(chosen, doc_id)
             .select(F.col(text).alias("text"), "toxic"))

    def start():
        return lambda texts: [[int(s[0] >> 1) if len(s) else None for s in shingle_sets(texts, 5)]]

    return written(map_texts(found, "text", [T.StructField("smallest", T.LongType())], start)
                   .dropDuplicates(["smallest"]).drop("smallest"), "toxicity-sample")


def counts_by_label(sample: DataFrame, terms) -> DataFrame:
    """``term``, and the toxic and other documents it occurs in. ``terms()``
    returns a function from a text to its terms."""
    def start():
        function = terms()

        def run(texts, labels):
            counts: dict = defaultdict(lambda: [0, 0])
            for value, toxic in zip(texts, labels):
                for term in set(function(value)):
                    counts[term][1 - toxic] += 1
            toxic, other = zip(*counts.values()) if counts else ((), ())
            return [0] * len(counts), list(counts), toxic, other

        return run

    fields = [T.StructField("term", T.StringType()), T.StructField("toxic", T.LongType()),
              T.StructField("other", T.LongType())]
    return (map_texts(sample.withColumnRenamed("toxic", "label"), "text", fields, start, keep=[], also=("label",),
                      expand=True)
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def word_terms(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return words | {f"{w[:n]}*" for w in words for n in BEGINNINGS if len(w) >= n}


def aimed_words(text: str) -> set[str]:
    """Words that stand so shortly before somebody that they could be threats."""
    classes = {word: kind for kind, words in WORDS.items() for word in words.split()}
    found = set()
    for clause in CLAUSE_END.split(text.lower()):
        left = 0  # words within reach of the target read last
        for word in reversed(WORD.findall(clause)):
            kind = classes.get(word)
            if kind is None and left > 0:
                found.add(word)
            left = TARGET_REACH if kind in ("target", "addressee") else 0 if kind == "link" else left - 1
    return found


def telling_terms(sample: DataFrame, terms_of: Callable[[str], set[str]]) -> dict[str, float]:
    """Terms that set toxic documents apart, with the share of toxic ones among
    the documents that hold them.

    A term is taken if its share of toxic documents is high, and too far above
    the sample's share to be one of the chance finds among all terms.
    """
    counts = written(counts_by_label(sample, lambda: terms_of), "term-counts")
    toxic, total, terms = *sample.agg(F.sum("toxic"), F.count("*")).first(), counts.count()
    if not toxic or toxic == total or not terms:
        return {}
    n, base = F.col("toxic") + F.col("other"), toxic / total
    share = F.col("toxic") / n
    # Chernoff bound: a share this high comes up by chance with probability exp(-n * divergence).
    divergence = share * F.log(share / base) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0)
    purity = F.when(F.col("term").endswith("*"), BEGINNING_PURITY).otherwise(WORD_PURITY)
    telling = counts.where((share >= purity) & (n * divergence >= math.log(terms / CHANCE_FINDS)))
    return {r.term: r.share for r in telling.select("term", share.alias("share")).collect()}  # bounded by the sample


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
        sample_rows: int = SAMPLE_ROWS) -> dict:
    """Learn insults, threats and weights from about ``sample_rows`` labelled documents
    (label 1: toxic). Without any, the starting lexicon and weights hold."""
    sample = labelled_sample(docs, labels, doc_id, text, label, sample_rows)
    insults = telling_terms(sample, word_terms)
    threats = {word: sure for word, sure in telling_terms(sample, aimed_words).items() if word not in insults}

    def marks():
        grammar = Grammar(insults, threats=threats)
        return lambda text: [mark for mark, _ in grammar.clauses(text)]

    seen = {r.term: r for r in counts_by_label(sample, marks).collect()}
    weights = {}
    for mark, prior in PRIOR.items():
        toxic, other = (seen[mark].toxic, seen[mark].other) if mark in seen else (0, 0)
        weights[mark] = (toxic + PRIOR_DOCUMENTS * prior) / (toxic + other + PRIOR_DOCUMENTS)
    return {"insults": insults, "threats": threats, "weights": weights}


def score_documents(docs: DataFrame, model: dict, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    A mark's weight is the chance that a document with such a clause is toxic.
    It therefore counts once, by its surest clause, however long the text. The
    marks combine as if independent. Texts without any, empty and null ones
    have score 0.
    """
    def start():
        grammar = Grammar(model["insults"], model["weights"], model.get("threats"))

        def one(value):
            surest: dict[str, float] = {}
            for mark, chance in grammar.clauses(value or ""):
                surest[mark] = max(chance, surest.get(mark, 0.0))
            score = 1 - math.prod(1 - chance for chance in surest.values())
            return score, int(score >= 0.5)

        return lambda texts: zip(*map(one, texts))

    return map_texts(docs, text, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())],
                     start, keep=keep)
