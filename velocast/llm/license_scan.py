"""Licence mentions in text.

One Aho-Corasick automaton finds every notice phrase and identifier tag in one
pass over a text's words. A tag carries an expression such as "MIT OR (GPL-2.0
WITH Classpath-exception-2.0)". A shunting-yard parser puts it in postfix
order, and it is evaluated against the licences that the user accepts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from velocast.llm.batches import map_texts

#: Names that a text gives its licence by, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices: licence variants and sentences from licence texts.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "all-rights-reserved",
    "academic free license": "afl",
    "apache licence": "apache",
    "artistic license": "artistic",
    "boost software license": "bsl",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "bsd licence": "bsd",
    "bsd license": "bsd",
    "common development and distribution license": "cddl",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons zero": "cc0",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "isc license": "isc",
    "mit licence": "mit",
    "zlib license": "zlib",
}
#: Licences that identifiers name, without version and variant.
IDENTIFIERS = frozenset("""0bsd afl agpl apache apsl artistic beerware blueoak bsd bsl busl cc-by cc-by-nc cc-by-nc-nd cc-by-nc-sa
    cc-by-nd cc-by-sa cc0 cddl cecill cecill-b cecill-c cpl ecl epl eupl fsfap gfdl gpl hpnd isc lgpl lppl mit mit-0 mpl ms-pl
    ms-rl mulanpsl ncsa odbl odc-by ofl openssl osl php postgresql psf python ruby sleepycat sspl unicode unlicense upl vim w3c wtfpl x11
    zlib zpl""".split())
#: What may follow in an identifier: a version and a variant.
VERSION = re.compile(r"(?:-v?\d[\w.]*)(?:-[a-z][\w-]*)?\+?$|\+$")
TAG = "spdx license identifier"
#: Licences accepted by default when an expression is evaluated.
ACCEPTED = frozenset({"mit", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0", "cc-by-4.0", "unlicense"})

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
TAG_START = re.compile(r"SPDX-License-Identifier:", re.IGNORECASE)
#: Where the text of a tag ends at the latest: with its line or before markup.
TAG_END = re.compile(r"[\n<]")
SYMBOLS = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?|[()]")
BINDS = {"or": 1, "and": 2, "with": 3}


def to_postfix(expression: str) -> list[str] | None:
    """An identifier expression in postfix order, in lower case; None if it
    isn't well formed. "with" binds closest, then "and", then "or"."""
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for symbol in map(str.lower, SYMBOLS.findall(expression)):
        if operand_next != (symbol == "(" or symbol not in BINDS and symbol != ")"):
            return None
        if symbol == "(":
            waiting.append(symbol)
        elif symbol == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif symbol in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[symbol]:
                output.append(waiting.pop())
            waiting.append(symbol)
            operand_next = True
        else:
            output.append(symbol)
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    return output + waiting[::-1]


def leading_expression(text: str) -> str:
    """The longest well-formed expression that ``text`` begins with, after any
    signs. Its symbols have only spaces or quotes between them."""
    depth = at = end = 0
    operand_next = True
    for found in SYMBOLS.finditer(text):
        symbol = found[0].lower()
        if at and text[at:found.start()].strip(" \t\r\"'`"):
            break
        if operand_next != (symbol == "(" or symbol not in BINDS and symbol != ")"):
            break
        depth += (symbol == "(") - (symbol == ")")
        if depth < 0:
            break
        operand_next = symbol == "(" or symbol in BINDS
        at = found.end()
        if not operand_next and not depth:
            end = at
    return text[:end]


def is_identifier(symbol: str) -> bool:
    """Whether a lower-case symbol names a known licence, or one by reference to a file."""
    return symbol in IDENTIFIERS or VERSION.sub("", symbol) in IDENTIFIERS or symbol.startswith("licenseref-")


def is_accepted(postfix: list[str], accepted: frozenset[str]) -> bool:
    """Whether the accepted licences satisfy an expression. An exception
    ("with") only adds permissions, so its licence decides."""
    stack: list[bool] = []
    for symbol in postfix:
        if symbol in BINDS:
            right, left = stack.pop(), stack.pop()
            stack.append({"or": left or right, "and": left and right, "with": left}[symbol])
        else:
            stack.append(symbol.rstrip("+") in accepted)
    return stack[0]


def licences_of(postfix: list[str]) -> set[str]:
    """The licences an expression names, without its exceptions."""
    stack: list[set[str]] = []
    for symbol in postfix:
        if symbol in BINDS:
            right, left = stack.pop(), stack.pop()
            stack.append(left if symbol == "with" else left | right)
        else:
            stack.append({symbol})
    return stack[0]


def build_automaton():
    """Automaton over words with one space before and after each."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in {**NAMES, **NOTICES, TAG: ""}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton, accepted: frozenset[str] = ACCEPTED) -> tuple:
    """Values of the columns of ``scan_licences`` for one text."""
    text = text or ""
    words = WORDS.findall(text.encode().lower())
    spaced = f" {b' '.join(words).decode('latin-1')} "
    starts: list[int] = []
    found: set[str] = set()
    tagged = False
    at = word = 0
    for begin, phrase in sorted((end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(spaced)):
        if phrase in NAMES:
            word += spaced.count(" ", at, begin)
            at = begin
            starts.append(word)
        tagged |= phrase == TAG
        found.add(phrase)
    base = {NAMES[p] for p in found if p in NAMES}
    labels = base | {NOTICES[p] for p in found if p in NOTICES}
    verdict = None
    if tagged:
        tags = (TAG_END.split(rest, maxsplit=1)[0] for rest in TAG_START.split(text)[1:])
        for postfix in filter(None, map(to_postfix, map(leading_expression, tags))):
            named = set(filter(is_identifier, licences_of(postfix)))
            if named:
                labels |= named
                verdict = verdict is not False and is_accepted(postfix, accepted)
    score = 1.0 if verdict is not None else 1 - 0.5 ** (2 * len(base) + len(labels - base))
    return (len(words), len(starts), starts[0] if starts else None, starts[-1] if starts else None,
            ",".join(sorted(base)), ",".join(sorted(labels)), score, verdict)


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  accepted: frozenset[str] = ACCEPTED) -> DataFrame:
    """One row per document: ``n_words``; ``n_base``, ``first_word`` and
    ``last_word`` (count, first and last place of licence names, in words from
    0); ``base_labels`` (licences named) and ``labels`` (also from notices and
    tags), sorted and joined by commas; ``score`` (1 for a tag with a known licence, else higher the
    more labels); ``accepted`` (whether all tag expressions are satisfied by the
    ``accepted`` licences; null without one).

    Words are runs of letters and digits, with A-Z in lower case and every
    character outside ASCII counted as a letter. Null texts count as empty.
    """
    def start():
        automaton = build_automaton()
        return lambda texts: zip(*(scan(t, automaton, accepted) for t in texts))

    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
              T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
              T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
              T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
    return map_texts(docs, text, fields, start, keep=[doc_id])
