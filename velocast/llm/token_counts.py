"""Token counts of the sections of a document.

A document is encoded once, as a whole, since encoding its sections separately
would give other tokens at their edges. Each token's byte span follows from
the vocabulary. The sorted spans are then joined to the section intervals. A
token that crosses a boundary belongs wholly to one section, by rule.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from velocast.llm.batches import map_texts
from velocast.llm.pretokens import IDS, id_byte_lengths, json_encoder


def line_starts(text: str) -> list[int]:
    """Character offsets at which the lines of a text begin; a line keeps its
    line feed."""
    lines = text.split("\n")
    return [0, *accumulate(len(x) + 1 for x in lines[:-1])]


def count_sections(ids: np.ndarray, byte_lengths: np.ndarray, starts: np.ndarray,
                   rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them began in an earlier one.

    ``starts`` are the sections' first bytes, ascending from 0. ``rule`` says
    whose a crossing token is: the section of its ``first`` or ``last`` byte.
    """
    ends = np.cumsum(byte_lengths[ids])
    first = np.searchsorted(starts, ends - byte_lengths[ids], "right") - 1
    last = np.searchsorted(starts, ends - 1, "right") - 1
    owner = {"first": first, "last": last}[rule]
    return (np.bincount(owner, minlength=len(starts)),
            np.bincount(owner[first != last], minlength=len(starts)))


def section_token_counts(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                         section_starts: Callable[[str], list[int]] = line_starts,
                         rule: str = "last") -> DataFrame:
    """One row per document and section: ``section`` (from 0), ``start`` and
    ``n_chars`` (its place in characters), ``n_tokens`` and ``n_crossing``
    (those of its tokens that cross a boundary).

    ``section_starts`` maps a text to the ascending offsets where its sections
    begin, the first being 0; by default these are its lines. With the rule
    ``last``, a token that joins a boundary's white space to the next word
    counts where the word stands. A document's counts add up to its tokens. A
    null or empty text has one section without tokens.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def start():
        encoder, lengths = json_encoder(definition), id_byte_lengths(definition)

        def run(texts):
            rows, out = [], [[], [], [], [], []]
            for i, value in enumerate(texts):
                value = value or ""
                begins = section_starts(value)
                sizes = np.diff([*begins, len(value)])
                if value.isascii():
                    first_bytes = np.array(begins)
                else:
                    parts = (len(value[a:a + n].encode()) for a, n in zip(begins[:-1], sizes))
                    first_bytes = np.array([0, *accumulate(parts)])
                tokens, crossing = count_sections(np.frombuffer(encoder.packed(value), IDS), lengths,
                                                  first_bytes, rule)
                rows += [i] * len(begins)
                for column, values in zip(out, (range(len(begins)), begins, sizes.tolist(),
                                                tokens.tolist(), crossing.tolist())):
                    column.extend(values)
            return rows, *out

        return run

    fields = [T.StructField("section", T.IntegerType()), T.StructField("start", T.LongType()),
              T.StructField("n_chars", T.LongType()), T.StructField("n_tokens", T.LongType()),
              T.StructField("n_crossing", T.LongType())]
    return map_texts(docs, text, fields, start, keep=[doc_id], expand=True)
