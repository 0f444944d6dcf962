"""Byte-level BPE pieces: the split into pre-tokens and remembered encodings.

BPE never merges across pre-tokens, so a text's ids are the ids of its
pre-tokens in order. Most pre-tokens repeat, so each Python worker encodes a
pre-token once and remembers its packed ids.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import regex

from velocast.llm.batches import kept_in_worker

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between other characters always starts a new pre-token.
SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")
#: Pre-tokens, and parts between spaces, that a worker remembers before it
#: starts afresh, and the longest part that it remembers.
REMEMBERED, LONGEST_PART = 300_000, 60
SEGMENT_CHARS = 1_000_000
LONG_GAP = regex.compile(r"\s{1000}")
IDS = np.dtype("<u4")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: visible Latin-1 characters stand for themselves, the other
    bytes take the characters from U+0100 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def segments(text: str) -> Iterator[str]:
    """Pieces of a very long text, cut only where a pre-token must start."""
    begin = 0
    while len(text) - begin > SEGMENT_CHARS:
        cut = SAFE_CUT.search(text, begin + SEGMENT_CHARS)
        if cut is None:
            break
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:] if begin else text


class PretokenEncoder:
    """Encodes texts pre-token by pre-token.

    ``encode_new`` maps a list of pre-tokens to their id lists. Most texts
    separate words by single spaces. There, the parts between spaces are looked
    up whole, each with its leading space, which is far faster than the pattern.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[list[int]]]):
        self.encode_new = encode_new
        self.split = regex.compile(PATTERN).findall
        self.pretokens: dict[str, bytes] = {}
        self.parts: dict[str, bytes | bool] = {}

    def packed_new(self, words: list[str]) -> Iterator[bytes]:
        return (array("I", ids).tobytes() for ids in self.encode_new(words)) if words else iter(())

    def encode_split(self, split: list[list[str]]) -> list[bytes]:
        """Packed ids of texts given as lists of pre-tokens."""
        if len(self.pretokens) > REMEMBERED:
            self.pretokens.clear()
        new = list(set().union(*split).difference(self.pretokens))
        self.pretokens.update(zip(new, self.packed_new(new)))
        return [b"".join(map(self.pretokens.__getitem__, words)) for words in split]

    def by_pattern(self, text: str) -> bytes:
        return self.encode_split([self.split(text)])[0]

    def learn(self, parts: list[str]) -> None:
        """Remember the ids of parts, each with a space before it. Next to other
        white space, a space may belong to another pre-token: such parts get False."""
        if len(self.parts) > REMEMBERED:
            self.parts.clear()
        words = [p for p in parts if p.isalpha()]  # one pre-token each, so one memory is enough
        self.parts.update(zip(words, self.packed_new([f" {p}" for p in words])))
        others = [p for p in parts if not p.isalpha()]
        self.parts.update(zip(others, self.encode_split([self.split(f" {p}") for p in others])))
        self.parts.update((p, False) for p in others if not p or p[0].isspace() or p[-1].isspace())

    def segment(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not rest or not first or first[-1].isspace():
            return self.by_pattern(text)
        found = list(map(self.parts.get, rest))
        if None in found:
            new = list({part for part, ids in zip(rest, found) if ids is None})
            self.learn(new)
            found = [self.parts[part] if ids is None else ids for part, ids in zip(rest, found)]
            for part in new:
                if len(part) > LONGEST_PART:
                    del self.parts[part]
        return self.by_pattern(text) if False in found else self.by_pattern(first) + b"".join(found)

    def packed(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.segment, segments(text or "")))


def json_encoder(definition: str) -> PretokenEncoder:
    """Encoder by a ``tokenizers`` definition; strings of special tokens count
    as ordinary text. Each Python worker keeps it for its next tasks."""
    return kept_in_worker(f"json encoder {hash(definition)}", lambda: _json_encoder(definition))


def _json_encoder(definition: str) -> PretokenEncoder:
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(definition).model
    latin = str.maketrans({chr(b): c for b, c in enumerate(byte_characters())})

    def encode_new(words: list[str]) -> list[list[int]]:
        return [[t.id for t in model.tokenize(w.encode().decode("latin-1").translate(latin))] for w in words]

    return PretokenEncoder(encode_new)


def whole_text_encoder(definition: str) -> Callable[[str | None], np.ndarray]:
    """A function that gives a text's ids by a byte-level ``tokenizers`` definition.

    Such vocabularies number merged pieces in the order of their merges, so the
    ids serve as merge ranks for ``tiktoken``, which encodes new words several
    times faster. Its pattern search fails on very long white space; such
    texts go through ``json_encoder``."""
    ranked = kept_in_worker(f"ranked encoder {hash(definition)}", lambda: _ranked_encoder(definition))

    def encode(text: str | None) -> np.ndarray:
        if ranked is None or LONG_GAP.search(text or ""):
            return np.frombuffer(json_encoder(definition).packed(text), IDS)
        return np.array(ranked.encode_ordinary(text or ""), IDS)

    return encode


def _ranked_encoder(definition: str):
    """None if the ids don't follow the order of the merges."""
    import tiktoken

    model = json.loads(definition)["model"]
    merged = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    ids = [model["vocab"]["".join(m)] for m in merged]
    if ids != sorted(ids):
        return None
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    pieces = {*byte_of, *map("".join, merged)}
    ranks = {bytes(map(byte_of.__getitem__, p)): model["vocab"][p] for p in pieces}
    return tiktoken.Encoding("ranked", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def id_byte_lengths(definition: str) -> np.ndarray:
    """Bytes of text that each id of a byte-level ``tokenizers`` definition covers."""
    from tokenizers import Tokenizer

    vocab = Tokenizer.from_str(definition).get_vocab(with_added_tokens=False)
    out = np.zeros(max(vocab.values()) + 1, np.int64)
    for piece, i in vocab.items():
        out[i] = len(piece)
    return out
