"""Byte-level BPE with sentencepiece.

A sentencepiece BPE model is written straight from a vocabulary of byte
strings and ranks. Each byte becomes one printable character, a piece's score
is its negative rank, and normalisation is the identity. sentencepiece then
always merges the pair with the lowest rank, as byte-level BPE does.
"""

from __future__ import annotations

import base64
import hashlib
import struct

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from velocast.llm.batches import kept_in_worker, map_texts
from velocast.llm.pretokens import IDS, PretokenEncoder, byte_characters


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file ("base64 rank" per line), by rank."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, f)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def serialise_model(pieces: list[bytes]) -> bytes:
    """The sentencepiece model file (a protocol buffer) of a byte vocabulary.

    Ids equal ranks; the unknown piece that sentencepiece demands comes after them.
    """
    chars = byte_characters()

    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, kind))

    normal, unknown, bpe = 1, 2, 2
    body = b"".join(piece("".join(map(chars.__getitem__, p)), -rank, normal) for rank, p in enumerate(pieces))
    body += piece("<unk>", 0.0, unknown)
    body += _message(2, _number(3, bpe) + _number(4, len(pieces) + 1) + _number(40, len(pieces)))
    # identity normalisation: no prefix space, no white-space removal or escaping
    return body + _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))


def model_encoder(model: bytes) -> PretokenEncoder:
    """Encoder by a serialised model. Each Python worker keeps it for its next tasks."""
    return kept_in_worker(f"model encoder {hash(model)}", lambda: _model_encoder(model))


def _model_encoder(model: bytes) -> PretokenEncoder:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    latin = str.maketrans({chr(b): c for b, c in enumerate(byte_characters())})
    return PretokenEncoder(lambda words: processor.encode(
        [w.encode().decode("latin-1").translate(latin) for w in words], num_threads=1))


def decode(packed: bytes, pieces: list[bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(packed, IDS).tolist()))


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the text's token ids, packed as little-endian unsigned
    32-bit integers. A null or empty text has no ids."""
    model = serialise_model(read_ranks(ranks_path))

    def start():
        encoder = model_encoder(model)
        return lambda texts: [[encoder.packed(t) for t in texts]]

    return map_texts(docs, text, [T.StructField(ids, T.BinaryType())], start)


def round_trip_digests(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text, decode the ids again, and return for each document
    ``n_tokens`` and the SHA-256 of its packed ids and of the decoded bytes.

    Ids and bytes are digested where they are made, so only digests leave the
    task. A null text counts as empty; repeated rows give repeated results.
    """
    pieces = read_ranks(ranks_path)
    model = serialise_model(pieces)

    def start():
        encoder = model_encoder(model)

        def run(texts):
            packed = [encoder.packed(t) for t in texts]
            return ([len(p) // IDS.itemsize for p in packed],
                    [hashlib.sha256(p).hexdigest() for p in packed],
                    [hashlib.sha256(decode(p, pieces)).hexdigest() for p in packed])

        return run

    return map_texts(docs, text, [T.StructField("n_tokens", T.LongType()),
                                  T.StructField("ids_sha256", T.StringType()),
                                  T.StructField("decoded_sha256", T.StringType())], start, keep=[doc_id])
