"""Byte-pair encoding by forced boundaries, and decoding.

A pair of neighbouring bytes that occurs inside no vocabulary token can never
end up within one token, whatever merges apply.  Such pairs are certain cuts:
the fragments between them are encoded on their own and their ids joined,
so the work of merging follows the fragment, however long the text is.

A cut must also leave the tokenizer's own word splitting as it was.  That
splitting looks at what follows a run of white space and gives an apostrophe
a meaning of its own, so cuts are made only after a printable ASCII byte and
never before an apostrophe or within a character.

Null texts encode as empty texts: no ids, and decoding gives the empty text.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

FRAGMENT_BYTES = 2048
# How byte-level vocabularies of this kind split a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class FragmentEncoder:
    """Encodes and decodes whole texts with one byte-level tokenizer file."""

    def __init__(self, spec: str) -> None:
        import tiktoken

        letters, parsed = byte_letters(), json.loads(spec)
        vocab = parsed["model"]["vocab"]
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocab.items() if token not in special}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in parsed["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow its merge order")
        self.bpe = tiktoken.Encoding("fragments", pat_str=WORD_PATTERN, special_tokens={},
                                     mergeable_ranks={token: i for i, token in token_bytes.items()})
        inside = np.zeros((256, 256), dtype=bool)
        for token in token_bytes.values():
            pairs = np.frombuffer(token, dtype=np.uint8)
            inside[pairs[:-1], pairs[1:]] = True
        self.cuts = self._safe_cuts(inside)
        self.special = {content.encode(): i for content, i in special.items()}
        self.marks = re.compile(b"(" + b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + b")")
        spoken = token_bytes | {i: content.encode() for content, i in special.items()}
        ordered = [spoken.get(i, b"") for i in range(max(spoken) + 1)]
        self.flat = np.frombuffer(b"".join(ordered), dtype=np.uint8)
        self.lengths = np.array([len(t) for t in ordered])
        self.offsets = np.cumsum(self.lengths) - self.lengths

    @staticmethod
    def _safe_cuts(inside: np.ndarray) -> np.ndarray:
        cuts = ~inside
        cuts[:0x21] = cuts[0x7F:] = False
        cuts[:, 0x27] = cuts[:, 0x80:0xC0] = False
        return cuts

    def fragments(self, text: bytes) -> list[str]:
        """``text`` cut at certain boundaries at least ``FRAGMENT_BYTES`` apart; joined, the fragments give it again."""
        if len(text) <= FRAGMENT_BYTES:
            return [text.decode()]
        flat = np.frombuffer(text, dtype=np.uint8)
        certain = np.flatnonzero(self.cuts[flat[:-1], flat[1:]]) + 1
        pieces, start = [], 0
        while (k := np.searchsorted(certain, start + FRAGMENT_BYTES)) < len(certain):
            pieces.append(text[start:certain[k]].decode())
            start = int(certain[k])
        return [*pieces, text[start:].decode()]

    def encode(self, text: bytes) -> np.ndarray:
        """Token ids of the UTF-8 ``text`` as unsigned 32-bit integers."""
        ids = array("I")
        for part in self.marks.split(text) if any(mark in text for mark in self.special) else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for piece in self.fragments(part):
                    ids.extend(self.bpe.encode_ordinary(piece))
        return np.frombuffer(ids, dtype="<u4") if ids else np.zeros(0, dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included."""
        ids = np.asarray(ids, dtype=np.int64)
        lengths = self.lengths[ids]
        shift = self.offsets[ids] - (np.cumsum(lengths) - lengths)
        return self.flat[np.arange(lengths.sum()) + np.repeat(shift, lengths)].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(spec: str) -> FragmentEncoder:
    return FragmentEncoder(spec)


def _texts(column: pa.Array) -> list[bytes]:
    return column.fill_null("").cast(pa.binary()).to_pylist()


def encode(text: Column, spec: str) -> Column:
    """``array<int>`` of the token ids of ``text``; ``spec`` is the tokenizer's JSON text."""

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        found = [_encoder(spec).encode(t) for t in _texts(column)]
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, "<u4"), *found]).view("<i4")))

    return ids(text)


def decode(ids: Column, spec: str) -> Column:
    """The text of an ``array<int>`` of token ids; null ids give the empty text."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return pa.array([_encoder(spec).decode(i or []) for i in column.to_pylist()], pa.string())

    return text(ids)


def round_trip(text: Column, spec: str) -> Column:
    """Encode and decode in one pass: ``n_tokens``, and SHA-256 of the packed ids and of the decoded text.

    For audits of a whole corpus: the ids and the decoded texts are checked
    where they are made instead of being sent back to Spark.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(column: pa.Array) -> pa.Array:
        encoder, rows = _encoder(spec), []
        for raw in _texts(column):
            ids = encoder.encode(raw)
            rows.append((len(ids), hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(encoder.decode(ids).encode()).hexdigest()))
        counts, of_ids, of_texts = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
