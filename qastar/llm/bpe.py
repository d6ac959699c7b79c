"""Byte-level BPE encoding and decoding by forced-boundary splitting.

A pair of neighbouring bytes that occurs inside no token of the vocabulary can
never end up within one token, so the text can be cut there: each fragment is
encoded on its own and the ids are concatenated. Fragments are mostly single
words, which repeat, so their ids are kept and looked up.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Ids are handed on as packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Fragments whose ids one worker keeps; the store starts anew when it is full.
KEPT_FRAGMENTS = 500_000
_ASCII_SPACE = [*range(0x09, 0x0E), *range(0x1C, 0x21)]
# First bytes of the white-space characters outside ASCII.
_WIDE_SPACE = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80\x80")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class FragmentIds(dict):
    """Packed ids by fragment, encoded when first looked up.

    ``model_form`` turns a fragment that is certainly one pre-token into what
    the merge model reads, or returns None; then the whole tokenizer runs.
    """

    def __init__(self, tokenizer: Tokenizer, model_form):
        super().__init__()
        self._tokenizer, self._model, self._model_form = tokenizer, tokenizer.model, model_form

    def __missing__(self, fragment) -> bytes:
        form = self._model_form(fragment)
        if form is None:
            text = fragment.decode() if isinstance(fragment, bytes) else fragment
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = [token.id for token in self._model.tokenize(form)]
        if len(self) >= KEPT_FRAGMENTS:
            self.clear()
        packed = self[fragment] = np.array(ids, ID_TYPE).tobytes()
        return packed


def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ForcedBoundaryEncoder:
    """Encodes and decodes whole texts exactly as the tokenizer file defines."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        characters = byte_characters()
        self._to_model = {b: c for b, c in characters.items() if chr(b) != c}
        to_byte = {c: b for b, c in characters.items()}
        added = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self._tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._tokens[i] = (
                added[i].encode() if i in added else bytes(map(to_byte.__getitem__, token))
            )
        self._cuts, self._cuts_after_ascii = forced_cuts(self._tokens)
        self._ids = FragmentIds(tokenizer, self._model_form)

    def _model_form(self, fragment: bytes) -> str | None:
        """A Latin word, perhaps after one space, is one pre-token."""
        text = fragment.decode()
        word = text[1:] if text[:1] == " " else text
        if word.isalpha() and max(word) < "ɐ":
            return fragment.decode("latin-1").translate(self._to_model)
        return None

    def fragments(self, data: bytes) -> list[bytes]:
        """``data`` (UTF-8) cut at every forced boundary."""
        cuts = self._cuts
        if any(space in data for space in _WIDE_SPACE):
            cuts = self._cuts_after_ascii
        codes = np.frombuffer(data, np.uint8)
        pairs = codes[:-1].astype(np.uint16) << 8 | codes[1:]
        # 0xFF never occurs in UTF-8, so it can mark the cuts.
        marked = np.insert(codes, np.flatnonzero(cuts[pairs]) + 1, 0xFF)
        return marked.tobytes().split(b"\xff")

    def encode(self, text: str) -> bytes:
        """Packed ids of the whole text; no special tokens are added."""
        if not text:
            return b""
        return b"".join(map(self._ids.__getitem__, self.fragments(text.encode())))

    def decode(self, packed: bytes) -> str:
        """Text of packed ids, special tokens included."""
        ids = np.frombuffer(packed, ID_TYPE).tolist()
        return b"".join(map(self._tokens.__getitem__, ids)).decode("utf-8", "replace")


def forced_cuts(tokens: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte pair (first * 256 + second), whether a cut between is certain.

    Besides pairs inside tokens, three kinds of pair are never cut: within a
    character, after white space (how a run of it is split depends on what
    follows) and before an apostrophe (which may begin a contraction). The
    second table never cuts after a byte outside ASCII either, for texts that
    hold white space from there.
    """
    cuts = np.ones((256, 256), bool)
    for token in tokens:
        codes = np.frombuffer(token, np.uint8)
        cuts[codes[:-1], codes[1:]] = False
    cuts[:, 0x80:0xC0] = False
    cuts[:, ord("'")] = False
    cuts[_ASCII_SPACE, :] = False
    after_ascii = cuts.copy()
    after_ascii[0x80:, :] = False
    return cuts.ravel(), after_ascii.ravel()


@lru_cache(maxsize=2)
def encoder(path: str) -> ForcedBoundaryEncoder:
    """One encoder per worker process and file."""
    return ForcedBoundaryEncoder(path)


def slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Parts of an Arrow batch, so that what a worker makes of it stays small."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text) of a table, whatever its other columns are; NULL texts are empty."""
    return docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
    )


def round_trip(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded): each text's packed ids, and the text decoded from them.

    One row per input row, repeated ids and NULL ids included. A NULL or empty
    text has empty ids and decodes to an empty text. Runs where the rows lie,
    without a shuffle.
    """

    def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch):
                ids = [bpe.encode(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()),
                     pa.array(map(bpe.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return id_and_text(docs, id_col, text_col).mapInArrow(
        encode_and_decode, "doc_id long, ids binary, decoded string"
    )
