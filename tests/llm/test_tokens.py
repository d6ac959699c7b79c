"""Encoding, packing and token files against the tokenizers library itself."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from qastar.llm import bpe, packing, token_files

BYTES = bpe.tokenizer_file("byte_bpe_50k.json")
WORDS = bpe.tokenizer_file("word_bpe_49k.json")
PIECES = ["the", "th", "q", "Z", " ", "  ", "\n", "\t", "'", "'s", "'ll", "!", ".", ",", "..", "é", " ",
          "　", "\x85", "\x1c", "<|endoftext|>", "12", "漢", "\U0001f600", "́", "İ", "Σ", "ß"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=25).map("".join) | st.text(max_size=30)


def library_ids(path, text):
    return bpe.load_tokenizer(path).encode(text, add_special_tokens=False).ids


def unpacked(ids):
    return np.frombuffer(bytes(ids), bpe.ID_TYPE).tolist()


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_forced_boundaries_give_the_library_ids(text):
    coder, library = bpe.encoder(BYTES), _library(BYTES)
    packed = coder.encode(text)
    ids = library.encode(text, add_special_tokens=False).ids
    assert unpacked(packed) == ids
    assert coder.decode(packed) == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_word_pieces_give_the_library_ids(text):
    ids = _library(WORDS).encode(text, add_special_tokens=False).ids
    assert unpacked(token_files.word_ids(WORDS).encode(text)) == ids


_LIBRARY = {}


def _library(path):
    return _LIBRARY.setdefault(path, bpe.load_tokenizer(path))


def test_round_trip_of_odd_rows(odd_documents, no_documents):
    rows = bpe.round_trip(odd_documents, BYTES).collect()
    assert sorted(r.decoded for r in rows) == sorted(r.text or "" for r in odd_documents.collect())
    assert bpe.round_trip(no_documents, BYTES).count() == 0


def test_best_fill_matches_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.integers(1, 30, rng.integers(1, 9)).tolist()
        counts = {n: lengths.count(n) for n in lengths}
        space = int(rng.integers(1, 60))
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= space}
        fill = packing.best_fill(counts, space)
        assert sum(n * c for n, c in fill.items()) == max(sums)
        assert all(c <= counts[n] for n, c in fill.items())


def test_packing_keeps_every_id_once(odd_documents, no_documents):
    pieces = packing.pack_documents(odd_documents, BYTES, end_id=0, window=64).collect()
    sequences = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0
    got = sorted(x for p in pieces for x in unpacked(p.ids))
    expected = sorted(
        x for r in odd_documents.collect() for x in [*library_ids(BYTES, r.text or ""), 0]
    )
    assert got == expected
    assert packing.pack_documents(no_documents, BYTES).count() == 0


def test_token_files_read_back_in_order(odd_documents, no_documents):
    manifest = token_files.write_token_files(odd_documents, WORDS, end_id=2)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    texts = sorted(odd_documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    for row, doc in zip(rows, texts, strict=True):
        ids = [*library_ids(WORDS, doc.text or ""), 2]
        assert (row.doc_id, row.start, unpacked(row.ids)) == (doc.doc_id, start, ids)
        start += len(ids)
    empty = token_files.write_token_files(no_documents, WORDS, end_id=2)
    assert token_files.read_token_files(empty).count() == 0
