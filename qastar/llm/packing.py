"""Packing token sequences into training windows by minimum bin slack.

Long documents fill whole windows by themselves. What remains of each document
is shorter than a window; for each window a subset-sum over the multiset of
remaining lengths finds the combination that fills it best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from qastar.llm.bpe import encoder, id_and_text, slices

WINDOW = 1024
#: Remainders that are packed together; more give no better fill, fewer do.
BLOCK = 4096
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def best_fill(counts: dict[int, int], space: int) -> dict[int, int]:
    """How many pieces of each length fill ``space`` closest, never beyond it.

    Bit n of ``reached`` says that n tokens can be filled. Each length enters
    in groups of 1, 2, 4, ... pieces, so that a count of c takes log c shifts;
    the groups are then walked backwards to recover the counts.
    """
    within = (1 << space + 1) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], space // length), 1
        while left and not reached >> space:
            group = min(group, left)
            steps.append((length, group, reached))
            reached |= reached << length * group & within
            left, group = left - group, group * 2
        if reached >> space:
            break
    filled, used = reached.bit_length() - 1, defaultdict(int)
    for length, group, before in reversed(steps):
        if not before >> filled & 1:
            used[length] += group
            filled -= length * group
    return used


class WindowPacker:
    """Packs the documents of one partition; holds at most about a block of remainders."""

    def __init__(self, window: int, first_sequence: int):
        self._window, self._sequence = window, first_sequence
        self._open: dict[int, list[tuple]] = defaultdict(list)
        self._count = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Whole windows of a document at once; its rest waits for company."""
        total = len(ids) // 4
        whole = total - total % self._window
        for start in range(0, whole, self._window):
            yield from self._emit([(doc_id, start, ids[4 * start:4 * (start + self._window)], total)])
        if whole < total:
            self._put((doc_id, whole, ids[4 * whole:], total))
        if self._count >= BLOCK:
            yield from self._pack()

    def finish(self) -> Iterator[tuple]:
        """Pack the rest; what fills no window goes into sequences of a power of two."""
        yield from self._pack()
        left = sum(length * len(pieces) for length, pieces in self._open.items())
        while left:
            size = 1 << left.bit_length() - 1
            yield from self._emit(self._take(size))
            left -= size

    def _put(self, piece: tuple) -> None:
        self._open[len(piece[2]) // 4].append(piece)
        self._count += 1

    def _pop(self, length: int) -> tuple:
        pieces = self._open[length]
        piece = pieces.pop()
        if not pieces:
            del self._open[length]
        self._count -= 1
        return piece

    def _pack(self) -> Iterator[tuple]:
        tokens = sum(length * len(pieces) for length, pieces in self._open.items())
        while tokens >= self._window:
            yield from self._emit(self._take(self._window))
            tokens -= self._window

    def _take(self, space: int) -> list[tuple]:
        """Pieces that fill ``space`` exactly; a remaining slack is filled by a cut piece."""
        taken = []
        longest = max(self._open)
        if longest <= space:
            taken.append(self._pop(longest))
            space -= longest
        if space:
            fill = best_fill({length: len(pieces) for length, pieces in self._open.items()}, space)
            for length, count in fill.items():
                taken += [self._pop(length) for _ in range(count)]
                space -= length * count
        if space:
            doc_id, start, ids, total = self._pop(max(self._open))
            taken.append((doc_id, start, ids[:4 * space], total))
            self._put((doc_id, start + space, ids[4 * space:], total))
        return taken

    def _emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            yield doc_id, start, length, ids, total, self._sequence, offset
            offset += length
        self._sequence += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, window: int = WINDOW,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents, dealt to sequences of at most ``window`` tokens.

    Each document is encoded whole and followed by ``end_id``; NULL and empty
    texts are that id alone. A row is one piece: (doc_id, start, length, ids,
    doc_tokens, sequence_id, offset), ids packed as little-endian unsigned
    32-bit integers. Every id of every row lies in exactly one piece, repeated
    rows and NULL ids included; the pieces of a sequence follow each other
    without gaps. All sequences are full but a few at the end of a partition,
    whose lengths are powers of two. Partitions are packed where they lie, so
    nothing is shuffled, and a partition that is computed again from the same
    rows gives the same sequences.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_path)
        packer = WindowPacker(window, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for part in slices(batch):
                rows: list[tuple] = []
                for doc_id, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text"))):
                    rows.extend(packer.add(doc_id, bpe.encode(text) + end))
                yield _batch(rows)
        yield _batch(list(packer.finish()))

    return id_and_text(docs, id_col, text_col).mapInArrow(
        pack,
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long",
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_SCHEMA)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA
    )
