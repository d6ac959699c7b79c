"""Token ids in flat binary files that training jobs can memory-map.

Each file set holds one range of document ids, in ascending order: ``.ids`` are
the token ids as unsigned integers of the smallest sufficient width, ``.ends``
the 64-bit position after each document's last id, ``.docs`` the 64-bit
document ids. Positions count from the start of the file; the manifest adds the
base of each file, the number of ids in all files before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qastar.llm.bpe import (
    ID_TYPE,
    FragmentIds,
    byte_characters,
    id_and_text,
    load_tokenizer,
    slices,
)
from qastar.session import new_run_dir, stored

#: Stands for a NULL document id in the files.
NO_ID = -(1 << 63)
# Ids that the reader hands on at a time.
_READ_IDS = 4_000_000


class WordIds(FragmentIds):
    """Ids of space-separated words, for vocabularies with word ends in lower case."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        super().__init__(tokenizer, self._model_form)
        self.vocabulary = max(tokenizer.get_vocab().values()) + 1
        self._characters = byte_characters()

    def _model_form(self, word: str) -> str | None:
        """A Latin-1 word of letters alone is one pre-token."""
        if word.isalpha() and max(word) <= "ÿ":
            return word.lower().encode().decode("latin-1").translate(self._characters)
        return None

    def __missing__(self, word: str) -> bytes:
        # A mark after a letter is a pre-token of its own.
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            return self[word[:-1]] + self[word[-1]]
        return super().__missing__(word) if word else b""

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text. No token reaches across a space or a line end."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One encoder per worker process and file."""
    return WordIds(path)


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's address; local files are memory-mapped."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents' ids in ascending document order; returns the stored manifest.

    A manifest row is one file set: (part, path, width, documents, ids, base).
    Each document is encoded whole and followed by ``end_id``. NULL ids come
    first and repeated ids by their text; an empty table gives no documents. A
    task that runs again writes new files, and only the files of the task that
    succeeded are in the manifest.
    """
    folder = folder or new_run_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        width = 2 if words.vocabulary <= 1 << 16 else 4
        end = np.array([end_id], ID_TYPE).tobytes()
        system, root = open_filesystem(folder)
        system.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex}"
        position = documents = 0
        with (system.open_output_stream(path + ".ids") as ids_file,
              system.open_output_stream(path + ".ends") as ends_file,
              system.open_output_stream(path + ".docs") as docs_file):
            for batch in batches:
                for piece in slices(batch):
                    packed = [words.encode(t) + end for t in piece.column("text").to_pylist()]
                    ids = np.frombuffer(b"".join(packed), ID_TYPE)
                    ids_file.write(ids.astype(f"<u{width}").tobytes())
                    ends = position + np.cumsum([len(p) // 4 for p in packed], dtype="<u8")
                    ends_file.write(ends.astype("<u8").tobytes())
                    numbers = piece.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
                    docs_file.write(numbers.astype("<i8").tobytes())
                    position += len(ids)
                    documents += len(packed)
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "path": [path], "width": [width], "documents": [documents],
             "ids": [position]},
            pa.schema([("part", pa.int64()), ("path", pa.string()), ("width", pa.int32()),
                       ("documents", pa.int64()), ("ids", pa.int64())]),
        )

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id")
    files = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "part long, path string, width int, documents long, ids long"
    )
    # One row a file, so the running total is a small job.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stored(files, "token-manifest").withColumn(
        "base", F.coalesce(F.sum("ids").over(before), F.lit(0))
    )


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in the files of a manifest.

    ``start`` counts the ids of all documents before it; ``ids`` are packed as
    little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_filesystem(row["path"])
                with (system.open_input_file(path + ".ends") as ends_file,
                      system.open_input_file(path + ".docs") as docs_file,
                      system.open_input_file(path + ".ids") as ids_file):
                    ends = np.frombuffer(ends_file.read_buffer(), "<u8").astype(np.int64)
                    docs = np.frombuffer(docs_file.read_buffer(), "<i8")
                    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                    first = 0
                    while first < len(ends):
                        last = max(first + 1, np.searchsorted(ends, starts[first] + _READ_IDS))
                        raw = ids_file.read_at(
                            int(ends[last - 1] - starts[first]) * row["width"],
                            int(starts[first]) * row["width"],
                        )
                        ids = np.frombuffer(raw, f"<u{row['width']}").astype(ID_TYPE)
                        cuts = ends[first:last - 1] - starts[first]
                        numbers = docs[first:last]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(numbers, pa.int64(), mask=numbers == NO_ID),
                             pa.array(row["base"] + starts[first:last]),
                             pa.array([x.tobytes() for x in np.split(ids, cuts)], pa.binary())],
                            schema=schema,
                        )
                        first = last

    files = max(1, manifest.count())
    return manifest.repartitionByRange(files, "part").mapInArrow(
        read, "doc_id long, start long, ids binary"
    )
