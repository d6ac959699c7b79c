"""Secret scan: known credential forms, and strings of high entropy.

Candidate strings are long runs of key characters. Words, short numbers and
UUIDs between their separators are taken out first, so that neither paths nor
names count, and a key is judged without the name before it. In what is left, a
window slides over every stretch of one alphabet. It keeps the count of every
character, so each step updates its Shannon entropy from the two counts that
change. Where it reaches the alphabet's threshold, the window is part of a
secret, unless the allow-list names the string as something harmless.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from qastar.llm.bpe import id_and_text, slices

#: Kinds of span, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 24
#: The window of stretches that are shorter than WINDOW, and their least length.
SHORT_WINDOW = 16
#: (characters, window, kinds, least entropy): in a stretch of these characters, a
#: window is part of a secret from so many bits per character, if it has so many of
#: the kinds digit, lower case and upper case. About one random key in a hundred
#: that is just as long as the window has less entropy.
ALPHABETS = (
    (rb"0-9a-f", WINDOW, 2, 3.0),
    (rb"0-9A-F", WINDOW, 2, 3.0),
    (rb"0-9a-z", WINDOW, 2, 3.5),
    (rb"0-9A-Z", WINDOW, 2, 3.5),
    (rb"A-Za-z0-9", WINDOW, 3, 3.85),
    (rb"A-Za-z0-9+/_=-", WINDOW, 0, 3.9),
    (rb"0-9a-f", SHORT_WINDOW, 2, 2.65),
    (rb"0-9A-F", SHORT_WINDOW, 2, 2.65),
    (rb"0-9a-z", SHORT_WINDOW, 2, 3.05),
    (rb"0-9A-Z", SHORT_WINDOW, 2, 3.05),
    (rb"A-Za-z0-9", SHORT_WINDOW, 3, 3.3),
    (rb"A-Za-z0-9+/_-", SHORT_WINDOW, 3, 3.3),
)
# Patterns run over one byte per character, so offsets are character offsets.
_ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I
)
_ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(rb"[0-9a-f]{32,}")
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{%d,}" % SHORT_WINDOW)
_STRETCHES = [
    (re.compile(
        rb"(?<![%s])[%s]{%d,%d}(?![%s])" % (characters, characters, window, WINDOW - 1, characters)
        if window < WINDOW else rb"[%s]{%d,}" % (characters, window)
    ), window, kinds, least)
    for characters, window, kinds, least in ALPHABETS
]
#: Parts of candidates that belong to no secret: UUIDs, and between separators
#: words, also joined as in camelCase or followed by a short number, and short
#: numbers, also with a letter or two, and sizes. Parts of one or two characters may belong to a key.
#: Repeats never give characters back, so long runs take linear time.
PLAIN_PARTS = re.compile(
    rb"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    rb"|(?=[0-9A-Za-z]{3})(?:(?:[A-Z]?[a-z]{2,}+|(?>[A-Z]{2,}(?![a-z])))++[0-9]{0,4}+|[A-Za-z]{0,2}[0-9]{1,8}[a-z]?|[0-9]{1,4}x[0-9]{1,4})"
    rb")(?![0-9A-Za-z+])"
)
# What every window must hold: parts that are all shorter are codes and abbreviations.
_CORE = re.compile(rb"[A-Za-z0-9+]{8}")
#: Strings that are no secrets: those without digits or without letters, and placeholders.
ALLOWED = re.compile(rb"[0-9+/_=-]+|[A-Za-z+/_=-]+")
_PLACEHOLDER = re.compile(rb"(?i:example|placeholder|changeme|redacted|dummy|xxxxxx)")
# What a placeholder's word makes harmless: all that hyphens and underscores join to it.
_JOINED = re.compile(rb"[A-Za-z0-9_-]+")
# Bytes of candidates become "x", so that a run of them is found by a plain search.
_RUN_TABLE = bytes(0x78 if re.match(rb"[A-Za-z0-9+/_=-]", bytes([b])) else 0x20 for b in range(256))


def base_spans(flat: bytes) -> Iterator[tuple[int, int, int]]:
    """(start, end, kind) of the known forms, leftmost and without overlap per kind."""
    lower = flat.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        for found in _ASSIGN.finditer(flat):
            if len(found[2]) >= 8:
                yield found.start(), found.end(), 0
    if b"x" * 16 in flat.translate(_RUN_TABLE):  # shorter runs can hold neither of these
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            for found in pattern.finditer(flat):
                yield found.start(), found.end(), kind


def entropy_spans(flat: bytes) -> Iterator[tuple[int, int, int]]:
    """(start, end, kind) of the stretches whose windows reach their alphabet's threshold."""
    if b"x" * SHORT_WINDOW not in flat.translate(_RUN_TABLE):
        return
    for candidate in _CANDIDATE.finditer(flat):
        text = candidate[0]
        if _PLACEHOLDER.search(text):
            text = _JOINED.sub(lambda part: b"." * len(part[0]) if _PLACEHOLDER.search(part[0]) else part[0], text)
        rest = PLAIN_PARTS.sub(lambda part: b"." * len(part[0]), text)
        for found in _CANDIDATE.finditer(rest):
            if ALLOWED.fullmatch(found[0]):
                continue
            offset, begin, end = candidate.start() + found.start(), None, None
            for start, stop in sorted(_secret_windows(found[0])):
                if end is not None and start > end:
                    yield offset + begin, offset + end, 3
                    begin = end = None
                begin, end = start if begin is None else begin, max(stop, end or 0)
            if begin is not None:
                yield offset + begin, offset + end, 3


def _secret_windows(candidate: bytes) -> Iterator[tuple[int, int]]:
    for pattern, window, kinds, least in _STRETCHES:
        for stretch in pattern.finditer(candidate):
            for start, entropy in enumerate(window_entropies(stretch[0], window), stretch.start()):
                if entropy < least or not _CORE.search(candidate, start, start + window):
                    continue
                if _kinds(candidate[start:start + window]) >= kinds:
                    yield start, start + window


def _kinds(text: bytes) -> int:
    """How many of digits, lower case and upper case a text has."""
    return (re.search(rb"[0-9]", text) is not None) + (text != text.upper()) + (text != text.lower())


_COST = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def window_entropies(text: bytes, window: int = WINDOW) -> Iterator[float]:
    """Entropy in bits per character of every window, from counts kept up to date."""
    counts = [0] * 256
    cost = 0.0  # the sum of n * log2(n) over the window's counts
    for i, code in enumerate(text):
        if i >= window:
            gone = counts[text[i - window]]
            cost += _COST[gone - 1] - _COST[gone]
            counts[text[i - window]] = gone - 1
        now = counts[code]
        cost += _COST[now + 1] - _COST[now]
        counts[code] = now + 1
        if i >= window - 1:
            yield math.log2(window) - cost / window


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """All spans of a text as (start, end, kind number), by start and then kind."""
    flat = text.encode("ascii", "replace")
    return sorted([*base_spans(flat), *entropy_spans(flat)], key=lambda s: (s[0], s[2]))


def mask(text: str, spans: list[tuple[int, int, int]], by: str = "[secret]") -> str:
    """The text with each stretch of overlapping spans replaced."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += text[at:start], by
        at = max(at, end)
    return "".join([*out, text[at:]])


@F.pandas_udf(StringType())
def masked(texts: pd.Series) -> pd.Series:
    """A column function: texts with a mark in place of every secret; NULL stays NULL."""
    return texts.map(lambda text: mask(text, find_secrets(text)), na_action="ignore")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans, masked) for every row: where secrets lie, and the text without them.

    ``spans`` is an array of (kind, start, end) in characters, end exclusive, by
    start and then in the order of KINDS. NULL and empty texts have no spans and
    an empty masked text. One row per input row, repeated and NULL ids included;
    nothing is shuffled.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                found = [find_secrets(text) for text in texts]
                named = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in f] for f in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(named, pa.list_(span)),
                     pa.array(map(mask, texts, found), pa.string())],
                    ["doc_id", "spans", "masked"],
                )

    return id_and_text(docs, id_col, text_col).mapInArrow(
        scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>, masked string"
    )
