"""Edit history of questions: the lines that each new version removed and added.

Versions are paired with a window over one id; each pair of texts is then
compared on its own, so the comparisons spread over all tasks whatever the
number of versions a question has.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REVISION_COLUMNS = (
    "question_id long, version long, revised_at timestamp, change string, line_number long, line string"
)


def common_lines(old: list[str], new: list[str]) -> list[tuple[int, int]]:
    """Positions (in old, in new) of a longest common subsequence of lines.

    Row ``j`` of the usual length table is kept as one integer: its bit ``i`` is
    clear where taking ``old[i]`` in makes the subsequence with ``new[:j]``
    longer. Only every ``step``-th row is kept and the rows between are computed
    again on the way back, so memory grows with the square root of the lines.
    """
    head = 0
    while head < min(len(old), len(new)) and old[head] == new[head]:
        head += 1
    tail = 0
    while tail < min(len(old), len(new)) - head and old[-1 - tail] == new[-1 - tail]:
        tail += 1
    same = [(i, i) for i in range(head)]
    same += [(len(old) - i, len(new) - i) for i in range(tail, 0, -1)]
    old, new = old[head:len(old) - tail], new[head:len(new) - tail]

    places: dict[str, int] = {}
    for i, line in enumerate(old):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(old)) - 1

    def following(row: int, lines: list[str]) -> Iterator[int]:
        for line in lines:
            hits = row & places.get(line, 0)
            row = (row + hits | row - hits) & full
            yield row

    step = int(len(new) ** 0.5) + 1
    kept = [full]
    for start in range(0, len(new), step):
        for row in following(kept[-1], new[start:start + step]):
            pass
        kept.append(row)
    i, j = len(old), len(new)
    for block in range(len(kept) - 2, -1, -1):
        start = block * step
        rows = [kept[block], *following(kept[block], new[start:start + step])]
        while i and j > start:
            if rows[j - start] >> i - 1 & 1:
                i -= 1
                continue
            j -= 1
            if rows[j - start] >> i - 1 & 1:
                i -= 1
                same.append((head + i, head + j))
    return sorted(same)


def changed_lines(older: str, newer: str) -> list[tuple[str, int, str]]:
    """(change, line number, line): the fewest lines that turn ``older`` into ``newer``."""
    old, new = older.split("\n"), newer.split("\n")
    same = common_lines(old, new)
    stays, came = {i for i, _ in same}, {j for _, j in same}
    return [("removed", i + 1, line) for i, line in enumerate(old) if i not in stays] + [
        ("added", j + 1, line) for j, line in enumerate(new) if j not in came
    ]


def question_versions(raw_questions: DataFrame) -> DataFrame:
    """(question_id, version, revised_at, text, older): distinct versions, oldest first.

    A version is a distinct pair of last activity and text (title, tags and body,
    one below the other); ``older`` is the text of the version before.
    """
    text = F.concat_ws("\n", *(F.coalesce(c, F.lit("")) for c in ("title", "tags", "body")))
    distinct = raw_questions.select(
        F.col("id").alias("question_id"), F.col("last_activity_date").alias("revised_at"), text.alias("text")
    ).distinct()
    by_age = Window.partitionBy("question_id").orderBy(F.col("revised_at").asc_nulls_first(), "text")
    return distinct.select(
        "question_id",
        F.row_number().over(by_age).cast("long").alias("version"),
        "revised_at",
        "text",
        F.lag("text").over(by_age).alias("older"),
    )


def question_revisions(raw_questions: DataFrame) -> DataFrame:
    """One row per line removed from or added to a question between successive versions."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            changes = [changed_lines(a, b) for a, b in zip(batch["older"], batch["text"])]
            rows = batch[["question_id", "version", "revised_at"]].assign(change=changes).explode("change")
            parts = pd.DataFrame(rows.pop("change").tolist(), rows.index, ["change", "line_number", "line"])
            yield pd.concat([rows.reset_index(drop=True), parts.reset_index(drop=True)], axis=1)

    edited = question_versions(raw_questions).where(F.col("older") != F.col("text"))
    return edited.mapInPandas(compare, REVISION_COLUMNS)
