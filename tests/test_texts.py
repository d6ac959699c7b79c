"""Full-text search and revision history against brute-force versions."""

import random

import numpy as np
import pandas as pd
import pytest

from qastar import runners
from qastar.plans import revisions
from tests.conftest import data_dir


def apply_changes(older, changes):
    """The newer text: lines that stay keep their order, added ones take their numbers."""
    removed = {n for change, n, _ in changes if change == "removed"}
    lines = [line for n, line in enumerate(older.split("\n"), 1) if n not in removed]
    for _, n, line in sorted(c for c in changes if c[0] == "added"):
        lines.insert(n - 1, line)
    return "\n".join(lines)


def common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(new[j], row[j + 1]))
        row = new
    return row[-1]


def test_changed_lines_are_fewest_and_rebuild_the_newer_text():
    rng = random.Random(5)
    for _ in range(400):
        a, b = (rng.choices("abcde", k=rng.randrange(1, 25)) for _ in range(2))
        older, newer = "\n".join(a), "\n".join(b)
        changes = revisions.changed_lines(older, newer)
        assert apply_changes(older, changes) == newer
        assert len(changes) == len(a) + len(b) - 2 * common_length(a, b)
    long = [str(i % 977) for i in range(20_000)]
    edited = long[:5000] + ["new"] + long[5001:15_000] + long[15_002:]
    assert len(revisions.changed_lines("\n".join(long), "\n".join(edited))) == 4


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revisions_lead_from_each_version_to_the_next(spark, scale):
    found = {}
    for r in runners.question_revisions(spark, data_dir(scale)).collect():
        found.setdefault((r.question_id, r.version), []).append((r.change, r.line_number, r.line))
    raw = runners.Star(spark, data_dir(scale)).raw_questions
    texts = {}
    for r in raw.select("id", "last_activity_date", "title", "tags", "body").collect():
        text = "\n".join(x or "" for x in (r.title, r.tags, r.body))
        day = r.last_activity_date
        texts.setdefault(r.id, set()).add((day is not None, day, text) if day else (False, 0, text))
    edited = 0
    for question, versions in texts.items():
        ordered = sorted(versions)
        for n, (older, newer) in enumerate(zip(ordered, ordered[1:]), 2):
            changes = found.pop((question, n), [])
            assert apply_changes(older[2], changes) == newer[2]
            edited += bool(changes)
    assert edited and not found
