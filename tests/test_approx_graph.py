"""Approximate aggregates within their stated error, and graph jobs against
brute-force computations on the same edges."""

import math

import numpy as np
import pytest

from qastar import runners
from qastar.plans import graph
from qastar.plans.star import Star
from qastar.reference_sql import reference_sql
from tests.compare import duckdb_result
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_users_within_five_percent(spark, scale):
    source = data_dir(scale)
    exact = duckdb_result(source, reference_sql("active_users_per_month"))
    exact["month"] = exact["month"].astype(str).str[:10]
    exact = exact.set_index("month")
    approx = runners.approx_active_users_per_month(spark, source).toPandas()
    approx["month"] = approx["month"].astype(str)
    approx = approx.set_index("month")
    assert set(approx.index) == set(exact.index)
    for month, row in exact.iterrows():
        assert abs(approx.loc[month, "approx_active_users"] - row["active_users"]) <= 0.05 * row["active_users"]


def test_quantiles_within_rank_error(spark):
    source = data_dir("sf0.01")
    times = runners.answer_response_times(spark, source).toPandas()
    times = times[times["hours_to_first_answer"].notna()]
    times["year"] = times["creation_date"].dt.year
    got = runners.approx_response_time_quantiles(spark, source).toPandas().set_index("year")
    for year, group in times.groupby("year"):
        values = np.sort(group["hours_to_first_answer"].to_numpy())
        n = len(values)
        assert got.loc[year, "answered"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = np.nonzero(np.isclose(values, got.loc[year, col]))[0] + 1
            assert any(abs(p - target) <= slack for p in positions), (year, col)


def _edges(spark, source):
    star = Star(spark, source)
    return graph.answer_edges(star.fact_questions, star.fact_answers).toPandas()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pagerank_matches_power_iteration(spark, scale):
    source = data_dir(scale)
    edges = _edges(spark, source)
    nodes = sorted(set(edges["asker"]) | set(edges["answerer"]))
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, w in zip(edges["asker"], edges["weight"]):
        out[index[a]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for a, b, w in zip(edges["asker"], edges["answerer"], edges["weight"]):
            nxt[index[b]] += 0.85 * r[index[a]] * w / out[index[a]]
        if np.max(np.abs(nxt - r) / nxt) < 1e-13:
            r = nxt
            break
        r = nxt
    got = runners.answerer_rank(spark, source).toPandas().set_index("user_id")["rank"]
    assert len(got) == n
    assert abs(got.sum() - 1.0) < 1e-6
    for v in nodes:
        assert abs(got[v] - r[index[v]]) <= 1e-4 * r[index[v]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find(spark, scale):
    source = data_dir(scale)
    edges = _edges(spark, source)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(edges["asker"], edges["answerer"]):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    expected = {v: min(group) for group in members.values() for v in group}
    got = runners.user_interaction_components(spark, source).toPandas()
    assert dict(zip(got["user_id"], got["component_id"])) == expected
