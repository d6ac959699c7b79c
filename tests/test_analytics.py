"""Analytics, join and data-quality queries against their reference SQL."""

import itertools
import math
import random
import statistics

import numpy as np
import pytest

from qastar import runners
from qastar.operators import with_median
from qastar.plans import relations, response, trends
from qastar.reference_sql import reference_sql
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_dir

QUERIES = [
    "questions_per_tag_month",
    "tag_yearly_growth",
    "top_tags_per_year",
    "tag_cooccurrence",
    "tag_adoption_flows",
    "tag_quality",
    "unmatched_tag_tokens",
    "question_edit_lag",
    "tag_answer_latency_trend",
    "question_quality_by_year",
    "user_engagement",
    "user_monthly_activity",
    "monthly_post_volume",
    "active_users_per_month",
    "user_retention_cohorts",
    "first_question_outcomes",
    "answers_with_questions",
    "questions_with_owners",
    "answer_response_times",
    "monthly_response_time_median",
    "tag_response_times",
    "time_to_answer_survival",
    "answers_with_reputation_then",
    "accepted_answer_details",
    "unanswered_questions",
    "top_answerers_per_tag",
    "answer_count_reconciliation",
    "check_unique_keys",
    "check_required_fields",
    "check_references",
    "dropped_by_year_filter",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(spark, name, scale):
    source = data_dir(scale)
    expected = duckdb_result(source, reference_sql(name))
    assert_same_rows(getattr(runners, name)(spark, source), expected)


def test_schema_validation_reports_every_declared_column(spark):
    report = runners.validate_source_schemas(spark, data_dir("sf0.001")).toPandas()
    assert len(report) == 58
    assert set(report["status"]) == {"ok"}


def test_medians_by_rank_selection(spark):
    rng = random.Random(3)
    rows = [("hot", rng.randrange(50)) for _ in range(3001)] + [(None, v) for v in (1, 2, 8, 9)]
    rows += [("one", 5), ("one", None), ("none", None), ("two", -1), ("two", 4)]
    df = spark.createDataFrame(rows, "g string, v long")
    found = with_median(df.select("g").distinct(), df, ["g"], "v", "median").collect()
    for g, median in found:
        values = [v for key, v in rows if key == g and v is not None]
        assert median == (statistics.median(values) if values else None)
    assert len(found) == 5


def test_reputation_is_taken_from_the_last_valid_snapshot(spark):
    snapshots = spark.createDataFrame(
        [(1, "2022-12-01", "a", 5), (1, "2023-01-01", "b", 9), (2, "2023-01-01", "c", 3)],
        "id long, day string, display_name string, reputation long",
    ).selectExpr("id", "date(day) AS snapshot_date", "display_name", "reputation")
    times = [(1, 1, "2022-11-30 23:59:59"), (2, 1, "2022-12-01 00:00:00"), (3, 1, "2022-12-31 23:59:59"),
             (4, 1, "2023-01-01 00:00:00"), (5, 2, "2022-12-05 00:00:00"), (6, None, "2023-05-01 00:00:00"),
             (7, 9, "2023-05-01 00:00:00"), (4, 1, "2023-01-01 00:00:00")]
    answers = spark.createDataFrame(times, "id long, owner_user_id long, t string").selectExpr(
        "id", "owner_user_id", "timestamp(t) AS creation_date"
    )
    found = relations.answers_with_reputation_then(answers, snapshots)
    assert sorted((r.answer_id, r.display_name, r.reputation) for r in found.collect()) == [
        (1, None, None), (2, "a", 5), (3, "a", 5), (4, "b", 9), (5, None, None), (6, None, None), (7, None, None)
    ]


def test_unanswered_questions_count_as_waiting(spark):
    tagged = spark.createDataFrame([(q, 1, "x") for q in range(4)], "question_id long, tag_id long, tag_name string")
    # Hours until the answer; the third question has none and was watched for 5 hours.
    times = spark.createDataFrame(
        [(0, "19:00", "20:30"), (1, "19:00", "23:59"), (2, "19:00", None), (3, "14:00", "23:00")],
        "question_id long, asked string, answered string",
    ).selectExpr(
        "question_id", "timestamp('2022-12-31 ' || asked) AS creation_date",
        "timestamp('2022-12-31 ' || answered) AS first_answer_date",
    )
    found = response.time_to_answer_survival(tagged, times, runners.OBSERVED_UNTIL).orderBy("hours").collect()
    assert [(r.hours, r.at_risk, r.answered) for r in found] == [(1, 4, 1), (4, 3, 1), (9, 1, 1)]
    assert [round(r.share_waiting, 9) for r in found] == [0.75, 0.5, 0.0]


def series_cost(counts, totals, cuts):
    """Cost of cutting a series before the given months, summed term by term."""
    bounds = [0, *cuts, len(counts)]
    cost = trends.BREAK_COST * len(cuts)
    for a, b in itertools.pairwise(bounds):
        c, n = sum(counts[a:b]), sum(totals[a:b])
        cost -= c * math.log(c / n) if c else 0
    return cost


def test_series_are_cut_at_the_least_cost():
    rng = random.Random(4)
    for _ in range(30):
        totals = [rng.randrange(20, 90) for _ in range(9)]
        counts = [rng.randrange(0, n // rng.choice((2, 9))) for n in totals]
        periods = trends.periods_of_steady_share(np.array(counts), np.array(totals), trends.BREAK_COST)
        assert [a for a, _ in periods] == [0, *(b + 1 for _, b in periods[:-1])] and periods[-1][1] == 8
        best = min(series_cost(counts, totals, cuts)
                   for k in range(9) for cuts in itertools.combinations(range(1, 9), k))
        assert math.isclose(series_cost(counts, totals, [a for a, _ in periods[1:]]), best)


def test_planted_trend_breaks_are_found(spark):
    source = runners.tag_trend_breaks(spark, data_dir("sf0.001")).toPandas()
    assert (source.groupby("tag_id")["first_month"].min() == source["first_month"].min()).all()
    # Forty months of a growing site: one tag keeps its share, the other one triples it in month 25.
    months = spark.range(40).selectExpr("id AS m", "add_months(date'2015-01-01', int(id)) AS month")
    asked = months.selectExpr("*", "explode(sequence(1, 300 + 10 * m)) AS n").selectExpr(
        "m * 10000 + n AS question_id", "m", "n", "timestamp(month) AS creation_date"
    )
    steady = asked.where("n % 10 = 0").selectExpr("*", "1L AS tag_id", "'steady' AS tag_name")
    rising = asked.where("n % 20 < IF(m < 25, 1, 3)").selectExpr("*", "2L AS tag_id", "'rising' AS tag_name")
    found = trends.tag_trend_breaks(asked, steady.unionByName(rising)).orderBy("tag_id", "first_month").collect()
    assert [(r.tag_name, str(r.first_month), str(r.last_month)) for r in found] == [
        ("steady", "2015-01-01", "2018-04-01"), ("rising", "2015-01-01", "2017-01-01"), ("rising", "2017-02-01", "2018-04-01")
    ]
