"""Physical-plan properties of the main jobs: native code only, partial
aggregation before every exchange, pruned and filtered scans."""

from __future__ import annotations

import re

import pytest

from rillet.plans import employees, ratings, scorecards, texts, vehicles

NATIVE_JOBS = [
    scorecards.scorecard_player_totals, scorecards.scorecard_value_sum_product,
    scorecards.scorecard_goal_mismatch, scorecards.scorecard_player_games,
    vehicles.vehicle_hp_by_make, vehicles.vehicle_lines_parse, vehicles.vehicle_shortest_line,
    employees.employee_department_report, employees.employee_gender_counts,
    ratings.ratings_latest_per_pair, ratings.title_popularity, ratings.genre_year_rating_summary,
    texts.sms_term_frequency, texts.opinion_char_frequency, texts.corpus_vocabulary_intersect,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_no_python_and_partial_aggregation(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas)", plan)
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1:i + 4])
            assert "partial_" in below or "functions=[]" in below or "BroadcastExchange" in line, line


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(employees.employee_gender_counts(spark, small_dir))
    assert re.search(r"FileScan parquet \[emp_id#\d+L,gender#\d+,updated_at#\d+\]", plan)
    plan = plan_text(ratings.ratings_distinct_users_approx(spark, small_dir))
    assert re.search(r"FileScan parquet \[user_id#\d+L,item_id#\d+L\]", plan)


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_text(ratings.ratings_latest_per_pair(spark, small_dir))
    assert re.search(r"PushedFilters: \[IsNotNull\(rating\), GreaterThanOrEqual\(rating,1.0\), "
                     r"LessThanOrEqual\(rating,10.0\)", plan)
    plan = plan_text(texts.sms_tokens(spark, small_dir))
    assert "PushedFilters: [IsNotNull(message)]" in plan


def test_reference_tables_join_after_aggregation(spark, small_dir):
    plan = plan_text(ratings.title_popularity(spark, small_dir))
    join_at = plan.index("Join")
    assert "partial_count" in plan[join_at:]
