"""HR feed jobs against SQL statements of the same results, plus merge laws."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from table_comparison import assert_same_rows, normalised
from rillet.plans import employees as e

CASES = [
    (e.employee_gender_counts, e.EMPLOYEE_GENDER_COUNTS_SQL),
    (e.employee_age_filter, e.EMPLOYEE_AGE_FILTER_SQL),
    (e.employee_high_salary_sql, e.EMPLOYEE_HIGH_SALARY_SQL),
    (e.employee_dept_salary_age, e.EMPLOYEE_DEPT_SALARY_AGE_SQL),
    (e.employee_department_report, e.EMPLOYEE_DEPARTMENT_REPORT_SQL),
    (e.employee_department_join, e.EMPLOYEE_DEPARTMENT_JOIN_SQL),
    (e.employee_feed_validate, e.EMPLOYEE_FEED_VALIDATE_SQL),
    (e.employee_snapshot_upsert, e.EMPLOYEE_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), sql, base, ["employees", "departments"])


def _feed(spark, rows):
    return spark.createDataFrame(rows, e.FEED_SCHEMA)


T1, T2, T3 = datetime(2026, 1, 1), datetime(2026, 2, 1), datetime(2026, 3, 1)


def test_number_rules_and_problems(spark):
    feed = _feed(spark, [
        (1, "A", "male", " 120", "45.0", "4,500", T1),
        (2, "B", "Female", "999", "n/a", "5000.50", T1),
        (3, "C", None, None, "7", "", T1),
    ])
    depts = spark.createDataFrame([("120", "Fleet")], "dept_id string, dept_name string")
    got = {r["emp_id"]: (r["age_num"], r["salary_num"], r["problems"])
           for r in e.validate_feed(feed, depts).collect()}
    assert got == {1: (45.0, None, ["bad_salary"]),
                   2: (None, 5000.5, ["bad_age", "bad_gender", "no_dept"]),
                   3: (7.0, None, ["bad_gender", "bad_salary", "no_dept"])}


def test_snapshot_laws(spark, scratch):
    rows = [(1, "old", "male", "100", "30", "1", T1), (1, "new", "male", "100", "31", "2", T3),
            (2, "only", "female", "110", "40", "3", T2), (1, "mid", "male", "100", "30", "1", T2)]
    feed_dir = os.path.join(scratch, "feed")
    # Three arriving files, the newest version of employee 1 in the first one.
    for i, chunk in enumerate([[rows[1]], [rows[0], rows[2]], [rows[3]]]):
        _feed(spark, chunk).coalesce(1).write.parquet(os.path.join(feed_dir, f"part{i}"))
    root = os.path.join(scratch, "snap")
    log = e.merge_feed(spark, feed_dir + "/*", f"{root}/log", f"{root}/ckpt")
    first = normalised(e.snapshot(log, e.FEED_SCHEMA).collect())
    assert [(r[0], r[1]) for r in first] == [(1, "new"), (2, "only")]
    assert len(log.committed()) == 3
    # Replaying a committed batch id changes nothing; a rerun resumes with nothing new.
    assert log.append(0, _feed(spark, [rows[0]])) is False
    log = e.merge_feed(spark, feed_dir + "/*", f"{root}/log", f"{root}/ckpt")
    assert normalised(e.snapshot(log, e.FEED_SCHEMA).collect()) == first
    # A new file arriving after the stop is picked up once.
    _feed(spark, [(2, "newer", "female", "110", "41", "4", T3)]).coalesce(1).write.parquet(os.path.join(feed_dir, "part9"))
    log = e.merge_feed(spark, feed_dir + "/*", f"{root}/log", f"{root}/ckpt")
    names = sorted((r["emp_id"], r["name"]) for r in e.snapshot(log, e.FEED_SCHEMA).collect())
    assert names == [(1, "new"), (2, "newer")] and len(log.committed()) == 4
    e.compact_snapshot(log)
    assert sorted((r["emp_id"], r["name"]) for r in e.snapshot(log, e.FEED_SCHEMA).collect()) == names


def test_validate_job_writes_both_tables(spark, small_dir, scratch):
    valid, bad = os.path.join(scratch, "valid"), os.path.join(scratch, "bad")
    e.validate_feed_job(spark, small_dir, valid, bad)
    total = e.employee_feed_validate(spark, small_dir).count()
    assert spark.read.parquet(valid).count() + spark.read.parquet(bad).count() == total
    assert spark.read.parquet(bad).where(F.size("problems") == 0).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_valid_records_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(e.employee_valid_records(spark, base), e.EMPLOYEE_VALID_RECORDS_SQL, base,
                     ["employees", "departments"])


def test_read_feed_json_keeps_text(spark, scratch):
    path = os.path.join(scratch, "feed.json")
    with open(path, "w") as fh:
        # Made-up feed records for the test.
        fh.write('{"emp_id": 7, "name": "A", "gender": "male", "deptid": "100", "age": "40", '
                 '"salary": "4,500", "updated_at": "2026-01-01T00:00:00Z"}\n')
        fh.write('{"emp_id": 8, "name": "B", "age": "n/a", "updated_at": "2026-01-02T00:00:00Z"}\n')
    rows = {r.emp_id: r for r in e.read_feed_json(spark, path).collect()}
    assert rows[7].salary == "4,500" and rows[8].age == "n/a" and rows[8].deptid is None
    assert rows[7].updated_at == datetime(2026, 1, 1)


def test_log_compacts_past_its_part_limit(spark, scratch):
    from rillet.operators.mergelog import MergeLog
    log = MergeLog(spark, os.path.join(scratch, "log"))
    for i in range(5):
        log.append(i, _feed(spark, [(i % 2, f"v{i}", "male", "100", "30", "1", datetime(2026, 1, i + 1))]))
    assert log.maybe_compact(e.FEED_SCHEMA, e.current_records, max_parts=10) is None
    assert log.maybe_compact(e.FEED_SCHEMA, e.current_records, max_parts=3) is not None
    assert log.part_count() == 1
    assert sorted((r.emp_id, r.name) for r in e.snapshot(log, e.FEED_SCHEMA).collect()) == [(0, "v4"), (1, "v3")]
