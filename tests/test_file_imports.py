"""Employee and bank files read into typed tables; histories from the change feed."""

from __future__ import annotations

import csv
import os
import re

import pytest

from rillet.plans import bank_files, employee_files, employee_history, scorecards
from table_comparison import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql,tables", [
    (employee_history.employee_department_moves, employee_history.EMPLOYEE_DEPARTMENT_MOVES_SQL, ["employees", "departments"]),
    (employee_history.employee_monthly_headcount, employee_history.EMPLOYEE_MONTHLY_HEADCOUNT_SQL, ["employees", "departments"]),
    (employee_history.employee_history_table, employee_history.EMPLOYEE_HISTORY_SQL, ["employees"]),
    (scorecards.scorecard_player_form, scorecards.SCORECARD_PLAYER_FORM_SQL, ["scorecards"]),
], ids=["moves", "headcount", "history", "form"])
def test_matches_sql(spark, request, which, query, sql, tables):
    base = request.getfixturevalue(which)
    assert_same_rows(query(spark, base), sql, base, tables)


# Made-up feed lines for the test, and the record each gives: None for a rejected line.
FEED = [
    ('{"name": "Ann", "gender": "female", "deptid": "120", "age": "40", "salary": 4500.50}', ("Ann", "female", "120", 40.0, 4500.5)),
    (' {"age":4e1,"salary":" 70 ","deptid":120,"name":null} \t', (None, None, "120", None, 70.0)),
    ('{"name":"a","name":"\\u00e1{,}","Age":"3","contact":{"age":"9"},"gender":true}', ("á{,}", None, None, None, None)),
    ('{"name":"\\ud800x"}', ("�x", None, None, None, None)),
    ("{}", (None,) * 5),
    ('{"name":"a"} {"name":"b"}', None), ('[{"name":"a"}]', None), ("{'name':'a'}", None), ('{"name":"a",}', None),
    ('{"age":NaN}', None), ('{"name":"a"', None), ("# note", None), ("[" * 100_000, None),
]


def test_json_files_give_a_table_and_rejected_lines(spark, scratch):
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as out:
        out.write("\n".join([line for line, _ in FEED] + ["", "  \t"]) + "\n")
    table, rejected = os.path.join(scratch, "table"), os.path.join(scratch, "rejected")
    employee_files.import_json_files(spark, folder, table, rejected)
    got = {row.line_no: tuple(row)[2:] for row in spark.read.parquet(table).collect()}
    assert got == {i: record for i, (_, record) in enumerate(FEED, 1) if record is not None}
    assert {row.line_no: row.line for row in spark.read.parquet(rejected).collect()} == {
        i: line for i, (line, record) in enumerate(FEED, 1) if record is None}


def fields_of(line: str) -> list[str] | None:
    """Plain parser of one export line, character by character; None if it is malformed."""
    fields, at = [], 0
    while True:
        if line[at:at + 1] == '"':
            text, at = "", at + 1
            while line[at:at + 2] == '""' or line[at:at + 1] not in ('"', ""):
                text, at = text + line[at], at + (2 if line[at] == '"' else 1)
            if line[at:at + 1] != '"' or line[at + 1:at + 2] not in (";", ""):
                return None
            at += 1
        else:
            end = line.find(";", at)
            end = len(line) if end < 0 else end
            text, at = line[at:end], end
        fields.append(text)
        if at >= len(line):
            return fields if len(fields) == 17 else None
        at += 1


def expected_contact(fields: list[str]) -> tuple:
    found = []
    for name, text in zip(bank_files.FIELDS, fields):
        trimmed = text.strip(" ")
        if name in bank_files.INTEGERS:
            text = int(trimmed) if re.fullmatch("-?[0-9]+", trimmed) and -2**31 <= int(trimmed) < 2**31 else None
        elif name == "balance":
            text = float(trimmed) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", trimmed) else None
        found.append(text)
    return tuple(found)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_contacts_match_a_plain_parser(spark, request, which):
    base = request.getfixturevalue(which)
    lines = {(r.file_name, r.line_no): r.line for r in spark.read.parquet(f"{base}/bank_file_lines.parquet").collect()}
    want = {}
    for key, line in lines.items():
        fields = fields_of(line)
        if line.strip() and fields is not None and fields[0] != "age":
            want[key] = expected_contact(fields)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in bank_files.bank_file_import(spark, base).collect()}
    assert want and got == want


def test_bank_files_give_a_table_and_malformed_lines(spark, scratch):
    # Made-up export lines for the test.
    row = ["35", "a;b", 'say "x"', "", "no", "-1.5", "no", "no", "cell", "1", "may", "9" * 12, "1", "-1", "0", "?", "x" * 100_000]
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as out:
        writer = csv.writer(out, delimiter=";", quoting=csv.QUOTE_ALL, lineterminator="\n")
        writer.writerows([bank_files.FIELDS, row, row[:16]])
        out.write('"35"x' + ";1" * 16 + "\n" + "1;" * 16 + '"open' + "y" * 100_000 + "\n\n")
    table, rejected = os.path.join(scratch, "table"), os.path.join(scratch, "rejected")
    bank_files.import_bank_files(spark, folder, table, rejected)
    assert [tuple(r)[1:] for r in spark.read.parquet(table).collect()] == [(2, *expected_contact(row))]
    assert sorted(r.line_no for r in spark.read.parquet(rejected).collect()) == [3, 4, 5]
