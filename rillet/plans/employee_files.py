"""Employee records from files of JSON lines: a typed table and the lines that cannot be read.

A line counts as a record if, apart from white space around it, it is exactly one
valid JSON object. Spark's own JSON reader is more lenient (it takes the first
of two objects on a line) and rewrites numbers, so lines are parsed in Arrow
batches by Python's parser, which keeps numbers as they were written.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.numbers import plain_decimal
from rillet.sources.lines import read_numbered_lines
from rillet.sources.tables import read_table

FIELDS = ["name", "gender", "deptid", "age", "salary"]
RECORD = T.StructType([T.StructField("readable", T.BooleanType()), *[T.StructField(field, T.StringType()) for field in FIELDS]])
WHITE_SPACE = " \t\n\r\x0b\x0c"


def _no_constant(text: str):
    raise ValueError(f"{text} is not JSON")


def record_texts(line: str) -> dict[str, str | None] | None:
    """The texts of the record's fields, or None if the line is not one JSON object.

    A string gives its content and a number its digits as written; anything else
    has no text. Half a surrogate pair, which no text can hold, becomes U+FFFD.
    An object nested too deeply for the parser counts as unreadable.
    """
    try:
        record = json.loads(line.strip(WHITE_SPACE), parse_int=str, parse_float=str, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(record, dict):
        return None
    texts = {field: record.get(field) for field in FIELDS}
    return {field: text.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(text, str) else None
            for field, text in texts.items()}


@F.pandas_udf(RECORD)
def parsed_records(lines: pd.Series) -> pd.DataFrame:
    records = [record_texts(line) for line in lines]
    return pd.DataFrame({"readable": [record is not None for record in records],
                         **{field: pd.Series([(record or {}).get(field) for record in records], dtype=object)
                            for field in FIELDS}})


def parse_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that are not blank, each with its parsed ``record``."""
    return (lines.select("file_name", "line_no", "line").distinct().where(F.col("line").rlike(r"\S"))
            .withColumn("record", parsed_records("line")))


def typed_employees(parsed: DataFrame) -> DataFrame:
    """The readable records, age and salary as numbers where they are plain decimal text."""
    return parsed.where("record.readable").select(
        "file_name", "line_no", *[f"record.{field}" for field in ("name", "gender", "deptid")],
        *[plain_decimal(f"record.{field}").alias(field) for field in ("age", "salary")])


def employee_json_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed employee records of all stored feed lines."""
    return typed_employees(parse_lines(read_table(spark, base_dir, "hr_json_lines")))


def import_json_files(spark: SparkSession, folder: str, table: str, rejected: str) -> None:
    """Read the JSON-lines files of ``folder``; write the employee table and the rejected lines."""
    parsed = parse_lines(read_numbered_lines(spark, folder, source_col="file_name")).persist(StorageLevel.DISK_ONLY)
    try:
        typed_employees(parsed).write.mode("errorifexists").parquet(table)
        parsed.where("NOT record.readable").select("file_name", "line_no", "line").write.mode("errorifexists").parquet(rejected)
    finally:
        parsed.unpersist()
