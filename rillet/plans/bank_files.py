"""Bank contacts from semicolon-separated, quoted export files.

One pattern decides whether a line is well formed: seventeen fields, each either
quoted to its end or not opened by a quote. Everything runs as native
expressions; malformed lines are set aside with their file and line number.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.csvline import split_csv
from rillet.functions.numbers import negative_decimal, negative_int
from rillet.sources.lines import read_numbered_lines
from rillet.sources.tables import read_table

FIELDS = ["age", "job", "marital", "education", "credit_default", "balance", "housing", "loan", "contact", "day", "month",
          "duration", "campaign", "pdays", "previous", "poutcome", "subscribed"]
INTEGERS = {"age", "day", "duration", "campaign", "pdays", "previous"}
HEADER = r'\A(?:age|"age")(?:;|\z)'
# Applied to the line with a semicolon before it, so that every field starts with one.
WELL_FORMED = r'\A(?:;(?:"(?:[^"]++|"")*+"(?=;|\z)|(?!")[^;]*+)){%d}\z' % len(FIELDS)


def contact_lines(lines: DataFrame) -> DataFrame:
    """Distinct data lines, neither blank nor headers, and whether they are ``well_formed``."""
    return (lines.select("file_name", "line_no", "line").distinct()
            .where(F.col("line").rlike(r"\S") & ~F.col("line").rlike(HEADER))
            .withColumn("well_formed", F.concat(F.lit(";"), "line").rlike(WELL_FORMED)))


def typed_contacts(lines: DataFrame) -> DataFrame:
    """The fields of well-formed lines; a number that cannot be read is null."""
    def typed(position: int, name: str) -> F.Column:
        text = F.get("_fields", F.lit(position))
        if name in INTEGERS:
            text = negative_int(text)
        elif name == "balance":
            text = negative_decimal(text)
        return text.alias(name)

    return (lines.where("well_formed").withColumn("_fields", split_csv(F.col("line"), ";"))
            .select("file_name", "line_no", *[typed(i, name) for i, name in enumerate(FIELDS)]))


def bank_file_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed contacts of all stored export lines."""
    return typed_contacts(contact_lines(read_table(spark, base_dir, "bank_file_lines")))


def import_bank_files(spark: SparkSession, folder: str, table: str, rejected: str) -> None:
    """Read the export files of ``folder``; write the contact table and the malformed lines."""
    lines = contact_lines(read_numbered_lines(spark, folder, source_col="file_name")).persist(StorageLevel.DISK_ONLY)
    try:
        typed_contacts(lines).write.mode("errorifexists").parquet(table)
        lines.where("NOT well_formed").select("file_name", "line_no", "line").write.mode("errorifexists").parquet(rejected)
    finally:
        lines.unpersist()
