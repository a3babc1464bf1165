"""HR change-feed jobs: current records, department reports, validation.

The feed keeps values as text, the way the JSON source sends them. A record
is versioned by ``updated_at``; whole rows may repeat. The current record of
an employee is its latest version (rillet.operators.latest), computed with a
partial aggregate so repeated versions are reduced before the exchange.
Departments are a small reference table; joins to it happen after the
employee rows are aggregated where the report allows, and otherwise leave
the strategy to the planner's size-based choice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.numbers import plain_decimal
from rillet.operators.latest import latest_per_key
from rillet.operators.mergelog import MergeLog
from rillet.session import work_dir
from rillet.sources.tables import read_table
from rillet.streaming.feeds import FILES_PER_BATCH, file_stream, stream_into_log

COLUMNS = ["emp_id", "name", "gender", "deptid", "age", "salary", "updated_at"]
FEED_SCHEMA = T.StructType([
    T.StructField("emp_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("deptid", T.StringType()),
    T.StructField("age", T.StringType()), T.StructField("salary", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read feed records from JSON lines with the feed's explicit schema.

    Numbers stay text, as the feed sends them (quoted); they are typed by
    the jobs that need them, so one odd value never fails the read.
    """
    return spark.read.schema(FEED_SCHEMA).json(path)


def employee_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employees").select(*COLUMNS)


def departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "departments").select("dept_id", "dept_name")


def current_records(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version per emp_id (rows equal in emp_id and updated_at are copies).

    ``columns`` limits the carried columns to those a job needs; since
    versions equal in (emp_id, updated_at) are identical, the projection of
    the latest version equals the latest version of the projection, and the
    scan reads only those columns.
    """
    wanted = set(columns or COLUMNS) | {"emp_id", "updated_at"}
    keep = [c for c in COLUMNS if c in wanted]
    return latest_per_key(feed.select(*keep), ["emp_id"], "updated_at")


def with_numbers(df: DataFrame) -> DataFrame:
    """Add age_num and salary_num (plain decimal text, else null)."""
    return df.withColumns({"age_num": plain_decimal("age"), "salary_num": plain_decimal("salary")})


def dept_key() -> F.Column:
    """The department id a record points to: deptid trimmed of spaces."""
    return F.trim(F.col("deptid"))


def current(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current records of the stored feed, limited to ``columns`` when given."""
    return current_records(employee_feed(spark, base_dir), columns)


# --- queries -------------------------------------------------------------------

def employee_gender_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current employees per exact gender text (null is its own group)."""
    return current(spark, base_dir, ["gender"]).groupBy("gender").agg(F.count(F.lit(1)).alias("employees"))


def employee_age_filter(spark: SparkSession, base_dir: str, age: float = 40) -> DataFrame:
    """Current employees whose age number equals ``age``."""
    return current(spark, base_dir).where(plain_decimal("age") == F.lit(float(age)))


def employee_high_salary_sql(spark: SparkSession, base_dir: str, min_salary: float = 4000,
                             view: str = "current_employees") -> DataFrame:
    """Current employees earning more than ``min_salary``, selected by SQL."""
    current(spark, base_dir).withColumn("salary_num", plain_decimal("salary")) \
        .createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} WHERE salary_num > :min_salary",
                     args={"min_salary": float(min_salary)})


def employee_dept_salary_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean salary and maximum age per trimmed department id, no join."""
    return (with_numbers(current(spark, base_dir, ["deptid", "age", "salary"]))
            .groupBy(dept_key().alias("deptid"))
            .agg(F.count(F.lit(1)).alias("employees"), F.avg("salary_num").alias("mean_salary"),
                 F.max("age_num").alias("max_age")))


def employee_department_report(spark: SparkSession, base_dir: str, min_age: float = 30) -> DataFrame:
    """Mean salary and maximum age per department for employees older than ``min_age``.

    Aggregated by department id first; only the per-department rows meet
    the department table, so the join is tiny whatever the feed size.
    """
    per_dept = (with_numbers(current(spark, base_dir, ["deptid", "age", "salary"]))
                .where(F.col("age_num") > F.lit(float(min_age)))
                .groupBy(dept_key().alias("dept_id"))
                .agg(F.count(F.lit(1)).alias("employees"), F.avg("salary_num").alias("mean_salary"),
                     F.max("age_num").alias("max_age")))
    return (per_dept.join(departments(spark, base_dir), "dept_id")
            .select("dept_id", "dept_name", "employees", "mean_salary", "max_age"))


def employee_department_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current records side by side with their department's row (inner join)."""
    emps = current(spark, base_dir)
    depts = departments(spark, base_dir)
    return (emps.join(depts, dept_key() == depts["dept_id"], "inner")
            .select(*[emps[c] for c in COLUMNS], depts["dept_id"], depts["dept_name"]))


PROBLEM_CODES = ["bad_age", "bad_gender", "bad_salary", "no_dept"]


def validate_feed(feed: DataFrame, depts: DataFrame) -> DataFrame:
    """Every distinct version with typed numbers and a sorted list of problems."""
    versions = feed.select(*COLUMNS).dropDuplicates(["emp_id", "updated_at"])
    known = depts.select(F.col("dept_id").alias("_dept")).distinct()
    joined = versions.join(known, dept_key() == F.col("_dept"), "left")
    checks = {
        "bad_age": plain_decimal("age").isNull(),
        "bad_gender": ~F.coalesce(F.col("gender").isin("male", "female"), F.lit(False)),
        "bad_salary": plain_decimal("salary").isNull(),
        "no_dept": F.col("_dept").isNull(),
    }
    problems = F.array_compact(F.array(*[F.when(checks[c], F.lit(c)) for c in PROBLEM_CODES]))
    return joined.select(*COLUMNS, plain_decimal("age").alias("age_num"),
                         plain_decimal("salary").alias("salary_num"), problems.alias("problems"))


def employee_valid_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed versions that pass every check, with typed age and salary."""
    return (validate_feed(employee_feed(spark, base_dir), departments(spark, base_dir))
            .where(F.size("problems") == 0)
            .select("emp_id", "name", "gender", F.trim("deptid").alias("deptid"),
                    F.col("age_num").alias("age"), F.col("salary_num").alias("salary"), "updated_at"))


def employee_feed_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct (emp_id, updated_at): typed age and salary and problem codes."""
    return validate_feed(employee_feed(spark, base_dir), departments(spark, base_dir)) \
        .select("emp_id", "updated_at", "age_num", "salary_num", "problems")


def validate_feed_job(spark: SparkSession, base_dir: str, valid_path: str,
                      quarantine_path: str) -> None:
    """Write valid versions to a typed table and the rest to a quarantine table."""
    # Feeds two outputs; kept on executor disks, since it is as large as the feed.
    checked = validate_feed(employee_feed(spark, base_dir), departments(spark, base_dir)).persist(
        StorageLevel.DISK_ONLY)
    try:
        (checked.where(F.size("problems") == 0)
         .select("emp_id", "name", "gender", F.trim("deptid").alias("deptid"),
                 F.col("age_num").alias("age"), F.col("salary_num").alias("salary"), "updated_at")
         .write.mode("errorifexists").parquet(valid_path))
        checked.where(F.size("problems") > 0).write.mode("errorifexists").parquet(quarantine_path)
    finally:
        checked.unpersist()


# --- snapshot maintained by merging the feed -------------------------------------

def snapshot(log: MergeLog, schema) -> DataFrame:
    """The current employee table: latest version per emp_id over all batches."""
    return current_records(log.read(schema))


def compact_snapshot(log: MergeLog) -> str:
    """Fold every committed feed batch into a new snapshot of current records."""
    return log.compact(FEED_SCHEMA, current_records)


def merge_feed(spark: SparkSession, feed_dir: str, log_root: str, checkpoint_dir: str,
               glob: str | None = None, files_per_batch: int = 1) -> MergeLog:
    """Stream feed files into the snapshot's merge log, a bounded batch at a time."""
    stream = file_stream(spark, feed_dir, FEED_SCHEMA, glob=glob, max_files_per_trigger=files_per_batch)
    log = stream_into_log(spark, stream.select(*COLUMNS), log_root, checkpoint_dir)
    log.maybe_compact(FEED_SCHEMA, current_records)
    return log


def employee_snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current employee table after merging the whole change feed by emp_id."""
    root = work_dir(spark, "employee-snapshot")
    log = merge_feed(spark, base_dir, f"{root}/log", f"{root}/checkpoint", glob="employees.parquet",
                     files_per_batch=FILES_PER_BATCH)
    return snapshot(log, FEED_SCHEMA)


# --- SQL statements of the same results, for checking -------------------------

_CURRENT_SQL = """
WITH cur AS (
  SELECT emp_id, name, gender, deptid, age, salary, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY updated_at DESC) AS r FROM employees)
  WHERE r = 1
), num AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(age, ' '), '[0-9]+(\\.[0-9]+)?') THEN CAST(trim(age, ' ') AS DOUBLE) END AS age_num,
    CASE WHEN regexp_full_match(trim(salary, ' '), '[0-9]+(\\.[0-9]+)?') THEN CAST(trim(salary, ' ') AS DOUBLE) END AS salary_num
  FROM cur
)
"""

EMPLOYEE_GENDER_COUNTS_SQL = _CURRENT_SQL + "SELECT gender, count(*) AS employees FROM cur GROUP BY gender"

EMPLOYEE_AGE_FILTER_SQL = _CURRENT_SQL + """
SELECT emp_id, name, gender, deptid, age, salary, updated_at FROM num WHERE age_num = 40
"""

EMPLOYEE_HIGH_SALARY_SQL = _CURRENT_SQL + """
SELECT emp_id, name, gender, deptid, age, salary, updated_at, salary_num FROM num WHERE salary_num > 4000
"""

EMPLOYEE_DEPT_SALARY_AGE_SQL = _CURRENT_SQL + """
SELECT trim(deptid, ' ') AS deptid, count(*) AS employees, avg(salary_num) AS mean_salary, max(age_num) AS max_age
FROM num GROUP BY trim(deptid, ' ')
"""

EMPLOYEE_DEPARTMENT_REPORT_SQL = _CURRENT_SQL + """
SELECT d.dept_id, d.dept_name, count(*) AS employees, avg(salary_num) AS mean_salary, max(age_num) AS max_age
FROM num JOIN departments d ON trim(num.deptid, ' ') = d.dept_id
WHERE age_num > 30
GROUP BY d.dept_id, d.dept_name
"""

EMPLOYEE_DEPARTMENT_JOIN_SQL = _CURRENT_SQL + """
SELECT c.emp_id, c.name, c.gender, c.deptid, c.age, c.salary, c.updated_at, d.dept_id, d.dept_name
FROM cur c JOIN departments d ON trim(c.deptid, ' ') = d.dept_id
"""

EMPLOYEE_SNAPSHOT_SQL = _CURRENT_SQL + "SELECT * FROM cur"

EMPLOYEE_VALID_RECORDS_SQL = """
WITH v AS (SELECT DISTINCT ON (emp_id, updated_at) * FROM employees),
num AS (
  SELECT v.*, trim(v.deptid, ' ') AS d,
    CASE WHEN regexp_full_match(trim(age, ' '), '[0-9]+(\\.[0-9]+)?') THEN CAST(trim(age, ' ') AS DOUBLE) END AS age_num,
    CASE WHEN regexp_full_match(trim(salary, ' '), '[0-9]+(\\.[0-9]+)?') THEN CAST(trim(salary, ' ') AS DOUBLE) END AS salary_num
  FROM v
)
SELECT emp_id, name, gender, d AS deptid, age_num AS age, salary_num AS salary, updated_at
FROM num JOIN departments ON num.d = departments.dept_id
WHERE age_num IS NOT NULL AND salary_num IS NOT NULL AND gender IN ('male', 'female')
"""

EMPLOYEE_FEED_VALIDATE_SQL = """
WITH v AS (SELECT DISTINCT ON (emp_id, updated_at) * FROM employees),
num AS (
  SELECT v.*,
    CASE WHEN regexp_full_match(trim(age, ' '), '[0-9]+(\\.[0-9]+)?') THEN CAST(trim(age, ' ') AS DOUBLE) END AS age_num,
    CASE WHEN regexp_full_match(trim(salary, ' '), '[0-9]+(\\.[0-9]+)?') THEN CAST(trim(salary, ' ') AS DOUBLE) END AS salary_num,
    d.dept_id AS matched
  FROM v LEFT JOIN departments d ON trim(v.deptid, ' ') = d.dept_id
)
SELECT emp_id, updated_at, age_num, salary_num,
  list_filter([CASE WHEN age_num IS NULL THEN 'bad_age' END,
               CASE WHEN gender IS NULL OR gender NOT IN ('male', 'female') THEN 'bad_gender' END,
               CASE WHEN salary_num IS NULL THEN 'bad_salary' END,
               CASE WHEN matched IS NULL THEN 'no_dept' END], lambda x: x IS NOT NULL) AS problems
FROM num
"""
