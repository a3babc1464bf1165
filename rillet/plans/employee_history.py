"""What the change feed tells over time: each employee's history, moves between departments, monthly headcount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.numbers import plain_decimal
from rillet.operators.latest import latest_per_key
from rillet.plans.employees import COLUMNS, FEED_SCHEMA, departments, dept_key, employee_feed
from rillet.session import work_dir
from rillet.streaming.feeds import FILES_PER_BATCH, file_stream, run_reduced

FACTS = ["name", "gender", "deptid", "age", "salary"]


def history_periods(versions: DataFrame) -> DataFrame:
    """(emp_id, valid_from, valid_to, facts): from when until when each employee's record said what.

    A version that repeats the facts of the one before it continues that period. ``valid_to`` is null while a period is open.
    """
    history = Window.partitionBy("emp_id").orderBy("updated_at")
    facts = F.struct(*FACTS)
    return (versions.withColumn("_before", F.lag(facts).over(history)).where(~facts.eqNullSafe(F.col("_before")))
            .select("emp_id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(history).alias("valid_to"), *FACTS))


def merge_history(spark: SparkSession, feed_dir: str, root: str, glob: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Merge feed files that are new since the last run into the history under ``root``; return its periods.

    The stored table keeps every version once, also one that changes nothing: a version that arrives
    late can come between two equal ones and make the second a change. Periods are drawn from the
    versions when the table is read, so a late version corrects its neighbours and a repeated one has no effect.
    """
    stream = file_stream(spark, feed_dir, FEED_SCHEMA, glob=glob, max_files_per_trigger=files_per_batch)
    return history_periods(run_reduced(spark, stream.select(*COLUMNS), root, DataFrame.distinct, DataFrame.distinct))


def employee_history_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was recorded about every employee at any time, after merging the whole change feed."""
    return merge_history(spark, base_dir, work_dir(spark, "employee-history"), glob="employees.parquet")


def employee_department_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions whose department differs from that of the employee's version before.

    Versions that name no known department are left out before the comparison.
    """
    versions = (employee_feed(spark, base_dir).select("emp_id", "updated_at", dept_key().alias("dept_id")).distinct()
                .join(departments(spark, base_dir), "dept_id"))
    history = Window.partitionBy("emp_id").orderBy("updated_at")
    return (versions.select("emp_id", F.col("updated_at").alias("moved_at"),
                            F.lag("dept_id").over(history).alias("old_dept_id"),
                            F.lag("dept_name").over(history).alias("old_dept_name"),
                            F.col("dept_id").alias("new_dept_id"), F.col("dept_name").alias("new_dept_name"))
            .where("old_dept_id <> new_dept_id"))


def employee_monthly_headcount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees and their salary total per department at the end of each month.

    The last version of a month holds until the month of the employee's next one,
    or to the end of the feed. Employees of a department with the same first and last
    month are added up before the months between are listed, so the rows that are
    listed depend on the number of months and departments, not on that of employees.
    """
    feed = employee_feed(spark, base_dir)
    month = F.trunc("updated_at", "month")
    last = feed.select(F.max(month)).scalar()
    states = latest_per_key(feed.select("emp_id", month.alias("month"), "updated_at", "deptid", "salary"),
                            ["emp_id", "month"], "updated_at")
    following = F.lead("month").over(Window.partitionBy("emp_id").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), last)
    return (states.select(dept_key().alias("dept_id"), plain_decimal("salary").alias("salary"), "month", until.alias("_until"))
            .groupBy("dept_id", "month", "_until").agg(F.count(F.lit(1)).alias("employees"), F.sum("salary").alias("salary_total"))
            .withColumn("month", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))))
            .groupBy("month", "dept_id").agg(F.sum("employees").alias("employees"), F.sum("salary_total").alias("salary_total"))
            .join(departments(spark, base_dir), "dept_id")
            .select("month", "dept_id", "dept_name", "employees", "salary_total"))


# --- SQL statements of the same results, for checking -------------------------

EMPLOYEE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT emp_id, updated_at, name, gender, deptid, age, salary FROM employees),
b AS (SELECT *, lag({'n': name, 'g': gender, 'd': deptid, 'a': age, 's': salary}) OVER h AS before, row_number() OVER h AS r
      FROM v WINDOW h AS (PARTITION BY emp_id ORDER BY updated_at))
SELECT emp_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY emp_id ORDER BY updated_at) AS valid_to,
       name, gender, deptid, age, salary
FROM b WHERE r = 1 OR name IS DISTINCT FROM before.n OR gender IS DISTINCT FROM before.g OR deptid IS DISTINCT FROM before.d
          OR age IS DISTINCT FROM before.a OR salary IS DISTINCT FROM before.s
"""

EMPLOYEE_DEPARTMENT_MOVES_SQL = """
WITH v AS (SELECT DISTINCT emp_id, updated_at, dept_id, dept_name
           FROM employees JOIN departments ON trim(deptid, ' ') = dept_id),
w AS (SELECT emp_id, updated_at AS moved_at, lag(dept_id) OVER h AS old_dept_id, lag(dept_name) OVER h AS old_dept_name,
             dept_id AS new_dept_id, dept_name AS new_dept_name
      FROM v WINDOW h AS (PARTITION BY emp_id ORDER BY updated_at))
SELECT * FROM w WHERE old_dept_id <> new_dept_id
"""

EMPLOYEE_MONTHLY_HEADCOUNT_SQL = """
WITH m AS (SELECT unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)),
                                         INTERVAL 1 MONTH)) AS month FROM employees),
s AS (SELECT m.month, e.emp_id, arg_max(coalesce(trim(e.deptid, ' '), ''), e.updated_at) AS d,
             arg_max(coalesce(trim(e.salary, ' '), ''), e.updated_at) AS salary
      FROM m JOIN employees e ON e.updated_at < m.month + INTERVAL 1 MONTH GROUP BY m.month, e.emp_id)
SELECT CAST(month AS DATE) AS month, dept_id, dept_name, count(*) AS employees,
       sum(CASE WHEN regexp_full_match(salary, '[0-9]+(\\.[0-9]+)?') THEN CAST(salary AS DOUBLE) END) AS salary_total
FROM s JOIN departments ON d = dept_id GROUP BY ALL
"""
