"""Fuel-economy jobs: imputation, statistics, correlations, split, regression.

Horsepower arrives as text with a ``?`` sentinel and padded or decimal
forms; it is read as a number with a fixed fill value for anything
unreadable. Statistics and correlations are single aggregates over all
columns (rillet.operators.stats); the regression is ``pyspark.ml``'s
ordinary least squares on a seeded, key-hashed train/test split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.numbers import decimal_or_fill, signed_decimal
from rillet.functions.sampling import is_held_out, split_side
from rillet.learn.evaluation import r_squared
from rillet.learn.pipelines import fit_cached
from rillet.operators.stats import column_stats, correlation_matrix, label_correlation
from rillet.sources.tables import read_table

# Fill value for unreadable horsepower: a fixed number, not the column mean.
HORSEPOWER_FILL = 80.0
MEASURES = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year"]
REGRESSORS = ["cylinders", "horsepower", "model_year"]
TEST_PERCENT = 10
SPLIT_SEED = 42


def horsepower_number(fill: float = HORSEPOWER_FILL) -> F.Column:
    return decimal_or_fill("horsepower", fill)


def measures(spark: SparkSession, base_dir: str, fill: float = HORSEPOWER_FILL) -> DataFrame:
    """Numeric measures with horsepower imputed."""
    return read_table(spark, base_dir, "fuel_economy").select(
        "test_id", *[F.col(c).cast("double").alias(c) if c != "horsepower"
                     else horsepower_number(fill).alias("horsepower") for c in MEASURES])


def fuel_economy_impute_horsepower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Horsepower as a number, the fill value used for unreadable text."""
    parsed = signed_decimal("horsepower")
    return read_table(spark, base_dir, "fuel_economy").select(
        "test_id", horsepower_number().alias("horsepower_num"), parsed.isNull().alias("imputed"))


def fuel_economy_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample variance, min and max of each measure."""
    return column_stats(measures(spark, base_dir), MEASURES)


def fuel_economy_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measures."""
    return correlation_matrix(measures(spark, base_dir), MEASURES)


def fuel_economy_label_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of mpg with each other measure, and the rows used."""
    return label_correlation(measures(spark, base_dir), "mpg", MEASURES[1:])


def fuel_economy_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 90/10 train/test side of each test id."""
    return read_table(spark, base_dir, "fuel_economy").select(
        "test_id", split_side("test_id", TEST_PERCENT, SPLIT_SEED).alias("side"))


@dataclass
class RegressionResult:
    model: PipelineModel
    predictions: DataFrame
    intercept: float
    coefficients: dict[str, float]
    r2: float | None


def fit_mpg_regression(spark: SparkSession, base_dir: str) -> RegressionResult:
    """OLS of mpg on cylinders, horsepower and model year, fitted on the
    training side; predictions and R-squared on the held-out side."""
    rows = measures(spark, base_dir).where(F.col("mpg").isNotNull()) \
        .withColumn("_test", is_held_out("test_id", TEST_PERCENT, SPLIT_SEED))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=REGRESSORS, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="mpg", regParam=0.0,
                         elasticNetParam=0.0, fitIntercept=True, solver="normal", maxIter=10),
    ])
    model = fit_cached(pipeline, rows.where(~F.col("_test")))
    predictions = model.transform(rows.where(F.col("_test"))).select("test_id", "mpg", "prediction")
    lr = model.stages[-1]
    return RegressionResult(model=model, predictions=predictions, intercept=float(lr.intercept),
                            coefficients=dict(zip(REGRESSORS, map(float, lr.coefficients))),
                            r2=r_squared(predictions, "mpg", "prediction"))


def mpg_linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of the mileage regression."""
    return fit_mpg_regression(spark, base_dir).predictions


def mpg_regression_job(spark: SparkSession, base_dir: str, model_path: str) -> dict:
    """Fit, save the model and report intercept, coefficients and held-out R-squared."""
    result = fit_mpg_regression(spark, base_dir)
    result.model.write().save(model_path)
    return {"intercept": result.intercept, "coefficients": result.coefficients, "r2": result.r2,
            "model_path": model_path}


# --- SQL statements of the same results, for checking -------------------------

_MEASURES_SQL = """
WITH m AS (
  SELECT test_id, mpg, CAST(cylinders AS DOUBLE) AS cylinders, displacement,
         coalesce(TRY_CAST(trim(horsepower, ' ') AS DOUBLE), 80.0) AS horsepower,
         CAST(weight AS DOUBLE) AS weight, acceleration, CAST(model_year AS DOUBLE) AS model_year
  FROM fuel_economy
)
"""

FUEL_ECONOMY_IMPUTE_SQL = """
SELECT test_id, coalesce(TRY_CAST(trim(horsepower, ' ') AS DOUBLE), 80.0) AS horsepower_num,
       TRY_CAST(trim(horsepower, ' ') AS DOUBLE) IS NULL AS imputed
FROM fuel_economy
"""

FUEL_ECONOMY_COLUMN_STATS_SQL = _MEASURES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS n, avg({c}) AS mean, var_samp({c}) AS variance, "
    f"min({c}) AS min, max({c}) AS max FROM m" for c in MEASURES)


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return (f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END")
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"covar_samp(CASE WHEN {both} THEN {a} END, CASE WHEN {both} THEN {b} END) / "
            f"nullif(stddev_samp(CASE WHEN {both} THEN {a} END) * stddev_samp(CASE WHEN {both} THEN {b} END), 0)")


FUEL_ECONOMY_CORRELATIONS_SQL = _MEASURES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS corr FROM m"
    for a in MEASURES for b in MEASURES)

FUEL_ECONOMY_LABEL_CORRELATION_SQL = _MEASURES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {_corr_sql('mpg', f)} AS corr, "
    f"count(*) FILTER (WHERE mpg IS NOT NULL AND {f} IS NOT NULL) AS n FROM m" for f in MEASURES[1:])

FUEL_ECONOMY_SPLIT_SQL = """
SELECT test_id,
  CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(test_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 10
       THEN 'test' ELSE 'train' END AS side
FROM fuel_economy
"""
