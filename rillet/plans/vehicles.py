"""Dealer listing jobs: parse CSV export lines, cleanse, aggregate, cluster.

Input is a line table (file_name, line_no, line) of CSV exports whose files
start with, and sometimes repeat, the header line. Whole-row repeats
(a file loaded twice) are removed first; headers and blank lines are
skipped; every other line is split with the CSV rule and must have exactly
twelve fields, or it is set aside with its field count.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.csvline import CSV_FIELD_PATTERN, quote_csv_field, split_csv, split_plain
from rillet.functions.numbers import digits_int, digits_or_zero, floor_div
from rillet.learn.clustering import kmeans_assign, nearest_centre
from rillet.learn.group_regression import within_group_estimates
from rillet.learn.store import latest_committed, model_root, save_committed
from rillet.operators.stats import column_stats, mean_and_sd, standardize
from rillet.operators.udf import flat_map_lines
from rillet.session import checkpoint_root
from rillet.sources.lines import read_numbered_lines
from rillet.sources.tables import read_table, table_path

# The header line of a listings export, and the names of its twelve fields.
HEADER = "MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE"
HEADER_FIELDS = HEADER.split(",")
TEXT_FIELDS = ["make", "fuel_type", "aspiration", "doors", "body", "drive", "cylinders"]
NUMBER_FIELDS = ["hp", "rpm", "mpg_city", "mpg_hwy", "price"]
FIELDS = TEXT_FIELDS + NUMBER_FIELDS
LINE_ID = ["file_name", "line_no"]
FEATURES = ["doors_code", "body_code", "hp", "rpm", "mpg_city"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a hash ``distinct`` of the identical
    copies, pre-aggregated in every task before the exchange."""
    return lines.select("file_name", "line_no", "line").distinct()


def vehicle_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_lines(read_table(spark, base_dir, "vehicle_lines"))


def is_header(line: str = "line"):
    """True for a line that is exactly the export header."""
    return F.col(line) == F.lit(HEADER)


def is_blank(line: str = "line"):
    """True for an empty or white-space-only line."""
    return F.col(line).rlike(r"^\s*$")


def split_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (no header, no blank) with their parsed CSV fields."""
    return (lines.where(~is_header() & ~is_blank())
            .withColumn("fields", split_csv(F.col("line")))
            .withColumn("field_count", F.size("fields")))


def parse_listings(lines: DataFrame) -> DataFrame:
    """Typed listings of accepted (twelve-field) lines.

    Text fields keep case and inner spaces; the five numbers are int when
    their text, trimmed of spaces, is only ASCII digits, else null.
    """
    split = split_data_lines(lines).where(F.col("field_count") == 12)
    cols = [F.get(F.col("fields"), i).alias(name) for i, name in enumerate(TEXT_FIELDS)]
    cols += [digits_int(F.get(F.col("fields"), 7 + i)).alias(name) for i, name in enumerate(NUMBER_FIELDS)]
    return split.select(*LINE_ID, *cols)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines without twelve fields: file_name, line_no, field_count, line."""
    return (split_data_lines(lines).where(F.col("field_count") != 12)
            .select(*LINE_ID, F.col("field_count").cast("int"), "line"))


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed listings of the stored export lines."""
    return parse_listings(vehicle_lines(spark, base_dir))


def feature_rows(parsed: DataFrame, *also: str) -> DataFrame:
    """The five features of listings with hp, rpm and city mpg, and the columns ``also`` as they are."""
    return (parsed.where(F.col("hp").isNotNull() & F.col("rpm").isNotNull()
                         & F.col("mpg_city").isNotNull())
            .select(*LINE_ID, *also,
                    F.when(F.col("doors") == "two", 1.0).otherwise(2.0).alias("doors_code"),
                    F.when(F.col("body") == "sedan", 1.0).otherwise(2.0).alias("body_code"),
                    F.col("hp").cast("double").alias("hp"),
                    F.col("rpm").cast("double").alias("rpm"),
                    F.col("mpg_city").cast("double").alias("mpg_city")))


# --- queries -------------------------------------------------------------------

def vehicle_lines_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed listings table from raw dealer CSV lines."""
    return listings(spark, base_dir)


def vehicle_cleanse_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted line rewritten with doors as a digit and drive upper-cased."""
    split = split_data_lines(vehicle_lines(spark, base_dir)).where(F.col("field_count") == 12)
    f = F.col("fields")
    cleansed = F.array(
        *[F.get(f, i) for i in range(3)],
        F.when(F.get(f, 3) == "two", F.lit("2")).otherwise(F.lit("4")),
        F.get(f, 4),
        F.upper(F.get(f, 5)),
        *[F.get(f, i) for i in range(6, 12)])
    return split.select(*LINE_ID, F.array_join(F.transform(cleansed, quote_csv_field), ",").alias("line"))


def cleanse_export_job(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the cleansed lines as text files, in (file_name, line_no) order
    across the part files."""
    (vehicle_cleanse_export(spark, base_dir).orderBy(*LINE_ID).select("line")
     .write.mode("errorifexists").text(path))


def vehicle_hp_by_make(spark: SparkSession, base_dir: str) -> DataFrame:
    """Horsepower sum, count, mean and floored mean per make."""
    return (listings(spark, base_dir).where(F.col("hp").isNotNull())
            .groupBy("make")
            .agg(F.sum("hp").cast("bigint").alias("hp_sum"), F.count(F.lit(1)).alias("listings"))
            .select("make", "hp_sum", "listings",
                    (F.col("hp_sum") / F.col("listings")).alias("hp_mean"),
                    floor_div(F.col("hp_sum"), F.col("listings")).alias("hp_mean_floor")))


def vehicle_make_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings with a price, and their mean, lowest and highest price, per make."""
    return (listings(spark, base_dir).where(F.col("price").isNotNull())
            .groupBy("make")
            .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def vehicle_city_mpg_guarded_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean city mileage over all accepted lines, non-digit values counted as 0."""
    split = split_data_lines(vehicle_lines(spark, base_dir)).where(F.col("field_count") == 12)
    return (split.agg(F.count(F.lit(1)).alias("listings"),
                      F.coalesce(F.sum(digits_or_zero(F.get(F.col("fields"), 9))), F.lit(0))
                      .cast("bigint").alias("mpg_sum"))
            .select("listings", "mpg_sum",
                    F.try_divide(F.col("mpg_sum"), F.col("listings")).cast("double").alias("mpg_mean"),
                    floor_div(F.col("mpg_sum"), F.col("listings")).alias("mpg_mean_floor")))


def body_term_counts(lines: DataFrame, terms: list[str]) -> DataFrame:
    """(term, lines): lines containing each term, all counted in one pass."""
    counts = lines.agg(*[F.count_if(F.contains(F.col("line"), F.lit(t))).alias(f"t{i}")
                         for i, t in enumerate(terms)])
    stacked = ", ".join(f"'{t}', t{i}" for i, t in enumerate(terms))
    return counts.selectExpr(f"stack({len(terms)}, {stacked}) AS (term, lines)") \
        .select("term", F.col("lines").cast("bigint"))


def vehicle_body_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines mentioning 'sedan' and lines mentioning 'hatchback' (case-sensitive)."""
    return body_term_counts(vehicle_lines(spark, base_dir), ["sedan", "hatchback"])


def vehicle_lines_containing(spark: SparkSession, base_dir: str, term: str = "velora") -> DataFrame:
    """Lines containing ``term``, exploded into their comma-separated fields."""
    return (vehicle_lines(spark, base_dir).where(F.contains(F.col("line"), F.lit(term)))
            .select(*LINE_ID, F.posexplode(split_plain(F.col("line"))).alias("pos", "field"))
            .select(*LINE_ID, (F.col("pos") + 1).cast("int").alias("position"), "field"))


def vehicle_shortest_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortest non-header, non-empty line per file; the later line wins ties."""
    candidates = vehicle_lines(spark, base_dir).where(~is_header() & (F.col("line") != ""))
    best = F.min(F.struct(F.length("line").alias("length"), (-F.col("line_no")).alias("neg"),
                          F.col("line").alias("line")))
    return (candidates.groupBy("file_name").agg(best.alias("b"))
            .select("file_name", (-F.col("b.neg")).alias("line_no"), F.col("b.line").alias("line"),
                    F.col("b.length").cast("int").alias("length")))


def vehicle_high_hp_sql(spark: SparkSession, base_dir: str, view: str = "vehicle_listings",
                        min_hp: int = 200) -> DataFrame:
    """Listings with horsepower above ``min_hp``, selected by SQL over a view."""
    listings(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} WHERE hp > :min_hp", args={"min_hp": min_hp})


def vehicle_lines_tab_separated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with each comma replaced by a tab."""
    return vehicle_lines(spark, base_dir).select(
        *LINE_ID, F.replace(F.col("line"), F.lit(","), F.lit("\t")).alias("line"))


def vehicle_distinct_makes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct make texts among accepted listings."""
    return listings(spark, base_dir).select("make").distinct()


def vehicle_feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample variance, min and max of the five clustering features."""
    return column_stats(feature_rows(listings(spark, base_dir)), FEATURES)


def standardized_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict]:
    """Standardised feature rows and the (mean, sd) summary used.

    The five-column feature table is checkpointed once to the shared
    checkpoint folder, so the raw lines are parsed a single time although
    the summary, the scaling and any clustering read the rows again.
    """
    checkpoint_root(spark)
    rows = feature_rows(listings(spark, base_dir)).checkpoint(eager=True)
    summary = mean_and_sd(rows, FEATURES)
    return standardize(rows, FEATURES, summary=summary), summary


def vehicle_standardized_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five features centred and scaled by mean and sample standard deviation."""
    scaled, _ = standardized_features(spark, base_dir)
    return scaled.select(*LINE_ID, F.col("doors_code_z").alias("doors_z"),
                         F.col("body_code_z").alias("body_z"), "hp_z", "rpm_z", "mpg_city_z")


def vehicle_clusters(spark: SparkSession, base_dir: str, k: int = 3,
                     seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Cluster listings on the standardised features.

    Returns (assignments, centres): assignments are (file_name, line_no,
    cluster); centres are one row per cluster in original units. The fitted
    centres (k rows) are stored per input table, so a second request on the
    same data assigns rows without fitting again.
    """
    scaled, summary = standardized_features(spark, base_dir)
    zcols = [c + "_z" for c in FEATURES]
    root = model_root(spark, f"vehicle-kmeans-{k}-{seed}", [table_path(base_dir, "vehicle_lines")])
    stored = latest_committed(spark, root)
    if stored is None:
        _, centres_z = kmeans_assign(scaled, LINE_ID, zcols, k=k, seed=seed)
        stored = save_committed(spark, centres_z, root)
    centres_z = spark.read.parquet(stored)
    points = [[float(row[c]) for c in zcols] for row in centres_z.orderBy("cluster").collect()]
    assigned = scaled.select(*LINE_ID, nearest_centre(zcols, points).alias("cluster")) if points \
        else scaled.select(*LINE_ID, F.lit(None).cast("int").alias("cluster")).limit(0)
    original = centres_z.select(
        "cluster",
        *[(F.col(z) * F.lit(summary[c][1] or 0.0) + F.lit(summary[c][0] or 0.0)).alias(c)
          for c, z in zip(FEATURES, zcols)])
    return assigned, original


def vehicle_kmeans_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three clusters on standardised doors, body, hp, rpm and city mpg."""
    assigned, _ = vehicle_clusters(spark, base_dir)
    return assigned


def vehicle_price_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing's price as its make and features suggest it, and how its own price compares.

    A least-squares fit with a constant for each make (compared lower-cased) and coefficients that all makes share.
    The estimate is null for makes without a price, the ratio also for estimates that are not above 0.
    """
    checkpoint_root(spark)
    rows = (feature_rows(listings(spark, base_dir), "make", "price").withColumn("_make", F.lower("make"))
            .checkpoint(eager=True))
    estimated = within_group_estimates(rows, "_make", FEATURES, "price")
    ratio = F.when(F.col("estimate") > 0, F.col("price") / F.col("estimate"))
    return estimated.select(*LINE_ID, "make", "price", "estimate", ratio.alias("price_ratio"))


def field_pairs(lines: DataFrame) -> DataFrame:
    """Apply the listing-line flat-map function to every line, in Arrow batches."""
    return flat_map_lines(lines, LINE_ID, "line", listing_line_fields,
                          T.StructType([T.StructField("field", T.StringType()),
                                        T.StructField("value", T.StringType())]))


def listing_line_fields(line: str):
    """The caller's flat-map: one (field, value) row per named CSV field.

    Header and blank lines, and lines without twelve fields, give nothing.
    """
    if line is None or line == HEADER or not line.strip():
        return
    fields = [_unquote(m) for m in re.findall(CSV_FIELD_PATTERN, "," + line)]
    if len(fields) != 12:
        return
    yield from zip(HEADER_FIELDS, fields)


def _unquote(field: str) -> str:
    if not field.startswith('"'):
        return field
    inner = field[1:-1] if len(field) >= 2 and field.endswith('"') else field[1:]
    return inner.replace('""', '"')


def listings_job(spark: SparkSession, lines_folder: str, listings_path: str, rejects_path: str,
                 terms: tuple[str, ...] = ("sedan", "hatchback")) -> dict[str, int]:
    """Parse a folder of dealer CSV files into a typed listings table.

    Reads the files as numbered text lines (schema: file_name, line_no,
    line), drops every header line and blank line, writes accepted lines
    as typed listings and lines without twelve fields to a quarantine table
    with their field count. Lines mentioning each term are counted by
    ``observe`` during the same pass that writes the listings, like counters
    kept beside a parse. Returns the counters.
    """
    # Feeds two outputs; kept on executor disks, since it is as large as the input.
    lines = distinct_lines(read_numbered_lines(spark, lines_folder, source_col="file_name")).persist(
        StorageLevel.DISK_ONLY)
    try:
        counters = Observation("term_counts")
        observed = lines.observe(counters, *[F.count_if(F.contains(F.col("line"), F.lit(t))).alias(t)
                                             for t in terms])
        parse_listings(observed).write.mode("errorifexists").parquet(listings_path)
        rejected_lines(lines).write.mode("errorifexists").parquet(rejects_path)
        return {t: int(counters.get[t]) for t in terms}
    finally:
        lines.unpersist()


def vehicle_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: data lines without twelve CSV fields, with their field count."""
    return rejected_lines(vehicle_lines(spark, base_dir))


def vehicle_cluster_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three k-means centres in original units, one row per cluster."""
    _, centres = vehicle_clusters(spark, base_dir)
    return centres


def vehicle_field_pairs_udtf(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per named field of each accepted line, via a flat-map function."""
    return field_pairs(vehicle_lines(spark, base_dir))


# --- SQL statements of the same results, for checking -------------------------

_SPLIT_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM vehicle_lines
), data AS (
  SELECT file_name, line_no, line,
    list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"|$)|[^,]*)', 1),
      lambda f: CASE WHEN starts_with(f, '"') THEN replace(
          CASE WHEN length(f) >= 2 AND ends_with(f, '"') THEN substr(f, 2, length(f) - 2)
               ELSE substr(f, 2) END, '""', '"') ELSE f END) AS fields
  FROM lines
  WHERE line <> 'MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE'
    AND NOT regexp_full_match(line, '\\s*')
), accepted AS (SELECT * FROM data WHERE len(fields) = 12)
, parsed AS (
  SELECT file_name, line_no, fields[1] AS make, fields[2] AS fuel_type, fields[3] AS aspiration,
    fields[4] AS doors, fields[5] AS body, fields[6] AS drive, fields[7] AS cylinders,
    CASE WHEN regexp_full_match(trim(fields[8], ' '), '[0-9]+') THEN TRY_CAST(trim(fields[8], ' ') AS INTEGER) END AS hp,
    CASE WHEN regexp_full_match(trim(fields[9], ' '), '[0-9]+') THEN TRY_CAST(trim(fields[9], ' ') AS INTEGER) END AS rpm,
    CASE WHEN regexp_full_match(trim(fields[10], ' '), '[0-9]+') THEN TRY_CAST(trim(fields[10], ' ') AS INTEGER) END AS mpg_city,
    CASE WHEN regexp_full_match(trim(fields[11], ' '), '[0-9]+') THEN TRY_CAST(trim(fields[11], ' ') AS INTEGER) END AS mpg_hwy,
    CASE WHEN regexp_full_match(trim(fields[12], ' '), '[0-9]+') THEN TRY_CAST(trim(fields[12], ' ') AS INTEGER) END AS price
  FROM accepted
)
"""

VEHICLE_LINES_PARSE_SQL = _SPLIT_SQL + "SELECT * FROM parsed"

VEHICLE_HIGH_HP_SQL = _SPLIT_SQL + "SELECT * FROM parsed WHERE hp > 200"

VEHICLE_DISTINCT_MAKES_SQL = _SPLIT_SQL + "SELECT DISTINCT make FROM parsed"

VEHICLE_REJECTED_LINES_SQL = _SPLIT_SQL + """
SELECT file_name, line_no, CAST(len(fields) AS INTEGER) AS field_count, line FROM data WHERE len(fields) <> 12
"""

VEHICLE_MAKE_PRICE_SUMMARY_SQL = _SPLIT_SQL + """
SELECT make, count(*) AS listings, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM parsed WHERE price IS NOT NULL GROUP BY make
"""

VEHICLE_HP_BY_MAKE_SQL = _SPLIT_SQL + """
SELECT make, CAST(sum(hp) AS BIGINT) AS hp_sum, count(*) AS listings, sum(hp) / count(*) AS hp_mean,
       CAST(floor(sum(hp) / count(*)) AS BIGINT) AS hp_mean_floor
FROM parsed WHERE hp IS NOT NULL GROUP BY make
"""

VEHICLE_CITY_MPG_GUARDED_MEAN_SQL = _SPLIT_SQL + """
SELECT count(*) AS listings,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(fields[10], '[0-9]+') THEN TRY_CAST(fields[10] AS BIGINT) ELSE 0 END), 0) AS BIGINT) AS mpg_sum,
       CAST(sum(CASE WHEN regexp_full_match(fields[10], '[0-9]+') THEN TRY_CAST(fields[10] AS BIGINT) ELSE 0 END) AS DOUBLE) / nullif(count(*), 0) AS mpg_mean,
       CAST(floor(sum(CASE WHEN regexp_full_match(fields[10], '[0-9]+') THEN TRY_CAST(fields[10] AS BIGINT) ELSE 0 END) / nullif(count(*), 0)) AS BIGINT) AS mpg_mean_floor
FROM accepted
"""

VEHICLE_CLEANSE_EXPORT_SQL = _SPLIT_SQL + """
, cleansed AS (
  SELECT file_name, line_no,
    [fields[1], fields[2], fields[3], CASE WHEN fields[4] = 'two' THEN '2' ELSE '4' END, fields[5],
     upper(fields[6]), fields[7], fields[8], fields[9], fields[10], fields[11], fields[12]] AS out
  FROM accepted
)
SELECT file_name, line_no,
  array_to_string(list_transform(out, lambda f: CASE WHEN contains(f, ',') OR contains(f, '"')
    THEN '"' || replace(f, '"', '""') || '"' ELSE f END), ',') AS line
FROM cleansed
"""

VEHICLE_BODY_TERM_COUNTS_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM vehicle_lines)
SELECT 'sedan' AS term, count(*) FILTER (WHERE contains(line, 'sedan')) AS lines FROM lines
UNION ALL
SELECT 'hatchback', count(*) FILTER (WHERE contains(line, 'hatchback')) FROM lines
"""

VEHICLE_LINES_CONTAINING_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM vehicle_lines
               WHERE contains(line, 'velora')),
parts AS (SELECT file_name, line_no, string_split(line, ',') AS fs FROM lines)
SELECT file_name, line_no, CAST(unnest(generate_series(1, len(fs))) AS INTEGER) AS position, unnest(fs) AS field
FROM parts
"""

VEHICLE_SHORTEST_LINE_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM vehicle_lines
               WHERE line <> 'MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE'
                 AND line <> ''),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY length(line), line_no DESC) AS r
           FROM lines)
SELECT file_name, line_no, line, CAST(length(line) AS INTEGER) AS length FROM ranked WHERE r = 1
"""

VEHICLE_LINES_TAB_SEPARATED_SQL = """
SELECT DISTINCT ON (file_name, line_no) file_name, line_no, replace(line, ',', chr(9)) AS line
FROM vehicle_lines
"""

_FEATURES_SQL = _SPLIT_SQL + """
, feats AS (
  SELECT file_name, line_no,
    CASE WHEN doors = 'two' THEN 1.0 ELSE 2.0 END AS doors_code,
    CASE WHEN body = 'sedan' THEN 1.0 ELSE 2.0 END AS body_code,
    CAST(hp AS DOUBLE) AS hp, CAST(rpm AS DOUBLE) AS rpm, CAST(mpg_city AS DOUBLE) AS mpg_city
  FROM parsed WHERE hp IS NOT NULL AND rpm IS NOT NULL AND mpg_city IS NOT NULL
)
"""

VEHICLE_FEATURE_STATS_SQL = _FEATURES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS n, avg({c}) AS mean, var_samp({c}) AS variance, "
    f"min({c}) AS min, max({c}) AS max FROM feats" for c in FEATURES)

VEHICLE_STANDARDIZED_FEATURES_SQL = _FEATURES_SQL + """
, s AS (SELECT avg(doors_code) md, stddev_samp(doors_code) sd, avg(body_code) mb, stddev_samp(body_code) sb,
               avg(hp) mh, stddev_samp(hp) sh, avg(rpm) mr, stddev_samp(rpm) sr,
               avg(mpg_city) mm, stddev_samp(mpg_city) sm FROM feats)
SELECT file_name, line_no,
  CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE (doors_code - md) / sd END AS doors_z,
  CASE WHEN coalesce(sb, 0) = 0 THEN 0.0 ELSE (body_code - mb) / sb END AS body_z,
  CASE WHEN coalesce(sh, 0) = 0 THEN 0.0 ELSE (hp - mh) / sh END AS hp_z,
  CASE WHEN coalesce(sr, 0) = 0 THEN 0.0 ELSE (rpm - mr) / sr END AS rpm_z,
  CASE WHEN coalesce(sm, 0) = 0 THEN 0.0 ELSE (mpg_city - mm) / sm END AS mpg_city_z
FROM feats, s
"""

VEHICLE_FIELD_PAIRS_SQL = _SPLIT_SQL + """
SELECT file_name, line_no,
  unnest(['MAKE','FUELTYPE','ASPIRE','DOORS','BODY','DRIVE','CYLINDERS','HP','RPM','MPG-CITY','MPG-HWY','PRICE']) AS field,
  unnest(fields) AS value
FROM accepted
"""
