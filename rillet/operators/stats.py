"""Column statistics, correlations and standardisation in single passes.

Each function computes all of its columns in one aggregate (one scan, one
tiny exchange of partial states) and reshapes the single result row into
long form with ``stack``, so wide inputs do not cost one job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, n, mean, variance, min, max) per column over its non-null values.

    ``variance`` is the sample variance (divisor n - 1), null when n < 2.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.var_samp(x).alias(f"v{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    stacked = ", ".join(f"'{c}', n{i}, m{i}, v{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
    return (df.agg(*aggs)
            .selectExpr(f"stack({len(cols)}, {stacked}) AS (column, n, mean, variance, min, max)")
            .select("column", F.col("n").cast("bigint").alias("n"),
                    *[F.col(c).cast("double").alias(c) for c in ("mean", "variance", "min", "max")]))


def _pair_corr(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when
    either side is constant there or fewer than two rows remain."""
    both = a.isNotNull() & b.isNotNull()
    sa = F.stddev_samp(F.when(both, a))
    sb = F.stddev_samp(F.when(both, b))
    return F.try_divide(F.covar_samp(F.when(both, a), F.when(both, b)), sa * sb)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """(col_a, col_b, corr) for every ordered pair, diagonal included.

    Each unordered pair is computed once and emitted both ways, so the
    matrix is exactly symmetric; the diagonal is 1 unless the column is
    constant or has fewer than two values.
    """
    x = {c: F.col(c).cast("double") for c in cols}
    aggs, entries = [], []
    for i, a in enumerate(cols):
        aggs.append(F.try_divide(F.stddev_samp(x[a]), F.stddev_samp(x[a])).alias(f"d{i}"))
        entries.append(f"'{a}', '{a}', d{i}")
        for j in range(i + 1, len(cols)):
            b = cols[j]
            aggs.append(_pair_corr(x[a], x[b]).alias(f"c{i}_{j}"))
            entries += [f"'{a}', '{b}', c{i}_{j}", f"'{b}', '{a}', c{i}_{j}"]
    return (df.agg(*aggs)
            .selectExpr(f"stack({len(entries)}, {', '.join(entries)}) AS (col_a, col_b, corr)")
            .select("col_a", "col_b", F.col("corr").cast("double").alias("corr")))


def label_correlation(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """(feature, corr, n): correlation of each feature with the label over
    rows where both are present, and how many rows that is."""
    y = F.col(label).cast("double")
    aggs = []
    for i, f in enumerate(features):
        v = F.col(f).cast("double")
        aggs += [_pair_corr(y, v).alias(f"c{i}"),
                 F.count_if(y.isNotNull() & v.isNotNull()).alias(f"n{i}")]
    stacked = ", ".join(f"'{f}', c{i}, n{i}" for i, f in enumerate(features))
    return (df.agg(*aggs)
            .selectExpr(f"stack({len(features)}, {stacked}) AS (feature, corr, n)")
            .select("feature", F.col("corr").cast("double").alias("corr"),
                    F.col("n").cast("bigint").alias("n")))


def mean_and_sd(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each column: one small summary
    row brought to the driver, as a fitted scaler would keep it."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
                 ).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def standardize(df: DataFrame, cols: list[str], suffix: str = "_z",
                summary: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Add ``(x - mean) / sd`` columns; a column with sd 0 (or a single row)
    gives 0. The mean and sd come from ``summary`` or are computed here."""
    summary = summary or mean_and_sd(df, cols)
    out = {}
    for c in cols:
        mean, sd = summary[c]
        x = F.col(c).cast("double")
        if sd is None or sd == 0 or mean is None:
            out[c + suffix] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c + suffix] = (x - F.lit(mean)) / F.lit(sd)
    return df.withColumns(out)
