"""k-means clustering whose result is a fixed point of the assignment.

``pyspark.ml.clustering.KMeans`` gives the starting centres. A cluster
that loses all its points is reseeded with the point farthest from its own
centre, so with at least k distinct points no cluster ends empty. The rows are
first hash-partitioned and sorted by their id, so the partition contents, and
with a fixed seed the fitted model, do not depend on input file order. A
short refinement then alternates assignment (a native expression over the k
centres) and centre update (one ``groupBy`` of k groups) until the centres
stop moving, so every row ends nearest to the mean of its own cluster.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_TOLERANCE = 0.0
CENTRE_TOLERANCE = 1e-12


def nearest_centre(cols: list[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean); ties go to the lower index."""
    dists = [sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre)), F.lit(0.0))
             for centre in centres]
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def _centre_rows(df: DataFrame, cols: list[str]) -> dict[int, list[float]]:
    rows = df.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
    return {r["cluster"]: [r[c] for c in cols] for r in rows}


def _farthest_point(labelled: DataFrame, id_cols: list[str], cols: list[str],
                    centres: list[list[float]]) -> list[float] | None:
    """The point farthest from its own centre (ties by id): a deterministic
    seed for a cluster that lost all its points. A distributed top-1."""
    own = sum(((F.col(c) - F.element_at(F.array(*[F.lit(float(ctr[j])) for ctr in centres]),
                                        F.col("cluster") + 1)) ** 2 for j, c in enumerate(cols)),
              F.lit(0.0))
    row = (labelled.withColumn("_d", own).orderBy(F.desc("_d"), *id_cols).select(*cols).first())
    return None if row is None else [float(row[c]) for c in cols]


def kmeans_assign(df: DataFrame, id_cols: list[str], cols: list[str], k: int = 3,
                  seed: int = 1, max_iter: int = 50) -> tuple[DataFrame, DataFrame]:
    """Cluster rows on ``cols``; return (id_cols + cluster, centres).

    Centres are (cluster, *cols) rows in the units of ``cols``.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, 1)
    points = (df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in cols])
              .repartition(parts, *id_cols).sortWithinPartitions(*id_cols)).persist()
    centre_schema = ", ".join(["cluster int", *[f"`{c}` double" for c in cols]])
    try:
        if points.isEmpty():
            return (df.select(*id_cols, F.lit(None).cast("int").alias("cluster")).limit(0),
                    spark.createDataFrame([], centre_schema))
        vectors = VectorAssembler(inputCols=cols, outputCol="_features").transform(points)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=FIT_TOLERANCE, featuresCol="_features",
                       initMode="k-means||").fit(vectors)
        centres = [[float(v) for v in c] for c in model.clusterCenters()]
        seen = set()
        while True:
            labelled = points.withColumn("cluster", nearest_centre(cols, centres))
            means = _centre_rows(labelled, cols)
            updated = [means.get(i, centre) for i, centre in enumerate(centres)]
            for empty in [i for i in range(len(centres)) if i not in means]:
                seed_point = _farthest_point(labelled, id_cols, cols, updated)
                if seed_point is None or seed_point in updated:
                    break
                updated[empty] = seed_point
            shift = max(max(abs(a - b) for a, b in zip(old, new))
                        for old, new in zip(centres, updated))
            centres = updated
            if shift <= CENTRE_TOLERANCE:
                break
            state = tuple(map(tuple, centres))
            if state in seen:
                raise RuntimeError("the cluster centres return to earlier places and never settle")
            seen.add(state)
    finally:
        points.unpersist()
    assigned = df.select(*id_cols, nearest_centre(cols, centres).alias("cluster"))
    centre_df = spark.createDataFrame([(i, *map(float, centre)) for i, centre in enumerate(centres)],
                                      centre_schema)
    return assigned, centre_df
