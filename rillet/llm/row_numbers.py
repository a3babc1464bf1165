"""A number of its own for every row of a stored table, without writing the table again."""

from __future__ import annotations

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.staging import staged
from rillet.operators.positions import MAX_BROADCAST_PARTITIONS

#: Rows that a file can have, as a power of two.
_ROW_BITS = 40


def with_row_numbers(docs: DataFrame, name: str = "_row") -> DataFrame:
    """``docs`` with a bigint that names each row, made of its file and its place there.

    It is the same whenever and wherever the row is read. A table that does not
    come straight from files is written first.
    """
    place = F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place")
    try:
        placed = docs.select("*", *place)
    except AnalysisException:
        placed = staged(docs, "numbered-rows").select("*", *place)
    files = sorted(x[0] for x in placed.select("_file").distinct().collect())
    # Read from an Arrow table, which needs no Python workers on the executors.
    numbers = docs.sparkSession.createDataFrame(pa.table({"_number": pa.array(range(len(files)), pa.int64()), "_file": pa.array(files, pa.string())}))
    if len(files) <= MAX_BROADCAST_PARTITIONS:
        numbers = F.broadcast(numbers)
    return placed.join(numbers, "_file").withColumn(name, F.shiftleft("_number", _ROW_BITS) + F.col("_place")).drop("_file", "_place", "_number")
