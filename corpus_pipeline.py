"""The preparation of a training corpus: from raw documents to token ids.

Each stage takes (spark, docs, base_dir) and returns a DataFrame that is written
as Parquet and read again before the next one, so a lost executor repeats one
stage at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.mixing import TARGET_SHARES, mixing_rates
from rillet.llm.near_duplicates import near_duplicate_groups
from rillet.llm.pieces import with_piece_ids
from rillet.llm.quality import good_documents
from rillet.llm.repeated_passages import without_repeated_passages
from rillet.llm.row_numbers import with_row_numbers
from rillet.llm.staging import settled, staged
from rillet.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.3."""
    return good_documents(docs, read_table(spark, base_dir, "labels"), least=0.3)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row, that of the smallest id, of each group of texts that share 80 % of their five-word shingles."""
    rows = with_row_numbers(docs)
    groups = settled(lambda: near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), percent=80, width=5), "text-groups")
    kept = (groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("_first")).select("_first._row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents without passages of 250 bytes or more that occur again in another place.

    Half a character at the edge of a cut goes as well, and so do replacement characters in a text that is cut.
    """
    rows = with_row_numbers(docs)
    cut = settled(lambda: without_repeated_passages(rows.select(F.col("_row").alias("doc_id"), "text"), length=250)
                  .filter(F.size("removed") > 0)
                  .select(F.col("doc_id").alias("_row"),
                          F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")).alias("_kept")), "cut-texts")
    text = F.coalesce("_kept", "text")
    return rows.join(cut, "_row", "left").withColumns({"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
                                                      ).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated so that the languages' shares of tokens come near their targets; none is lost."""
    uses = settled(lambda: mixing_rates(docs, docs.select("doc_id", F.col("lang").alias("domain")), TARGET_SHARES, growth=1.2, least=1.0),
                   "mixing-rates")
    more = uses.filter("copies > 1").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    return (docs.join(more, "doc_id", "left")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1))))).select(docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document."""
    return with_piece_ids(docs).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_languages),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, one after the other, applied to ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-").lower())
    return docs
