"""From raw documents to packed training sequences, one stage after the other.

Every stage is a function (spark, docs, tables_dir) -> DataFrame. It reads all
rows that the stage before it kept and returns the columns of documents; only
the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotspot_analytics.llm import contamination, fertility, near_duplicates, packing, personal_data
from hotspot_analytics.llm.queries import tokenizer_file
from hotspot_analytics.session import written
from hotspot_analytics.sources.tables import load_table


def row_key(docs: DataFrame) -> Column:
    """A hash of the row's id, text and language. Rows may lack an id or share one."""
    return F.xxhash64(*[docs[name] for name in ("doc_id", "text", "lang") if name in docs.columns])


def keyed(docs: DataFrame) -> DataFrame:
    """What operators read, with the row key for the id."""
    return docs.select(row_key(docs).alias("doc_id"), *[name for name in ("text", "lang") if name in docs.columns])


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    passed = (fertility.quality_verdicts(keyed(docs), tokenizer_file("piece_bpe_32k.model"))
              .where("kept").select(F.col("doc_id").alias("passed")))
    return docs.join(passed, row_key(docs) == passed["passed"], "left_semi")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    first = (near_duplicates.near_duplicates(keyed(docs)).where("kept")
             .select(F.col("doc_id").alias("first")))
    return docs.join(first, row_key(docs) == first["first"], "left_semi").dropDuplicates()


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark question."""
    leaks = (contamination.find_contamination(keyed(docs), load_table(spark, tables_dir, "benchmark"))
             .select(F.col("doc_id").alias("leak")))
    return docs.join(leaks, row_key(docs) == leaks["leak"], "left_anti")


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder; each one's rows are written and read again."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
