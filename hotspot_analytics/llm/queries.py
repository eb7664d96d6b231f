"""Text preparation jobs over the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotspot_analytics.llm import (contamination, fertility, language, near_duplicates, packing,
                                   page_text, personal_data, token_counts, token_files, toxicity, vector_search)
from hotspot_analytics.session import new_work_dir
from hotspot_analytics.sources.tables import load_table


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Documents that no model learns from, so that accuracy can be measured on them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near copies at a similarity of 0.85, and the document to keep of each."""
    return near_duplicates.near_duplicates(load_table(spark, tables_dir, "documents"), 85, 100)


def locate_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of what the exact patterns find."""
    found = personal_data.find_personal_data(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    docs = load_table(spark, tables_dir, "documents")
    return (language.identify_language(docs, docs.where(~held_out()))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, also a re-parameterised one."""
    return contamination.find_contamination(load_table(spark, tables_dir, "documents"),
                                            load_table(spark, tables_dir, "benchmark"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_text.extract_main_text(load_table(spark, tables_dir, "pages"))


def write_and_index_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token files and index what they decode to."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(load_table(spark, tables_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.token_file_index(spark, path)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learnt from the labelled ones that are not held out."""
    docs = load_table(spark, tables_dir, "documents")
    labels = load_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    return (toxicity.score_toxicity(docs, labels)
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))


def pack_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens."""
    return packing.pack_documents(load_table(spark, tables_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(load_table(spark, tables_dir, "documents"),
                                     tokenizer_file("byte_bpe_50k.json"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is fit for training."""
    return fertility.quality_verdicts(load_table(spark, tables_dir, "documents"),
                                      tokenizer_file("piece_bpe_32k.model"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others.

    Components are rounded down to 64ths. Vectors with a component that is null or not finite take no part.
    """
    rows = (load_table(spark, tables_dir, "embeddings")
            .where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
            .select(F.col("vec_id").alias("id"),
                    F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector")))
    return (vector_search.nearest_vectors(rows, rows.where("id % 20 = 0"), 20)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
