"""Prepare a text corpus for training: judge, clean, deduplicate, mix, tokenise.

Each stage takes (spark, docs, tables_dir), works on all documents that the one
before it kept, and returns documents again; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import jaccard, lines, mixing, quality, tokens
from starforge.llm.tables import WORD_PATTERN
from starforge.session import scratch_path
from starforge.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    # Inside a struct, no column can clash with those that an operator adds.
    judged = quality.judge(docs.select("text", "lang", F.struct(*docs.columns).alias("row")))
    return judged.where("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without blocks of lines that an earlier document has. A document
    with nothing left goes."""
    cleaned = lines.remove_repeated_chunks(docs)
    return cleaned.where("text != ''").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id, or one
    without an id where the group has no other. Rows that agree in id and text are
    one document and stay once."""
    # Ordered by id with NULL last; the text tells apart rows that share an id.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                   F.xxhash64("text").alias("text"))
    rows = docs.withColumn("_row", row)
    heads = jaccard.near_duplicates(rows, "_row").where("_row = component_id").select("_row").distinct()
    return rows.dropDuplicates(["_row"]).join(heads, "_row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    copies = mixing.mix(rows, size=F.regexp_count("row.text", F.lit(WORD_PATTERN))).where("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return tokens.encode(docs.select("doc_id", "source", "text"), ranks).select("doc_id", "source", "tokens")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to a fresh folder
    under the session's shared scratch folder and read again by the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
