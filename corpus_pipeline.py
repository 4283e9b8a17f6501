"""From raw documents to training tokens, one stored stage after another.

Every stage takes ``(spark, docs, sf_dir)`` and works on what the stage before
it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import line_dedup, mixing, pieces, quality_rules, shingle_join
from tessera.llm.staging import staged
from tessera.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one, and documents that have no word left."""
    kept = line_dedup.without_repeated_lines(docs).filter(F.col("text").rlike(quality_rules.WORD))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: that of the smallest ``doc_id``.

    Ids may be missing or shared, so rows are told apart by a number of their own.
    It is stored, as a second pass could number them otherwise.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = shingle_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = (
        groups.select(F.col("doc_id").alias("_row"), "component_id")
        .join(rows.select("_row", "doc_id"), "_row")
        .groupBy("component_id")
        .agg(first.alias("_row"))
    )
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's target share; a document taken again is a further row."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into piece ids, and these back into the text that they stand for."""
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    encoded = pieces.encode_texts(docs.select("doc_id", "lang", "source", "text"), model).drop("text")
    return pieces.decode_ids(encoded, model).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing to target weights", mix_sources),
    ("piece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written as Parquet before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = staged(stage(spark, docs, sf_dir), f"stage{number + 1}")
    return docs
