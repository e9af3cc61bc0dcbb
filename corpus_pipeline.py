"""From raw documents to token ids: known languages, no near copies, no repeated passages, mixed sources, encoded.

Each stage takes the session, the documents its predecessor kept and the folder
of the raw tables.  ``run`` writes what a stage returns as a table and gives the
next stage that table, so a lost executor never repeats an earlier stage.

The middle stages tell documents apart by ``doc_id``.  A document without one
can't be followed through them, so it passes them as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.byte_pair import RANKS_FILE, encode_texts, read_ranks
from tally.llm.language_id import UNKNOWN, identify, train
from tally.llm.near_copies import near_copy_classes
from tally.llm.repeated_passages import cut_repeated_passages
from tally.llm.source_mix import mix_sources
from tally.session import write_snapshot


def _without_id(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("doc_id").isNull())


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter and fill in the language where the label is missing, if any label is there to learn from."""
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = {name: F.col(name) for name in docs.columns if name != "text"}
    found = identify(docs, model, keep=others, keep_text=True).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near copies; repeated rows become one."""
    first = near_copy_classes(docs).where(F.col("doc_id") == F.col("class_id")).select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").withColumn("digest of text", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "digest of text"]).select(*docs.columns).union(_without_id(docs))


def cut_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut every passage that stands in more than one place, and drop documents of which nothing is left."""
    cut = cut_repeated_passages(docs.where(F.col("doc_id").isNotNull()), whole_characters=True).select("doc_id", F.col("kept").cast("string").alias("text"))
    cut = cut.where(F.col("text").rlike(r"\S"))
    rest = docs.drop("text").dropDuplicates(["doc_id"])
    counted = cut.join(rest, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return counted.select(*docs.columns).union(_without_id(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", "copies").dropDuplicates(["doc_id"])
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return docs.join(copies, "doc_id").select(*docs.columns, times.alias("time")).drop("time").union(_without_id(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to.  TOKENIZER_DIR names the folder of the vocabulary."""
    encoded = encode_texts(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))
    return encoded.select("doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("repeated-passage removal", cut_passages),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the training corpus made from ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_snapshot(stage(spark, docs, tables_dir), name.replace(" ", "_"), spark=spark))
    return docs
