"""From raw documents to training sequences.

Documents in no known language go, then lines that repeat across the corpus, all but one of near-identical documents, and documents with
benchmark passages.  What is left is encoded into pieces.  Each stage is a function of the session, the
documents and the folder of tables; ``run`` writes every stage's result to the
session's shared folder and reads it again, so a lost executor costs one stage at
most.

Rows without an id are kept by the near-duplicate stage, as nothing orders them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstudy.llm import decontaminate, language, lines, segment, simhash
from tabstudy.llm.tables import Scratch
from tabstudy.session import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that every language the corpus labels predicts no better than chance."""
    found = language.identify(docs, language.train(docs))
    return found.where(F.col("surprise") < 1).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that stand earlier in the corpus; documents that lose all their lines go."""
    found = lines.dedup_lines(docs).where("text is null or n_kept = n_lines or text rlike '[^ \\\\t-\\\\r]'")
    columns = {c: F.col(f"row.{c}") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.select(*(columns[c].alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    first = groups.where("component_id = doc_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item, or a whole shorter item."""
    found = decontaminate.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("matches") == 0).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of each document, as rows of pieces."""
    found = segment.encode(docs.select("doc_id", "text"), segment.load_vocabulary(), k=2)
    return found.select("row.doc_id", "sample", "pieces", "log_probability", "log_inclusion")


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, tables_dir))
    return docs
