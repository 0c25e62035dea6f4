"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, writes what it
returns as Parquet and hands the table on:

1. quality rules drop what does not read like text of a language,
2. repeated multi-line passages are cut out of all but their first document,
3. of each group of near duplicates the document with the smallest id stays,
4. sources are mixed to their target weights, which can repeat a document,
5. the documents are packed into sequences, related ones together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import lines, mixing, packing, quality, set_join
from ledgerflow.llm.storage import saved
from ledgerflow.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that pass the quality rules, measured against the languages of all documents."""
    return quality.keep_good(docs, quality.learn_references(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without later copies of multi-line passages; one that consisted of such copies goes."""
    left = lines.remove_repeats(docs)
    n_chars = F.when(F.col("n_removed") == 0, F.col("document.n_chars")).otherwise(F.length("document.text"))
    return (left.filter((F.col("n_removed") == 0) | F.col("document.text").rlike(r"[^\x20\x09-\x0D]"))
            .select(F.col("document").withField("n_chars", n_chars).alias("document")).select("document.*"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates; of rows with equal identifiers and texts one stays, too."""
    others = saved(set_join.duplicate_groups(docs).filter("component_id <> doc_id").select("doc_id"), "near-duplicates")
    left = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    again = saved(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-rows")
    return left.join(again, "doc_id", "left_anti").select(docs.columns).unionByName(
        left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.take(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of the documents and their places in the training sequences."""
    return packing.pack(docs, packing.read_tokenizer())


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
