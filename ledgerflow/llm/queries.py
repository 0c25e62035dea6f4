"""Jobs over a folder of tables: each operator with its production settings, applied to all documents.

Every function takes the session and the folder holding ``documents.parquet``
and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (filter_audit, licences, lines, mixing, near_vectors, packing, pieces, quality,
                            repeats, set_join, simhash, vector_codes)
from ledgerflow.llm.storage import saved
from ledgerflow.sources.tables import read_table


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, distances to the document's language and the verdict of the quality rules."""
    docs = read_table(spark, base_dir, "documents")
    return quality.score_quality(docs, quality.learn_references(docs))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of unigram tokens of each document."""
    return pieces.count_pieces(read_table(spark, base_dir, "documents"), pieces.read_vocabulary(pieces.default_vocabulary_path()))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    docs = read_table(spark, base_dir, "documents")
    return licences.scan_licences(docs, licences.build_index(docs))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts.

    For every document whose identifier is a multiple of 50, ``near_documents``
    counts the documents, itself included, within three bits of its fingerprint.
    """
    compared = simhash.compare_with_edits(read_table(spark, base_dir, "documents"))
    asked = F.col("doc_id") % 50 == 0
    near = simhash.near_counts(compared.filter(asked), compared)
    return (compared.join(near.withColumn("asked", F.lit(True)), [compared[c].eqNullSafe(near[c]) for c in ("high", "low")] + [asked], "left")
            .select(*[c for c in compared.columns if c not in ("high", "low")], "near_documents"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of each document, those removed as repeated passages, and the checksum of what is left."""
    left = lines.remove_repeats(read_table(spark, base_dir, "documents"))
    return left.select("document.doc_id", "n_lines", F.col("n_removed").alias("n_removed_lines"),
                       F.length("document.text").alias("kept_chars"), F.sha2("document.text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of each document's shingle set and the group of near duplicates it belongs to."""
    return set_join.duplicate_groups(read_table(spark, base_dir, "documents"))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of each document that later copies of 100-byte strings cover, and the checksum of the rest."""
    left = repeats.remove_copies(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences; one row per piece."""
    return packing.pack(read_table(spark, base_dir, "documents"), packing.read_tokenizer())


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove, repeat and lose in every order, for each source and step."""
    judged = filter_audit.judge(read_table(spark, base_dir, "documents"))
    judged = filter_audit.with_labels(judged, read_table(spark, base_dir, "labels"))
    return filter_audit.audit(judged, "ABCDE", "part", ["good", "toxic"])


def vector_compression(spark: SparkSession, base_dir: str) -> DataFrame:
    """A code of 16 bytes for each vector, its error, and the error of all vectors with the same label."""
    vectors = read_table(spark, base_dir, "embeddings")
    coder = vector_codes.learn(vectors)
    coded = saved(vector_codes.encode(vectors, coder).select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    total = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(total, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.lit(coder.checksum()).alias("codebooks_sha256")))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links of each vector to near ones, its group, and whether it is the one that stays of the group."""
    linked = near_vectors.near_links(read_table(spark, base_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
