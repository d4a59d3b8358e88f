"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs,
tables_dir)`` and works on all that the stage before it kept; all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import exact_dedup, mixing, packing, quality, simhash
from basketry.llm.tables import read_table
from basketry.session import cut_lineage, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accept_documents(docs, quality.fit_quality_model(docs, read_table(spark, tables_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the largest id of each group with equal texts."""
    return exact_dedup.keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    No two documents have equal texts any more, so the hash of its text
    names a document even if ids repeat or are missing.
    """
    hashed = docs.withColumn("text_sha256", exact_dedup.text_hash(F.col("text")))
    # Missing ids come last.
    name = F.struct(F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"), "text_sha256")
    copies = simhash.find_near_copies(hashed.select(name.alias("name"), "text"), shingle_words=3, radius=2, id_col="name")
    dropped = copies.where("doc_id <> component_id").select("doc_id.text_sha256")
    return hashed.join(dropped, "text_sha256", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a few are taken in part."""
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    return mixing.write_out(mixed).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all pieces of documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        kept = cut_lineage(stage(spark, docs, tables_dir))
        release(docs)
        docs = kept
    return STAGES[-1][1](spark, docs, tables_dir)
