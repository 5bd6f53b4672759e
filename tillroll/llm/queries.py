"""The operators applied to whole stored tables: one function of ``(spark, root)`` for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    disclosure,
    fuzzy_lines,
    licenses,
    near_dup,
    nearest,
    packing,
    pieces,
    quality,
    repeats,
    resampling,
    wrappers,
)
from tillroll.sources.tables import read_table


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return quality.quality_counts(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces, each with its place in a sequence of 4096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), with_ids=False)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80% alike."""
    return near_dup.near_duplicates(read_table(spark, root, "documents"), words=2)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeats.remove_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that repeat an earlier one, or nearly so: where they are and which line stays."""
    return fuzzy_lines.repeated_lines(read_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.licenses(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    texts = wrappers.extract_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return nearest.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    model = pieces.read_pieces()
    return pieces.decode_ids(pieces.encode_texts(read_table(spark, root, "documents"), model), model)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document for the benchmark's kind of text, and the quarter drawn by it."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, and the words that reveal it: how much there is, and where."""
    found = disclosure.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))

    def places(*kinds: str) -> Column:
        named = [F.transform(k, lambda s: F.concat_ws(":", F.lit(k), s["start"], s["end"])) for k in kinds]
        return F.array_join(F.concat(*named), ",")

    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in disclosure.FORMS]
    return found.select("doc.doc_id", *counts, F.sha2(places(*disclosure.FORMS), 256).alias("base_sha256"),
                        places(*disclosure.FORMS, "term").alias("spans"))
