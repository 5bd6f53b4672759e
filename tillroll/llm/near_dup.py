"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Twelve small collections of two
minhashes each are computed for it, and every pair of collections forms the key of
one table: 66 tables from 24 minhashes. Two documents meet when any two of the
twelve collections agree, which a pair at similarity 0.8 misses once in ten
thousand times, and a closer pair less often.

Equal sets are one node from the start. Every two documents that meet are compared
on their full sets, unless other comparisons have connected them already or the
numbers of shingles in 256 bins show that too few can be common. So texts are only
moved for pairs that are nearly always alike.

A document without words is linked with nothing. Rows may repeat; a null id takes
part in groups but never names one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.graph import link_members, needed, stored
from tillroll.llm.hashing import mix, shingle_set

COLLECTIONS = 12
BINS = 256
FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 2 * COLLECTIONS, np.uint64) | np.uint64(1)


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """One 32-bit key for each collection of two minhashes."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, mix(shingles[None, at:at + 4096] * FACTORS[:, None]).min(axis=1))
    return (mix(least[::2]) + least[1::2] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def bin_sizes(shingles: np.ndarray) -> bytes:
    """The number of shingles in each bin, 255 for more."""
    return np.minimum(np.bincount((shingles & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS), 255).astype(np.uint8).tobytes()


def may_be_similar(one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these bin sizes, a row each, can be so similar: a bin has no more in common than its smaller size."""
    least = np.minimum(one, other)
    common = least.sum(axis=1, dtype=np.int64)
    either = one.sum(axis=1, dtype=np.int64) + other.sum(axis=1, dtype=np.int64) - common
    return (100 * common >= percent * either) | (least == 255).any(axis=1)


def signatures(docs: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """id, text_hash, n_shingles, node (a hash of the whole set), half keys and bin sizes of every document."""
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).cast("binary"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys, bins = [], [], [], []
            for value in batch.column(2):
                found = shingle_set(value.as_py(), words)
                sizes.append(len(found))
                whole = np.array([found.sum(dtype=np.uint64), len(found)], np.uint64)
                nodes.append(int((mix(whole[:1] + whole[1:]) ^ np.bitwise_xor.reduce(found)).view(np.int64)[0]))
                keys.append(half_keys(found))
                bins.append(bin_sizes(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int32())), pa.array(bins, pa.binary())],
                ["id", "text_hash", "n_shingles", "node", "halves", "bins"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"id {kind}, text_hash long, n_shingles long, node long, halves array<int>, bins binary")


def possible(pairs: DataFrame, percent: int) -> DataFrame:
    """Of pairs a, b with bin sizes bins_a, bins_b: those that can be so similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, BINS) for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array(may_be_similar(one, other, percent)))

    return pairs.select("a", "b", "bins_a", "bins_b").mapInArrow(check, "a long, b long")


def similar(pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Of pairs a, b with texts text_a, text_b: those whose sets are at least so similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(maxsize=64)(lambda text: shingle_set(text, words))
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                a, b = shingles(one.as_py()), shingles(other.as_py())
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", F.col("text_a").cast("binary"), F.col("text_b").cast("binary")).mapInArrow(
        check, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: its key, n_shingles, component_id (the smallest key in its group) and kept."""
    signed = stored(signatures(docs, words, key, text), "signatures")
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("id", "text_hash")).alias("doc"), F.first("n_shingles").alias("n"),
        F.first("halves").alias("halves"), F.first("bins").alias("bins"))
    nodes = stored(nodes, "nodes")
    tables = F.array(*[
        F.xxhash64(F.lit(100 * i + j), F.col("halves")[i], F.col("halves")[j])
        for i, j in combinations(range(COLLECTIONS), 2)])
    met = nodes.select("node", "n", F.explode(tables).alias("bucket"))
    size = F.count("*").over(Window.partitionBy("bucket"))
    members = stored(met.withColumn("size", size).where("size > 1"), "buckets")
    texts = docs.select(F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash")).alias("doc"),
                        F.col(text).alias("text"))

    def both(pairs: DataFrame, facts: DataFrame, name: str) -> DataFrame:
        # near copies compress so well that their size hides how large they are: never broadcast them
        return pairs.join(facts.toDF("a", f"{name}_a").hint("merge"), "a").join(
            facts.toDF("b", f"{name}_b").hint("merge"), "b")

    def compare(pairs: DataFrame) -> DataFrame:
        close = stored(possible(both(pairs, needed(nodes.select("node", "bins"), pairs), "bins"), percent), "close")
        if close.isEmpty():
            return close
        wanted = needed(nodes.select("node", "doc"), close)
        own = stored(texts.join(wanted, "doc").dropDuplicates(["node"]).select("node", "text"), "texts")
        return similar(both(close, own, "text"), words, percent)

    groups = link_members(members, compare, f"100 * least(n, n_a) >= {percent} * greatest(n, n_a)", spent=[members])
    root = F.coalesce("root", "node")
    named = nodes.select("node", "doc.id").join(groups.toDF("node", "root"), "node", "left").select("node", "id", root.alias("root"))
    names = named.join(named.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("node", "component_id")
    empty = F.col("n_shingles") == 0
    found = signed.drop("halves", "bins").join(names, "node", "left").withColumn(
        "component_id", F.when(empty, F.col("id")).otherwise(F.col("component_id")))
    return found.select(F.col("id").alias(key), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose key is the smallest of their group, with the same columns."""
    go = near_duplicates(docs, words, percent, key, text).where("not kept").select(key)
    return docs.join(go, key, "left_anti").select(*docs.columns)
