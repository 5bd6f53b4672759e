"""Removal of lines that repeat others, exactly or with a few changes.

Lines are compared in lower case with white space evened out. Two lines count as alike
when their edit similarity is at least 0.9. Equal lines are one node. Every other pair is
found by a string that both hold at nearly the same place: lines of fewer than 50
characters that are alike always share one of the size in ``WINDOWS``; longer ones share
so many that some are nearly always among those whose hash is small enough to be looked
up. Strings whose places no tenth of edits could bring together don't count. Of each
connected group, the first line of the smallest document id stays.

Lines without words are left alone. A null text has no lines and stays null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.graph import discard, link_members, needed, stored
from tillroll.llm.hashing import mix, powers, prefix_hash, substring_hashes

ALIKE = 0.9
#: Characters of the longer line from which on a row holds, bytes of its strings, and how many of a line are looked up.
WINDOWS = [(10, 5, np.inf), (20, 6, np.inf), (30, 7, np.inf), (40, 8, np.inf), (50, 10, 24), (120, 12, 24),
           (250, 14, 28)]
CHUNK = 30_000  # bytes hashed at once
PARTS = 6  # of the strings, looked up in turn so that only one is shuffled at a time


def line_windows(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Lines that have words, shortest first, and the strings by which they are looked up.

    Of each line: its text's place in the list, its number, a hash and its characters. Of
    each string: its line's place in these arrays, a hash and the characters before it.
    """
    found = [(row, number, b" ".join(words)) for row, text in enumerate(texts)
             for number, line in enumerate(text.split(b"\n")) if (words := line.split())]
    found = sorted((len(line.decode()), row, number, line) for row, number, line in found)
    lengths, rows, numbers = (np.array([x[i] for x in found], np.int32) for i in range(3))
    sizes = np.array([len(x[3]) for x in found], np.int64)
    data = np.frombuffer(b"".join(x[3] for x in found), np.uint8)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    sums, down = prefix_hash(data), powers(len(data) + 1)[1]
    nodes = mix(substring_hashes(sums, starts, ends) + sizes.astype(np.uint64))
    least = [x[0] for x in WINDOWS]
    low, high = (np.searchsorted(least, x, "right") - 1 for x in (lengths, np.floor(lengths / ALIKE + 1e-9)))
    owners, keys, places = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for i, (_, size, wanted) in enumerate(WINDOWS):
        lines = slice(np.searchsorted(high, i), np.searchsorted(low, i, "right"))
        n = sizes[lines]
        if n.sum() < size:
            continue
        start, end = starts[lines][0], ends[lines][-1] - size + 1
        key = mix((sums[start + size:end + size] - sums[start:end]) * down[start:end])
        most = (np.minimum(1, wanted / np.maximum(n - size + 1, 1)) * (2.0**64 - 2**11)).astype(np.uint64)
        at = np.flatnonzero(key <= np.repeat(most, n)[:len(key)])
        owner = np.searchsorted(ends, at + start, "right")
        whole = at + start + size <= ends[owner]
        owners.append(owner[whole])
        keys.append(key[at[whole]])
        places.append(at[whole] + start)
    owner, key, at = map(np.concatenate, (owners, keys, places))
    order = np.lexsort((at, key, owner))
    owner, key, at = owner[order], key[order], at[order]
    first = (np.diff(owner, prepend=-1) != 0) | (np.diff(key, prepend=np.uint64(0)) != 0)
    owner, key, at = owner[first], key[first], at[first]
    before = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])  # characters
    return rows, numbers, nodes, lengths, owner, key, before[at] - before[starts[owner]]


def chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in lists of about CHUNK bytes, each with the place of its first."""
    part: list[bytes] = []
    start = size = 0
    for i, text in enumerate(texts):
        part.append(text.as_py() or b"")
        size += len(part[-1])
        if size >= CHUNK or i == len(texts) - 1:
            yield start, part
            part, start, size = [], i + 1, 0


def hashed_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """doc, line, node, length and strings (bucket, at) of every line that has words.

    Of equal lines, each task gives only the first its strings.
    """
    rows = docs.select(F.col(key).alias("doc"), F.lower(text).cast("binary").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start, texts in chunks(batch.column(1)):
                row, line, node, length, owner, bucket, at = line_windows(texts)
                new = np.array([x not in seen and not seen.add(x) for x in node.tolist()], bool)[owner]
                owner, bucket, at = owner[new], bucket[new], at[new]
                ends = np.cumsum(np.bincount(owner, minlength=len(row)))
                strings = pa.StructArray.from_arrays(
                    [pa.array(bucket.view(np.int64)), pa.array(at.astype(np.int32))], ["bucket", "at"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + start)), pa.array(line), pa.array(node.view(np.int64)),
                     pa.array(length.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), strings)],
                    ["doc", "line", "node", "length", "strings"])

    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(read, f"doc {kind}, line int, node long, length int, strings array<struct<bucket: long, at: int>>")


def neighbours(met: DataFrame) -> DataFrame:
    """Rows of each bucket that another node's row is close to, in length and in the string's place; size is their number.

    Both are necessary for lines to be alike. In order, the closest row is the one before or after.
    """
    met = met.repartition("bucket").dropDuplicates(["bucket", "node"])
    share = F.col("at") / F.col("length")
    for value, close in (F.col("length"), lambda a, b: a >= ALIKE * b - 1e-6), (share, lambda a, b: b - a <= 1 / ALIKE - 1 + 1e-6):
        order = Window.partitionBy("bucket").orderBy(value, "node")
        met = met.withColumns({"_before": F.lag(value).over(order), "_after": F.lead(value).over(order)})
        met = met.where(close(F.col("_before"), value) | close(value, F.col("_after"))).drop("_before", "_after")
    return met.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every line to remove (key, line) and the one that stays (kept_in, kept_line)."""
    hashed = stored(hashed_lines(docs, key, text), "line_strings")
    lines = stored(hashed.select("doc", "line", "node"), "lines")
    nodes = lines.groupBy("node").agg(F.min(F.struct("doc", "line")).alias("first"))
    strings = hashed.select("node", "length", F.inline("strings"))
    parts = [stored(neighbours(strings.where(F.pmod("bucket", F.lit(PARTS)) == i)), "line_buckets") for i in range(PARTS)]
    members = reduce(DataFrame.union, parts)
    discard(hashed)

    wanted = nodes.join(members.select("node").distinct(), "node").groupBy("first.doc").agg(F.collect_set(F.struct("first.line", "node")).alias("lines"))
    texts = docs.select(F.col(key).alias("doc"), F.split(F.lower(text), "\n").alias("all")).join(wanted, "doc")
    texts = texts.select("all", F.explode("lines").alias("it")).select(
        F.col("it.node").alias("node"), F.trim(F.regexp_replace(F.get("all", F.col("it.line")), r"\s+", " ")).alias("text"))
    texts = stored(texts.dropDuplicates(["node"]), "line_texts")

    def compare(pairs: DataFrame) -> DataFrame:
        own = needed(texts, pairs)
        pairs = pairs.join(own.toDF("a", "text_a").hint("merge"), "a").join(
            own.toDF("b", "text_b").hint("merge"), "b")
        most = F.floor((1 - ALIKE) * F.greatest(F.length("text_a"), F.length("text_b")) + 1e-9).cast("int")
        return pairs.withColumn("most", most).where("levenshtein(text_a, text_b, most) >= 0").select("a", "b")

    edits = "abs(at - at_a) + abs(length - at - length_a + at_a)"  # that bring both strings to one place
    groups = link_members(members.select("bucket", "node", "size", "length", "at"), compare,
                          f"{edits} <= {1 - ALIKE:.9f} * greatest(length, length_a) + 1e-6", hubs=16, spent=parts)
    discard(texts)
    named = nodes.select("node", "first").join(groups.toDF("node", "root"), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    stays = named.groupBy("root").agg(F.min("first").alias("kept"))
    found = lines.join(named.join(stays, "root").select("node", "kept"), "node")
    return found.where(~F.struct("doc", "line").eqNullSafe(F.col("kept"))).select(
        F.col("doc").alias(key), "line", F.col("kept.doc").alias("kept_in"), F.col("kept.line").alias("kept_line"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those lines; a document that had words and has none left goes."""
    drop = repeated_lines(docs, key, text).groupBy(key).agg(F.collect_set("line").alias("_drop"))
    lines = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_drop", i))
    left = F.array_join(lines, "\n")
    found = docs.join(drop, key, "left").withColumn(text, F.when(F.col("_drop").isNull(), F.col(text)).otherwise(left))
    return found.where(F.col("_drop").isNull() | F.col(text).rlike(r"\S")).select(*docs.columns)
