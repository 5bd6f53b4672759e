"""Removal of long byte strings that occur more than once, with a logarithmic family of suffix arrays.

Every window of ``length`` bytes is represented by one sampled suffix inside it, chosen
by content, so that equal windows choose alike; about one byte in ninety starts such a
suffix. A suffix array holds the samples of a batch of documents, ordered by a
fingerprint of the bytes they start with, with equal surroundings merged into one entry
and counted. A new batch gets an array of its own; while the family has an array of the
same level, the two are scanned together and become one of the next level.

What the merged arrays leave open, windows at the edge of a repeated passage, is settled
in the same way for runs of at most ``STEP`` windows, and what these leave open by counting
the windows themselves. Texts are treated as UTF-8 bytes and nothing matches
across documents. Equality is that of 64-bit hashes. A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import discard, stored
from tillroll.llm.hashing import mix, prefix_hash, substring_hashes

STEP = 12


def sampled_suffixes(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Suffixes that stand for all windows of ``length`` bytes: start, first and last window, hashes.

    Each window picks the suffix in its first half with the least hash of ``length // 2``
    bytes, the leftmost of equals, so equal windows pick alike wherever they are.
    """
    half = length // 2
    span = length - half + 1  # suffixes to choose from
    n = len(text)
    if n < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    sums = prefix_hash(np.frombuffer(text, np.uint8))
    start = np.arange(n - half + 1)
    hashes = substring_hashes(sums, start, start + half)
    bits = np.uint64(n.bit_length())
    order = (hashes >> bits << bits) | start.astype(np.uint64)
    # least of each window of `span`: prefix minima of one block and suffix minima of the one before
    blocks = -(-len(order) // span) * span
    padded = np.full(blocks, np.iinfo(np.uint64).max)
    padded[:len(order)] = order
    grid = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - length + 1
    least = np.minimum(behind[:windows], ahead[span - 1:span - 1 + windows])
    picked = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    edge = np.flatnonzero(np.diff(picked, prepend=-1))
    first, last = edge, np.append(edge[1:], windows) - 1
    at = picked[edge]
    whole = substring_hashes(sums, first, last + length)
    whole = mix(whole + mix((at - first).astype(np.uint64) << np.uint64(32) | (last - first).astype(np.uint64)))
    return at, first, last, hashes[at], whole


def suffixes(docs: DataFrame, length: int) -> DataFrame:
    """Samples of all documents (columns doc, text): key, whole (hash of all its windows) and place."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [sampled_suffixes(t.as_py() or b"", length) for t in part.column(1)]
                start, first, last, key, whole = map(np.concatenate, zip(*found))
                doc = np.repeat(part.column(0).to_numpy(), [len(x[0]) for x in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(doc),
                     pa.array(start.astype(np.int32)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    ["key", "whole", "doc", "at", "first", "last"])

    return docs.select("doc", F.col("text").cast("binary")).mapInArrow(
        sample, "key long, whole long, doc long, at int, first int, last int")


class SuffixArrays:
    """A family of arrays in which no two have the same level."""

    def __init__(self) -> None:
        self.levels: dict[int, DataFrame] = {}

    def add(self, samples: DataFrame) -> None:
        array, level = self.sorted(samples.select(
            "key", "whole", F.lit(1).cast("long").alias("n"), F.struct("doc", "at", "first", "last").alias("place"))), 0
        while level in self.levels:
            array, level = self._merged(array, self.levels.pop(level)), level + 1
        self.levels[level] = array

    def merged(self) -> DataFrame:
        """All entries as one array: key, whole, n (times seen) and one place."""
        arrays = list(self.levels.values())
        return self._merged(*arrays) if len(arrays) > 1 else arrays[0]

    def _merged(self, *arrays: DataFrame) -> DataFrame:
        array = self.sorted(reduce(DataFrame.union, arrays))
        discard(*arrays)
        return array

    @staticmethod
    def sorted(entries: DataFrame) -> DataFrame:
        array = entries.groupBy("key", "whole").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
        return stored(array.sortWithinPartitions("key"), "suffixes")


def window_runs(sums: np.ndarray, places: list[dict], length: int) -> tuple[np.ndarray, ...]:
    """Runs of at most STEP windows of these places: n, first and last window, hashes of what they share and of all.

    Where a run begins depends on its distance from the suffix that stands for it, so equal windows are in like runs.
    """
    step = min(STEP, length)
    n, at, first, last = (np.array([p[c] for p in places], np.int64) for c in ("n", "at", "first", "last"))
    runs = (at - first) // step - (at - last) // step + 1
    own = np.repeat(np.arange(len(places)), runs)
    run = np.arange(len(own)) - np.repeat(np.cumsum(runs) - runs, runs) + ((at - last) // step)[own]
    at = at[own]
    end = at - run * step  # the last window a full run would have
    start = end - step + 1
    shared = substring_hashes(sums, end, start + length)
    first, last = np.maximum(first[own], start), np.minimum(last[own], end)
    whole = substring_hashes(sums, first, last + length)
    whole = mix(whole + mix((at - first).astype(np.uint64) << np.uint64(32) | (last - first).astype(np.uint64)))
    return n[own], first, last, mix(shared + run.astype(np.uint64)), whole


def run_hashes(docs: DataFrame, length: int) -> DataFrame:
    """The window runs of the places listed with each document (columns text, places)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, places in zip(*map(pa.Array.to_pylist, batch.columns)):
                n, first, last, key, whole = window_runs(prefix_hash(np.frombuffer(text, np.uint8)), places, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(n), pa.array(np.full(len(n), doc)),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    ["key", "whole", "n", "doc", "first", "last"])

    return docs.select("doc", F.col("text").cast("binary"), "places").mapInArrow(
        find, "key long, whole long, n long, doc long, first int, last int")


def window_hashes(docs: DataFrame, length: int) -> DataFrame:
    """A row for each window of the places listed with each document (columns text, places): doc, start, hash."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, places in zip(*map(pa.Array.to_pylist, batch.columns)):
                sums = prefix_hash(np.frombuffer(text, np.uint8))
                start = np.concatenate([np.arange(p["first"], p["last"] + 1) for p in places])
                hashes = substring_hashes(sums, start, start + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(start), doc)), pa.array(start.astype(np.int32)), pa.array(hashes)],
                    ["doc", "start", "hash"])

    return docs.select("doc", F.col("text").cast("binary"), "places").mapInArrow(
        windows, "doc long, start int, hash long")


def repeated_places(samples: DataFrame, array: DataFrame) -> DataFrame:
    """Samples all of whose windows occur elsewhere too: doc, first and last."""
    again = array.where("n > 1").select("key", "whole")
    return stored(samples.join(again, ["key", "whole"]).select("doc", "first", "last"), "repeats")


def with_unsure_places(docs: DataFrame, array: DataFrame) -> DataFrame:
    """Documents with the places of entries seen once, beside others of their key, and of those others.

    Some of their windows may be equal.
    """
    unsure = array.groupBy("key").agg(F.count("*").alias("entries"), F.min("n").alias("least"))
    unsure = array.join(unsure.where("entries > 1 and least = 1").select("key"), "key")
    return docs.join(unsure.groupBy("place.doc").agg(F.collect_list(F.struct("n", "place.*")).alias("places")), "doc")


def repeated_windows(docs: DataFrame, length: int, batches: int) -> DataFrame:
    """Starts of windows that occur elsewhere too: doc and runs, a list of first and last."""
    samples = stored(suffixes(docs, length), "samples")
    family = SuffixArrays()
    for i in range(batches):
        family.add(samples.where(F.pmod("doc", F.lit(batches)) == i))
    array = family.merged()
    found = [repeated_places(samples, array)]
    discard(samples)

    parts = stored(run_hashes(with_unsure_places(docs, array), length), "window_runs")
    discard(array)
    array = SuffixArrays.sorted(parts.select("key", "whole", "n", F.struct("doc", "first", "last").alias("place")))
    found.append(repeated_places(parts, array))
    discard(parts)

    hashes = stored(window_hashes(with_unsure_places(docs, array), length), "windows")
    discard(array)
    again = hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    found.append(hashes.join(again, "hash").select("doc", F.col("start").alias("first"), F.col("start").alias("last")))
    runs = reduce(DataFrame.union, found).groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    runs = stored(runs, "repeats")
    discard(hashes, *found[:2])
    return runs


def remove_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text",
                   batches: int = 2) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that are left) and ``removed`` (runs of start and end).

    Every byte is removed that a string of ``length`` bytes covers which also starts anywhere else.
    """
    columns = docs.drop("kept", "removed").columns
    runs = repeated_windows(docs.select(F.xxhash64(key, text).alias("doc"), F.col(text).alias("text")), length, batches)
    rows = docs.select(F.struct(*columns).alias("row"))
    same = F.xxhash64(F.col("row").getField(key), F.col("row").getField(text)) == F.col("doc")
    marked = rows.join(runs, same, "left").select("row", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for value, runs in zip(batch.column(0).field(text).cast(pa.binary()), batch.column(1)):
                data, spans = value.as_py() or b"", []
                for run in sorted(runs.as_py() or [], key=lambda r: r["first"]):
                    if spans and run["first"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], run["last"] + length)
                    else:
                        spans.append({"start": run["first"], "end": run["last"] + length})
                ends = [0, *(s["end"] for s in spans)]
                starts = [*(s["start"] for s in spans), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(ends, starts)))
                removed.append(spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["row", "kept", "removed"])

    kind = marked.schema["row"].dataType.simpleString()
    done = marked.mapInArrow(cut, f"row {kind}, kept binary, removed array<struct<start: bigint, `end`: bigint>>")
    return done.select(*[F.col("row").getField(c).alias(c) for c in columns], "kept", "removed")


def cut_repeats(docs: DataFrame, length: int = 240, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated strings cut from the text; a document that has no words left goes.

    Where a cut splits a character, its remains go too.
    """
    cut = remove_repeats(docs, length, key, text)
    whole = F.size("removed") == 0
    left = F.when(whole, F.col(text)).otherwise(F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    return cut.withColumn(text, left).where(whole | F.col(text).rlike(r"\S")).select(*docs.columns)
