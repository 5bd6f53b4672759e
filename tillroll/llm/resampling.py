"""Importance resampling of documents towards a target collection.

Features of a text are its words and pairs of neighbouring words, hashed into a
fixed number of buckets. Each bucket has a gain: how much more often its features
occur in the target than in the corpus, on a logarithmic scale. A document weighs
the mean gain of its features; adding Gumbel noise to the weights and keeping the
highest scores draws documents without replacement, in proportion to their weights.

The noise depends on the document's id and a seed, so a run can be repeated. The
cut between drawn and other documents is found by selection, not by sorting: every
partition names the median of the keys that are still in question, the median of
these medians, weighted by the number of keys behind each, splits them, and at least a
quarter of all keys is ruled out each time. Only the drawn documents are sorted.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
A null text has no words; a document without words weighs 0. Documents of fewer than
``min_words`` words are scored and never drawn, nor are those without an id. Rows that
repeat an id count one by one and share their noise; equal ones at the cut are drawn together.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import stored
from tillroll.operators.ranking import with_position

#: Turns A-Z into lower case and every ASCII character outside words into a blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def feature_buckets(text: bytes | None, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every word and pair of neighbours."""
    words = (text or b"").translate(WORD_BYTES).split()
    sums = [*map(crc32, words)]
    pairs = map(crc32, [b" " + w for w in words[1:]], sums)  # goes on from the first word's sum
    return len(words), np.array([*sums, *pairs], np.int64) % buckets


def bucket_counts(docs: DataFrame, buckets: int, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                found += np.bincount(feature_buckets(value.as_py(), buckets)[1], minlength=buckets)
        used = found.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row a bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's shares in the target and the corpus, in thousandths, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = ((int(t) + 1) * all_corpus / ((int(s) + 1) * all_target) for s, t in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def gumbel_noise(key: object, seed: int) -> int:
    """Noise of one document, in thousandths, rounded down."""
    drawn = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_words, n_features, weight and score of every document."""
    kind = docs.schema[key].dataType.simpleString()
    names = [key, "n_words", "n_features", "weight", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, value in zip(*batch.columns):
                n_words, found = feature_buckets(value.as_py(), len(gains))
                weight = int(gains[found].sum()) // max(len(found), 1)
                rows.append((n_words, len(found), weight, weight + gumbel_noise(doc.as_py(), seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names)

    return docs.select(key, F.col(text).cast("binary")).mapInArrow(
        score, f"`{key}` {kind}, n_words long, n_features long, weight long, score long")


@dataclass(frozen=True)
class Cut:
    """A place in the order of highest scores first, ties to smaller ids."""

    score: int
    doc: int

    def reached(self, key: str) -> Column:
        """True for the row at this place and for all before it."""
        return (F.col("score") > self.score) | ((F.col("score") == self.score) & (F.col(key) <= self.doc))


def side_medians(keys: DataFrame, cut: Cut | None, key: str) -> DataFrame:
    """Of every partition: the number and the median of its keys up to ``cut`` (first) and beyond it."""

    def middle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches]
        score, doc = np.concatenate(parts, axis=1) if parts else np.empty((2, 0), np.int64)
        first = np.ones(len(score), bool)
        if cut:
            first = (score > cut.score) | ((score == cut.score) & (doc <= cut.doc))
        found = []
        for side in (first, ~first):
            if n := int(side.sum()):
                at = np.lexsort((doc[side], -score[side]))[(n - 1) // 2]
                found.append((bool(side is first), n, int(score[side][at]), int(doc[side][at])))
        columns = [*zip(*found)] or [()] * 4
        kinds = [pa.bool_(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["first", "n", "score", "doc"])

    return keys.select("score", F.col(key).cast("long")).mapInArrow(middle, "first boolean, n long, score long, doc long")


def cut_after(keys: DataFrame, wanted: int, key: str = "doc_id") -> Cut | None:
    """The ``wanted``-th key; None if there are none to take. ``keys`` is read once for each halving."""
    above: Cut | None = None  # all up to here are taken
    below: Cut | None = None  # nothing beyond this is
    pivot: Cut | None = None
    while wanted > 0:
        left = keys
        if above:
            left = left.where(~above.reached(key))
        if below:
            left = left.where(below.reached(key))
        medians = side_medians(left, pivot, key).collect()  # at most two rows a partition
        if pivot:
            n_first = sum(m.n for m in medians if m.first)
            if n_first == wanted or (n_first > wanted and below == pivot):  # or all left are one key, repeated
                return pivot
            medians = [m for m in medians if m.first == (n_first > wanted)]
            if n_first > wanted:
                below = pivot
            else:
                above, wanted = pivot, wanted - n_first
        if not medians:
            return pivot
        medians.sort(key=lambda m: (-m.score, m.doc))
        reached = accumulate(m.n for m in medians)
        half = sum(m.n for m in medians) / 2
        middle = next(m for m, n in zip(medians, reached) if n >= half)
        pivot = Cut(middle.score, middle.doc)
    return None


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, buckets: int = 10_000, min_words: int = 20,
             seed: int = 7, key: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Every document's key, n_features, weight, score and rank, which is null for those not drawn.

    ``percent`` of the documents with ``min_words`` words are drawn, rounded down. Ids are whole numbers.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, text), bucket_counts(target, buckets, target_text))
    scored = stored(score_documents(docs, gains, seed, key, text), "scores")
    can_be_drawn = (F.col("n_words") >= min_words) & F.col(key).isNotNull()
    candidates = scored.where(can_be_drawn)
    cut = cut_after(candidates, candidates.count() * percent // 100, key)
    drawn = can_be_drawn & cut.reached(key) if cut else F.lit(False)
    columns = [key, "n_features", "weight", "score"]
    ranked = with_position(scored.where(drawn).select(*columns), [F.desc("score"), F.asc(key)], "rank", kind="long")
    rest = scored.where(~F.coalesce(drawn, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.union(rest)
