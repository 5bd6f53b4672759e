"""Token sequences of a fixed size, packed from documents by vector best-fit.

Documents become token ids followed by an end id; only those longer than a
sequence are cut. A sequence offers three capacities: tokens, documents and
attention cost (the sum of squared lengths). Pieces are placed longest first,
each into the open sequence that has room in every capacity and fits best: by
the smallest weighted norm of what would be left, or by the largest weighted dot
product of what the piece needs and what the sequence has left.

Pieces are dealt by a hash into groups of some thousand, which pack on their own,
so the work spreads evenly and costs at most a partly filled sequence a group.
A null text is an empty one: a piece that holds only the end id.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import stored
from tillroll.llm.word_ids import word_encoder


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold. By default only its tokens limit it."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    by: str = "residual"  # or "dot"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = 4096, end_id: int = 1,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's pieces: key, piece, start, length and ids (little-endian unsigned 32-bit).

    ``tokenizer`` is a tokenizer file whose tokens never cross white space; it
    defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        model = f.read()
    end, size = np.array([end_id], "<u4").tobytes(), 4 * max_tokens
    names = [key, "piece", "start", "length", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                source, piece, start, ids = [], [], [], []
                for row, tokens in enumerate(encoder.encode(part.column(1).to_pylist())):
                    tokens += end
                    for i, cut in enumerate(range(0, len(tokens), size)):
                        source.append(row)
                        piece.append(i)
                        start.append(cut // 4)
                        ids.append(tokens[cut:cut + size])
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(source, pa.int32())), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary())], names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        encode, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def place(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left, number = np.empty((3, 1024)), np.empty(1024, np.int64)  # of the open sequences
    n_open = n_all = 0
    smallest = lengths.min(initial=1)
    for i in order:
        size = lengths[i]
        need = np.array([size, 1, size * size], float)
        room = left[:, :n_open]
        fits = (room[0] >= need[0]) & (room[1] >= need[1]) & (room[2] >= need[2])
        if fits.any():
            share = weights / limits**2
            if capacity.by == "dot":
                score = -((share * need) @ room)
            else:
                score = share @ (room - need[:, None]) ** 2
            b = int(np.argmin(np.where(fits, score, np.inf)))
        else:
            if n_open == left.shape[1]:
                left, number = np.hstack([left, np.empty_like(left)]), np.hstack([number, np.empty_like(number)])
            b = n_open
            left[:, b], number[b] = limits, n_all
            n_open += 1
            n_all += 1
        bins[i], offsets[i] = number[b], capacity.tokens - left[0, b]
        left[:, b] -= need
        if left[0, b] < smallest or left[1, b] < 1:  # closed: the last open one takes its place
            n_open -= 1
            left[:, b], number[b] = left[:, n_open], number[n_open]
    return bins, offsets


def pack_pieces(pieces: DataFrame, n_rows: int, capacity: Capacity = Capacity(), group_rows: int = 20_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; other columns pass through.

    Only lengths are gathered in groups, about ``group_rows`` of them; the places found are then
    joined to the rows. ``pieces`` must be a stored table or otherwise give the same rows in the
    same partitions when read again. ``n_rows`` is about their number.
    """
    groups = max(1, round(n_rows / group_rows))
    numbered = pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id())
    dealt = numbered.select("_row", "length", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("sequence_id"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = place(group["length"].to_numpy(np.int64), capacity)
        ids = group["sequence_id"].to_numpy(np.int64) * 2**32 + bins
        return pd.DataFrame({"_row": group["_row"], "sequence_id": ids, "offset": offsets})

    places = dealt.groupBy("sequence_id").applyInPandas(pack, "_row long, sequence_id long, offset long")
    return numbered.join(places, "_row").drop("_row")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: Capacity = Capacity(),
                   with_ids: bool = True) -> DataFrame:
    """Documents as packed pieces; ``ids_crc32`` stands for the ids where they aren't needed."""
    pieces = token_pieces(docs, tokenizer, capacity.tokens).withColumn("ids_crc32", F.crc32("ids"))
    pieces = stored(pieces if with_ids else pieces.drop("ids"), "pieces")
    return pack_pieces(pieces, pieces.count(), capacity)
