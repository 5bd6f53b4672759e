"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The normaliser turns a space into the piece mark and puts one in front of the text. The
transducer reads characters and writes piece ids; its state is the last piece. An arc to
a further piece costs nothing if merging the characters of both, best piece first, ends
in just these two, and is missing otherwise; a character without a piece writes its
bytes. The ids are those of the shortest path in the tropical semiring.

As no piece holds a mark after another character, texts are composed with the transducer
one word at a time, and words that were met before are remembered. A null text has no
ids and decodes to null. Text that holds the piece mark itself decodes to a space there.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


Pieces = tuple[tuple[str, float], ...]


def read_pieces(model: str | None = None) -> Pieces:
    """All pieces with their scores, in the order of their ids. Defaults to the model in TOKENIZER_DIR."""
    found = sentencepiece.SentencePieceProcessor(
        model_file=model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return tuple((found.id_to_piece(i), found.get_score(i)) for i in range(found.vocab_size()))


class Transducer(dict):
    """Maps words, without their leading mark, to ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, scored: Pieces, remember: int = 500_000):
        super().__init__()
        pieces = [piece for piece, _ in scored]
        self.rank = {piece: -score for piece, score in scored}  # least first
        self.bytes = [pieces.index(f"<0x{b:02X}>") for b in range(256)]
        special = {*self.bytes, 0, 1, 2}
        self.ids = {piece: i for i, piece in enumerate(pieces) if i not in special}
        self.longest = max(map(len, self.ids))
        self.remember = remember
        self.pairs: dict[tuple[str, str], bool] = {}
        self.text = [b"" if i in special else piece.replace(MARK, " ").encode() for i, piece in enumerate(pieces)]
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])

    def __missing__(self, word: str) -> bytes:
        found = self.shortest_path(MARK + word)
        if len(self) < self.remember and len(word) < 64:
            self[word] = found
        return found

    def stay_apart(self, one: str, other: str) -> bool:
        """Whether merging the characters of both pieces ends in the two."""
        known = self.pairs.get((one, other))
        if known is None:
            parts = [*one, *other]
            while True:
                merges = [(self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
                if not merges:
                    break
                i = min(merges)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            known = self.pairs[one, other] = parts == [one, other]
        return known

    def shortest_path(self, word: str) -> bytes:
        # Arcs cost nothing or are missing, so each place has one last piece: that of its only finite path.
        last: list[str | None] = [None] * (len(word) + 1)
        last[0] = ""
        for at in range(len(word)):
            before = last[at]
            if before is None:
                continue
            for end in range(at + 1, min(len(word), at + self.longest) + 1):
                piece = word[at:end]
                if piece in self.ids and last[end] is None and (not before or self.stay_apart(before, piece)):
                    last[end] = piece
            if word[at] not in self.ids:
                last[at + 1] = ""  # written as bytes; any piece may follow
        ids: list[int] = []
        at = len(word)
        while at:
            piece = last[at]
            ids += [self.ids[piece]] if piece else [self.bytes[b] for b in reversed(word[at - 1].encode())]
            at -= len(piece) or 1
        return np.array(ids[::-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        words = text.replace(MARK, " ").split(" ")
        if "" not in words:
            return b"".join(map(self.__getitem__, words))
        return b"".join(self[word[1:]] for word in WORD.findall(MARK + MARK.join(words)))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def transducer(pieces: Pieces) -> Transducer:
    """One for each Python worker, so that tasks share the words it remembers."""
    return Transducer(pieces)


def encode_texts(rows: DataFrame, pieces: Pieces, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and ids (array of int) of every text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = transducer(pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [None if t is None else model.encode(t) for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(x or b"") // 4 for x in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.frombuffer(b"".join(x or b"" for x in ids), "<i4")),
                    mask=pa.array([x is None for x in ids]))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], [key, "ids"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, text).mapInArrow(encode, f"`{key}` {kind}, ids array<int>")


def decode_ids(rows: DataFrame, pieces: Pieces, key: str = "doc_id") -> DataFrame:
    """key, ids and the text they stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = transducer(pieces)
        for batch in batches:
            texts = [None if x.values is None else model.decode(x.values.to_pylist()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             [key, "ids", "text"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "ids").mapInArrow(decode, f"`{key}` {kind}, ids array<int>, text string")
