"""Quality rules for documents, run as a short-circuit cascade.

A document is kept when it breaks none of the rules. The verdict is a plain
conjunction, so the order in which rules run changes the cost and nothing else.
Each task measures, on the first documents it reads, how long every rule takes
and how often it rejects; from then on it runs the rules by rejections per unit
of cost and stops at the first that rejects. A task that is run again may pick
another order and still returns the same rows.

Words are runs of characters other than ASCII white space. A null text is an
empty one: it has no words and is rejected.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class TextCounts:
    """Counts of one text, each computed when first asked for."""

    def __init__(self, text: bytes | None):
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()  # bytes split at ASCII white space only

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a three-word window that occurs more than once."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times = Counter(windows)
        covered, end = 0, 0  # end: first word not counted yet
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
        return covered

    @cached_property
    def n_upper(self) -> int:
        return sum(map(bytes.isupper, self.words))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextCounts], bool]


#: What every corpus needs: enough words, and not mostly repetition.
BASE_RULES = (
    Rule("too_short", lambda t: t.n_words < 50),
    Rule("repetitive", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
#: Signs of text that is not prose.
PROSE_RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("shouting", lambda t: 2 * t.n_upper > t.n_words),
)


class Cascade:
    """Rules in the order of rejections per cost, learned from the first texts seen."""

    def __init__(self, rules: Iterable[Rule], sample_size: int = 200):
        self.rules = list(rules)
        self.left = sample_size
        self.cost = dict.fromkeys(self.rules, 1e-9)
        self.rejected = dict.fromkeys(self.rules, 0)

    def keeps(self, text: bytes | None) -> bool:
        if self.left > 0:
            return self._measure(text)
        counts = TextCounts(text)
        return not any(rule.rejects(counts) for rule in self.rules)

    def _measure(self, text: bytes | None) -> bool:
        """Run every rule on its own counts, so that each pays for all it needs."""
        found = False
        for rule in self.rules:
            start = time.perf_counter()
            rejects = rule.rejects(TextCounts(text))
            self.cost[rule] += time.perf_counter() - start
            self.rejected[rule] += rejects
            found |= rejects
        self.left -= 1
        if not self.left:
            self.rules.sort(key=lambda r: self.rejected[r] / self.cost[r], reverse=True)
        return not found


def quality_verdicts(docs: DataFrame, rules: Iterable[Rule] = BASE_RULES + PROSE_RULES,
                     text: str = "text", verdict: str = "kept", sample_size: int = 200) -> DataFrame:
    """``docs`` with a boolean column ``verdict``: true where no rule rejects the text."""
    rules = tuple(rules)
    schema = docs.drop(verdict).withColumn(verdict, F.lit(True)).schema
    packed = docs.drop(verdict).select(F.struct("*").alias("row"), F.col(text).cast("binary").alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules, sample_size)
        for batch in batches:
            kept = [cascade.keeps(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.bool_())], ["row", "kept"])

    judged = packed.mapInArrow(judge, packed.select("row", F.lit(True).alias("kept")).schema)
    return judged.select(*[F.col("row").getField(f.name).alias(f.name) for f in schema.fields[:-1]],
                         F.col("kept").alias(verdict))


def keep_good_documents(docs: DataFrame, rules: Iterable[Rule] = BASE_RULES + PROSE_RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with the same columns."""
    mark = "_kept"
    while mark in docs.columns:
        mark += "_"
    return quality_verdicts(docs, rules, verdict=mark).where(F.col(mark)).drop(mark)


def quality_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and verdict of every document: its key, ``COUNTS``, base_failed and kept."""
    rows = docs.select(F.col(key), F.col(text).cast("binary").alias("text"))
    kind = rows.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(PROSE_RULES)
        for batch in batches:
            columns: dict[str, list] = {c: [] for c in (*COUNTS, "base_failed", "kept")}
            for value in batch.column(1):
                text = value.as_py()
                counts = TextCounts(text)
                for name in COUNTS:
                    columns[name].append(getattr(counts, name))
                failed = any(rule.rejects(counts) for rule in BASE_RULES)
                columns["base_failed"].append(failed)
                columns["kept"].append(not failed and cascade.keeps(text))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns.values())], [key, *columns])

    return rows.mapInArrow(count, schema)
