"""Which conversations begin alike: a trie of all turn prefixes.

Every distinct sequence of first turns is a node, and the conversations that start with it
are its members; the empty sequence is the root and has them all. The trie shows what a
prefix cache would save and which prompts a collection repeats.

Most prefixes belong to one conversation alone. A count-min sketch of prefix digests
finds them: an estimate of one is proof, as the sketch never counts too low. Such nodes are
written where their conversation lies. Only prefixes that may be shared, and the one turn
after them, are grouped exactly. The sketch grows with the input up to a fixed size;
beyond it more prefixes are grouped, with the same result.

A subtree's sums need no walk through the trie. Every node is counted for its smallest
member, which hands its counts to all its own prefixes.

Null roles and texts count as empty ones. Turns are taken in the order of their numbers,
null first; equal numbers are put in an order that depends on the turns' content. Rows
without a conversation id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.graph import stored

IDS_IN_BLOCK = 4096
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and depth: conv_id, depth, two digests of the prefix
    and of the one before (a, b, parent_a, parent_b), chars of the last turn, and whether the conversation ends here.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("x"),
        F.xxhash64(text, F.length(role), role).alias("y"), F.length(text).cast("long").alias("chars"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", F.row_number().over(in_order).alias("depth"), F.lead("x").over(in_order).isNull().alias("ends"))
    rows = rows.withColumn("x", F.xxhash64("depth", "x", "y")).withColumn("y", F.xxhash64("y", "depth", "x"))
    rows = rows.select("conv_id", "depth", "chars", "ends", "x", "y",
                       F.bit_xor("x").over(so_far).alias("a"), F.bit_xor("y").over(so_far).alias("b"))
    deeper = rows.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"),
                         F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"), "chars", "ends")
    none = F.lit(0).cast("long")
    ids = turns.select(F.col("conv_id").cast("long"), F.lit(False).alias("ends")).union(
        conversations.select(F.col("conv_id").cast("long"), F.lit(True))).where("conv_id is not null")
    root = ids.groupBy("conv_id").agg(F.min("ends").alias("ends")).select(
        "conv_id", F.lit(0).alias("depth"), none.alias("a"), none.alias("b"), F.lit(None).cast("long").alias("parent_a"),
        F.lit(None).cast("long").alias("parent_b"), none.alias("chars"), "ends")
    return deeper.union(root)


class PrefixSketch:
    """A count-min sketch with two counters a prefix, kept as one bit each: counted more than once, or not.

    64 bits make a word. A prefix has both its bits in one word, in separate halves.
    """

    def __init__(self, rows: DataFrame, n_rows: int, most_words: int):
        self.words = min(max(64, n_rows // 4), most_words)
        bits = rows.select(self.word("a", "b").alias("word"), F.explode(F.array(*self.bits("a", "b"))).alias("bit"))
        often = bits.groupBy("word", "bit").agg(F.count("*").alias("n")).where("n > 1")
        marks = often.groupBy("word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("marks"))
        self.marks = stored(marks, "sketch")  # at most ``most_words`` rows

    def word(self, a: str, b: str) -> Column:
        return F.pmod(F.xxhash64(a, b), F.lit(self.words))

    def bits(self, a: str, b: str) -> list[Column]:
        return [(F.pmod(F.xxhash64(F.lit(i), b, a), F.lit(32)) + 32 * i).cast("int") for i in range(2)]

    def flag(self, rows: DataFrame, a: str, b: str, name: str) -> DataFrame:
        """``rows`` with a column that is false where the prefix ``a``, ``b`` belongs to one conversation for certain."""
        marked = rows.withColumn("word", self.word(a, b)).join(F.broadcast(self.marks), "word", "left")
        both = [F.call_function("getbit", F.coalesce("marks", F.lit(0).cast("long")), bit) == 1 for bit in self.bits(a, b)]
        return marked.withColumn(name, both[0] & both[1]).drop("word", "marks")


def end_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in numeric order.

    Ids are joined in blocks first, so that however many conversations end at a node, its task
    hashes a few long strings one after the other.
    """
    block = F.floor(F.col("conv_id") / IDS_IN_BLOCK)
    blocks = rows.where("ends").groupBy("a", "b", block.alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, found = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*map(pa.Array.to_pylist, batch.columns)):
                if (a, b) == node:
                    found.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, found.hexdigest()))
                node, found = (a, b), hashlib.sha256(ids.encode())
            yield as_batch(done)
        if node:
            yield as_batch([(*node, found.hexdigest())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], [*kinds])

    in_order = blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids")
    return in_order.mapInArrow(digest, "a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, most_words: int = 1 << 20) -> DataFrame:
    """One row per node: conv_id (its smallest member), depth, parent_conv_id (that of the node above),
    n_convs (members), n_children, n_leaves (childless nodes in its subtree), saved_tokens and ends_sha256.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name more conv_ids, which
    have no turns. saved_tokens sums, over the subtree, the characters of each node's last text for
    every member but one. ends_sha256 digests the ids of the conversations that end at the node.
    ``most_words`` bounds the sketch that is sent to every executor (40 bytes each).
    """
    rows = stored(prefixes(turns, turns.limit(0) if conversations is None else conversations), "prefixes")
    sketch = PrefixSketch(rows, rows.count(), most_words)
    rows = sketch.flag(sketch.flag(rows, "a", "b", "shared"), "parent_a", "parent_b", "parent_shared")
    # the root has no digest and counts as shared, so that one conversation has a root too
    top, first = F.col("depth") == 0, F.col("depth") == 1
    rows = rows.withColumn("shared", F.col("shared") | top).withColumn("parent_shared", F.col("parent_shared") | first)

    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    own_end = F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(EMPTY_SHA256))
    tails = rows.where("not shared and not parent_shared").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        F.when(F.col("ends"), zero).otherwise(one).alias("n_children"), one.alias("n_leaves"),
        zero.alias("saved_tokens"), own_end.alias("ends_sha256"))

    near = stored(rows.where("shared or parent_shared"), "shared")
    nodes = near.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("members"),
        F.count_if("ends").alias("ended"))
    # every node meets its smallest member's own row, so no key is hot here
    owned = near.join(nodes.drop("a", "b"), ["conv_id", "depth"], "left")
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    so_far = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.lag(F.struct("depth", "members")).over(upwards)
    owns_child = F.when(below["depth"] == F.col("depth") + 1, below["members"].isNotNull()).otherwise(~F.col("ends"))
    deepest = F.first(F.struct("ends", "members", "ended")).over(so_far)
    owns_leaf = ~deepest["ends"] | F.coalesce(deepest["members"] == deepest["ended"], F.lit(False))
    saved = F.coalesce((F.col("members") - 1) * F.col("chars"), zero)
    above = F.lead(F.struct("depth", "members")).over(upwards)
    owns_parent = F.when(above["depth"] == F.col("depth") - 1, above["members"].isNotNull()).otherwise(~top)
    counts = owned.select(
        "a", "b", "conv_id", "depth", "parent_a", "parent_b", owns_child.cast("long").alias("child"),
        owns_leaf.cast("long").alias("leaf"), F.sum(saved).over(so_far).alias("saved"), owns_parent.alias("owns_parent"))
    found = counts.groupBy("a", "b").agg(
        F.min(F.struct("conv_id", "depth", "owns_parent", "parent_a", "parent_b")).alias("top"), F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    found = found.join(end_digests(near), ["a", "b"], "left").select(
        "top.*", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
    # where the parent has a smaller member, it is looked up
    looked_up = F.when(~F.col("owns_parent"), F.col("parent_a"))
    found = found.withColumn("parent_a", looked_up).join(parents, ["parent_a", "parent_b"], "left")
    parent = F.when(F.col("owns_parent"), F.col("conv_id")).otherwise(F.col("parent_conv_id"))
    return tails.union(found.withColumn("parent_conv_id", parent).select(*tails.columns))
