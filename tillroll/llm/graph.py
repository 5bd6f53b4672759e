"""Stored intermediate tables and connected groups of linked rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillroll.session import work_dir

FIRST_HUBS, HUBS_GROW = 4, 8
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # what ``stored`` wrote in this run


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    This cuts its lineage: what is stored survives the loss of any executor. Nothing reads
    the shuffle files behind it any more. Spark deletes them once the driver's memory is
    collected, so that is asked for.
    """
    path = work_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.java.lang.System.gc()
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned and that no later step reads."""
    for table in tables:
        java = table.sparkSession.sparkContext._jvm
        path = java.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: columns ``id`` and ``root``.

    ``links`` holds pairs ``a``, ``b`` of long ids, in any order and number. In turn,
    every id hands its larger neighbours, then its smaller ones, to the smallest id it
    knows, until nothing changes. Only minima are gathered by id, so an id with very
    many links is no burden to one task.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.where("a != b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        handed = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        seen = Observation()
        edges = stored(handed.union(least.select("a", "m")).distinct().observe(
            seen, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20)")).alias("hash")), "links")
        now = seen.get
        if now == before or not now["n"]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now


def nearby(links: DataFrame, steps: int = 4) -> DataFrame:
    """The smallest id within ``steps`` links of each linked id: columns ``id`` and ``root``.

    One job instead of the many of ``connected``; ids around a common hub get one root.
    """
    both = links.union(links.select("b", "a")).toDF("id", "to")
    found = both.groupBy("id").agg(F.min("to").alias("root")).select("id", F.least("id", "root").alias("root"))
    for _ in range(steps - 1):
        found = both.join(found.toDF("to", "root"), "to").groupBy("id").agg(F.min("root").alias("root"))
    return found


def needed(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose node is part of a pair, so that a few pairs don't move all texts."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return texts.join(nodes, "node", "left_semi")


def link_members(members: DataFrame, compare: Callable[[DataFrame], DataFrame], may_link: str,
                 hubs: int = FIRST_HUBS, spent: Iterable[DataFrame] = ()) -> DataFrame:
    """Connected groups of nodes that meet in buckets and are found alike: ``id`` and ``root``.

    ``members`` has bucket, node, size (of the bucket) and what ``may_link`` needs, an SQL
    condition on one member's columns and the other's, which end in ``_a``. ``compare``
    returns those of the pairs ``a``, ``b`` that are alike.

    At first every node is compared with one other only, of those it meets the one that meets
    most others: a text that many copies differ from in their own ways is nearer to each than
    they are to one another. What is connected then needs no further comparison. Of the rest,
    a bucket's members are compared with a few ``hubs``, chosen alike. Buckets whose
    other members aren't known to be connected get more hubs in the next round, until every
    pair that met is connected or compared. ``spent`` are stored tables behind ``members``
    that nothing else reads; they go once their rows are taken over.
    """
    facts = [c for c in members.columns if c not in ("bucket", "node", "size")]
    met_most = members.groupBy("node").agg((-F.sum("size")).alias("rank"))
    members = stored(members.join(met_most, "node").select(
        "bucket", "node", *facts, F.struct("rank", "node").alias("rank"), F.col("node").alias("root")), "buckets")
    discard(*spent)
    links = members.sparkSession.createDataFrame([], "a long, b long")
    groups = links.selectExpr("a id", "b root")
    alone = True  # the round in which a node is compared with one other
    while not members.isEmpty():
        order = Window.partitionBy("bucket").orderBy("rank")
        first = members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= (1 if alone else hubs)).drop("place")
        hub = first.select("bucket", *[F.col(c).alias(f"{c}_a") for c in ("node", "rank", "root", *facts)])
        pairs = members.join(hub, "bucket").where(f"rank_a < rank and root != root_a and {may_link}")
        if alone:
            pairs = pairs.groupBy("node").agg(F.min("rank_a")["node"].alias("node_a"))
        pairs = stored(pairs.select(F.col("node_a").alias("a"), F.col("node").alias("b")).distinct(), "pairs")
        found = stored(compare(pairs), "alike")
        discard(pairs)
        if not found.isEmpty():
            links = links.union(found)
            groups = stored(nearby(links), "groups")
        # hubs have then met everyone in their buckets; go on where the rest isn't connected yet
        rest = members if alone else members.join(first.select("bucket", "node"), ["bucket", "node"], "left_anti")
        rest = rest.drop("root").join(groups.toDF("node", "root"), "node", "left").withColumn("root", F.coalesce("root", "node"))
        split = rest.groupBy("bucket").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo != hi")
        done, members = members, stored(rest.join(split.select("bucket"), "bucket").select(*members.columns), "buckets")
        discard(done)
        alone, hubs = False, hubs if alone else hubs * HUBS_GROW
    return connected(links)
