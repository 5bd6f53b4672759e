"""Stored intermediate tables."""

from __future__ import annotations

import gc
import time

from tillroll.llm.graph import link_members, stored


def test_shuffle_files_of_stored_tables_do_not_add_up(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles
    gc.collect()
    spark.sparkContext._jvm.java.lang.System.gc()
    time.sleep(2)
    left = [files().size()]
    for i in range(4):
        table = stored(spark.range(1000).repartition(20, "id"), "numbers")
        assert table.count() == 1000
        left.append(files().size())
    one = left[1] - left[0]
    until = time.time() + 10
    while files().size() >= left[0] + 4 * one and time.time() < until:
        time.sleep(0.2)
    assert files().size() < left[0] + 4 * one


def test_nodes_that_are_all_alike_are_compared_once_each(spark):
    compared = []

    def alike(pairs):
        compared.append(pairs.count())
        return pairs

    members = spark.range(60).selectExpr("id % 2 + 10 * (id % 3) bucket", "id node", "10L size").union(
        spark.range(60).selectExpr("-1L", "id", "60L"))
    groups = link_members(members, alike, "true")
    assert {r.root for r in groups.collect()} == {0} and groups.count() == 59
    assert sum(compared) == 59
