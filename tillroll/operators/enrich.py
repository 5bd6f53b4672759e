"""Category lookup: validated dimension, broadcast join and salted shuffle join.

The caller chooses the join. A broadcast ships the dimension to every task, after
a check that it is small enough for that; a shuffle join is a sort-merge join in
which categories that hold a large share of the rows are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension, in bytes of its values, that is broadcast to every task.
MAX_BROADCAST_BYTES = 256 * 2**20


def category_dimension(dim: DataFrame, key: str = "category",
                       columns: tuple[str, ...] = ("category", "vertical", "tier")) -> DataFrame:
    """The lookup table, guarded so that a repeated key fails the job.

    The guard is part of the plan rather than a separate pass: the key column
    is replaced by an expression that raises an error on any key occurring
    more than once. Every join reads the key, so no job that uses the table can
    return rows from a dimension that would multiply them. Text is taken as it is.
    """
    dim = dim.select(*columns)
    occurrences = F.count(F.lit(1)).over(Window.partitionBy(key))
    message = F.concat(F.lit(f"lookup table repeats the {key} value: "), F.col(key))
    guarded = F.when(F.col(key).isNotNull() & (occurrences > 1),
                     F.raise_error(message).cast(dim.schema[key].dataType)).otherwise(F.col(key))
    return dim.select(*[guarded.alias(c) if c == key else F.col(c) for c in columns])


def table_bytes(df: DataFrame) -> int:
    """Bytes of all values, written as text."""
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in df.columns]
    return df.agg(F.sum(sum(sizes, F.lit(0)))).first()[0] or 0


def _ordered(fact_cols: list[str], dim_cols: list[str], key: str) -> list[str]:
    return fact_cols + [c for c in dim_cols if c != key]


def enrich_broadcast(fact: DataFrame, dim: DataFrame, key: str = "category",
                     dim_bytes: int | None = None) -> DataFrame:
    """Left join that ships the dimension to every task.

    A dimension of more than MAX_BROADCAST_BYTES is an error, as it would not fit
    beside the tasks; ``enrich_shuffle`` joins it. ``dim_bytes`` may pass a size
    that the caller has measured already.
    """
    size = table_bytes(dim) if dim_bytes is None else dim_bytes
    if size > MAX_BROADCAST_BYTES:
        raise ValueError(f"the lookup table holds {size} bytes, more than the {MAX_BROADCAST_BYTES} "
                         "that are broadcast; join it with enrich_shuffle")
    joined = fact.join(F.broadcast(dim), on=key, how="left")
    return joined.select(*_ordered(fact.columns, dim.columns, key))


def hot_keys(fact: DataFrame, key: str, tasks: int) -> dict:
    """Keys with more than an even task's share of the rows, and the tasks to spread each over.

    There are fewer of them than tasks, however many keys the rows have.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).count()
    share = F.col("count") * tasks / counts.agg(F.sum("count")).scalar()
    found = counts.select(key, share.alias("share")).where("share > 1").collect()
    return {r[0]: min(tasks, int(4 * r["share"]) + 1) for r in found}


def enrich_shuffle(fact: DataFrame, dim: DataFrame, key: str = "category",
                   salt_buckets: int | None = None, hot: dict | None = None) -> DataFrame:
    """Left join by sort-merge, never broadcasting the dimension.

    The keys are counted first. Rows of a hot key get a salt from a hash of all
    their columns (stable across retries), and only the dimension rows of hot keys
    are repeated, once for each salt. ``salt_buckets`` is the number of tasks to
    spread over; it defaults to the shuffle partitions. ``hot`` may pass the hot keys
    if the caller knows them; there are none in rows that were added up per key.
    """
    tasks = salt_buckets or int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    hot = hot_keys(fact, key, tasks) if hot is None else hot

    def salts() -> Column:
        if not hot:
            return F.lit(1)
        table = F.create_map(*[F.lit(x) for pair in hot.items() for x in pair])
        return F.coalesce(F.element_at(table, F.col(key)), F.lit(1))

    # rows without a key match nothing and may go anywhere
    n = F.when(F.col(key).isNull(), tasks).otherwise(salts())
    salted_fact = fact.withColumn("_salt", F.pmod(F.xxhash64(*fact.columns), n).cast("int"))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts() - 1)))
    joined = salted_fact.join(salted_dim.hint("merge"), on=[key, "_salt"], how="left")
    return joined.select(*_ordered(fact.columns, dim.columns, key))


def enrich(fact: DataFrame, dim: DataFrame, broadcast: bool = True, key: str = "category",
           hot: dict | None = None) -> DataFrame:
    """Category lookup by the requested strategy; both give identical rows."""
    return enrich_broadcast(fact, dim, key) if broadcast else enrich_shuffle(fact, dim, key, hot=hot)
