"""Parent-chain resolution over the task ledger by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parent_links(ledger: DataFrame) -> DataFrame:
    """(task_key, parent): the parent is the run whose key equals the trimmed, all-digit parent key text."""
    text = F.regexp_replace(F.col("parent_task_key"), r"^\s+|\s+\z", "")
    runs = ledger.select("task_key", F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")).alias("__p"))
    keys = ledger.select(F.col("task_key").alias("__p")).distinct()
    known = runs.join(keys.withColumn("__known", F.lit(True)), "__p", "left")
    return known.select("task_key", F.when(F.col("__known"), F.col("__p")).alias("parent"))


def resolve_roots(links: DataFrame) -> DataFrame:
    """Each node's root (last node reached following parents) and depth (steps taken).

    Pointer jumping: every round each unresolved node jumps to its pointer's
    pointer and adds its distance, so a chain of length L resolves in about
    log2(L) rounds of one join each. A chain can only pass through nodes that
    have a parent, so once a jump length exceeds their number the nodes still
    unresolved lead into a cycle; their root and depth are null. Each round's
    state is checkpointed so lineage stays short.
    """
    spark = links.sparkSession
    from loadwright.session import shared_dir

    shared_dir(spark)
    with_parent = links.filter(F.col("parent").isNotNull()).count()
    has_parent = links.select(F.col("task_key").alias("ptr"), F.col("parent").isNotNull().alias("ptr_has_parent"))
    state = links.select(
        F.col("task_key").alias("node"),
        F.coalesce(F.col("parent"), F.col("task_key")).alias("ptr"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
    ).join(has_parent, "ptr", "left")
    state = state.select("node", "ptr", "dist", (~F.col("ptr_has_parent")).alias("resolved")).checkpoint()
    jump = 1
    while True:
        pending = state.filter(~F.col("resolved")).count()
        if pending == 0 or jump > with_parent:
            break
        y = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("y_ptr"), F.col("dist").alias("y_dist"), F.col("resolved").alias("y_res"))
        done = state.filter(F.col("resolved"))
        moved = state.filter(~F.col("resolved")).join(y, "ptr").select(
            "node", F.col("y_ptr").alias("ptr"), (F.col("dist") + F.col("y_dist")).alias("dist"), F.col("y_res").alias("resolved")
        )
        state = done.unionByName(moved).checkpoint()
        jump *= 2
    return state.select(
        F.col("node").alias("task_key"),
        F.when(F.col("resolved"), F.col("ptr")).alias("root_task_key"),
        F.when(F.col("resolved"), F.col("dist")).cast("int").alias("depth"),
    )
