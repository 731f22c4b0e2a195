"""The best root-to-leaf branches of reply trees, by iterative self-joins. Only built-in functions are used.

A table of messages has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Each self-join
doubles the stretch of its path that a message knows, so a tree of depth ``d`` takes ``log2(d)`` joins. They move ids
and sums alone. Only the chosen branches are then spelled out, and the texts are shuffled once, by conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.joins import lookup, semi_join, anti_join
from ordermill.operators.ordering import get_top_n
from ordermill.operators.skew import SkewConfig
from ordermill.session import union_all
from ordermill.sources.scratch import Materializer, materialize, workspace


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Messages from rows of ``conv_id``, ``turn``, ``role`` and ``text``: each row replies to the one before it.

    Every row stays. Rows with the same turn are ordered by role and text, and nulls come last.
    """
    in_order = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    numbered = turns.select(
        "conv_id", F.row_number().over(in_order).alias("message_id"), "role", "text"
    )
    return numbered.withColumns(
        {"parent_id": F.expr("nullif(message_id - 1, 0)"), "score": F.lit(0.0)}
    )


def _nodes(messages: DataFrame) -> DataFrame:
    """``node`` identifies a message across conversations, and ``up`` is the node it replies to, or null."""
    parent = F.col("parent_id").cast(messages.select("message_id").schema[0].dataType)
    return messages.select(
        "conv_id",
        F.struct("conv_id", "message_id").alias("node"),
        F.when(
            parent.isNotNull(), F.struct("conv_id", parent.alias("message_id"))
        ).alias("up"),
        F.expr("coalesce(nanvl(double(score), 0), 0) AS total"),
        F.struct("role", "text").alias("said"),
    )


def _build_ancestor_tables(links: DataFrame, store: Materializer) -> list[DataFrame]:
    """Table ``j`` has each node's ancestor ``up`` at distance ``2 ** j``, and the ``total`` and ``length`` below that.

    ``up`` is null once a node has reached its root. A tree is left out after the table in which all its nodes have.
    """
    known = links.select(F.col("node").alias("up"), F.lit(True).alias("known"))
    checked = lookup(links, known, "up", skew=SkewConfig(links, "node"))
    tables = [
        store(
            checked.selectExpr(
                "conv_id", "node", "if(known, up, NULL) AS up", "total", "1L AS length"
            )
        )
    ]
    climbing_before = 0
    # While any node that has a root is still climbing, each join brings at least one of them to it.
    while (climbing := tables[-1].filter("up IS NOT NULL").count()) not in (
        0,
        climbing_before,
    ):
        below = tables[-1].filter("up IS NOT NULL")
        arrived = tables[-1].filter("up IS NULL")
        above = tables[-1].selectExpr("node AS up", "(up, total, length) AS above")
        sums = ("total + above.total AS total", "length + above.length AS length")
        longer = lookup(below, above, "up", skew=SkewConfig(below, "node")).selectExpr(
            "conv_id", "node", "above.up", *sums
        )
        still_needed = semi_join(arrived, below.select("conv_id").distinct(), "conv_id")
        tables.append(store(still_needed.unionByName(longer)))
        climbing_before = climbing
    return tables


def _matches_join_count(length: str, joins: int) -> Column:
    """Whether a path's length is one that takes exactly so many joins."""
    return F.col(length).between(2**joins // 2 + 1, 2**joins)


def _expand_paths(leaves: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """A row for each node of each leaf's path. Every distance from a leaf is one sum of distinct powers of two."""
    paths = leaves.filter(_matches_join_count("turn", len(tables) - 1))
    for power, table in reversed(list(enumerate(tables[:-1]))):
        stepped = lookup(
            paths, table.filter("up IS NOT NULL").select("node", "up"), "node"
        )
        both = f"stack(2, node, turn, up, turn - {2**power}L) AS (node, turn)"
        paths = stepped.selectExpr("branch", "score", both).filter("node IS NOT NULL")
        paths = paths.unionByName(leaves.filter(_matches_join_count("turn", power)))
    return paths


def _select_top_paths(
    links: DataFrame, branches: int, store: Materializer
) -> DataFrame:
    tables = _build_ancestor_tables(links, store)
    whole_paths = union_all(
        table.filter(_matches_join_count("length", joins))
        for joins, table in enumerate(tables)
    )
    answered = links.select(F.col("up").alias("node")).distinct()
    leaves = anti_join(whole_paths.filter("up IS NULL"), answered, "node")
    scored = leaves.selectExpr(
        "conv_id", "node", "total / length AS score", "length AS turn"
    )
    best = get_top_n(
        scored, [F.desc("score"), F.desc("turn"), "node"], branches, per=["conv_id"]
    )
    paths = _expand_paths(
        store(best.selectExpr("position AS branch", "score", "node", "turn")), tables
    )
    return paths.withColumn("conv_id", F.col("node.conv_id"))


def select_top_branches(
    messages: DataFrame, branches: int = 1, large_tree: int = 10_000
) -> DataFrame:
    """The turns of each conversation's best ``branches`` paths from a root to a leaf, partitioned by conversation.

    Columns: ``conv_id``, ``branch`` (its rank, from 1), ``score`` (the mean over its messages), ``turn`` (from 1),
    ``message_id``, ``role`` and ``text``. Ties go to the longer branch, then to the lower leaf id.

    A null or NaN score is 0. A message whose parent is null or missing is a root. Messages on or below a cycle have
    no root and are left out. Of rows that share an id, the first by parent, score, role and text counts. Null is an
    id like any other, though nothing can reply to it. Other columns are ignored; no messages give no rows.

    A tree of more than ``large_tree`` rows is cut down to its chosen messages before they meet in one task. That
    costs it another shuffle, and never changes the result.
    """
    nodes = _nodes(messages)
    precedence = ["up", "total", "said"]
    with workspace(messages.sparkSession) as store:
        offered = store(nodes.drop("said"))
        large = materialize(
            offered.groupBy("conv_id").count().filter(F.col("count") > large_tree)
        )
        paths = materialize(
            _select_top_paths(
                store(deduplicate_by_key(offered, ["node"], precedence[:-1])),
                branches,
                store,
            )
        )
    if not large.isEmpty():
        chosen = semi_join(
            deduplicate_by_key(
                semi_join(nodes, large, "conv_id"), ["node"], precedence
            ),
            paths,
            "node",
        )
        nodes = anti_join(nodes, large, "conv_id").unionByName(chosen)

    # Sorted by node, each step of a path comes right after the row that has its text.
    together = nodes.unionByName(paths.repartition("conv_id"), allowMissingColumns=True)
    by_node = Window.partitionBy("conv_id").orderBy(
        "node", F.asc_nulls_first("branch"), *map(F.desc, precedence)
    )
    said = F.last("said", ignorenulls=True).over(
        by_node.rowsBetween(Window.unboundedPreceding, 0)
    )
    steps = together.withColumn("said", said).filter("branch IS NOT NULL")
    return steps.select(
        "conv_id", "branch", "score", "turn", "node.message_id", "said.*"
    )
