"""Mix sources to target weights by allocating a token budget down a tree, such as domain, language and source.

A node splits its budget among its children by weight, capping each at the capacity of the leaves below it. A child's
excess is redistributed to its siblings. Only when they are all at capacity does the remainder go to the parent's
siblings. Each leaf then samples its documents epoch by epoch, in a different seeded order per epoch, until it reaches
its budget. A larger budget therefore only ever adds to a leaf's selection.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.documents import (
    DOCUMENT_COLUMNS,
    distinct_documents,
    document_key,
    words,
)
from ordermill.operators.joins import lookup
from ordermill.operators.skew import SkewConfig
from ordermill.sources.scratch import materialize, workspace

_CONTENT_COLUMNS = ("text", "lang", "source")


@dataclass(frozen=True)
class Level:
    """One level of the tree. ``value`` assigns a document to a node, and ``weight`` is relative to its siblings.

    The weight may reference this level and those above it by name, as well as the node's ``tokens``. A node whose
    weight is not a positive, finite number gets no budget.
    """

    name: str
    value: Column
    weight: Column


@dataclass(frozen=True)
class Mixture:
    """A tree of ``levels``, ordered top down, and the total tokens to sample, which defaults to the corpus size.

    No leaf is read more than ``max_epochs`` times. ``tokens`` is a document's token count, by default its word count.
    """

    levels: tuple[Level, ...]
    total_tokens: int | None = None
    max_epochs: float = 2.0
    seed: int = 0
    tokens: Column | None = None

    @property
    def path(self) -> list[str]:
        return [level.name for level in self.levels]


def map_column_values(
    column: str, mapping: Mapping[str, object], default: object
) -> Column:
    """Look up ``column`` in ``mapping``, or use ``default``, for the ``value`` or ``weight`` of a :class:`Level`."""
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(map_col, F.col(column)), F.lit(default))


def _allocate_sibling_budgets(nodes: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Split ``to_share`` into an integer ``budget`` per sibling, proportional to weight and capped at capacity."""
    siblings = Window.partitionBy(*parent_cols)
    fill_order = siblings.orderBy(F.expr("capacity / weight"), "name")
    allocated = F.sum("capacity").over(
        fill_order.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("capacity")
    reverse_fill_order = siblings.orderBy(
        F.expr("capacity / weight").desc(), F.desc("name")
    )
    remaining_weight = F.sum("weight").over(
        reverse_fill_order.rowsBetween(Window.unboundedPreceding, 0)
    )
    # Tokens per unit of weight rise as each saturated child is capped and fall if any other is, so use the maximum.
    rates = nodes.withColumn("rate", (F.col("to_share") - allocated) / remaining_weight)
    shares = rates.withColumn(
        "share", F.least("capacity", F.col("weight") * F.max("rate").over(siblings))
    )

    floored = F.floor("share")
    has_capacity = F.floor("share") < F.col("capacity")
    rank = F.row_number().over(
        siblings.orderBy(has_capacity.desc(), (F.col("share") - floored).desc(), "name")
    )
    rounds_up = has_capacity & (
        rank <= F.col("to_share") - F.sum(floored).over(siblings)
    )
    return shares.withColumn("budget", floored + rounds_up.cast("bigint"))


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the path, ``tokens`` and ``budget`` of each leaf with a positive budget.

    ``leaves`` is a materialized table of paths and ``tokens``.
    """
    path, level_dfs = mixture.path, []
    nodes = leaves.withColumn("capacity", F.floor(F.col("tokens") * mixture.max_epochs))
    for depth, level in reversed(list(enumerate(mixture.levels, 1))):
        nodes = nodes.groupBy(*path[:depth]).agg(
            F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity")
        )
        nodes = nodes.withColumn("weight", level.weight.cast("double"))
        nodes = nodes.filter("capacity > 0 AND weight > 0 AND weight < double('inf')")
        level_dfs.insert(0, nodes.withColumn("name", F.col(level.name)))

    total = (
        leaves.agg(F.sum("tokens")).first()[0]
        if mixture.total_tokens is None
        else mixture.total_tokens
    )
    budgets = _allocate_sibling_budgets(
        level_dfs[0].withColumn("to_share", F.lit(total or 0)), []
    )
    for depth, nodes in enumerate(level_dfs[1:], 1):
        parents = budgets.select(*path[:depth], F.col("budget").alias("to_share"))
        children = lookup(nodes, parents, *path[:depth], how="inner", match_null=True)
        budgets = _allocate_sibling_budgets(children, path[:depth])
    return budgets.filter("budget > 0").select(*path, "tokens", "budget")


def _with_last_epoch_tokens(df: DataFrame, seed: int) -> DataFrame:
    """Add ``last_tokens``: the number of tokens taken from each document in its leaf's final, partial epoch.

    Documents are ordered by a hash and bucketed by hash range, so no task sorts a whole leaf. Both the number of
    buckets and their size grow with the square root of the leaf size.
    """
    sort_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "whole_epochs", "key"), 11)
    bucketed = df.withColumns(
        {
            "draw": sort_hash,
            "slice": F.floor(sort_hash / 2**53 * F.ceil(F.sqrt("tokens") / 8)),
        }
    )
    buckets = bucketed.groupBy("leaf", "slice").agg(F.sum("n_tokens").alias("size"))
    start = F.sum("size").over(Window.partitionBy("leaf").orderBy("slice")) - F.col(
        "size"
    )
    with_offsets = bucketed.join(
        buckets.select("leaf", "slice", start.alias("slice_start")), ["leaf", "slice"]
    )
    end = F.col("slice_start") + F.sum("n_tokens").over(
        Window.partitionBy("leaf", "slice").orderBy("draw", "key")
    )
    excess = F.greatest(end - F.expr("budget % tokens"), F.lit(0))
    return with_offsets.withColumn(
        "last_tokens", F.greatest(F.col("n_tokens") - excess, F.lit(0))
    )


def _sample_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    n_tokens = (
        F.size(words(F.col("text"))) if mixture.tokens is None else mixture.tokens
    )
    leaf = F.struct(*(level.value.alias(level.name) for level in mixture.levels))
    key = document_key(*_CONTENT_COLUMNS)
    counts = docs.select(
        key.alias("key"), leaf.alias("leaf"), n_tokens.cast("bigint").alias("n_tokens")
    )
    with workspace(docs.sparkSession) as store:
        counts = store(counts.distinct()).filter("n_tokens > 0")
        leaves = store(
            counts.groupBy("leaf")
            .agg(F.sum("n_tokens").alias("tokens"))
            .select("leaf.*", "tokens")
        )
        budgets = allocate_leaf_budgets(leaves, mixture).select(
            F.struct(*mixture.path).alias("leaf"), "tokens", "budget"
        )
        budgets = store(budgets.withColumn("whole_epochs", F.expr("budget DIV tokens")))
        with_budget = store(
            lookup(counts, budgets, "leaf", how="inner", skew=SkewConfig(counts, "key"))
        )
        with_last_epoch = _with_last_epoch_tokens(with_budget, mixture.seed)
        epochs = with_last_epoch.withColumn(
            "epoch", F.expr("explode(sequence(0, int(whole_epochs)))")
        )
        candidates = epochs.withColumn(
            "tokens_taken", F.expr("if(epoch < whole_epochs, n_tokens, last_tokens)")
        )
        samples = candidates.filter("tokens_taken > 0").withColumnRenamed(
            "budget", "leaf_budget"
        )
        return materialize(
            samples.select(
                "key", "leaf", "epoch", "n_tokens", "tokens_taken", "leaf_budget"
            )
        )


def select_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Sample documents for the mixture, returning one row per selected document and epoch.

    The columns are ``doc_id``, its path, ``epoch``, ``n_tokens``, ``tokens_taken`` and ``leaf_budget``.
    ``tokens_taken`` sums exactly to each leaf's budget; it is below ``n_tokens`` only for the leaf's last document.
    If the corpus cannot supply the total, its full capacity is used. A null language or source forms its own node.
    Documents without tokens are never sampled. Duplicate rows count as one document, and other columns are ignored
    unless the mixture references them. Rounding ties go to the name that sorts first. A document longer than its
    leaf's budget is partially taken, and empty input returns no rows.
    """
    samples = _sample_documents(docs, mixture)
    return samples.select(
        "key.doc_id", "leaf.*", "epoch", "n_tokens", "tokens_taken", "leaf_budget"
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the document for each row of :func:`select_mixture`. A leaf's last document is not truncated."""
    sampled_keys = _sample_documents(docs, mixture).select("key")
    return (
        distinct_documents(docs, *_CONTENT_COLUMNS)
        .join(sampled_keys, "key")
        .select(*DOCUMENT_COLUMNS)
    )
