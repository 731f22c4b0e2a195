"""Recommend products that a customer has not purchased yet.

Customers tend to prefer a few categories, and popular products within them. A product's score for a
customer is therefore::

    buyers * (customer's purchases in its category / buyers in that category + PRIOR_PURCHASES / all buyers)

The exact top scores are found without cross joining customers and products. Products are ranked by buyer
count in one candidate pool (``shelf``) per category and in one global pool. A customer's top ``n`` are among
the first ``n`` unpurchased products in the global pool or in the pool of a category they have bought from.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.learning.evaluation import Split
from ordermill.models.fact import completed
from ordermill.operators.joins import lookup, semi_join
from ordermill.operators.ordering import get_top_n, with_row_number
from ordermill.operators.skew import SkewConfig
from ordermill.session import get_shuffle_partitions
from ordermill.sources.scratch import materialize

# Pseudo-count that smooths a customer's category affinity towards the shop-wide average.
PRIOR_PURCHASES = 4

_GLOBAL_POOL = "shop"
_CANDIDATE_POOLS_SQL = (
    f"explode(array('{_GLOBAL_POOL}', concat_ws(':', 'category', category))) AS shelf"
)
_BLOCK_SIZE = 1000


def build_purchases(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    split: Split = Split(),
    skew: SkewConfig | None = None,
) -> DataFrame:
    """Build one row per customer and purchased product, with its ``category``, from the staged tables.

    ``earlier`` and ``later`` flag training and holdout purchases. Unknown customers and products are dropped.
    """
    purchases = completed(orders).filter(split.covers())
    purchases = lookup(
        purchases,
        customers.select("customer_id"),
        "customer_id",
        how="inner",
        skew=skew,
    )
    purchases = lookup(
        purchases,
        products.select("product_id", "category"),
        "product_id",
        how="inner",
        skew=skew,
    )
    return purchases.groupBy("customer_id", "product_id", "category").agg(
        F.bool_or(split.is_past()).alias("earlier"),
        F.bool_or(split.is_held_out()).alias("later"),
    )


def _build_candidate_pools(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank available products in their category pool and the global pool. ``slot`` is a row number across pools."""
    buyer_counts = purchases.groupBy("product_id").agg(F.expr("count(*) AS buyers"))
    available = lookup(
        products.filter("is_available AND product_id IS NOT NULL"),
        buyer_counts,
        "product_id",
    )
    pools = available.selectExpr(
        "product_id", "coalesce(buyers, 0) AS buyers", _CANDIDATE_POOLS_SQL
    )
    return materialize(
        with_row_number(pools, ["shelf", F.desc("buyers"), "product_id"], "slot")
    )


def _select_candidate_slots(
    purchases: DataFrame, pools: DataFrame, count: int
) -> DataFrame:
    """Select enough top slots per customer and pool to cover ``count`` unpurchased products, with a ``weight``."""
    pool_stats = pools.groupBy("shelf").agg(
        F.expr("min(slot) AS first_slot"),
        F.expr("max(slot) AS last_slot"),
        F.expr("sum(buyers) AS shelf_buyers"),
    )
    total_buyers = (
        pools.filter(F.col("shelf") == _GLOBAL_POOL).agg(F.sum("buyers")).first()[0]
        or 1
    )
    purchase_counts = (
        purchases.selectExpr("customer_id", _CANDIDATE_POOLS_SQL)
        .groupBy("customer_id", "shelf")
        .agg(F.expr("count(*) AS owns"))
    )
    affinity = F.expr(
        f"if(shelf = '{_GLOBAL_POOL}', 0, owns / greatest(shelf_buyers, 1))"
    )
    slot_ranges = lookup(
        purchase_counts, materialize(pool_stats), "shelf", how="inner"
    ).select(
        "customer_id",
        (affinity + PRIOR_PURCHASES / total_buyers).alias("weight"),
        "first_slot",
        F.expr(f"least(first_slot + owns + {count:d} - 1, last_slot) AS last_slot"),
    )
    # A guest account may have purchased most of the catalogue, so split long ranges into blocks to avoid task skew.
    blocks = slot_ranges.withColumn(
        "first_slot", F.expr(f"explode(sequence(first_slot, last_slot, {_BLOCK_SIZE}))")
    )
    # Set the partition count explicitly, because AQE would size partitions by the blocks, not the exploded slots.
    return blocks.repartition(
        get_shuffle_partitions(purchases.sparkSession), "customer_id", "first_slot"
    ).selectExpr(
        "customer_id",
        "weight",
        f"explode(sequence(first_slot, least(first_slot + {_BLOCK_SIZE - 1}, last_slot))) AS slot",
    )


def recommend(purchases: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` available, unpurchased products per purchaser, with ``position`` and ``score``.

    ``purchases`` is a materialized table with one row per customer and product, including the product's category.
    """
    pools = _build_candidate_pools(products, purchases)
    slots = materialize(_select_candidate_slots(purchases, pools, count))
    candidates = lookup(
        slots,
        pools.drop("shelf"),
        "slot",
        how="inner",
        skew=SkewConfig(slots, "customer_id"),
    ).selectExpr(
        "customer_id", "product_id", "weight * buyers AS score", "false AS is_owned"
    )
    unpurchased = (
        candidates.unionByName(
            purchases.selectExpr(
                "customer_id", "product_id", "0D AS score", "true AS is_owned"
            )
        )
        .groupBy("customer_id", "product_id")
        .agg(F.expr("max(score) AS score"), F.expr("any(is_owned) AS is_owned"))
        .filter("NOT is_owned")
    )
    top_products = get_top_n(
        unpurchased, [F.desc("score"), "product_id"], count, per=["customer_id"]
    )
    return top_products.select("customer_id", "position", "product_id", "score")


def evaluate(recommendations: DataFrame, holdout_purchases: DataFrame) -> dict:
    """Count the recommendations and the hits, which are those the customer purchased in the holdout period."""
    hits = semi_join(
        recommendations, holdout_purchases, "customer_id", "product_id"
    ).count()
    return {"recommendations": recommendations.count(), "hits": hits}
