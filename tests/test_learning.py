"""Tests for the ML models: holdout performance, data leakage and degenerate inputs."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import product as combinations_of

import numpy as np
import pandas as pd
import pytest

from ordermill.learning import (
    cancellations,
    customer_value,
    demand,
    queries,
    recommendations,
)
from ordermill.learning.cancellations import CancellationModel
from ordermill.learning.clusters import ClusterModel
from ordermill.learning.evaluation import EVALUATION_FILE, Split
from ordermill.models import queries as tables
from ordermill.operators.kmeans import fit_centroids
from ordermill.session import settings, create_local_df
from ordermill.sources.files import Folder
from tests.compare import (
    assert_rows,
    assert_same_rows,
    get_reference_rows,
    collect_sorted_rows,
)

HALF_YEAR_SPLIT = (datetime(2022, 1, 1), datetime(2023, 7, 1), datetime(2024, 1, 1))


def evaluation(work_dir) -> dict:
    return json.loads((work_dir / EVALUATION_FILE).read_text())


def load_known_customer_purchases(source_dir) -> pd.DataFrame:
    """Load completed 2022-2023 orders from known customers; ``later`` flags the final six months (the holdout)."""
    start, cutoff, end = HALF_YEAR_SPLIT
    orders_pdf = pd.DataFrame(get_reference_rows("completed_orders", source_dir))
    known_ids = {
        row["customer_id"] for row in get_reference_rows("stg_customers", source_dir)
    } - {None}
    orders_pdf = orders_pdf[
        orders_pdf.customer_id.isin(known_ids)
        & (orders_pdf.order_date >= start)
        & (orders_pdf.order_date < end)
    ]
    return orders_pdf.assign(later=orders_pdf.order_date >= cutoff)


def spread(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == n] - points[labels == n].mean(axis=0)) ** 2).sum()
        for n in set(labels)
    )


def reference_nearest_centroid(points: np.ndarray, centroids) -> np.ndarray:
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2).argmin(axis=1)


def test_kmeans_finds_optimal_clustering_on_small_input(spark):
    points = np.random.default_rng(4).normal(size=(8, 2))
    centroids = fit_centroids(
        create_local_df(spark, points.tolist(), "x double, y double"), ["x", "y"], 3
    )
    min_inertia = min(
        spread(points, np.array(labels))
        for labels in combinations_of(range(3), repeat=8)
    )
    assert spread(
        points, reference_nearest_centroid(points, centroids)
    ) == pytest.approx(min_inertia)


@pytest.mark.parametrize(
    ("values", "clusters"),
    [
        ([], []),
        ([70.0] * 3, [1] * 3),
        ([900.0, 0.3, 0.3, 0.3, 50.0], [3, 1, 1, 1, 2]),
        ([1.0, 1.01, 1.02, 1e9], [1, 2, 3, 4]),
    ],
)
def test_cluster_count_matches_distinct_points_up_to_four(spark, values, clusters):
    customers_df = create_local_df(
        spark,
        [(3, value) for value in values],
        "total_orders bigint, avg_order_value double",
    )
    assert_rows(
        ClusterModel.fit(customers_df).assign(customers_df).drop("total_orders"),
        zip(values, clusters),
    )


def test_clusters_are_compact_ordered_deterministic_and_persisted(
    spark, larger_shop, tmp_path
):
    result_df = queries.customer_clusters(spark, larger_shop, work_dir=str(tmp_path))
    result_pdf = result_df.toPandas()
    log_features = np.log(result_pdf[["total_orders", "avg_order_value"]].to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    clusters = result_pdf.cluster.to_numpy()

    def run_lloyd(labels, iterations):
        for _ in range(iterations):
            labels = reference_nearest_centroid(
                points, [points[labels == n].mean(axis=0) for n in sorted(set(labels))]
            )
        return labels

    initializations = (
        reference_nearest_centroid(
            points, np.random.default_rng(seed).choice(points, 4)
        )
        for seed in range(20)
    )
    assert spread(points, clusters) <= 1.02 * min(
        spread(points, run_lloyd(initial_labels, 40))
        for initial_labels in initializations
    )
    assert (run_lloyd(clusters, 1) + 1 == clusters).mean() > 0.98
    assert list(
        result_pdf.groupby("cluster").avg_order_value.mean().sort_values().index
    ) == [1, 2, 3, 4]

    repartitioned_df = result_df.drop("cluster").repartition(5)
    assert_same_rows(
        ClusterModel.fit(repartitioned_df).assign(repartitioned_df), result_df
    )
    assert_same_rows(
        ClusterModel.load(Folder(spark, tmp_path)).assign(repartitioned_df), result_df
    )


def test_cancellation_scores_meet_auc_threshold_and_match_saved_model(
    spark, larger_shop, tmp_path
):
    result_df = queries.cancellation_model(spark, larger_shop, work_dir=str(tmp_path))
    scores_pdf = result_df.toPandas()
    num_positives = scores_pdf.was_cancelled.sum()
    num_negatives = (~scores_pdf.was_cancelled).sum()
    auc = (
        scores_pdf.cancel_probability.rank()[scores_pdf.was_cancelled].mean()
        - (num_positives + 1) / 2
    ) / num_negatives
    assert auc > 0.68
    assert evaluation(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=1e-3)
    assert scores_pdf.cancel_probability.mean() == pytest.approx(
        scores_pdf.was_cancelled.mean(), abs=0.01
    )

    holdout_df = tables.fact_orders(spark, larger_shop).where(
        "status IN ('completed', 'cancelled') AND date_id BETWEEN 20230701 AND 20231231"
    )
    rescored_df = CancellationModel.load(Folder(spark, tmp_path)).score(
        holdout_df.drop("status")
    )
    assert_same_rows(
        rescored_df.select("order_id", "cancel_probability"),
        result_df.drop("was_cancelled"),
    )


@pytest.mark.parametrize(
    ("learn_from", "probability"),
    [("was_cancelled", 1.0), ("NOT was_cancelled", 0.0), ("false", 0.0)],
)
def test_single_class_or_empty_training_set_gives_constant_probability(
    spark, tidy_shop, learn_from, probability
):
    orders_df = cancellations.get_labelled_orders(tables.fact_orders(spark, tidy_shop))
    scored_df = CancellationModel.fit(orders_df.where(learn_from)).score(orders_df)
    assert collect_sorted_rows(scored_df, "cancel_probability") == [(probability,)] * 2


def test_value_forecast_ranks_customers_without_leakage(spark, larger_shop, tmp_path):
    forecast_pdf = queries.customer_value_forecast(
        spark, larger_shop, work_dir=str(tmp_path)
    ).toPandas()
    forecast_pdf = forecast_pdf.set_index("customer_id")
    orders_pdf = load_known_customer_purchases(larger_shop)
    train_spend = orders_pdf[~orders_pdf.later].groupby("customer_id").net_revenue.sum()
    holdout_spend = (
        orders_pdf[orders_pdf.later].groupby("customer_id").net_revenue.sum()
    )
    assert forecast_pdf.past_spent.to_dict() == pytest.approx(train_spend.to_dict())
    assert forecast_pdf.actual_spent.to_dict() == pytest.approx(
        holdout_spend.reindex(train_spend.index, fill_value=0).to_dict()
    )

    correlation = forecast_pdf.predicted_spent.rank().corr(
        forecast_pdf.actual_spent.rank()
    )
    assert correlation > 0.55
    assert evaluation(tmp_path)["rank_correlation"] == pytest.approx(correlation)

    train_df = tables.enriched_orders(spark, larger_shop).where(Split().is_past())
    train_only_forecast_df = customer_value.forecast_spend(
        train_df, tables.stg_customers(spark, larger_shop)
    )
    assert dict(
        collect_sorted_rows(train_only_forecast_df, "customer_id", "predicted_spent")
    ) == pytest.approx(forecast_pdf.predicted_spent.to_dict())


def test_demand_forecast_beats_historical_mean_without_leakage(
    spark, larger_shop, tmp_path
):
    forecast_rows = collect_sorted_rows(
        queries.daily_orders_forecast(spark, larger_shop, work_dir=str(tmp_path))
    )
    orders_pdf = load_known_customer_purchases(larger_shop).dropna(subset="region")
    daily_counts = Counter(zip(orders_pdf.region, orders_pdf.order_date.dt.date))
    train_counts = Counter(
        orders_pdf[orders_pdf.order_date < datetime(2023, 12, 4)].region
    )
    expected_keys = [
        (region, date(2023, 12, day)) for region in train_counts for day in range(4, 32)
    ]
    assert {row[:2]: row[2] for row in forecast_rows} == {
        key: daily_counts[key] for key in expected_keys
    }

    squared_error = sum(
        (actual - predicted) ** 2 for _, _, actual, predicted in forecast_rows
    )
    assert squared_error < 0.5 * sum(
        (actual - train_counts[region] / 702) ** 2
        for region, _, actual, _ in forecast_rows
    )
    assert evaluation(tmp_path)["squared_error"] == pytest.approx(squared_error)

    train_only_forecast_df = demand.forecast_orders(
        tables.fact_orders(spark, larger_shop).where(demand.FOUR_WEEK_HOLDOUT.is_past())
    )
    assert {
        row[:2]: row[3] for row in collect_sorted_rows(train_only_forecast_df)
    } == pytest.approx({row[:2]: row[3] for row in forecast_rows})


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(6)
    categories = {
        f"P{n:04}": rng.choice(["Audio", "Garden", "", None]) for n in range(1500)
    }
    available_ids = [product_id for n, product_id in enumerate(categories) if n % 9]
    purchases = {
        f"C{n}": set(rng.sample(list(categories)[:40], rng.randint(1, 12)))
        for n in range(25)
    }
    purchases |= {
        "guest": set(categories) - set(available_ids[-3:]),
        "owns all": set(categories),
    }

    buyer_counts = Counter(
        product_id
        for product_ids in purchases.values()
        for product_id in product_ids
        if product_id in available_ids
    )
    category_totals = Counter(
        categories[product_id] for product_id in buyer_counts.elements()
    )
    expected = []
    for customer_id, product_ids in purchases.items():
        category_affinity, prior = (
            Counter(map(categories.get, product_ids)),
            recommendations.PRIOR_PURCHASES / buyer_counts.total(),
        )
        scores = {
            product_id: (
                category_affinity[categories[product_id]]
                / category_totals[categories[product_id]]
                + prior
            )
            * buyer_counts[product_id]
            for product_id in set(available_ids) - product_ids
        }
        top_products = sorted(
            scores, key=lambda product_id: (-scores[product_id], product_id)
        )[:5]
        expected += [
            (customer_id, rank, product_id, scores[product_id])
            for rank, product_id in enumerate(top_products, start=1)
        ]

    product_rows = [
        (product_id, categories[product_id], product_id in available_ids)
        for product_id in categories
    ] + [(None, "Audio", True)]
    purchase_rows = [
        (customer_id, product_id, categories[product_id])
        for customer_id, product_ids in purchases.items()
        for product_id in product_ids
    ]
    result_df = recommendations.recommend(
        create_local_df(
            spark,
            purchase_rows,
            "customer_id string, product_id string, category string",
        ),
        create_local_df(
            spark,
            product_rows,
            "product_id string, category string, is_available boolean",
        ),
        count=5,
    )
    assert_rows(result_df, expected)


def test_recommendations_match_between_salted_and_broadcast_joins(spark, messy_shop):
    broadcast_result_df = queries.product_recommendations(spark, messy_shop)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            queries.product_recommendations(spark, messy_shop), broadcast_result_df
        )


def test_recommendations_beat_popularity_baseline(spark, larger_shop, tmp_path):
    result_rows = collect_sorted_rows(
        queries.product_recommendations(spark, larger_shop, work_dir=str(tmp_path))
    )
    availability = {
        row["product_id"]: row["is_available"]
        for row in get_reference_rows("dim_products", larger_shop)
    }
    availability.pop(None, None)
    purchases_by_split = {False: defaultdict(set), True: defaultdict(set)}
    for order in load_known_customer_purchases(larger_shop).itertuples():
        if order.product_id in availability:
            purchases_by_split[order.later][order.customer_id].add(order.product_id)
    train_purchases, holdout_purchases = purchases_by_split.values()

    assert Counter(customer_id for customer_id, *_ in result_rows) == {
        customer_id: min(
            10,
            sum(
                availability[product_id]
                for product_id in availability.keys() - product_ids
            ),
        )
        for customer_id, product_ids in train_purchases.items()
    }
    assert all(
        availability[product_id] and product_id not in train_purchases[customer_id]
        for customer_id, _, product_id, _ in result_rows
    )
    best_sellers = Counter(
        product_id
        for product_ids in train_purchases.values()
        for product_id in sorted(product_ids)
        if availability[product_id]
    ).most_common()
    baseline_hits = sum(
        len(
            holdout_purchases[customer_id].intersection(
                [
                    product_id
                    for product_id, _ in best_sellers
                    if product_id not in product_ids
                ][:10]
            )
        )
        for customer_id, product_ids in train_purchases.items()
    )
    hits = sum(
        product_id in holdout_purchases[customer_id]
        for customer_id, _, product_id, _ in result_rows
    )
    assert hits == evaluation(tmp_path)["hits"] > 1.5 * baseline_hits


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_clusters,
        queries.cancellation_model,
        queries.customer_value_forecast,
        queries.daily_orders_forecast,
        queries.product_recommendations,
    ],
)
def test_models_handle_messy_and_empty_input(spark, messy_shop, empty_shop, query):
    predictions = [row[-1] for row in collect_sorted_rows(query(spark, messy_shop))]
    assert predictions
    assert all(0 <= prediction < math.inf for prediction in predictions)
    assert_rows(query(spark, empty_shop), [])
