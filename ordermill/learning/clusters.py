"""K-means clustering of customers by order frequency and average order value."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import money_mean
from ordermill.operators.kmeans import Centroids, fit_centroids, nearest_centroid
from ordermill.sources.files import Folder

MEASURES = ("total_orders", "avg_order_value")

_FEATURE_COLUMNS = ("_frequency", "_value")
_MODEL_FILE = "clusters.json"


def filter_clusterable_customers(customer_mart: DataFrame) -> DataFrame:
    """Keep customers whose measures are both positive and finite, as the log transform requires."""
    is_valid = " AND ".join(
        f"{name} > 0 AND {name} < double('inf')" for name in MEASURES
    )
    return customer_mart.filter(is_valid).select("customer_id", *MEASURES)


@dataclass(frozen=True)
class ClusterModel:
    """Scaling parameters for the two log-transformed features, and centroids sorted by ascending mean order value."""

    means: list[float]
    deviations: list[float]
    centres: Centroids

    @classmethod
    def fit(cls, customers: DataFrame, num_clusters: int = 4) -> "ClusterModel":
        """Fit the model on the materialized output of :func:`filter_clusterable_customers`."""
        # Round off floating-point noise so the model does not depend on summation order.
        means, stddevs = customers.select(
            *(
                F.array(
                    *(
                        F.expr(f"coalesce(round({agg_func}(ln({name})), 12), 0D)")
                        for name in MEASURES
                    )
                )
                for agg_func in ("avg", "stddev_pop")
            )
        ).first()
        model = cls(means, stddevs, [])
        model = replace(
            model,
            centres=fit_centroids(
                model._as_points(customers), _FEATURE_COLUMNS, num_clusters
            ),
        )
        cluster_means = (
            model.assign(customers)
            .groupBy("cluster")
            .agg(money_mean("avg_order_value").alias("value"))
        )
        sorted_clusters = sorted(cluster_means.select("value", "cluster").collect())
        return replace(
            model,
            centres=[model.centres[cluster - 1] for _, cluster in sorted_clusters],
        )

    def _as_points(self, customers: DataFrame) -> DataFrame:
        scaled_features = (
            (F.ln(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(MEASURES, self.means, self.deviations)
        )
        return customers.withColumns(dict(zip(_FEATURE_COLUMNS, scaled_features)))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add a ``cluster`` column with the number of the nearest centroid. Also works for unseen customers."""
        return (
            self._as_points(customers)
            .withColumn("cluster", nearest_centroid(_FEATURE_COLUMNS, self.centres))
            .drop(*_FEATURE_COLUMNS)
        )

    def save(self, folder: Folder) -> None:
        """Save the model as JSON, overwriting any existing one."""
        folder.replace_json(_MODEL_FILE, asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> "ClusterModel":
        return cls(**folder.read_json(_MODEL_FILE))
