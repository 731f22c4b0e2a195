"""Predict order cancellations with a logistic regression on payment method, segment, discount and amount.

The fitted model is a small set of coefficients stored as JSON. Scoring uses a plain column expression,
so it works in any batch or streaming job.
"""

from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import strip_text
from ordermill.learning.evaluation import area_under_roc
from ordermill.models.fact import IS_CANCELLED, IS_COMPLETED
from ordermill.sources.files import Folder
from ordermill.sources.scratch import checkpoint

CATEGORICAL_FEATURES = ("payment_method", "segment")

# Numeric features are clipped and binned so that many orders share the same feature vector.
NUMERIC_FEATURES = {
    "discount": "rint(least(greatest(discount, 0), 0.5) * 20) / 20",
    "log_amount": "rint(least(log1p(greatest(gross_revenue, 0)), 16) * 4) / 4",
}

# Minimum fraction of orders a category needs to get a weight. Rare, unseen and null categories have weight 0.
MIN_CATEGORY_FREQUENCY = 0.002

_MODEL_FILE = "cancellations.json"


def get_labelled_orders(fact: DataFrame) -> DataFrame:
    """Return completed and cancelled orders with the model's input columns and the ``was_cancelled`` label."""
    return fact.filter(f"{IS_COMPLETED} OR {IS_CANCELLED}").selectExpr(
        "order_id",
        "order_date",
        *CATEGORICAL_FEATURES,
        "discount",
        "gross_revenue",
        f"{IS_CANCELLED} AS was_cancelled",
    )


def _with_features(orders: DataFrame) -> DataFrame:
    categorical_columns = {
        f"_{name}": F.lower(strip_text(name)) for name in CATEGORICAL_FEATURES
    }
    return orders.withColumns(
        categorical_columns
        | {f"_{name}": F.expr(sql) for name, sql in NUMERIC_FEATURES.items()}
    )


def _get_frequent_categories(
    feature_counts: DataFrame, order_count: int
) -> list[tuple[str, str]]:
    unpivoted = feature_counts.unpivot(
        "count",
        [F.col(f"_{name}").alias(name) for name in CATEGORICAL_FEATURES],
        "name",
        "value",
    )
    category_counts = (
        unpivoted.dropna().groupBy("name", "value").agg(F.sum("count").alias("count"))
    )
    return sorted(
        map(
            tuple,
            category_counts.filter(
                F.col("count") >= order_count * MIN_CATEGORY_FREQUENCY
            )
            .drop("count")
            .collect(),
        )
    )


@dataclass(frozen=True)
class CancellationModel:
    """A fitted cancellation model. If trained on fewer than two classes, it has no weights and predicts the base rate."""

    cancelled_share: float
    intercept: float | None = None
    number_weights: dict[str, float] = field(default_factory=dict)
    value_weights: dict[str, dict[str, float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, orders: DataFrame) -> "CancellationModel":
        """Fit the model on the output of :func:`get_labelled_orders`.

        Orders are aggregated once by features and label, and the solver uses the counts as sample weights.
        """
        features = [f"_{name}" for name in (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)]
        feature_counts = checkpoint(
            _with_features(orders)
            .groupBy(*features, F.expr("double(was_cancelled) AS label"))
            .count()
        )
        order_count, cancel_rate = feature_counts.selectExpr(
            "sum(count)", "coalesce(sum(label * count) / sum(count), 0D)"
        ).first()
        if cancel_rate in (0, 1):
            return cls(cancel_rate)

        categories = _get_frequent_categories(feature_counts, order_count)
        inputs = [F.col(f"_{name}") for name in NUMERIC_FEATURES]
        inputs += [
            F.col(f"_{name}").eqNullSafe(value).cast("double")
            for name, value in categories
        ]
        estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5)
        model = estimator.fit(
            feature_counts.withColumn("features", array_to_vector(F.array(*inputs)))
        )

        weights = model.coefficients.toArray().tolist()
        category_weights = {name: {} for name in CATEGORICAL_FEATURES}
        for (name, value), weight in zip(
            categories, weights[len(NUMERIC_FEATURES) :], strict=True
        ):
            category_weights[name][value] = weight
        return cls(
            cancel_rate,
            model.intercept,
            dict(zip(NUMERIC_FEATURES, weights)),
            category_weights,
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``cancel_probability`` to fact rows."""
        if self.intercept is None:
            return orders.withColumn("cancel_probability", F.lit(self.cancelled_share))
        terms = [
            F.col(f"_{name}") * weight for name, weight in self.number_weights.items()
        ]
        for name, weights in self.value_weights.items():
            matches = (
                F.when(F.col(f"_{name}") == value, weight)
                for value, weight in weights.items()
            )
            terms.append(F.coalesce(*matches, F.lit(0.0)))
        probability = 1 / (1 + F.exp(-sum(terms, start=F.lit(self.intercept))))
        return _with_features(orders).select(
            *orders.columns, probability.alias("cancel_probability")
        )

    def save(self, folder: Folder) -> None:
        """Save the model as JSON, overwriting any existing one."""
        folder.replace_json(_MODEL_FILE, asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> "CancellationModel":
        return cls(**folder.read_json(_MODEL_FILE))


def evaluate(predictions: DataFrame) -> dict:
    """Return ROC AUC and calibration metrics (mean predicted probability and actual cancellation rate)."""
    calibration = predictions.selectExpr(
        "count(*) AS orders",
        "avg(double(was_cancelled)) AS cancelled_share",
        "avg(cancel_probability) AS mean_probability",
    )
    auc = area_under_roc(predictions, "was_cancelled", "cancel_probability")
    return calibration.first().asDict() | {"area_under_roc": auc}
