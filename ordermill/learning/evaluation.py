"""Time-based train/holdout splits and model evaluation metrics."""

import logging
from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ordering import with_average_rank
from ordermill.sources.files import Folder

log = logging.getLogger(__name__)

EVALUATION_FILE = "evaluation.json"


class Split(NamedTuple):
    """A training period from ``start`` to ``cutoff``, followed by a holdout period up to ``end``, all inclusive."""

    start: date = date(2022, 1, 1)
    cutoff: date = date(2023, 6, 30)
    end: date = date(2023, 12, 31)

    def is_past(self, date_col: str = "order_date") -> Column:
        return F.to_date(date_col).between(self.start, self.cutoff)

    def is_held_out(self, date_col: str = "order_date") -> Column:
        return F.to_date(date_col).between(self.cutoff + timedelta(days=1), self.end)

    def covers(self, date_col: str = "order_date") -> Column:
        return F.to_date(date_col).between(self.start, self.end)

    def rehearsal(self) -> "Split":
        """Return a backtest split within the training period, with the same horizon and, if possible, season."""
        horizon = self.end - self.cutoff
        year = timedelta(days=365)
        shift = year if horizon <= year <= self.cutoff - self.start else horizon
        return Split(self.start, self.cutoff - shift, self.end - shift)


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> float | None:
    """Compute the ROC AUC, or return ``None`` unless both classes are present.

    Probabilities are rounded to four decimals, so at most 10,001 rows are collected to the driver.
    """
    bins = (
        df.groupBy(F.round(score_col, 4))
        .agg(F.count_if(label_col), F.count_if(~F.col(label_col)))
        .collect()
    )
    u_statistic = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(bins):
        u_statistic += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return u_statistic / (positives * negatives) if positives and negatives else None


def rank_correlation(df: DataFrame, key: str, x_col: str, y_col: str) -> float | None:
    """Compute Spearman's correlation with average ranks for ties, or return ``None`` if either column is constant."""
    ranked = with_average_rank(
        with_average_rank(df.select(key, x_col, y_col), x_col, key, "x"),
        y_col,
        key,
        "y",
    )
    return ranked.selectExpr(
        "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    ).first()[0]


def report_metrics(
    folder: Folder, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's holdout metrics and save them alongside the model."""
    folder.replace_json(EVALUATION_FILE, {"model": model_name, **metrics})
    log.info("%s on the held-out period: %s", model_name, dict(metrics))
