"""Daily sales of each branch for the days ahead, with the error of the method on days held out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.functions.text import normalized

#: How strongly the trend and the weekday effects are drawn to none, in days.
SHRINK_TREND, SHRINK_WEEKDAYS = 1.0, 4.0

FORECAST = "sucursal string, day date, amount double, low double, high double, holdout_error double, naive_error double"


def daily_sales(sales: DataFrame) -> DataFrame:
    """(sucursal, day, amount) by normalized branch and UTC date of the message; unnamed branches are left out."""
    spelled = sales.where(F.col("sucursal").isNotNull()).groupBy("sucursal", F.to_date("timestamp").alias("day")).agg(F.sum("monto").alias("amount"))
    return spelled.withColumn("sucursal", normalized("sucursal")).groupBy("sucursal", "day").agg(F.sum("amount").alias("amount"))


def _basis(days: np.ndarray, span: float) -> np.ndarray:
    """A level, a trend and seven weekday effects for each day number."""
    return np.column_stack([np.ones(len(days)), days / span, days[:, None] % 7 == np.arange(7)])


def predict(amounts: np.ndarray, ahead: int) -> tuple[np.ndarray, float]:
    """The next days of a daily series by ridge regression, and the spread of what it leaves unexplained."""
    days = np.arange(len(amounts), dtype=float)
    basis = _basis(days, max(len(days), 1))
    penalty = np.diag([1e-6, SHRINK_TREND, *[SHRINK_WEEKDAYS] * 7])
    weights = np.linalg.solve(basis.T @ basis + penalty, basis.T @ amounts)
    spread = float(np.std(amounts - basis @ weights))
    return np.maximum(_basis(np.arange(len(days), len(days) + ahead, dtype=float), max(len(days), 1)) @ weights, 0), spread


def forecast_sales(daily: DataFrame, ahead: int = 7) -> DataFrame:
    """Each branch's expected amount on the ``ahead`` days after the last day of all branches.

    ``low`` and ``high`` hold about nine of ten days.  ``holdout_error`` is the
    mean absolute error on the last ``ahead`` known days if only those before
    were known, ``naive_error`` that of repeating the last known week; both are
    null for less than two such spans.  Days without sales count as 0.  A branch
    has one row a day, so its series fits in a task.
    """
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def plan(series: pd.DataFrame) -> pd.DataFrame:
        days = pd.date_range(first, last)
        amounts = series.set_index(pd.to_datetime(series["day"]))["amount"].reindex(days, fill_value=0.0).fillna(0.0).to_numpy()
        expected, spread = predict(amounts, ahead)
        error = naive = None
        if len(amounts) >= 2 * ahead:
            known, held = amounts[:-ahead], amounts[-ahead:]
            error = float(np.abs(predict(known, ahead)[0] - held).mean())
            naive = float(np.abs(np.resize(known[-7:], ahead) - held).mean())
        return pd.DataFrame(
            {
                "sucursal": series["sucursal"].iloc[0],
                "day": pd.date_range(days[-1] + pd.Timedelta(days=1), periods=ahead).date,
                "amount": expected,
                "low": np.maximum(expected - 1.645 * spread, 0),
                "high": expected + 1.645 * spread,
                "holdout_error": error,
                "naive_error": naive,
            }
        )

    return daily.groupBy("sucursal").applyInPandas(plan, FORECAST)
