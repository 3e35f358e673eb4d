"""Forecasts of daily units per product from its past days.

A product's level is a mean of its past days in which a day counts half as much after
some time, and may be raised or lowered by the weekday's share of all sales.  How
fast days lose weight, and whether weekdays count, is decided by forecasting weeks of the past.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_LIVES = (np.inf, 28.0, 14.0, 7.0, 3.5)  # in days; the first is the plain mean
CANDIDATES = [(half_life, by_weekday) for half_life in HALF_LIVES for by_weekday in (False, True)]
PAST_WEEKS = 2  # forecast to compare the candidates


def _forecast(past: np.ndarray, totals: np.ndarray, horizon: int, half_life: float, by_weekday: bool) -> np.ndarray:
    """(products, horizon) units, from (products, days) past units and all products' `totals` per past day."""
    age = np.arange(past.shape[1])[::-1]
    weights = 0.5 ** (age / half_life)
    level = past @ weights / weights.sum()
    factors = np.ones(horizon)
    if by_weekday and totals.sum() > 0:
        week = np.array([totals[(age + 1 + k) % 7 == 0].mean() for k in range(7)]) / totals.mean()
        factors = week[np.arange(horizon) % 7]
    return np.maximum(level[:, None] * factors, 0.0)


def daily_units(facts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(product_id, units): per product an array of the units sold on each day from `first` to `last`."""
    days = F.datediff(F.col("day"), F.lit(first))
    sums = [F.coalesce(F.sum(F.when(days == k, F.col("quantity"))), F.lit(0)).cast("double")
            for k in range((last - first).days + 1)]
    known = facts.where(F.col("day").between(first, last) & F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    return known.groupBy("product_id").agg(F.array(*sums).alias("units"))


def forecast_units(facts: DataFrame, first: dt.date, last: dt.date, horizon: int = 7) -> DataFrame:
    """(product_id, day, units) for the `horizon` days after `last`, for every product sold between `first` and `last`.

    `facts` has product_id, day and quantity; rows outside these days, or with a null, don't count.
    `first` and `last` should lie at least four weeks of `horizon` apart for the past weeks to say much.
    """
    history = daily_units(facts, first, last).checkpoint()
    n_days = (last - first).days + 1
    totals = np.array(history.agg(*[F.coalesce(F.sum(F.get("units", F.lit(k))), F.lit(0.0)) for k in range(n_days)]).first())
    cuts = [n_days - horizon * (k + 1) for k in range(PAST_WEEKS) if n_days - horizon * (k + 1) >= horizon]

    def errors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            units = np.stack(frame["units"])
            yield pd.DataFrame([
                (k, sum(((_forecast(units[:, :cut], totals[:cut], horizon, *how) - units[:, cut:cut + horizon]) ** 2).sum()
                        for cut in cuts)) for k, how in enumerate(CANDIDATES)], columns=["candidate", "error"])

    tried = history.select("units").mapInPandas(errors, "candidate int, error double").groupBy("candidate").agg(
        F.sum("error").alias("error")).sort("error", "candidate").first()  # one row per candidate
    chosen = CANDIDATES[tried.candidate if tried else 0]
    coming = [last + dt.timedelta(days=k + 1) for k in range(horizon)]

    def forecasts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            units = _forecast(np.stack(frame["units"]), totals, horizon, *chosen)
            yield pd.DataFrame({"product_id": frame["product_id"].repeat(horizon).array, "day": coming * len(frame),
                                "units": units.ravel()})
    return history.mapInPandas(forecasts, "product_id string, day date, units double")
