"""Dates at which a seller's review scores changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from review_mart.functions import rounded_ratio
from review_mart.sources.mart_store import Mart


def periods(reviews: np.ndarray, points: np.ndarray, squares: np.ndarray, strictness: float = 3.0) -> list[int]:
    """First day of each period when a series of daily scores is cut at the least cost.

    A period costs its squared deviations from its mean, plus ``strictness`` times the
    overall variance and the logarithm of the number of reviews, which keeps chance from
    cutting.  The search is exact: from the last day backwards it keeps the best way to cut what follows.
    Equal costs go to fewer periods, then to the earlier cut.
    """
    n, total, square = (np.concatenate([[0.0], np.cumsum(x, dtype=float)]) for x in (reviews, points, squares))
    price = strictness * (square[-1] / n[-1] - (total[-1] / n[-1]) ** 2) * np.log(n[-1])
    days = len(reviews)
    cost, cuts, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for day in reversed(range(days)):
        end = np.arange(day + 1, days + 1)
        spread = square[end] - square[day] - (total[end] - total[day]) ** 2 / (n[end] - n[day])
        sums = spread + price + cost[end]
        # Sums that differ by rounding only are equal.
        end = end[sums <= sums.min() + 1e-9 * (1 + square[-1])]
        following[day] = end[np.argmin(cuts[end])]
        cost[day], cuts[day] = sums[following[day] - day - 1], cuts[following[day]] + 1
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def _cut(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    starts = periods(*(days[c].to_numpy() for c in ("reviews", "points", "squares")))
    period = np.searchsorted(starts, np.arange(len(days)), "right")
    return days.groupby(period).agg(
        seller_id=("seller_id", "first"), date_debut=("day", "first"), date_fin=("day", "last"), nombre_avis=("reviews", "sum"), points=("points", "sum")
    )


def seller_score_shifts(mart: Mart, min_reviews: int = 10) -> DataFrame:
    """Each seller's periods of steady scores, for sellers with at least ``min_reviews`` reviews.

    Reviews are summed up per seller and day first, so what a task holds of one seller is
    bounded by the calendar, however much it sells.
    """
    day = F.date_add("date", F.col("days_to_review"))
    reviews = (
        mart.f_avis.where("review_score is not null")
        .select("time_key", "vendeur_key", "review_id", "order_id", "review_score", "days_to_review")
        .join(F.broadcast(mart.d_temps.select("time_key", "date")), "time_key")
        .join(mart.d_vendeur.select("vendeur_key", "seller_id"), "vendeur_key")
        .select("seller_id", "review_id", "order_id", "review_score", day.alias("day"))
        .distinct()
    )
    score = F.col("review_score").cast("long")
    daily = reviews.groupBy("seller_id", "day").agg(F.count(F.lit(1)).alias("reviews"), F.sum(score).alias("points"), F.sum(score * score).alias("squares"))
    enough = daily.withColumn("all", F.sum("reviews").over(Window.partitionBy("seller_id"))).where(F.col("all") >= min_reviews).drop("all")
    cut = enough.groupBy("seller_id").applyInPandas(_cut, "seller_id string, date_debut date, date_fin date, nombre_avis long, points long")
    return cut.withColumn("note_moyenne", rounded_ratio("points", "nombre_avis")).drop("points").orderBy("seller_id", "date_debut")
