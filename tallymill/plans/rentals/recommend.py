"""Film recommendations based on each customer's category preferences.

A film's score is its popularity times the customer's highest lift among its categories. Lift is
how much more often the customer rents from a category than customers overall, smoothed toward no
preference. Films within a category therefore rank the same for all customers, so the exact top-k
unseen films can be found from the top of a few category rankings, with no customer-film cross join.
"""

import logging
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.predicates import all_not_null
from tallymill.functions.times import timestamp_ntz_literal
from tallymill.operators.joins import lookup_join, estimate_salt_counts, salted_join
from tallymill.operators.sequences import expand_range
from tallymill.operators.series import slice_by_range, with_row_number
from tallymill.plans.rentals.tables import RentalTables
from tallymill.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

# Catch-all category containing every stocked film. Other ``shelf`` values are real categories.
ALL_FILMS = "all"

# Weight of the "no preference" smoothing prior, as a number of rentals.
PRIOR_RENTALS = 4.0

# Nearly all customers join to the top ranks of a category, which makes those hot join keys.
HOT_RANK_LIMIT = 50


class BacktestResult(NamedTuple):
    """Recommendations, their hit count, and the hit count of the popularity baseline."""

    recommendations: DataFrame
    hits: int
    baseline_hits: int


def rented_films(tables: RentalTables, cutoff: datetime) -> DataFrame:
    """Return one row per customer and film, flagging rentals ``before`` and ``since`` the cutoff."""
    rentals = tables.rentals.where(all_not_null("customer_id", "rental_date"))
    inventory = tables.inventory.where(all_not_null("film_id")).select(
        "inventory_id", "film_id"
    )
    before_cutoff = F.col("rental_date") < timestamp_ntz_literal(cutoff)
    return (
        lookup_join(
            rentals.select("inventory_id", "customer_id", "rental_date"),
            inventory,
            "inventory_id",
        )
        .groupBy("customer_id", "film_id")
        .agg(
            F.bool_or(before_cutoff).alias("before"),
            F.bool_or(~before_cutoff).alias("since"),
        )
    )


def _stocked_film_popularity(tables: RentalTables, history: DataFrame) -> DataFrame:
    """Return every stocked film with its categories (``shelves``) and number of ``viewers``."""
    viewer_counts = history.groupBy("film_id").agg(F.count("*").alias("viewers"))
    category_names = F.array_distinct(
        F.array_compact(F.coalesce("categories", F.array()))
    )
    category_keys = F.transform(
        category_names, lambda name: F.concat(F.lit("category "), name)
    )
    return (
        tables.inventory.where(all_not_null("film_id"))
        .select("film_id")
        .distinct()
        .join(viewer_counts, "film_id", "left")
        .join(tables.films.select("film_id", "categories"), "film_id", "left")
        .select(
            "film_id",
            F.array_append(category_keys, ALL_FILMS).alias("shelves"),
            "viewers",
        )
        .fillna({"viewers": 0})
    )


def _rank_films_by_category(film_popularity: DataFrame) -> DataFrame:
    """Return each film's rank (``place``) in each of its categories, most viewed first."""
    film_categories = film_popularity.select(
        F.explode("shelves").alias("shelf"), "film_id", "viewers"
    )
    range_sliced = slice_by_range(
        film_categories.withColumn("obscurity", -F.col("viewers")),
        ["shelf"],
        ["obscurity", "film_id"],
    )
    return with_row_number(range_sliced, "place", start=1).drop("obscurity")


def _customer_category_stats(
    history: DataFrame, film_popularity: DataFrame
) -> DataFrame:
    """Count films rented per customer and category, raw (``seen``) and weighted (``evidence``).

    A film in several categories splits its weight evenly among them.
    """
    weight = F.when(F.col("shelf") == ALL_FILMS, 0).otherwise(
        1 / (F.size("shelves") - 1)
    )
    return (
        lookup_join(history, film_popularity, "film_id")
        .withColumn("shelf", F.explode("shelves"))
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("seen"), F.sum(weight).alias("evidence"))
    )


class CategoryPreferenceModel:
    """Category rankings and preferences, fitted on distinct (``customer_id``, ``film_id``) pairs."""

    def __init__(self, tables: RentalTables, history: DataFrame):
        self._history = history.select("customer_id", "film_id")
        film_popularity = materialize(
            _stocked_film_popularity(tables, self._history), "stock"
        )
        self._places = materialize(_rank_films_by_category(film_popularity), "shelves")
        category_stats = materialize(
            _customer_category_stats(self._history, film_popularity), "visits"
        )
        self._shelf_salts = estimate_salt_counts(category_stats, ["shelf"])["shelf"]

        category_share = F.sum("viewers") / max(1, self._history.count())
        shares = self._places.groupBy("shelf").agg(category_share.alias("shelf_share"))
        lift = PRIOR_RENTALS + F.col("evidence") / F.col("shelf_share")
        self._tastes = salted_join(
            category_stats, shares, ["shelf"], self._shelf_salts
        ).select("customer_id", "shelf", "seen", lift.alias("lift"))

    def recommend(self, count: int = 10) -> DataFrame:
        """Return each customer's top unseen films as ``customer_id``, ``position``, ``film_id``."""
        return self._best_unseen(self._tastes, count)

    def most_popular(self, count: int = 10) -> DataFrame:
        """Return each customer's top unseen films by popularity alone, as a baseline."""
        return self._best_unseen(self._tastes.where(F.col("shelf") == ALL_FILMS), count)

    def _best_unseen(self, preferences: DataFrame, count: int) -> DataFrame:
        # Fetch one extra rank per film already seen, so enough candidates remain after filtering.
        candidate_ranks = expand_range(
            preferences, "place", F.lit(1), F.col("seen") + count
        )
        salt_count = F.when(
            F.col("place") <= HOT_RANK_LIMIT, self._shelf_salts
        ).otherwise(1)
        candidates = salted_join(
            candidate_ranks, self._places, ["shelf", "place"], salt_count
        )
        # Smooth the viewer count so that lift still ranks films that have never been rented.
        score = (F.col("viewers") + 0.5) * F.col("lift")
        rank_window = Window.partitionBy("customer_id").orderBy(
            F.desc("score"), "film_id"
        )
        # History rows get a null score in the union, which flags matching candidates as seen.
        return (
            candidates.select("customer_id", "film_id", score.alias("score"))
            .unionByName(self._history, allowMissingColumns=True)
            .groupBy("customer_id", "film_id")
            .agg(
                F.max("score").alias("score"),
                F.bool_or(F.col("score").isNull()).alias("known"),
            )
            .where(~F.col("known"))
            .select(
                "customer_id",
                F.row_number().over(rank_window).alias("position"),
                "film_id",
            )
            .where(F.col("position") <= count)
        )


def count_hits(recommendations: DataFrame, rented: DataFrame) -> int:
    """Count the recommended films that the customer rented on or after the cutoff."""
    return recommendations.join(
        rented.where("since"), ["customer_id", "film_id"]
    ).count()


def backtest(tables: RentalTables, cutoff: datetime, count: int = 10) -> BacktestResult:
    """Build recommendations from rentals before ``cutoff`` and count hits in the later rentals."""
    rented = materialize(rented_films(tables, cutoff), "rented")
    model = CategoryPreferenceModel(tables, rented.where("before"))
    recommendations = materialize(model.recommend(count), "recommendations")
    variants = recommendations, model.most_popular(count)
    hits = run_concurrently(
        rented.sparkSession, (partial(count_hits, df, rented) for df in variants)
    )
    logger.info(
        "Hits since %s: %d by taste, %d by popularity alone.", cutoff.date(), *hits
    )
    return BacktestResult(recommendations, *hits)
