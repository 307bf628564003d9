"""The seven standard rental reports.

Actors and cities are grouped by name, so those sharing a name are combined. A film counts in full
toward each of its categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.predicates import all_not_null, is_true
from tallymill.functions.text import full_name
from tallymill.functions.times import elapsed_seconds
from tallymill.operators.groups import group_by_non_null
from tallymill.operators.joins import lookup_join, roll_up, star_join
from tallymill.operators.ranking import top_k, top_ranks, top_ranks_per_group
from tallymill.plans.rentals.tables import RentalTables, explode_categories

MONEY_TYPE = "decimal(22,2)"


def _sum_by_actor(tables: RentalTables, per_film: DataFrame, measure: str) -> DataFrame:
    """Sum a per-film measure by actor name."""
    film_cast = tables.cast.select("film_id", "actor_id", "first_name", "last_name")
    return (
        lookup_join(film_cast, per_film, "film_id")
        .groupBy(full_name("first_name", "last_name").alias("actor_name"))
        .agg(F.sum(measure).alias(measure))
    )


def city_matches(initial: str = "a", fragment: str = "-") -> Column:
    """Check if ``city`` starts with ``initial`` (lower or upper case) or contains ``fragment``."""
    city = F.col("city")
    has_initial = city.startswith(initial.lower()) | city.startswith(initial.upper())
    return has_initial | city.contains(fragment)


def films_per_category(tables: RentalTables) -> DataFrame:
    """Count the films in each category, largest first."""
    return (
        explode_categories(tables.films)
        .groupBy(F.col("category_name").alias("name"))
        .agg(F.count("*").alias("number_of_movies"))
        .orderBy(F.desc("number_of_movies"), "name")
    )


def top_actors(tables: RentalTables, count: int = 10) -> DataFrame:
    """Return the actors whose films were rented most often."""
    measure = "number_of_rentals"
    rentals = tables.rentals.select("inventory_id", F.lit(1).alias(measure))
    per_copy = roll_up(rentals, [tables.copy_to_film()], [measure])
    per_film = per_copy.groupBy("film_id").agg(F.sum(measure).alias(measure))
    return top_k(_sum_by_actor(tables, per_film, measure), count, measure, "actor_name")


def revenue_per_category(tables: RentalTables) -> DataFrame:
    """Return total revenue per category, or null where all payment amounts are null."""
    return (
        explode_categories(
            roll_up(tables.payments, tables.rental_to_categories(), ["amount"])
        )
        .groupBy("category_name")
        .agg(F.sum("amount").cast(MONEY_TYPE).alias("money_per_category"))
    )


def top_revenue_category(tables: RentalTables) -> DataFrame:
    """Return the category with the highest revenue."""
    return top_k(revenue_per_category(tables), 1, "money_per_category", "category_name")


def films_not_stocked(tables: RentalTables) -> DataFrame:
    """Return the titles of films with no copies in inventory."""
    stocked_ids = tables.inventory.select("film_id").distinct()
    return tables.films.join(stocked_ids, "film_id", "left_anti").select("title")


def top_actors_in_category(
    tables: RentalTables, category: str = "Children", ranks: int = 3
) -> DataFrame:
    """Return the top-ranked actors by number of films in a category, including ties."""
    match_count = F.size(F.filter("categories", lambda name: name == category))
    per_film = tables.films.where(F.array_contains("categories", category)).select(
        "film_id", match_count.alias("number_of_movies")
    )
    per_actor = _sum_by_actor(tables, per_film, "number_of_movies")
    top_ranked = top_ranks(per_actor, ranks, "number_of_movies", "actor_rank")
    return top_ranked.orderBy("actor_rank", "actor_name")


def city_activity(tables: RentalTables) -> DataFrame:
    """Sum ``active`` and count customers whose flag is not 1 per city, most inactive first."""
    inactive_count = F.count_if(~is_true(F.col("active") == 1))
    return (
        group_by_non_null(tables.customers, "city")
        .agg(F.sum("active").alias("active"), inactive_count.alias("inactive"))
        .orderBy(F.desc("inactive"), "city")
    )


def top_category_per_city(
    tables: RentalTables, initial: str = "a", fragment: str = "-"
) -> DataFrame:
    """Return the top category by rental time in each city passing ``city_matches``, including ties.

    Inventory is pre-joined to films, so rentals need only two joins, the more selective one first.
    """
    measure = "duration_seconds"
    customers = tables.customers.select("customer_id", "city").where(
        city_matches(initial, fragment)
    )
    closed_rentals = tables.rentals.where(
        all_not_null("rental_date", "return_date")
    ).select(
        "customer_id",
        "inventory_id",
        elapsed_seconds("rental_date", "return_date").alias(measure),
    )
    joined = star_join(
        closed_rentals,
        {"customer_id": customers, "inventory_id": tables.copy_categories()},
    )
    totals = (
        explode_categories(joined)
        .groupBy("city", "category_name")
        .agg(F.sum(measure).alias(measure))
    )
    return (
        top_ranks_per_group(totals, ["city"], 1, measure, "rank")
        .select("category_name", "city", measure)
        .orderBy("city", "category_name")
    )


STANDARD_REPORTS = {
    "rentals_films_per_category": films_per_category,
    "rentals_top_actors": top_actors,
    "rentals_top_revenue_category": top_revenue_category,
    "rentals_films_not_stocked": films_not_stocked,
    "rentals_top_actors_in_category": top_actors_in_category,
    "rentals_city_activity": city_activity,
    "rentals_top_category_per_city": top_category_per_city,
}
