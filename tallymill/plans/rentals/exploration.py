"""Exploratory queries on the rental tables, for tracing report figures back to source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import full_name
from tallymill.functions.times import elapsed_seconds
from tallymill.operators.groups import group_by_non_null
from tallymill.operators.joins import lookup_join, star_join
from tallymill.operators.multisets import multiset_equal
from tallymill.operators.ranking import top_k, top_ranks
from tallymill.operators.sequences import max_after_marker
from tallymill.operators.series import slice_by_range
from tallymill.plans.rentals import reports
from tallymill.plans.rentals.tables import (
    EXTRACT_TABLES,
    RentalTables,
    explode_categories,
)
from tallymill.sources.tables import read_table, register_views, row_counts


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six tables as SQL views and return their row counts."""
    register_views({name: read_table(spark, data_dir, name) for name in EXTRACT_TABLES})
    return row_counts({name: spark.table(name) for name in EXTRACT_TABLES})


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's title and first category."""
    return RentalTables.from_folder(spark, data_dir).films.select(
        "film_id",
        F.col("title").alias("film"),
        F.get("categories", 0).alias("main_category"),
    )


def cast_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each role with the actor's full name as used in the reports."""
    actor_name = full_name("first_name", "last_name").alias("actor_name")
    return RentalTables.from_folder(spark, data_dir).cast.select(
        "film_id", "actor_id", actor_name
    )


def copies_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join inventory to film titles, dropping copies with no matching film."""
    tables = RentalTables.from_folder(spark, data_dir)
    titles = tables.films.select("film_id", "title")
    copies = lookup_join(tables.inventory, titles, "film_id", unique="inventory_id")
    return copies.select("inventory_id", "film_id", "title")


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count copies per film, including films with no copies."""
    tables = RentalTables.from_folder(spark, data_dir)
    copy_counts = tables.inventory.groupBy("film_id").agg(F.count("*").alias("copies"))
    films = tables.films.select("film_id", "title")
    return films.join(copy_counts, "film_id", "left").fillna({"copies": 0})


def best_stocked_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films in the top five ranks by number of copies, including ties."""
    return top_ranks(stock_levels(spark, data_dir), 5, "copies", "stock_rank")


def copies_never_rented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies with no matching rental."""
    tables = RentalTables.from_folder(spark, data_dir)
    rented_ids = tables.rentals.select("inventory_id").distinct()
    return tables.inventory.join(rented_ids, "inventory_id", "left_anti")


def customers_in_matching_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose city starts with an A or contains a hyphen."""
    return RentalTables.from_folder(spark, data_dir).customers.where(
        reports.city_matches()
    )


def rentals_with_city_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rental and film category, with the customer's city."""
    tables = RentalTables.from_folder(spark, data_dir)
    dimensions = {
        "customer_id": tables.customers.select("customer_id", "city"),
        "inventory_id": tables.copy_categories(),
    }
    enriched_rentals = star_join(
        tables.rentals.select("rental_id", *dimensions), dimensions, unique="rental_id"
    )
    return explode_categories(enriched_rentals).select(
        "rental_id", "city", "category_name"
    )


def rental_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental's duration in seconds, or null for open rentals."""
    duration_seconds = elapsed_seconds("rental_date", "return_date").alias("seconds")
    rentals = RentalTables.from_folder(spark, data_dir).rentals
    return rentals.select("rental_id", "customer_id", duration_seconds)


def rental_time_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total duration of each customer's closed rentals, in seconds."""
    by_customer = rental_durations(spark, data_dir).groupBy("customer_id")
    return by_customer.agg(F.sum("seconds").alias("seconds"))


def returns_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returned and open rentals per customer."""
    is_returned = F.col("return_date").isNotNull()
    return (
        RentalTables.from_folder(spark, data_dir)
        .rentals.groupBy("customer_id")
        .agg(
            F.count_if(is_returned).alias("returned"),
            F.count_if(~is_returned).alias("still_out"),
        )
    )


def busiest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by rental count."""
    rentals = RentalTables.from_folder(spark, data_dir).rentals
    rental_counts = group_by_non_null(rentals, "customer_id").agg(
        F.count("*").alias("rentals")
    )
    return top_k(rental_counts, 10, "rentals", "customer_id")


def revenue_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue for every category."""
    return reports.revenue_per_category(RentalTables.from_folder(spark, data_dir))


def payments_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort payments by descending amount, breaking ties by ID to avoid skew on common amounts."""
    payments = RentalTables.from_folder(spark, data_dir).payments
    return payments.orderBy(F.desc_nulls_last("amount"), "payment_id")


def rounded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round payments to one decimal place, using half-even rounding to keep sums unbiased."""
    payments = RentalTables.from_folder(spark, data_dir).payments
    return payments.select(
        "payment_id", "amount", F.bround("amount", 1).alias("rounded")
    )


def payments_match_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether every rental has exactly one payment and no payments are orphaned."""
    tables = RentalTables.from_folder(spark, data_dir)
    return multiset_equal(tables.rentals, tables.payments, ["rental_id"])


def max_payment_after_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest amount that directly follows a zero amount, in ``payment_id`` order."""
    payments = RentalTables.from_folder(spark, data_dir).payments.select(
        "payment_id", "amount"
    )
    payment_series = slice_by_range(payments, [], ["payment_id"])
    return max_after_marker(payment_series, F.array("amount"), "amount", marker=0)
