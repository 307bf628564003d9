"""Queries that run the rental reports on a directory of Parquet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.rentals import analysis, reports, storage
from tallymill.plans.rentals.recommend import backtest
from tallymill.plans.rentals.tables import RentalTables
from tallymill.workspace import new_scratch_path, unique_name

TRAINING_CUTOFF = datetime(2024, 1, 1)


def films_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per category, sorted by descending count."""
    return reports.films_per_category(RentalTables.from_folder(spark, data_dir))


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten actor names by the rental count of their films."""
    return reports.top_actors(RentalTables.from_folder(spark, data_dir))


def top_revenue_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category with the highest revenue."""
    return reports.top_revenue_category(RentalTables.from_folder(spark, data_dir))


def films_not_stocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles of films with no copies in inventory."""
    return reports.films_not_stocked(RentalTables.from_folder(spark, data_dir))


def top_actors_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actor names in the top three ranks by number of children's films."""
    return reports.top_actors_in_category(RentalTables.from_folder(spark, data_dir))


def city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and inactive customers per city."""
    return reports.city_activity(RentalTables.from_folder(spark, data_dir))


def top_category_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most watched category in each city that starts with an A or contains a hyphen."""
    return reports.top_category_per_city(RentalTables.from_folder(spark, data_dir))


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental duration statistics per category."""
    return analysis.duration_summary(RentalTables.from_folder(spark, data_dir))


def monthly_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories in the top three ranks by revenue for each month."""
    return analysis.monthly_top_categories(RentalTables.from_folder(spark, data_dir))


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental IDs whose row counts differ between rentals and payments."""
    return analysis.reconcile_payments(RentalTables.from_folder(spark, data_dir))


def costar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each actor to a connected component of the co-star graph."""
    return analysis.costar_groups(RentalTables.from_folder(spark, data_dir))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rentals and payments to a new namespace, bucketed by rental, and compute customer totals."""
    namespace = unique_name("rentals")
    tables = RentalTables.from_folder(spark, data_dir)
    storage.write_bucketed_tables(tables, namespace, new_scratch_path(spark, "rentals"))
    return storage.customer_totals(spark, namespace)


def recommended_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten films per customer, using rentals before 2024 as training data."""
    return backtest(
        RentalTables.from_folder(spark, data_dir), TRAINING_CUTOFF
    ).recommendations
