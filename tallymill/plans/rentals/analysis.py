"""Additional analyses of rentals, payments and actors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.predicates import all_not_null
from tallymill.functions.times import elapsed_seconds
from tallymill.operators.components import connected_components
from tallymill.operators.joins import lookup_join
from tallymill.operators.multisets import multiset_difference
from tallymill.operators.quantiles import describe
from tallymill.operators.ranking import top_ranks_per_group
from tallymill.plans.rentals.reports import MONEY_TYPE
from tallymill.plans.rentals.tables import RentalTables, explode_categories


def duration_summary(tables: RentalTables) -> DataFrame:
    """Return open rental counts and exact closed-rental duration statistics (seconds) per category."""
    duration_seconds = elapsed_seconds("rental_date", "return_date").alias("seconds")
    rentals = explode_categories(
        tables.rentals_with_categories("rental_id", duration_seconds)
    )
    return (
        describe(rentals, ["category_name"], "seconds")
        .withColumnsRenamed({"missing": "open_rentals", "count": "closed_rentals"})
        .drop("min")
    )


def monthly_top_categories(tables: RentalTables, max_rank: int = 3) -> DataFrame:
    """Return the top-ranked categories by revenue for each payment month, including ties."""
    month = F.trunc(F.col("payment_date").cast("date"), "month").alias("month")
    payments = tables.payments.where(
        all_not_null("rental_id", "amount", "payment_date")
    )
    rentals = tables.rentals_with_categories("rental_id")
    revenue = (
        explode_categories(
            lookup_join(
                payments.select("rental_id", "amount", month), rentals, "rental_id"
            )
        )
        .groupBy("month", "category_name")
        .agg(F.sum("amount").cast(MONEY_TYPE).alias("revenue"))
    )
    return top_ranks_per_group(revenue, ["month"], max_rank, "revenue", "revenue_rank")


def reconcile_payments(tables: RentalTables) -> DataFrame:
    """Return rental IDs with missing, multiple or orphaned payments."""
    differences = multiset_difference(tables.rentals, tables.payments, ["rental_id"])
    return differences.withColumnsRenamed(
        {"in_left": "in_rentals", "in_right": "in_payments"}
    )


def costar_groups(tables: RentalTables) -> DataFrame:
    """Assign each actor to a connected component of the co-star graph.

    Linking every actor to one anchor member of the film's cast requires only one edge per role.
    """
    roles = tables.cast.select("film_id", "actor_id")
    anchors = roles.groupBy("film_id").agg(F.min("actor_id").alias("anchor_id"))
    actor_components = connected_components(
        lookup_join(roles, anchors, "film_id"), "actor_id", "anchor_id"
    )
    groups = actor_components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(actor_components, groups, "component").select(
        F.col("node").alias("actor_id"), "group_id", "group_size"
    )
