"""Bucketed rental and payment tables that can be joined without a shuffle."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.sketches import frequent_values
from tallymill.plans.rentals.reports import MONEY_TYPE
from tallymill.plans.rentals.tables import RentalTables
from tallymill.session import get_shuffle_partitions
from tallymill.sources.tables import ensure_namespace, replace_bucketed_table
from tallymill.workspace import run_concurrently

# A rental with this fraction of all payments is a hot key that would heavily skew its bucket.
HOT_KEY_FRACTION = 0.02


def write_bucketed_tables(
    tables: RentalTables,
    namespace: str,
    location: str | None = None,
    num_buckets: int | None = None,
) -> None:
    """Overwrite the ``rentals`` and ``payments`` tables, bucketed and sorted by ``rental_id``."""
    spark = tables.rentals.sparkSession
    num_buckets = num_buckets or get_shuffle_partitions(spark)
    ensure_namespace(spark, namespace, location)
    table_specs = (
        (tables.rentals, f"{namespace}.rentals", ["rental_id"]),
        (tables.payments, f"{namespace}.payments", ["rental_id", "payment_id"]),
    )
    run_concurrently(
        spark,
        (partial(replace_bucketed_table, *spec, num_buckets) for spec in table_specs),
    )


def customer_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Aggregate ``rentals``, ``payments`` and total ``paid`` per customer from bucketed tables."""
    payments = spark.table(f"{namespace}.payments").where(
        F.col("rental_id").isNotNull()
    )
    agg_exprs = F.count("*").alias("payments"), F.sum("amount").alias("paid")
    if frequent_values(
        payments, "rental_id", HOT_KEY_FRACTION, HOT_KEY_FRACTION / 2
    ).isEmpty():
        per_rental = payments.groupBy("rental_id").agg(*agg_exprs)
    else:
        # One task would read the hot key's whole bucket. Wrapping the key in a struct disables the
        # bucketed scan, so payment files are split evenly and only partial aggregates are shuffled.
        per_struct_key = payments.groupBy(F.struct("rental_id").alias("key")).agg(
            *agg_exprs
        )
        per_rental = per_struct_key.select("key.rental_id", "payments", "paid")
    return (
        spark.table(f"{namespace}.rentals")
        .join(per_rental, "rental_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("rentals"),
            F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
            F.sum("paid").cast(MONEY_TYPE).alias("paid"),
        )
    )
