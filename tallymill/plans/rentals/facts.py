"""Denormalized rental fact table, updated incrementally from rental, return and payment batches."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import floor_divide
from tallymill.operators.joins import lookup_join, star_join
from tallymill.plans.rentals.reports import MONEY_TYPE
from tallymill.plans.rentals.tables import RentalTables
from tallymill.sources.merge_table import MergeTable

# Each block of consecutive IDs shares a partition, so a batch of recent changes rewrites few partitions.
ID_BLOCK_SIZE = 1 << 20
PARTITIONS = 1024

# Each of these columns is set by only one change record, so max() returns that value.
_WRITE_ONCE_COLUMNS = (
    "customer_id",
    "rental_date",
    "return_date",
    "film_id",
    "title",
    "city",
    "arrived",
)


class Changes(NamedTuple):
    """A batch of change records. Each DataFrame has a ``rental_id`` column.

    ``rentals`` also has ``inventory_id``, ``customer_id`` and ``rental_date``, ``returns`` has
    ``return_date``, and ``payments`` has ``amount``.
    """

    rentals: DataFrame
    returns: DataFrame
    payments: DataFrame


class RentalFacts:
    """Rental fact table in ``folder``. Films, inventory and customers in ``tables`` are assumed static.

    A return or payment that arrives before its rental is stored under the same key and excluded
    from reads until the rental arrives, so batches can be applied in any order.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: RentalTables):
        self._tables = tables
        self._facts = MergeTable(
            spark,
            folder,
            "rental_id long, customer_id long, rental_date timestamp_ntz,"
            " return_date timestamp_ntz, film_id long, title string, city string,"
            f" payments long, paid {MONEY_TYPE}, arrived boolean",
            keys=["rental_id"],
            combine=[
                *(F.max(name).alias(name) for name in _WRITE_ONCE_COLUMNS),
                *(F.sum(name).alias(name) for name in ("payments", "paid")),
            ],
            partition=F.pmod(floor_divide("rental_id", ID_BLOCK_SIZE), PARTITIONS),
        )

    def merge(self, changes: Changes, batch_id: str) -> None:
        """Merge a batch atomically, skipping it if ``batch_id`` was already applied."""
        if self._facts.has_applied(batch_id):
            return
        returns = changes.returns.select("rental_id", "return_date")
        payments = changes.payments.selectExpr(
            "rental_id", "1 AS payments", "amount AS paid"
        )
        updates = (
            self._described(changes.rentals)
            .unionByName(returns, allowMissingColumns=True)
            .unionByName(payments, allowMissingColumns=True)
        )
        self._facts.merge(updates.where(F.col("rental_id").isNotNull()), batch_id)

    def read(self) -> DataFrame:
        """Return each ingested rental with its film, city, ``payments`` count and total ``paid``."""
        return (
            self._facts.read().where("arrived").drop("arrived").fillna({"payments": 0})
        )

    def _described(self, rentals: DataFrame) -> DataFrame:
        copies = self._tables.inventory.select("inventory_id", "film_id")
        titles = self._tables.films.select("film_id", "title")
        dimensions = {
            "inventory_id": lookup_join(
                copies, titles, "film_id", "left", unique="inventory_id"
            ),
            "customer_id": self._tables.customers.select("customer_id", "city"),
        }
        new_rentals = rentals.select(
            "rental_id", "rental_date", *dimensions, F.lit(True).alias("arrived")
        )
        return star_join(new_rentals, dimensions, "left", unique="rental_id")
