"""The six input tables for the rental reports, loaded from the extract or normalized schema."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallymill.functions import ColumnOrName
from tallymill.operators.joins import ForeignKey, lookup_join
from tallymill.sources.tables import read_table

# Each schema's tables, mapped to the integer partition column used for parallel database reads.
EXTRACT_TABLES = {
    "films": "film_id",
    "film_cast": "film_id",
    "film_inventory": "inventory_id",
    "film_customers": "customer_id",
    "film_rentals": "rental_id",
    "film_payments": "payment_id",
}
NORMALIZED_TABLES = {
    "actor": "actor_id",
    "address": "address_id",
    "category": "category_id",
    "city": "city_id",
    "customer": "customer_id",
    "film": "film_id",
    "film_actor": "film_id",
    "film_category": "film_id",
    "inventory": "inventory_id",
    "payment": "payment_id",
    "rental": "rental_id",
}


class RentalTables:
    """The tables in ``EXTRACT_TABLES``, each loaded lazily by ``loader`` on first access."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._load = cache(loader)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, normalized: bool = False
    ) -> "RentalTables":
        """Load from a directory of Parquet tables, denormalizing them if ``normalized`` is set."""
        if normalized:
            tables = {
                name: read_table(spark, data_dir, name) for name in NORMALIZED_TABLES
            }
            return cls.from_named(tables)
        return cls(lambda name: read_table(spark, data_dir, name))

    @classmethod
    def from_named(cls, tables: Mapping[str, DataFrame]) -> "RentalTables":
        """Build from DataFrames keyed by the names in ``EXTRACT_TABLES`` or ``NORMALIZED_TABLES``."""
        if NORMALIZED_TABLES.keys() <= tables.keys():
            tables = _denormalize(tables)
        return cls(tables.__getitem__)

    @property
    def films(self) -> DataFrame:
        """``film_id``, ``title``, ``categories`` (parsed from JSON for databases without arrays)."""
        films = self._load("films")
        if isinstance(films.schema["categories"].dataType, StringType):
            return films.withColumn(
                "categories", F.from_json("categories", "array<string>")
            )
        return films

    @property
    def cast(self) -> DataFrame:
        """One row per film and actor: ``film_id``, ``actor_id``, ``first_name``, ``last_name``."""
        return self._load("film_cast")

    @property
    def inventory(self) -> DataFrame:
        """One row per copy of a film: ``inventory_id``, ``film_id``."""
        return self._load("film_inventory")

    @property
    def customers(self) -> DataFrame:
        """``customer_id``, ``city``, ``active``."""
        return self._load("film_customers")

    @property
    def rentals(self) -> DataFrame:
        """``rental_id``, ``inventory_id``, ``customer_id``, ``rental_date``, ``return_date``."""
        return self._load("film_rentals")

    @property
    def payments(self) -> DataFrame:
        """``payment_id``, ``rental_id``, ``amount``, ``payment_date``."""
        return self._load("film_payments")

    def copy_to_film(self) -> ForeignKey:
        """Return the foreign key from ``inventory_id`` to ``film_id``."""
        return ForeignKey(self.inventory, "inventory_id", "film_id")

    def rental_to_categories(self) -> list[ForeignKey]:
        """Return the join path from ``rental_id`` to the film's ``categories``."""
        return [
            ForeignKey(self.rentals, "rental_id", "inventory_id"),
            self.copy_to_film(),
            ForeignKey(self.films, "film_id", "categories"),
        ]

    def copy_categories(self) -> DataFrame:
        """Return ``inventory_id`` and ``categories`` for each copy with a matching film."""
        inventory = self.inventory.select("inventory_id", "film_id")
        return lookup_join(
            inventory, self.films.select("film_id", "categories"), "film_id"
        ).drop("film_id")

    def rentals_with_categories(self, *columns: ColumnOrName) -> DataFrame:
        """Return the given columns and ``categories`` for each rental with a matching film."""
        rentals = self.rentals.select("inventory_id", *columns)
        return lookup_join(rentals, self.copy_categories(), "inventory_id").drop(
            "inventory_id"
        )


def explode_categories(df: DataFrame) -> DataFrame:
    """Explode ``categories`` into one row per non-null element, as ``category_name``."""
    exploded = df.withColumn("category_name", F.explode("categories")).drop(
        "categories"
    )
    return exploded.where(F.col("category_name").isNotNull())


def _denormalize(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Join categories to films, actors to the cast, and cities to customers."""
    film_categories = tables["film_category"].select("film_id", "category_id")
    categories = (
        lookup_join(
            film_categories,
            tables["category"].select("category_id", "name"),
            "category_id",
        )
        .groupBy("film_id")
        .agg(F.collect_list("name").alias("categories"))
    )
    actors = tables["actor"].select("actor_id", "first_name", "last_name")
    addresses = tables["address"].select("address_id", "city_id")
    address_cities = lookup_join(
        addresses, tables["city"].select("city_id", "city"), "city_id"
    )
    customers = tables["customer"].select("customer_id", "address_id", "active")
    return {
        "films": tables["film"]
        .select("film_id", "title")
        .join(categories, "film_id", "left"),
        "film_cast": lookup_join(
            tables["film_actor"].select("film_id", "actor_id"), actors, "actor_id"
        ),
        "film_inventory": tables["inventory"],
        "film_customers": lookup_join(customers, address_cities, "address_id", "left"),
        "film_rentals": tables["rental"],
        "film_payments": tables["payment"],
    }
