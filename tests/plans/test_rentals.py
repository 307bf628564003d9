"""Tests for the rental database pipeline, bucketed storage and recommendations."""

import logging
from collections import Counter, defaultdict

import pytest

from tallymill.plans.rentals import queries, sql, storage
from tallymill.plans.rentals.facts import Changes, RentalFacts
from tallymill.plans.rentals.recommend import PRIOR_RENTALS
from tallymill.plans.rentals.reports import STANDARD_REPORTS
from tallymill.plans.rentals.tables import EXTRACT_TABLES, RentalTables
from tallymill.workspace import unique_name
from tests.support import (
    assert_matches_sql,
    database_of,
    executed_plan,
    rows,
    run_duckdb_query,
)

EXTRACT_TABLE_SQL = {name: f"SELECT * FROM {name}" for name in EXTRACT_TABLES} | {
    "films": "SELECT film_id, title, to_json(categories)::VARCHAR AS categories FROM films"
}

_FILM_CATEGORIES_SQL = """(SELECT *, dense_rank() OVER (ORDER BY name) AS category_id
             FROM (SELECT film_id, unnest(categories) AS name FROM films))"""

NORMALIZED_TABLE_SQL = {
    "actor": "SELECT film_id * 1000 + actor_id AS actor_id, first_name, last_name FROM film_cast",
    "film_actor": "SELECT film_id * 1000 + actor_id AS actor_id, film_id FROM film_cast",
    "film": "SELECT film_id, title FROM films",
    "category": f"SELECT DISTINCT category_id, name FROM {_FILM_CATEGORIES_SQL}",
    "film_category": f"SELECT film_id, category_id FROM {_FILM_CATEGORIES_SQL}",
    "customer": "SELECT customer_id, -customer_id AS address_id, active FROM film_customers",
    "address": "SELECT -customer_id AS address_id, customer_id + 50 AS city_id FROM film_customers",
    "city": "SELECT customer_id + 50 AS city_id, city FROM film_customers WHERE city IS NOT NULL",
    "inventory": "SELECT * FROM film_inventory",
    "rental": "SELECT * FROM film_rentals",
    "payment": "SELECT *, 1 AS customer_id FROM film_payments",
}


def test_reads_normalized_tables_from_folder(spark, tmp_path, awkward_dir):
    for name, query in NORMALIZED_TABLE_SQL.items():
        database_of(awkward_dir).sql(query).write_parquet(f"{tmp_path}/{name}.parquet")
    tables = RentalTables.from_folder(spark, str(tmp_path), normalized=True)
    for report in STANDARD_REPORTS.values():
        assert_matches_sql(
            report(tables), awkward_dir, getattr(sql, report.__name__.upper())
        )


def test_facts_merge_handles_late_arriving_rentals_and_is_idempotent(
    spark, tmp_path, awkward_dir
):
    tables = RentalTables.from_folder(spark, awkward_dir)
    empty_batch = Changes(
        tables.rentals.limit(0), tables.rentals.limit(0), tables.payments.limit(0)
    )
    early_batch = empty_batch._replace(returns=tables.rentals, payments=tables.payments)
    facts = RentalFacts(spark, str(tmp_path), tables)
    facts.merge(early_batch, "early")
    assert facts.read().isEmpty()
    facts.merge(empty_batch._replace(rentals=tables.rentals), "late")
    facts.merge(early_batch, "early")
    assert_matches_sql(facts.read(), awkward_dir, sql.RENTAL_FACTS)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("tables", "steps"),
    [
        ("sample_dir", {"Bucketed: true": 2, "Exchange": 1}),
        ("awkward_dir", {"Bucketed: true": 1, "Exchange": 3}),
    ],
)
def test_bucketed_join_avoids_shuffle_unless_rental_key_is_skewed(
    spark, request, tables, steps
):
    data_dir = request.getfixturevalue(tables)
    namespace = unique_name("test")
    for _ in range(2):
        storage.write_bucketed_tables(
            RentalTables.from_folder(spark, data_dir), namespace
        )
    totals_df = storage.customer_totals(spark, namespace)
    payments_df = spark.table(f"{namespace}.payments")
    assert_matches_sql(payments_df, data_dir, "SELECT * FROM film_payments")
    assert_matches_sql(totals_df, data_dir, sql.CUSTOMER_TOTALS)
    assert {step: executed_plan(totals_df).count(step) for step in steps} == steps


class BruteForceRecommender:
    """Reference recommender that scores every candidate film for every customer."""

    def __init__(self, data_dir: str):
        self.before = defaultdict(set)
        self.since = defaultdict(set)
        rentals_sql = """SELECT customer_id, film_id, rental_date
                     FROM film_rentals JOIN film_inventory USING (inventory_id)"""
        for customer, film, rental_date in run_duckdb_query(data_dir, rentals_sql):
            if None not in (customer, film, rental_date):
                (self.before if rental_date < queries.TRAINING_CUTOFF else self.since)[
                    customer
                ].add(film)
        inventory_sql = "SELECT film_id, categories FROM film_inventory LEFT JOIN films USING (film_id)"
        self.categories = {
            film: set(categories or []) - {None}
            for film, categories in run_duckdb_query(data_dir, inventory_sql)
            if film is not None
        }
        self.viewers = Counter(film for films in self.before.values() for film in films)
        self.views = Counter(
            category
            for film in self.viewers.elements()
            for category in self.categories[film]
        )

    def scores(self, customer: int) -> dict[int, float]:
        lift = Counter()
        for film in self.before[customer]:
            for category in self.categories[film]:
                lift[category] += (
                    self.viewers.total()
                    / self.views[category]
                    / len(self.categories[film])
                )
        return {
            film: (self.viewers[film] + 0.5)
            * (
                PRIOR_RENTALS
                + max((lift[category] for category in categories), default=0)
            )
            for film, categories in self.categories.items()
            if film not in self.before[customer]
        }

    def popular_hits(self) -> int:
        ranked = sorted(self.categories, key=lambda film: (-self.viewers[film], film))
        return sum(
            len(
                self.since[customer].intersection(
                    [f for f in ranked if f not in seen][:10]
                )
            )
            for customer, seen in self.before.items()
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, caplog, tables):
    caplog.set_level(logging.INFO, "tallymill")
    data_dir = request.getfixturevalue(tables)
    reference = BruteForceRecommender(data_dir)
    recommendations = defaultdict(list)
    for customer, rank, film in sorted(
        rows(queries.recommended_films(spark, data_dir))
    ):
        recommendations[customer].append(film)
        assert rank == len(recommendations[customer])

    assert recommendations.keys() <= reference.before.keys()
    for customer in reference.before:
        scores = reference.scores(customer)
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [
            scores.pop(film) for film in recommendations[customer]
        ] == pytest.approx(top_scores)

    hits = sum(
        len(reference.since[customer].intersection(films))
        for customer, films in recommendations.items()
    )
    assert f"{hits} by taste, {reference.popular_hits()} by popularity" in caplog.text
    if tables == "sample_dir":
        assert hits > 1.5 * reference.popular_hits()
