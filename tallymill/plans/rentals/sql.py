"""DuckDB SQL equivalents of the rental queries, written with plain joins."""

_CATEGORIES = """
    (SELECT * FROM (SELECT film_id, unnest(categories) AS category_name FROM films)
     WHERE category_name IS NOT NULL)"""

_PAYMENTS_BY_CATEGORY = f"""
    film_payments
    JOIN film_rentals USING (rental_id)
    JOIN film_inventory USING (inventory_id)
    JOIN {_CATEGORIES} USING (film_id)"""

_SECONDS = """
    date_diff('second', date_trunc('second', rental_date), date_trunc('second', return_date))"""

_CITY_MATCHES = "(city LIKE 'a%' OR city LIKE 'A%' OR contains(city, '-'))"

FILMS_PER_CATEGORY = f"""
SELECT category_name AS name, count(*) AS number_of_movies
FROM {_CATEGORIES}
GROUP BY 1 ORDER BY 2 DESC, 1"""

TOP_ACTORS = """
SELECT first_name || ' ' || last_name AS actor_name, sum(rentals)::BIGINT AS number_of_rentals
FROM film_cast
JOIN (SELECT film_id, count(*) AS rentals
      FROM film_inventory JOIN film_rentals USING (inventory_id) GROUP BY 1) USING (film_id)
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10"""

REVENUE_PER_CATEGORY = f"""
SELECT category_name, sum(amount)::DECIMAL(22, 2) AS money_per_category
FROM {_PAYMENTS_BY_CATEGORY}
GROUP BY 1"""

TOP_REVENUE_CATEGORY = f"{REVENUE_PER_CATEGORY} ORDER BY 2 DESC NULLS LAST, 1 LIMIT 1"

PAYMENT_TOTALS_PER_CATEGORY = f"""
SELECT category_name, count(*) AS payments, sum(amount)::DECIMAL(22, 2) AS revenue
FROM {_PAYMENTS_BY_CATEGORY}
WHERE amount IS NOT NULL
GROUP BY 1"""

FILMS_NOT_STOCKED = "SELECT title FROM films ANTI JOIN film_inventory USING (film_id)"

TOP_ACTORS_IN_CATEGORY = f"""
SELECT first_name || ' ' || last_name AS actor_name, count(*) AS number_of_movies,
       (dense_rank() OVER (ORDER BY count(*) DESC))::INT AS actor_rank
FROM film_cast JOIN {_CATEGORIES} USING (film_id)
WHERE category_name = 'Children'
GROUP BY 1 QUALIFY actor_rank <= 3 ORDER BY 3, 1 NULLS FIRST"""

CITY_ACTIVITY = """
SELECT city, sum(c.active)::BIGINT AS active,
       count(*) FILTER (c.active IS DISTINCT FROM 1) AS inactive
FROM film_customers c WHERE city IS NOT NULL
GROUP BY 1 ORDER BY 3 DESC, 1"""

TOP_CATEGORY_PER_CITY = f"""
SELECT category_name, city, sum({_SECONDS})::BIGINT AS duration_seconds
FROM film_rentals
JOIN film_customers USING (customer_id)
JOIN film_inventory USING (inventory_id)
JOIN {_CATEGORIES} USING (film_id)
WHERE {_CITY_MATCHES} AND rental_date IS NOT NULL AND return_date IS NOT NULL
GROUP BY 1, 2
QUALIFY rank() OVER (PARTITION BY city ORDER BY duration_seconds DESC) = 1
ORDER BY 2, 1"""

DURATION_SUMMARY = f"""
SELECT category_name, count(*) - count(seconds) AS open_rentals, count(seconds) AS closed_rentals,
       avg(seconds) AS mean, stddev_samp(seconds) AS std, quantile_cont(seconds, 0.25) AS p25,
       quantile_cont(seconds, 0.5) AS p50, quantile_cont(seconds, 0.75) AS p75, max(seconds) AS max
FROM (SELECT inventory_id, {_SECONDS} AS seconds FROM film_rentals)
JOIN film_inventory USING (inventory_id)
JOIN {_CATEGORIES} USING (film_id)
GROUP BY 1"""

MONTHLY_TOP_CATEGORIES = f"""
SELECT *, (dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC))::INT AS revenue_rank
FROM (SELECT date_trunc('month', payment_date)::DATE AS month, category_name,
             sum(amount)::DECIMAL(22, 2) AS revenue
      FROM {_PAYMENTS_BY_CATEGORY}
      WHERE amount IS NOT NULL AND payment_date IS NOT NULL
      GROUP BY 1, 2)
QUALIFY revenue_rank <= 3"""

RECONCILE_PAYMENTS = """
SELECT coalesce(r.rental_id, p.rental_id) AS rental_id,
       coalesce(r.n, 0) AS in_rentals, coalesce(p.n, 0) AS in_payments
FROM (SELECT rental_id, count(*) AS n FROM film_rentals GROUP BY 1) r
FULL JOIN (SELECT rental_id, count(*) AS n FROM film_payments GROUP BY 1) p
    ON r.rental_id IS NOT DISTINCT FROM p.rental_id
WHERE r.n IS DISTINCT FROM p.n"""

COSTAR_GROUPS = """
WITH RECURSIVE reached(actor_id, group_id) USING KEY (actor_id) AS (
    SELECT DISTINCT actor_id, actor_id FROM film_cast
    UNION
    SELECT c.actor_id, min(f.group_id)
    FROM (SELECT film_id, min(group_id) AS group_id
          FROM reached JOIN film_cast USING (actor_id) GROUP BY 1) f
    JOIN film_cast c USING (film_id)
    JOIN recurring.reached known ON known.actor_id = c.actor_id AND f.group_id < known.group_id
    GROUP BY 1)
SELECT actor_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM reached"""

CUSTOMER_TOTALS = """
SELECT customer_id, count(DISTINCT r.rental_id) AS rentals, count(payment_id) AS payments,
       sum(amount)::DECIMAL(22, 2) AS paid
FROM film_rentals r LEFT JOIN film_payments USING (rental_id)
GROUP BY 1"""

TABLE_SIZES = """
SELECT 'films' AS name, count(*) AS row_count FROM films
UNION ALL SELECT 'film_cast', count(*) FROM film_cast
UNION ALL SELECT 'film_inventory', count(*) FROM film_inventory
UNION ALL SELECT 'film_customers', count(*) FROM film_customers
UNION ALL SELECT 'film_rentals', count(*) FROM film_rentals
UNION ALL SELECT 'film_payments', count(*) FROM film_payments"""

CATALOGUE = "SELECT film_id, title AS film, categories[1] AS main_category FROM films"

CAST_NAMES = "SELECT film_id, actor_id, first_name || ' ' || last_name AS actor_name FROM film_cast"

COPIES_WITH_TITLES = """
SELECT inventory_id, film_id, title FROM film_inventory JOIN films USING (film_id)"""

STOCK_LEVELS = """
SELECT film_id, title, count(inventory_id) AS copies
FROM films LEFT JOIN film_inventory USING (film_id) GROUP BY 1, 2"""

BEST_STOCKED_FILMS = f"""
SELECT *, (dense_rank() OVER (ORDER BY copies DESC))::INT AS stock_rank
FROM ({STOCK_LEVELS}) QUALIFY stock_rank <= 5"""

COPIES_NEVER_RENTED = (
    "SELECT * FROM film_inventory ANTI JOIN film_rentals USING (inventory_id)"
)

CUSTOMERS_IN_MATCHING_CITIES = f"SELECT * FROM film_customers WHERE {_CITY_MATCHES}"

RENTALS_WITH_CITY_AND_CATEGORY = f"""
SELECT rental_id, city, category_name
FROM film_rentals
JOIN film_customers USING (customer_id)
JOIN film_inventory USING (inventory_id)
JOIN {_CATEGORIES} USING (film_id)"""

RENTAL_LENGTHS = (
    f"SELECT rental_id, customer_id, {_SECONDS} AS seconds FROM film_rentals"
)

RENTAL_TIME_PER_CUSTOMER = f"""
SELECT customer_id, sum({_SECONDS})::BIGINT AS seconds FROM film_rentals GROUP BY 1"""

RETURNS_PER_CUSTOMER = """
SELECT customer_id, count(return_date) AS returned, count(*) - count(return_date) AS still_out
FROM film_rentals GROUP BY 1"""

BUSIEST_CUSTOMERS = """
SELECT customer_id, count(*) AS rentals FROM film_rentals WHERE customer_id IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

PAYMENTS_BY_AMOUNT = (
    "SELECT * FROM film_payments ORDER BY amount DESC NULLS LAST, payment_id"
)

CASH_AMOUNTS = """
SELECT payment_id, amount, (round_even((amount * 10)::DOUBLE, 0) / 10)::DECIMAL(12, 1) AS rounded
FROM film_payments"""

PAYMENTS_MATCH_RENTALS = f"""
SELECT count(*) = 0 AS equal, count(*) AS differing_values FROM ({RECONCILE_PAYMENTS})"""

LARGEST_PAYMENT_AFTER_A_FREE_ONE = """
SELECT max(amount) AS amount
FROM (SELECT amount FROM film_payments QUALIFY lag(amount) OVER (ORDER BY payment_id) = 0)"""

RENTAL_FACTS = """
SELECT rental_id, customer_id, rental_date, return_date, film_id, title, city,
       coalesce(payments, 0) AS payments, paid
FROM film_rentals
LEFT JOIN film_inventory USING (inventory_id)
LEFT JOIN films USING (film_id)
LEFT JOIN film_customers USING (customer_id)
LEFT JOIN (SELECT rental_id, count(*) AS payments, sum(amount)::DECIMAL(22, 2) AS paid
           FROM film_payments GROUP BY 1) USING (rental_id)"""
