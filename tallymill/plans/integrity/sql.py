"""DuckDB SQL equivalents of the audit queries."""

from tallymill.plans.dormitory.sql import BIRTHDAY
from tallymill.plans.rentals.sql import TABLE_SIZES

PRIMARY_KEY_VIOLATIONS = """
SELECT table_name, key_value, if(key_value IS NULL, 'null', 'repeated') AS problem,
       count(*) AS row_count
FROM (SELECT 'dorm_rooms' AS table_name, id::VARCHAR AS key_value FROM dorm_rooms
      UNION ALL SELECT 'dorm_students', id::VARCHAR FROM dorm_students
      UNION ALL SELECT 'app_reviews', review_id FROM app_reviews)
GROUP BY 1, 2 HAVING key_value IS NULL OR count(*) > 1"""

COLUMN_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
               count(*) FILTER ({violation_predicate}) AS violations, count(*) AS checked FROM {table}"""
    for table, column, rule, violation_predicate in (
        ("dorm_rooms", "id", "not_null", "id IS NULL"),
        ("dorm_rooms", "name", "not_null", "name IS NULL"),
        ("dorm_rooms", "name", "max_length", "length(name) > 100"),
        ("dorm_students", "id", "not_null", "id IS NULL"),
        ("dorm_students", "name", "not_null", "name IS NULL"),
        ("dorm_students", "birthday", "not_null", "birthday IS NULL"),
        ("dorm_students", "sex", "not_null", "sex IS NULL"),
        ("dorm_students", "name", "max_length", "length(name) > 100"),
        ("dorm_students", "sex", "max_length", "length(sex) > 1"),
        (
            "dorm_students",
            "birthday",
            "type",
            f"birthday IS NOT NULL AND {BIRTHDAY} IS NULL",
        ),
    )
)

STUDENTS_WITH_INVALID_SEX = (
    "SELECT * FROM dorm_students WHERE sex <> 'M' AND sex <> 'F'"
)

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{child}.{foreign_key}' AS reference, c.{foreign_key} AS missing_id, count(*) AS row_count
        FROM {child} c ANTI JOIN {parent} p ON p.{parent_key} = c.{foreign_key}
        WHERE c.{foreign_key} IS NOT NULL GROUP BY 2"""
    for child, foreign_key, parent, parent_key in (
        ("dorm_students", "room", "dorm_rooms", "id"),
        ("film_cast", "film_id", "films", "film_id"),
        ("film_inventory", "film_id", "films", "film_id"),
        ("film_rentals", "inventory_id", "film_inventory", "inventory_id"),
        ("film_rentals", "customer_id", "film_customers", "customer_id"),
        ("film_payments", "rental_id", "film_rentals", "rental_id"),
    )
)

EXTRACT_DELIVERY_STATUS = f"""
SELECT name AS source, true AS found, true AS proceeds, row_count FROM ({TABLE_SIZES})"""

NULL_OR_DUPLICATE_STUDENT_IDS = """
SELECT id, count(*) AS row_count FROM dorm_students GROUP BY 1 HAVING count(id) <> 1"""

STUDENTS_IN_UNKNOWN_ROOMS = """
SELECT s.* FROM dorm_students s ANTI JOIN dorm_rooms r ON r.id = s.room WHERE room IS NOT NULL"""

RENTALS_WITH_NEGATIVE_DURATION = (
    "SELECT * FROM film_rentals WHERE return_date < rental_date"
)
