"""DuckDB SQL equivalents of the dormitory queries."""

BIRTHDAY = r"""
    CASE WHEN regexp_full_match(birthday,
                  '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
              AND birthday NOT LIKE '0000%'
         THEN try_cast(birthday AS TIMESTAMP) END"""

_AGE = """
    CASE WHEN birthday <= TIMESTAMP '2026-02-28 12:00:00'
         THEN 2026 - year(birthday) - (strftime(birthday, '%m%d%H%M%S%f') > '0228120000000000')::INT
         ELSE 2026 - year(birthday) + (strftime(birthday, '%m%d%H%M%S%f') < '0228120000000000')::INT
    END"""

_VALID = f"""
WITH rooms AS (
    SELECT id, name FROM dorm_rooms
    QUALIFY count(id) OVER (PARTITION BY id) = 1 AND length(name) <= 100),
students AS (
    SELECT * FROM (SELECT id, name, {BIRTHDAY} AS birthday, room AS room_id, sex
                   FROM dorm_students QUALIFY count(id) OVER (PARTITION BY id) = 1)
    WHERE length(name) <= 100 AND birthday IS NOT NULL AND sex IN ('M', 'F')
      AND (room_id IS NULL OR room_id IN (SELECT id FROM rooms))),
per_room AS (
    SELECT r.id, r.name, count(s.id) AS student_count, count(DISTINCT sex) AS sexes,
           avg(age) AS avg_age, max(age) - min(age) AS age_diff
    FROM rooms r LEFT JOIN (SELECT *, {_AGE} AS age FROM students) s ON s.room_id = r.id
    GROUP BY 1, 2)
"""

ROOM_COUNTS = f"{_VALID} SELECT id, name, student_count FROM per_room ORDER BY id"

YOUNGEST_ROOMS = f"""{_VALID}
SELECT id, name, avg_age FROM per_room WHERE student_count > 0 ORDER BY avg_age, id LIMIT 5"""

AGE_GAPS = f"{_VALID} SELECT id, name, age_diff FROM per_room WHERE student_count > 0"

WIDEST_AGE_GAPS = f"{AGE_GAPS} ORDER BY age_diff DESC, id LIMIT 5"

MIXED_ROOMS = f"{_VALID} SELECT id, name FROM per_room WHERE sexes > 1"

VALID_ROOMS = f"{_VALID} SELECT * FROM rooms"

VALID_STUDENTS = f"{_VALID} SELECT * FROM students"

STUDENT_AGES = f"{_VALID} SELECT id, birthday, {_AGE} AS age FROM students"

ROSTER = f"""{_VALID}
SELECT s.*, r.name AS room_name FROM students s LEFT JOIN rooms r ON r.id = s.room_id"""

REPORT_ITEMS = f"""{_VALID}
SELECT 'rooms_with_counts' AS section, row_number() OVER (ORDER BY id) AS position, name,
       student_count::DOUBLE AS value
FROM per_room
UNION ALL
SELECT 'smallest_avg_age', row_number() OVER (ORDER BY avg_age, id) AS place, name, avg_age
FROM per_room WHERE student_count > 0 QUALIFY place <= 5
UNION ALL
SELECT 'largest_age_diff', row_number() OVER (ORDER BY age_diff DESC, id) AS place, name, age_diff
FROM per_room WHERE student_count > 0 QUALIFY place <= 5
UNION ALL
SELECT 'mixed_sex_rooms', row_number() OVER (ORDER BY id), name, NULL
FROM per_room WHERE sexes > 1"""
