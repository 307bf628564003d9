"""DuckDB reference SQL for the census queries."""

_HIGH_SHARE = "count(*) FILTER (salary = '>50K') / nullif(count(*), 0)"

_AGE_GROUP = """
    CASE WHEN age BETWEEN 16 AND 35 THEN 'young' WHEN age BETWEEN 36 AND 70 THEN 'adult'
         WHEN age BETWEEN 71 AND 100 THEN 'retiree' END"""

_NO_DEGREE = """
    coalesce(education, '') NOT IN
    ('Bachelors', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', 'Masters', 'Doctorate')"""

PREVIEW = "SELECT * FROM census_people ORDER BY row_no LIMIT 5"

SEX_COUNTS = """
SELECT sex, count(*) AS count FROM census_people WHERE sex IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1"""

MEAN_MALE_AGE = """
SELECT round_even(100 * sum(age) / count(age), 0) / 100 AS mean_age
FROM census_people WHERE sex = 'Male'"""

COUNTRY_SHARE = """
SELECT round_even(10000 * count(*) FILTER (native_country = 'United-States')
                  / nullif(count(*), 0), 0) / 10000 AS share
FROM census_people"""

AGE_BY_SALARY = """
SELECT salary, avg(age) AS mean, stddev_samp(age) AS std
FROM census_people WHERE salary IS NOT NULL GROUP BY 1"""

HIGH_EARNERS_WITHOUT_DEGREE = f"""
SELECT count(*) FILTER ({_NO_DEGREE}) AS count, avg(({_NO_DEGREE})::INT) AS share
FROM census_people WHERE salary = '>50K'"""

AGE_SUMMARY = """
SELECT race, sex, count(age) AS count, avg(age) AS mean, stddev_samp(age) AS std,
       min(age)::DOUBLE AS min, quantile_cont(age, 0.25) AS p25, quantile_cont(age, 0.5) AS p50,
       quantile_cont(age, 0.75) AS p75, max(age)::DOUBLE AS max
FROM census_people WHERE race IS NOT NULL AND sex IS NOT NULL GROUP BY 1, 2"""

INCOME_BY_MARRIAGE = f"""
SELECT marital_status LIKE 'Married%' AS married, {_HIGH_SHARE} AS share
FROM census_people WHERE sex = 'Male' AND marital_status IS NOT NULL GROUP BY 1"""

LONGEST_WEEK = f"""
SELECT max(hours_per_week) AS max_hours, count(*) AS people, {_HIGH_SHARE} AS share
FROM census_people WHERE hours_per_week = (SELECT max(hours_per_week) FROM census_people)"""

HOURS_BY_COUNTRY = """
SELECT native_country AS country, salary, avg(hours_per_week) AS mean_hours
FROM census_people WHERE native_country IS NOT NULL AND salary IS NOT NULL GROUP BY 1, 2"""

AGE_GROUPS = f"SELECT row_no, age, {_AGE_GROUP} AS age_group FROM census_people"

HIGH_EARNERS_BY_AGE_GROUP = f"""
SELECT age_group, count(row_no) AS count,
       row_number() OVER (ORDER BY count(row_no) DESC, seniority) = 1 AS is_top
FROM (VALUES ('young', 1), ('adult', 2), ('retiree', 3)) g(age_group, seniority)
LEFT JOIN (SELECT row_no, {_AGE_GROUP} AS age_group FROM census_people WHERE salary = '>50K')
    USING (age_group)
GROUP BY age_group, seniority"""

OCCUPATIONS = """
SELECT occupation, count(*) AS count,
       coalesce(avg(age) <= 40, false) AND min(coalesce(hours_per_week, 0)) > 5 AS passes
FROM census_people WHERE occupation IS NOT NULL GROUP BY 1"""

HEADLINE = f"""
SELECT count(*) AS people, count(*) FILTER (sex = 'Male') AS men,
       count(*) FILTER (sex = 'Female') AS women, ({MEAN_MALE_AGE}) AS mean_male_age,
       ({COUNTRY_SHARE}) AS us_share, count(*) FILTER (salary = '>50K') AS high_earners,
       max(age) FILTER (sex = 'Male' AND race = 'Asian-Pac-Islander') AS max_asian_male_age,
       max(hours_per_week) AS max_hours,
       (SELECT age_group FROM ({HIGH_EARNERS_BY_AGE_GROUP}) WHERE is_top) AS top_age_group
FROM census_people"""

COUNTRY_PROFILE = f"""
SELECT native_country AS country, {_HIGH_SHARE} AS share,
       min(age) FILTER (weight IS NOT NULL AND 2 * up_to >= total) AS weighted_median_age
FROM (SELECT *, if(age IS NOT NULL AND fnlwgt > 0, fnlwgt, NULL) AS weight,
             sum(weight) OVER (PARTITION BY native_country ORDER BY age) AS up_to,
             sum(weight) OVER (PARTITION BY native_country) AS total
      FROM census_people WHERE native_country IS NOT NULL)
GROUP BY 1"""

PEOPLE_WITHOUT_DEGREE = (
    f"SELECT row_no, education, salary FROM census_people WHERE {_NO_DEGREE}"
)

MARRIAGE_FLAGS = """
SELECT row_no, marital_status, marital_status LIKE 'Married%' AS married FROM census_people"""

PEOPLE_WORKING_LONGEST = """
SELECT * FROM census_people QUALIFY hours_per_week = max(hours_per_week) OVER ()"""

WEEK_KINDS = """
SELECT row_no, hours_per_week,
       CASE WHEN hours_per_week BETWEEN 1 AND 34 THEN 'part-time'
            WHEN hours_per_week BETWEEN 35 AND 40 THEN 'full-time'
            WHEN hours_per_week BETWEEN 41 AND 168 THEN 'overtime' END AS week_kind
FROM census_people"""

DISTINCT_PROFILES = "SELECT DISTINCT * EXCLUDE (row_no) FROM census_people"

HOURS_BY_OCCUPATION = """
SELECT occupation, avg(hours_per_week) AS mean, stddev_samp(hours_per_week) AS std
FROM census_people WHERE occupation IS NOT NULL GROUP BY 1"""

COMMONEST_OCCUPATIONS = """
SELECT native_country, occupation, count(*) AS count
FROM census_people WHERE native_country IS NOT NULL AND occupation IS NOT NULL GROUP BY 1, 2
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY native_country)"""

YOUNG_AND_BUSY_GROUPS = """
SELECT native_country, occupation
FROM census_people WHERE native_country IS NOT NULL AND occupation IS NOT NULL GROUP BY 1, 2
HAVING avg(age) <= 40 AND min(coalesce(hours_per_week, 0)) > 5"""

TYPICAL_CAPITAL_GAINS = """
SELECT occupation, geomean(if(capital_gain > 0, capital_gain, NULL)) AS typical_gain
FROM census_people WHERE occupation IS NOT NULL GROUP BY 1"""
