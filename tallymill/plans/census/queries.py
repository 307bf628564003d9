"""Census queries over the ``census_people`` Parquet table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.census import analysis, answers
from tallymill.sources.tables import read_table

PREVIEW_ROWS = 5


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the census table, which has one row per person."""
    return read_table(spark, data_dir, "census_people")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` rows in source file order."""
    return read_people(spark, data_dir).orderBy("row_no").limit(PREVIEW_ROWS)


def sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by sex."""
    return answers.sex_counts(read_people(spark, data_dir))


def mean_male_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean age of men."""
    return answers.mean_male_age(read_people(spark, data_dir))


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of people from the United States."""
    return answers.country_share(read_people(spark, data_dir))


def age_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and sample standard deviation of age per salary class."""
    return answers.age_by_salary(read_people(spark, data_dir))


def high_earners_without_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of high earners with no recorded higher education."""
    return answers.high_earners_without_degree(read_people(spark, data_dir))


def age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics of age per race and sex."""
    return answers.age_summary(read_people(spark, data_dir))


def income_by_marriage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of high earners among married men and among unmarried men."""
    return answers.income_by_marriage(read_people(spark, data_dir))


def max_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum weekly hours, with the headcount and high-earner share at that maximum."""
    return answers.longest_week(read_people(spark, data_dir))


def hours_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean weekly hours per country and salary class."""
    return answers.hours_by_country(read_people(spark, data_dir))


def age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's age group."""
    return answers.age_groups(read_people(spark, data_dir))


def high_earners_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high earners per age group."""
    return answers.high_earners_by_age_group(read_people(spark, data_dir))


def occupation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occupation's headcount and whether it meets the mean age and hours criteria."""
    return answers.occupations(read_people(spark, data_dir))


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of high earners and the weighted median age per country."""
    return analysis.country_profile(read_people(spark, data_dir))


def sampling_weight_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of the sampling weight per country and salary class."""
    return analysis.sampling_weight_quartiles(read_people(spark, data_dir))


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people into six segments by age, education and weekly hours."""
    return analysis.segment_people(read_people(spark, data_dir))


def income_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's probability of earning over 50K, holding out 20% from training."""
    return analysis.predict_income_probabilities(read_people(spark, data_dir)).rows
