"""Standard census queries. Categories are matched exactly, and shares are fractions of all rows."""

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import bin_label
from tallymill.functions.predicates import is_true, all_rows_match, not_in, share
from tallymill.operators.quantiles import describe
from tallymill.operators.summaries import Summary, summarise_together

# Values of the ``salary`` column.
HIGH_SALARY = ">50K"
LOW_SALARY = "<=50K"

# Values of the ``education`` column that count as higher education.
HIGHER_EDUCATION = (
    "Bachelors",
    "Prof-school",
    "Assoc-acdm",
    "Assoc-voc",
    "Masters",
    "Doctorate",
)

# Age group labels and bin edges. Upper bounds are inclusive.
AGE_GROUPS = ("young", "adult", "retiree")
AGE_BIN_EDGES = (16, 35, 70, 100)

HOME_COUNTRY = "United-States"


def is_high_earner() -> Column:
    """Return whether the person earns over 50K."""
    return F.col("salary") == HIGH_SALARY


def is_male() -> Column:
    """Return whether the person is male."""
    return F.col("sex") == "Male"


def is_married() -> Column:
    """Return whether the marital status is any of the married categories."""
    return F.col("marital_status").startswith("Married")


def age_group() -> Column:
    """Return the person's age group, or null if the age is out of range."""
    return bin_label("age", AGE_BIN_EDGES, AGE_GROUPS)


def is_young_and_above_min_hours(
    max_mean_age: float = 40, min_hours: int = 5
) -> Column:
    """Return whether a group's mean age is at most the limit and all work over ``min_hours``."""
    return is_true(F.avg("age") <= max_mean_age) & all_rows_match(
        F.col("hours_per_week") > min_hours
    )


def _mean_male_age() -> Column:
    return F.bround(F.avg(F.when(is_male(), F.col("age"))), 2)


def _country_share(country: str) -> Column:
    return F.bround(share(F.col("native_country") == country), 4)


def _count_high_earners(group: str) -> Column:
    return F.count_if(is_high_earner() & (age_group() == group))


def _top_age_group() -> Column:
    """Build an aggregate for the age group with the most high earners; ties go to the youngest."""
    counts = F.array(*map(_count_high_earners, AGE_GROUPS))
    argmax_index = F.array_position(counts, F.array_max(counts)).cast("int")
    return F.element_at(F.lit(list(AGE_GROUPS)), argmax_index)


def _group_keys(*columns: str) -> dict[str, Column]:
    return {name: F.col(name) for name in columns}


class CensusQuery:
    """Decorator that turns a ``Summary`` factory into a query that can run alone or share a scan."""

    def __init__(self, summary: Callable[..., Summary]):
        self.summary = summary
        update_wrapper(self, summary)

    def __call__(self, people: DataFrame, *args, **kwargs) -> DataFrame:
        return self.summary(*args, **kwargs).of(people)


@CensusQuery
def sex_counts() -> Summary:
    """Count people by sex, in descending order of count."""
    measures = {"count": F.count("*")}
    return Summary(
        _group_keys("sex"), measures, lambda df: df.orderBy(F.desc("count"), "sex")
    )


@CensusQuery
def mean_male_age() -> Summary:
    """Compute the mean age of men, rounded to two decimal places."""
    return Summary({}, {"mean_age": _mean_male_age()}, needs=is_male())


@CensusQuery
def country_share(country: str = HOME_COUNTRY) -> Summary:
    """Compute the share of people from ``country``, rounded to four decimal places."""
    return Summary({}, {"share": _country_share(country)})


@CensusQuery
def age_by_salary() -> Summary:
    """Compute the mean and sample standard deviation of age per salary class."""
    return Summary(
        _group_keys("salary"), {"mean": F.avg("age"), "std": F.stddev_samp("age")}
    )


@CensusQuery
def high_earners_without_degree() -> Summary:
    """Compute the count and share of high earners with no recorded higher education."""
    count = F.count_if(is_high_earner() & not_in("education", HIGHER_EDUCATION))
    fraction = F.try_divide(count, F.count_if(is_high_earner()))
    return Summary({}, {"count": count, "share": fraction}, needs=is_high_earner())


def age_summary(people: DataFrame) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of age per race and sex."""
    keys = ["race", "sex"]
    summary_df = describe(people.dropna(subset=keys), keys, "age").drop("missing")
    return summary_df.withColumns(
        {name: F.col(name).cast("double") for name in ("min", "max")}
    )


@CensusQuery
def income_by_marriage() -> Summary:
    """Compute the share of high earners among married men and among unmarried men."""
    keys = {"married": F.when(is_male(), is_married())}
    return Summary(keys, {"share": share(is_high_earner())}, needs=is_male())


@CensusQuery
def longest_week() -> Summary:
    """Compute max weekly hours, with the headcount and high-earner share at that max, in one scan."""
    hours_column = "hours_per_week"

    def select_max_hours(by_hours_df: DataFrame) -> DataFrame:
        return by_hours_df.agg(
            F.max(hours_column).alias("max_hours"),
            F.coalesce(F.max_by("people", hours_column), F.lit(0)).alias("people"),
            F.max_by("share", hours_column).alias("share"),
        )

    return Summary(
        _group_keys(hours_column),
        {"people": F.count("*"), "share": share(is_high_earner())},
        select_max_hours,
    )


@CensusQuery
def hours_by_country() -> Summary:
    """Compute mean weekly hours per country and salary class."""
    keys = {"country": F.col("native_country"), **_group_keys("salary")}
    return Summary(keys, {"mean_hours": F.avg("hours_per_week")})


def age_groups(people: DataFrame) -> DataFrame:
    """Return each person's age and age group, plus ``row_no`` if the column exists."""
    id_columns = [name for name in people.columns if name == "row_no"]
    return people.select(*id_columns, "age", age_group().alias("age_group"))


@CensusQuery
def high_earners_by_age_group() -> Summary:
    """Count high earners per age group, including empty groups; ``is_top`` flags the largest."""
    group_structs = [
        F.struct(
            F.lit(group).alias("age_group"),
            _count_high_earners(group).alias("count"),
            (_top_age_group() == group).alias("is_top"),
        )
        for group in AGE_GROUPS
    ]
    measures = {"rows": F.array(*group_structs)}
    return Summary(
        {}, measures, lambda df: df.select(F.inline("rows")), needs=is_high_earner()
    )


@CensusQuery
def occupations() -> Summary:
    """Count people per occupation; ``passes`` flags those meeting the age and hours criteria."""
    return Summary(
        _group_keys("occupation"),
        {"count": F.count("*"), "passes": is_young_and_above_min_hours()},
    )


@CensusQuery
def headline() -> Summary:
    """Compute the headline metrics as a single row."""
    is_asian_male = is_male() & (F.col("race") == "Asian-Pac-Islander")
    measures = {
        "people": F.count("*"),
        "men": F.count_if(is_male()),
        "women": F.count_if(F.col("sex") == "Female"),
        "mean_male_age": _mean_male_age(),
        "us_share": _country_share(HOME_COUNTRY),
        "high_earners": F.count_if(is_high_earner()),
        "max_asian_male_age": F.max(F.when(is_asian_male, F.col("age"))),
        "max_hours": F.max("hours_per_week"),
        "top_age_group": _top_age_group(),
    }
    return Summary({}, measures)


STANDARD_QUERIES = {
    "census_sex_counts": sex_counts,
    "census_mean_male_age": mean_male_age,
    "census_country_share": country_share,
    "census_age_by_salary": age_by_salary,
    "census_high_income_no_degree": high_earners_without_degree,
    "census_age_describe": age_summary,
    "census_income_by_marriage": income_by_marriage,
    "census_max_hours": longest_week,
    "census_hours_by_country": hours_by_country,
    "census_age_groups": age_groups,
    "census_high_income_by_age_group": high_earners_by_age_group,
    "census_occupation_filter": occupations,
}


def run_queries(
    people: DataFrame, queries: dict[str, Callable[[DataFrame], DataFrame]]
) -> dict[str, DataFrame]:
    """Return query results by name. All ``CensusQuery`` instances share at most two scans."""
    summaries = {
        name: query.summary()
        for name, query in queries.items()
        if isinstance(query, CensusQuery)
    }
    standalone_results = {
        name: query(people) for name, query in queries.items() if name not in summaries
    }
    return standalone_results | summarise_together(people, summaries)
