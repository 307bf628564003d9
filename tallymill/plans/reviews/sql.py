"""DuckDB SQL equivalents of the review queries."""

from tallymill.plans.reviews.cleaning import REVIEW_COLUMNS

_MISSING_MARKERS = ("NA", "N/A", "None", "null")
_WHITESPACE = r"\p{Z}\t-\r\x1c-\x1f\x{85}"


def _fill_missing(column: str, markers: tuple[str, ...] = _MISSING_MARKERS) -> str:
    return f"if(coalesce({column}, '') IN {('', *markers)}, '-', {column})"


def _strip_symbols(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '[^\p{{L}}\p{{N}}[:punct:]{_WHITESPACE}]', '', 'g')"
    )


def _trim_whitespace(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')"
    return f"coalesce(nullif({trimmed}, ''), '-')"


def _number(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, '\d{{1,9}}'), try_cast({expr} AS INT), NULL)"


_TIME = r"""
    CASE WHEN regexp_full_match(posted_at, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
              AND posted_at NOT LIKE '0000%'
         THEN try(strptime(posted_at, '%Y-%m-%d %H:%M:%S')) END"""


def _build_cleaning_query(markers: tuple[str, ...]) -> str:
    columns = {name: _fill_missing(name, markers) for name in REVIEW_COLUMNS}
    columns |= {
        "content": _trim_whitespace(_strip_symbols(columns["content"])),
        "posted_at": _TIME,
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return f"SELECT {select_list} FROM app_reviews"


def documents(markers: tuple[str, ...]) -> str:
    """Build the query for cleaned, typed reviews, treating ``markers`` as missing values."""
    return f"SELECT * REPLACE ({_number('score')} AS score) FROM ({_build_cleaning_query(markers)})"


CLEANED = _build_cleaning_query(_MISSING_MARKERS)

DOCUMENTS = documents(_MISSING_MARKERS)

COMMENT_COUNTS = f"SELECT content AS _id, count(*) AS count FROM ({CLEANED}) GROUP BY 1"

TOP_COMMENTS = f"{COMMENT_COUNTS} ORDER BY 2 DESC, 1 LIMIT 5"

SHORT_COMMENTS = f"SELECT * FROM ({DOCUMENTS}) WHERE length(content) < 5"

DAILY_SCORE = f"""
SELECT date_trunc('day', posted_at)::TIMESTAMP AS date, avg(score) AS average_score
FROM ({DOCUMENTS}) GROUP BY 1 ORDER BY 1 NULLS FIRST"""

LATEST_VERSIONS = f"""
SELECT * FROM (SELECT review_id, {_TIME} AS posted_at, nullif(content, '') AS content,
                      nullif(score, '') AS score
               FROM app_reviews WHERE review_id <> '')
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY
    posted_at DESC NULLS LAST, content DESC NULLS LAST, score DESC NULLS LAST) = 1"""

RAW = "SELECT * FROM app_reviews"

FILLED = f"SELECT {_fill_missing('COLUMNS(*)')} FROM app_reviews"

TYPED_REVIEWS = f"""
SELECT * REPLACE ({_number("score")} AS score, {_number("thumbs_up")} AS thumbs_up,
                  {_TIME} AS posted_at)
FROM app_reviews"""

STRIPPED_TEXTS = (
    f"SELECT review_id, {_strip_symbols('content')} AS content FROM app_reviews"
)

TRIMMED_TEXTS = (
    f"SELECT review_id, {_trim_whitespace('content')} AS content FROM app_reviews"
)

TEXT_LENGTHS = "SELECT review_id, length(content)::INT AS code_points FROM app_reviews"

POSTING_TIMES = f"SELECT review_id, {_TIME} AS posted_at FROM app_reviews"

POSTING_DAYS = f"SELECT review_id, ({_TIME})::DATE::TIMESTAMP AS date FROM app_reviews"

SCORE_BY_VERSION = (
    f"SELECT app_version, avg(score) AS average_score FROM ({DOCUMENTS}) GROUP BY 1"
)
