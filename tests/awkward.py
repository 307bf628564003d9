"""Edge-case tables sampled from value pools. All names and corrupt values are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal

# 2024-03-10 10:00:00 UTC, the start of DST in the test session's time zone.
DST_TRANSITION_EPOCH = 1710064800

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "NA",
    "null",
    "plain",
    " outer spaces ",
    'say "so", twice ""',
    "ends in a backslash\\",
    "two\nlines\r\nand\ra return",
    "<b>&amp; 100%s {0}</b>",
    "#hash\x01_x0041_",
    "\U0001d41a astral",
    "\uff5e wide",
)


def _fill_random_columns(
    rng: random.Random, base_rows: Iterable[dict], **pools: Sequence
) -> list[dict]:
    """Fill each row's missing columns with a random value from that column's pool."""
    return [
        {name: rng.choice(pool) for name, pool in pools.items()} | row
        for row in base_rows
    ]


def _make_key_rows(key_column: str, count: int, step: int = 1) -> list[dict]:
    return [{key_column: i * step} for i in range(count)]


def _generate_logs(rng: random.Random) -> list[dict]:
    epochs = [
        DST_TRANSITION_EPOCH + offset
        for offset in (-1, 0, 1, 59, 60, 3599, 3600, 10800, 86400)
    ]
    dates = [
        f"{epoch}{fraction}"
        for epoch in epochs
        for fraction in ("", ".5", ".000001", ".9999999")
    ]
    dates += [
        None,
        "",
        "0",
        "9999999999.9",
        "1710064800000",
        "1e9",
        "-5",
        " 17",
        "17.",
        "17\n",
    ]
    sdk_dates = [
        "3/10/2024 2:30:00",
        "03/10/2024 02:30:59 AM",
        "3/10/2024 2:30:1 SA",
    ] * 3
    sdk_dates += [
        f"11/3/2024 {hour}:5:0 {suffix}"
        for hour in (1, 12)
        for suffix in ("PG", "CH", "PTG")
    ]
    sdk_dates += [
        None,
        "",
        "2/30/2024 1:00:00",
        "1/1/2024 15:04:05 PM",
        "1/1/2024 24:00:00",
    ]
    sdk_dates += ["12/31/1969 23:59:30"] * 3
    rows = _fill_random_columns(
        rng,
        _make_key_rows("line_no", 900, step=10**10),
        date=dates,
        sdk_date=sdk_dates,
        severity=["Error"] * 8
        + ["Warning", "Warning", "Exception", "error", "Error ", None],
        bundle_id=["hot"] * 4 + ["it's 100%", 'a,"b"\nc', " hot", "", None],
        error_code=["007", "7", "", None],
        error_message=EDGE_CASE_TEXTS,
        session_id=["s1", "s1", "s2", "S2", "", None],
        appv=["1.1", "1.10", "", None],
        model=["m", "m", "", None],
        sdkv=["4.7", "4.7", ""],
        country_code=["NA", "NA", ""],
        test_mode=["True", "False", None],
        adv_id=["a", "b", "", None, "00000000-0000-0000-0000-000000000000"],
    )
    return rows + [
        row | {"line_no": row["line_no"] * 2 + 1, "gdpr": ""} for row in rows[::7]
    ]


def _generate_reviews(rng: random.Random) -> list[dict]:
    texts = [*EDGE_CASE_TEXTS, "\U0001f44d", "NA\U0001f44d", "\U0001d41a" * 4]
    texts += ["\xa0ok\u3000", "e\u0301t\xe9\u2019"]
    timestamps = ["2024-03-10 02:30:00", "2024-3-10 2:30:0"]
    timestamps += ["2024-03-09 23:59:59", "1969-12-31 23:59:59"]
    timestamps += [
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "2023-02-29 00:00:00",
        "2024-03-10",
        "",
    ]
    rows = _fill_random_columns(
        rng,
        [{}] * 200,
        review_id=["a0", "a1", "b7", "B7", "c9", "NA", "", None],
        user_name=EDGE_CASE_TEXTS,
        content=texts,
        score=[
            "1",
            "5",
            "0",
            "05",
            "9" * 9,
            "1" * 10,
            "-1",
            " 5",
            "5\n",
            "\u0665",
            "",
            None,
        ],
        thumbs_up=["3", "N/A", None],
        app_version=["1.0", "None", None],
        posted_at=[*timestamps, "2024-03-10 24:00:00", "2024-03-10T02:30:00", None],
        reply_content=EDGE_CASE_TEXTS,
    )
    return [*rows, *rows[:10], {}]


def _generate_census(rng: random.Random) -> list[dict]:
    rows = _fill_random_columns(
        rng,
        _make_key_rows("row_no", 300, step=3),
        age=[None, 15, 16, 35, 36, 70, 71, 100, 101],
        fnlwgt=[None, -5, 0, 1, 2, 2**31 - 1],
        education=["Masters", "masters", "?", None],
        education_num=[None, 1, 9],
        marital_status=["Married-apart", "married", " Married", None],
        occupation=["a", "b", "?", None],
        race=["Asian-Pac-Islander", "other", None],
        sex=["Male", "Male", "Female", "male ", None],
        capital_gain=[None, -1, 0, 99999],
        hours_per_week=[None, 5, 6, 40, 99],
        native_country=["United-States", "United-States", "NA", "?", None],
        salary=[">50K", "<=50K", ">50K.", None],
    )
    null_age_row = {
        "race": "r",
        "sex": "s",
        "salary": "x",
        "native_country": "c",
        "occupation": "o",
    }
    singleton_row = {
        "race": "q",
        "sex": "s",
        "occupation": "young",
        "native_country": "d",
        "age": 40,
    }
    return [
        *rows,
        {"row_no": -1, **null_age_row},
        {"row_no": -5, "hours_per_week": 6, **singleton_row},
    ]


def _generate_dormitory_tables(rng: random.Random) -> dict[str, list[dict]]:
    names = [*EDGE_CASE_TEXTS, "\U0001d41a" * 100, "x" * 100 + " "]
    rooms = [{"id": room_id, "name": name} for room_id, name in enumerate(names)]
    rooms += [{"id": 50, "name": "twice"}] * 2 + [
        {"name": "no id"},
        {"id": 2**40, "name": "empty"},
    ]
    birthdays = ["2000-02-29", "2000-02-28T12:00:00", "2000-02-28 12:00:00.000001"]
    birthdays += ["2024-03-10T02:30:00"]
    birthdays += [
        "2028-02-29",
        "2027-02-28T11:59:59.5",
        "1582-10-20",
        "1900-01-01T00:00:00.000000",
    ]
    invalid_birthdays = ["2001-02-29", "2000-1-1", "", None]
    invalid_birthdays += ["2000-01-01T00:00:00.1234567", "2000-01-01T24:00:00"]
    students = _fill_random_columns(
        rng,
        [*_make_key_rows("id", 400), {"id": 7}, {"id": None}, {"id": None}],
        name=names,
        birthday=birthdays * 3 + invalid_birthdays,
        room=[*range(len(names)), 5, 5, 5, 50, 99, None],
        sex=["M", "F"] * 8 + ["m", "M ", "", None],
    )
    return {"dorm_rooms": rooms, "dorm_students": [*students, students[20]]}


def _generate_rental_tables(rng: random.Random) -> dict[str, list[dict]]:
    foreign_keys = [*range(14), 1, 1, 1, 99, None]
    timestamps = [None, datetime(1969, 12, 31, 23, 59, 59, 500000)]
    timestamps += [datetime(2023, 11, 5, 1, 30, 0, 900000)]
    timestamps += [
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 3, 10, 2, 30, 0, 100000),
    ]
    categories = [
        None,
        [],
        [None],
        ["Children"],
        ["Children"] * 2,
        ["children", "b"],
        ["b", ""],
    ]
    film_actor_pairs = sorted(
        {(rng.randrange(20), rng.randrange(40)) for _ in range(50)}
    )
    return {
        "films": _fill_random_columns(
            rng,
            _make_key_rows("film_id", 18),
            title=EDGE_CASE_TEXTS,
            categories=categories,
        ),
        "film_cast": _fill_random_columns(
            rng,
            [
                {"film_id": film_id, "actor_id": actor_id}
                for film_id, actor_id in film_actor_pairs
            ],
            first_name=["A", "a", "A B", "\U0001d41a", "\uff5e", None],
            last_name=["C", "B C", "", None],
        ),
        "film_inventory": _fill_random_columns(
            rng, _make_key_rows("inventory_id", 20), film_id=foreign_keys
        ),
        "film_customers": _fill_random_columns(
            rng,
            _make_key_rows("customer_id", 16),
            city=["Alt", "alt", "b-c", "b\u2013c", "\xc5", "", None],
            active=[0, 1, 2, None],
        ),
        "film_rentals": _fill_random_columns(
            rng,
            _make_key_rows("rental_id", 200),
            inventory_id=foreign_keys,
            customer_id=foreign_keys,
            rental_date=timestamps,
            return_date=timestamps,
        ),
        "film_payments": _fill_random_columns(
            rng,
            _make_key_rows("payment_id", 300),
            rental_id=[*range(100), *[3] * 50, 999, None],
            amount=[None, *map(Decimal, ("0", "0.25", "-0.35", "9999999999.99"))],
            payment_date=timestamps,
        ),
    }


def _generate_matrices(rng: random.Random) -> list[dict]:
    cells = [[], [0], [0, 0], [None], [None, 0], [5, None, 5]]
    cells += [[3, 1, 0], [0, 1, 3], [4, 8, 7, 4], [-2, -2]]
    heights_and_steps = [(1, 1), (4, 1), (4, 1), (60, 3000), (40, 2**33)] * 3
    key_rows = [
        {"matrix_id": matrix_id, "row_pos": position * step}
        for matrix_id, (height, step) in enumerate(heights_and_steps)
        for position in range(height)
    ]
    rows = _fill_random_columns(rng, key_rows, cells=cells)
    rows += [
        {"matrix_id": -1, "row_pos": row_pos, "cells": [-(2**62)] * 3}
        for row_pos in range(3)
    ]
    rows += [{"matrix_id": -2, "row_pos": 0, "cells": []}]
    return rng.sample(rows, len(rows))


def _generate_embeddings(rng: random.Random) -> list[dict]:
    vectors = [[rng.choice([0.0, 1.0, 1e6]) for _ in range(64)] for _ in range(25)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        *([0.5] * 63 + [x] for x in (None, math.nan, -math.inf)),
    ]
    labels = [1, 1, 2, -3, None]
    return _fill_random_columns(
        rng,
        _make_key_rows("vec_id", 70),
        embedding=vectors + invalid_vectors,
        label=labels,
    )


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows for every table, keyed by table name."""
    rng = random.Random(11)
    event_values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        3.0,
        5.5,
        8.0,
        60.0,
        60.0,
        1e-7,
        1.25e12,
    ]
    return {
        "app_logs": _generate_logs(rng),
        "app_reviews": _generate_reviews(rng),
        "census_people": _generate_census(rng),
        **_generate_dormitory_tables(rng),
        **_generate_rental_tables(rng),
        "matrix_rows": _generate_matrices(rng),
        "embeddings": _generate_embeddings(rng),
        "events": _fill_random_columns(
            rng,
            _make_key_rows("event_id", 90),
            value=event_values,
            event_type=["a", "b", None],
        ),
    }
