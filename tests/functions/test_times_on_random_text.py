"""Fuzz the timestamp parsers against Python reference implementations using synthetic typos."""

import random
import re
from datetime import datetime, timedelta

import pytest

from tallymill.functions import times
from tests.support import evaluate

TYPO_CHARACTERS = "0011223456789  ..::--//TZ+AMP\n\u0665"


def datetime_or_none(*fields) -> datetime | None:
    try:
        return datetime(*(int(field or 0) for field in fields))
    except ValueError:
        return None


def epoch(text: str) -> datetime | None:
    if not (match := re.fullmatch(r"(\d{1,10})(?:\.(\d+))?", text, re.ASCII)):
        return None
    micros = int((match[2] or "").ljust(6, "0")[:6])
    return datetime(1970, 1, 1) + timedelta(seconds=int(match[1]), microseconds=micros)


def plain(text: str) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)", text, re.ASCII
    )
    return match and datetime_or_none(*match.groups())


def iso(text: str) -> datetime | None:
    pattern = r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?)?"
    match = re.fullmatch(pattern, text, re.ASCII)
    return match and datetime_or_none(
        *match.groups()[:6], (match[7] or "").ljust(6, "0")
    )


def mixed(text: str) -> datetime | None:
    pattern = (
        r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d?):(\d\d?)(?: (AM|PG|SA)| (PM|CH|PTG))?"
    )
    if not (match := re.fullmatch(pattern, text, re.ASCII)):
        return None
    month, day, year, hour, minute, second, am_suffix, pm_suffix = match.groups()
    if am_suffix or pm_suffix:
        if not 1 <= int(hour) <= 12:
            return None
        hour = int(hour) % 12 + (12 if pm_suffix else 0)
    return datetime_or_none(year, month, day, hour, minute, second)


def generate_typos(examples: list[str], count: int = 20_000) -> list[str]:
    rng, texts = random.Random(6), []
    for text in rng.choices(examples, k=count):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *TYPO_CHARACTERS])
            text = (
                text[:position]
                + replacement
                + text[position + rng.choice([0, 1, 1, 1]) :]
            )
        texts.append(text)
    return texts


@pytest.mark.parametrize(
    ("parser", "in_python", "examples"),
    [
        (times.parse_epoch, epoch, ["1709020848", "1709020848.1234567", "0.5"]),
        (times.parse_timestamp, plain, ["2024-02-29 23:59:50", "1000-1-1 0:0:0"]),
        (times.parse_iso_wall_clock, iso, ["2000-02-29", "1582-10-10T20:00:00.123456"]),
        (
            times.parse_mixed_clock,
            mixed,
            ["2/29/2000 20:0:00", "12/31/2023 12:12:12 SA", "1/12/2024 11:59:50 PM"],
        ),
    ],
)
def test_parser_matches_python_reference(spark, parser, in_python, examples):
    texts = generate_typos(examples)
    parsed = evaluate(spark, parser, "string", texts)
    assert {
        text: actual for text, actual in zip(texts, parsed) if actual != in_python(text)
    } == {}
    assert len(set(parsed)) > 200 and None in parsed
