"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "\n",
    "a",
    "a ",
    "  two  spaces   and more    ",
    "tab\tand\r\nline\n\n \nend\n",
    "no break   em space 　 \x1c\x85",
    "▁marker ▁ inside▁▁ and last▁",
    "<s> </s> <unk> <0x41> <|endoftext|>  <|endoftext|>x",
    "it's we'll ' s 'd 123 4.5 !!",
    "nul\x00byte � ﻿",
    "Éé İı ß ﬁ é 漢字 😀😀 \U0010ffff",
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "value",
    "name",
    "position",
    "count",
    "hash",
    "kept",
    "n_words",
    "n_lines",
    "stratum",
    "slot",
    "ids",
    "score",
    "digest",
    "payload",
    "repeat",
    "with.dot",
)


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` records, adding conflicting columns."""
    docs = make_df(spark, "doc_id long, text string, lang string", records)
    return docs.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words from ``alphabet``. Texts with the same seed share a prefix."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate whitespace-heavy random strings from fragments of the edge-case texts."""
    rng = random.Random(1)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:]),
        *" " * 40,
        "<|endoftext|>",
        "the",
        " word",
        "'ll",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]
