"""Reader for numeric values in headerless delimited text files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"(?i)\A\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*\z"


def read_numbers(
    spark: SparkSession, path: str, delimiter: str = ",", long_lines: bool = False
) -> DataFrame:
    """Read every field of every line into a single double column, ``value``.

    Blank lines and whitespace around fields are ignored. A non-numeric field fails the query,
    since skipping it would silently change the sample. Files are split across tasks at line
    endings, or at delimiters with ``long_lines``, so even one very long line is read in parallel.
    """
    if long_lines:
        chunks = spark.read.text(path, lineSep=delimiter)
        split_pattern = r"(?<=\S)\s*[\r\n]\s*(?=\S)"
    else:
        chunks = spark.read.text(path).where(F.col("value").rlike(r"\S"))
        split_pattern = re.escape(delimiter)
    field = F.col("field")
    parse_error = F.raise_error(F.concat(F.lit("Not a number: '"), field, F.lit("'")))
    value = F.when(field.rlike(_NUMBER_PATTERN), field.cast("double")).otherwise(
        parse_error
    )
    fields = chunks.select(F.explode(F.split("value", split_pattern)).alias("field"))
    return fields.select(value.alias("value"))
