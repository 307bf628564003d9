"""Column expressions that use only Spark built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
