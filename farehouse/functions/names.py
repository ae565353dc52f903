"""Escaping for column names from source files, which may contain dots, spaces or backticks."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Return the name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_identifier(name))
