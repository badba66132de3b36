"""Helpers for column names that come from data, such as CSV headers."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with the literal name ``name``, even if it contains dots."""
    return col(quote_identifier(name))


def reserve_unique_name(name: str, used_names: set[str]) -> str:
    """Append underscores until ``name`` is unique, ignoring case, and add its lowercase form to ``used_names``."""
    while not name or name.lower() in used_names:
        name += "_"
    used_names.add(name.lower())
    return name
