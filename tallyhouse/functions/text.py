"""String comparison for business names. Case and trailing spaces are ignored; accents and leading spaces are not."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName


def name_key(name: ColumnOrName) -> Column:
    """Return the normalized key used to compare, group, join and sort names."""
    return F.lower(F.rtrim(name))


def name_matches(name: ColumnOrName, *candidates: str) -> Column:
    """Check whether ``name`` matches any of ``candidates``. Return null for a null name."""
    return name_key(name).isin([name_key(F.lit(candidate)) for candidate in candidates])


def is_blank(text: ColumnOrName) -> Column:
    """Check whether ``text`` is null, empty or only spaces."""
    return F.coalesce(F.rtrim(text) == "", F.lit(True))


def contains_text(text: ColumnOrName, part: str) -> Column:
    """Check whether ``text`` contains ``part``, ignoring case. ``part`` is a literal, not a pattern."""
    return F.lower(text).contains(F.lower(F.lit(part)))


def starts_with_text(text: ColumnOrName, prefix: str) -> Column:
    """Check whether ``text`` starts with ``prefix``, ignoring case. ``prefix`` is a literal, not a pattern."""
    return F.lower(text).startswith(F.lower(F.lit(prefix)))
