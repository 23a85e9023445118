"""Text normalisation. Only leading and trailing spaces are trimmed; tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import initcap, lower, trim, upper

from tillroll.defaults import EMAIL_PATTERN


def title_case(text: Column | str) -> Column:
    """Trim, then capitalise the first character of each space-separated word and lowercase the rest."""
    return initcap(trim(text))


def upper_case(text: Column | str) -> Column:
    return upper(trim(text))


def lower_case(text: Column | str) -> Column:
    return lower(trim(text))


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to the whole value. Avoids ``$``, which would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def is_email(text: Column) -> Column:
    return text.rlike(anchor_pattern(EMAIL_PATTERN))
