"""Parsing of the loader's text fields into typed columns.

All parsing is done with built-in expressions so it stays inside whole-stage
code generation; bad text becomes NULL instead of failing the job. Levels and labels
are cut out of the text and dates are read in ISO order, since arrays and date formats
would take most of the time of staging.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with one or two digit month and day and a four digit year.
MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Separator between the numeric level and the label of priority and severity.
LEVEL_LABEL_SEPARATOR = " - "

# Length of a substring that reaches to the end of any text.
MAX_LENGTH = 2147483647

# A new word starts after these characters when names are capitalised.
WORD_BREAK_AFTER = r"(?<=[-_ ])"


def parse_month_day_year(text: Column) -> Column:
    """Parse ``M/d/yyyy`` text; any other text (ISO, 2-digit year, 2/30) is NULL."""
    month_day, year = F.substring_index(text, "/", 2), F.substring_index(text, "/", -1)
    iso = F.concat(year, F.lit("-"), F.replace(month_day, F.lit("/"), F.lit("-")))
    return F.when(text.rlike(MONTH_DAY_YEAR), iso.try_cast("date"))


def level_text(text: Column) -> Column:
    """The text before the first ``' - '``, or the whole text without one."""
    return F.substring_index(text, LEVEL_LABEL_SEPARATOR, 1)


def level_value(text: Column) -> Column:
    """The level as an int, NULL when the level text is not an integer."""
    return level_text(text).try_cast("int")


def label_value(text: Column) -> Column:
    """The label after the first ``' - '`` (up to any next one), spaces trimmed; '' without one."""
    after_level = F.length(level_text(text)) + len(LEVEL_LABEL_SEPARATOR) + 1
    return F.trim(F.substring_index(F.substring(text, after_level, MAX_LENGTH), LEVEL_LABEL_SEPARATOR, 1))


def level_is_valid(text: Column, bound: int = 9) -> Column:
    """True when the level part is an integer within ``[-bound, bound]``.

    Written so the level is parsed once per row (no separate NULL test).
    """
    return F.coalesce(level_value(text).between(-bound, bound), F.lit(False))


def capitalize_words(text: Column) -> Column:
    """Lower-case, then upper-case the first character and each one after '-', '_' or ' '.

    An apostrophe does not start a word, so ``o'brien`` becomes ``O'brien``.
    """
    pieces = F.split(F.lower(text), WORD_BREAK_AFTER, -1)
    capitalised = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, MAX_LENGTH)),
    )
    return F.array_join(capitalised, "")


def email_local_part(email: Column) -> Column:
    """Text before the first '@'."""
    return F.split_part(email, F.lit("@"), F.lit(1))


def names_from_email(email: Column) -> dict[str, Column]:
    """First, last and full name from ``first.last@domain``.

    Later dot-separated tokens are dropped; with no dot the last name is empty
    and the full name keeps a trailing space.
    """
    local = email_local_part(email)
    first = capitalize_words(F.split_part(local, F.lit("."), F.lit(1)))
    last = capitalize_words(F.split_part(local, F.lit("."), F.lit(2)))
    return {
        "first_name": first,
        "last_name": last,
        "full_name": F.concat(first, F.lit(" "), last),
    }
