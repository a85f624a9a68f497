"""Date text from the source, and the calendar's attributes.

Agreed dates arrive as text. A text is a valid date when, without leading and
trailing blanks, it is four digits, a hyphen, one or two digits, a hyphen and
one or two digits, and names a real day of the Gregorian calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_text(text: str | Column) -> Column:
    """The date named by a valid date text; null for null or invalid text."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(t, "y-M-d"))


def is_invalid_date_text(text: str | Column) -> Column:
    """True for non-null text that is not a valid date."""
    return _col(text).isNotNull() & date_from_text(text).isNull()


def iso_weekday(d: str | Column) -> Column:
    """Day of the week, Monday 1 to Sunday 7."""
    return F.weekday(_col(d)) + 1


def day_name(d: str | Column, pad: bool = True) -> Column:
    """Full English day name, blank-padded to 9 characters unless ``pad`` is off."""
    name = F.date_format(_col(d), "EEEE")
    return F.rpad(name, 9, " ") if pad else name


def month_name(d: str | Column, pad: bool = True) -> Column:
    """Full English month name, blank-padded to 9 characters unless ``pad`` is off."""
    name = F.date_format(_col(d), "MMMM")
    return F.rpad(name, 9, " ") if pad else name
