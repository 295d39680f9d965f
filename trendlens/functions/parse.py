"""Typing of the text fields: year.day.month dates and 64-bit counters.

Invalid texts become null, never an error, so one bad value cannot stop a job that
chooses to set it aside. Jobs that must fail on bad input test the null result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlens.functions.text import SPACE_CLASS, strip_line

# A trending date is written yy.dd.mm with the century 20 left out; day and month
# may have one digit ('21.3.5' is 2021-05-03). Only ASCII digits, nothing else.
_DATE_TEXT = r"^[0-9]{2}\.[0-9]{1,2}\.[0-9]{1,2}$"
# A counter is optional white space, an optional sign, ASCII digits, optional white
# space. Underscores, decimal points, exponents and non-ASCII digits are rejected.
_COUNTER_TEXT = rf"^{SPACE_CLASS}*[+-]?[0-9]+{SPACE_CLASS}*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text_is_valid(c: Column | str) -> Column:
    """True when '20' + text names a real calendar day as year.day.month."""
    return parse_trending_date(c).isNotNull()


def parse_trending_date(c: Column | str) -> Column:
    """The date that '20' + text names as year.day.month, else null.

    The shape is checked first, so '2021.14.11', '21.11.14' (month 14), '21.1.'
    and texts with spaces are null; try_to_date then rejects days that do not
    exist, such as '22.29.02'."""
    text = _col(c)
    parsed = F.try_to_date(F.concat(F.lit("20"), text), "yyyy.d.M")
    return F.when(text.rlike(_DATE_TEXT), parsed)


def counter_text_is_valid(c: Column | str) -> Column:
    """True when the text is a signed ASCII integer that fits 64 bits."""
    return parse_counter(c).isNotNull()


def parse_counter(c: Column | str) -> Column:
    """The 64-bit integer value of a counter text, else null (also on overflow)."""
    text = _col(c)
    digits = strip_line(text)
    return F.when(text.rlike(_COUNTER_TEXT), digits.try_cast("bigint"))
