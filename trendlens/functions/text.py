"""Text expressions: line stripping and splitting, pipe tests, report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a landed line: the set Python's str.strip()
# removes, i.e. ASCII white space, the information separators \x1c-\x1f and the
# Unicode space characters.
SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression class.
SPACE_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(c: Column | str) -> Column:
    """Remove white space and \\x1c-\\x1f from both ends; inner text is untouched.
    A character-set trim, no regular expression."""
    return F.btrim(_col(c), F.lit(SPACE_CHARS))


def split_fields(c: Column | str) -> Column:
    """Split on every comma. Quotes mean nothing, empty (also trailing) fields count,
    and an empty text gives one empty field."""
    return F.split(_col(c), ",", -1)


def line_field(stripped: Column | str, i: int) -> Column:
    """The i-th comma-separated field (0-based) of a text known to have more than i
    fields, cut out without splitting the whole text into an array."""
    return F.substring_index(F.substring_index(_col(stripped), ",", i + 1), ",", -1)


def field(fields: Column | str, i: int) -> Column:
    """The i-th field (0-based), or null when the list is shorter."""
    return F.get(_col(fields), i)


def has_pipe(c: Column | str) -> Column:
    """True when the text holds '|'; a null text holds none."""
    return F.coalesce(F.instr(_col(c), "|") > 0, F.lit(False))


def two_decimals(c: Column | str) -> Column:
    """Round a double to two decimals from its exact binary value, ties to even,
    always printing two digits after the point (1.125 -> '1.12')."""
    return F.call_function("format_number", _col(c), F.lit("0.00"))


def _quoted(c: Column) -> Column:
    # Backslash first, so the escapes added afterwards are not doubled.
    escaped = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for raw, code in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(code))
    use_double = F.contains(c, F.lit("'")) & ~F.contains(c, F.lit('"'))
    return (
        F.when(use_double, F.concat(F.lit('"'), escaped, F.lit('"')))
        .otherwise(F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'")))
    )


def quoted_text(c: Column | str) -> Column:
    """A string value as Python's repr writes it: single quotes, or double quotes
    when the text holds a single quote and no double quote; backslash, the enclosing
    quote, tab, newline and carriage return escaped; other characters unchanged."""
    return _quoted(_col(c))


def python_tuple_text(*items: tuple[Column | str, bool]) -> Column:
    """Render a row as Python tuple text, e.g. ('up', 90, 'Music', 'US').

    Each item is (column, is_text): texts are quoted as by quoted_text, other
    values are cast to string as they are."""
    rendered = [quoted_text(c) if is_text else _col(c).cast("string") for c, is_text in items]
    return F.concat(F.lit("("), F.concat_ws(", ", *rendered), F.lit(")"))
