"""Landed CSV lines into fields: split, drop malformed and header lines, project.

A landed line is stripped at both ends and split on every comma; quotes mean
nothing, so a quoted category holding a comma makes the line malformed. Only lines
with exactly twelve fields whose first field is not the header name are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import field, split_fields, strip_line
from trendlens.functions.text import SPACE_CHARS
from trendlens.operators.sequence import number_rows
from trendlens.sources.tables import CSV_COLUMNS, HEADER_FIRST_FIELD

N_FIELDS = len(CSV_COLUMNS)
_INDEX = {name: i for i, name in enumerate(CSV_COLUMNS)}


def split_records(lines: DataFrame) -> DataFrame:
    """path, line_no, fields, n_fields for every line; nothing is dropped."""
    fields = split_fields(strip_line("line"))
    return lines.select("path", "line_no", fields.alias("fields")).withColumn("n_fields", F.size("fields"))


# The tests below look at the raw line, so that a filter on them does not make
# Spark strip and split every line once more for the filter. Stripping removes
# only white space at the ends, never a comma, so a line splits into twelve
# fields exactly when it holds eleven commas; and its first field is the header
# name exactly when the line starts, after white space, with that name followed
# by a comma, or is that name alone once stripped.


def is_well_formed(line: str = "line"):
    """True when the line splits into exactly twelve fields. Splitting the raw
    line on a single literal character is Java's fast path and gives the same
    count as splitting the stripped line."""
    return F.size(F.split(F.col(line), ",", -1)) == N_FIELDS


def is_header(line: str = "line"):
    """True when the line's first field is exactly the header name."""
    left_trimmed = F.ltrim(F.col(line), F.lit(SPACE_CHARS))
    exact = F.startswith(left_trimmed, F.lit(HEADER_FIRST_FIELD + ",")) | (
        strip_line(line) == F.lit(HEADER_FIRST_FIELD)
    )
    # A byte search settles most lines before any trimming.
    return F.contains(F.col(line), F.lit(HEADER_FIRST_FIELD)) & exact


def _fields_of(lines: DataFrame) -> DataFrame:
    return lines.select("path", "line_no", split_fields(strip_line("line")).alias("fields"))


def drop_malformed(lines: DataFrame) -> DataFrame:
    """Lines with exactly twelve fields (header lines included), split."""
    return _fields_of(lines.where(is_well_formed()))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Lines whose first field is not the header name, wherever they are, split."""
    return _fields_of(lines.where(~is_header()))


def kept_records(lines: DataFrame) -> DataFrame:
    """Well-formed, non-header landed lines: path, line_no, fields."""
    return _fields_of(lines.where(is_well_formed() & ~is_header()))


def pick(name: str, fields: str = "fields"):
    """A CSV column by name from the split fields, as unchanged text."""
    return field(fields, _INDEX[name]).alias(name)


def project_reach(records: DataFrame) -> DataFrame:
    """category, video_id and country texts of kept records."""
    return records.select("path", "line_no", pick("category"), pick("video_id"), pick("country"))


def project_reactions(records: DataFrame, with_seq: bool = True) -> DataFrame:
    """The texts the controversy score reads, with seq numbering the records in
    input order (path in binary order, then line_no) from 1."""
    out = records.select(
        "path",
        "line_no",
        pick("video_id"),
        pick("country"),
        pick("trending_date"),
        pick("likes"),
        pick("dislikes"),
        pick("category"),
    )
    if not with_seq:
        return out
    numbered = number_rows(out, ["path", "line_no"], "seq")
    return numbered.select(
        "seq", "path", "line_no", "video_id", "country", "trending_date", "likes", "dislikes", "category"
    )


def read_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with seq, their place in input order (path, then line_no)."""
    numbered = number_rows(lines, ["path", "line_no"], "seq")
    return numbered.select("seq", "path", "line_no", F.col("line").alias("value"))
