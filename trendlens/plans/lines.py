"""Jobs over ``trending_lines``: the landed CSV files, one row per text line.

These are the two original batch jobs end to end (category reach and the
controversial-videos ranking, each from raw lines to a text report) plus the steps
they are made of and the landing checks that run before them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import cleaning, ranking, reach, records, series
from trendlens.plans.sql_text import (
    TOP_TEN_TAIL,
    counter_sql,
    date_sql,
    pipe_sql,
    series_pairs_cte,
    strip_sql,
    tuple_report_sql,
)
from trendlens.session import checkpoint_root, work_dir
from trendlens.sources.tables import read_landed_lines
from trendlens.sources.text_files import read_text_lines, write_text_lines

BAD_DATE_MESSAGE = "invalid trending date in a well-formed, pipe-free line"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed_lines(spark, folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line unchanged, numbered in input order (path, line_no)."""
    return records.read_lines(_lines(spark, folder))


def split_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line split into its fields."""
    return records.split_records(_lines(spark, folder))


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines with exactly twelve fields."""
    return records.drop_malformed(_lines(spark, folder))


def drop_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that are not header lines."""
    return records.drop_headers(_lines(spark, folder))


def project_reach(spark: SparkSession, folder: str) -> DataFrame:
    """category, video_id and country texts of the kept lines."""
    return records.project_reach(records.kept_records(_lines(spark, folder)))


def project_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """The texts the controversy score reads, numbered in input order."""
    return records.project_reactions(records.kept_records(_lines(spark, folder)))


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the controversy job cannot use, with the first check they fail."""
    return cleaning.quarantine_lines(_lines(spark, folder))


def line_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines per first failed check, 'ok' for lines that pass."""
    return cleaning.line_quality_summary(_lines(spark, folder))


def clean_trending_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Type the kept lines into an observation table with a usable flag.

    Writes ``<output>/observations`` (one row per kept line) and
    ``<output>/quarantine`` (path, line_no and reason of every line not kept) as
    Parquet tables, and returns the typed table as written."""
    output = output or work_dir(spark, "clean_trending_lines")
    lines = _lines(spark, folder)
    typed_path = os.path.join(output, "observations")
    cleaning.clean_lines(lines).write.mode("overwrite").parquet(typed_path)
    cleaning.line_rejects(lines).write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    return spark.read.parquet(typed_path)


def line_days(lines: DataFrame, on_bad_date: str = "fail") -> DataFrame:
    """Day table of the kept lines, ordered by (path, line_no).

    With ``on_bad_date="fail"`` a kept line whose date is invalid while none of its
    date, likes, dislikes and category fields holds '|' stops the job with an
    error: such a line means the landing is broken, and a ranking that silently
    skipped it would be wrong. With ``"skip"`` the line is only unusable."""
    if on_bad_date not in ("fail", "skip"):
        raise ValueError("on_bad_date must be 'fail' or 'skip'")
    cleaned = cleaning.clean_lines(lines)
    raw = F.col("raw_fields")
    scored_texts = [F.get(raw, i) for i in (1, 6, 7, 3)]
    piped = F.lit(False)
    for t in scored_texts:
        piped = piped | F.coalesce(F.instr(t, "|") > 0, F.lit(False))
    broken = F.col("trending_date").isNull() & ~piped & F.lit(on_bad_date == "fail")
    day = F.when(broken, F.raise_error(F.lit(BAD_DATE_MESSAGE))).when(F.col("usable"), F.col("trending_date"))
    return cleaned.select(
        F.struct("path", "line_no").alias("order"),
        *series.KEY,
        day.cast("date").alias("day"),
        "likes",
        "dislikes",
        "category",
    )


def controversy_scores_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every (video, country) series of the kept lines."""
    return series.controversy_scores(line_days(_lines(spark, folder))).select(
        "video_id", "country", "category", "score"
    )


def date_errors_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Kept, pipe-free lines whose trending date is invalid: exactly the lines that
    would make controversial_videos_job fail, listed before it runs."""
    return cleaning.quarantine_lines(_lines(spark, folder)).where(F.col("reason") == "bad_date").select(
        "path", "line_no", "line"
    )


def ranked_scores_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every series of the landed lines with its unique rank (score descending,
    then video_id, then country), for reports beyond the top ten."""
    scores = series.controversy_scores(line_days(_lines(spark, folder)))
    return ranking.ranked_scores(scores)


def category_reach_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Category reach from the landed lines, written as '<category>: <mean>' text.

    Writes ``<output>/table`` (Parquet) and ``<output>/report`` (text, one line
    per category) and returns the table as written."""
    return _reach_report(_lines(spark, folder), output or work_dir(spark, "category_reach_job"))


def _reach_report(lines: DataFrame, output: str) -> DataFrame:
    pairs = records.project_reach(records.kept_records(lines))
    result = reach.with_report_line(reach.category_reach(pairs))
    table = os.path.join(output, "table")
    result.write.mode("overwrite").parquet(table)
    written = lines.sparkSession.read.parquet(table)
    write_text_lines(written, "report_line", os.path.join(output, "report"))
    return written


def controversial_videos_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The ten most controversial series of the landed lines, as tuple text.

    The ranking is computed and checkpointed before anything is written, so an
    invalid date fails the job with no output. Writes ``<output>/report`` (text,
    in rank order) and returns rank, video_id, score, category, country and
    report_line."""
    return _ranked_report(_lines(spark, folder), output or work_dir(spark, "controversial_videos_job"))


def _ranked_report(lines: DataFrame, output: str) -> DataFrame:
    checkpoint_root(lines.sparkSession)
    scores = series.controversy_scores(line_days(lines))
    best = ranking.top_k(scores).select(
        F.col("rank").cast("int").alias("rank"),
        "video_id",
        "score",
        "category",
        "country",
        ranking.tuple_report_line().alias("report_line"),
    )
    best = best.checkpoint(eager=True)
    write_text_lines(best, "report_line", os.path.join(output, "report"), order_by=["rank"])
    return best


def reports_from_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Both reports straight from CSV text: ``folder`` is one file, or a folder of them.

    Lines end at any line break, and files follow each other in binary order of path.
    Writes ``<output>/controversial_videos/report`` (in rank order) and
    ``<output>/category_reach/report`` as text, and returns their lines as report, rank
    (null for category reach) and report_line. An invalid date fails the job before
    anything is written."""
    output = output or work_dir(spark, "reports_from_csv")
    lines = read_text_lines(spark, folder, line_sep=None)
    ranked = _ranked_report(lines, os.path.join(output, "controversial_videos"))
    reach_lines = _reach_report(lines, os.path.join(output, "category_reach"))
    return ranked.select(F.lit("controversial_videos").alias("report"), "rank", "report_line").unionByName(
        reach_lines.select(F.lit("category_reach").alias("report"), F.lit(None).cast("int").alias("rank"), "report_line")
    )


# ----------------------------------------------------------------------------
# The same results as SQL over a view named ``trending_lines`` (DuckDB dialect).
# DuckDB lists count from 1: f[1] video_id, f[2] trending_date, f[4] category,
# f[7] likes, f[8] dislikes, f[12] country.

SPLIT_LINES_SQL = f"""
SELECT path, line_no, string_split({strip_sql('line')}, ',') AS fields,
       CAST(len(string_split({strip_sql('line')}, ',')) AS INTEGER) AS n_fields
FROM trending_lines"""

READ_LINES_SQL = """
SELECT row_number() OVER (ORDER BY path, line_no) AS seq, path, line_no, line AS value FROM trending_lines"""

WELL_FORMED_SQL = f"SELECT path, line_no, fields FROM ({SPLIT_LINES_SQL}) WHERE n_fields = 12"

NOT_HEADER_SQL = f"SELECT path, line_no, fields FROM ({SPLIT_LINES_SQL}) WHERE fields[1] <> 'video_id'"

KEPT_LINES_SQL = f"SELECT path, line_no, line, fields AS f FROM ({SPLIT_LINES_SQL}) JOIN trending_lines USING (path, line_no) WHERE n_fields = 12 AND fields[1] <> 'video_id'"

REACH_FIELDS_SQL = f"SELECT path, line_no, f[4] AS category, f[1] AS video_id, f[12] AS country FROM ({KEPT_LINES_SQL})"

REACTION_FIELDS_SQL = f"""
SELECT row_number() OVER (ORDER BY path, line_no) AS seq, path, line_no,
       f[1] AS video_id, f[12] AS country, f[2] AS trending_date, f[7] AS likes, f[8] AS dislikes, f[4] AS category
FROM ({KEPT_LINES_SQL})"""

_ANY_PIPE = f"({pipe_sql('f[2]')} OR {pipe_sql('f[7]')} OR {pipe_sql('f[8]')} OR {pipe_sql('f[4]')})"

LINE_REASONS_SQL = f"""
SELECT path, line_no, line,
       CASE WHEN len(f) <> 12 THEN 'malformed'
            WHEN f[1] = 'video_id' THEN 'header'
            WHEN {_ANY_PIPE} THEN 'pipe'
            WHEN {date_sql('f[2]')} IS NULL THEN 'bad_date'
            WHEN {counter_sql('f[7]')} IS NULL OR {counter_sql('f[8]')} IS NULL THEN 'bad_counter'
       END AS reason
FROM (SELECT path, line_no, line, string_split({strip_sql('line')}, ',') AS f FROM trending_lines)"""

QUARANTINED_LINES_SQL = f"SELECT path, line_no, line, reason FROM ({LINE_REASONS_SQL}) WHERE reason IS NOT NULL"

LINE_QUALITY_SQL = f"""
SELECT coalesce(reason, 'ok') AS reason, count(*) AS lines FROM ({LINE_REASONS_SQL}) GROUP BY 1"""

CLEAN_LINES_SQL = f"""
SELECT path, line_no, f[1] AS video_id, {date_sql('f[2]')} AS trending_date, f[4] AS category,
       {counter_sql('f[7]')} AS likes, {counter_sql('f[8]')} AS dislikes, f[12] AS country,
       ({date_sql('f[2]')} IS NOT NULL AND {counter_sql('f[7]')} IS NOT NULL
        AND {counter_sql('f[8]')} IS NOT NULL AND NOT {_ANY_PIPE}) AS usable,
       f AS raw_fields
FROM ({KEPT_LINES_SQL})"""

_LINE_OBSERVATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY path, line_no) AS seq, video_id, country,
       CASE WHEN usable THEN trending_date END AS trending_date, likes, dislikes, category
FROM ({CLEAN_LINES_SQL})"""

LINE_SCORES_SQL = series_pairs_cte(_LINE_OBSERVATIONS_SQL) + "SELECT video_id, country, category, score FROM scores"

LINES_CATEGORY_REACH_SQL = f"""
SELECT category, avg_countries, category || ': ' || printf('%.2f', avg_countries) AS report_line FROM (
  SELECT category, avg(n)::DOUBLE AS avg_countries FROM (
    SELECT category, video_id, count(DISTINCT country) AS n FROM ({REACH_FIELDS_SQL}) GROUP BY category, video_id)
  GROUP BY category)"""

LINES_TOP_TEN_SQL = f"""
SELECT row_number() OVER (ORDER BY score DESC, video_id, country)::INTEGER AS rank,
       video_id, score, category, country, report_line
FROM ({tuple_report_sql(series_pairs_cte(_LINE_OBSERVATIONS_SQL) + TOP_TEN_TAIL)})"""

LINE_DATE_ERRORS_SQL = f"SELECT path, line_no, line FROM ({LINE_REASONS_SQL}) WHERE reason = 'bad_date'"

LINES_RANKED_SQL = series_pairs_cte(_LINE_OBSERVATIONS_SQL) + """
SELECT row_number() OVER (ORDER BY score DESC, video_id, country) AS rank, video_id, country, category, score
FROM scores"""

LINES_CATEGORY_MEAN_SQL = f"SELECT category, avg_countries FROM ({LINES_CATEGORY_REACH_SQL})"

CSV_REPORTS_SQL = f"""
SELECT 'category_reach' AS report, NULL::INTEGER AS rank, report_line FROM ({LINES_CATEGORY_REACH_SQL})
UNION ALL SELECT 'controversial_videos', rank, report_line FROM ({LINES_TOP_TEN_SQL})"""
