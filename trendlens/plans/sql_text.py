"""SQL fragments (DuckDB dialect) for the checking SQL kept beside the jobs.

They state the parsing rules of trendlens.functions in SQL, independently of the
Spark expressions, so that the two can be compared."""

from __future__ import annotations

from trendlens.functions.text import SPACE_CLASS

DATE_SHAPE = r"[0-9]{2}\.[0-9]{1,2}\.[0-9]{1,2}"
COUNTER_SHAPE = rf"{SPACE_CLASS}*[+-]?[0-9]+{SPACE_CLASS}*"


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{SPACE_CLASS}+|{SPACE_CLASS}+$', '', 'g')"


def date_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{DATE_SHAPE}') "
        f"THEN CAST(try_strptime('20' || {col}, '%Y.%d.%m') AS DATE) END"
    )


def counter_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{COUNTER_SHAPE}') THEN TRY_CAST({strip_sql(col)} AS BIGINT) END"


def pipe_sql(col: str) -> str:
    return f"coalesce(contains({col}, '|'), false)"


def python_quoted_sql(col: str) -> str:
    """A text quoted the way Python's repr quotes it."""
    esc = f"replace(replace(replace(replace({col}, '\\', '\\\\'), chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r')"
    return (
        f"CASE WHEN contains({col}, '''') AND NOT contains({col}, '\"') "
        f"THEN '\"' || {esc} || '\"' "
        f"ELSE '''' || replace({esc}, '''', '\\''') || '''' END"
    )


def series_pairs_cte(source: str) -> str:
    """CTEs d, standing, ranked, keys, pairs and scores over ``source``, a query
    with columns seq, video_id, country, trending_date, likes, dislikes, category
    in which a row is usable when trending_date, likes and dislikes are present
    and category holds no '|'."""
    return f"""
WITH src AS ({source}),
d AS (
  SELECT seq, video_id, country, likes, dislikes, category,
         CASE WHEN trending_date IS NOT NULL AND likes IS NOT NULL AND dislikes IS NOT NULL
                   AND NOT {pipe_sql('category')}
              THEN trending_date END AS day
  FROM src),
standing AS (
  SELECT video_id, country, day, min(seq) AS seq,
         arg_min(likes, seq) AS likes, arg_min(dislikes, seq) AS dislikes,
         arg_min(category, seq) AS category
  FROM d WHERE day IS NOT NULL GROUP BY video_id, country, day),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id, country ORDER BY day) AS n FROM standing),
keys AS (SELECT DISTINCT video_id, country FROM d),
pairs AS (
  SELECT k.video_id, k.country,
         a.day AS day1, a.likes AS likes1, a.dislikes AS dislikes1, a.category AS category1,
         b.day AS day2, b.likes AS likes2, b.dislikes AS dislikes2
  FROM keys k
  LEFT JOIN ranked a ON a.video_id = k.video_id AND a.country = k.country AND a.n = 1
  LEFT JOIN ranked b ON b.video_id = k.video_id AND b.country = k.country AND b.n = 2),
scores AS (
  SELECT video_id, country,
         CASE WHEN day1 IS NULL THEN 'Unknown' ELSE category1 END AS category,
         CASE WHEN day2 IS NULL OR (likes2 = 0 AND dislikes2 = 0) THEN 0
              ELSE (dislikes2 - dislikes1) - (likes2 - likes1) END::BIGINT AS score
  FROM pairs)
"""


TOP_TEN_TAIL = """
SELECT video_id, score, category, country FROM scores
ORDER BY score DESC, video_id, country LIMIT 10"""


def tuple_report_sql(source: str) -> str:
    """report_line of each row of ``source`` (video_id, score, category, country)."""
    return (
        f"SELECT *, '(' || {python_quoted_sql('video_id')} || ', ' || CAST(score AS VARCHAR) || ', '"
        f" || {python_quoted_sql('category')} || ', ' || {python_quoted_sql('country')} || ')' AS report_line"
        f" FROM ({source})"
    )
