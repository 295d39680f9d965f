"""Small landed-line inputs with their hand-derived results (made up for the tests)."""

from __future__ import annotations

HEADER = (
    "video_id,trending_date,category_id,category,publish_time,views,likes,dislikes,"
    "comment_count,ratings_disabled,video_error_or_removed,country"
)

# Reach edge cases: a repeated country, a video in two categories, bad date and
# counters that reach never reads, an empty country, a mid-file header, a quoted
# comma (13 fields) and a short line.
REACH_CASES = [
    HEADER,
    "a,17.01.11,10,Music,,1,1,1,1,False,False,US",
    "a,17.02.11,10,Music,,1,1,1,1,False,False,US",
    "a,17.01.11,10,Music,,1,1,1,1,False,False,GB",
    "a,17.01.11,10,Music,,1,1,1,1,False,False,CA",
    "b,17.01.11,10,Music,,1,1,1,1,False,False,US",
    "a,17.03.11,23,Comedy,,1,1,1,1,False,False,DE",
    "c,not-a-date,23,Comedy,,1,x,x,1,False,False,US",
    "c,17.01.11,23,Comedy,,1,1,1,1,False,False,",
    "d,17.01.11,23,Comedy,,1,1,1,1,True,True,US",
    HEADER,
    'e,17.01.11,25,"News, Politics",,1,1,1,1,False,False,US',
    "f,17.01.11,10,Music",
]
REACH_EXPECTED = {"Comedy": "1.33", "Music": "2.00"}

# Controversy edge cases: unsorted days, a gap, a category change, same-day
# repeats, a non-integer counter, 0/0 days, a series with no usable line and a
# pipe in the category.
SCORE_CASES = [
    HEADER,
    "up,17.03.11,10,Music,,1,999,9999,1,False,False,US",
    "up,17.01.11,10,Music,,1,10,5,1,False,False,US",
    "up,17.02.11,10,Music,,1,20,105,1,False,False,US",
    "up,17.01.11,10,Music,,1,10,5,1,False,False,GB",
    "up,17.02.11,10,Music,,1,110,10,1,False,False,GB",
    "gap,17.05.12,10,Music,,1,2,42,1,False,False,US",
    "gap,17.30.11,10,Music,,1,1,1,1,False,False,US",
    "recat,17.02.11,23,Comedy,,1,5,35,1,False,False,US",
    "recat,17.01.11,10,Music,,1,5,5,1,False,False,US",
    "dup,17.01.11,10,Music,,1,7,7,1,False,False,US",
    "dup,17.01.11,10,Music,,1,50,500,1,False,False,US",
    "dup,17.01.11,10,Music,,1,1,3,1,False,False,US",
    "dup,17.02.11,10,Music,,1,8,28,1,False,False,US",
    "skip,17.01.11,23,Comedy,,1,1.0,1,1,False,False,US",
    "skip,17.02.11,10,Music,,1,1,1,1,False,False,US",
    "skip,17.3.11,10,Music,,1,2,12,1,False,False,US",
    "zero1,17.01.11,10,Music,,1,0,0,1,True,False,US",
    "zero1,17.02.11,10,Music,,1,1,6,1,False,False,US",
    "once,17.01.11,10,Music,,1,100,1,1,False,False,US",
    "off,17.01.11,10,Music,,1,100,1,1,False,False,US",
    "off,17.02.11,10,Music,,1,0,0,1,True,False,US",
    "none,17.01.11,10,Music,,1,,,1,False,False,US",
    "pipe,17.01.11,10,A|B,,1,1,1,1,False,False,US",
    "pipe,17.02.11,10,Music,,1,1,1,1,False,False,US",
    "pipe,17.03.11,10,Music,,1,3,2,1,False,False,US",
]
SCORE_EXPECTED = [
    "('up', 90, 'Music', 'US')",
    "('gap', 40, 'Music', 'US')",
    "('recat', 30, 'Music', 'US')",
    "('dup', 20, 'Music', 'US')",
    "('skip', 10, 'Music', 'US')",
    "('zero1', 5, 'Music', 'US')",
    "('none', 0, 'Unknown', 'US')",
    "('off', 0, 'Music', 'US')",
    "('once', 0, 'Music', 'US')",
    "('pipe', -1, 'Music', 'US')",
    "('up', -95, 'Music', 'GB')",
]


def lines_frame(spark, lines, path="landing/part-0.csv", split_at=None):
    """A trending_lines-shaped DataFrame; with split_at the lines go to two files."""
    rows = []
    for i, line in enumerate(lines, start=1):
        p = path if split_at is None or i <= split_at else path.replace("0.csv", "1.csv")
        n = i if split_at is None or i <= split_at else i - split_at
        rows.append((p, n, line))
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")
