"""trendlens: Spark jobs over daily trending-video observations.

The package turns landed CSV lines, loaded string rows or typed observations into
clean typed tables, measures how many countries the videos of each category reach,
and scores every (video, country) series by how much its dislikes outgrew its likes
between its first two trending days. Every step is a DataFrame -> DataFrame function
built from Spark's own column functions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
