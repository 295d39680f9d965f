"""Jobs that need intermediate files leave none behind."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import gc, sys, time
from pathlib import Path
from pyspark.sql import SparkSession
from trendlens.operators.ranking import ranked_scores

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.sparkContext.setCheckpointDir(sys.argv[1])
rows = [(f"v{k}", "US", "Music", k % 7) for k in range(50)]
scores = spark.createDataFrame(rows, "video_id string, country string, category string, score long")
for _ in range(3):
    ranks = [r["rank"] for r in ranked_scores(scores).collect()]
    assert sorted(ranks) == list(range(1, 51))
own = scores.checkpoint()
spark.stop()
"""


def test_rankings_leave_no_files_in_a_stock_session(scratch_dir):
    paths = os.pathsep.join([str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH", "")])
    subprocess.run([sys.executable, "-c", SCRIPT, scratch_dir], check=True, env=os.environ | {"PYTHONPATH": paths}, timeout=300)
    left = {p.parent.name for p in Path(scratch_dir).rglob("part-*")}
    assert len(left) == 1  # the session's own checkpoint
