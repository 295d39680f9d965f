"""The command-line runner."""

from __future__ import annotations

import os

from trendlens.__main__ import main


def test_runs_a_job(spark, sf_small, tmp_path):
    main(["category_reach", sf_small, str(tmp_path)])
    out = spark.read.parquet(os.path.join(str(tmp_path), "result"))
    assert out.columns == ["category", "avg_countries"] and out.count() > 0


def test_shuffle_sizing_never_lowers_the_setting(spark, sf_small):
    from trendlens.session import input_bytes, size_shuffles_for

    assert input_bytes(spark, sf_small) > 0
    before = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert size_shuffles_for(spark, sf_small, target=1024) >= before
    spark.conf.set("spark.sql.shuffle.partitions", str(before))
