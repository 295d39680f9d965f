"""Results of a stream's batches: reading, merging, and batches that run again."""

from __future__ import annotations

import os
import random

import pytest

from tests.test_properties import OBS_SCHEMA, brute_scores, random_observations
from trendlens.operators import series
from trendlens.streaming.batches import BatchResults, batch_folder, finished_batches, read_batches
from trendlens.streaming.controversy import DAY_SCHEMA, current_scores


def scores(spark, output):
    return {(r.video_id, r.country): (r.category, r.score) for r in current_scores(spark, output).collect()}


def test_nothing_written_yet(spark, scratch_dir):
    assert read_batches(spark, f"{scratch_dir}/none", DAY_SCHEMA).count() == 0
    assert scores(spark, f"{scratch_dir}/none") == {}


def test_batches_that_stop_halfway_and_run_again_lose_no_row(spark, scratch_dir):
    rows = random_observations(31, 800)
    random.Random(8).shuffle(rows)
    parts = [rows[k::7] for k in range(7)]

    def days(k):
        return series.first_days(series.observation_days(spark.createDataFrame(parts[k], OBS_SCHEMA)))

    def broken(_):
        raise RuntimeError("stopped")

    results = BatchResults(scratch_dir, DAY_SCHEMA, series.first_days, merge_every=2)
    for k in range(7):
        if k == 3:  # stops after its own rows, ahead of the merged ones
            with pytest.raises(RuntimeError):
                BatchResults(scratch_dir, DAY_SCHEMA, broken, merge_every=2).add(days(k), k)
            results = BatchResults(scratch_dir, DAY_SCHEMA, series.first_days, merge_every=2)
        if k == 4:  # stops while it writes: rows without the mark of a finished write
            days(0).write.parquet(batch_folder(scratch_dir, "changes", k))
            os.remove(os.path.join(batch_folder(scratch_dir, "changes", k), "_SUCCESS"))
            assert scores(spark, scratch_dir) == brute_scores([r for p in parts[:k] for r in p])
        for _ in range(1 + (k == 5)):  # a finished batch can run again, too
            results.add(days(k), k)
            assert scores(spark, scratch_dir) == brute_scores([r for p in parts[: k + 1] for r in p])
    assert finished_batches(spark, scratch_dir, "merged")[-1] == 5
    # Batches 0 to 2 are of an earlier run of the stream, which leaves them to its owner.
    assert finished_batches(spark, scratch_dir, "changes")[:3] == [0, 1, 2]
