"""Test how shuffle volume, storage and per-task data size scale with input size."""

import random
import threading
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyloom import session
from tallyloom.operators import skew
from tallyloom.sources.ratings import FILE_SCHEMA
from tallyloom.sources.scratch import checkpoint, get_scratch_root
from tallyloom.stores import versioned
from tallyloom.stores.similarity import PairScoreStore
from tests.datasets import numbered


def get_shuffle_write_total(spark, unit="Bytes"):
    """Return the session's cumulative shuffle writes in `unit` ("Bytes" or "Records")."""
    metrics_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return metrics_source.metricRegistry().counter(f"shuffle{unit}Written").getCount()


def generate_ratings(num_users, num_movies, movies_per_user):
    """Generate (user, movie, rating, timestamp) rows, sampling distinct movies for each user."""
    rng = random.Random(0)
    pairs = (
        (user, movie)
        for user in range(num_users)
        for movie in rng.sample(range(num_movies), movies_per_user)
    )
    return [(*pair, rng.randint(1, 5), 0) for pair in pairs]


@pytest.fixture
def no_broadcasts(monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_VALUES", 0)


def list_scratch_tables(spark):
    return {
        path.name for path in Path(urlparse(get_scratch_root(spark)).path).iterdir()
    }


def test_incremental_refresh_does_not_shuffle_pairs_below_min_strength(spark, tmp_path):
    rows = generate_ratings(10, 10_000, 200)
    store = PairScoreStore(spark, str(tmp_path))
    store.merge(spark.createDataFrame(rows[::2], FILE_SCHEMA), "old")
    baseline_records = get_shuffle_write_total(spark, "Records")
    store.merge(spark.createDataFrame(rows[1::2], FILE_SCHEMA), "new")
    assert store.read(min_strength=8).collect() == []
    assert (
        get_shuffle_write_total(spark, "Records") - baseline_records
        < 10 * 200**2 / 2 / 10
    )


def test_pair_strength_accumulates_across_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "FOLD_EVERY", 2)
    store = PairScoreStore(spark, str(tmp_path))
    actual = []
    for users in ([1], [2, 3], [4, 5, 6]):
        rows = [(user, movie, 4, 0) for user in users for movie in (7, 8, 10 + user)]
        store.merge(spark.createDataFrame(rows, FILE_SCHEMA), str(users))
        actual += (
            store.read(min_strength=users[-1] - 1)
            .filter("movie2 = 8")
            .drop("score")
            .collect()
        )
    assert actual == [(7, 8, 1, 0), (7, 8, 3, 1), (7, 8, 6, 3)]


def measure_max_stage_tasks(spark, action):
    """Run `action` and return the maximum task count across its stages."""
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    action()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)
