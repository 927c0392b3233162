"""Tests for streaming job results across batches and restarts. All input data is synthetic."""

import datetime
import math
import os
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.stores.versioned import VersionedTable
from tallyloom.streaming.counts import DailyMovieCounts, PopularMovies, WordCounts
from tallyloom.streaming.feed import FeedIngest, RatingHistogram, RatingSessions
from tallyloom.streaming.heroes import HeroDegree
from tallyloom.streaming.similarity import SimilarMovies
from tallyloom.streaming.weather import RecordLows
from tests.comparison import assert_same_rows

DAY_ONE = datetime.date(1970, 1, 1)
DAY_TWO = datetime.date(1970, 1, 2)
FIRST_ALERTS = [(1, "A", DAY_ONE, 50.0, None), (2, "A", DAY_ONE, 32.0, 50.0)]


class BatchCase(NamedTuple):
    lines: list[str]
    result: list[tuple]


def make_rating_lines(*movie_ids):
    return [f"1\t{movie_id}\t3\t0" for movie_id in movie_ids]


def make_weather_lines(*suffixes):
    return [f"A,19700101,{suffix}" for suffix in suffixes]


SCENARIOS = {
    WordCounts: [
        BatchCase(["To be, to é"], [("to", 2), ("be", 1), ("é", 1)]),
        BatchCase(["be", ""], [("to", 2), ("be", 2), ("é", 1)]),
    ],
    DailyMovieCounts: [
        BatchCase(["1::7::4::86400", "1::7::1"], [(DAY_TWO, 7, 1, 4.0)]),
        BatchCase(
            ["2::7::2::86399", "3::7::5::90000"],
            [(DAY_ONE, 7, 1, 2.0), (DAY_TWO, 7, 2, 4.5)],
        ),
    ],
    FeedIngest: [
        BatchCase(
            ["1::2::4::9", "1::2::4", "1::2::4", "oops"],
            [(1, 2, 4.0, 9), (1, 2, 4.0, None)],
        ),
        BatchCase(
            ["01::2::4.0::9", "1::2::4::x", "1::2::3::9"],
            [(1, 2, 4.0, 9), (1, 2, 4.0, None), (1, 2, 3.0, 9)],
        ),
    ],
    RatingHistogram: [
        BatchCase(["1::1::5::9", "1::1::1::9", "2::1::2::9"], [(1.0, 1), (2.0, 1)]),
        BatchCase(["1::1::3::9", "2::1::4::8", "3::1::3"], [(2.0, 1), (3.0, 2)]),
    ],
    RatingSessions: [
        BatchCase(
            ["1::1::3::0", "1::1::3::3600", "2::1::3::0"],
            [(1, 0, 0, 1), (1, 3600, 3600, 1), (2, 0, 0, 1)],
        ),
        BatchCase(
            ["1::2::3::1800", "1::2::3::5401", "1::2::3"],
            [(1, 0, 3600, 3), (1, 5401, 5401, 1), (2, 0, 0, 1)],
        ),
    ],
    SimilarMovies: [
        BatchCase(["1\t7\t4\t0", "2\t50\t3\t0", "2\t8\t2\t0"], [(8, 1.0, 1, False)]),
        BatchCase(
            ["1\t50\t5\t0", "2\t7\t3\t0", "2\t8\t2\t0", "2\t9\t\\N\t0"],
            [(7, 29 / math.sqrt(34 * 25), 2, False), (8, 1.0, 2, False)],
        ),
    ],
    HeroDegree: [
        BatchCase(["1 2 2 1", "3", "x"], [(1, 3, 1), (3, 0, 0)]),
        BatchCase(["1 2 4", "2 1"], [(1, 5, 2), (2, 1, 1), (3, 0, 0)]),
    ],
    PopularMovies: [
        BatchCase(
            make_rating_lines(1, 1, 1, 2, 2, 3, 3, ""),
            [(1, 1, None, 3), (2, 2, None, 2)],
        ),
        BatchCase(make_rating_lines(3, 3, 4), [(1, 3, "Third", 4), (2, 1, None, 3)]),
    ],
    RecordLows: [
        BatchCase(
            make_weather_lines(
                "TMIN,0,,2", "TMIN,100,,1", "TMIN,50,,3", "tmin,-500,,4"
            ),
            FIRST_ALERTS,
        ),
        BatchCase(
            make_weather_lines(
                "TMIN,0,,5", "GTMIN,-100,S,6", "TMIN,-100,,7", "TMIN,,,8"
            ),
            [*FIRST_ALERTS, (6, "A", DAY_ONE, 14.0, 32.0)],
        ),
    ],
}


@pytest.fixture
def folders(tmp_path):
    return f"{tmp_path}/inbox", f"{tmp_path}/output"


@pytest.fixture
def new_job(spark, folders, data_dir):
    """Return a job factory that reuses the test's directories to simulate a restart."""
    top_k_options = {
        "data_dir": data_dir(movies=[(3, "Third", None, None, None, None)]),
        "k": 2,
    }
    return lambda job_class: job_class(
        spark, *folders, **(top_k_options if job_class is PopularMovies else {})
    )


@pytest.mark.parametrize("job_class", SCENARIOS)
def test_crash_after_commit_preserves_exactly_once_results(
    new_job, text_file, monkeypatch, job_class
):
    original_commit = VersionedTable.commit

    def commit_then_crash(table, df, batch_id):
        original_commit(table, df, batch_id)
        raise RuntimeError("power cut")

    for batch_index, batch in enumerate(SCENARIOS[job_class]):
        text_file(f"inbox/{batch_index}", batch.lines)
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(VersionedTable, "commit", commit_then_crash)
                new_job(job_class).catch_up()
        job = new_job(job_class)
        job.catch_up()
        assert_same_rows(job.result().collect(), batch.result)


@pytest.mark.parametrize("job_class", SCENARIOS)
def test_single_batch_matches_incremental_result(new_job, text_file, job_class):
    for batch_index, batch in enumerate(SCENARIOS[job_class]):
        text_file(f"inbox/{batch_index}", batch.lines)
    job = new_job(job_class)
    job.catch_up()
    assert_same_rows(job.result().collect(), SCENARIOS[job_class][-1].result)


def test_running_job_ingests_files_and_quarantines_malformed_lines(
    spark, text_file, folders
):
    text_file("inbox/0", ["1::2::3", "oops"])
    text_file("inbox/1", ["1::2::x"])
    job = FeedIngest(spark, *folders, max_files=1)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    rejected_rows = job.rejected().select("line", "status").collect()
    assert_same_rows(
        rejected_rows, [("oops", "too_few_fields"), ("1::2::x", "bad_rating")]
    )


@pytest.mark.parametrize("batches", [[(9, 10)], [(9,), (10,)], [(10,), (9,)]])
def test_timestamp_tie_resolves_to_latest_file_regardless_of_batching(
    new_job, text_file, batches
):
    for batch in batches:
        for file_number in batch:
            path = text_file(
                f"inbox/feed-{file_number}", [f"1::1::{file_number / 2}::9"]
            )
            os.utime(path, (1_700_000_000 + file_number,) * 2)
        job = new_job(RatingHistogram)
        job.catch_up()
    assert job.result().collect() == [(5.0, 1)]


def test_batch_rewrites_only_affected_sessions(spark, new_job, text_file, tmp_path):
    text_file("inbox/0", [f"1::1::3::{day * 86_400}" for day in range(50)])
    new_job(RatingSessions).catch_up()
    existing_paths = set(tmp_path.glob("output/sessions/*"))
    text_file("inbox/1", ["1::1::3::86000"])
    job = new_job(RatingSessions)
    job.catch_up()
    (delta_path,) = set(tmp_path.glob("output/sessions/*")) - existing_paths
    expected = [(1, 86_000, 86_400, 2), (1, 86_400, 86_400, 0)]
    assert_same_rows(spark.read.parquet(str(delta_path)).collect(), expected)
    assert job.result().count() == 50
