"""Tests for the persisted output of the split, release and upsert jobs, including reruns."""

import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tallyloom.plans import feed, ratings, splits, weather
from tallyloom.sources.tables import SCHEMAS
from tallyloom.stores.weather import DailyWeatherStore
from tests.comparison import assert_same_rows, read_part_file_lines
from tests.datasets import numbered

USERS = [10, 9, 10, 10, 9, 100, 10, 9, 100, 10]
RATING_ROWS = numbered((user, 20 - index, 3, None) for index, user in enumerate(USERS))


def to_file_lines(rows):
    return [
        f"{user}\t{movie}\t3\t\\N" for user, movie in sorted(row[1:3] for row in rows)
    ]


def collect_column_in_order(df, column):
    return [row[column] for row in sorted(df.collect())]


def test_kfold_split_writes_sorted_folds_and_overwrites_previous_output(
    spark, data_dir, tmp_path
):
    splits.kfold_split(spark, data_dir(ratings=RATING_ROWS[:3]), str(tmp_path))
    result_df = splits.kfold_split(
        spark, data_dir(ratings=RATING_ROWS[::-1]), str(tmp_path)
    )
    assert collect_column_in_order(result_df, "fold") == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    for fold in range(1, 6):
        test_rows = RATING_ROWS[2 * fold - 2 : 2 * fold]
        assert read_part_file_lines(tmp_path / f"fold{fold}.test") == to_file_lines(
            test_rows
        )
        assert read_part_file_lines(tmp_path / f"fold{fold}.base") == to_file_lines(
            set(RATING_ROWS) - set(test_rows)
        )


def test_failed_rerun_leaves_existing_splits_unchanged(
    spark, data_dir, tmp_path, monkeypatch
):
    def fail_on_last_write(writer, path):
        if next(write_counter) == 9:
            raise OSError("disk full")
        original_write(writer, path)

    splits.kfold_split(spark, data_dir(ratings=RATING_ROWS), str(tmp_path))
    original_splits = {
        split_dir: read_part_file_lines(split_dir)
        for split_dir in tmp_path.glob("fold*")
    }
    write_counter = iter(range(10))
    original_write = DataFrameWriter.text
    monkeypatch.setattr(DataFrameWriter, "text", fail_on_last_write)
    with pytest.raises(OSError, match="disk full"):
        splits.kfold_split(spark, data_dir(ratings=RATING_ROWS[:5]), str(tmp_path))
    assert {
        split_dir: read_part_file_lines(split_dir)
        for split_dir in tmp_path.glob("fold*")
    } == original_splits


def test_raw_file_splits_preserve_lines_verbatim(spark, text_file, tmp_path):
    lines = ["10 2  4.5 7", "9\t01\t3\t7\textra", "10\t1\t5\t7", "garbage"]
    options = {"ratings_path": text_file("raw", lines), "output_dir": str(tmp_path)}
    splits.kfold_split(spark, folds=2, **options)
    splits.holdout_split(spark, held_out=1, **options)
    splits.holdout_split_capped(spark, max_test=1, **options)
    expected = {
        "fold1.test": [1, 0],
        "fold1.base": [3, 2],
        "b.test": [2],
        "holdout.test": [0],
    }
    for name, indexes in expected.items():
        assert read_part_file_lines(tmp_path / name) == [
            lines[index] for index in indexes
        ]


def test_fold_summary_with_fewer_rows_than_folds(spark, data_dir):
    summary_df = splits.fold_summary(spark, data_dir(ratings=RATING_ROWS[:3]))
    assert [row[:3] for row in summary_df.collect()] == [
        (1, 1, 2),
        (2, 1, 2),
        (4, 1, 2),
    ]


@pytest.mark.parametrize(
    ("max_test", "tested"),
    [(0, [2, 3, 4, 7, 8]), (3, [2, 3, 4]), (99, [2, 3, 4, 7, 8])],
)
def test_holdout_cap_is_applied_in_file_order(
    spark, data_dir, tmp_path, max_test, tested
):
    splits.holdout_split_capped(
        spark, data_dir(ratings=RATING_ROWS), str(tmp_path), "mid", 2, 3, max_test
    )
    test_rows = [RATING_ROWS[index] for index in tested]
    assert read_part_file_lines(tmp_path / "mid.test") == to_file_lines(test_rows)
    assert read_part_file_lines(tmp_path / "mid.base") == to_file_lines(
        set(RATING_ROWS) - set(test_rows)
    )


def test_audit_detects_duplicate_across_train_and_test_sets(spark, data_dir, tmp_path):
    rows_with_duplicate = [*RATING_ROWS, (999, *RATING_ROWS[0][1:])]
    splits.holdout_split(
        spark, data_dir(ratings=rows_with_duplicate), str(tmp_path), held_out=2
    )
    audit_df = splits.split_files_audit(spark, str(tmp_path))
    assert_same_rows(audit_df.collect(), [("a", 6, 5, 1), ("b", 3, 8, 0)])


def test_release_includes_id_mappings_and_counts(spark, data_dir, tmp_path):
    viewers = [
        (9, 30, "F", "cook", "1"),
        (10, 30, None, "cook", "1"),
        (100, 30, "M", "cook", "1"),
    ]
    input_dir = data_dir(ratings=RATING_ROWS, viewers=viewers)
    ratings.ratings_release(spark, input_dir, str(tmp_path), min_ratings=3)
    assert read_part_file_lines(tmp_path / "ratings") == [
        f"1\t{movie}\t3\t\\N" for movie in (3, 2, 1)
    ]
    tables = {
        "user_map": [(9, 1)],
        "movie_map": [(13, 1), (16, 2), (19, 3)],
        "counts": [(1, 3, 3)],
    }
    for name, expected in tables.items():
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}").collect(), expected)


def test_feed_load_is_idempotent(spark, data_dir, tmp_path):
    input_dir = data_dir(rating_lines=numbered(["1::2::3", "1::2::3", "1::2"]))
    for _ in range(2):
        feed.rating_feed_load(spark, input_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/feed_ratings").count() == 2
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "line", "status"
    )
    assert quarantine_df.collect() == [("1::2", "too_few_fields")]


def test_ratings_upsert_is_idempotent_and_preserves_newer_ratings(
    spark, data_dir, tmp_path
):
    existing_rows = numbered(
        [(1, 1, 1, 100), (1, 2, 1, 100), (1, 3, 1, None), (1, 4, 1, 100)]
    )
    feeds = {
        "monday": [
            "1::1::2::99",
            "1::2::2::100",
            "1::3::2",
            "1::4::2",
            "1::5::2::50",
            "broken",
        ],
        "tuesday": ["1::2::3::100", "1::5::3::60"],
    }
    for name in ("monday", "tuesday", "monday"):
        input_dir = data_dir(ratings=existing_rows, rating_lines=numbered(feeds[name]))
        result_df = feed.ratings_upsert(spark, input_dir, str(tmp_path))
    assert sorted(result_df.collect()) == [
        (1, 1, 1.0, 100, "kept"),
        (1, 2, 3.0, 100, "updated"),
        (1, 3, 2.0, None, "updated"),
        (1, 4, 1.0, 100, "kept"),
        (1, 5, 3.0, 60, "inserted"),
    ]


def test_weather_merge_handles_duplicate_and_out_of_order_batches(spark, tmp_path):
    day = datetime.date(2024, 1, 1)
    readings = [
        ("TMIN", 50),
        ("PRCP", 25),
        ("TMIN", None),
        ("TMAX", 0),
        ("TMAX", 100),
        ("SNOW", 1),
    ]
    rows = numbered(
        ("A", day, entry_type, tenths, None) for entry_type, tenths in readings
    )
    store = DailyWeatherStore(spark, str(tmp_path))
    for start in (4, 0, 2, 0):
        store.merge(
            spark.createDataFrame(rows[start : start + 2], SCHEMAS["weather"]),
            str(start),
        )
    assert_same_rows(store.read().collect(), [("A", day, None, 50.0, 2.5, 2)])


def test_weather_upsert_merges_appended_rows_incrementally(spark, data_dir, tmp_path):
    day = datetime.date(2024, 1, 1)
    rows = numbered(("A", day, "PRCP", tenths, None) for tenths in (10, 20, 30, 40, 50))
    for row_count in (3, 5, 5):
        daily_df = weather.weather_daily_upsert(
            spark, data_dir(weather=rows[:row_count]), str(tmp_path)
        )
        assert daily_df.collect() == [
            ("A", day, None, None, float(row_count), row_count - 1)
        ]


def test_weather_upsert_merges_late_rows_and_rejects_conflicting_line_numbers(
    spark, data_dir, tmp_path
):
    def run_upsert(*lines):
        rows = [(*line, datetime.date(2024, 1, 1), "PRCP", 5, None) for line in lines]
        daily_df = weather.weather_daily_upsert(
            spark, data_dir(weather=rows), str(tmp_path), 1
        )
        return sorted(row.station_id for row in daily_df.collect())

    assert run_upsert((5, "A")) == ["A"]
    assert run_upsert((1, "B")) == ["A", "B"]
    with pytest.raises(ValueError, match="line 1 was merged before"):
        run_upsert((1, "C"), (2, "D"))
    assert run_upsert() == ["A", "B"]
