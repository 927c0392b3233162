"""Test raw-file jobs against hand-computed results. All inputs, valid or malformed, are synthetic."""

import datetime

import pytest

from tallyloom.plans import books, catalog, people, ratings, weather
from tallyloom.plans.loading import import_table
from tallyloom.sources.tables import read_table
from tests.comparison import assert_same_rows

PEOPLE_LINES = [
    "0,Ann,13,10",
    "1,Bo,19,1",
    "2,Cy,19,2",
    "3,,19,2",
    "4,Ed,20,7",
    "5,Flo,12,3",
]


def read_rejected_lines(spark, output_dir):
    return sorted(
        row.line for row in spark.read.parquet(f"{output_dir}/rejected_lines").collect()
    )


def test_histogram_sorts_numerically_and_handles_mixed_whitespace(spark, text_file):
    path = text_file("ratings", ["1 2 10 5", " 1\t\t2  2\t5", "3 4 2 5", "3 4 \\N 5"])
    expected = [(2, 2, 1, "2 2"), (10, 1, 2, "10 1"), (None, 1, 3, None)]
    assert ratings.rating_histogram(spark, path).collect() == expected


def test_popular_movies_break_ties_by_id_with_null_last(spark, text_file):
    path = text_file(
        "ratings", [f"1\t{movie}\t3\t0" for movie in ("9", "9", "", "", "8", "7")]
    )
    top_movies = ratings.popular_movies(spark, path, k=3)
    assert top_movies.collect() == [(1, 9, 2), (2, None, 2), (3, 7, 1)]


def test_friends_by_age_truncates_means_and_rejects_malformed_lines(
    spark, text_file, tmp_path
):
    path = text_file("people", [*PEOPLE_LINES, "x,Gil,12,6", '6,"Hal, Jr",12,9', ""])
    means = people.friends_by_age_truncated(spark, path, str(tmp_path))
    assert_same_rows(means.collect(), [(12, 2, 4), (13, 1, 10), (19, 3, 1), (20, 1, 7)])
    assert read_rejected_lines(spark, tmp_path) == ["", '6,"Hal, Jr",12,9']


def test_rounded_means_resolve_columns_by_name(spark, text_file):
    path = text_file(
        "people", ["friends,name,age", '1,"A, ""B""",19', "2,C,19", "2,D,19", "4,E,"]
    )
    means = people.friends_by_age_rounded(spark, path)
    assert means.collect() == [(None, None, 4.0, 1), (19, 19.0, 1.67, 2)]


def test_rounded_means_handle_multiline_csv_fields(spark, text_file):
    path = text_file("people", ["id,name,age,friends", '1,"A', 'B",30,10', "2,C,30,20"])
    assert people.friends_by_age_rounded(spark, path).collect() == [(30, 30.0, 15.0, 1)]


def test_query_people_runs_sql_on_valid_rows(spark, text_file, tmp_path):
    path = text_file("people", [*PEOPLE_LINES, "x,Gil,15,6"])
    teenagers = people.query_people(spark, path, output_dir=str(tmp_path))
    expected = [(0, "Ann", 13, 10), (1, "Bo", 19, 1), (2, "Cy", 19, 2), (3, "", 19, 2)]
    assert_same_rows(teenagers.collect(), expected)
    assert read_rejected_lines(spark, tmp_path) == ["x,Gil,15,6"]
    assert people.query_people(
        spark, path, "SELECT max(age) FROM people"
    ).collect() == [(20,)]


def test_min_temperature_includes_all_types_containing_tmin(spark, text_file):
    readings = [
        "A,TMIN,-120",
        "A,TMIN,-50",
        "A,TMAX,-200",
        "B,XTMIN,10",
        "C,tmin,0",
        "D,TMIN,",
    ]
    path = text_file(
        "weather", [line.replace(",", ",18000101,", 1) + ",,,E," for line in readings]
    )
    expected = [("A", 10.4, "A\t10.40F"), ("B", 33.8, "B\t33.80F")]
    assert_same_rows(weather.min_temperature(spark, path).collect(), expected)


def test_words_with_same_ascii_form_are_counted_separately(spark, text_file):
    path = text_file("book", ["Café, café! CAF", "it's a_b 42.", "é"])
    single_occurrences = [
        (word, word, 1, 1) for word in ("42", "a_b", "caf", "it", "s")
    ]
    assert books.word_counts(spark, path).collect() == [
        *single_occurrences,
        ("café", "caf", 2, 6),
    ]


def test_catalog_load_writes_typed_columns(spark, text_file, tmp_path):
    lines = ["1| Émur (1994) |4-Nov-1994||u|0|1|1" + "|0" * 16, "2||31-Nov-1994"]
    movies_path = text_file("movies", lines, "latin-1")
    genres_path = text_file("genres", ["noir|2", "epic|1", "farce|0", ""])
    catalog.movie_catalog_load(spark, movies_path, genres_path, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/catalog").collect(),
        [
            (1, "Émur (1994)", 1994, datetime.date(1994, 11, 4), "epic|noir", 2),
            (2, None, None, None, "", 0),
        ],
    )


@pytest.fixture
def tiny_file_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_import_numbers_lines_across_files_and_splits(
    spark, text_file, tmp_path, tiny_file_blocks
):
    for name, users in {
        "b": range(4, 201),
        "a": range(1, 4),
        "c": range(201, 206),
    }.items():
        text_file(f"raw/{name}", [f"{user}\t5\t\\N\t0" for user in users])
    import_table(spark, "ratings", f"{tmp_path}/raw", f"{tmp_path}/data")
    imported_df = read_table(spark, f"{tmp_path}/data", "ratings")
    assert_same_rows(imported_df.collect(), [(n, n, 5, None, 0) for n in range(1, 206)])


def test_import_assigns_one_book_id_per_file(spark, text_file, tmp_path):
    text_file("raw/first", ["one", ""])
    text_file("raw/second", ["two"])
    imported_df = import_table(spark, "book_lines", f"{tmp_path}/raw")
    assert_same_rows(imported_df.collect(), [(1, 1, "one"), (2, 1, ""), (3, 2, "two")])


def test_import_preserves_leading_zeros_in_codes(spark, text_file):
    imported_df = import_table(
        spark, "viewers", text_file("viewers", ["1|24||cook|00210"])
    )
    assert imported_df.collect() == [(1, 24, None, "cook", "00210")]


def test_import_parses_dates_with_and_without_hyphens(spark, text_file):
    path = text_file("weather", ["A,18000102,TMIN,-5,", "A,1800-01-02,TMAX,,S"])
    obs_dates = [row.obs_date for row in import_table(spark, "weather", path).collect()]
    assert obs_dates == [datetime.date(1800, 1, 2)] * 2


@pytest.mark.parametrize(
    ("table", "good", "bad"),
    [
        (
            "ratings",
            "1\t2\t\t4",
            {"garbage": "too_few_fields", "1\t2\t4.5\t4": "bad_value"},
        ),
        (
            "movies",
            "1|Émur|||" + "|0" * 19,
            {'2|"Ópen|||' + "|0" * 19: "too_few_fields"},
        ),
        ("weather", "A,18000102,TMIN,-5,,,E,", {"A,18001302,TMIN,-5,": "bad_value"}),
    ],
)
def test_import_quarantines_malformed_lines(
    spark, text_file, tmp_path, table, good, bad
):
    imported_df = import_table(
        spark, table, text_file("raw", [good, *bad], "latin-1"), str(tmp_path)
    )
    assert imported_df.count() == 1
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected/{table}")
    assert dict(rejected_df.select("line", "status").collect()) == bad


def test_import_applies_column_mapping_to_people_header(spark, text_file, tmp_path):
    path = text_file(
        "raw", ["userID,age,name,friends", '1,30,"A', 'B",10', "2,old,C,20"]
    )
    with pytest.raises(ValueError, match="no person_id, person_name"):
        import_table(spark, "people", path)
    column_mapping = "userID=person_id,name=person_name"
    imported_df = import_table(
        spark, "people", path, str(tmp_path), columns=column_mapping
    )
    assert imported_df.collect() == [(1, "A\nB", 30, 10)]
    assert spark.read.parquet(f"{tmp_path}/rejected/people").collect() == [
        ("2,old,C,20",)
    ]


def test_incremental_import_starts_numbering_at_first_line(spark, text_file):
    imported_df = import_table(
        spark, "hero_graph", text_file("raw", ["1 2", "3"]), first_line=10
    )
    assert_same_rows(imported_df.collect(), [(10, "1 2"), (11, "3")])


def test_import_rejects_unknown_table(spark):
    with pytest.raises(ValueError, match="unknown table"):
        import_table(spark, "films", "anywhere")
