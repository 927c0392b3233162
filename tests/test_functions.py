import datetime
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyloom.functions import dates, fields, numeric, text


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@pytest.mark.parametrize(
    ("pattern", "cases"),
    [
        (
            fields.ID,
            {" 007 ": 7, "9" * 18: 10**18 - 1, "9" * 19: None, "-1": None, "1\n": None},
        ),
        (
            fields.INTEGER,
            {"+5": 5, " -5": -5, "5.0": None, "\t5": None, "": None, "٥": None},
        ),
        (
            fields.UNIX_SECONDS,
            {"0": 0, "1" * 10: 1111111111, "1" * 11: None, None: None},
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, pattern, cases):
    parsed = evaluate(spark, lambda value: fields.parse_long(value, pattern), cases)
    assert parsed == list(cases.values())


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("aZ_9 '-\téÉß²́ЖΣσ カ😀İ"), min_size=20, max_size=20))
def test_tokenization_matches_python_regex(spark, lines):
    assert evaluate(spark, text.words, lines) == [
        re.findall(r"\w+", s.lower()) for s in lines
    ]


def test_ascii_only_drops_non_ascii_characters(spark):
    assert evaluate(spark, text.ascii_only, ["café 😀!", "é", None]) == [
        "caf !",
        "",
        None,
    ]


def test_parse_catalog_date_requires_exact_format_and_valid_date(spark):
    cases = {
        "04-Nov-2018": datetime.date(2018, 11, 4),
        "29-Feb-2020": datetime.date(2020, 2, 29),
        "4-Jan-1500": datetime.date(1500, 1, 4),
        "29-Feb-2021": None,
        "00-Nov-2018": None,
        "04-NOV-2018": None,
        "04-Nov-18": None,
        " 04-Nov-2018": None,
        "2018": None,
    }
    assert evaluate(spark, dates.parse_catalog_date, cases) == list(cases.values())


def test_utc_day_rolls_over_at_midnight(spark):
    days = evaluate(spark, dates.utc_day, [-1, 86_399, 86_400], "bigint")
    assert list(map(str, days)) == ["1969-12-31", "1970-01-01", "1970-01-02"]


@pytest.mark.parametrize(
    ("values", "mean"),
    [([1, 2, 2], 1), ([-1, -2, -2], -1), ([2**63 - 1] * 3, 2**63 - 1)],
)
def test_truncated_mean_rounds_toward_zero_without_overflow(spark, values, mean):
    assert evaluate(spark, numeric.truncated_mean, values, "bigint") == [mean]


@pytest.mark.parametrize(
    ("values", "mean"),
    [([2] + [1] * 199, 1.01), ([-1] + [0] * 7, -0.13), ([None], None)],
)
def test_rounded_mean_rounds_half_away_from_zero(spark, values, mean):
    assert evaluate(
        spark, lambda value: numeric.rounded_mean(value, 2), values, "int"
    ) == [mean]


def test_cosine_similarity_is_zero_when_undefined(spark):
    infinity = float("inf")
    sums = [
        [6.0, 4.0, 9.0],
        [0.0, 0.0, 9.0],
        [None, None, 9.0],
        [None, 4.0, 9.0],
        [infinity] * 3,
    ]
    scores = evaluate(
        spark,
        lambda s: numeric.cosine_similarity(s[0], s[1], s[2]),
        sums,
        "array<double>",
    )
    assert scores == [1.0, 0.0, 0.0, None, 0.0]
