"""Tests for the shared column expressions and settings."""

import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lossdev import Settings
from lossdev.functions import dates
from lossdev.functions.arithmetic import clip_lower, clip_upper, strict_sum, safe_divide
from lossdev.functions.bisection import bisect
from lossdev.functions.draws import uniform_to_poisson, uniform
from lossdev.functions.money import parse_amount
from tests.builders import day, make_df, utc_timestamp
from tests.support import column_by_key


def parse_amounts(spark, texts):
    df = make_df(spark, "text string", [(text,) for text in set(texts)])
    return column_by_key(
        df.withColumn("money", parse_amount(F.col("text"))), "money", "text"
    )


def test_parse_amount_parses_plain_numbers_with_half_up_rounding(spark):
    expected = {
        "950": "950",
        "951.7": "951.70",
        "007.005": "7.01",
        "-0.005": "-0.01",
        "0." + "4" * 60: "0.44",
    }
    assert parse_amounts(spark, expected) == {
        text: Decimal(amount) for text, amount in expected.items()
    }


def test_parse_amount_returns_null_for_invalid_input(spark):
    # Synthetic examples of data entry errors.
    texts = [
        None,
        "",
        "-",
        "NaN",
        "1e3",
        "+5",
        ".5",
        "5.",
        "1,200",
        " 5",
        "5\n",
        "５",
        "9" * 17,
        "9" * 16 + ".995",
    ]
    assert parse_amounts(spark, texts) == dict.fromkeys(texts)


@settings(max_examples=5, deadline=None, database=None)
@given(
    texts=st.lists(st.text("0123456789-. e", max_size=22), min_size=100, max_size=100)
)
def test_parse_amount_matches_python_decimal(spark, texts):
    def parse_with_decimal(text):
        if not re.fullmatch(r"-?\d+(\.\d+)?", text):
            return None
        value = Decimal(text).quantize(
            Decimal("0.01"), context=Context(50, ROUND_HALF_UP)
        )
        return value if abs(value) < 10**16 else None

    assert parse_amounts(spark, texts) == {
        text: parse_with_decimal(text) for text in texts
    }


def test_arithmetic_returns_null_for_null_input_or_zero_divisor(spark):
    df = make_df(spark, "known double, unknown double", [(2.0, None)])
    non_null_col = F.col("known")
    null_col = F.col("unknown")
    exprs = [
        clip_lower(null_col, 0.0),
        clip_lower(non_null_col, null_col),
        clip_upper(null_col, 1.0),
        safe_divide(non_null_col, 0.0),
    ]
    assert set(df.select(*exprs).first()) == {None}


def test_strict_sum_is_null_if_any_included_value_is_null(spark):
    df = make_df(
        spark,
        "value double, is_term boolean",
        [(1.0, True), (2.0, True), (None, False)],
    )
    assert tuple(
        df.agg(strict_sum("value"), strict_sum("value", where=F.col("is_term"))).first()
    ) == (None, 3.0)


def test_completed_months_accounts_for_day_of_month(spark):
    date_ranges = [
        ("2024-05-31", "2024-06-30"),
        ("2024-05-30", "2024-06-30"),
        ("2024-05-15", "2023-05-14"),
    ]
    df = make_df(
        spark,
        "start date, end date",
        [(day(start), day(end)) for start, end in date_ranges],
    )
    month_diffs = [
        diff_fn(F.col("start"), F.col("end"))
        for diff_fn in (dates.completed_months, dates.month_boundaries)
    ]
    assert list(map(tuple, df.select(*month_diffs).collect())) == [
        (0, 1),
        (1, 1),
        (-13, -12),
    ]


def test_utc_date_and_week_start_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    utc_sunday = dates.utc_date(F.lit(utc_timestamp("2025-03-09 23:30")))
    actual = session.range(1).select(utc_sunday, dates.week_start(utc_sunday)).first()
    assert tuple(actual) == (date(2025, 3, 9), date(2025, 3, 3))


def test_bisect_finds_root_per_row(spark):
    roots_df = spark.range(1, 4).withColumn(
        "root", bisect(lambda x: x * x >= F.col("id"), 0, 2, 30)
    )
    assert column_by_key(roots_df, "root", "id") == pytest.approx(
        {n: math.sqrt(n) for n in (1, 2, 3)}, abs=1e-8
    )


def test_uniform_and_poisson_samples_have_expected_moments(spark):
    samples_df = (
        spark.range(100_000)
        .select(uniform(5, "id").alias("u"))
        .withColumn("n", uniform_to_poisson(F.col("u")))
    )
    moments = samples_df.agg(F.avg("u"), F.avg("n"), F.variance("n")).first()
    assert tuple(moments) == pytest.approx((0.5, 1, 1), abs=0.02)


def test_midyear_valuation_uses_previous_year_end():
    midyear = Settings(valuation_date=date(2025, 6, 30), final_age_months=36)
    assert (midyear.latest_year, midyear.ages, midyear.last_mature_year) == (
        2024,
        [12, 24, 36],
        2022,
    )


@pytest.mark.parametrize("choice", [{"final_age_months": 30}, {"first_year": 2026}])
def test_rejects_invalid_settings(choice):
    with pytest.raises(ValueError):
        Settings(**choice)
