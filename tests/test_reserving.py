"""Tests for the three reserving methods, stress scenarios and cover valuation on a hand-calculated three-year triangle.

paid   12    24    36        premium   rate change
2023   100   150   165       300       0
2024   200   450             600       +25%
2025   300                   1000      +20%
"""

import math

import pytest
from pyspark.sql import functions as F

from lossdev import Settings
from lossdev.operators import cover, development, reserving, stress, trend
from lossdev.sources.scratch import materialise
from lossdev.vocabulary import (
    BASE,
    BORNHUETTER_FERGUSON,
    CHAIN_LADDER,
    EXPECTED_CLAIMS,
    EXTENSION,
    METHODS,
)
from tests.builders import (
    assumptions,
    global_parameter_rows,
    make_df,
    header,
    payment,
    yearly_rows,
)
from tests.support import as_dicts, column_by_key, index_by_key

THREE_YEAR_SETTINGS = Settings(first_year=2023, final_age_months=36)
INCREMENTS = {2023: [100, 50, 15], 2024: [200, 250], 2025: [300]}
PAID = {2023: 165, 2024: 450, 2025: 300}
CDF = {2023: 1.0, 2024: 1.1, 2025: 2.2}
EARNED = {2023: 300, 2024: 600, 2025: 1000}
ON_LEVEL = {2023: 450, 2024: 720, 2025: 1000}
TREND = {2023: 1.21, 2024: 1.1, 2025: 1.0}
FIRST_PORTFOLIO_FILTER = "portfolio_id = 1"


@pytest.fixture(scope="module")
def book(make_book):
    """Build a book with three portfolios.

    Portfolio 1 is the triangle above, 2 has the same claims but no premium, and 3 has only one immature claim.
    """
    cohorts = [(portfolio, year) for portfolio in (1, 2) for year in INCREMENTS] + [
        (3, 2025)
    ]
    raw_book = make_book(
        THREE_YEAR_SETTINGS,
        claims_header=[
            header(f"{p}-{year}", f"{year}-01-01", f"{year}-01-01", portfolio=p)
            for p, year in cohorts
        ],
        claims_transactions=[
            payment(
                f"{p}-{year}-{lag}", f"{p}-{year}", f"{year + lag}-07-01", str(amount)
            )
            for p, year in cohorts
            for lag, amount in enumerate(INCREMENTS[year])
        ],
        earned_premium=yearly_rows(
            "earned_premium_000", {2023: "0.3", 2024: "0.6", 2025: "1"}
        ),
        rate_changes=yearly_rows("rate_change", {2023: "0", 2024: "0.25", 2025: "0.2"}),
        assumptions_by_group=[
            assumptions(portfolio=portfolio) for portfolio in (1, 2, 3)
        ],
        assumptions_global=global_parameter_rows(),
    )
    materialised_book = raw_book.using(cohorts=materialise(raw_book.cohorts))
    return materialised_book.using(context=materialise(materialised_book.context))


def expected_reserves(
    tail: float = 1.0, shock: float = 0.0, wait: float = 0.0
) -> dict[tuple[int, str], float]:
    """Return the expected reserves by accident year and method.

    The credibility weight is 0.5: the two experience years have two claims in total, and full credibility requires eight.
    """
    indication = (165 * 1.21 + 495 * 1.1) * tail / (450 + 720)
    a_priori = (indication + 0.6) / 2
    reserves = {}
    for year, paid in PAID.items():
        expected = ON_LEVEL[year] * a_priori / TREND[year]
        outstanding = [
            paid * CDF[year] * tail - paid,
            expected - paid,
            expected - expected / (CDF[year] * tail),
        ]
        for method, amount in zip(METHODS, outstanding):
            reserves[year, method] = max(amount, 0) * (1 + shock) ** (
                year - 2023 + wait
            )
    return reserves


def expected_total_reserve(method: str, **scenario: float) -> float:
    return sum(expected_reserves(**scenario)[year, method] for year in PAID)


def test_development_factors_are_volume_weighted_and_propagate_nulls(book):
    factors = index_by_key(
        development.development_factors(book.cohorts, THREE_YEAR_SETTINGS),
        "portfolio_id",
        "dev_age_months",
    )
    assert [factors[1, age]["ldf"] for age in (12, 24, 36)] == pytest.approx(
        [600 / 300, 1.1, None]
    )
    assert [factors[1, age]["cdf"] for age in (12, 24, 36)] == pytest.approx(
        [2.2, 1.1, 1]
    )
    assert [factors[3, age]["cdf"] for age in (12, 24, 36)] == [None, None, 1]


def test_premium_is_on_levelled_and_experience_period_only_includes_mature_years(book):
    cohorts = as_dicts(book.priced.filter(FIRST_PORTFOLIO_FILTER))
    assert column_by_key(cohorts, "on_level_premium", "accident_year") == pytest.approx(
        ON_LEVEL
    )
    assert column_by_key(cohorts, "trend_factor", "accident_year") == pytest.approx(
        TREND
    )
    assert column_by_key(cohorts, "in_experience_period", "accident_year") == {
        2023: True,
        2024: True,
        2025: False,
    }
    assert {row["credibility_z"] for row in cohorts} == {0.5}


@pytest.mark.parametrize(
    "scenario, stresses", [(BASE, ()), (EXTENSION, (1.04, 0.05, 1.5))]
)
def test_reserves_and_combined_ratios_match_hand_calculated_values(
    book, scenario, stresses
):
    results = as_dicts(
        reserving.reserve_results(book.projected)
        .filter(FIRST_PORTFOLIO_FILTER)
        .filter(F.col("scenario") == scenario)
    )
    reserves = expected_reserves(*stresses)
    combined_ratios = {
        key: (PAID[key[0]] + reserve) / EARNED[key[0]] + 0.3
        for key, reserve in reserves.items()
    }
    assert reserves[2024, EXPECTED_CLAIMS] == 0
    assert column_by_key(
        results, "reserve", "accident_year", "method"
    ) == pytest.approx(reserves)
    assert column_by_key(
        results, "combined_ratio", "accident_year", "method"
    ) == pytest.approx(combined_ratios)


def test_projection_gaps_reports_groups_with_missing_inputs(book):
    gaps = index_by_key(reserving.projection_gaps(book.projected), "portfolio_id")
    assert set(gaps) == {2, 3}
    assert gaps[2]["methods"] == f"{EXPECTED_CLAIMS},{BORNHUETTER_FERGUSON}"
    assert gaps[2]["missing_inputs"] == "on_level_premium,experience_indication"
    assert gaps[3]["missing_inputs"].startswith("development_factor")


def test_severity_trend_compares_years_at_common_maturity(book):
    trends = index_by_key(trend.severity_trend(book.trended), "portfolio_id")
    assert (trends[1]["common_maturity"], trends[1]["estimated_trend"]) == (
        24,
        pytest.approx(450 / 150 - 1),
    )
    assert (trends[3]["point_count"], trends[3]["estimated_trend"]) == (1, None)


def test_large_loss_cap_accounts_for_claims_without_payments(make_book):
    amounts = {
        "A": {2023: [10, 10, 9000], 2024: [20, 20, 5000]},
        "B": {2023: [7], 2024: [8]},
    }
    cohorts = [(group, year) for group in amounts for year in (2023, 2024)]
    raw_book = make_book(
        THREE_YEAR_SETTINGS,
        claims_header=[
            header(f"{g}{y}-{n}", f"{y}-01-01", f"{y}-01-01", g)
            for g, y in cohorts
            for n in range(100)
        ],
        claims_transactions=[
            payment(f"{g}{y}-{n}", f"{g}{y}-{n}", f"{y}-07-01", str(amount))
            for g, y in cohorts
            for n, amount in enumerate(amounts[g][y])
        ],
        assumptions_by_group=[assumptions(group) for group in amounts],
        assumptions_global=global_parameter_rows(),
    )
    trends = index_by_key(
        trend.trimmed_severity_trend(materialise(raw_book.trended), raw_book.payments),
        "rating_group",
    )
    actual = {
        group: (row["cap_amount"], row["capped_claims"], row["trimmed_trend"])
        for group, row in trends.items()
    }
    assert actual == {"A": (20, 2, pytest.approx(60 / 40 - 1)), "B": (0, 2, None)}


def test_stress_grid_recomputes_a_priori_for_each_tail_factor(book):
    grid_df = stress.stress_grid(
        book.priced.filter(FIRST_PORTFOLIO_FILTER), [0, 20], [0, 7], THREE_YEAR_SETTINGS
    )
    reserves = column_by_key(grid_df, "reserve", "method", "tail_pct", "shock_pct")
    assert len(reserves) == 12
    for (method, tail, shock), reserve in reserves.items():
        assert reserve == pytest.approx(
            expected_total_reserve(
                method, tail=1 + tail / 100, shock=shock / 100, wait=1.5
            )
        )


def test_cover_is_priced_on_booked_reserve_and_exhausted_at_breakeven(book):
    valuations = index_by_key(
        cover.cover_valuation(book.covers).filter(FIRST_PORTFOLIO_FILTER),
        "booked_method",
        "scenario",
    )
    for method in METHODS:
        booked = expected_total_reserve(method)
        assumed = valuations[method, "Assumed stress"]
        breakeven = valuations[method, "Breakeven"]
        stressed_reserve = expected_total_reserve(
            method, tail=1.04, shock=0.05, wait=1.5
        )
        assert assumed["premium"] == pytest.approx(booked * 0.4 * 0.2)
        assert assumed["recovery"] == pytest.approx(stressed_reserve - booked * 1.1)
        breakeven_reserve = expected_total_reserve(
            method, tail=1.04, shock=breakeven["inflation_shock"], wait=1.5
        )
        assert breakeven_reserve == pytest.approx(booked * 1.5, rel=1e-5)


def test_breakeven_tail_exhausts_cover(book):
    tail_factors = column_by_key(
        cover.breakeven_tail(book.projected.filter(FIRST_PORTFOLIO_FILTER)),
        "tail_factor",
        "booked_method",
    )
    for method in METHODS:
        assert expected_total_reserve(
            method, tail=tail_factors[method]
        ) == pytest.approx(expected_total_reserve(method) * 1.5, rel=1e-5)


def test_cover_gaps_reports_covers_that_cannot_be_valued(book):
    gap_keys = set(
        index_by_key(cover.cover_gaps(book.covers), "portfolio_id", "booked_method")
    )
    assert gap_keys == {
        (portfolio, method) for portfolio in (2, 3) for method in METHODS
    } - {(2, CHAIN_LADDER)}


def test_recovery_is_clamped_between_zero_and_limit(spark):
    rows = [(reserve, 110.0, 40.0) for reserve in (90.0, 125.0, 500.0, None)]
    layers_df = make_df(
        spark, "reserve double, attachment double, adc_limit double", rows
    )
    recoveries_df = layers_df.withColumn("recovery", cover.recovery(F.col("reserve")))
    assert column_by_key(recoveries_df, "recovery", "reserve") == {
        90: 0,
        125: 15,
        500: 40,
        None: None,
    }


def test_breakeven_handles_solved_already_exhausted_and_unreachable_outcomes(spark):
    rows = [
        ([{"lag": lag, "unpaid": unpaid}], 200.0)
        for lag, unpaid in [(2.0, 100.0), (2.0, 200.0), (0.0, 100.0)]
    ]
    covers_df = make_df(
        spark,
        "exposure array<struct<lag:double,unpaid:double>>, exhaustion double",
        rows,
    )
    breakeven_df = cover.with_breakeven(
        covers_df, "shock", cover.reserve_at_shock, cover.SHOCK_RANGE
    )
    expected = {
        cover.SOLVED: math.sqrt(2) - 1,
        cover.ALREADY_EXHAUSTED: 0,
        cover.UNREACHABLE: None,
    }
    assert column_by_key(breakeven_df, "shock", "outcome") == pytest.approx(
        expected, abs=1e-6
    )
