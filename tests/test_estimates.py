"""Tests that compare approximate aggregates, distribution fits and bootstrap results with reference calculations."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossdev import Book
from lossdev.functions.draws import uniform_to_poisson, uniform
from lossdev.operators import bootstrap, durations, reserving
from lossdev.plans import reporting
from lossdev.plans.reserving import bootstrap_reserve_range
from lossdev.plans.statements import load_statement
from lossdev.sources.scratch import materialise
from tests.builders import (
    assumptions,
    global_parameter_rows,
    make_df,
    header,
    payment,
    yearly_rows,
    write_tables,
)
from tests.support import (
    as_dicts,
    column_by_key,
    data_folder,
    index_by_key,
    run_duckdb_query,
)

COUNTS_SCHEMA = (
    "portfolio_id bigint, rating_group string, measure string, days int, claims bigint"
)


def test_approx_payment_quantiles_are_within_rank_error(spark):
    folder = data_folder("sf0.01")
    amounts = defaultdict(list)
    for row in as_dicts(run_duckdb_query(load_statement("valid_payments"), folder)):
        amounts[row["rating_group"], row["accident_year"]].append(row["amount"])
    approx_quantiles = index_by_key(
        reporting.approx_payment_quantiles(spark, folder),
        "rating_group",
        "accident_year",
    )
    assert set(approx_quantiles) == set(amounts)
    for key, values in amounts.items():
        row, count = approx_quantiles[key], len(values)
        assert (row["payment_count"], row["max_amount"]) == (count, max(values))
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (quantile + 0.001) * count + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (quantile - 0.001) * count - 1
            )


@pytest.mark.parametrize("book", ["sample", "odd"])
def test_approx_active_claims_are_close_to_exact_distinct_count(
    spark, odd_folder, book
):
    folder = odd_folder if book == "odd" else data_folder("sf0.01")
    claims_by_period = defaultdict(list)
    for row in as_dicts(
        run_duckdb_query(
            "SELECT claim_id, transaction_date AS day FROM claims_transactions", folder
        )
    ):
        if row["day"] and row["day"] <= date(2025, 12, 31):
            for period in [
                (row["day"].year, row["day"].month),
                (row["day"].year, None),
                (None, None),
            ]:
                claims_by_period[period].append(row["claim_id"])
    approx_counts = index_by_key(
        reporting.approx_active_claims(spark, folder), "calendar_year", "month_no"
    )
    assert set(approx_counts) == set(claims_by_period)
    for period, claim_ids in claims_by_period.items():
        assert approx_counts[period]["row_count"] == len(claim_ids)
        assert approx_counts[period]["active_claims"] == pytest.approx(
            len(set(claim_ids)), rel=0.03
        )


@pytest.mark.parametrize("shape, scale", [(0.6, 300), (1.7, 500), (90, 800)])
def test_settlement_fit_maximises_censored_likelihood(spark, shape, scale):
    rng = np.random.default_rng(3)
    settlement_times = np.ceil(scale * rng.weibull(shape, 4000))
    censoring_times = rng.integers(1, 1500, 4000)
    times = np.minimum(settlement_times, censoring_times)
    is_closed = settlement_times <= censoring_times
    counts = Counter(
        zip(
            np.where(is_closed, durations.SETTLED, durations.STILL_OPEN).tolist(),
            times.tolist(),
        )
    )
    rows = [
        (1, "A", measure, int(time) - 1, claim_count)
        for (measure, time), claim_count in counts.items()
    ]
    rows += [
        (1, "A", durations.SETTLED, -5, 1),
        (1, "open", durations.STILL_OPEN, 7, 2),
    ]
    rows += [(1, "thin", durations.SETTLED, days, 50) for days in range(9)]
    fits = index_by_key(
        durations.settlement_time_fit(make_df(spark, COUNTS_SCHEMA, rows)),
        "rating_group",
    )

    def log_likelihood(k, s):
        return np.sum(np.log(k / s) + (k - 1) * np.log(times[is_closed] / s)) - np.sum(
            (times / s) ** k
        )

    k, s = fits["A"]["shape"], fits["A"]["scale_days"]
    assert (k, s) == pytest.approx((shape, scale), rel=0.1)
    for perturbation in (0.9999, 1.0001):
        assert log_likelihood(k, s) > max(
            log_likelihood(k * perturbation, s), log_likelihood(k, s * perturbation)
        )
    assert math.exp(-((fits["A"]["median_days"] / s) ** k)) == pytest.approx(0.5)
    assert (fits["A"]["closed_claims"], fits["A"]["open_claims"]) == (
        is_closed.sum(),
        (~is_closed).sum(),
    )
    assert fits["thin"]["shape"] is fits["open"]["scale_days"] is None


def test_bootstrap_replicate_matches_explicitly_resampled_book(odd_book):
    seed, replicate = 4, 2
    claims_df = materialise(odd_book.claim_cohorts)
    payments_df = materialise(odd_book.payments)
    weight = uniform_to_poisson(uniform(seed, F.xxhash64("claim_id"), replicate))

    def repeat_by_weight(df):
        return materialise(
            df.withColumn("copy", F.explode(F.array_repeat(F.lit(0), weight))).drop(
                "copy"
            )
        )

    resampled_book = odd_book.using(
        claim_cohorts=repeat_by_weight(claims_df),
        payments=repeat_by_weight(payments_df),
    )
    totals_df = reserving.portfolio_totals(resampled_book.projected).filter(
        "scenario = 'Base'"
    )
    expected = column_by_key(totals_df, "reserve", "portfolio_id", "method")
    cohorts_df = bootstrap.resample_cohorts(
        bootstrap.claim_development(claims_df, payments_df), replicate, seed
    )
    reserves_df = bootstrap.replicate_reserves(
        cohorts_df, replicate, odd_book.basis, odd_book.on_level
    )
    actual = column_by_key(
        reserves_df.filter(F.col("replicate") == replicate),
        "reserve",
        "portfolio_id",
        "method",
    )
    # This replicate of portfolio 4 is missing a development factor, so it falls back to the original book's factor.
    assert (
        expected.pop((4, "ChainLadder")) is None and actual.pop((4, "ChainLadder")) > 0
    )
    assert any(expected.values()) and actual == pytest.approx(expected)


def test_sparse_portfolio_keeps_all_replicates_and_portfolio_without_reserve_has_none(
    spark, tmp_path
):
    # In portfolio 1, every development factor depends on a single mature claim. Portfolio 2 has no mature claims.
    claims = {
        "old": (1, "2020-01-01"),
        "new": (1, "2025-01-01"),
        "lone": (2, "2025-01-01"),
    }
    tables = {
        "claims_header": [
            header(claim_id, day, day, portfolio=portfolio)
            for claim_id, (portfolio, day) in claims.items()
        ],
        "claims_transactions": [
            *[
                payment(claim_id, claim_id, day, "100")
                for claim_id, (_, day) in claims.items()
            ],
            payment("later", "old", "2021-01-01", "50"),
        ],
        "earned_premium": yearly_rows("earned_premium_000", {2020: "1", 2025: "1"}),
        "rate_changes": yearly_rows("rate_change", {2020: "0", 2025: "0"}),
        "assumptions_by_group": [assumptions(), assumptions(portfolio=2)],
        "assumptions_global": global_parameter_rows(),
    }
    ranges = index_by_key(
        bootstrap_reserve_range(spark, write_tables(tmp_path, tables)),
        "portfolio_id",
        "method",
    )
    assert {
        (row["portfolio_id"], row["replicates"], row["p50"] is None)
        for row in ranges.values()
    } == {
        (1, 200, False),
        (2, 0, True),
    }
    # The factor is always 1.5, so each replicate's reserve is 50 times the new claim's resampling weight.
    chain_ladder = ranges[1, "ChainLadder"]
    assert (
        chain_ladder["booked_reserve"],
        chain_ladder["p05"],
        chain_ladder["p50"],
    ) == (50, 0, 50)
    assert (chain_ladder["mean_reserve"], chain_ladder["std_error"]) == pytest.approx(
        (50, 50), rel=0.2
    )


def test_reserve_range_contains_booked_reserve(spark):
    folder = data_folder("sf0.001")
    totals_df = reserving.portfolio_totals(Book.open(spark, folder).projected).filter(
        "scenario = 'Base'"
    )
    ranges = as_dicts(bootstrap_reserve_range(spark, folder, replicates=60))
    key_cols = "portfolio_id", "method"
    assert column_by_key(ranges, "booked_reserve", *key_cols) == pytest.approx(
        column_by_key(totals_df, "reserve", *key_cols)
    )
    for row in (row for row in ranges if row["booked_reserve"]):
        assert row["p05"] < row["booked_reserve"] < row["p95"]
        assert 0 <= row["chance_cover_exhausted"] <= row["chance_cover_pays"] < 1
        assert 0 <= row["expected_recovery"] <= row["exhaustion"] - row["attachment"]
