"""A small edge-case dataset. All of the data, including the corrupted amounts, is synthetic test data.

Portfolios 1 and 2 have complete reserving inputs. Portfolio 3 has missing premium and assumptions, 4 has accidents
outside the triangle's year range, and 5 has no report date to impute from. The ledger is skewed: one claim accounts
for about a third of the rows, and one duplicated entry for a sixth.
"""

from datetime import date, timedelta
from itertools import product
from random import Random

from lossdev.vocabulary import (
    ESTIMATE,
    ESTIMATED_TREND_PARAMETER,
    GROUP_PARAMETERS,
    METHODS,
    PAYMENT,
    SCENARIOS,
)
from tests.builders import (
    GLOBAL_PARAMETER_DEFAULTS,
    assumptions,
    global_parameter_rows,
    header,
    utc_timestamp,
    payment,
    handler_row,
    yearly_rows,
)

SKEWED_CLAIM_ID = "bulk"
YEARS = range(2020, 2026)
GROUPS = list(product([1, 2, 3, 4], "AB"))
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "N/A",
    "-",
    "1e3",
    " 5",
    "5\n",
    "５",
    "0",
    "-3.10",
    "0.004",
    "007.5",
    "9" * 24,
    'a,"b"\\',
]
EDGE_CASE_GROUPS = [None, None, "a", "B ", "Unclassified", "Ｃ"]
RUNS = {
    "run_1_assumed": "Assumed",
    "run_2_estimated": "Estimated",
    "run_3_assumed": "Assumed",
}


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(11)
    headers = _make_headers(rng)
    ledger = _make_transactions(rng, headers)
    return {
        "claims_header": headers + rng.sample(headers, 12),
        "claims_transactions": ledger + rng.sample(ledger, 25),
        **_make_premium_and_rates(rng),
        "assumptions_by_group": [
            *[
                assumptions(group, portfolio)
                for portfolio, group in GROUPS
                if portfolio != 3
            ],
            assumptions("A", 3, plan_loss_ratio=None, expense_ratio=None),
            assumptions("A", 6),
        ],
        "assumptions_global": global_parameter_rows(
            cred_full=40.0, cred_mature_years=3.5, unused=None
        ),
        "claims_handlers": [
            *[
                handler_row(f"H{portfolio}{suffix}", portfolio=portfolio)
                for portfolio, suffix in product([1, 2], "bBé")
            ],
            handler_row("H3", group="B"),
            handler_row("H4", "Reserving Actuary", None),
            handler_row("H5", "Senior Management", None, 6),
            handler_row("H6", None),
        ],
        **_make_history(rng),
        "claim_outcomes": [
            {**claim, "true_ultimate": rng.randrange(9000)} for claim in headers[1:60]
        ],
        "payment_audits": [
            {
                **row,
                "audited_on": date(2024, 6, 1),
                "issue_type": rng.choice(["none", "decimal_point_error"]),
            }
            for row in rng.sample(ledger, 80)
        ],
        "cover_history": _make_covers(rng),
    }


def _make_headers(rng: Random) -> list[dict]:
    cohorts = [
        (portfolio, group, year) for (portfolio, group), year in product(GROUPS, YEARS)
    ] * 2
    cohorts += [
        (rng.randint(1, 3), rng.choice(EDGE_CASE_GROUPS), rng.choice(YEARS))
        for _ in range(24)
    ]
    cohorts += [
        (4, "A", 2012),
        (4, "A", 2018),
        (4, "B", 2019),
        (4, "B", 2026),
        (5, "A", 2021),
        (5, None, 2024),
    ]
    claims = [header(SKEWED_CLAIM_ID)]
    for i, (portfolio, group, year) in enumerate(cohorts):
        accident_date = date(year, 1, 1) + timedelta(rng.randrange(200))
        report_date = (
            None
            if portfolio == 5 or rng.random() < 0.15
            else accident_date + timedelta(rng.randint(-3, 40))
        )
        close_date = rng.choice([None, accident_date + timedelta(rng.randint(0, 900))])
        claims.append(
            header(
                f"C{i:03d}", accident_date, report_date, group, portfolio, close_date
            )
        )
        claims[-1]["received_at"] += timedelta(rng.choice([0, 0, 60, 120]))
        if rng.random() < 0.15:
            claims[-1]["status"] = rng.choice(["Open", "Closed", "closed", None])
    return claims


def _make_transactions(rng: Random, headers: list[dict]) -> list[dict]:
    def random_amount() -> str:
        return f"{rng.lognormvariate(6, 0.5):.2f}"

    def make_edge_case_entry(claim: dict) -> tuple:
        offset_days = rng.choice(
            [-400, 5, 100, 100, rng.randrange(2500), rng.randrange(800)]
        )
        transaction_date = claim["accident_date"] + timedelta(offset_days)
        amounts = (
            EDGE_CASE_AMOUNTS
            if rng.random() < 0.12
            else [random_amount(), random_amount(), "400.0", "400"]
        )
        return (
            claim["claim_id"] + " " * (rng.random() < 0.02),
            None if rng.random() < 0.02 else transaction_date,
            rng.choice(amounts),
            rng.choices([PAYMENT, ESTIMATE, "Refund", None], [10, 10, 1, 1])[0],
        )

    entries = [
        (
            claim["claim_id"],
            claim["accident_date"] + timedelta(50),
            random_amount(),
            PAYMENT,
        )
        for claim in headers[:-9]
    ]
    entries += [
        make_edge_case_entry(claim)
        for claim in rng.choices(headers, k=450) + headers[:1] * 400
    ]
    entries += [("C001", date(2025, 3, 3), "12.50", PAYMENT)] * 190 + [
        ("nobody", None, None, None)
    ] * 30
    entries += [("C012", date(2025, 8, 8), "9999999.99", PAYMENT)]
    rng.shuffle(entries)
    rows = [
        payment(f"T{n}", *entry[:3], transaction_type=entry[3])
        for n, entry in enumerate(entries)
    ]
    return [
        {
            **row,
            "received_at": row["received_at"] + timedelta(rng.choice([0, 1, 45, 400])),
        }
        for row in rows
    ]


def _make_premium_and_rates(rng: Random) -> dict[str, list[dict]]:
    premium, rates = [], []
    for portfolio, group in GROUPS:
        amounts = {year: f"{rng.uniform(2, 9):.4f}" for year in YEARS} | {2022: None}
        changes = {
            year: rng.choice(["0.03", "-0.25", "0.25", "4.5", "0", "-2.00005"])
            for year in YEARS
        }
        if portfolio == 3:
            amounts = {2019: None, 2020: "0", 2021: None, 2022: None, 2024: "-1"}
            changes = {2021: None, 2023: "-100"}
        premium += yearly_rows("earned_premium_000", amounts, group, portfolio)
        rates += yearly_rows("rate_change", changes, group, portfolio)
    return {"earned_premium": premium, "rate_changes": rates}


def _make_history(rng: Random) -> dict[str, list[dict]]:
    registry = [
        {
            "run_id": run_id,
            "invocation_id": run_id[:5],
            "trend_source": source,
            "run_timestamp": utc_timestamp(f"2026-01-0{run_id[4]}"),
            "label": rng.choice(["", "review"]),
            "is_promoted": run_id < "run_3",
        }
        for run_id, source in RUNS.items()
    ]
    parameters, results = [], []
    for run_id, portfolio in product(
        [*list(RUNS)[:2], "run_0_unregistered"], [1, 2, 3, 7]
    ):
        run_key = {"run_id": run_id, "portfolio_id": portfolio}
        run_parameters = [
            (name, None, value) for name, value in GLOBAL_PARAMETER_DEFAULTS.items()
        ]
        run_parameters += [
            (name, group, rng.choice([0.07, 0.5]))
            for name, group in product(
                [*GROUP_PARAMETERS, ESTIMATED_TREND_PARAMETER], "AB"
            )
        ]
        missing_rate = 0.1 * (portfolio > 2)
        parameters += [
            {
                **run_key,
                "parameter_name": name,
                "rating_group": group,
                "value": None if rng.random() < missing_rate else value,
            }
            for name, group, value in run_parameters
            if rng.random() >= missing_rate
        ]
        for group, year, method, scenario in product(
            ["A", "B", "Unclassified"], YEARS, METHODS, SCENARIOS
        ):
            key = {
                **run_key,
                "rating_group": group,
                "accident_year": year,
                "method": method,
                "scenario": scenario,
            }
            ultimate = None if rng.random() < missing_rate else rng.uniform(1000, 2000)
            if rng.random() >= missing_rate:
                results.append({**key, "paid_to_date": 1000.0, "ultimate": ultimate})
    return {
        "reserving_runs": registry,
        "parameter_history": parameters,
        "reserve_history": results,
    }


def _make_covers(rng: Random) -> list[dict]:
    keys = product(
        [*RUNS, "run_2_estimated ", None], [1, 2, 3, 8], [*METHODS, "chainladder", None]
    )
    rows = []
    for (run_id, portfolio, method), scenario in product(
        keys, ["Assumed stress", "Breakeven", "Base", None]
    ):
        key = {
            "run_id": run_id,
            "portfolio_id": portfolio,
            "booked_method": method,
            "scenario": scenario,
        }
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            measures = {
                "stressed_reserve": rng.choice([None, 100.0, 120.0, 150.0]),
                "attachment": 100.0,
            }
            measures |= {
                "exhaustion": 150.0,
                "adc_limit": rng.choice([50.0] * 9 + [None]),
            }
            rows += [{**key, **measures, "inflation_shock": rng.random()}] * rng.choice(
                [1, 1, 2]
            )
    return rows
