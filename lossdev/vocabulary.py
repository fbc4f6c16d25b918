"""Key columns and categorical values shared across tables."""

CLAIM_KEY = ["claim_id"]
PORTFOLIO_KEY = ["portfolio_id"]
GROUP_KEY = [*PORTFOLIO_KEY, "rating_group"]
COHORT_KEY = [*GROUP_KEY, "accident_year"]
CELL_KEY = [*COHORT_KEY, "dev_age_months"]

# Transaction types. A payment is an increment; an estimate is a snapshot of the outstanding amount.
PAYMENT = "Payment"
ESTIMATE = "CaseReserveEstimate"

# Claim statuses, and the default label for claims with no rating group.
OPEN = "Open"
CLOSED = "Closed"
UNCLASSIFIED = "Unclassified"

# Staff roles.
HANDLER_ROLE = "Claims Handler"
OVERSIGHT_ROLES = ("Reserving Actuary", "Senior Management")

# Reserving methods, scenarios and loss trend sources.
CHAIN_LADDER = "ChainLadder"
EXPECTED_CLAIMS = "ExpectedClaims"
BORNHUETTER_FERGUSON = "BornhuetterFerguson"
METHODS = (CHAIN_LADDER, EXPECTED_CLAIMS, BORNHUETTER_FERGUSON)
BASE = "Base"
EXTENSION = "Extension"
SCENARIOS = (BASE, EXTENSION)
ASSUMED_STRESS = "Assumed stress"
BREAKEVEN = "Breakeven"
COVER_SCENARIOS = (ASSUMED_STRESS, BREAKEVEN)
ASSUMED = "Assumed"
ESTIMATED = "Estimated"
TREND_SOURCES = (ASSUMED, ESTIMATED)

# Assumption parameter names: per rating group, global to the book, and the logged loss trend estimate.
GROUP_PARAMETERS = ("plan_loss_ratio", "ext_tail_factor", "expense_ratio")
GLOBAL_PARAMETERS = (
    "loss_trend",
    "cred_full",
    "cred_mature_years",
    "ext_tail_lag_years",
    "ext_inflation_shock",
    "adc_attachment_pct",
    "adc_exhaustion_pct",
    "adc_rate_on_line",
)
ESTIMATED_TREND_PARAMETER = "estimated_loss_trend"
