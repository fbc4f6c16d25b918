"""Valuation settings."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Calendar, units and thresholds for a valuation. Actuarial assumptions are stored separately, in tables.

    Attributes:
        valuation_date: Cutoff date. Ledger rows dated later are out of bounds.
        first_year: First year whose 31 December is an evaluation date in the triangles.
        final_age_months: Age at which a cohort is considered fully developed.
        premium_unit: Pounds per unit of ``earned_premium_000``.
        rate_band: Largest absolute annual rate change accepted without correction.
        z_limit: Z-score threshold for flagging a payment as an outlier.
        rating_groups: Rating groups accepted by the data quality checks.
    """

    valuation_date: date = date(2025, 12, 31)
    first_year: int = 2020
    final_age_months: int = 72
    premium_unit: int = 1000
    rate_band: Decimal = Decimal("0.25")
    z_limit: float = 4.0
    rating_groups: tuple[str, ...] = ("A", "B", "C")

    def __post_init__(self) -> None:
        if self.final_age_months < 12 or self.final_age_months % 12:
            raise ValueError(
                f"final_age_months must be a positive multiple of 12, not {self.final_age_months}"
            )
        if self.latest_year < self.first_year:
            raise ValueError(
                f"no year-end lies between {self.first_year} and {self.valuation_date}"
            )

    @property
    def latest_year(self) -> int:
        """The last complete calendar year as of the valuation date."""
        is_year_end = (self.valuation_date.month, self.valuation_date.day) == (12, 31)
        return self.valuation_date.year if is_year_end else self.valuation_date.year - 1

    @property
    def ages(self) -> list[int]:
        """The development ages in months, in ascending order."""
        return list(range(12, self.final_age_months + 1, 12))

    @property
    def last_mature_year(self) -> int:
        """The latest accident year that has reached the final development age."""
        return self.latest_year - len(self.ages) + 1


DEFAULTS = Settings()
