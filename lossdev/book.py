"""Compose the operators into a pipeline over one insurer's source tables."""

from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.operators import (
    claims,
    cover,
    development,
    headers,
    history,
    ledger,
    premium,
    reserving,
    trend,
    triangles,
)
from lossdev.operators.exceptions import exception_log
from lossdev.operators.skew import Crowding
from lossdev.operators.snapshot import snapshot_as_of
from lossdev.session import run_concurrently
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.layout import MARTS, valuation_source
from lossdev.sources.scratch import materialise
from lossdev.sources.store import Store
from lossdev.sources.tables import Source, conform_to_schema, parquet_source
from lossdev.vocabulary import GROUP_KEY

# Header columns required to validate a ledger row.
DATED_HEADER_COLUMNS = [
    "claim_id",
    "portfolio_id",
    "rating_group",
    "accident_year",
    "accident_date",
    "report_date",
]


class Book:
    """Lazy DataFrames for each stage from the raw extract to reserves.

    Any stage can be overridden by keyword instead of being computed, typically with a stored table::

        Book(source, triangle=marts.read("fct_triangle_cell")).projected
    """

    def __init__(
        self, source: Source, settings: Settings = DEFAULTS, **overrides: DataFrame
    ):
        unknown_stages = [
            name
            for name in overrides
            if not isinstance(getattr(Book, name, None), cached_property)
        ]
        if unknown_stages:
            raise TypeError(f"a book has no stage named {', '.join(unknown_stages)}")
        self.table = source
        self.settings = settings
        self._given = overrides
        self.__dict__.update(overrides)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> "Book":
        """Load a book from the folder's marts if they have been built, otherwise from ``<folder>/<table>.parquet``."""
        store = Store(spark, folder)
        if store.has_release(MARTS):
            return cls.from_marts(valuation_source(store, settings), settings)
        return cls(parquet_source(spark, folder), settings)

    @classmethod
    def from_marts(cls, source: Source, settings: Settings = DEFAULTS) -> "Book":
        """Create a book from existing marts, skipping cleaning. They must have been built with the same settings."""
        return cls(
            source,
            settings,
            claims=source("fct_claim").select(*headers.CLEAN_COLUMNS),
            claim_fact=source("fct_claim"),
            valid=source("fct_claim_transactions"),
            quarantine=source("quarantined_transactions"),
            exceptions=source("fct_data_quality_exceptions"),
            triangle=source("fct_triangle_cell"),
            premium_rates=source("fct_premium_rate"),
        )

    def using(self, **overrides: DataFrame) -> "Book":
        """Return a copy with the given stages overridden. Downstream stages are recomputed."""
        return Book(self.table, self.settings, **{**self._given, **overrides})

    def a_year_earlier(self) -> "Book":
        """Return a book over a snapshot of the raw extract, valued at the prior year-end with current assumptions."""
        prior_year = self.settings.latest_year - 1
        final_age = self.settings.final_age_months - 12
        settings = replace(
            self.settings,
            valuation_date=date(prior_year, 12, 31),
            final_age_months=final_age,
        )
        snapshot = snapshot_as_of(
            self.table("claims_header"),
            self.table("claims_transactions"),
            settings.valuation_date,
        )
        tables = {
            "claims_header": materialise(
                conform_to_schema(snapshot.headers, "claims_header")
            ),
            "claims_transactions": snapshot.ledger,
            "earned_premium": self.table("earned_premium").filter(
                F.col("accident_year") <= prior_year
            ),
            "rate_changes": self.table("rate_changes").filter(
                F.col("accident_year") <= prior_year
            ),
        }
        return Book(
            lambda name: tables[name] if name in tables else self.table(name), settings
        )

    def cleaned_once(self) -> "Book":
        """Return a copy that validates the ledger against the full cleaned headers, for plans that need them anyway."""
        return self.using(dated_claims=self.claims)

    @cached_property
    def claims(self) -> DataFrame:
        """The cleaned claim headers."""
        return headers.clean_headers(
            self.table("claims_header").drop("received_at")
        ).select(*headers.CLEAN_COLUMNS)

    @cached_property
    def dated_claims(self) -> DataFrame:
        """The cleaned headers, with status and closure columns pruned to keep them out of scans and shuffles."""
        if "claims" in self._given:
            return self.claims
        return headers.clean_headers(
            self.table("claims_header").select(*DATED_HEADER_COLUMNS)
        )

    @cached_property
    def claim_cohorts(self) -> DataFrame:
        """The cohort key of each claim."""
        if "claims" in self._given:
            return self.claims.select(
                "claim_id", "portfolio_id", "rating_group", "accident_year"
            )
        return headers.claim_cohorts(self.table("claims_header"))

    @cached_property
    def durations(self) -> DataFrame:
        return claims.with_durations(self.claims, self.settings)

    @cached_property
    def staged(self) -> DataFrame:
        """The full ledger with parsed amounts."""
        return ledger.parse_amounts(self.table("claims_transactions"))

    @cached_property
    def hot_spots(self) -> ledger.HotSpots:
        """Skewed claim and entry keys, which have too many ledger rows for one task."""
        return ledger.HotSpots.measure(self.staged)

    def _judging(self) -> tuple[DataFrame, Settings, ledger.HotSpots]:
        """Return the ledger validation arguments, measuring key skew while the header plan is being built."""
        hot_keys, headers_df = run_concurrently(
            self.staged.sparkSession,
            [lambda: self.hot_spots, lambda: self.dated_claims],
        )
        return headers_df, self.settings, hot_keys

    @cached_property
    def flagged(self) -> DataFrame:
        """The full ledger with a flag for each of the five validation rules."""
        return ledger.flag_transactions(self.staged, *self._judging())

    @cached_property
    def quarantine(self) -> DataFrame:
        return ledger.quarantined_rows(self.flagged)

    @cached_property
    def valid(self) -> DataFrame:
        """The ledger rows that pass every validation rule."""
        return ledger.valid_transactions(self.staged, *self._judging())

    def dealt_valid(self) -> tuple[DataFrame, Crowding | None]:
        """Return the valid rows, still partitioned by claim from cleaning, and the skew profile used to partition them.

        The skew profile is None if ``valid`` was overridden.
        """
        if "valid" in self._given:
            return self.valid, None
        return (
            ledger.valid_transactions(self.staged, *self._judging(), keep_place=True),
            self.hot_spots.claims,
        )

    @cached_property
    def payments(self) -> DataFrame:
        """Valid payments for aggregation. Ids and non-payment rows are dropped at the scan, before any shuffle."""
        if "valid" in self._given:
            return self.valid.filter(ledger.is_payment())
        payments_df = self.staged.filter(ledger.is_payment())
        return ledger.valid_entries(payments_df, *self._judging())

    @cached_property
    def repaired_premium(self) -> DataFrame:
        """Premium and rates after repair, still as exact decimals."""
        aligned_df = premium.align_premium_rates(
            self.table("earned_premium"), self.table("rate_changes")
        )
        return premium.repair_premium_rates(aligned_df, self.settings)

    @cached_property
    def premium_rates(self) -> DataFrame:
        return premium.with_rate_index(self.repaired_premium)

    @cached_property
    def on_level(self) -> DataFrame:
        return premium.on_level_premium(self.premium_rates, self.settings)

    @cached_property
    def exceptions(self) -> DataFrame:
        return exception_log(self.quarantine, self.dated_claims, self.repaired_premium)

    @cached_property
    def large_groups(self) -> Crowding:
        """Skewed rating groups, which have too many claims for one task."""
        return Crowding.measure(
            headers.label_unclassified(self.table("claims_header")), GROUP_KEY
        )

    def with_handlers(self, claims_df: DataFrame) -> DataFrame:
        """Add the assigned handler to each row of ``claims_df``, a subset of this book's claims."""
        return claims.with_handlers(
            claims_df, self.table("claims_handlers"), self.large_groups
        )

    @cached_property
    def claim_fact(self) -> DataFrame:
        return claims.claim_fact(
            self.with_handlers(self.claims), self.cleaned_once().valid, self.settings
        )

    @cached_property
    def triangle(self) -> DataFrame:
        return triangles.paid_triangle(self.payments, self.settings)

    @cached_property
    def reserved_triangle(self) -> DataFrame:
        """The triangle, filtered to the rating groups that have assumptions."""
        return development.filter_reserved_groups(
            self.triangle, self.table("assumptions_by_group")
        )

    @cached_property
    def cohorts(self) -> DataFrame:
        """One row per cohort with claims, holding its claim count and, if it has payments, its triangle row."""
        cohorts_df = development.collapse_to_cohorts(self.triangle, self.settings)
        return reserving.with_claim_counts(
            cohorts_df, headers.cohort_claim_counts(self.claim_cohorts)
        )

    @cached_property
    def parameters(self) -> dict[str, float | None]:
        """The global assumptions."""
        return reserving.global_parameters(self.table("assumptions_global"))

    @cached_property
    def basis(self) -> DataFrame:
        """Group-level and global assumptions for each reserved group."""
        return reserving.reserving_basis(
            self.table("assumptions_by_group"), self.parameters
        )

    @cached_property
    def trended(self) -> DataFrame:
        """The reserved cohorts with their group's estimated trend. Does not require premium data."""
        return trend.with_estimated_trend(
            reserving.with_experience(self.cohorts, self.basis)
        )

    @cached_property
    def context(self) -> DataFrame:
        return reserving.build_reserving_context(
            self.cohorts, self.basis, self.on_level, self.settings
        )

    @cached_property
    def priced(self) -> DataFrame:
        """The reserving context with trend factors and a priori loss ratios."""
        return reserving.with_a_priori(self.context, self.settings)

    @cached_property
    def projected(self) -> DataFrame:
        """Projections for each reserved cohort and method under both standard scenarios."""
        return reserving.project_reserves(self.priced, settings=self.settings)

    @cached_property
    def covers(self) -> DataFrame:
        return cover.covers(self.projected)

    @cached_property
    def promoted(self) -> history.Run:
        """The promoted reserving run, used by reports."""
        return history.get_promoted_run(self.table("reserving_runs"))

    @cached_property
    def recorded_covers(self) -> DataFrame:
        logged_params = history.logged_global_parameters(
            self.table("parameter_history")
        )
        return cover.recorded_covers(
            self.table("reserve_history"), logged_params, self.settings
        )
