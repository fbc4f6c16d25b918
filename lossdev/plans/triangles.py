"""Queries for development triangles and their factors."""

from pyspark.sql import DataFrame, SparkSession

from lossdev.book import Book
from lossdev.operators import development, triangles
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.scratch import materialise


def paid_triangle(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cohort's cumulative paid amount at each calendar year-end."""
    return Book.open(spark, folder, settings).triangle


def triangle_matrix(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the paid triangle by development age, giving incremental amounts with totals and cumulative amounts without."""
    return triangles.triangle_matrix(
        Book.open(spark, folder, settings).triangle, settings
    )


def incurred_triangle(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cumulative paid plus outstanding case reserves for each cohort at each year-end."""
    book = Book.open(spark, folder, settings)
    return triangles.incurred_triangle(book.claim_cohorts, book.valid, settings)


def claim_count_triangle(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count reported, closed and open claims for each cohort at each year-end."""
    return triangles.claim_count_triangle(
        Book.open(spark, folder, settings).claims, settings
    )


def claim_clock_triangle(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a rough paid triangle from the uncleaned ledger, measuring age from each claim's accident date."""
    book = Book.open(spark, folder, settings)
    return triangles.claim_age_triangle(
        book.staged, book.table("claims_header"), settings
    )


def triangle_distortion(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much duplicates and payments with invalid dates would overstate each cell without cleaning."""
    book = Book.open(spark, folder, settings)
    return triangles.triangle_distortion(book.staged, book.dated_claims, settings)


def factor_distortion(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how duplicates and invalid payment dates would change each group's age-to-age factors and reserve."""
    return development.factor_distortion(triangle_distortion(spark, folder, settings))


def development_factors(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each reserved group's age-to-age factors and cumulative development factors to the final age."""
    cohorts = development.collapse_to_cohorts(
        Book.open(spark, folder, settings).reserved_triangle, settings
    )
    return development.development_factors(cohorts, settings)


def link_ratios(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each cohort's link ratios with the age-to-age factors for its group and across all portfolios."""
    return development.link_ratios(
        materialise(Book.open(spark, folder, settings).reserved_triangle)
    )


def actual_vs_expected(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the next-year payments predicted at each past year-end with actual payments."""
    return development.actual_vs_expected(
        Book.open(spark, folder, settings).reserved_triangle, settings
    )
