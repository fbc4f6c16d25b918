"""Monetary expressions. Amounts stay decimal until a factor is applied, so totals are exact to the penny."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import Operand, as_column
from lossdev.schemas import MONEY, MONEY_TOTAL

# A plain number: optional minus, ASCII digits, optional fraction. Anchored with \z, as $ allows a trailing newline.
PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def parse_amount(text: Column) -> Column:
    """Parse a string as ``MONEY``, rounded to the nearest penny. Return null if it is not a plain number or overflows.

    A cast alone would also accept ``1e3``, ``+5`` and padded strings, none of which a claims system produces.
    """
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast(MONEY))


def to_money_total(amount: Operand) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, treating null as zero."""
    return F.coalesce(as_column(amount), F.lit(0)).cast(MONEY_TOTAL)


def sum_money(amount: Operand, where: Column | None = None) -> Column:
    """Return the exact sum of a group's amounts, optionally filtered by ``where``, or zero if there are none."""
    amount = as_column(amount)
    return to_money_total(F.sum(amount if where is None else F.when(where, amount)))
