"""Aggregate and date expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def _null_unless(value: Column | str, condition: Column | None) -> Column:
    column = F.col(value) if isinstance(value, str) else value
    return column if condition is None else F.when(condition, column)


def sum_money(amount: Column | str, condition: Column | None = None) -> Column:
    """Return the exact sum of the amounts in rows matching ``condition``, or 0 if there are none."""
    return F.coalesce(F.sum(_null_unless(amount, condition)), F.lit(0)).cast(
        MONEY_TOTAL_TYPE
    )


def sum_counts(count: Column | str, condition: Column | None = None) -> Column:
    """Return the sum of the partial counts in rows matching ``condition``, or 0 if there are none."""
    return F.coalesce(F.sum(_null_unless(count, condition)), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` unrounded, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_share(count: Column, total: Column) -> Column:
    """Divide two counts using decimal arithmetic, rounding half to even at four decimal places."""
    fraction = F.try_divide(count.cast("decimal(16,0)"), total.cast("decimal(20,0)"))
    return F.bround(fraction, 4).cast("double")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)
