"""Stock accuracy metrics and aggregates shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName, to_column


def accuracy(
    stock: ColumnOrName = "qtd_wms", difference: ColumnOrName = "qtd_dif"
) -> Column:
    """Compute ``1 - |difference| / stock``, clipped to [0, 1]; null on zero stock or null input."""
    ratio = 1 - F.try_divide(F.abs(difference), stock)
    return F.when(
        F.isnotnull(ratio), F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))
    )


def accuracy_columns() -> dict[str, Column]:
    """Return the absolute difference and accuracy columns for the rolling base table."""
    return {"dif_abs": F.abs("qtd_dif"), "acuracia": accuracy()}


def is_off(difference: ColumnOrName = "qtd_dif") -> Column:
    """Check whether a row has a stock discrepancy; null if the difference is null."""
    return to_column(difference) != 0


def hit_rate(difference: ColumnOrName = "qtd_dif") -> Column:
    """Compute the fraction of rows with no discrepancy, ignoring null differences."""
    return F.try_divide(F.count_if(~is_off(difference)), F.count(difference))


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_surplus(amount: ColumnOrName) -> Column:
    """Sum the positive amounts."""
    return sum_or_zero(F.greatest(amount, F.lit(0.0)))


def sum_shortage(amount: ColumnOrName) -> Column:
    """Sum the negative amounts and return the absolute value."""
    return F.abs(sum_or_zero(F.least(amount, F.lit(0.0))))
