"""Column expressions for monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_amount(amount: Column) -> Column:
    """Return whether `amount` is finite and positive. The result is never null.

    Spark orders NaN above infinity, so the upper bound excludes both. A single NaN or infinite
    amount would permanently corrupt the user's totals.
    """
    return amount.isNotNull() & (amount > 0) & (amount < math.inf)


def round_to_cents(amount: Column | str) -> Column:
    """Round `amount` to two decimal places."""
    return F.round(amount, 2)


def sum_where(condition: Column, value: Column | str = "amount") -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value_column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value_column)), F.lit(0))
