"""Money arithmetic that is exact to the cent.

Tables publish amounts as doubles, whose sums depend on row order. Amounts are therefore
multiplied and summed as decimals, and cast to double once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, format_number, lit
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(38, 2)


def round_price(price: Column | str) -> Column:
    """Round the price's decimal representation half up to two places, so that 1.005 gives 1.01."""
    return F.round(price, 2)


def to_money(amount: str) -> Column:
    """Cast a double column that is already rounded to cents to ``MONEY_TYPE``."""
    return col(amount).cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum decimal amounts, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(amount), lit(0).cast(MONEY_TYPE))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for publishing."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def format_dollars(amount: Column | str) -> Column:
    """Format an amount as a dollar string, such as ``$1,234.50`` or ``$-7.00``."""
    return concat(lit("$"), format_number(amount, 2))
