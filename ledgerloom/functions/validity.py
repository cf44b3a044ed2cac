"""Which card transactions the merchant rollup accepts, and why others are dropped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values that mark a transaction with no usable merchant.
ZERO_MERCHANT_NBR = "000000000000000"
ZERO_SIC = "0000"


def is_valid_merchant(nbr: str = "merchant_nbr", sic: str = "merchant_sic_cde") -> Column:
    """True when the merchant number and category code are both usable.

    A NULL or fifteen-zero merchant number, or a NULL or ``0000`` category
    code, rejects the row. Values are compared exactly (no trimming).
    """
    n, s = F.col(nbr), F.col(sic)
    return n.isNotNull() & (n != F.lit(ZERO_MERCHANT_NBR)) & s.isNotNull() & (s != F.lit(ZERO_SIC))


def invalid_reason(nbr: str = "merchant_nbr", sic: str = "merchant_sic_cde") -> Column:
    """The first rule a row breaks, or NULL for a valid row."""
    n, s = F.col(nbr), F.col(sic)
    return (
        F.when(n.isNull(), F.lit("merchant_nbr_null"))
        .when(n == F.lit(ZERO_MERCHANT_NBR), F.lit("merchant_nbr_zero"))
        .when(s.isNull(), F.lit("sic_null"))
        .when(s == F.lit(ZERO_SIC), F.lit("sic_zero"))
    )
