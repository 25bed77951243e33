"""Row-level validation predicates for price bars."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.columns import PRICES


def has_finite_prices() -> Column:
    """Check whether all four OHLC prices are finite. Only such bars are included in a series."""
    return F.expr(" AND ".join(f"abs({price}) < double('inf')" for price in PRICES))


def is_complete() -> Column:
    """Check whether a bar has finite OHLC prices and a non-null volume."""
    return has_finite_prices() & F.col("volume").isNotNull()


def has_invalid_prices() -> Column:
    """Check for a non-positive price, or a high or low that is not the bar's max or min. Assumes finite prices."""
    min_price = F.least(*PRICES)
    max_price = F.greatest(*PRICES)
    return (min_price <= 0) | (F.col("high") < max_price) | (F.col("low") > min_price)
