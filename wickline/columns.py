"""Column names shared across the library."""

SERIES_KEY = ("symbol",)
BAR_KEY = (*SERIES_KEY, "ts")
PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")


def quoted(name: str) -> str:
    """Quote a user-supplied column name with backticks so Spark treats it as a literal identifier."""
    return "`" + name.replace("`", "``") + "`"
