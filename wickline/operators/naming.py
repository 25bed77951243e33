"""Map caller-defined series key and timestamp columns to and from internal column names."""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wickline.checks import require_columns
from wickline.columns import OHLCV


@dataclass(frozen=True)
class NamedSeries:
    """An input DataFrame with internal column names: `by` lists the key columns and the timestamp column is `ts`."""

    rows: DataFrame
    by: tuple[str, ...]
    given_names: dict[str, str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], ts: str, read: Collection[str] = OHLCV
    ) -> "NamedSeries":
        """Alias all columns except those in `read` and a `symbol` key, so callers can use arbitrary column names."""
        keys = [keys] if isinstance(keys, str) else list(keys)
        require_columns(df, [*keys, ts], "the series")
        if not keys or len({*keys, ts, *read}) < len(keys) + 1 + len(set(read)):
            raise ValueError(
                f"A series needs keys and a time that are apart from its values, not {keys} and {ts}."
            )
        preserved_names = {*read, *({"symbol"} & set(keys))}
        aliases = {
            name: name if name in preserved_names else f"_given{i}"
            for i, name in enumerate(df.columns)
        } | {ts: "ts"}
        renamed = (
            df if list(aliases.values()) == df.columns else df.toDF(*aliases.values())
        )
        return cls(
            renamed,
            tuple(aliases[key] for key in keys),
            {new: old for old, new in aliases.items()},
        )

    def restore(self, result: DataFrame) -> DataFrame:
        """Restore the original column names on an operator's result."""
        names = [self.given_names.get(name, name) for name in result.columns]
        validate_unique_column_names(names)
        return result if names == result.columns else result.toDF(*names)


def validate_unique_column_names(names: Sequence[str]) -> None:
    """Raise ValueError on duplicate column names, compared case-insensitively as in Spark."""
    if duplicates := sorted(
        name for name, n in Counter(map(str.lower, names)).items() if n > 1
    ):
        raise ValueError(f"These columns would occur twice: {', '.join(duplicates)}")
