"""The Sell, Hold and Buy classes, and expressions that derive them from returns or probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numeric import is_finite

CLASSES = (SELL, HOLD, BUY) = (0, 1, 2)
CLASS_NAMES = ("Sell", "Hold", "Buy")

# Clip probabilities this far from 0 and 1 so the loss stays finite for confidently wrong predictions.
PROBABILITY_CLIP = 1e-7


def per_class_columns(prefix: str) -> list[str]:
    """Return one column name per class, such as p_sell, p_hold and p_buy."""
    return [f"{prefix}_{name.lower()}" for name in CLASS_NAMES]


def class_counts(class_id: Column, prefix: str) -> list[Column]:
    """Return aggregate expressions that count rows per class, named by `per_class_columns`."""
    return [
        F.count_if(class_id == value).alias(name)
        for value, name in zip(CLASSES, per_class_columns(prefix))
    ]


def forward_return(close: Column, future_close: Column) -> Column:
    """Return the relative price change, or null if the close is zero.

    The shorter `future / close - 1` differs in the last bit, which can move a return across a threshold.
    """
    return F.try_divide(future_close - close, close)


def trend_class(price_return: Column, threshold: Column | float) -> Column:
    """Classify a return as Buy above `threshold`, Sell below `-threshold`, or Hold otherwise. Nulls stay null."""
    return (
        F.when(price_return > threshold, BUY)
        .when(price_return < -threshold, SELL)
        .when(price_return.isNotNull(), HOLD)
    )


def class_name(class_id: Column | str) -> Column:
    """Map a class ID to Sell, Hold or Buy, or to null if the ID is unknown."""
    return F.get(F.lit(list(CLASS_NAMES)), class_id)


def has_valid_scores(probabilities: Column, classes: Sequence[int] = CLASSES) -> Column:
    """Check whether an array contains exactly one finite value per class."""
    values = (F.get(probabilities, index) for index in range(len(classes)))
    return (F.size(probabilities) == len(classes)) & is_finite(*values)


def argmax_class(probabilities: Column, classes: Sequence[int] = CLASSES) -> Column:
    """Return the most probable class (the first on ties), or null if the array fails `has_valid_scores`."""
    max_index = (
        F.array_position(probabilities, F.array_max(probabilities)).cast("int") - 1
    )
    return F.when(
        has_valid_scores(probabilities, classes), F.get(F.lit(list(classes)), max_index)
    )


def cross_entropy(
    probabilities: Column, target: Column, classes: Sequence[int] = CLASSES
) -> Column:
    """Return the negative natural log of the clipped probability of the true class."""
    target_probability = F.get(
        probabilities, F.array_position(F.lit(list(classes)), target).cast("int") - 1
    )
    return -F.ln(
        F.least(
            F.greatest(target_probability, F.lit(PROBABILITY_CLIP)),
            F.lit(1 - PROBABILITY_CLIP),
        )
    )
