"""Classification metrics per group, from rows with a `target`, a `probability` array and a `prediction`.

Each metric is partially aggregated to a few counts per group before the shuffle, so groups can be of any size.
The `classes` argument accepts any list of integer class codes and defaults to Sell, Hold and Buy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.classes import (
    CLASSES,
    argmax_class,
    class_name,
    cross_entropy,
    has_valid_scores,
    per_class_columns,
)
from wickline.functions.numeric import ratio_or_zero
from wickline.operators.splits import TRAIN, VAL

SCORE_COLUMNS = ("precision", "recall", "f1")


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add `prediction`, its `class_name` and its `confidence`; all null unless there are three finite probabilities."""
    predicted = scored.withColumn("prediction", argmax_class(F.col("probability")))
    confidence = F.get("probability", "prediction")
    return predicted.withColumns(
        {"class_name": class_name("prediction"), "confidence": confidence}
    )


def with_outcome(scored: DataFrame, classes: Sequence[int] = CLASSES) -> DataFrame:
    """Keep rows with a valid target and scores, replacing `probability` with `prediction` and `loss`."""
    probability = F.col("probability")
    target = F.col("target")
    valid_rows = scored.filter(
        target.isin(*classes) & has_valid_scores(probability, classes)
    )
    outcome_columns = {
        "prediction": argmax_class(probability, classes),
        "loss": cross_entropy(probability, target, classes),
    }
    return valid_rows.withColumns(outcome_columns).drop("probability")


def accuracy(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row count, number of correct predictions and accuracy per group."""
    counts = outcomes.groupBy(*by).agg(
        F.count("*").alias("n"), F.expr("count_if(prediction = target) AS n_right")
    )
    return counts.withColumn("accuracy", F.try_divide("n_right", "n"))


def count_confusion_cells(
    outcomes: DataFrame,
    by: Sequence[str],
    classes: Sequence[int] = CLASSES,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Count rows (`n`) and sum `sum_columns` per group and observed (`target`, `prediction`) pair within `classes`."""
    if not classes or len(set(classes)) < len(classes):
        raise ValueError(f"The classes must be distinct, and at least one: {classes}.")
    valid_rows = outcomes.filter(
        F.col("target").isin(*classes) & F.col("prediction").isin(*classes)
    )
    sum_exprs = (F.sum(name).alias(name) for name in sum_columns)
    return valid_rows.groupBy(*by, "target", "prediction").agg(
        F.count("*").alias("n"), *sum_exprs
    )


def compute_class_scores(
    outcomes: DataFrame,
    by: Sequence[str],
    classes: Sequence[int] = CLASSES,
    mean_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute counts by predicted class (`predictions`), support, precision, recall and F1 per group and true class.

    Only non-empty confusion matrix cells are counted and shuffled. The result is then expanded to all `classes`,
    including those that never occur. A score with a zero denominator is 0. Each of `mean_columns` is averaged over
    the rows of each true class.
    """

    def build_sum_expr(column: str, condition: str) -> str:
        zero = "0L" if column == "n" else "0D"
        return f"aggregate(filter(cells, cell -> {condition}), {zero}, (total, cell) -> total + cell.{column})"

    cell = F.struct("target", "prediction", "n", *mean_columns)
    groups = (
        count_confusion_cells(outcomes, by, classes, mean_columns)
        .groupBy(*by)
        .agg(F.collect_list(cell).alias("cells"))
    )
    grid = groups.withColumn("classes", F.lit(list(classes))).withColumn(
        "target", F.explode("classes")
    )
    target_cells = "transform(filter(cells, cell -> cell.target = target), cell -> (cell.prediction, cell.n))"
    class_stats = grid.withColumn(
        "counts", F.expr(f"map_from_entries({target_cells})")
    ).selectExpr(
        *by,
        "target",
        "transform(classes, code -> coalesce(counts[code], 0L)) AS predictions",
        f"{build_sum_expr('n', 'cell.target = target')} AS support",
        f"{build_sum_expr('n', 'cell.prediction = target')} AS predicted",
        "coalesce(counts[target], 0L) AS hits",
        *(
            f"try_divide({build_sum_expr(name, 'cell.target = target')}, support) AS {name}"
            for name in mean_columns
        ),
    )
    true_positives = F.col("hits")
    return class_stats.withColumns(
        {
            "precision": ratio_or_zero(true_positives, "predicted"),
            "recall": ratio_or_zero(true_positives, "support"),
            "f1": ratio_or_zero(
                2 * true_positives, F.col("predicted") + F.col("support")
            ),
        }
    )


def with_class_names(report: DataFrame) -> DataFrame:
    """Add each target's `class_name` to a Sell/Hold/Buy report and expand `predictions` into one column per class."""
    expansions = {
        "target": ["target", class_name("target").alias("class_name")],
        "predictions": [
            F.col("predictions")[code].alias(name)
            for code, name in zip(CLASSES, per_class_columns("pred"))
        ],
    }
    return report.select(
        *(column for name in report.columns for column in expansions.get(name, [name]))
    )


def confusion_matrix(
    outcomes: DataFrame, by: Sequence[str], classes: Sequence[int] = CLASSES
) -> DataFrame:
    """Return one row per group and true class, with counts by predicted class."""
    return compute_class_scores(outcomes, by, classes).select(
        *by, "target", "predictions"
    )


def classification_report(
    outcomes: DataFrame, by: Sequence[str], classes: Sequence[int] = CLASSES
) -> DataFrame:
    """Compute precision, recall, F1 and support per group and class."""
    return compute_class_scores(outcomes, by, classes).select(
        *by, "target", *SCORE_COLUMNS, "support"
    )


def compute_report_averages(report: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the macro and support-weighted averages of a `classification_report`, as two rows per group."""
    macro = ", ".join(f"avg({score}) AS {score}" for score in SCORE_COLUMNS)
    weighted = ", ".join(
        f"try_divide(sum({score} * support), sum(support)) AS {score}"
        for score in SCORE_COLUMNS
    )
    averages = F.expr(
        f"array(struct('macro' AS average, {macro}), struct('weighted' AS average, {weighted}))"
    )
    totals = report.groupBy(*by).agg(
        averages.alias("averages"), F.sum("support").alias("support")
    )
    return totals.select(*by, F.inline("averages"), "support")


def evaluation_report(
    outcomes: DataFrame,
    by: Sequence[str],
    classes: Sequence[int] = CLASSES,
    with_loss: bool = False,
) -> DataFrame:
    """Return the confusion matrix and class scores, with the group's accuracy, macro F1 and weighted F1 on each row.

    `with_loss` adds the mean loss per true class.
    """
    mean_columns = ["loss"] if with_loss else []
    group_window = Window.partitionBy(*by)
    total_support = F.sum("support").over(group_window)
    return compute_class_scores(outcomes, by, classes, mean_columns).select(
        *by,
        "target",
        "predictions",
        "support",
        *SCORE_COLUMNS,
        F.try_divide(F.sum("hits").over(group_window), total_support).alias("accuracy"),
        F.avg("f1").over(group_window).alias("macro_f1"),
        F.try_divide(
            F.sum(F.col("f1") * F.col("support")).over(group_window), total_support
        ).alias("weighted_f1"),
        *mean_columns,
    )


def compute_summary_metrics(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with `n`, `n_right`, `accuracy`, `macro_f1`, `log_loss` and the majority class share."""
    supports = [f"count_if(target = {code})" for code in CLASSES]
    f1_scores = [
        f"coalesce(try_divide(2 * count_if(target = {code} AND prediction = {code}), "
        f"count_if(prediction = {code}) + {supports[code]}), 0)"
        for code in CLASSES
    ]
    metric_exprs = (
        "count(*) AS n",
        "count_if(prediction = target) AS n_right",
        "try_divide(count_if(prediction = target), count(*)) AS accuracy",
        f"if(count(*) > 0, ({' + '.join(f1_scores)}) / {len(CLASSES)}, NULL) AS macro_f1",
        "avg(loss) AS log_loss",
        f"try_divide(greatest({', '.join(supports)}), count(*)) AS majority_share",
    )
    return outcomes.groupBy(*by).agg(*map(F.expr, metric_exprs))


def log_loss(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute mean cross-entropy per group and split.

    In the train split, `weighted_loss` applies balanced class weights computed from the group's train and val rows.
    """
    is_train_or_val = F.col("split").isin(TRAIN, VAL)
    split_stats = outcomes.groupBy(*by, "split").agg(
        F.count("*").alias("n"),
        F.avg("loss").alias("loss"),
        *(
            F.count_if(is_train_or_val & (F.col("target") == code)).alias(f"n_{code}")
            for code in CLASSES
        ),
        *(
            F.sum(F.when(F.col("target") == code, F.col("loss"))).alias(f"loss_{code}")
            for code in CLASSES
        ),
    )
    counts = [F.sum(f"n_{code}").over(Window.partitionBy(*by)) for code in CLASSES]
    total = sum(counts)
    n_observed_classes = sum(F.signum(count) for count in counts)
    weighted_sum = sum(
        ratio_or_zero(F.col(f"loss_{code}") * total, n_observed_classes * counts[code])
        for code in CLASSES
    )
    weighted_loss = F.when(
        F.col("split") == TRAIN, weighted_sum / F.col("n")
    ).otherwise(F.col("loss"))
    return split_stats.select(
        *by, "split", "n", "loss", weighted_loss.alias("weighted_loss")
    )
