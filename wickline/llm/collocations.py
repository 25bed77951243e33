"""Mine collocations: phrases whose parts co-occur far more often than expected by chance."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.joins import skew_join_groups
from wickline.llm.phrase_counts import frequent_phrases
from wickline.llm.ranking import top_n_per_group
from wickline.operators.lookup import join_lookup
from wickline.storage import materialize

_PHRASE_KEY = ["lang", "phrase"]
_PART_KEY = ["lang", "part"]


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for selecting candidate phrases."""

    min_count: int = 100
    max_words: int = 5
    absorbed_percent: int = 100
    """Drop a candidate if a longer one containing it accounts for at least this percentage of its occurrences."""

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2:
            raise ValueError(
                "A collocation has at least two words and occurs at least once."
            )


DEFAULT_MINING_CONFIG = MiningConfig()


def collocations(
    docs: DataFrame, config: MiningConfig = DEFAULT_MINING_CONFIG
) -> DataFrame:
    """Return each frequent multi-word `phrase` and its `score` per `lang`, excluding those subsumed by a longer one.

    The phrase occurs `a` times among the language's `n` words. Each split into two parts with counts `l` and `r`
    scores floor(1000 * a * n / (l * r)), computed exactly. The lowest-scoring split is used, the earliest on ties.

    See `frequent_phrases` for the definition of a phrase. Null and empty texts are ignored, long texts are not
    truncated, duplicate rows are each counted, and empty input returns no rows.
    """
    counts = materialize(
        frequent_phrases(docs, config.min_count, config.max_words), "phrase-counts"
    )
    parts = materialize(_subphrase_counts(counts), "phrase-parts")

    # Checking split parts is enough: any subsumed phrase is also subsumed by one of its one-word extensions.
    subsumed = parts.filter(f"100 * a >= {config.absorbed_percent} * count").selectExpr(
        "lang", "part AS phrase"
    )
    part_counts = F.expr("max(if(is_left, count, NULL)) AS l"), F.expr(
        "max(if(is_left, NULL, count)) AS r"
    )
    splits = parts.groupBy(*_PHRASE_KEY, "a", "cut").agg(*part_counts)

    lang_totals = counts.filter("phrase IS NULL").selectExpr("lang", "count AS n")
    score = F.expr(
        "(1000 * CAST(a AS decimal(38, 0)) * n) DIV (CAST(l AS decimal(38, 0)) * r)"
    )
    scored = join_lookup(splits, lang_totals, ["lang"], salt_by="phrase").withColumn(
        "score", score
    )
    min_scores = scored.groupBy(*_PHRASE_KEY, "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    )
    retained = min_scores.join(subsumed.distinct(), _PHRASE_KEY, "left_anti")
    return retained.select(
        *_PHRASE_KEY, "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def top_collocations(
    docs: DataFrame, n: int = 2000, config: MiningConfig = DEFAULT_MINING_CONFIG
) -> DataFrame:
    """Return the top `n` `collocations` per language, with a `rank` by score, then count, then UTF-8 order."""
    ranked = top_n_per_group(
        collocations(docs, config),
        ["lang"],
        [F.desc("score"), F.desc("a")],
        "phrase",
        n,
    )
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _subphrase_counts(counts: DataFrame) -> DataFrame:
    """Return two rows per split of each candidate, each with a `part` and its `count`.

    The parts of a frequent phrase are also frequent, so they are always present in `counts`.
    """
    candidates = counts.filter(F.col("phrase").contains(" "))
    tokenized = candidates.selectExpr(
        *_PHRASE_KEY, "count AS a", "split(phrase, ' ') AS words"
    )
    splits = tokenized.withColumn(
        "cut", F.expr("explode(sequence(1, size(words) - 1))")
    )
    left = "array_join(slice(words, 1, cut), ' ')"
    right = "array_join(slice(words, cut + 1, size(words)), ' ')"
    parts = splits.selectExpr(
        *_PHRASE_KEY,
        "a",
        "cut",
        f"stack(2, true, {left}, false, {right}) AS (is_left, part)",
    )
    key_counts = parts.groupBy(*_PART_KEY).agg(F.count("*").alias("n_rows"))
    return skew_join_groups(
        parts,
        key_counts.join(counts.withColumnRenamed("phrase", "part"), _PART_KEY),
        _PART_KEY,
    )
