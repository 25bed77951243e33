"""Filter low-quality documents with a short-circuiting cascade of row-level Spark SQL rules.

Rules are ordered by rejections per unit of time, both measured on a sample. The order affects the runtime and the
reported rejection reason, but never whether a document is kept.

Null text is treated as empty and rejected as too short. Rows are evaluated independently, so ids may be null or
duplicated, and empty input produces empty output. Long texts are not truncated.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.expressions import (
    WORD_PATTERN,
    is_sampled,
    let,
    text_or_empty,
    split_words,
)

SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 8

_SYMBOL_PATTERN = "[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\s]"


@dataclass(frozen=True)
class Measures:
    """Text metrics available to rules. A metric is computed only if an evaluated rule uses it."""

    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_capitals: Column
    n_non_letters: Column
    n_lines: Column
    """Number of lines containing at least one word."""
    n_dup_lines: Column
    """Number of lines that contain a word and duplicate an earlier line."""
    n_repeat_words: Column
    """Number of words covered by repeated n-grams of length `REPEAT_WINDOW`, including the first occurrence."""

    @classmethod
    def of(cls, text: Column, words: Column) -> "Measures":
        """Build the metric expressions for a text and its words. `words` must be a column or bound by `let`."""
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return cls(
            n_words=F.size(words).cast("long"),
            word_chars=F.length(F.concat_ws("", words)).cast("long"),
            n_symbols=F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long"),
            n_capitals=F.regexp_count(text, F.lit(_UPPERCASE_PATTERN)).cast("long"),
            n_non_letters=F.regexp_count(text, F.lit(_NON_LETTER_PATTERN)).cast("long"),
            n_lines=F.size(lines).cast("long"),
            n_dup_lines=let(
                lines, lambda values: F.size(values) - F.size(F.array_distinct(values))
            ).cast("long"),
            n_repeat_words=_count_repeated_words(words).cast("long"),
        )


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a document when true."""

    name: str
    fails: Callable[[Measures], Column]


TOO_SHORT = Rule("too_short", lambda metrics: metrics.n_words < 20)
REPETITIVE = Rule(
    "repetitive", lambda metrics: 100 * metrics.n_repeat_words > 30 * metrics.n_words
)

# These rules apply to any language with space-delimited words.
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda metrics: 100 * metrics.n_symbols > 25 * metrics.n_words),
    Rule(
        "capitals", lambda metrics: 100 * metrics.n_capitals > 40 * metrics.word_chars
    ),
    Rule(
        "few_letters",
        lambda metrics: 100 * metrics.n_non_letters > 50 * metrics.word_chars,
    ),
    Rule(
        "word_length",
        lambda metrics: ~metrics.word_chars.between(
            2 * metrics.n_words, 15 * metrics.n_words
        ),
    ),
    Rule(
        "duplicate_lines",
        lambda metrics: 100 * metrics.n_dup_lines > 50 * metrics.n_lines,
    ),
)

REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order."""

    rules: tuple[Rule, ...]

    @classmethod
    def tuned(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = RULES,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "Cascade":
        """Order the rules by rejections per unit cost, profiled on about `sample_rows` documents."""
        sample = docs.filter(
            is_sampled(sample_rows / max(docs.count(), 1), "doc_id", "text")
        )
        return cls(
            tuple(
                rules[i]
                for i in order_rules_by_efficiency(*_profile_rules(sample, rules))
            )
        )

    def first_failure(self, metrics: Measures) -> Column:
        """Return the name of the first failing rule, or null. Later rules are not evaluated."""
        return F.coalesce(
            *(F.when(rule.fails(metrics), rule.name) for rule in self.rules),
            F.lit(None).cast("string"),
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule."""
        text = text_or_empty()
        return docs.filter(
            let(
                split_words(text),
                lambda words: self.first_failure(Measures.of(text, words)),
            ).isNull()
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with `doc_id`, the `REPORTED_METRICS`, `base_failed`, `kept` and `rejected_by`.

        `base_failed` is true if the text is too short or repetitive, regardless of which rule rejected it first.
        """
        metric_exprs = Measures.of(F.col("text"), F.col("words"))
        docs_with_metrics = _with_words(docs).withColumns(
            {name: getattr(metric_exprs, name) for name in REPORTED_METRICS}
        )
        metrics = replace(
            metric_exprs, **{name: F.col(name) for name in REPORTED_METRICS}
        )
        return docs_with_metrics.withColumn(
            "rejected_by", self.first_failure(metrics)
        ).select(
            "doc_id",
            *REPORTED_METRICS,
            (TOO_SHORT.fails(metrics) | REPETITIVE.fails(metrics)).alias("base_failed"),
            F.col("rejected_by").isNull().alias("kept"),
            "rejected_by",
        )


def order_rules_by_efficiency(
    costs: Sequence[float], outcomes: Mapping[tuple[bool, ...], int]
) -> list[int]:
    """Greedily order rules by rejections per unit cost, given document counts for each combination of failures.

    A rule's rejections include only documents that pass all earlier rules. Rules with no additional rejections are
    ordered by ascending cost.
    """
    order = []
    remaining = sorted(range(len(costs)), key=costs.__getitem__)
    while remaining:
        rejections = {
            rule: sum(n for failed, n in outcomes.items() if failed[rule])
            for rule in remaining
        }
        best = max(remaining, key=lambda rule: rejections[rule] / max(costs[rule], 1))
        outcomes = {failed: n for failed, n in outcomes.items() if not failed[best]}
        remaining.remove(best)
        order.append(best)
    return order


def _with_words(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        split_words(text_or_empty()).alias("words"),
    )


def _profile_rules(
    sample: DataFrame, rules: Sequence[Rule]
) -> tuple[list[int], dict[tuple[bool, ...], int]]:
    """Return each rule's runtime on the sample in nanoseconds, and document counts per combination of failures."""
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_rules(words: Column) -> Column:
        metrics = Measures.of(text_or_empty(), words)
        failures = [F.coalesce(rule.fails(metrics), F.lit(False)) for rule in rules]
        return F.array(
            *(
                F.struct(
                    nano_time.alias("began"),
                    failed.alias("failed"),
                    nano_time.alias("ended"),
                )
                for failed in failures
            )
        )

    trials = sample.select(
        let(split_words(text_or_empty()), time_rules).alias("trials")
    )
    durations = F.array(
        *(
            F.expr(f"sum(trials[{i}].ended - trials[{i}].began)")
            for i in range(len(rules))
        )
    )
    rows = (
        trials.groupBy("trials.failed")
        .agg(F.count("*").alias("n"), durations.alias("times"))
        .collect()
    )
    return [sum(row.times[i] for row in rows) for i in range(len(rules))], {
        tuple(row.failed): row.n for row in rows
    }


def _count_repeated_words(words: Column) -> Column:
    """Compute `Measures.n_repeat_words`. Windows are compared by 64-bit hash and sorted only if there are duplicates."""

    def hash_windows(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(word_hashes) - REPEAT_WINDOW)
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(word_hashes[start + i] for i in range(REPEAT_WINDOW))
            ),
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.hash == F.get(sorted_windows, i - 1).hash) | (
                window.hash == F.get(sorted_windows, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

    def count_repeats(windows: Column) -> Column:
        sorted_windows = F.sort_array(
            F.transform(
                windows,
                lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("start")),
            )
        )
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeats,
            let(let(sorted_windows, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    windows = let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)
    return F.when(F.size(words) > REPEAT_WINDOW, let(windows, count_repeats)).otherwise(
        0
    )
