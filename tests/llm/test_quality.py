import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    row_counts,
    frame_with_extra_columns,
    frame,
    random_words,
    text,
)
from wickline.llm.quality import (
    REPORTED_METRICS,
    RULES,
    TOO_SHORT,
    Cascade,
    Rule,
    order_rules_by_efficiency,
)
from wickline.llm.queries import quality_verdicts
from wickline.llm.tables import LABELS

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": text(1, 19),
    "repetitive": f"{text(2, 20)} {text(2, 20)}",
    "symbols": "## ".join(random_words(3, 40)),
    "capitals": text(4, 40).upper(),
    "few_letters": " ".join(map(str, range(100, 140))),
    "word_length": " ".join("".join(random_words(seed, 6)) for seed in range(40)),
    "duplicate_lines": text(5, 200) + "\nread more" * 4,
}


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "\n", "\r", "é#"], [9, 9, 3, 1, 1], k=size))
        for size in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *random_texts,
        "a " * 8,
        "a " * 9,
        f"{text(6, 60_000)} {text(6, 9)}",
    ]
    rows = [*enumerate(texts), (None, text(7, 30)), (1, ""), (1, "")]
    report_df = Cascade(RULES).report(frame_with_extra_columns(spark, rows))
    expected = Counter(
        (doc_id, *brute_force.quality_metrics(content)) for doc_id, content in rows
    )
    assert row_counts(report_df, "doc_id", *REPORTED_METRICS) == expected


def test_rules_reject_low_quality_texts_regardless_of_order(spark):
    docs_df = frame_with_extra_columns(
        spark, enumerate([*LOW_QUALITY_TEXTS.values(), None, text(8, 20), text(9, 500)])
    )
    reasons = [
        row.rejected_by for row in sorted(Cascade(RULES).report(docs_df).collect())
    ]
    assert reasons == [*LOW_QUALITY_TEXTS, "too_short", None, None]
    for cascade in (Cascade(RULES), Cascade(RULES[::-1]), Cascade.tuned(docs_df)):
        assert set(row_counts(cascade.keep(docs_df), "doc_id")) == {(8,), (9,)}
    assert_columns_preserved(Cascade(RULES).keep(docs_df), docs_df)


def test_cascade_short_circuits_after_first_failed_rule(spark):
    divide_by_zero_rule = Rule("trap", lambda metrics: 1 / metrics.n_words > 1)
    assert (
        Cascade((TOO_SHORT, divide_by_zero_rule))
        .keep(frame(spark, [(1, ""), (2, text(1, 30))]))
        .count()
        == 1
    )


def test_orders_rules_by_marginal_rejections_per_cost():
    assert order_rules_by_efficiency([10, 1], {(True, False): 5, (False, True): 1}) == [
        1,
        0,
    ]
    assert order_rules_by_efficiency(
        [1, 2, 3], {(True, True, False): 9, (False, False, True): 1}
    ) == [0, 2, 1]
    assert order_rules_by_efficiency([3, 1, 2], {}) == [1, 2, 0]


def test_tuning_measures_both_cost_and_selectivity(spark):
    def is_too_short_slow(metrics):
        expensive_expr = F.aggregate(
            F.sequence(F.lit(0), metrics.n_words + 100_000),
            F.lit(0),
            lambda acc, _: acc + 1,
        )
        return (expensive_expr > 0) & TOO_SHORT.fails(metrics)

    rules = [
        Rule("idle", lambda metrics: metrics.n_words < 0),
        Rule("slow", is_too_short_slow),
        TOO_SHORT,
    ]
    docs_df = frame(spark, [(size, text(size, size)) for size in range(60)])
    assert [rule.name for rule in Cascade.tuned(docs_df, rules).rules] == [
        "too_short",
        "idle",
        "slow",
    ]


def test_handles_empty_input(spark):
    docs_df = frame(spark, [])
    assert Cascade.tuned(docs_df).report(docs_df).count() == 0


def test_verdicts_agree_with_quality_labels(spark, data_dir):
    verdicts_df = quality_verdicts(spark, data_dir).join(
        LABELS.load(spark, data_dir), "doc_id"
    )
    counts = row_counts(
        verdicts_df.filter("quality = 0 OR NOT base_failed"), "quality", "kept"
    )
    assert counts[1, False] <= 0.01 * counts[1, True]
    assert counts[0, True] <= 0.1 * counts[0, False]
