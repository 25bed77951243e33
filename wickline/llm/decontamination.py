"""Detect exact and near-verbatim benchmark passages in training documents, using only Spark SQL.

A document overlaps a benchmark item if a 13-word window matches a window of the item with at most three mismatches.
Words are sequences of letters and digits, compared in lowercase, so punctuation and spacing are ignored. In scripts
written without spaces, each character is a word. A window may extend past the end of a text; those positions count as
mismatches. Items with fewer than ten words allow no substitutions and must match exactly and in full.

A spaced seed is a mask that selects some words of a window and ignores the rest (Ma, Tromp and Li, 2002). Both sides
are hashed under a few masks at every position, joined on the hash, and verified by comparing the words around each hit.
At least one mask always avoids all substituted words (Kucherov, Noé and Roytberg, 2005), so no overlap is missed.

Null texts are treated as empty, and long texts are searched in full, in linear time. Each row is evaluated on its own
text, so ids may be null or duplicated on either side. An empty benchmark flags no documents, and an empty corpus
returns no rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.expressions import let, text_or_empty
from wickline.llm.joins import filter_by_keys
from wickline.operators.lookup import Lookup
from wickline.storage import materialize

_TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# Thai and Lao, Myanmar, Khmer, kana, and the CJK ideograph blocks. The first range is only a fast pre-check.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\u0E00-\x{3FFFF}&&[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\x{20000}-\x{3FFFF}]]\p{M}*"
)

# Maximum number of 64-bit cells in the Bloom filter for a large benchmark, which bounds its broadcast size.
_BLOOM_FILTER_CELLS = 2**22
_BLOOM_FILTER_BITS_PER_SEED = 3


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds and the number of words per seed."""

    window: int = 13
    substitutions: int = 3
    seed_words: int = 6

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.seed_words
            <= self.window - self.substitutions
            <= self.window
            <= 20
        ):
            raise ValueError(
                "A seed must fit in the words that agree, and a window may have at most 20 words."
            )

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - self.seed_words

    @property
    def least_agreeing(self) -> int:
        """The minimum number of matching words in a window."""
        return self.window - self.substitutions

    @cached_property
    def masks(self) -> tuple[tuple[int, ...], ...]:
        """Seed masks as word offsets, chosen by greedy set cover so that some mask avoids any allowed substitutions."""
        uncovered = set(
            map(_to_bitmask, combinations(range(self.window), self.substitutions))
        )

        def get_covered_patterns(mask: tuple[int, ...]) -> set[int]:
            shifted_masks = [
                _to_bitmask(mask) << shift for shift in range(self.window - mask[-1])
            ]
            return {
                pattern
                for pattern in uncovered
                if not all(pattern & shifted for shifted in shifted_masks)
            }

        candidates = [
            (0, *rest)
            for rest in combinations(range(1, self.window), self.seed_words - 1)
        ]
        coverage = {mask: get_covered_patterns(mask) for mask in candidates}
        selected = []
        while uncovered:
            selected.append(
                max(candidates, key=lambda mask: len(coverage[mask] & uncovered))
            )
            uncovered -= coverage[selected[-1]]
        return tuple(selected)


NEAR_VERBATIM = OverlapConfig()


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = NEAR_VERBATIM
) -> DataFrame:
    """Return the maximal passages that overlap the benchmark (`item_id`, `text`).

    Each row has `doc_id`, `text_hash` (to distinguish rows with the same id), `start` and `end` (zero-based word
    positions, end exclusive) and the smallest `item_id` that the passage overlaps.
    """
    n_words = F.size(_tokenize())
    (short_lengths,) = benchmark.agg(
        F.collect_set(F.when(n_words < config.least_agreeing, n_words))
    ).first()
    exact_masks = [tuple(range(length)) for length in sorted(short_lengths) if length]
    seeds = _extract_seeds(docs, _row_keys(), config, exact_masks, is_item=False).drop(
        "least"
    )
    hits = _join_seeds_to_index(
        seeds, _build_seed_index(benchmark, config, exact_masks)
    )
    spans = hits.select(*_row_keys(), "item_id", F.inline(_matching_spans(config)))
    deduped = spans.groupBy(*_row_keys(), "start").agg(
        F.max("end").alias("end"), F.min("item_id").alias("item_id")
    )

    doc_window = Window.partitionBy(*_row_keys()).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = deduped.withColumn("is_apart", F.col("start") > prev_max_end)
    passages = flagged.withColumn(
        "passage", F.count_if("is_apart").over(doc_window)
    ).groupBy(*_row_keys(), "passage")
    agg_exprs = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("item_id").alias("item_id"),
    )
    return passages.agg(*agg_exprs).drop("passage")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = NEAR_VERBATIM
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_passages`, `n_overlap_words` and the smallest `item_id` per document."""
    overlaps = benchmark_overlaps(docs, benchmark, config).groupBy(
        _join_key(F.col("text_hash")).alias("key")
    )
    stats = overlaps.agg(
        F.count("*").alias("n"),
        F.expr("sum(end - start) AS words"),
        F.min("item_id").alias("item_id"),
    )
    keyed = docs.select("doc_id", _join_key(F.xxhash64("text")).alias("key"))
    return keyed.join(stats, "key", "left").selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_passages",
        "coalesce(words, 0) AS n_overlap_words",
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = NEAR_VERBATIM
) -> DataFrame:
    """Return the rows that do not overlap any benchmark item."""
    keys = (
        benchmark_overlaps(docs, benchmark, config)
        .select(_join_key(F.col("text_hash")).alias("key"))
        .distinct()
    )
    return filter_by_keys(
        docs, Lookup.of(keys), {"key": _join_key(F.xxhash64("text"))}, "left_anti"
    )


def _to_bitmask(positions: tuple[int, ...]) -> int:
    return sum(1 << position for position in positions)


def _row_keys() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}


def _join_key(text_hash: Column) -> Column:
    """Build a non-null join key from `doc_id` and the text hash."""
    return F.concat_ws(":", "doc_id", text_hash)


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.regexp_replace(F.lower(text_or_empty()), _UNSPACED_SCRIPT_PATTERN, " $0 "),
        F.lit(_TOKEN_PATTERN),
        0,
    )


def _extract_seeds(
    df: DataFrame,
    keys: dict[str, Column],
    config: OverlapConfig,
    exact_masks: Sequence[tuple[int, ...]],
    is_item: bool,
) -> DataFrame:
    """Return one `seed` per word `position` and mask, with the keys, `context` word hashes and match minimum `least`.

    Each of `exact_masks` selects all words of a short item and produces its only seed. Documents and benchmark items
    are padded with different sentinel values, so positions outside a text never match.
    """
    prefix, suffix = (
        F.array_repeat(F.lit(int(is_item)).cast("long"), n)
        for n in (config.reach, config.window)
    )
    padded_hashes = F.concat(
        prefix, F.transform(_tokenize(), lambda word: F.xxhash64(word)), suffix
    )
    tokenized = df.select(
        *(key.alias(name) for name, key in keys.items()), padded_hashes.alias("words")
    )

    n_words = F.size("words") - config.reach - config.window
    position = F.col("position")
    exploded = tokenized.withColumn(
        "position", F.explode(F.when(n_words > 0, F.sequence(F.lit(0), n_words - 1)))
    )
    seeds = [
        F.xxhash64(
            F.lit(mask_id),
            *(F.get("words", position + (config.reach + offset)) for offset in mask),
        )
        for mask_id, mask in enumerate([*config.masks, *exact_masks])
    ]
    if is_item:
        conditions = [n_words >= config.least_agreeing] * len(config.masks)
        conditions += [(n_words == len(mask)) & (position == 0) for mask in exact_masks]
        seeds = list(map(F.when, conditions, seeds))
    context = F.slice("words", position + 1, config.reach + config.window).alias(
        "context"
    )
    threshold = F.least(n_words, F.lit(config.least_agreeing)).alias("least")
    return exploded.withColumn("seed", F.explode(F.array(*seeds))).select(
        *keys, "position", "seed", context, threshold
    )


def _build_seed_index(
    benchmark: DataFrame, config: OverlapConfig, exact_masks: Sequence[tuple[int, ...]]
) -> Lookup:
    """Index the benchmark's seeds. Entries shared by several items are deduplicated, keeping the smallest id."""
    seeds = _extract_seeds(
        benchmark, {"item_id": F.col("item_id")}, config, exact_masks, is_item=True
    )
    entries = seeds.filter("seed IS NOT NULL").groupBy(
        "seed", F.col("context").alias("item_context"), "least"
    )
    return Lookup.of(entries.agg(F.min("item_id").alias("item_id")))


def _join_seeds_to_index(seeds: DataFrame, index: Lookup) -> DataFrame:
    """Join seeds to the index. If it is too large to broadcast, apply a Bloom filter first to reduce the shuffle."""
    if not index.is_small:
        cell = F.pmod("seed", F.lit(_BLOOM_FILTER_CELLS)).alias("cell")
        bit_exprs = [
            F.expr(f"shiftleft(1L, int(seed >> {58 - 6 * i}))")
            for i in range(_BLOOM_FILTER_BITS_PER_SEED)
        ]
        bits = reduce(Column.bitwiseOR, bit_exprs)
        bloom_filter = index.frame.groupBy(cell).agg(F.bit_or(bits).alias("present"))
        probed = seeds.select("*", cell).join(F.broadcast(bloom_filter), "cell")
        seeds = materialize(
            probed.filter(F.col("present").bitwiseAND(bits) == bits).select(
                *seeds.columns
            ),
            "seeds",
        )
    return index.join_to(seeds, ["seed"], salt_by="doc_id, text_hash, position")


def _matching_spans(config: OverlapConfig) -> Column:
    """Return the windows around a hit that meet the match threshold, trimmed to their first and last matching word."""

    def build_spans(matches: Column) -> Column:
        def filter_to_window(shift: Column) -> Column:
            return F.filter(
                matches, lambda i: i.between(shift, shift + config.window - 1)
            )

        def to_span(offsets: Column) -> Column:
            context_start = F.col("position") - config.reach
            start = context_start + F.array_min(offsets)
            end = context_start + F.array_max(offsets) + 1
            return F.struct(start.alias("start"), end.alias("end"))

        threshold = F.col("least")
        windows = F.transform(
            F.sequence(F.lit(0), F.lit(config.reach)), filter_to_window
        )
        matching_windows = F.filter(
            windows, lambda offsets: F.size(offsets) >= threshold
        )
        return F.when(
            F.size(matches) >= threshold, F.transform(matching_windows, to_span)
        )

    offsets = F.sequence(F.lit(0), F.lit(config.reach + config.window - 1))
    return let(
        F.filter(offsets, lambda i: F.col("context")[i] == F.col("item_context")[i]),
        build_spans,
    )
