"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier scores each block with the log-odds of being content, which sets the capacity of its source or sink edge.
Adjacent blocks and DOM siblings are connected by edges, with higher weights for closer blocks. The cut therefore keeps
a short line surrounded by paragraphs and drops a long one surrounded by menus.

Landmarks, tags and class names are ordinary features, so the text of a block and its neighbours can outweigh them.
The classifier is self-trained and needs no manual labels: it starts from prior weights, and is refitted on the
pseudo-labels that the cut produces with those weights on a sample of pages.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress
from math import sumprod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.buffers import map_batches
from wickline.llm.expressions import is_sampled
from wickline.llm.html_blocks import parse_page
from wickline.llm.min_cut import solve_min_cut
from wickline.llm.page_layout import Layout, BlockFeatures
from wickline.operators.arrow import ColumnValues

SAMPLE_PAGES = 2_000

# Prior weights, and the strength of the L2 regularisation toward them.
_PRIOR_WEIGHTS = BlockFeatures(
    constant=-5.5,
    length=3.0,
    links=-8.0,
    ends_sentence=0.5,
    is_paragraph=0.7,
    is_title=6.0,
    is_notice=-3.0,
    in_densest=4.5,
    in_article=6.0,
    beside_article=-6.0,
    tagged_furniture=-15.0,
    named_furniture=-12.0,
    name_doubt=11.5,
    named_insert=-15.0,
)
_PRIOR_STRENGTH = 0.05
_FIT_ITERATIONS = 50

# Edge weights, in log-odds.
_NEIGHBOUR_EDGE_WEIGHT = 1.5
_SIBLING_EDGE_WEIGHT = 1.0
_INSERT_HEADING_EDGE_WEIGHT = 5.0

# Step size for quantising log-odds to integer capacities.
_SCORE_RESOLUTION = 0.01


@dataclass(frozen=True)
class BlockClassifier:
    """A logistic regression model that classifies blocks as content or boilerplate."""

    weights: BlockFeatures = _PRIOR_WEIGHTS

    @classmethod
    def fit(
        cls, pages: DataFrame, sample_pages: int = SAMPLE_PAGES
    ) -> "BlockClassifier":
        """Fit on min-cut pseudo-labels from about `sample_pages` pages. Use the prior if the sample has no blocks."""
        sample = pages.filter(
            is_sampled(sample_pages / max(pages.count(), 1), "page_id", "url")
        ).select("html")
        feature_counts = map_batches(
            sample,
            _count_block_features,
            "looks array<double>, is_content boolean, n bigint",
        )
        rows = sorted(
            feature_counts.groupBy("looks", "is_content").agg(F.sum("n")).collect()
        )
        return (
            cls(
                BlockFeatures(
                    *_fit_logistic_regression(*map(np.array, zip(*rows))).tolist()
                )
            )
            if rows
            else cls()
        )

    def label(self, layout: Layout) -> list[bool]:
        """Return whether each block is content, using a minimum cut. Ties are labelled as boilerplate."""
        scores = [
            round(sumprod(self.weights, layout.looks(block)) / _SCORE_RESOLUTION)
            for block in layout.page.blocks
        ]
        edges = [
            (u, v, _NEIGHBOUR_EDGE_WEIGHT / max(1, distance - 1))
            for u, v, distance in layout.neighbours()
        ]
        edges += [(u, v, _SIBLING_EDGE_WEIGHT) for u, v in layout.siblings()]
        edges += [
            (heading, heading + 1, _INSERT_HEADING_EDGE_WEIGHT)
            for heading in layout.announcements()
        ]
        return solve_min_cut(
            scores,
            [(u, v, round(weight / _SCORE_RESOLUTION)) for u, v, weight in edges],
        )


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier | None = None
) -> DataFrame:
    """Return one row per page with `page_id`, `url`, the main `text` and its length in code points as `n_chars`.

    By default the classifier is fitted on the input pages. Null or empty HTML and pages without content yield an empty
    string, and very long pages are labelled whole. Ids and URLs are passed through, so they may be null or duplicated.
    Empty input gives an empty result. Pages are never shuffled.
    """
    extract = partial(_extract_text_batches, classifier or BlockClassifier.fit(pages))
    texts = map_batches(
        pages.select("page_id", "url", "html"),
        extract,
        "page_id bigint, url string, text string",
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, classifier: BlockClassifier) -> str:
    """Return the text of a page's content blocks in document order, separated by blank lines."""
    layout = Layout.of(parse_page(html))
    return "\n\n".join(
        block.text for block in compress(layout.page.blocks, classifier.label(layout))
    )


def _extract_text_batches(
    classifier: BlockClassifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnValues]:
    for batch in batches:
        texts = [
            extract_page_text(html.as_py() or "", classifier) for html in batch["html"]
        ]
        yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}


def _count_block_features(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnValues]:
    counts: Counter[tuple[BlockFeatures, bool]] = Counter()
    for batch in batches:
        for html in batch["html"]:
            layout = Layout.of(parse_page(html.as_py() or ""))
            counts.update(
                zip(
                    map(layout.looks, layout.page.blocks),
                    BlockClassifier().label(layout),
                )
            )
    yield {
        "looks": [list(features) for features, _ in counts],
        "is_content": [is_content for _, is_content in counts],
        "n": list(counts.values()),
    }


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, L2-regularised toward the prior. A fixed Hessian bound ensures monotonic descent."""
    prior = np.array(_PRIOR_WEIGHTS)
    sample_weights = counts / counts.sum()
    hessian_bound = (
        features.T * sample_weights
    ) @ features / 4 + _PRIOR_STRENGTH * np.eye(len(prior))
    weights = prior
    for _ in range(_FIT_ITERATIONS):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = features.T @ (sample_weights * errors) + _PRIOR_STRENGTH * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights
