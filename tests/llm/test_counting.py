from types import SimpleNamespace

import numpy as np
import pytest

from tests.llm.corpus import frame
from wickline.llm.counting import BLOCK_BYTES_SETTING, map_with_counts


def count_lengths(docs):
    """For each row, return the number of texts with the same length and the row count of its block."""

    def fingerprint(texts):
        lengths = np.array(
            [len(content or "") for content in texts.to_pylist()], np.uint64
        )
        return SimpleNamespace(keys=lengths, routes=lengths)

    def build_output(doc_ids, _, counts):
        return {
            "doc_id": doc_ids,
            "n_alike": counts,
            "block_rows": np.full(len(doc_ids), len(doc_ids)),
        }

    schema = "doc_id bigint, n_alike bigint, block_rows bigint"
    return map_with_counts(docs, fingerprint, np.uint64, build_output, schema).collect()


@pytest.mark.parametrize("flooding", [(0, "x" * 200), (None, None)])
def test_heavily_duplicated_row_is_spread_across_blocks_and_counted_globally(
    crowded, flooding
):
    rows = count_lengths(
        frame(crowded, [flooding] * 5000 + [(i, "y" * i) for i in range(1, 50)])
    )
    assert len(rows) == 5049
    assert all(
        row.n_alike == (5000 if row.doc_id == flooding[0] else 1) for row in rows
    )
    rows_per_block = int(crowded.conf.get(BLOCK_BYTES_SETTING)) / (
        32 + len(flooding[1] or "")
    )
    assert max(row.block_rows for row in rows) < 2 * rows_per_block
