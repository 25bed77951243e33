import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    row_counts,
    frame_with_extra_columns,
    apply_random_edits,
    frame,
    random_words,
    text,
)
from wickline.llm.tables import BENCHMARK, DOCUMENTS
from wickline.llm.tokens import Tokenizer
from wickline.llm.vector_packing import pack_documents
from wickline.storage import materialize

BENCHMARK_ITEM = text("item", 30)

# The password is a dummy test value.
TEXTS = {
    1: text(1, 200),
    2: text(1, 200),
    3: " ".join(apply_random_edits(random_words(1, 200), 0, 2)),
    4: text(4, 200).upper(),
    5: f"{text(5, 100)} {BENCHMARK_ITEM}",
    6: f"{text(6, 100)} password: hunter2hunter2",
    7: text(7, 5000),
    **dict(enumerate(EDGE_CASE_TEXTS, 10)),
}
ROWS = [
    (doc_id, content, None, None, None)
    for doc_id, content in [*TEXTS.items(), (7, TEXTS[7]), (None, text(8, 50))]
]
EXPECTED_ROWS = [
    (1, TEXTS[1]),
    (6, f"{text(6, 100)} password: [REDACTED]"),
    (7, TEXTS[7]),
    (None, text(8, 50)),
]


@pytest.fixture
def folder(spark, tmp_path):
    frame(spark, [(1, BENCHMARK_ITEM)], BENCHMARK.schema).write.parquet(
        BENCHMARK.path_in(tmp_path)
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    source_df = docs_df = frame_with_extra_columns(spark, ROWS, DOCUMENTS.schema)
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert_columns_preserved(docs_df, source_df)
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 5, 6, 7, 7],
        [0, 1, 5, 6, 7],
        [0, 1, 6, 7],
        [0, 1, 6, 7],
    ]
    assert set(row_counts(docs_df, "doc_id", "text", "n_chars")) == {
        (doc_id, content, len(content)) for doc_id, content in EXPECTED_ROWS
    }


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [(ROWS, EXPECTED_ROWS), ([], [])],
    ids=["odd rows", "no rows"],
)
def test_pipeline_packs_retained_documents(spark, folder, rows, survivors):
    frame(spark, rows, DOCUMENTS.schema).write.parquet(DOCUMENTS.path_in(folder))
    assert row_counts(corpus_pipeline.run(spark, folder)) == row_counts(
        pack_documents(frame(spark, survivors), Tokenizer.load())
    )
