"""Synthetic documents and DataFrame helpers for the corpus tests."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """block bucket row key keys words seed position stack place range step depth value number count group shard
    spans score kept n_words set_id digest piece start length host path rule verdict stays toxic text_hash
    ticket address phrase part rank term item ids""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " Two\twords\n",
    "ÉCOLE école Straße 😀 汉字 no\xa0break em\u2003space \x00 \x1c",
    "a " * 80,
    "x" * 3000,
]


def random_words(seed, n_words):
    """Generate a list of synthetic words from a seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def text(seed, n_words):
    return " ".join(random_words(seed, n_words))


def apply_random_edits(words, seed, n_edits):
    """Return a copy of `words` with `n_edits` random substitutions, deletions or duplications."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[rng.choice(SYLLABLES)], [], [words[index]] * 2]
        )
    return words


def frame(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame from `rows`."""
    names, type_names = zip(*(column.split() for column in schema.split(",")))
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    rows = list(rows)
    columns = [
        pa.array([row[i] for row in rows], arrow_types[type_name])
        for i, type_name in enumerate(type_names)
    ]
    return spark.createDataFrame(pa.table(columns, names=names)).repartition(3)


def frame_with_extra_columns(spark, rows, schema="doc_id bigint, text string"):
    """Like `frame`, but add all `CONFLICTING_COLUMNS` to expose column name collisions."""
    return frame(spark, rows, schema).withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


def row_counts(df, *columns):
    """Count the occurrences of each distinct row, optionally selecting `columns` first."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_columns_preserved(result_df, source_df):
    """Assert that a filter preserved the schema and extra column values of a `frame_with_extra_columns` DataFrame."""
    assert result_df.dtypes == source_df.dtypes
    assert set(row_counts(result_df, *CONFLICTING_COLUMNS)) == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    }
