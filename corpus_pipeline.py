"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input data directory. All stages except the
last preserve the input schema. Null and blank texts are filtered out in the first stage and duplicate rows in the
second; see each operator for how it handles such rows when run standalone. Empty input produces empty output.
Very long texts are never truncated: only the last stage splits them into chunks, without dropping any tokens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.decontamination import drop_contaminated
from wickline.llm.jaccard import drop_near_duplicates
from wickline.llm.quality import Cascade
from wickline.llm.secret_scan import redact_secrets
from wickline.llm.tables import BENCHMARK, DOCUMENTS
from wickline.llm.tokens import Tokenizer
from wickline.llm.vector_packing import pack_documents
from wickline.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return Cascade.tuned(docs).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence."""
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared scratch storage."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
