"""Predefined queries that each apply one operator, with default settings, to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.bpe import Vocabulary, decode_ids, encode_texts
from wickline.llm.collocations import top_collocations
from wickline.llm.decontamination import contamination_report
from wickline.llm.divergence import audit_sources
from wickline.llm.expressions import split_words
from wickline.llm.jaccard import near_duplicate_groups
from wickline.llm.main_text import extract_main_text
from wickline.llm.quality import Cascade
from wickline.llm.substrings import remove_repeated_passages
from wickline.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from wickline.llm.token_shards import read_sequences, write_token_shards
from wickline.llm.tokens import Tokenizer
from wickline.llm.toxicity import ToxicityModel
from wickline.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from wickline.llm.vector_packing import pack_documents
from wickline.storage import scratch_folder

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the longest matching rule, and whether the page is allowed or blocked."""
    return apply_url_rules(
        PAGES.load(spark, data_dir), create_rule_table(spark, URL_RULES)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(PAGES.load(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    docs = DOCUMENTS.load(spark, data_dir)
    return Cascade.tuned(docs).report(docs).drop("rejected_by")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(DOCUMENTS.load(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(DOCUMENTS.load(spark, data_dir))
    digest = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how much each document overlaps the benchmark."""
    return contamination_report(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. The 20% marked `held_out` are excluded from the training labels."""
    docs = DOCUMENTS.load(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = ToxicityModel.fit(
        docs, LABELS.load(spark, data_dir).filter(~held_out)
    ).score(docs)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within its 2,048-token training sequence."""
    return pack_documents(DOCUMENTS.load(spark, data_dir), Tokenizer.load())


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token matrices in shared scratch space, and read their sequences back."""
    shard_dir = scratch_folder(spark, "token-shards")
    write_token_shards(DOCUMENTS.load(spark, data_dir), shard_dir, Tokenizer.load())
    return read_sequences(spark, shard_dir)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words with at least 100 occurrences."""
    return top_collocations(DOCUMENTS.load(spark, data_dir))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source vocabulary divergence per language, and each source's 200 most overrepresented terms."""
    return audit_sources(DOCUMENTS.load(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load()
    encoded = encode_texts(DOCUMENTS.load(spark, data_dir), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
