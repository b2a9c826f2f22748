"""Predefined queries that run the corpus operators on a data directory.

The directory holds the Parquet tables ``documents`` (doc_id, text), ``pages`` (page_id, url),
``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic). Each query reports on every input row.
Text outputs are replaced by digests to make runs easy to compare.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from plaudit.llm.decontamination import find_leaks
from plaudit.llm.line_dedup import remove_repeated_lines
from plaudit.llm.near_dedup import find_near_duplicates
from plaudit.llm.packing import tokenize_into_pieces, pack_pieces
from plaudit.llm.quality import evaluate_quality
from plaudit.llm.sharding import shuffle_into_shards
from plaudit.llm.substring_dedup import remove_repeated_passages
from plaudit.llm.suffix_dedup import remove_repeated_bytes
from plaudit.llm.texts import as_bytes, make_struct, text_udf
from plaudit.llm.tokenization import load_tokenizer_json
from plaudit.llm.toxicity import fit_toxicity
from plaudit.llm.url_filter import LOW_VALUE_RULES, classify_urls, site_rules
from plaudit.sources.filesystem import get_folder_size

# A Parquet file up to this size is often a single row group, which only one task can read.
UNSPLIT_FILE_BYTES = 128 << 20

SITES = site_rules(
    [
        ("block", "net", "/"),
        ("allow", "example.net", "/en/"),
        ("block", "example.com", "/de/"),
        ("allow", "org", "/fr/"),
    ]
)

N_SHARDS = 40

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16

# Hold out the labels of 20% of the documents from training, for model evaluation.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"

# The tokenizer vocabulary, which drops whitespace, and the end-of-document token id.
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if it is one small file."""
    docs = read_table(spark, data_dir, "documents")
    is_single_file = len(docs.inputFiles()) == 1
    if (
        is_single_file
        and get_folder_size(spark, f"{data_dir}/documents.parquet") < UNSPLIT_FILE_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, and add a checksum to each."""
    tokenizer = load_tokenizer_json(TOKENIZER_FILE)
    pieces = tokenize_into_pieces(docs, tokenizer, END_OF_DOCUMENT, by_word=True)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, top similarity, and leaked items with positions."""
    docs = _read_texts(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    similarity = "coalesce(array_max(leaks.similarity), 0D) AS similarity"
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id", "contaminated", similarity, "leaks"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report per-document statistics."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(coalesce(kept_bytes, X''), 256) AS kept_sha256",
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching site ``rule``, else by low-value ``category``."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), [*SITES, *LOW_VALUE_RULES]
    )
    is_site_rule = col("rule").isin([rule.name for rule in SITES])
    rule = when(is_site_rule, col("rule"))
    category = when(~is_site_rule, col("rule"))
    return classified.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        category.alias("category"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 shuffled shards, balanced by row count.

    Changing the shard count reassigns all rows, so ``grown_shard`` cannot be predicted and is null.
    """
    text_bytes = "binary(coalesce(text, ''))"
    return shuffle_into_shards(_read_texts(spark, data_dir), N_SHARDS).selectExpr(
        "doc_id",
        f"bigint(length({text_bytes})) + {RECORD_OVERHEAD_BYTES} AS size",
        f"crc32({text_bytes}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored = fit_toxicity(docs, labels.filter(f"NOT {IS_HELD_OUT}")).score(docs)
    return scored.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "predicted",
        "size(passages) AS n_passages",
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 85%."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, min_similarity=0.85
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents and report per-document statistics."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "sha2(coalesce(kept_text, ''), 256) AS kept_sha256",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and report per-document statistics."""
    digest_udf = text_udf(
        _word_digest, "n_words bigint, n_removed bigint, kept_sha256 string"
    )
    deduped = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduped.withColumn("digest", digest_udf("text", "kept_text")).select(
        "doc_id", "digest.*"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, compression ratio and quality filter result."""
    evaluated = evaluate_quality(_read_texts(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "reason", "ratio"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece a position in a sequence of at most 4096 tokens."""
    return pack_pieces(token_pieces(_read_texts(spark, data_dir)).drop("ids"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).selectExpr("doc_id", "string(text) AS text")


def _word_digest(texts: pa.Array, kept_texts: pa.Array) -> pa.Array:
    """Count the original and removed words, and hash the kept words joined by single spaces."""
    n_words = [len(text.split()) for text in as_bytes(texts)]
    kept_words = [text.split() for text in as_bytes(kept_texts)]
    return make_struct(
        n_words=n_words,
        n_removed=[n - len(words) for n, words in zip(n_words, kept_words)],
        kept_sha256=[
            hashlib.sha256(b" ".join(words)).hexdigest() for words in kept_words
        ],
    )
