"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. It
consumes the full output of the previous stage, and all but the last preserve their input columns,
regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size

from plaudit.llm.decontamination import find_leaks
from plaudit.llm.frames import unwrap_rows, wrap_rows
from plaudit.llm.line_dedup import remove_repeated_lines
from plaudit.llm.near_dedup import drop_near_duplicates
from plaudit.llm.packing import assemble_sequences, pack_pieces
from plaudit.llm.quality import evaluate_quality
from plaudit.llm.queries import read_documents, read_table, token_pieces
from plaudit.llm.scratch import ScratchStore
from plaudit.runtime.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive or random. Null and empty count as too short."""
    return unwrap_rows(evaluate_quality(_isolate_input_columns(docs)).filter("kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first one, and update ``n_chars``.

    A document is dropped only if this removes its last word. Null and empty texts are unchanged.
    """
    row = col("row").withField("text", col("kept_text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        row = row.withField("n_chars", length("kept_text").cast(n_chars_type))
    row_without_text = col("row").withField("text", lit(None).cast("string"))
    deduped = remove_repeated_lines(
        _isolate_input_columns(docs).withColumn("row", row_without_text)
    )
    is_emptied = (size("dropped") > 0) & ~col("kept_text").rlike(r"\S")
    return unwrap_rows(deduped.filter(~is_emptied).withColumn("row", row))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity of five-word shingles).

    Rows with no words or no id are not clustered. Rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null texts are kept."""
    flagged = find_leaks(
        _isolate_input_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unwrap_rows(flagged.filter("NOT contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence.

    Every row is packed. A null or empty text yields only the end-of-document token.
    """
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("minhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared scratch storage as Parquet and read back for the next
    stage. It is deleted once that stage has written its own output.
    """
    docs = read_documents(spark, sf_dir)
    scratch = ScratchStore(spark)
    previous_paths = []
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = scratch.write(result, name)
        scratch.discard(*previous_paths)
        docs = spark.read.schema(result.schema).parquet(path)
        previous_paths = [path]
    return docs


def main() -> None:
    """Turn a data folder's documents into a Parquet table with one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with the Parquet tables documents and benchmark"
    )
    parser.add_argument("output", help="new folder to write to")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(args.output)


def _isolate_input_columns(docs: DataFrame) -> DataFrame:
    """Wrap the input columns in a struct so that operator output cannot overwrite them."""
    return wrap_rows(docs, doc_id="doc_id", text="text")


if __name__ == "__main__":
    main()
