"""Tests for the built-in corpus queries on small datasets and empty tables."""

import hashlib
import inspect
import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from plaudit.llm import queries, queries_sql
from plaudit.llm.tokenization import load_tokenizer_json
from tests.llm import brute_force

TABLES = ("documents", "pages", "benchmark", "labels")

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and name[0] != "_"
]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    "name", ["line_dedup", "substring_dedup", "minhash_near_dedup"]
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = conn.sql(getattr(queries_sql, name.upper()))
        result_df = getattr(queries, name)(spark, folder)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_suffix_array_digests(spark, folder, texts):
    expected = set()
    for doc_id, kept_bytes, spans in brute_force.without_repeated_bytes(
        list(texts.items()), 50
    ):
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.add((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert (
        set(map(tuple, queries.suffix_array_dedup(spark, folder).collect())) == expected
    )


def test_shard_digests(spark, folder, texts):
    actual = queries.sharding(spark, folder).collect()
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert Counter(row.shard for row in actual) == dict.fromkeys(
        range(40), len(texts) // 40
    )


def test_packing_digests(spark, folder, texts):
    tokenizer = Tokenizer.from_str(load_tokenizer_json(queries.TOKENIZER_FILE))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append(
                (doc_id, start // 4096, start, len(piece), zlib.crc32(piece))
            )
    actual = queries.best_fit_packing(spark, folder).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert (
        len({row.sequence_id for row in actual})
        <= sum(row.length for row in actual) / 4096 + 2
    )


def test_compression_bands_keep_high_quality_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    high_quality_df = queries.read_table(spark, data_dir, "labels").where("quality = 1")
    result_df = (
        queries.quality_rules(spark, data_dir)
        .join(high_quality_df, "doc_id")
        .where("NOT base_failed")
    )
    assert {row.kept for row in result_df.collect()} == {True}


def test_toxicity_is_accurate_on_holdout_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = os.path.join(data_root, "sf0.01")
    labels = pq.read_table(f"{data_dir}/labels.parquet")
    label_by_id = dict(zip(labels["doc_id"].to_pylist(), labels["toxic"].to_pylist()))
    predictions = queries.toxicity(spark, data_dir).orderBy("doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    holdout_rows = [
        row for row in predictions if row.held_out and row.doc_id in label_by_id
    ]
    assert (
        np.mean([row.predicted == label_by_id[row.doc_id] for row in holdout_rows])
        > 0.95
    )

    is_held_out = pc.is_in(
        labels["doc_id"], pa.array([row.doc_id for row in holdout_rows])
    )
    flipped = pc.if_else(is_held_out, pc.subtract(1, labels["toxic"]), labels["toxic"])
    flipped_labels = pa.table({"doc_id": labels["doc_id"], "toxic": flipped})
    pq.write_table(flipped_labels, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert (
        queries.toxicity(spark, str(tmp_path)).orderBy("doc_id").collect()
        == predictions
    )


@pytest.mark.parametrize("query", [queries.sharding, queries.line_dedup])
def test_query_plan_has_no_python_operators(spark, folder, capsys, query):
    query(spark, folder).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_produce_no_rows(spark, folder, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(f"{folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_null_and_blank_texts_produce_one_result_per_row(spark, tmp_path, query):
    ids = [1, 2, 3]
    texts = pa.array([None, "", " \n"])
    columns = {
        "doc_id": ids,
        "page_id": ids,
        "item_id": ids,
        "text": texts,
        "url": texts,
    }
    for name in TABLES:
        pq.write_table(
            pa.table(columns | {"toxic": [1, 0, None]}), tmp_path / f"{name}.parquet"
        )
    assert sorted(row[0] for row in query(spark, str(tmp_path)).collect()) == ids
