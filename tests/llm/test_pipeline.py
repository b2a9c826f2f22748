"""Tests for the five-stage document-to-sequence pipeline. The benchmark item is synthetic."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from plaudit.llm.queries import TOKENIZER_FILE
from plaudit.llm.tokenization import Encoder, load_tokenizer_json
from tests.llm.corpora import (
    assert_other_columns_preserved,
    edited,
    make_documents_df,
    make_edge_case_documents,
    make_text,
)

BENCHMARK_ITEM = make_text(random.Random(99), 25, line_words=25)


@pytest.fixture
def folder(spark, tmp_path):
    make_documents_df(spark, [(1, BENCHMARK_ITEM)], ("item_id", "text")).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rng = random.Random(1)
    footer = "all rights reserved"
    body = make_text(rng, 40)
    essay = make_text(rng, 200, line_words=200)
    expected_texts = {
        2: f"{make_text(rng, 40)}\n{footer}",
        3: body,
        4: essay,
        7: make_text(rng, 3000),
    }
    input_texts = expected_texts | {
        1: f"too short\n{footer}",
        3: f"{body}\n{footer}",
        5: edited(rng, essay, 2),
        6: f"{make_text(rng, 40)} {edited(rng, BENCHMARK_ITEM, 3)}",
        8: None,
        9: expected_texts[2],
    }
    make_documents_df(spark, list(input_texts.items())).write.parquet(
        f"{folder}/documents.parquet"
    )

    actual = {}
    for piece in corpus_pipeline.run(spark, folder).orderBy("piece").collect():
        actual[piece.doc_id] = actual.get(piece.doc_id, b"") + piece.ids
    encoded = Encoder(load_tokenizer_json(TOKENIZER_FILE)).encode(
        pa.array(expected_texts.values())
    )
    assert actual == {
        doc_id: token_ids + b"\1\0\0\0"
        for doc_id, token_ids in zip(expected_texts, encoded)
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns_on_edge_cases(spark, folder, stage):
    docs_df = make_documents_df(spark, make_edge_case_documents()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()
    assert_other_columns_preserved(result_df, [])


def test_empty_input_produces_no_sequences(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
