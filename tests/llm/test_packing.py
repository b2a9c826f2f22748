"""Tests for document tokenization and sequence packing."""

import math
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plaudit.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    solve_subset_sum,
    minimum_slack_patterns,
    pack_pieces,
)
from plaudit.llm.queries import TOKENIZER_FILE
from plaudit.llm.tokenization import Encoder, load_tokenizer_json
from plaudit.sources.tables import create_local_table
from tests.llm.corpora import make_documents_df, make_edge_case_documents

FRAGMENTS = [
    *" \t\n\v\x1c\x85\u00a0\u0301\u030c",
    *"'sJΣİ1.é日😀",
    "'ll",
    "word",
    "<|endoftext|>",
]


@cache
def encoder(by_word):
    return Encoder(load_tokenizer_json(TOKENIZER_FILE), by_word)


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    assert list(encoder(True).encode(batch)) == list(encoder(False).encode(batch))


@given(st.lists(st.integers(1, 30), max_size=12), st.integers(0, 60))
def test_subset_sum_finds_largest_total_within_capacity(lengths, capacity):
    sums = {0}
    for length in lengths:
        sums |= {total + length for total in sums if total + length <= capacity}
    subset = solve_subset_sum(Counter(lengths), capacity)
    assert sum(subset) == max(sums) and Counter(subset) <= Counter(lengths)


def test_patterns_use_fewer_bins_than_first_fit_decreasing():
    # First-fit decreasing packs both length-4 pieces together and needs three bins.
    assert list(minimum_slack_patterns({3: 4, 4: 2}, 10)) == [
        (Counter({4: 1, 3: 2}), 2)
    ]


def test_packs_billions_of_pieces_with_few_patterns_and_low_slack():
    rng = random.Random(1)
    counts = {length: rng.randrange(10**9) // length + 1 for length in range(1, 513)}
    patterns = list(minimum_slack_patterns(counts, 512))
    packed_counts = Counter()
    for pattern, n_uses in patterns:
        assert sum(pattern.elements()) <= 512
        packed_counts.update({length: n * n_uses for length, n in pattern.items()})
    assert packed_counts == counts and len(patterns) < 2000
    min_bins = sum(length * n for length, n in counts.items()) / 512
    assert sum(n_uses for _, n_uses in patterns) < 1.001 * min_bins


def test_documents_round_trip_through_packed_sequences(spark, many_partitions):
    rows = make_edge_case_documents()
    tokenizer_json = load_tokenizer_json(TOKENIZER_FILE)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 1000):
            expected[
                doc_id, start // 1000, start, tuple(ids[start : start + 1000])
            ] += 1

    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), tokenizer_json, 1, 1000, by_word=True
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS place", "'old' AS offset"), 1000
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual, lengths = Counter(), {}
    for piece in packed_df.orderBy("offset").collect():
        ids = np.frombuffer(
            sequences[piece.sequence_id].ids, "<u4", piece.length, 4 * piece.offset
        )
        actual[piece.doc_id, piece.piece, piece.start, tuple(ids.tolist())] += 1
        lengths.setdefault(piece.sequence_id, []).append(piece.length)
        assert piece.place == "mine"
    assert actual == expected
    for sequence_id, sequence in sequences.items():
        assert [*sequence.offsets, sequence.length] == [
            0,
            *accumulate(lengths[sequence_id]),
        ]
        assert sequence.length <= 1000
    min_sequences = math.ceil(
        sum(sequence.length for sequence in sequences.values()) / 1000
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= min_sequences + 1
    )


@pytest.mark.parametrize("length", [None, 0, 4097])
def test_invalid_piece_length_raises(spark, length):
    pieces_df = create_local_table(
        spark, [(1, 0, 5), (2, 0, length)], "doc_id int, piece int, length int"
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces_df)
