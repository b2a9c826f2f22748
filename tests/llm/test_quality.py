"""Tests for quality metrics and compression ratio bands. The low-quality text is synthetic."""

import base64
import random
import string

import pytest
import zstandard

from plaudit.llm.quality import QualityRules, evaluate_quality
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    make_text,
)


def random_noise_text(rng, n_words):
    return " ".join(
        base64.b85encode(rng.randbytes(40)).decode() for _ in range(n_words)
    )


def templated_text(n_lines):
    """Generate repetitive text with no repeated word 8-grams."""
    return "\n".join(f"{'unavailable' * 4} product number {i}" for i in range(n_lines))


def test_quality_metrics_match_brute_force(spark):
    rows = make_edge_case_documents()
    result_df = evaluate_quality(make_documents_df(spark, rows))
    actual = result_df.collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    for row in actual:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == brute_force.text_counts(row.text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (row.reason is None) == (not row.base_failed)
        if text := brute_force.utf8(row.text):
            assert row.ratio == len(zstandard.compress(text, 3)) / len(text)
    assert_other_columns_preserved(result_df, ["kept"])


def test_rejects_texts_and_chunks_outside_compression_bands(spark):
    rng = random.Random(1)
    cases = [
        *((None, make_text(rng, n)) for n in (20, 200, 2000)),
        (None, f"{make_text(rng, 2000)} {random_noise_text(rng, 60)}"),
        ("too_short", make_text(rng, 19)),
        ("repeated_words", make_text(rng, 30) * 2),
        ("repetitive", templated_text(100)),
        ("incompressible", random_noise_text(rng, 100)),
        ("repetitive_chunks", f"{make_text(rng, 1000)} {templated_text(150)}"),
        (
            "incompressible_chunks",
            f"{make_text(rng, 1000)} {random_noise_text(rng, 160)}",
        ),
    ]
    docs_df = make_documents_df(spark, [(i, text) for i, (_, text) in enumerate(cases)])
    assert [row.reason for row in evaluate_quality(docs_df).collect()] == [
        reason for reason, _ in cases
    ]


def test_compression_band_depends_on_text_length():
    rng = random.Random(1)
    ratios, band_sides = QualityRules().sides(
        [random_noise_text(rng, n).encode() for n in (4, 400)]
    )
    assert ratios[0] > ratios[1] and band_sides.tolist() == [0, 1]


@pytest.mark.parametrize(
    "symbols", ["+/", string.punctuation], ids=["base64", "printable"]
)
def test_short_ascii_noise_is_rejected(spark, symbols):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits + symbols
    texts = [
        prefix
        + " ".join("".join(rng.choices(alphabet, k=word_length)) for _ in range(200))[
            :n_bytes
        ]
        for n_bytes in range(300, 1401, 50)
        for prefix, word_length in (("", 8), ("", 12), ("é", 12))
    ]
    result_df = evaluate_quality(make_documents_df(spark, [*enumerate(texts)]))
    assert {row.reason for row in result_df.collect()} == {"incompressible"}


def test_poorly_compressible_short_prose_is_within_band():
    # These prose samples are synthetic.
    texts = [
        "Quick fix for Wednesday's jam: bus 47 (via Kew, Oxbridge & Vauxhall) now leaves at 6:35, "
        "not 7:10. Dr. Zhang, who chairs the council's Transport Board, expects roughly 2,800 more "
        'journeys by July. "Why wait?" she asked. Fares stay frozen; pupils under 19 go free.',
        "Příliš brzy ráno vyšel starý rybář k řece, aby zkontroloval sítě. Voda byla po noční "
        "bouřce kalná a na břehu ležely větve. Když konečně vytáhl první úlovek, zjistil, že mezi "
        "kapry uvízla také žlutá dětská holínka, kterou někdo ztratil u mlýna.",
        "清晨，老渔夫来到河边检查昨夜布下的网。暴雨过后水流浑浊，岸上散落着许多树枝。他费力拉起绳索，"
        "发现几条鲤鱼中间夹着一只黄色童靴，大概是哪个孩子在磨坊附近玩耍时丢失的。太阳渐渐升高，"
        "村里传来钟声，集市也热闹起来了。",
    ]
    _, band_sides = QualityRules().sides([text.encode() for text in texts])
    assert band_sides.tolist() == [0, 0, 0]
