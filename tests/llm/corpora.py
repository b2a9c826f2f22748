"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ßa ño".split()

# Names that collide with the operators' intermediate or output columns, plus some edge cases.
CONFLICTING_COLUMNS = (
    "row text_key salt cell place before count lines dropped KEPT kept_text removed start end "
    "bytes score shard slot rank draw partition length offset ids leaks host rule component a.b"
).split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(n)]


def make_text(rng: random.Random, n_words: int, line_words: int = 12) -> str:
    tokens = words(rng, n_words)
    return "\n".join(
        " ".join(tokens[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        [tokens[index]] = words(rng, 1)
    return " ".join(tokens)


def make_edge_case_documents() -> list[Document]:
    """Build shuffled rows with assorted duplicates, nulls, empty and long texts and repeated ids."""
    rng = random.Random(7)
    original = make_text(rng, 150)
    passage = make_text(rng, 40)
    footer = "Alle Rechte bei Ünï und Co"
    texts = [
        *(
            None,
            "",
            " \t\n\r\v\f",
            "\n\n",
            "one",
            "two words",
            "TWO  Words",
            "just three words",
        ),
        *(original, original, original.upper(), original.replace(" ", " \t")),
        *(edited(rng, original, n) for n in (1, 2, 3, 4, 5, 8, 30)),
        *(
            f"{make_text(rng, n)} {passage} {make_text(rng, 25 - n)}"
            for n in (0, 5, 25)
        ),
        *(
            f"{make_text(rng, 30)}\n{line}"
            for line in (footer, f" {footer}\r", footer.lower())
        ),
        *(
            f"{footer.upper()}\n{make_text(rng, 30)}\n{footer}\n{footer}\n",
            "ééééééééé\nééééééééé",
        ),
        *(
            "ha " * 300,
            "ha " * 20,
            "x" * 3000,
            "x" * 60,
            "\0" * 70,
            "\0" * 50,
            "ééééééééé",
        ),
        *(
            "日本語のテキスト。" * 9,
            "😀\u00a0non\u2003breaking " * 15,
            "#*$ %&| <> " * 9,
        ),
        f"{make_text(rng, 20_000)} {original}",
        *(make_text(rng, 60) for _ in range(8)),
    ]
    ids = rng.sample(range(-20, 80), len(texts) - 1) + [2**62]
    null_id_text = make_text(rng, 40)
    rows = [
        *zip(ids, texts),
        (None, original),
        (None, None),
        (None, null_id_text),
        (99, null_id_text),
    ]
    rows += [
        (100, passage),
        (100, passage),
        (100, make_text(rng, 30)),
        *[(101, make_text(rng, 30))] * 2,
    ]
    rng.shuffle(rows)
    return rows


def make_documents_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    column_names: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Build a DataFrame of ``(id, text)`` rows plus :data:`CONFLICTING_COLUMNS`, half of them null."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = dict(
        zip(column_names, (pa.array(ids, pa.int64()), pa.array(texts, pa.string())))
    )
    for index, name in enumerate(CONFLICTING_COLUMNS):
        columns[name] = pa.array([name if index % 2 else None] * len(rows), pa.string())
    return spark.createDataFrame(pa.table(columns))


def assert_other_columns_preserved(
    df: DataFrame, replaced_columns: Sequence[str]
) -> None:
    """Assert that column names are unique and conflicting columns are unchanged unless replaced."""
    column_names = [name.lower() for name in df.columns]
    assert len(column_names) == len(set(column_names))
    first_row = df.first()
    for index, name in enumerate(CONFLICTING_COLUMNS):
        if name.lower() not in replaced_columns:
            assert first_row[name] == (name if index % 2 else None)
