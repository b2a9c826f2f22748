"""Tests for reading, unpacking and loading JSON dumps. All records and malformed lines are synthetic."""

import gzip
import json
import logging
import shutil
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from plaudit.operators.diagnostics import with_context
from plaudit.operators.prepare import MissingColumnsError, prepare
from plaudit.plans import ingest
from plaudit.sources.dumps import HiddenFilesError, parse_line_records, read_dump
from plaudit.sources.tables import SCHEMAS, read_result, read_table, create_local_table
from plaudit.sources.unpack import unpack_files, unpack_lines
from plaudit.streaming.dump_loader import DumpLoader
from tests import brute_force as brute
from tests.compare import assert_rows, get_executed_plan

RECORDS = [
    {"id": "a", "body": "Great post, thanks!", "ups": 5, "created_utc": 1293840000}
    | {"edited": False, "gilded": 0, "stickied": False, "controversiality": 0},
    {"id": "b", "body": "Café déjà vu", "ups": 4, "created_utc": "1294012799"}
    | {"edited": 1294013099.0, "gilded": 2, "stickied": True, "controversiality": 1},
    {"id": "c", "body": "no", "ups": -3, "created_utc": 1294012800, "edited": True},
    {"id": "d", "body": "", "ups": 9, "created_utc": None, "edited": 1294013099},
    {"id": "e", "body": "[deleted]", "ups": 7},
    {"id": "f", "body": "[removed]", "ups": 7},
    {"id": "g", "body": None, "ups": 7},
    {"id": "h", "body": "no votes", "ups": None},
    {
        "id": "i",
        "body": "[Deleted]",
        "ups": 0,
        "created_utc": 1293883200,
        "edited": 1293883100,
    },
]
TRUNCATED_RECORD = '{"id":"j","body":'
LINES = "\n".join([*map(json.dumps, RECORDS), TRUNCATED_RECORD])
ARRAY_TAILS = [
    '{"id":"a","body":"x","ups":9},{"id":"b","body":"y","ups":1}]',
    '{"id":"c","body":"x","ups":9},null] junk',
]

JSON_FRAGMENTS = st.sampled_from(
    [*map(json.dumps, RECORDS[2:5]), '{"a":[{}]}', *"[]{}, ", "null", "{}"]
)
SLICED_FRAGMENTS = st.builds(
    lambda text, span: text[span], JSON_FRAGMENTS, st.slices(30)
)
CONCATENATED_FRAGMENTS = st.lists(JSON_FRAGMENTS | SLICED_FRAGMENTS, max_size=5).map(
    "".join
)


@pytest.mark.parametrize(
    "name, content",
    [
        ("dump.jsonl", LINES.encode()),
        ("dump.jsonl.gz", gzip.compress(LINES.encode())),
        ("dump.json", json.dumps(RECORDS, indent=2).encode()),
    ],
    ids=["lines", "gzip", "array"],
)
def test_all_formats_produce_same_prepared_comments(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    comments_df = with_context(prepare(read_dump(spark, str(tmp_path / name))))
    time_columns = ("hour", "weekday", "edit_delay", "date")
    flag_columns = ("gilded_flag", "stickied", "controversiality")
    assert_rows(
        comments_df.select("id", "target", *time_columns, *flag_columns, "length"),
        [
            ("a", 1, 0, 6, 0.0, date(2011, 1, 1), 0, 0, 0, 19),
            ("b", 0, 23, 7, 300.0, date(2011, 1, 2), 1, 1, 1, 12),
            ("c", 0, 0, 1, 0.0, date(2011, 1, 3), 0, 0, 0, 2),
            ("d", 1, 0, 0, 0.0, None, 0, 0, 0, 0),
            ("i", 0, 12, 6, 0.0, date(2011, 1, 1), 0, 0, 0, 9),
        ],
    )


def test_file_extension_selects_reader_unless_overridden(spark, tmp_path):
    (tmp_path / "misnamed.json").write_text(LINES)
    (tmp_path / "array.json.gz").write_bytes(
        gzip.compress(json.dumps(RECORDS[:3]).encode())
    )
    counts = [
        read_dump(spark, str(tmp_path), multiline).count()
        for multiline in (None, False, True)
    ]
    assert counts == [1, 9, 4]


def test_unusual_numbers_and_duplicate_keys_do_not_affect_other_fields(spark, tmp_path):
    (tmp_path / "dump.jsonl").write_text(
        '{"id": "a", "ups": 1e1, "created_utc": 1e3, "stickied": 1.0, "gilded": 2}\n'
        '{"id": "b", "ups": 1, "ups": 2, "gilded": {"n": 1, "n": 2}, "stickied": "0"}\n'
        '{"id": "c", "ups": NaN}\n'
    )
    records_df = read_dump(spark, str(tmp_path))
    assert_rows(
        records_df.select("id", "ups", "created_utc", "stickied", "gilded"),
        [("a", None, None, None, 2), ("b", 2, None, False, None)],
    )


@given(st.lists(CONCATENATED_FRAGMENTS, min_size=60, max_size=60))
@example(ARRAY_TAILS)
@settings(max_examples=15, deadline=None)
def test_line_is_accepted_iff_it_is_a_single_json_object(spark, lines):
    lines_df = create_local_table(
        spark, [(line, line) for line in lines], "file_name string, text string"
    )
    accepted = [
        row.file_name
        for row in parse_line_records(lines_df).select("file_name").collect()
    ]
    assert accepted == [line for line in lines if list(brute.parse_json_lines([line]))]


def test_file_names_with_special_characters_round_trip(
    spark, tmp_path, tmp_path_factory
):
    stems = [
        "_a",
        ".a",
        "a:b",
        "RC 2010-01T00:00",
        "[a]*{b}?\\",
        "_%3A+é",
        "escaped~%41",
        "a+%41",
    ]
    names = [
        stem + extension for stem in stems for extension in (".jsonl", ".jsonl.gz")
    ]
    lines = [
        (i, name, json.dumps(RECORDS[0] | {"id": name})) for i, name in enumerate(names)
    ]
    exports = [(f"{stem}.json", json.dumps({"id": f"{stem}.json"})) for stem in stems]
    unpack_lines(create_local_table(spark, lines, SCHEMAS["dump_lines"]), str(tmp_path))
    loader = DumpLoader(spark, str(tmp_path_factory.mktemp("load")))
    loader.start(str(tmp_path)).awaitTermination()
    assert_rows(
        loader.read().select("file_name", "id"), [(name, name) for name in names]
    )
    unpack_files(
        create_local_table(spark, exports, SCHEMAS["dump_files"]), str(tmp_path)
    )
    records_df = read_dump(spark, str(tmp_path)).select("file_name", "id")
    assert_rows(records_df, [(name, name) for name in [*names, *dict(exports)]])


@pytest.mark.parametrize("hidden", ["_b.jsonl", "2010/01/.b.json"])
def test_rejects_directory_with_hidden_dump_files(spark, tmp_path, hidden):
    for name in (
        "a.jsonl",
        "_SUCCESS",
        ".draft",
        "_temporary/_c.json",
        "2010/01/notes.jsonl",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(LINES)
    assert read_dump(spark, str(tmp_path)).count() == 2 * len(RECORDS)
    (tmp_path / hidden).write_text(LINES)
    for path in tmp_path, tmp_path / hidden:
        with pytest.raises(HiddenFilesError, match=hidden):
            read_dump(spark, str(path))


def test_repeated_unpacking_does_not_load_duplicates(spark, tmp_path):
    rows = [
        (i, f"{i % 2}.jsonl{'.gz' * (i % 2)}", json.dumps(RECORDS[0]))
        for i in range(30)
    ]
    lines_df = create_local_table(spark, rows, SCHEMAS["dump_lines"])
    input_dir = str(tmp_path / "inbox")
    loader = DumpLoader(spark, str(tmp_path / "load"))
    # The first run simulates an interrupted unpack that writes only two of the six chunks.
    for input_df, n_rows in (
        (lines_df.filter("line_id < 10"), 10),
        (lines_df, 30),
        (lines_df.coalesce(1), 30),
    ):
        unpack_lines(input_df, input_dir, ids_per_piece=10)
        loader.start(input_dir).awaitTermination()
        assert loader.read().count() == n_rows
    with pytest.raises(Exception, match="with other content"):
        unpack_lines(lines_df.filter("line_id < 5"), input_dir, ids_per_piece=10)


def test_downstream_filters_do_not_repeat_json_parsing(spark, tmp_path):
    (tmp_path / "dump.jsonl").write_text(LINES)
    comments_df = prepare(read_dump(spark, str(tmp_path), multiline=False))
    assert get_executed_plan(comments_df).count("from_json") == 1


def test_unpacked_chunks_concatenate_to_original_files(
    spark, awkward_dir, tmp_path, many_partitions
):
    output_dir = tmp_path / "with space"
    unpack_lines(
        read_table(spark, awkward_dir, "dump_lines"), str(output_dir), ids_per_piece=70
    )
    rows_by_file = brute.group_by(
        brute.table(awkward_dir, "dump_lines"), lambda row: row["file_name"]
    )
    chunks_by_file = brute.group_by(
        sorted(output_dir.glob("*/*")), lambda path: path.name
    )
    assert chunks_by_file.keys() == rows_by_file.keys()
    assert max(map(len, chunks_by_file.values())) > 1
    for name, rows in rows_by_file.items():
        content = b"".join(chunk.read_bytes() for chunk in chunks_by_file[name])
        text = (gzip.decompress(content) if name.endswith(".gz") else content).decode()
        assert text == "".join(row["line"] + "\n" for row in rows)


def test_unpack_rejects_path_traversal(spark, tmp_path):
    files_df = create_local_table(
        spark, [("../outside.json", "{}")], SCHEMAS["dump_files"]
    )
    with pytest.raises(Exception, match="is a path"):
        unpack_files(files_df, str(tmp_path))


def test_task_retry_leaves_no_duplicate_or_partial_files(spark, tmp_path, configure):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 30 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    files_df = spark.range(40, numPartitions=1).selectExpr(
        "concat(id, '.json') AS file_name", "repeat('x', 100000) AS content"
    )
    assert (
        unpack_files(
            files_df.mapInArrow(fail_on_first_attempt, files_df.schema), str(tmp_path)
        )
        == 40
    )
    assert [path.stat().st_size for path in tmp_path.rglob("*.json")] == [100_000] * 40


def test_reingest_replaces_table_without_deleting_files(spark, tmp_path, caplog):
    dump_path = tmp_path / "dump.jsonl"
    output_dir = tmp_path / "out"
    dump_path.write_text(LINES)
    ingest.ingest_dump(spark, str(dump_path), str(output_dir))
    paths_before = set(output_dir.rglob("*"))
    dump_path.write_text(json.dumps(RECORDS[0]))
    with caplog.at_level(logging.INFO, "plaudit"):
        result = ingest.ingest_dump(spark, str(dump_path), str(output_dir))
    assert result.n_rows == read_result(spark, str(output_dir), "prepared").count() == 1
    assert "Loaded 1 comments" in caplog.text
    assert paths_before < set(output_dir.rglob("*"))


def test_rejects_dump_only_if_required_key_is_missing_from_all_records(spark, tmp_path):
    (tmp_path / "one.jsonl").write_text('{"body": "text", "Ups": 3}')
    with pytest.raises(MissingColumnsError, match="columns: ups$"):
        ingest.require_dump_columns(spark, str(tmp_path))
    (tmp_path / "two.jsonl").write_text('{"ups": null}')
    ingest.require_dump_columns(spark, str(tmp_path))


def test_malformed_lines_are_quarantined_unchanged(spark, tmp_path):
    malformed_lines = [TRUNCATED_RECORD, "  null ", *ARRAY_TAILS]
    (tmp_path / "dump.jsonl").write_text("\n".join([LINES, "", *malformed_lines]))
    ingest.validate_dump(spark, str(tmp_path / "dump.jsonl"), str(tmp_path / "out"))
    quarantine_df = read_result(spark, str(tmp_path / "out"), "quarantine")
    assert_rows(
        quarantine_df,
        [("dump.jsonl", line) for line in (TRUNCATED_RECORD, *malformed_lines)],
    )


def test_conformed_exports_share_one_schema(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "bare.json").write_text('[{"body": "hello", "ups": 6}]')
    (exports_dir / "refused.json").write_text('[{"body": "hello"}]')
    report_df = ingest.conform_exports(spark, str(exports_dir), str(tmp_path))
    status_df = report_df.select("file_name", "accepted")
    assert_rows(status_df, [("bare.json", True), ("refused.json", False)])
    assert_rows(
        read_result(spark, str(tmp_path), "prepared"),
        [("bare.json", None, "hello", 6, None, None, 0, 0, 0, 0.0, 0, 0, 1)],
    )


def test_loader_ingests_files_exactly_once_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "load"
    log_backup_dir = tmp_path / "logs"
    input_dir.mkdir()
    loader = DumpLoader(spark, str(output_dir))
    (input_dir / "first.jsonl").write_text(LINES)
    loader.start(str(input_dir)).awaitTermination()

    (input_dir / "first.jsonl").write_text(f"{LINES}\n{LINES}")
    (input_dir / "second.jsonl").write_text(json.dumps(RECORDS[0]))
    loader.start(str(input_dir)).awaitTermination()

    # Simulate a crash after the second batch wrote its rows but before it was committed to either log.
    log_backup_dir.mkdir()
    for log_dir in (
        output_dir / "progress" / "commits",
        output_dir / "prepared" / "_spark_metadata",
    ):
        for entry in log_dir.glob("*1*"):
            shutil.move(entry, log_backup_dir / f"{log_dir.name}{entry.name}")
    assert loader.read().count() == 5

    for _ in range(2):
        loader.start(str(input_dir)).awaitTermination()
        counts_df = loader.read().groupBy("file_name").count()
        assert_rows(counts_df, [("first.jsonl", 5), ("second.jsonl", 1)])
