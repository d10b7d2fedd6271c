"""Tests for landing zone reads and writes. The malformed JSON is synthetic test data."""

from __future__ import annotations

from datetime import datetime

import pytest

from clickmill.jobs.land import land_new_batches
from clickmill.plans import landing_audits
from clickmill.queries import audits, ingest
from clickmill.sources import archive, json_records, landing
from clickmill.sources.datasets import SCHEMAS
from tests import awkward, events
from tests.events import Event
from tests.frames import assert_same_rows, make_df, collect_tuples


def test_invalid_value_nulls_one_field_and_malformed_line_nulls_all(spark, tmp_path):
    cases = {
        '{"user_id":"a","event_date":1,"extra":2}': ("a", 1),
        '{"user_id":"b","event_date":"1"}': ("b", None),
        '{"event_date":1.5,"user_id":7}': ("7", None),
        '{"User_Id":"c","event_date":3}': (None, 3),
        '{"user_id":"cut","event_date":4': (None, None),
        "no JSON": (None, None),
    }
    part_file = tmp_path / "events_batch_0000.json" / "part.json"
    part_file.parent.mkdir()
    part_file.write_text("\n".join(["", *cases, " \t"]))
    raw = landing.read_events(spark, str(tmp_path))
    assert_same_rows(raw.select("user_id", "event_date"), cases.values())
    assert raw.first().source_filename.endswith(str(part_file))


def test_generation_time_must_be_iso_8601(spark, tmp_path):
    cases = {
        '"2024-01-01T10:00:00Z"': datetime(2024, 1, 1, 10),
        '"2024-01-01T10:00:00.25+05:30"': datetime(2024, 1, 1, 4, 30, 0, 250_000),
        '"2024-01-01T10:00-0100"': datetime(2024, 1, 1, 11),
        '"20240101T100000Z"': datetime(2024, 1, 1, 10),
        '"2024-01-01T10:00:00,5Z"': datetime(2024, 1, 1, 10, 0, 0, 500_000),
        '"2024-01-01T10Z"': datetime(2024, 1, 1, 10),
        "20240101": None,
        '"2024-02-30T10:00:00Z"': None,
        '"01/02/2024"': None,
        "1704103200": None,
    }
    lines = (
        f'{{"file_index":{n},"generation_time":{text}}}' for n, text in enumerate(cases)
    )
    (tmp_path / "part.json").write_text("\n".join(lines))
    raw = landing.read_events(spark, str(tmp_path))
    assert_same_rows(
        raw.select("file_index", "generation_time"), enumerate(cases.values())
    )


def test_fast_path_matches_full_parser(spark, tmp_path, monkeypatch):
    days = ("2024-02-29", "2023-02-29", "2024-13-01", "2024-00-10", "2024-04-31")
    times = (
        "00:00:00",
        "23:59:59.999999",
        "10:00:00.5",
        "24:00:00",
        "23:59:60",
        "10:00:00.",
    )
    lines = [f'{{"generation_time":"{day}T{time}Z"}}' for day in days for time in times]
    values = (
        "0",
        "-0",
        "01",
        "-",
        "9" * 19,
        "null",
        "nul",
        '""',
        '"a\tb"',
        '"a"b"',
        '"}"',
        "1,",
    )
    lines += [
        f'{{"user_id":"a", "uri": {value}}}{end}'
        for value in values
        for end in ("", "}")
    ]
    (tmp_path / "part.json").write_text("\n".join(lines))
    with monkeypatch.context() as patch:
        patch.setattr(json_records, "ISO_8601", ("'never'",))
        fast_path_df = landing.read_events(spark, str(tmp_path))
    for pattern in ("_PLAIN_OBJECT", "_PLAIN_TIME"):
        monkeypatch.setattr(json_records, pattern, "(?!)")
    assert_same_rows(fast_path_df, landing.read_events(spark, str(tmp_path)))


def test_loader_and_audit_agree_on_every_line(spark, tmp_path):
    record = '{"user_id":"a"}'
    valid = [record, f" {record}\t\r", '{"user_id":"a","end_of_line":[1]}']
    suffixes = (" garbage", "}", ",", record, f",{record}", "]", ",{}] x", ',"x')
    malformed = [
        *(record + end for end in suffixes),
        '{"user_id":"a\\q","uri":"x"}',
        "null",
        "7",
    ]
    texts = [*valid, *malformed, "", "\f", "\v", " \t"]
    lines = make_df(
        spark, SCHEMAS["landing_lines"], [(f"/{n}", 1, x) for n, x in enumerate(texts)]
    )
    lines.write.parquet(str(tmp_path / "landing_lines.parquet"))

    users = ["a"] * len(valid) + [None] * len(malformed)
    expected = [(user, *[None] * 7, f"/{n}") for n, user in enumerate(users)]
    assert_same_rows(ingest.raw_events(spark, str(tmp_path)), expected)
    loaded = ingest.rate_limited_ingest(spark, str(tmp_path)).drop("micro_batch")
    assert_same_rows(loaded, [(row[-1], 1) for row in expected])
    verdicts = audits.landing_schema_audit(spark, str(tmp_path)).select(
        "verdict", "file_count"
    )
    assert dict(collect_tuples(verdicts)) == {
        "ok": 3,
        "unknown_field": 1,
        "broken_line": len(malformed),
    }


@pytest.mark.parametrize(
    "query", [ingest.raw_events_multiline, ingest.json_multiline_scan]
)
def test_invalid_array_element_nulls_only_its_own_row(spark, tmp_path, query):
    cases = {
        '{\r\n "user_id": "a"\r\n}': ["a"],
        '[{"user_id":"a"},\n{"user_id":"a"}] trailing': ["a", "a"],
        '{"user_id":"a"}\n{"user_id":"b"}\n': ["a"],
        '[{"user_id":"a"}, null, {"user_id":"b"}]': ["a", None, "b"],
        '\ufeff[{"user_id":"{a"}, 7, {"user_id":"b","event_date":1.0}]': [
            "{a",
            None,
            "b",
        ],
        '[[{"user_id":"a"}], "{\\"user_id\\":\\"a\\"}"]': [None, None],
        '[{"user_id":"a"},\n{"user_': [None],
        '[{"user_id":"a"},\n"cut': [None],
        '{"user_id":"a","uri":"cut': [None],
        "[]": [],
        " \n": [],
    }
    bodies = [(f"/{n}", body) for n, body in enumerate(cases)]
    documents = make_df(spark, SCHEMAS["landing_documents"], bodies)
    documents.write.parquet(str(tmp_path / "landing_documents.parquet"))
    assert_same_rows(
        query(spark, str(tmp_path)),
        [
            (user, *[None] * 7, f"/{n}")
            for n, users in enumerate(cases.values())
            for user in users
        ],
    )


def test_batches_round_trip_and_overwrite_only_matching_batches(spark, tmp_path):
    time = datetime(2024, 1, 1, 0, 0, 0, 123_000)
    retained = {
        Event(None, None, None, None, None, None, None): "events_batch_null.json",
        Event(file_index=12_345, generation_time=time): "events_batch_12345.json",
        **{
            Event(text, file_index=7): "events_batch_0007.json"
            for text in awkward.EDGE_CASE_STRINGS
        },
    }
    landing.write_batches(
        events.raw(spark, [*retained, Event("old"), Event("old")]), str(tmp_path)
    )
    landing.write_batches(events.raw(spark, [Event("new")]), str(tmp_path))
    expected = {**retained, Event("new"): "events_batch_0000.json"}
    assert_same_rows(
        landing.read_batches(spark, str(tmp_path)),
        [(*event[:8], name) for event, name in expected.items()],
    )


def test_new_batches_use_next_available_indexes(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    raw = events.raw(spark, [Event(file_index=index) for index in (None, -1, 4)])
    assert land_new_batches(raw, str(landing_dir), batches=3) == 0
    assert land_new_batches(raw, str(landing_dir), batches=3) == 3
    file_indexes = collect_tuples(
        landing.read_events(spark, str(landing_dir)), "file_index"
    )
    assert sorted(file_indexes) == [(index,) for index in range(6)]

    (landing_dir / "old_events_batch_41.json").write_text("{}")
    (landing_dir / "events_batch_0099.json.bak").write_text("{}")
    assert land_new_batches(raw, str(landing_dir), batches=3) == 42


def test_restored_files_keep_source_paths_and_stay_inside_landing_zone(spark, tmp_path):
    lines = [
        (path, n, f'{{"file_index":{n}}}')
        for path in awkward.FILE_PATHS
        for n in range(1, 8)
    ]
    landing_dir = tmp_path / "zone"
    archive.restore_lines(
        make_df(spark, SCHEMAS["landing_lines"], lines), str(landing_dir), 3
    )
    assert list(tmp_path.iterdir()) == [landing_dir]
    assert_same_rows(
        landing.read_events(spark, str(landing_dir)).select(
            "source_filename", "file_index"
        ),
        [line[:2] for line in lines],
    )


def test_restored_documents_keep_source_paths(spark, tmp_path):
    documents = [(path, '[{"user_id":"é"},\r\n{}]') for path in awkward.FILE_PATHS]
    landing_dir = tmp_path / "a zone"
    archive.restore_documents(
        make_df(spark, SCHEMAS["landing_documents"], documents), str(landing_dir)
    )
    assert list(tmp_path.iterdir()) == [landing_dir]
    assert_same_rows(
        landing.read_events(spark, str(landing_dir), multiline=True).select(
            "source_filename", "user_id"
        ),
        [(path, user) for path in awkward.FILE_PATHS for user in ("é", None)],
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_restore_limits_top_level_directory_count(spark, tmp_path, multiline):
    paths = [f"/batch{n}/part.json" for n in range(150)]
    lines = make_df(
        spark, SCHEMAS["landing_lines"], [(path, 1, "{}") for path in paths]
    )
    if multiline:
        archive.restore_documents(
            lines.withColumnRenamed("line_text", "body"), str(tmp_path)
        )
    else:
        archive.restore_lines(lines, str(tmp_path))
    assert sum(entry.is_dir() for entry in tmp_path.iterdir()) <= 64
    assert len(list(tmp_path.rglob("part-*"))) == len(paths)
    raw = landing.read_events(spark, str(tmp_path), multiline)
    assert_same_rows(raw.select("source_filename"), [(path,) for path in paths])


def test_schema_audit_distinguishes_json_types(spark):
    texts = [
        '{"event_date":1,"file_index":1.0,"uri":null,"uri":null,"Uri":[]}',
        '{"event_date":"1","file_index":123456789012345678901234567890}',
        '{"event_date":2} trailing',
        '[{"event_date":3}]',
        "{}",
        " ",
    ]
    lines = make_df(
        spark, SCHEMAS["landing_lines"], [("f", n, t) for n, t in enumerate(texts)]
    )
    assert_same_rows(
        landing_audits.schema_audit(lines),
        [
            ("event_date", "integer", "ok", 1, 1),
            ("event_date", "string", "wrong_type", 1, 1),
            ("file_index", "float", "wrong_type", 1, 1),
            ("file_index", "integer", "ok", 1, 1),
            ("uri", "null", "ok", 1, 1),
            ("Uri", "array", "unknown_field", 1, 1),
            (None, "invalid", "broken_line", 2, 1),
        ],
    )
