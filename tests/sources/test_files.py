"""Tests for file sources and sinks. All malformed files are synthetic."""

import gzip
import json
import re
from datetime import datetime
from itertools import chain, islice, product, repeat
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from tallymill.sources import (
    csv_files,
    filesystem,
    gate,
    json_arrays,
    json_files,
    numeric_text,
    reports,
)
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    assert_rows,
    list_data_files,
    evaluate,
    executed_plan,
    make_df,
    largest_partition_share,
    rows,
    values,
    write_csv_file,
)


def write_temp_file(tmp_path, text: str) -> str:
    path = tmp_path / "input"
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_csv_round_trip_overwrites_and_preserves_special_characters(spark, tmp_path):
    df = make_df(spark, "n int, text string", enumerate(EDGE_CASE_TEXTS))
    csv_files.write_csv(df, str(tmp_path))
    csv_files.write_csv(df, str(tmp_path))
    expected = [(n, text or None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    assert_rows(csv_files.read_csv(spark, str(tmp_path)), expected)


def test_reads_external_csv_with_crlf_line_endings(spark, tmp_path):
    records = [{"a.b": 'x "y", z\\', "c": "one\ntwo"}, {"a.b": "007", "c": " NA "}]
    path = write_csv_file(tmp_path / "in.csv", ["a.b", "c"], records)
    expected = [tuple(record.values()) for record in records]
    assert_rows(csv_files.read_csv_as_text(spark, path), expected)
    assert_rows(
        csv_files.read_csv_by_position(spark, path, "p string, q string"), expected
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv(spark, path, "p string, q string").collect()


@pytest.mark.parametrize(
    ("header", "names"), [("\ufeffa,b", ["a", "b"]), (",b", ["_c0", "b"])]
)
def test_reads_csv_with_bom_or_unnamed_column(spark, tmp_path, header, names):
    df = csv_files.read_csv_as_text(
        spark, write_temp_file(tmp_path, f"{header}\n1,x\n")
    )
    assert (df.columns, rows(df)) == (names, [("1", "x")])


def test_quoted_crlf_is_preserved_only_in_lf_files(spark, tmp_path):
    for line_end, expected in (("\n", "x\r\ny"), ("\r\n", "x\ny")):
        (tmp_path / "in.csv").write_bytes(f'a,b{line_end}"x\r\ny",z{line_end}'.encode())
        assert rows(csv_files.read_csv_as_text(spark, f"{tmp_path}/in.csv")) == [
            (expected, "z")
        ]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("record", ["2", "2,x,y,z", '2,"cut off'])
def test_malformed_record_raises_even_when_filtered_out(
    spark, tmp_path, record, multiline
):
    path = write_temp_file(tmp_path, f"a,b,c\n1,x,y\n{record}\n1,x,y\n")
    with pytest.raises(gate.SourceError), gate.reporting_unreadable(path):
        csv_files.read_csv_as_text(spark, path, multiLine=multiline).where(
            "a = '1'"
        ).count()


def test_csv_line_error_classifies_malformed_lines(spark):
    cases = {
        'a,"b,""c""",': None,
        f'5" disk,\\,"{"x," * 100_000}{chr(34) * 100_000}"': None,
        '"a,b",c': "too_few_fields",
        ",,,": "too_many_fields",
        'a,b,"c': "open_quote",
        'a,"b"",c': "open_quote",
    }
    actual = evaluate(
        spark, lambda name: csv_files.csv_line_error(F.col(name), 3), "string", cases
    )
    assert actual == list(cases.values())


def test_csv_line_error_evaluates_regex_once(spark, tmp_path, capsys):
    lines_df = spark.read.text(write_temp_file(tmp_path, 'a,"b",c\n'))
    lines_df.select(csv_files.csv_line_error(F.col("value"), 3)).explain("codegen")
    assert capsys.readouterr().out.count(".matcher(") == 1


def test_csv_line_error_matches_reference_parser(spark):
    def reference_error(line: str) -> str | None:
        fields = re.findall(r'(?s)("(?:[^"]|"")*"|[^",][^,]*|),|(")', f"{line},")
        if any(unmatched_quote for _, unmatched_quote in fields):
            return "open_quote"
        return {1: "too_few_fields", 2: None}.get(len(fields), "too_many_fields")

    # Generate every string of up to six of these characters, including the empty string.
    lines = [
        "".join(chars) for size in range(7) for chars in product('a",\r😀', repeat=size)
    ]
    actual = evaluate(
        spark, lambda x: csv_files.csv_line_error(F.col(x), 2), "string", [None, *lines]
    )
    assert actual == [None, *map(reference_error, lines)]


@pytest.mark.parametrize(
    ("start", "between", "end"), [("\ufeff[\n", " ,", "]\n"), ("", "\n\n", "")]
)
def test_json_distinguishes_missing_nested_and_null_values(
    spark, tmp_path, start, between, end
):
    objects = ['{"id": 1, "name": null, "more": {"a": {}}}', '{"id": "}],\\""}', "{}"]
    objects.append('{"id": "[1]", "name": [1]}')
    path = write_temp_file(tmp_path, start + between.join(objects) + end)
    assert_rows(
        json_files.read_json_objects(spark, path, ["id", "name"], lines=not start),
        [
            ("1", None, [], []),
            ('}],"', None, ["name"], []),
            (None, None, ["id", "name"], []),
            ("[1]", "[1]", [], ["name"]),
        ],
    )


@pytest.mark.parametrize(
    "text",
    [
        '[{"id": 1},',
        '[{"id": 1}] [{"id": 2}]',
        "[]}",
        "[{'id': 1}]",
        "[1]",
        "null",
        " ",
        "[{},]",
    ],
)
def test_malformed_json_raises(spark, tmp_path, text):
    with pytest.raises(gate.SourceError, match="malformed"):
        json_files.read_json_objects(spark, write_temp_file(tmp_path, text), ["id"])


@pytest.mark.parametrize(
    "text",
    [
        "[{}]}",
        "[{}]},{",
        ",{}[{}]",
        "[{}[]",
        "[{}}]",
        "[{}{}]",
        "[{},,{}]",
        "]",
        '[{"a":"}]',
        "}",
    ],
)
def test_out_of_order_json_array_fragments_raise(spark, tmp_path, text):
    (tmp_path / "sound.json").write_text("[{}]")
    write_temp_file(tmp_path, text)
    with pytest.raises(gate.SourceError, match="malformed"):
        json_files.read_json_objects(spark, str(tmp_path), ["id"])


@pytest.mark.parametrize("indent", [None, 2])
def test_flat_json_array_is_read_in_parallel(
    spark, tmp_path, settings, stored_steps, indent
):
    settings("spark.sql.files.maxPartitionBytes", 2000)
    objects = [{"id": n, "name": 'é{"],[', "tags": [n]} for n in range(500)]
    path = write_temp_file(
        tmp_path, "\ufeff" + json.dumps(objects, indent=indent, ensure_ascii=False)
    )
    df = json_files.read_json_records(spark, path, "id long, name string")
    assert_rows(df, [(obj["id"], obj["name"]) for obj in objects])
    [step] = stored_steps
    assert "Arrow" not in step.plan and largest_partition_share(step.rows) < 0.2


def test_json_array_is_split_incrementally(spark, tmp_path, settings):
    infinite_chunks = chain(['[{"id": 0}'], repeat(', {"id": 1}'))
    assert list(islice(json_arrays.split_array(infinite_chunks), 2)) == [
        ['{"id": 0}'],
        ['{"id": 1}'],
    ]

    settings("spark.sql.files.maxPartitionBytes", 100)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    path = write_temp_file(
        tmp_path, json.dumps([{"id": n, "name": "é}}"} for n in range(500)])
    )
    df = json_files.read_json_records(spark, path, "id long, name string")
    assert_rows(df, [(n, "é}}") for n in range(500)])


def test_reads_gzipped_json_arrays_of_varying_length(spark, tmp_path):
    for length in range(40):
        text = json.dumps([{"name": "a" * length}])
        (tmp_path / f"{length}.json.gz").write_bytes(gzip.compress(text.encode()))
    assert (
        json_files.read_json_records(spark, str(tmp_path), "name string").count() == 40
    )


@pytest.mark.parametrize(
    "text", ['{"id": 1}', '{"id": 1.5, "name": ""}', '{"id": 1, "name": {}}']
)
def test_json_record_with_missing_key_or_wrong_type_raises(spark, tmp_path, text):
    with pytest.raises(gate.SourceError, match="missing or of the wrong type"):
        json_files.read_json_records(
            spark, write_temp_file(tmp_path, text), "id long, name string", True
        )


def test_collection_replace_overwrites_and_writes_explicit_nulls(spark, tmp_path):
    collection = json_files.DocumentCollection(str(tmp_path))
    schema = "text string, at timestamp"
    collection.replace(make_df(spark, schema, [("old", None)]))
    document = (None, datetime(2024, 3, 10, 2, 30, 0, 123456))
    collection.replace(make_df(spark, schema, [document]))
    assert rows(collection.read(spark, schema)) == [document]
    raw_json = "".join(path.read_text() for path in list_data_files(tmp_path))
    assert json.loads(raw_json) == {"text": None, "at": "2024-03-10T02:30:00.123456Z"}


@pytest.mark.parametrize("long_lines", [False, True])
def test_numbers_are_read_from_all_lines(spark, tmp_path, long_lines):
    path = write_temp_file(tmp_path, "70, 120 ,-.5\r\n\n1e-3,\t0.1\n")
    numbers_df = numeric_text.read_numbers(spark, path, long_lines=long_lines)
    assert values(numbers_df) == [70, 120, -0.5, 0.001, 0.1]


def test_long_line_is_split_across_partitions(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", 1000)
    path = write_temp_file(tmp_path, ", ".join(map(str, range(2000))))
    numbers_df = numeric_text.read_numbers(spark, path, long_lines=True)
    assert sorted(values(numbers_df)) == list(range(2000))
    assert largest_partition_share(numbers_df) < 0.2


@pytest.mark.parametrize("text", ["1,,2", "1,two", "1d", "0x10", "1 2"])
def test_non_numeric_field_raises(spark, tmp_path, text):
    with pytest.raises(Exception, match="Not a number"):
        numeric_text.read_numbers(spark, write_temp_file(tmp_path, text)).collect()


def test_source_validation_distinguishes_missing_from_empty(spark, tmp_path, caplog):
    with pytest.raises(gate.SourceError, match="does not exist"):
        gate.require_source(spark, str(tmp_path / "absent"))
    with pytest.raises(gate.SourceError, match="has no bytes"):
        gate.require_source(spark, write_temp_file(tmp_path, ""))
    assert [record.levelname for record in caplog.records] == ["ERROR", "ERROR"]
    assert gate.inspect_source(spark, write_temp_file(tmp_path, "abc")).size_bytes == 3


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "new" / "note")
    filesystem.create_text(spark, path, "first")
    with pytest.raises(FileExistsError):
        filesystem.create_text(spark, path, "second")
    assert filesystem.read_text(spark, path) == "first"


RECORD_SCHEMAS = {"names": "name string, mean double", "nothing": "name string"}


def sections(spark, names) -> dict:
    records = [
        (position, name, position / 3) for position, name in enumerate(names, start=1)
    ]
    return {
        "names": make_df(
            spark, "position long, name string, mean double", reversed(records)
        ),
        "nothing": make_df(spark, "position long, name string", []),
    }


@pytest.mark.parametrize("report_format", reports.FORMATS)
def test_paginated_report_round_trip(spark, tmp_path, report_format):
    report = sections(
        spark, [*EDGE_CASE_TEXTS, "_x0041\x02", "_x005F_x0041_", "</report>", "]]>\t"]
    )
    reports.write_report(report, str(tmp_path), report_format, page_rows=4)
    parse = json.loads if report_format == "json" else ElementTree.fromstring
    assert len([parse(path.read_bytes()) for path in list_data_files(tmp_path)]) == 5
    result_df = reports.read_report(spark, str(tmp_path), report_format, RECORD_SCHEMAS)
    assert_rows(result_df, [("names", *record) for record in rows(report["names"])])
    assert executed_plan(result_df).count("FileScan") == 1


def test_page_metadata_detects_missing_pages_and_records(spark, tmp_path):
    def read_rows() -> list[tuple]:
        return rows(reports.read_report(spark, str(tmp_path), "json", RECORD_SCHEMAS))

    reports.write_report(sections(spark, "abc"), str(tmp_path), "json", page_rows=2)
    _, last_path = list_data_files(tmp_path)
    page = json.loads(last_path.read_text())
    assert page["part"] == {"number": 2, "of": 2, "first_position": 3}

    last_path.unlink()
    with pytest.raises(gate.SourceError, match="1 of 2 pages"):
        read_rows()
    last_path.with_name("part-emptied.json").write_text(
        json.dumps(page | {"names": []})
    )
    with pytest.raises(Exception, match="wrong number of records in names"):
        read_rows()


def test_small_json_report_is_single_document(spark, tmp_path, settings):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    reports.write_report(sections(spark, "abc"), str(tmp_path), "json", page_rows=1)
    reports.write_report(sections(spark, "a"), str(tmp_path), "json")
    [path] = list_data_files(tmp_path)
    assert json.loads(path.read_text()) == {
        "names": [{"name": "a", "mean": 1 / 3}],
        "nothing": [],
    }


def test_small_xml_report_is_single_document(spark, tmp_path):
    reports.write_report(sections(spark, ["a<b", " c"]), str(tmp_path), "xml")
    [root] = (ElementTree.parse(path).getroot() for path in list_data_files(tmp_path))
    assert (root.tag, [section.tag for section in root]) == (
        "report",
        ["names", "nothing"],
    )
    assert [name.text for name in root.findall("names/item/name")] == ["a<b", " c"]
