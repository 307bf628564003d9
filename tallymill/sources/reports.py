"""Read and write reports made up of named sections, as JSON or XML documents.

A report is a directory of pages, written in parallel. Each page is a complete document containing
the next ``page_rows`` records of every section, so a small report is a single file::

    {"section": [{"field": "value"}, ...], ...}
    <report><section><item><field>value</field></item>...</section>...</report>

In a multi-page report, each page starts with ``part``: the page number, the page count and the
position of its first records. The ``_contents.json`` manifest records the page and section sizes.
"""

import json
import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tallymill.operators.joins import union_all
from tallymill.sources import filesystem
from tallymill.sources.gate import SourceError
from tallymill.workspace import materialize

FORMATS = ("json", "xml")
POSITION = "position"
ROWS_PER_PAGE = 50_000
MANIFEST_FILE = "_contents.json"

# Using the value tag as the row tag puts a row's fields directly under the root element.
_WRITE_OPTIONS = {
    "json": {"ignoreNullFields": False},
    "xml": {"rootTag": "report", "rowTag": "_VALUE"},
}
_READ_OPTIONS = {
    "json": {},
    "xml": {"rowTag": "report", "ignoreSurroundingSpaces": False},
}

# These characters are illegal in XML 1.0, so they are escaped as _xHHHH_, as in SQL/XML. An
# underscore is also escaped if it would otherwise be parsed as the start of an escape sequence.
_XML_NEEDS_ESCAPE_PATTERN = (
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]|_(?=x[0-9A-F]{4})"
)
_XML_ESCAPE_SEQUENCE_PATTERN = r"_x[0-9A-F]{4}_"


def require_format(report_format: str) -> None:
    """Raise ``ValueError`` if the report format is not supported."""
    if report_format not in FORMATS:
        raise ValueError(
            f"A report is written as {' or '.join(FORMATS)}, not {report_format!r}."
        )


def _replace_matches(
    text: Column, pattern: str, replace_fn: Callable[[Column], Column]
) -> Column:
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    segments = F.zip_with(
        F.split(text, pattern),
        matches,
        lambda prefix, match: F.concat_ws("", prefix, replace_fn(match)),
    )
    return F.when(text.rlike(pattern), F.array_join(segments, "")).otherwise(text)


def _encode_for_xml(text: Column) -> Column:
    def escape_char(character: Column) -> Column:
        return F.concat(
            F.lit("_x"), F.lpad(F.hex(F.ascii(character)), 4, "0"), F.lit("_")
        )

    return _replace_matches(text, _XML_NEEDS_ESCAPE_PATTERN, escape_char)


def _decode_from_xml(text: Column) -> Column:
    def unescape_char(escape_sequence: Column) -> Column:
        return F.decode(F.unhex(escape_sequence.substr(3, 4)), "UTF-16BE")

    return _replace_matches(text, _XML_ESCAPE_SEQUENCE_PATTERN, unescape_char)


def _transform_string_columns(
    df: DataFrame, transform_fn: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: transform_fn(F.col(name)) for name in string_columns})


def write_report(
    sections: Mapping[str, DataFrame],
    folder: str,
    report_format: str,
    page_rows: int = ROWS_PER_PAGE,
) -> None:
    """Write a report to ``folder``, overwriting any existing one.

    Each section must have a ``POSITION`` column that numbers its records consecutively from 1. This
    column determines the record order and is not written.
    """
    require_format(report_format)
    is_xml = report_format == "xml"
    if is_xml:
        sections = {
            name: _transform_string_columns(df, _encode_for_xml)
            for name, df in sections.items()
        }
    record_types = {name: df.drop(POSITION).schema for name, df in sections.items()}

    def build_entries(df: DataFrame, section_name: str | None) -> DataFrame:
        record_columns = [
            (
                F.struct(*fields.names)
                if name == section_name
                else F.lit(None).cast(fields)
            ).alias(name)
            for name, fields in record_types.items()
        ]
        page = F.call_function("div", F.col(POSITION) - 1, F.lit(page_rows))
        return df.select(
            page.alias("page"), F.struct(POSITION, *record_columns).alias("entry")
        )

    def build_section(name: str) -> Column:
        records = F.array_compact(F.col("entries")[name])
        return (F.struct(records.alias("item")) if is_xml else records).alias(name)

    # A placeholder entry with no section ensures that even an empty report has a first page.
    spark = next(iter(sections.values())).sparkSession
    placeholder_df = build_entries(
        spark.range(1, 2, numPartitions=1).toDF(POSITION), None
    )
    entries_df = union_all(
        [placeholder_df, *(build_entries(df, name) for name, df in sections.items())]
    )
    section_counts = Observation()
    count_exprs = (F.count(F.col("entry")[name]).alias(name) for name in sections)
    entries_df = materialize(entries_df.observe(section_counts, *count_exprs), "report")
    page_count = max(1, math.ceil(max(section_counts.get.values()) / page_rows))

    page_header = F.struct(
        (F.col("page") + 1).alias("number"),
        F.lit(page_count).alias("of"),
        (F.col("page") * page_rows + 1).alias("first_position"),
    )
    (
        entries_df.groupBy("page")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select(
            "page",
            *([page_header.alias("part")] if page_count > 1 else []),
            *map(build_section, sections),
        )
        .write.partitionBy("page")
        .option("partitionOverwriteMode", "static")
        .save(folder, report_format, "overwrite", **_WRITE_OPTIONS[report_format])
    )
    manifest = {
        "pages": page_count,
        "page_rows": page_rows,
        "sections": section_counts.get,
    }
    filesystem.create_text(spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest))


def _read_manifest(spark: SparkSession, folder: str) -> dict:
    if not filesystem.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise SourceError(f"The report in {folder} is missing or was not finished.")
    manifest = json.loads(filesystem.read_text(spark, f"{folder}/{MANIFEST_FILE}"))
    pages_found = filesystem.count_glob_matches(spark, f"{folder}/page=*/part-*")
    if pages_found != manifest["pages"]:
        raise SourceError(
            f"The report in {folder} has {pages_found} of {manifest['pages']} pages."
        )
    return manifest


def read_report(
    spark: SparkSession,
    folder: str,
    report_format: str,
    record_schemas: Mapping[str, str],
) -> DataFrame:
    """Read all records in one scan, returning ``section``, ``POSITION`` and every section's fields.

    Fields that are not in a record's section are null. A missing page raises ``SourceError``, and a
    page with an unexpected record count fails the query.
    """
    require_format(report_format)
    manifest = _read_manifest(spark, folder)
    is_xml = report_format == "xml"
    record_types = {
        name: StructType.fromDDL(ddl) for name, ddl in record_schemas.items()
    }
    field_types = {
        field.name: field.dataType
        for fields in record_types.values()
        for field in fields
    }
    schema = StructType().add("page", LongType())
    for name, fields in record_types.items():
        array_type = ArrayType(fields)
        schema.add(name, StructType().add("item", array_type) if is_xml else array_type)
    page_offset = F.col("page") * manifest["page_rows"]

    def extract_section(name: str) -> Column:
        def align_schema(record: Column, index: Column) -> Column:
            section_fields = {
                field: record[field] for field in record_types[name].names
            }
            values = (
                section_fields.get(key, F.lit(None)).cast(field_types[key]).alias(key)
                for key in field_types
            )
            position = (page_offset + index + 1).alias(POSITION)
            return F.struct(F.lit(name).alias("section"), position, *values)

        records = F.coalesce(F.col(name)["item"] if is_xml else F.col(name), F.array())
        remaining_rows = F.greatest(manifest["sections"][name] - page_offset, F.lit(0))
        has_expected_count = F.size(records) == F.least(
            remaining_rows, F.lit(manifest["page_rows"])
        )
        count_error = F.raise_error(
            f"A page of {folder} has the wrong number of records in {name}."
        )
        return F.when(has_expected_count, F.transform(records, align_schema)).otherwise(
            count_error
        )

    options = {"mode": "FAILFAST", **_READ_OPTIONS[report_format]}
    pages_df = spark.read.load(folder, report_format, schema, **options)
    records_df = pages_df.select(
        F.inline(F.concat(*map(extract_section, record_types)))
    )
    return (
        _transform_string_columns(records_df, _decode_from_xml)
        if is_xml
        else records_df
    )
