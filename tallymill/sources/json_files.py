"""Readers for JSON arrays and JSON Lines, and storage for JSON document collections."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, VariantType

from tallymill.functions import named
from tallymill.functions.predicates import is_true
from tallymill.sources.gate import READ_ERROR_CLASS, SourceError, reporting_unreadable
from tallymill.sources.json_arrays import (
    FRAGMENT,
    are_valid_arrays,
    read_array_elements,
    read_array_fragments,
)
from tallymill.workspace import new_scratch_path

MISSING_KEYS = "missing_keys"
NESTED_KEYS = "nested_keys"
_IS_OBJECT = "_is_object"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DOCUMENT_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _read_non_blank_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).where(F.trim("value") != "")


def _is_nested(value: Column) -> Column:
    return F.to_json(value).substr(1, 1).isin("{", "[")


def _parse_objects(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse the JSON in ``value`` into one string column per key, plus validation columns."""
    object_schema = StructType([StructField(key, VariantType()) for key in keys])
    schema = StructType().add("object", object_schema).add("end", BooleanType())
    # Spark's parser stops after the first value, so wrap the object to detect trailing content.
    wrapped = F.concat(F.lit('{"object":'), "value", F.lit(',"end":true}'))
    is_object = is_true(F.col("end") & F.col("object").isNotNull()).alias(_IS_OBJECT)
    other_cols = df.drop("value").columns

    def filter_keys(predicate: Callable[[Column], Column]) -> Column:
        return F.array_remove(
            F.array(*(F.when(predicate(named(k)), k).otherwise("") for k in keys)), ""
        )

    return (
        df.select(
            *other_cols,
            F.inline(F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS))),
        )
        .select(*other_cols, is_object, F.inline(F.array("object")))
        .select(
            *(named(key).cast("string").alias(key) for key in keys),
            filter_keys(F.isnull).alias(MISSING_KEYS),
            filter_keys(_is_nested).alias(NESTED_KEYS),
            _IS_OBJECT,
            *other_cols,
        )
    )


def read_json_objects(
    spark: SparkSession, path: str, keys: Sequence[str], lines: bool = False
) -> DataFrame:
    """Parse and materialize JSON objects, raising ``SourceError`` if a file is malformed.

    Each file holds one array, or JSON Lines if ``lines`` is set, and can be split across tasks.
    If any array has braces inside its objects, all files are re-read with one task per file.

    Each of ``keys`` becomes a string column, so values of the wrong type can be reported as
    written. Other keys are ignored. ``MISSING_KEYS`` lists the keys absent from an object (as
    opposed to explicitly null), and ``NESTED_KEYS`` lists those whose value is an object or array.
    """

    def materialize_objects(objects: DataFrame) -> DataFrame:
        scratch_path = new_scratch_path(spark, "objects")
        with reporting_unreadable(path, "malformed JSON"):
            objects.write.parquet(scratch_path)
        return spark.read.schema(objects.schema).parquet(scratch_path)

    if not lines:
        fragments = materialize_objects(
            _parse_objects(read_array_fragments(spark, path), keys)
        )
        if are_valid_arrays(fragments, F.col(_IS_OBJECT)):
            return fragments.where(_IS_OBJECT).drop(_IS_OBJECT, FRAGMENT)

    raw_json = (
        _read_non_blank_lines(spark, path)
        if lines
        else read_array_elements(spark, path)
    )
    parse_error = F.raise_error(
        f"{READ_ERROR_CLASS}: malformed JSON; an element is not one object."
    )
    is_valid = F.when(F.col(_IS_OBJECT), True).otherwise(parse_error)
    return materialize_objects(
        _parse_objects(raw_json, keys).where(is_valid).drop(_IS_OBJECT)
    )


def read_json_records(
    spark: SparkSession, path: str, schema: str, lines: bool = False
) -> DataFrame:
    """Read JSON objects and cast them to ``schema``, which must be flat.

    Raises ``SourceError`` if an object is missing a key or has a value of the wrong type.
    """
    types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    objects = read_json_objects(spark, path, list(types), lines)
    typed_cols = {
        key: named(key).try_cast(data_type) for key, data_type in types.items()
    }
    mistyped = (
        F.when(named(key).isNotNull() & typed_cols[key].isNull(), key)
        for key in typed_cols
    )
    invalid_keys = F.concat(
        MISSING_KEYS, NESTED_KEYS, F.array_compact(F.array(*mistyped))
    )
    if invalid := objects.select(F.explode(invalid_keys).alias("key")).first():
        raise SourceError(
            f"In {path}, a value of {invalid.key!r} is missing or of the wrong type."
        )
    return objects.select(*(value.alias(key) for key, value in typed_cols.items()))


@dataclass(frozen=True)
class DocumentCollection:
    """A document collection backed by a JSON Lines folder or another Spark connector.

    For MongoDB, install the connector and pass ``path=None``, ``format="mongodb"`` and its options.
    """

    path: str | None
    format: str = "json"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _options(self) -> dict[str, str]:
        return {**(_DOCUMENT_OPTIONS if self.format == "json" else {}), **self.options}

    def replace(self, documents: DataFrame) -> None:
        """Overwrite the collection with one document per row."""
        documents.write.save(self.path, self.format, "overwrite", **self._options())

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read the documents using ``schema``."""
        return spark.read.load(self.path, self.format, schema, **self._options())
