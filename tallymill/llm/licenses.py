"""Licence detection by matching digests of canonicalised text.

Variants that differ only in case, punctuation, layout, list markers, copyright lines, equivalent
spellings or the holder's name share one canonical form, broadly following the SPDX matching
guidelines. A document, and each of its paragraphs and lines, must match in full: a licence with an
added clause does not match.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.columns import document_key, let, text_or_empty
from tallymill.llm.license_catalogue import LONG_TEXT_DIGESTS, list_license_variants
from tallymill.operators.joins import lookup_join
from tallymill.workspace import materialize

# Larger catalogues use a shuffle join instead of a broadcast join.
MAX_BROADCAST_DIGESTS = 500_000

# Maps equivalent words and spellings to their canonical form.
SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
}

# These patterns apply to lower-cased lines, which may start with comment markers. A wrapped
# sentence that happens to start with "copyright notice" is not treated as a copyright line.
COMMENT_MARKS = r"[^\p{L}\p{N}(©]*+"
COPYRIGHT_LINE = r"(?:copyright[\s:]*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)\s*+\d{4}).*"
LIST_MARK = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s+(?=\p{L})"
WORD = r"[\p{L}\p{N}]+|&"

# A licence with a liability disclaimer may name its holder between these canonicalised phrases.
DISCLAIMER = "beliable"
AROUND_A_NAME = (
    ("neitherthenameof", "contributorsmaybeused"),
    ("softwareisprovidedby", "asisandany"),
    ("innoeventshall", DISCLAIMER),
)
MAX_NAME_LETTERS = 80


def _canonical_lines(text: Column) -> Column:
    """Normalise spellings and concatenate each line's words. Copyright lines become empty."""
    spelling_map = F.create_map(
        *(F.lit(word) for pair in SPELLINGS.items() for word in pair)
    )

    def normalize_word(word: Column) -> Column:
        return F.when(word.isin(*SPELLINGS), spelling_map[word]).otherwise(word)

    def canonicalize_line(line: Column) -> Column:
        stripped = F.regexp_replace(
            line, f"(?s)^{COMMENT_MARKS}(?:{COPYRIGHT_LINE}|{LIST_MARK})", ""
        )
        return F.array_join(
            F.transform(F.regexp_extract_all(stripped, F.lit(WORD), 0), normalize_word),
            "",
        )

    return F.transform(F.split(F.lower(text), r"\r\n?|\n"), canonicalize_line)


def _digest(canonical_text: Column) -> Column:
    def strip_holder_names(text: Column) -> Column:
        stripped = text
        for prefix, suffix in AROUND_A_NAME:
            pattern = f"{prefix}.{{1,{MAX_NAME_LETTERS}}}?{suffix}"
            stripped = F.regexp_replace(stripped, pattern, prefix + suffix)
        return F.when(text.contains(DISCLAIMER), stripped).otherwise(text)

    return F.unhex(F.sha2(let(canonical_text, strip_holder_names), 256))


def _passage_digests(lines: Column) -> Column:
    """Return the ``digest`` of the whole text, each multi-line paragraph and each line."""

    def build_passage(canonical_text: Column, is_whole: bool) -> Column:
        return F.struct(
            _digest(canonical_text).alias("digest"), F.lit(is_whole).alias("is_whole")
        )

    paragraphs = F.split(F.array_join(lines, "\n"), "\n\n")
    multiline = F.filter(paragraphs, lambda paragraph: paragraph.contains("\n"))
    unwrapped = F.transform(
        multiline, lambda paragraph: F.replace(paragraph, F.lit("\n"))
    )
    passages = F.transform(
        F.array_union(lines, unwrapped), lambda text: build_passage(text, False)
    )
    return F.array_append(passages, build_passage(F.array_join(lines, ""), True))


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue. Each row has a ``license`` and its ``text`` or ``digest``."""
    text_rows = [
        {"license": name, "text": text, "digest": None}
        for name, text in list_license_variants()
    ]
    digest_rows = [
        {"license": name, "digest": bytes.fromhex(digest)}
        for name, digest in LONG_TEXT_DIGESTS
    ]
    return spark.createDataFrame(pa.Table.from_pylist(text_rows + digest_rows))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue in the SPDX layout: one text file per licence, such as ``MIT.txt``."""
    license_name = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license"
    )
    return spark.read.text(folder, wholetext=True).select(
        license_name, F.col("value").alias("text")
    )


def build_digest_lookup(catalogue: DataFrame) -> DataFrame:
    """Build a lookup table from each ``digest`` to its ``licenses``.

    A catalogue row needs a licence name, and either text containing words or a ``digest``
    previously computed by this function.
    """
    digest = _digest(F.array_join(_canonical_lines(text_or_empty()), ""))
    if "digest" in catalogue.columns:
        digest = F.when(F.isnull("text"), F.col("digest")).otherwise(digest)
    digests = catalogue.select("license", digest.alias("digest"))
    valid_digests = digests.where(
        F.isnotnull("license") & (F.col("digest") != _digest(F.lit("")))
    )
    return valid_digests.groupBy("digest").agg(
        F.collect_set("license").alias("licenses")
    )


def detect_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, the sorted ``licenses`` detected and ``is_license_text`` per document.

    ``catalogue`` has the columns ``license`` and ``text``. If the whole text matches an entry,
    ``is_license_text`` is true and only that licence is reported; otherwise paragraph and line
    matches are reported. Texts are never truncated, and null or empty texts have no licence.
    Rows with the same id and text count as one document; a null id is treated like any other id.
    """
    catalogue = default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    digest_lookup = materialize(build_digest_lookup(catalogue), "licenses")
    passage_columns = F.inline(let(_canonical_lines(text_or_empty()), _passage_digests))
    passages = docs.select(document_key(), "text").select("key", passage_columns)
    if digest_lookup.count() <= MAX_BROADCAST_DIGESTS:
        joined = passages.join(F.broadcast(digest_lookup), "digest", "left")
    else:
        joined = lookup_join(
            materialize(passages, "passages"),
            digest_lookup,
            "digest",
            "left",
            unique="key",
        )

    def collect_licenses(licenses: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(licenses))))

    doc_licenses = joined.groupBy("key").agg(
        collect_licenses(F.when(F.col("is_whole"), F.col("licenses"))).alias("whole"),
        collect_licenses(F.col("licenses")).alias("anywhere"),
    )
    is_full_match = F.size("whole") > 0
    return doc_licenses.select(
        "key.doc_id",
        F.when(is_full_match, F.col("whole"))
        .otherwise(F.col("anywhere"))
        .alias("licenses"),
        is_full_match.alias("is_license_text"),
    )
