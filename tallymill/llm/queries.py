"""Queries that run each corpus operator on a full table, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import (
    exact_dedup,
    jaccard_join,
    language,
    licenses,
    line_dedup,
    packing,
    quality,
    sentence_pieces,
    sharding,
    warc,
)
from tallymill.llm.segmenting import ID_TYPE, tokenizer_path
from tallymill.sources.tables import read_table
from tallymill.workspace import new_scratch_path

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
SHARDS = 64


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` quarter."""
    docs = _read_documents(spark, data_dir)
    predictions = language.identify_language(
        docs, language.fit(docs.where(~_is_held_out()))
    )
    held_out = _is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and return each one's shard and text size in bytes."""
    docs = _read_documents(spark, data_dir)
    output_dir = new_scratch_path(spark, "shards")
    sharded = sharding.write_shards(docs, output_dir, sharding.shard_names(SHARDS))
    return sharded.select(
        "doc_id", "shard", F.octet_length("text").cast("long").alias("text_bytes")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 of its normalised text."""
    docs = _read_documents(spark, data_dir)
    groups = exact_dedup.find_duplicate_groups(
        docs, summary=lambda text: F.sha2(text, 256)
    )
    return groups.drop("key").withColumnRenamed("summary", "text_sha256")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences as a comma-separated string, or null if there are none."""
    detected = licenses.detect_licenses(_read_documents(spark, data_dir))
    return detected.withColumn(
        "licenses", F.nullif(F.array_join("licenses", ","), F.lit(""))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each record's metadata."""
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    index = warc.build_record_index(warc.read_archive_chunks(archives))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and the results of rules calibrated per language."""
    results = quality.evaluate_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the newest document that contains it."""
    docs = _read_documents(spark, data_dir)
    deduped = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, keep_last=True)
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum replacing its token ids."""
    pieces = packing.tokenize_and_split(docs, tokenizer_path(BYTE_PAIR_FILE))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(_read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return jaccard_join.find_similarity_classes(_read_documents(spark, data_dir)).drop(
        "key"
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = _read_documents(spark, data_dir)
    model_path = tokenizer_path(SENTENCE_PIECE_FILE)
    return sentence_pieces.encode(docs, model_path, with_decoded=True).select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
