"""Predefined corpus jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

The input tables are ``documents`` (``doc_id``, ``text``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``). Jobs
return a result for every row, with digests in place of large values. Jobs that write files use
``output_dir``, defaulting to a new directory under ``spark.checkpoint.dir``, and report the data read back.
Tokenizer files are loaded from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.additive_model import AdditiveModel
from starmill.llm.bpe import Vocabulary, encode_and_decode, load_vocabulary
from starmill.llm.decontamination import count_covered_words, with_benchmark_matches
from starmill.llm.frames import read_table, utf8_bytes
from starmill.llm.imatch import build_lexicon, with_fingerprints
from starmill.llm.line_dedup import drop_boilerplate_lines
from starmill.llm.quality import QUALITY_THRESHOLD, fit_quality_model, quality_score
from starmill.llm.sharding import write_shards
from starmill.llm.simhash import find_near_duplicate_groups
from starmill.llm.substring_dedup import remove_repeated_passages
from starmill.llm.token_files import read_token_files, write_token_files
from starmill.llm.warc import read_warc, write_warc
from starmill.storage.scratch import new_scratch_folder

# Pages have no capture timestamp, and jobs do not depend on the system clock.
CAPTURED_AT = datetime(2024, 7, 1)

NUM_SHARDS = 8
EOS_TOKEN_ID = 1
NUM_FOLDS = 5


def archive_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = CAPTURED_AT,
) -> DataFrame:
    """Write each page as a dictionary-compressed WARC record, then read back the record metadata."""
    output_path = output_dir or new_scratch_folder(spark, "warc").uri
    write_warc(read_table(spark, input_dir, "pages"), output_path, captured_at)
    return read_warc(spark, output_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def strip_boilerplate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines repeated across many documents from the same host, using ``source`` as the host."""
    cleaned_df = drop_boilerplate_lines(
        read_table(spark, input_dir, "documents"), host="source"
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped")


def cut_repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document, and hash the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    digest = F.sha2(utf8_bytes(normalized_text), 256).alias("kept_sha256")
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest, "longest_repeat"
    )


def shard_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Write shards with equal row counts, stratified by source, and return their manifest.

    A document's ``size`` includes one separator byte. ``law`` records that shards are balanced by row
    count. ``grown_shard`` is therefore always null: adding a shard redistributes all documents.
    """
    documents = read_table(spark, input_dir, "documents")
    return write_shards(
        documents, output_dir or new_scratch_folder(spark, "shards").uri, shards
    ).select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("bigint") + 1).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def pack_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read it back to return each document's offset and checksum."""
    output_path = output_dir or new_scratch_folder(spark, "tokens").uri
    tokenizer_path = _tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, input_dir, "documents"),
        output_path,
        tokenizer_path,
        EOS_TOKEN_ID,
        by_word=True,
    )
    tokens_df = read_token_files(spark, output_path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def fingerprint_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the corpus."""
    documents = read_table(spark, input_dir, "documents").select("doc_id", "text")
    return with_fingerprints(documents, build_lexicon(documents)).select(
        "doc_id", "fingerprint"
    )


def group_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component (Hamming distance <= 2)."""
    groups_df = find_near_duplicate_groups(read_table(spark, input_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def score_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the 20% holdout set."""
    score = quality_score("text", train_quality_model(spark, input_dir)).alias("score")
    scored_df = read_table(spark, input_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def encode_and_decode_texts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every text through byte-level BPE, and hash the token ids and decoded text."""
    round_trip = encode_and_decode("text", load_byte_vocabulary(tokenizer_dir))
    encoded_df = read_table(spark, input_dir, "documents").select(
        "doc_id", round_trip.alias("both")
    )
    return encoded_df.select(
        "doc_id",
        F.size("both.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def find_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words in each document exactly match benchmark text, and which items they match."""
    documents = read_table(spark, input_dir, "documents").select("doc_id", "text")
    annotated_df = with_benchmark_matches(
        documents, read_table(spark, input_dir, "benchmark")
    )
    item_ids = F.sort_array(F.array_distinct("matches.item_id"))
    return annotated_df.select(
        "doc_id",
        "n_words",
        count_covered_words("matches").alias("n_hit"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


JOBS = (
    score_quality,
    strip_boilerplate,
    group_near_duplicates,
    cut_repeated_passages,
    fingerprint_documents,
    find_contamination,
    encode_and_decode_texts,
    pack_token_ids,
    shard_documents,
    archive_pages,
)


def train_quality_model(spark: SparkSession, input_dir: str) -> AdditiveModel:
    """Fit the quality model on the documents in ``input_dir``, excluding held-out labels."""
    train_labels_df = read_table(spark, input_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, input_dir, "documents"), train_labels_df)


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary used by the jobs."""
    return load_vocabulary(_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))
