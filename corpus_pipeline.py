"""Corpus preprocessing pipeline: filter, strip boilerplate, deduplicate, decontaminate, tokenize.

Each stage takes a session, the previous stage's output, and the input table directory. All stages
except the last preserve the input columns. ``run`` materializes intermediate results to shared
storage, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.bpe import encode_and_decode
from starmill.llm.decontamination import drop_contaminated
from starmill.llm.frames import read_table, low_disk_usage, unwrap_rows, wrap_rows
from starmill.llm.jobs import load_byte_vocabulary, train_quality_model
from starmill.llm.line_dedup import drop_boilerplate_lines
from starmill.llm.quality import drop_low_quality
from starmill.llm.simhash import drop_near_duplicates
from starmill.storage.scratch import ScratchScope, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars`` for the affected documents.

    Documents are retained even if all their lines are removed. Null text stays null.
    """
    row_without_text = F.col("row").withField("text", F.lit(""))
    stripped = drop_boilerplate_lines(
        wrap_rows(docs, text=F.col("text")).withColumn("row", row_without_text),
        host="row.source",
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unwrap_rows(stripped, {"text": F.col("text"), "n_chars": n_chars})


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the smallest id per group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``ids``, ``n_tokens`` and the round-trip flag ``lossless``. Null text is treated as empty."""
    token_columns = {
        "ids": F.col("both.ids"),
        "n_tokens": F.size("both.ids").cast("bigint"),
        "lossless": F.col("both.decoded") == F.coalesce("row.text", F.lit("")),
    }
    return unwrap_rows(
        wrap_rows(docs, both=encode_and_decode("text", load_byte_vocabulary())),
        token_columns,
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the remaining documents with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    *initial_stages, last_filter, encoding_stage = (
        stage for _, stage in PIPELINE_STAGES
    )
    with low_disk_usage(spark), ScratchScope(spark) as scratch:
        for stage in initial_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        docs = materialize(last_filter(spark, docs, sf_dir))
    return encoding_stage(spark, docs, sf_dir)
