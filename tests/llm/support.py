"""Small synthetic corpora and shared helpers for the LLM tests."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_arrow_table, create_df

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Column names the operators use internally, which could collide with input columns.
HELPER_COLUMN_NAMES = "row key host range place count found spans copy lines left signed _slice a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ΟΔΟΣ straße",
    "no break  em　wide\x85next \x1c\x00nul",
    "é combining ́ mark, 🙂👩‍👩‍👧 日本語のテキスト。",
    "it's 'll they're,we've.  two  spaces \n\n tabs\t\tend  ",
    "before<|endoftext|>after  <|endoftext|> <|startoftext|>.",
    "3.14,15 1,000.00 a.b,c ...,,, aaaaaaaaaaa ============",
]

# Fragments that exercise the boundaries of a tokenizer's split pattern.
EDGE_CASE_CHARS = [*" \n\t\r\x0b\x1c\x85\xa0   　́.,'!a1Σé"]
EDGE_CASE_CHARS += ["  ", "'s", "'ll", "the", "<|endoftext|>"]


def generate_text(seed, num_words, vocabulary=400):
    """Generate text from synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "er",
        "th",
        "in",
        "on",
        "re",
        "st",
        "ou",
        "la",
        "mi",
        "ko",
        "ve",
        "su",
        "pa",
        "de",
        "li",
    ]

    def generate_word():
        word_id = rng.randrange(16, 16 + vocabulary)
        punctuation = rng.choice(["", "", "", "", "", ",", "."])
        return (
            "".join(syllables[int(digit, 16)] for digit in f"{word_id:x}") + punctuation
        )

    return " ".join(generate_word() for _ in range(num_words))


def create_texts_df(spark, texts):
    return create_df(spark, list(enumerate(texts)), TEXTS_SCHEMA)


def with_conflicting_columns(df, *extra_names):
    """Add a sentinel column for each name in ``HELPER_COLUMN_NAMES`` and ``extra_names``."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*HELPER_COLUMN_NAMES, *extra_names)),
    )


def conflicting_columns_preserved(rows):
    return all(row[name] == "mine" for row in rows for name in HELPER_COLUMN_NAMES)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def to_string_array(texts):
    return pa.array(texts, pa.string())


def get_tokenizer_path(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def write_corpus(folder, **tables):
    """Write all corpus tables as Parquet, leaving any not in ``tables`` empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
