"""Column expressions for the category and version encoded in review file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_PREFIX_LENGTH = 8

# Lengths of the digest and suffix used by ``safe_file_name``.
DIGEST_LENGTH = 24
MAX_SUFFIX_LENGTH = 40


def file_category(file_name: Column) -> Column:
    """The category that a file is routed to: ``meta_Gift_Cards.jsonl.gz`` gives ``gift_cards``.

    A final ``.gz``, the folder and the last extension are dropped; leading dots start no
    extension. A name of which nothing is left then is ``unknown``.
    """
    base_name = F.substring_index(F.regexp_replace(file_name, r"\.gz\z", ""), "/", -1)
    stem = F.regexp_replace(base_name, r"(?s)\A(\.*[^.].*)\.[^.]*\z", "$1")
    return F.when(stem == "", "unknown").otherwise(
        F.lower(F.replace(stem, F.lit("meta_")))
    )


def versioned_name(file_name: Column, file_hash: Column) -> Column:
    """Return the versioned file name, ``<hash prefix>_<file name>``."""
    return F.concat(
        F.substring(file_hash, 1, HASH_PREFIX_LENGTH), F.lit("_"), file_name
    )


def versioned_path(folder: str, file_name: Column, file_hash: Column) -> Column:
    """Return the path of the versioned file under ``folder``."""
    return F.concat(
        F.lit(folder.rstrip("/") + "/"), versioned_name(file_name, file_hash)
    )


def has_version_prefix(name: Column) -> Column:
    """Check whether the name starts with a version prefix. A ``YYYYMMDD_`` date prefix also matches."""
    return name.rlike(rf"\A[0-9a-f]{{{HASH_PREFIX_LENGTH}}}_")


def strip_version_prefix(name: Column, file_hash: Column) -> Column:
    """Remove the version prefix if it matches ``file_hash``; otherwise return the name unchanged."""
    prefix = versioned_name(F.lit(""), file_hash)
    return F.when(
        name.startswith(prefix), F.substr(name, F.length(prefix) + 1)
    ).otherwise(name)


def safe_file_name(name: Column) -> Column:
    """Build a short, unique, filesystem-safe name from the name's digest and sanitised suffix."""
    suffix = F.right(
        F.regexp_replace(name, r"[^A-Za-z0-9_.]+", "_"), F.lit(MAX_SUFFIX_LENGTH)
    )
    return F.concat(F.left(F.sha2(name, 256), F.lit(DIGEST_LENGTH)), F.lit("-"), suffix)
