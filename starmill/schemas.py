"""Explicit schemas and keys for the stored tables. Schemas are never inferred."""

RAW_REVIEWS_SCHEMA = """
    review_id string, asin string, parent_asin string, user_id string, reviewer_name string,
    review_text string, overall_rating double, summary string, unix_review_time bigint,
    review_time timestamp_ntz, helpful_vote int, verified_purchase boolean, images string,
    _loaded_at timestamp_ntz, _source_file string, category string
"""

# Lineage of a raw row: its source line and file version (null for rows adopted from existing data) and the
# number of the commit that added it. Unlike load timestamps, commit numbers are strictly increasing.
LOAD_NUMBER_COLUMN = "_load_no"
RAW_LINEAGE_SCHEMA = (
    f"download_id bigint, line_no bigint, file_hash string, {LOAD_NUMBER_COLUMN} int"
)

FILE_DOWNLOADS_SCHEMA = "download_id bigint, file_name string, source_url string, download_time timestamp_ntz"

REVIEW_LINES_SCHEMA = "download_id bigint, line_no bigint, line_text string"

FILE_LEDGER_SCHEMA = """
    file_name string, file_hash string, file_path string, download_time timestamp_ntz,
    loaded_to_dw boolean, source_url string
"""

REJECTED_FILES_SCHEMA = """
    download_id bigint, file_name string, source_url string, file_hash string, bad_lines bigint,
    first_bad_line bigint, reason string
"""

# The ordered gzip files, or byte ranges of one file, that hold a download's content. A null offset means a whole file.
FILE_PARTS_TYPE = (
    "array<struct<first_line: bigint, path: string, size: bigint, offset: bigint>>"
)

ARCHIVED_VERSIONS_SCHEMA = f"{FILE_DOWNLOADS_SCHEMA}, file_hash string, file_path string, parts {FILE_PARTS_TYPE}"

JOB_RUNS_SCHEMA = """
    run_id string, started_at timestamp_ntz, target_name string, target_schema string,
    invocation_args string
"""

NODE_RESULTS_SCHEMA = (
    "run_id string, node_name string, resource_type string, node_status string"
)

RUN_LOG_SCHEMA = """
    run_id string, run_timestamp timestamp_ntz, target_name string, target_schema string,
    run_status string, models_run int, models_skipped int, models_errored int, tests_run int,
    tests_failed int, invocation_args string
"""

INPUT_SCHEMAS = {
    "raw_reviews": RAW_REVIEWS_SCHEMA,
    "file_downloads": FILE_DOWNLOADS_SCHEMA,
    "review_lines": REVIEW_LINES_SCHEMA,
    "later_downloads": FILE_DOWNLOADS_SCHEMA,
    "later_review_lines": REVIEW_LINES_SCHEMA,
    "file_ledger": FILE_LEDGER_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "node_results": NODE_RESULTS_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}

VERSION_KEY = ("file_name", "file_hash")
REJECTION_KEY = ("download_id", *VERSION_KEY)
PRODUCT_KEY = ("product_id",)
REVIEWER_KEY = ("reviewer_id", "reviewer_name")
