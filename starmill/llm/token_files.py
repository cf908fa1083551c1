"""Write and read a corpus as bit-packed token ids.

Documents are range-partitioned and sorted by id, and each task tokenizes its partition into one file
in the ``bit_packing`` format. A file's name and contents depend only on its rows, so task retries
are idempotent. The ``manifest``, which Spark commits last, lists the files.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, compress, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmill.llm.arrays import (
    Batches,
    binary_array,
    to_byte_strings,
    iter_chunks,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    run_offsets,
)
from starmill.llm.bit_packing import IDS_PER_BLOCK, TokenReader, TokenWriter, bits_for
from starmill.llm.frames import low_disk_usage
from starmill.llm.pieces import TOKEN_DTYPE, PieceEncoder
from starmill.operators.joins import estimate_size_bytes
from starmill.session import get_shuffle_partitions
from starmill.storage.locations import Location
from starmill.storage.task_files import AtomicFileWriter, open_file

_MANIFEST_SCHEMA = (
    "part int, file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
)

# Target input size per file, based on Spark's size estimate. The more text a task processes, the higher
# its word cache hit rate.
INPUT_BYTES_PER_FILE = 64 * 1024**2

# Words concatenated per tokenizer call, and token ids unpacked per batch.
_WORD_BATCH_SIZE = 256
_TOKEN_BATCH_SIZE = 128 * 1024


@dataclass(frozen=True)
class _WriterConfig:
    """Settings a task needs to tokenize texts and write a token file."""

    folder: str
    tokenizer_json: str
    by_word: bool
    end_id: int
    width: int
    block_ids: int


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the token ids in ascending ``id_col`` order.

    ``tokenizer_path`` is a ``tokenizers`` JSON file. Special tokens, truncation and padding are
    disabled. ``by_word`` tokenizes each distinct word only once per task. This is several times
    faster, and gives identical ids as long as the tokenizer never merges a word with the following
    whitespace, comma or period and does not add a prefix space.

    Null text is treated as empty and stored as just ``end_id``. Null ids sort first, and rows with
    duplicate ids are all written, ordered by text. Other columns are ignored. Empty input produces
    no token files and an empty manifest. ``folder`` must not already contain a corpus.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    target = Location(documents.sparkSession, folder)
    target.make_folder()
    layout = _WriterConfig(
        target.uri,
        tokenizer_json,
        by_word,
        end_id,
        bits_for(max_token_id + 1),
        block_ids,
    )
    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")
    )
    sorted_df = texts.repartitionByRange(
        _estimate_file_count(texts), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    with low_disk_usage(documents.sparkSession):
        sorted_df.mapInArrow(
            partial(_write_file, layout), _MANIFEST_SCHEMA
        ).write.parquet(f"{target.uri}/manifest")


def read_token_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file``, with its counts and ``start``, its token offset within the corpus."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (token offset within the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, with ``as_bytes``, a little-endian uint32 buffer for ``numpy.frombuffer``.
    """
    manifest = read_token_manifest(spark, folder)
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    partitioned_df = manifest.repartitionById(max(manifest.count(), 1), "part")
    return partitioned_df.mapInArrow(
        partial(_read_files, Location(spark, folder).uri, as_bytes), schema
    )


def _estimate_file_count(texts: DataFrame) -> int:
    """Use at least one file per core, capped at the shuffle partition count as size estimates can be far too high."""
    spark = texts.sparkSession
    file_count = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(texts) // INPUT_BYTES_PER_FILE,
    )
    return min(file_count, get_shuffle_partitions(spark))


def _write_file(layout: _WriterConfig, batches: Batches) -> Batches:
    chunks = iter_chunks(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    encode = _build_encoder(layout)
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:07d}.tokens"
    with AtomicFileWriter(f"{layout.folder}/{file_name}") as sink:
        writer = TokenWriter(sink, layout.width, layout.block_ids)
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encode(chunk["text"])
            writer.add(
                chunk["doc_id"],
                np.insert(ids, offsets[1:], layout.end_id),
                np.diff(offsets) + 1,
            )
        n_documents, n_tokens = writer.finish()
        counts = {
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
            "n_bytes": [sink.tell()],
        }
    yield pa.record_batch(
        {"part": pa.array([partition_id], pa.int32()), "file": [file_name], **counts}
    )


def _build_encoder(
    layout: _WriterConfig,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    # Each task has one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(layout.tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if layout.by_word:
        return PieceEncoder(partial(_tokenize_pieces, tokenizer))
    return partial(_tokenize_whole, tokenizer)


def _tokenize(tokenizer: Tokenizer, text: str) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, TOKEN_DTYPE).tobytes()


def _tokenize_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        _tokenize(tokenizer, text.decode(errors="replace"))
        for text in to_byte_strings(texts.fill_null(""))
    ]
    ids, offsets = flatten_bytes(pa.array(encoded, pa.large_binary()))
    return np.frombuffer(ids, TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize


def _tokenize_pieces(tokenizer: Tokenizer, pieces: Sequence[bytes]) -> Iterator[bytes]:
    """Yield each piece's token ids, batching space-prefixed words to amortize the tokenizer's per-call overhead."""
    for batch in batched(
        (piece.decode(errors="replace") for piece in pieces), _WORD_BATCH_SIZE
    ):
        word_mask = [piece[0] == " " and not piece[-1].isspace() for piece in batch]
        encoded_words = _tokenize_word_batch(
            tokenizer, list(compress(batch, word_mask))
        )
        for piece, is_word in zip(batch, word_mask, strict=True):
            yield next(encoded_words) if is_word else _tokenize(tokenizer, piece)


def _tokenize_word_batch(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    encoding = tokenizer.encode("".join(words), add_special_tokens=False)
    token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
    byte_offsets = (
        np.searchsorted(token_starts, sizes_to_offsets(list(map(len, words))))
        * TOKEN_DTYPE.itemsize
    )
    ids = np.array(encoding.ids, TOKEN_DTYPE).tobytes()
    return (ids[start:end] for start, end in pairwise(byte_offsets.tolist()))


def _read_files(folder: str, as_bytes: bool, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as source:
            yield from _read_documents(TokenReader(source), entry["start"], as_bytes)


def _read_documents(reader: TokenReader, base_offset: int, as_bytes: bool) -> Batches:
    doc_ids = reader.doc_ids
    for batch_start, batch_end in pairwise(
        run_offsets(reader.starts[:-1] // _TOKEN_BATCH_SIZE).tolist()
    ):
        starts = reader.starts[batch_start : batch_end + 1]
        ids = reader.ids(int(starts[0]), int(starts[-1]))
        offsets = starts - starts[0]
        if as_bytes:
            ids_column = binary_array(ids, offsets * ids.itemsize).cast(pa.binary())
        else:
            ids_column = list_array(ids.astype(np.int32), offsets)
        span_columns = {"start": starts[:-1] + base_offset, "n_tokens": np.diff(starts)}
        yield pa.record_batch(
            {
                "doc_id": doc_ids[batch_start:batch_end],
                **span_columns,
                "ids": ids_column,
            }
        )
