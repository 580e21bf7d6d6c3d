"""Read and write token ids as compact binary shards, in document order.

Token ids are replaced by their frequency rank in the corpus, so that the 256 most common take one data byte.
A dataset is a folder containing:

- ``ranks.json``: the token ids that occur, most frequent first, with ties broken by ascending id;
- ``part-N.tok``: shards, in ascending document order. Each is a series of blocks: a header (``TOK1``, document
  count, token count, data size, CRC-32 of the body), the documents' ids and lengths as 64-bit integers, then the
  control bytes and data bytes of the ranks. All numbers are little-endian;
- ``shards/``: a Parquet manifest of each shard's ``name``, ``start`` and ``n_tokens``. It is written last, and so marks
  the dataset as complete.
"""

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellfield.errors import InvalidInputError
from bellfield.llm import varbyte
from bellfield.llm.batches import (
    split_batches_by_bytes,
    batches_to_rows,
    lengths_to_offsets,
)
from bellfield.llm.frames import select_id_and_text, shuffle_cleanup, spread
from bellfield.llm.shard_files import create_output_folder, open_shard, write_shard
from bellfield.llm.tokenizing import (
    TEXT_BYTES_PER_CALL,
    compute_checksums,
    broadcast_encoder,
)
from bellfield.parallelism import task_count
from bellfield.sources.storage import StoragePath
from bellfield.sources.tables import table_from_columns

_MAGIC = b"TOK1"
_HEADER_FORMAT = "<4sQQQI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SHARDS_SCHEMA = "name string, start long, n_tokens long"


def _encode_block(doc_ids: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    control, data = varbyte.encode(ranks)
    body = b"".join([doc_ids.astype("<i8"), lengths.astype("<i8"), control, data])
    return (
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            len(doc_ids),
            len(ranks),
            len(data),
            zlib.crc32(body),
        )
        + body
    )


def _blocks(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document ids, lengths and token ranks of each block in a shard."""
    with open_shard(path) as stream:
        while header := stream.read(_HEADER_BYTES):
            if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
                raise InvalidInputError(f"{path} is damaged: a block has no header")
            _, n_docs, n_tokens, n_data, checksum = struct.unpack(
                _HEADER_FORMAT, header
            )
            n_control = varbyte.control_size(n_tokens)
            body = stream.read(16 * n_docs + n_control + n_data)
            if zlib.crc32(body) != checksum:
                raise InvalidInputError(
                    f"{path} is damaged: a block fails its checksum"
                )
            doc_ids, lengths = np.frombuffer(body, "<i8", 2 * n_docs).reshape(2, n_docs)
            control, data = np.split(
                np.frombuffer(body, np.uint8, offset=16 * n_docs), [n_control]
            )
            yield doc_ids, lengths, varbyte.decode(control, data, n_tokens)


def _rank_ids_by_frequency(texts: DataFrame, encoder: Broadcast) -> np.ndarray:
    """Return the corpus's token ids, most frequent first. The driver collects only one count per vocabulary entry."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, dtype=np.int64)
        for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_PER_CALL):
            counts = np.bincount(
                encoder.value.encode(batch["text"])[0], minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    counts = (
        texts.select("text")
        .mapInArrow(count_tokens, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        counts.toArrow()
        .sort_by([("n", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
    )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids to a new folder, in ascending document order.

    One pass counts tokens and a second writes them, so the ids are never stored uncompressed. A null or empty text
    encodes to just ``end_id``. Rows that share a document id are all written, ordered by text; rows with a null id
    are dropped. Empty input produces a dataset with no shards.
    Texts are never truncated, and other columns are ignored.
    """
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)
    folder = create_output_folder(spark, folder)
    texts = select_id_and_text(documents, id_col, text_col)
    ranked_ids = _rank_ids_by_frequency(spread(texts), encoder)
    id_to_rank = np.zeros(ranked_ids.max(initial=0) + 1, dtype=np.uint32)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = []

        def encode_blocks() -> Iterator[bytes]:
            for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_PER_CALL):
                ids, offsets = encoder.value.encode(batch["text"])
                token_counts.append(len(ids))
                yield _encode_block(
                    batch["doc_id"].to_numpy(), np.diff(offsets), id_to_rank.take(ids)
                )

        if name := write_shard(folder, ".tok", encode_blocks()):
            yield pa.record_batch({"name": [name], "n_tokens": [sum(token_counts)]})

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with shuffle_cleanup(spark):
        shards = (
            sorted_texts.mapInArrow(write_partition, "name string, n_tokens long")
            .toArrow()
            .sort_by("name")
        )
    encoder.unpersist()
    n_tokens = shards["n_tokens"].to_numpy()
    StoragePath(spark, f"{folder}/ranks.json").write_text(
        json.dumps(ranked_ids.tolist())
    )
    table_from_columns(
        spark,
        _SHARDS_SCHEMA,
        name=shards["name"].to_pylist(),
        start=lengths_to_offsets(n_tokens)[:-1],
        n_tokens=n_tokens,
    ).write.parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    ``start`` is the number of tokens in all preceding documents. A corrupt or truncated shard fails the read.
    """
    folder = StoragePath(spark, folder).qualified()
    rank_to_id = np.array(
        json.loads(StoragePath(spark, f"{folder}/ranks.json").read_text()),
        dtype=np.int32,
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start, n_tokens in batches_to_rows(batches):
            expected_end = start + n_tokens
            for doc_ids, lengths, ranks in _blocks(f"{folder}/{name}"):
                ids = rank_to_id.take(ranks)
                offsets = lengths_to_offsets(lengths)
                columns = {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": lengths,
                }
                columns["ids_crc32"] = compute_checksums(ids, offsets)
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids
                    )
                yield pa.record_batch(columns)
                start += len(ids)
            if start != expected_end:
                raise InvalidInputError(
                    f"{name} is damaged: it does not hold the {n_tokens} ids that were written"
                )

    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{folder}/shards")
        .repartition(task_count(spark))
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return shards.mapInArrow(read_shards, schema)
