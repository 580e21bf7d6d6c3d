"""Write pages to WARC files, and read WARC files with their segmented records reassembled."""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, sha2, struct, when

from bellfield.errors import InvalidSettingsError
from bellfield.llm.frames import (
    hash_join,
    salted_join,
    map_rows,
    shuffle_cleanup,
    to_utf8_bytes,
)
from bellfield.llm.shard_files import create_output_folder, open_shard, write_shard
from bellfield.llm.warc_records import (
    CorruptRecordError,
    extract_http_payload,
    build_http_response,
    parse_int_field,
    parse_records,
    record_bytes,
)
from bellfield.parallelism import task_count
from bellfield.sources.storage import StoragePath, materialize, scratch_tables

# Defined by the WARC standard and by RFC 3986.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class WarcWriteOptions:
    """WARC writer options. A block larger than ``segment_bytes`` is split across continuation records."""

    segment_bytes: int = 1 << 20
    chunk_bytes: int = 8192
    min_revisit_bytes: int = 100
    gzip_level: int = 1

    def __post_init__(self) -> None:
        if self.segment_bytes < 1 or self.chunk_bytes < 1:
            raise InvalidSettingsError(
                "segments and chunks must hold at least one byte"
            )


class WarcRecord(NamedTuple):
    """A row read from an archive. If ``segment`` is set, ``payload`` is that segment's raw block."""

    file: str
    record_id: str | None = None
    record_type: str | None = None
    page_id: int | None = None
    url: str | None = None
    refers_to_record: str | None = None
    status: str = "ok"
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None
    is_http: bool = False
    segment: int | None = None
    total_length: int | None = None


_RECORDS_SCHEMA = (
    "file string, record_id string, record_type string, page_id long, url string, refers_to_record string,"
    " status string, payload_bytes long, payload_digest string, payload binary, is_http boolean, segment long,"
    " total_length long"
)


def _record_id(page_id: int, digest: str, occurrence: int = 0, segment: int = 1) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}/{occurrence}/{segment}').urn}>"


def _serialize_page_records(
    page: tuple, occurrence: int, date: str, options: WarcWriteOptions
) -> Iterator[bytes]:
    """Yield a page's record and continuations. ``occurrence`` counts earlier rows with the same id and payload."""
    page_id, digest, url, payload, original_id = page
    is_revisit = original_id is not None and (original_id != page_id or occurrence > 0)
    record_id = _record_id(page_id, digest, occurrence)
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", safe=_URI_SAFE_CHARS),
    }
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
    } | common_fields
    fields |= {"WARC-Page-ID": page_id, "WARC-Payload-Digest": f"sha256:{digest}"}
    fields["Content-Type"] = "application/http;msgtype=response"
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest),
        }
    block = build_http_response(None if is_revisit else payload, options.chunk_bytes)
    offsets = range(0, len(block), options.segment_bytes)
    for segment, offset in enumerate(offsets, 1):
        if segment > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page_id, digest, occurrence, segment),
            }
            fields |= common_fields | {"WARC-Segment-Origin-ID": record_id}
        if len(offsets) > 1:
            fields["WARC-Segment-Number"] = segment
        if segment == len(offsets) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        yield record_bytes(fields, block[offset : offset + options.segment_bytes])


def write_warc(
    pages: DataFrame,
    folder: str,
    options: WarcWriteOptions = WarcWriteOptions(),
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record per row to ``.warc.gz`` files in a new folder, with each record as a separate gzip member.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id becomes a response record and the rest,
    including duplicate rows, become revisit records. The id is stored in the extension field ``WARC-Page-ID``.
    Null payloads are written as empty, null URLs as ``about:blank``, and rows with a null id are dropped.
    Empty input produces no archives. Payloads are never truncated, and other columns are ignored.
    """
    spark = pages.sparkSession
    folder, date = create_output_folder(spark, folder), datetime.now(UTC).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )
    pages = pages.filter(col(id_col).isNotNull()).select(
        col(id_col).cast("long").alias("page_id"),
        sha2(to_utf8_bytes(payload_col), 256).alias("digest"),
        to_utf8_bytes(url_col).alias("url"),
        to_utf8_bytes(payload_col).alias("payload"),
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        numbered = chain.from_iterable(
            enumerate(group) for _, group in groupby(rows, itemgetter(0, 1))
        )
        records = chain.from_iterable(
            _serialize_page_records(page, i, date, options) for i, page in numbered
        )
        yield (
            write_shard(
                folder,
                ".warc.gz",
                (gzip.compress(rec, options.gzip_level, mtime=0) for rec in records),
            ),
        )

    with shuffle_cleanup(spark), scratch_tables(spark, "warc") as checkpoint:
        digests = checkpoint(
            pages.filter(length("payload") >= options.min_revisit_bytes).select(
                "page_id", "digest"
            )
        )
        groups = digests.groupBy("digest").agg(
            F.min("page_id").alias("original"), count("*").alias("size")
        )
        duplicates = salted_join(
            digests, groups.filter("size > 1").drop("size"), "digest"
        ).distinct()
        join_keys = ["page_id", "digest"]
        annotated_pages = hash_join(
            pages.repartition(task_count(spark), *join_keys),
            duplicates,
            join_keys,
            "left",
        )
        map_rows(
            annotated_pages.sortWithinPartitions(*join_keys, "url"),
            write_partition,
            "file string",
        ).count()
    StoragePath(spark, f"{folder}/_SUCCESS").write_text("")


def _mark_corrupt(record: WarcRecord, status: str) -> WarcRecord:
    return record._replace(
        status=status, payload=None, payload_digest=None, segment=None
    )


def _decode_record(record: WarcRecord, block: bytes, with_payload: bool) -> WarcRecord:
    """Extract a complete record's payload from its block and verify it against the declared digest."""
    if record.record_type == "revisit":
        return record._replace(payload=None, segment=None)
    try:
        payload = extract_http_payload(block) if record.is_http else block
    except CorruptRecordError as error:
        return _mark_corrupt(record, str(error))
    digest = hashlib.sha256(payload).hexdigest()
    if record.payload_digest not in (None, digest):
        return _mark_corrupt(record, "wrong_digest")
    return record._replace(
        payload_bytes=len(payload),
        payload_digest=digest,
        payload=payload if with_payload else None,
        segment=None,
    )


def _scan_file(path: str, with_payload: bool) -> Iterator[WarcRecord]:
    """Yield a file's decoded records and raw segments. File corruption ends the scan with one ``broken_file`` row."""
    with open_shard(path) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        try:
            for fields, block in parse_records(stream):
                algorithm, _, digest = (
                    fields.get("warc-payload-digest", "").lower().partition(":")
                )
                record = WarcRecord(
                    file=path,
                    record_id=fields.get("warc-segment-origin-id")
                    or fields.get("warc-record-id"),
                    record_type=fields.get("warc-type"),
                    page_id=parse_int_field(fields, "warc-page-id"),
                    url=fields.get("warc-target-uri"),
                    refers_to_record=fields.get("warc-refers-to"),
                    payload_digest=(
                        digest if algorithm == "sha256" and len(digest) == 64 else None
                    ),
                    payload=block,
                    is_http=fields.get("content-type", "").startswith(
                        "application/http"
                    ),
                    segment=parse_int_field(fields, "warc-segment-number"),
                    total_length=parse_int_field(fields, "warc-segment-total-length"),
                )
                yield (
                    _decode_record(record, block, with_payload)
                    if record.segment is None
                    else record
                )
        except (CorruptRecordError, EOFError, gzip.BadGzipFile, zlib.error):
            yield WarcRecord(path, status="broken_file")


def _reassemble_segments(
    segments: Iterable[WarcRecord], with_payload: bool
) -> WarcRecord:
    """Reassemble a record from segments sorted by number. Identical copies of a segment are deduplicated."""
    parts, has_conflict = [], False
    for _, versions in groupby(segments, attrgetter("segment")):
        parts.append(next(versions))
        has_conflict |= any(other.payload != parts[-1].payload for other in versions)
    if has_conflict:
        return _mark_corrupt(parts[0], "conflicting_segments")
    if (parts[0].segment, parts[-1].segment) != (1, len(parts)) or parts[
        -1
    ].total_length is None:
        return _mark_corrupt(parts[0], "missing_segment")
    block = b"".join(part.payload for part in parts)
    if len(block) != parts[-1].total_length:
        return _mark_corrupt(parts[0], "wrong_length")
    return _decode_record(parts[0], block, with_payload)


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a folder, returning one row per logical record.

    Files are streamed. Only segments are shuffled, keyed by their origin record id, so a record may span
    files. Returns ``file``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``, ``status``,
    ``payload_bytes``, ``payload_digest`` and, if ``with_payload`` is set, the ``payload`` without chunk framing.

    ``status`` is ``ok`` or an error with a null payload: ``missing_segment``, ``conflicting_segments``,
    ``wrong_length``, ``broken_chunks``, ``wrong_digest``, or ``broken_file`` for the unreadable remainder of a file.
    """
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )

    def scan(paths: Iterator[tuple]) -> Iterator[WarcRecord]:
        for (path,) in paths:
            yield from _scan_file(path, with_payload)

    def reassemble(rows: Iterator[tuple]) -> Iterator[WarcRecord]:
        for _, segments in groupby(
            map(WarcRecord._make, rows), attrgetter("record_id")
        ):
            yield _reassemble_segments(segments, with_payload)

    scanned = materialize(
        map_rows(
            files.select("path").repartition(task_count(spark)), scan, _RECORDS_SCHEMA
        ),
        "records",
    )
    segments = scanned.filter("segment IS NOT NULL").repartition("record_id")
    reassembled = map_rows(
        segments.sortWithinPartitions("record_id", "segment", "file"),
        reassemble,
        _RECORDS_SCHEMA,
    )
    records = (
        scanned.filter("segment IS NULL")
        .union(reassembled)
        .drop("is_http", "segment", "total_length")
    )
    return records if with_payload else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from ``read_warc`` to its response, copying the payload columns and page id (``refers_to``).

    A revisit whose response is missing, corrupt or has a different digest gets the status ``unresolved``.
    """
    payload_cols = [
        name
        for name in ("payload_bytes", "payload_digest", "payload")
        if name in records.columns
    ]
    records = materialize(records, "records")
    is_revisit = col("record_type").eqNullSafe("revisit") & (col("status") == "ok")
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    responses = non_revisits.filter("status = 'ok'").select(
        col("record_id").alias("refers_to_record"),
        struct("page_id", *payload_cols).alias("response"),
    )
    responses = responses.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    joined = salted_join(
        revisits,
        responses.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
        "left",
    )
    is_match = coalesce("payload_digest", "response.payload_digest") == col(
        "response.payload_digest"
    )
    resolved = joined.withColumns(
        {name: when(is_match, col("response")[name]) for name in payload_cols}
        | {
            "refers_to": when(is_match, col("response.page_id")),
            "status": when(is_match, "ok").otherwise("unresolved"),
        }
    )
    return non_revisits.unionByName(resolved.drop("response"), allowMissingColumns=True)
