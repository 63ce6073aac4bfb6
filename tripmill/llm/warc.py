"""Write web pages as WARC archives, and read archives back into reassembled, validated records.

A large record may be split into segments spread across any files in a folder. The reader groups
them by origin id, orders them by segment number, checks the total length and then decodes the
chunked transfer encoding. Only segments are shuffled; all other records are decoded in place.
"""

import gzip
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.corpus import broadcast_if_small, deduplicate_by_id, store
from tripmill.llm.expressions import concat_bytes
from tripmill.llm.text_arrays import iter_text_blocks
from tripmill.llm.warc_format import (
    HTTP_RESPONSE_HEADER,
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_records,
)
from tripmill.sources.storage import hadoop_path, list_files

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
MIN_REVISIT_BYTES = 100
TARGET_FILE_BYTES = 256 << 20
MAX_RECORD_BYTES = (1 << 24) - 1
PARSE_BATCH_BYTES = 4 << 20
CONCURRENT_RENAMES = 16

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RAW_RECORD_SCHEMA = "file string, headers map<string, string>, block binary"
RECORD_SCHEMA = (
    "file string, headers map<string, string>, problem string, payload binary"
)


def get_warc_header(name: str) -> Column:
    """Get a WARC header value from the records that :func:`read_warc` returns; null if absent."""
    return F.try_element_at("headers", F.lit(name.lower()))


def _make_record_id(page_id: int, digest: str, segment: int = 1) -> str:
    """Build a deterministic id, so it is stable across task retries and revisits need no lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}/{segment}').urn}>"


def _build_page_records(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    make_id = partial(_make_record_id, page["page_id"], page["digest"])
    common_headers = {"WARC-Date": date, "WARC-Target-URI": page["url"]}
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_id(),
        **common_headers,
        PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["refers_to"] is not None:
        original_id = _make_record_id(page["refers_to"], page["digest"])
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        yield format_record(response_headers | revisit_headers, HTTP_RESPONSE_HEADER)
        return
    block = HTTP_RESPONSE_HEADER + encode_chunked(page["text"], chunk_bytes)
    segments = [
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    ]
    yield format_record(
        response_headers | {"WARC-Segment-Number": 1 if segments[1:] else None},
        segments[0],
    )
    for segment_number, segment in enumerate(segments[1:], start=2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_id(segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": response_headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(segments) else None
            ),
        }
        yield format_record(continuation_headers, segment)


def _compress_record_as_line(record: bytes) -> bytes:
    """Gzip a record and drop the last byte, which the text writer restores as the line separator.

    That byte is the most significant byte of the record's length, so it is zero. Using the text
    writer allows archives on any file system that Spark can write to, committed once per task.
    """
    if len(record) > MAX_RECORD_BYTES:
        raise ValueError(
            "A record must stay under 16 MB with its headers; lower segment_bytes."
        )
    return gzip.compress(record, compresslevel=1, mtime=0)[:-1]


def _format_pages(
    date: str, segment_bytes: int, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        rows = block.to_pylist()
        records_per_page = (
            _build_page_records(page, date, segment_bytes, chunk_bytes) for page in rows
        )
        yield pa.record_batch(
            {
                "line": [
                    _compress_record_as_line(record)
                    for page in records_per_page
                    for record in page
                ]
            }
        )


def _rename_to_warc_gz(spark: SparkSession, folder: str) -> None:
    """Rename the text writer's output files to ``*.warc.gz`` so that other tools recognise them."""

    def rename_file(file: str) -> None:
        filesystem, path = hadoop_path(spark, file)
        if not filesystem.rename(path, hadoop_path(spark, f"{file[:-4]}.warc.gz")[1]):
            raise OSError(f"Could not rename {file}.")

    with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename_file,
                (f for f in list_files(spark, folder) if f.endswith(".txt")),
            )
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured_at: datetime | None = None,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write one record per page into a new folder of ``*.warc.gz`` archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is written as a response and the others as revisits of it. Responses use chunked transfer
    encoding and are split into segments if they exceed ``segment_bytes``, so payloads are never
    truncated. No file holds more than ``file_bytes`` of content blocks.

    A null payload is written as empty, and a null URL becomes ``urn:page:<id>``. Line breaks in a
    URL are percent-encoded. Pages without an id are dropped, and duplicate ids keep the row that
    sorts last. Other columns are ignored, and empty input produces a folder without records.
    """
    url = F.coalesce(url_col, F.concat(F.lit("urn:page:"), F.col(id_col)))
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    pages = pages.select(
        F.col(id_col).alias("page_id"),
        F.make_valid_utf8(url).alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("text"),
    )
    pages = deduplicate_by_id(pages, "page_id").withColumn(
        "digest", F.sha2("text", 256)
    )

    digests = pages.filter(F.length("text") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    digests = store(digests, "payload-digests")
    digest_groups = digests.groupBy("digest").agg(F.min("page_id"), F.count("*"))
    responses = store(
        digest_groups.toDF("digest", "refers_to", "copies").filter("copies > 1"),
        "responses",
    )
    revisits = digests.join(responses, "digest").filter("page_id != refers_to")
    revisits = store(revisits.select("page_id", "refers_to"), "revisits")
    pages = pages.join(broadcast_if_small(revisits), "page_id", "left")

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    format_pages = partial(_format_pages, date, segment_bytes, chunk_bytes)
    lines = pages.mapInArrow(format_pages, "line binary")
    writer = lines.select(F.col("line").cast("string")).write
    writer.option("maxRecordsPerFile", max(1, file_bytes // segment_bytes))
    writer.text(folder, compression="none", lineSep="\0")
    _rename_to_warc_gz(pages.sparkSession, folder)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(file: str, records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "file": pa.repeat(file, len(records)),
                "headers": pa.array(
                    [record[0] for record in records], pa.map_(pa.string(), pa.string())
                ),
                "block": pa.array([record[1] for record in records], pa.binary()),
            }
        )

    for batch in batches:
        for file, content in zip(batch["path"].to_pylist(), batch["content"]):
            records, buffered_bytes = [], 0
            for headers, block in parse_records(content.as_py()):
                records.append((headers, block))
                buffered_bytes += len(block or b"") + sum(map(len, headers.values()))
                if buffered_bytes >= PARSE_BATCH_BYTES:
                    yield to_record_batch(file, records)
                    records, buffered_bytes = [], 0
            yield to_record_batch(file, records)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Build one record per origin id from the first segment's headers and all blocks in order."""
    segment = F.struct(
        get_warc_header("WARC-Segment-Number").try_cast("int").alias("number"),
        get_warc_header("WARC-Segment-Total-Length")
        .try_cast("long")
        .alias("total_length"),
        "block",
    )
    origin_id = F.coalesce(
        get_warc_header("WARC-Segment-Origin-ID"),
        get_warc_header("WARC-Record-ID"),
        "file",
    )
    grouped = segments.groupBy(origin_id).agg(
        F.min_by(F.struct("file", "headers"), F.struct(segment.number, "file")).alias(
            "first"
        ),
        F.array_sort(F.collect_set(segment)).alias("segments"),
    )
    sorted_segments = F.col("segments")
    total_length = F.element_at(sorted_segments, -1).total_length
    is_contiguous = sorted_segments.number == F.sequence(
        F.lit(1), F.size(sorted_segments)
    )
    error_reason = F.when(
        ~is_contiguous | total_length.isNull(), "missing_segment"
    ).when(F.length("block") != total_length, "wrong_length")
    reassembled = grouped.withColumn("block", concat_bytes(sorted_segments.block))
    return reassembled.select("first.*", error_reason.alias("problem"), "block")


def _decode_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = zip(
            (block.as_py() for block in batch["block"]), batch["is_http"].to_pylist()
        )
        payloads = (
            extract_http_payload(block) if block and is_http else block
            for block, is_http in blocks
        )
        payloads = pa.array(payloads, pa.binary(), size=len(batch))
        yield batch.drop_columns(["block", "is_http"]).append_column(
            "payload", payloads
        )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all WARC records in a folder as ``file``, ``headers``, ``problem`` and ``payload``.

    Archives may be plain or gzip. A task loads one at a time, so each must fit in memory and be at
    most 2 GB. ``payload`` is the body for an HTTP message, and otherwise the content block. It is
    null for a revisit, which :func:`resolve_revisits` resolves, and for a record with a ``problem``:

    * ``missing_segment``: segments are not numbered 1 to n, or the last declares no total length.
    * ``wrong_length``: the segment lengths do not sum to the declared total.
    * ``broken_framing``: the HTTP header section or a chunk is malformed or truncated.
    * ``damaged_archive``: a placeholder row, without headers, for the unreadable rest of a file.

    Duplicate segments are removed, but duplicate unsegmented records are all returned.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    raw_records = files.select("path", "content").mapInArrow(
        _parse_files, RAW_RECORD_SCHEMA
    )
    is_segment = get_warc_header("WARC-Segment-Number").isNotNull()
    archive_error = F.when(F.col("block").isNull(), "damaged_archive")
    records = raw_records.filter(~is_segment).withColumn("problem", archive_error)
    records = records.unionByName(_reassemble_segments(raw_records.filter(is_segment)))

    has_payload = F.col("problem").isNull() & ~get_warc_header("WARC-Type").eqNullSafe(
        "revisit"
    )
    is_http = (
        F.lower(get_warc_header("Content-Type"))
        .startswith("application/http")
        .alias("is_http")
    )
    block = F.when(has_payload, F.col("block")).alias("block")
    decoded = records.select("file", "headers", "problem", block, is_http).mapInArrow(
        _decode_payloads, RECORD_SCHEMA
    )
    framing_error = F.when(has_payload & F.col("payload").isNull(), "broken_framing")
    return decoded.withColumn("problem", F.coalesce("problem", framing_error))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add ``original``: the given columns of the record that each revisit refers to, else null.

    ``records`` must have ``headers`` and is scanned three times, so materialize it first. Only
    referenced records are looked up. A heavily revisited record is a skewed join key that Spark
    can split.
    """
    refers_to = get_warc_header("WARC-Refers-To")
    record_id = get_warc_header("WARC-Record-ID")
    is_revisit = get_warc_header("WARC-Type") == "revisit"
    referenced_ids = store(
        records.filter(is_revisit).select(refers_to.alias("wanted")).distinct(),
        "wanted",
    )
    originals = (
        records.select(record_id.alias("wanted"), F.struct(*columns).alias("original"))
        .join(broadcast_if_small(referenced_ids), "wanted", "left_semi")
        .dropDuplicates(["wanted"])
    )
    originals = broadcast_if_small(store(originals, "originals"))
    # Give each non-revisit record its own non-matching join key to avoid skew on null.
    join_key = F.when(is_revisit, refers_to).otherwise(
        F.concat(F.lit("self "), record_id)
    )
    joined = records.drop("original").join(
        originals, join_key == originals.wanted, "left"
    )
    return joined.drop(originals.wanted)
