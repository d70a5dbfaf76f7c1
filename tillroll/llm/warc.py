"""Read and write WARC archives, deduplicate payloads and resolve revisit records.

A set of archives is indexed by a headers table with one row per record. Only headers are ever
shuffled. Payloads stream directly from the pages or the source archive into the output archive.
"""

import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import islice
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import files
from tillroll.llm import warc_format as field
from tillroll.llm.tasks import SLICE_SIZE, arrow_schema, prepare_workers
from tillroll.llm.warc_format import Record, format_digest, parse_records, sanitise_uri
from tillroll.sources.folders import AppendOnlyFolder
from tillroll.sources.scratch import materialize

HEADERS_SCHEMA = (
    "archive string, position long, record_id string, record_type string, page_id long, "
    "url string, date string, refers_to_id string, payload_digest string, payload_bytes long"
)

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_BYTES = 500
_HEADER_BATCH_SIZE = 2000


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 28,
    gzip_level: int = 1,
) -> DataFrame:
    """Write each page's ``html`` as a response record, and return the records' headers.

    Archives are compressed at ``gzip_level`` and roll over at ``archive_bytes`` uncompressed bytes.

    Null HTML becomes an empty payload, and large payloads are not split or truncated. A null
    ``url`` becomes ``about:blank``, spaces and control characters in URLs are percent-encoded, and
    a null ``page_id`` is omitted. Duplicate rows are all written, and other columns are ignored.
    Empty input produces no archives.
    """
    prepare_workers(pages.sparkSession)
    output_dir, schema = AppendOnlyFolder(
        pages.sparkSession, output_dir
    ).path, arrow_schema(HEADERS_SCHEMA)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_response_record(date=date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        sized_records = (
            (len(record.payload) + _HEADER_BYTES, record) for record in records
        )
        for chunk in files.split_by_size(sized_records, archive_bytes):
            yield from _write_archive(chunk, output_dir, gzip_level, schema)

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    headers = pages.select("page_id", "url", payload).mapInArrow(
        write_partition, HEADERS_SCHEMA
    )
    return files.commit_index(headers, output_dir)


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``archive`` paths matching a glob, for reading archives written by other tools."""
    matched_files = spark.read.format("binaryFile").load(pattern)
    return matched_files.select(F.col("path").alias("archive"))


def read_archives(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read the headers, and optionally the ``payload``, of every record in each ``archive``.

    Sizes and digests are computed from the payloads. A corrupt archive fails the job.
    """
    prepare_workers(archives.sparkSession)
    schema_ddl = HEADERS_SCHEMA + ", payload binary" * with_payloads
    schema = arrow_schema(schema_ddl)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sized_rows = (
            (
                len(record.payload) + _HEADER_BYTES,
                _record_to_row(path, position, record),
            )
            for batch in batches
            for path in batch["archive"].to_pylist()
            for position, record in enumerate(_read_records(path))
        )
        for chunk in files.split_by_size(sized_rows, SLICE_SIZE):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    paths = archives.select("archive").distinct()
    return paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_partition, schema_ddl
    )


def deduplicate_archives(
    headers: DataFrame, output_dir: str, min_bytes: int = 1000, gzip_level: int = 1
) -> DataFrame:
    """Copy archives with their payloads deduplicated, and return the new records' headers.

    ``headers`` is scanned several times, so it should be materialized.

    Among responses with identical payloads of at least ``min_bytes``, the one with the largest page
    id is kept and the others become revisits of it. Null ids rank lowest, and ties keep the last
    record. Existing revisits are also updated to refer to that response. Every record gets a new
    id, and references between records are remapped to match.
    """
    prepare_workers(headers.sparkSession)
    output_dir, schema = AppendOnlyFolder(
        headers.sparkSession, output_dir
    ).path, arrow_schema(HEADERS_SCHEMA)
    id_namespace = uuid4()

    is_revisit, is_response = (
        F.col("record_type") == record_type for record_type in ("revisit", "response")
    )
    record_ref = F.struct("page_id", "archive", "position", "record_id", "url", "date")
    originals = (
        headers.where((is_revisit | is_response) & F.col("payload_digest").isNotNull())
        .groupBy("payload_digest")
        .agg(
            F.max(F.when(is_response, record_ref)).alias("original"),
            F.count("*").alias("copies"),
        )
        .where((F.col("copies") > 1) & F.col("original").isNotNull())
    )
    # Materialize the originals so Spark can broadcast them if small, or else split the join
    # partitions skewed by a hot digest.
    revisits = (
        headers.where(is_revisit | is_response & (F.col("payload_bytes") >= min_bytes))
        .join(materialize(originals, "originals"), "payload_digest")
        .where(record_ref != F.col("original"))
        .select("archive", "position", "original")
    )

    def rewrite_archive(changes: pa.Table) -> pa.Table:
        originals_by_position = dict(
            zip(changes["position"].to_pylist(), changes["original"].to_pylist())
        )
        records = enumerate(_read_records(changes["archive"][0].as_py()))
        rewritten = (
            _rewrite_record(record, originals_by_position.get(position), id_namespace)
            for position, record in records
        )
        return pa.Table.from_batches(
            _write_archive(rewritten, output_dir, gzip_level, schema), schema
        )

    # Each group holds the changes to one archive, so group size is bounded by archive size.
    archives = headers.select("archive").distinct()
    changes = archives.unionByName(revisits, allowMissingColumns=True)
    by_archive = changes.repartition(2 * archives.count() + 1, "archive").groupBy(
        "archive"
    )
    return files.commit_index(
        by_archive.applyInArrow(rewrite_archive, HEADERS_SCHEMA), output_dir
    )


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload_bytes`` and ``payload`` from the response it references.

    Also adds ``refers_to``, the response's page id. All three are null if the response is missing
    from ``headers``.
    """
    headers = materialize(headers.drop("refers_to"), "headers")
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in headers.columns
    ]
    responses = headers.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = (
        headers.where(is_revisit)
        .drop(*payload_cols)
        .join(responses, "refers_to_id", "left")
    )
    return headers.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _build_response_record(
    page_id: int | None, url: str | None, payload: bytes, date: str
) -> Record:
    fields = {
        field.TYPE: "response",
        field.RECORD_ID: f"<{uuid4().urn}>",
        field.DATE: date,
        field.TARGET_URI: sanitise_uri(url),
        field.CONTENT_TYPE: "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[field.PAGE_ID] = str(page_id)
    return Record(fields, _HTTP_HEADER % len(payload), payload)


def _rewrite_record(
    record: Record, original: dict | None, id_namespace: UUID
) -> Record:
    """Return the record with remapped ids, converted to a revisit if ``original`` is given.

    New ids are derived deterministically from the old ones, so tasks can remap references to other
    archives without coordination.
    """

    def remap_ids(ids: str) -> str:
        return "\n".join(
            f"<{uuid5(id_namespace, old_id).urn}>" for old_id in ids.split("\n")
        )

    id_fields = {field.RECORD_ID, field.CONCURRENT_TO, field.WARCINFO_ID}
    if record.fields.get(field.TYPE) != "revisit":
        id_fields.add(field.REFERS_TO)
    fields = {
        name: remap_ids(value) if name in id_fields else value
        for name, value in record.fields.items()
    }
    if original is None:
        return Record(fields, record.http_header, record.payload)
    fields.pop(field.BLOCK_DIGEST, None)
    fields |= {
        field.TYPE: "revisit",
        field.PROFILE: field.IDENTICAL_PAYLOAD_PROFILE,
        field.PAYLOAD_DIGEST: format_digest(record.digest()),
        field.REFERS_TO: remap_ids(original["record_id"]),
        field.REFERS_TO_URI: original["url"],
        field.REFERS_TO_DATE: original["date"],
    }
    return Record(fields, record.http_header, b"")


def _write_archive(
    records: Iterable[Record], output_dir: str, gzip_level: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    path, stream = files.create(output_dir, ".warc.gz")

    def write_records() -> Iterator[dict]:
        for position, record in enumerate(records):
            row = _record_to_row(path, position, record) | {"payload": None}
            if row["record_type"] == "response":
                record.fields[field.PAYLOAD_DIGEST] = format_digest(
                    row["payload_digest"]
                )
            stream.write(record.compressed(gzip_level))
            yield row

    with stream:
        rows = write_records()
        while batch := list(islice(rows, _HEADER_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(batch, schema)


def _read_records(path: str) -> Iterator[Record]:
    with files.open_file(path) as source:
        decompressed = (
            pa.CompressedInputStream(source, "gzip") if path.endswith(".gz") else source
        )
        yield from parse_records(io.BufferedReader(decompressed, SLICE_SIZE))


def _record_to_row(path: str, position: int, record: Record) -> dict:
    get_field = record.fields.get
    return {
        "archive": path,
        "position": position,
        "record_id": get_field(field.RECORD_ID),
        "record_type": get_field(field.TYPE),
        "page_id": int(get_field(field.PAGE_ID)) if get_field(field.PAGE_ID) else None,
        "url": get_field(field.TARGET_URI),
        "date": get_field(field.DATE),
        "refers_to_id": get_field(field.REFERS_TO),
        "payload_digest": record.digest(),
        "payload_bytes": len(record.payload),
        "payload": record.payload,
    }
