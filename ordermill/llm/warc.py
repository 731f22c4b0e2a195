"""Write WARC archives, make single-stream gzip archives splittable, and read records by offset.

An archive compressed as one gzip stream can only be read sequentially, by one task. :func:`normalise_archives` does
this once, rewriting each record as its own gzip member and storing the offsets in a sidecar index. Tasks can then read
an archive in parallel, and fetching a record takes one small read. The output is still a standard ``.warc.gz``.

Tasks open files directly, so the folders must be on a file system that PyArrow supports and all executors can access.
Writes are idempotent: a retried task writes the same bytes to the same paths.
"""

import hashlib
import itertools
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm import warc_files
from ordermill.llm.arrays import slices, text_slices
from ordermill.operators.joins import lookup
from ordermill.operators.skew import SkewConfig
from ordermill.session import get_shuffle_partitions
from ordermill.sources.files import Folder
from ordermill.sources.scratch import materialize, workspace

# Standard WARC profile URI for a revisit record whose payload is unchanged.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_INDEX_SCHEMA = "archive STRING, offset BIGINT, length BIGINT, record_id STRING, record_type STRING, url STRING"
_WRITE_RESULT_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_NORMALISE_RESULT_SCHEMA = pa.schema(
    [("source", pa.string()), *_WRITE_RESULT_SCHEMA, ("damage", pa.string())]
)
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "page_id": "page-id",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_HEADER_FIELDS, pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _prepare_output_dir(spark: SparkSession, folder: str) -> str:
    """Create the output folder and return its full path. Raises ``FileExistsError`` if a previous run wrote to it."""
    output_dir = Folder(spark, folder)
    output_dir.create("_archives")
    return output_dir.full_path()


def _serialise_page(page: dict, date: str) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": page["refers_to"] and _SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": page["refers_to"],
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return warc_files.serialise_record(
        fields, http_header.encode() + (b"" if page["refers_to"] else page["payload"])
    )


def _write_gzip_streams(
    folder: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for rows in text_slices(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    records = (_serialise_page(page, date) for page in pages)
    for file_index, first_record in enumerate(records):
        path = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.gz"
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=warc_files.GZIP_FORMAT)
        record_count = 0
        raw_bytes = 0
        with warc_files.new_file(path) as archive:
            for record in itertools.chain([first_record], records):
                archive.write(compressor.compress(record))
                record_count, raw_bytes = record_count + 1, raw_bytes + len(record)
                if raw_bytes >= file_bytes:
                    break
            archive.write(compressor.flush())
            compressed_bytes = archive.tell()
        yield pa.record_batch(
            [[path], [record_count], [compressed_bytes]], _WRITE_RESULT_SCHEMA
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to single-stream gzip files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id becomes the response record and the
    others become revisit records. Null html is written as empty, a null url or id omits that header field, and null
    ids sort last. Duplicate rows produce duplicate records. Files roll over at the first record boundary after
    reaching ``file_bytes`` uncompressed bytes. Other columns are ignored, and empty input produces no files.
    Returns each file's ``path``, ``records`` and ``bytes``.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        "page_id", "url", payload.alias("payload"), F.length(payload).alias("size")
    )
    records = records.withColumn("digest", F.sha2("payload", 256))
    record_hash = F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
    records = records.withColumn(
        "record_id", F.concat(F.lit("<urn:sha256:"), record_hash, F.lit(">"))
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_gzip_streams,
        _prepare_output_dir(pages.sparkSession, folder),
        date,
        file_bytes,
    )

    with workspace(pages.sparkSession) as store:
        digests = store(records.select("digest", "size", "page_id", "record_id"))
        by_digest = digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
        first_record_id = F.expr(
            "min((page_id IS NULL, page_id, record_id)).record_id AS first"
        )
        originals = by_digest.agg(first_record_id, F.count("*").alias("n"))
        duplicate_digests = store(originals.where("n > 1").drop("n"))
        with_refs = lookup(
            records, duplicate_digests, "digest", skew=SkewConfig(digests, "record_id")
        )
        with_refs = with_refs.withColumn(
            "refers_to", F.expr("nullif(first, record_id)")
        ).drop("first")
        sorted_records = with_refs.sortWithinPartitions("page_id", "record_id")
        return materialize(
            sorted_records.mapInArrow(
                write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
            )
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc`` and ``.warc.gz`` file in a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def _normalise_batches(
    folder: str, level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
        target = f"{folder}/{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
        result = (source, target, *warc_files.split_into_members(source, target, level))
        yield pa.record_batch([[value] for value in result], _NORMALISE_RESULT_SCHEMA)


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite the archive at each full ``path`` with one gzip member per record, and a sidecar index of their offsets.

    Headers and blocks are preserved byte for byte. Input may be single-stream gzip, multi-member gzip or uncompressed.
    Returns the new ``path``, ``records``, ``bytes`` and ``damage`` for each ``source``. ``damage`` is null unless the
    archive is corrupt, in which case it holds the error message and only complete records before the error are kept.
    Null paths are skipped, and duplicate paths are processed once.
    """
    spark = archives.sparkSession
    paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(spark))
    )
    normalise_partition = partial(
        _normalise_batches, _prepare_output_dir(spark, folder), level
    )
    return materialize(
        paths.mapInArrow(
            normalise_partition, from_arrow_schema(_NORMALISE_RESULT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's sidecar indexes: ``archive``, ``offset``, ``length``, ``record_id``, ``record_type``, ``url``."""
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{warc_files.INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn(
        "archive", F.concat(F.lit(f"{Folder(spark, folder).full_path()}/"), "archive")
    )


def _fetch_records(
    with_payload: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in (
        batch[rows]
        for batch in batches
        for rows in slices(batch["length"].to_numpy(), 1 << 22)
    ):
        records = []
        for archive, archive_entries in itertools.groupby(
            entries.to_pylist(), itemgetter("archive")
        ):
            filesystem, path = warc_files.locate(archive)
            with filesystem.open_input_file(path) as file:
                for entry in archive_entries:
                    fields, payload = warc_files.read_member(
                        file.read_at(entry["length"], entry["offset"])
                    )
                    payload_values = (
                        len(payload),
                        hashlib.sha256(payload).hexdigest(),
                        payload if with_payload else None,
                    )
                    records.append(
                        (*map(fields.get, _HEADER_FIELDS.values()), *payload_values)
                    )
        yield pa.record_batch(
            [list(column) for column in zip(*records)], _RECORD_SCHEMA
        )


def read_records(
    index: DataFrame, with_payload: bool = True, split_bytes: int = 1 << 22
) -> DataFrame:
    """Read the records referenced by :func:`read_index` rows, partitioning each archive into ``split_bytes`` splits.

    Columns: ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to``, ``page_id``, and the record's own
    ``payload_bytes``, SHA-256 ``payload_digest`` and ``payload``. The payload is null if ``with_payload`` is false.
    """
    split_id = F.expr(f"offset DIV {split_bytes:d}")
    num_partitions = get_shuffle_partitions(index.sparkSession)
    entries = index.select("archive", "offset", "length").repartition(
        num_partitions, "archive", split_id
    )
    sorted_entries = entries.sortWithinPartitions("archive", "offset")
    records = sorted_entries.mapInArrow(
        partial(_fetch_records, with_payload), from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads from :func:`read_records` rows and give each revisit its referenced response's size and digest.

    ``refers_to_page`` is that response's page id. All three are null for a revisit whose response is not in the input.
    """
    records = materialize(records.drop("payload"))
    responses = records.where("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = responses.agg(
        F.expr("min((page_id, payload_bytes, payload_digest)) AS original")
    )
    resolved = lookup(
        records, originals, "refers_to", skew=SkewConfig(records, "record_id")
    )
    is_revisit = F.col("record_type") == "revisit"
    payload_columns = {
        name: F.when(is_revisit, F.col(f"original.{name}")).otherwise(F.col(name))
        for name in ("payload_bytes", "payload_digest")
    }
    return resolved.withColumns(
        {**payload_columns, "refers_to_page": F.col("original.page_id")}
    ).drop("original")
