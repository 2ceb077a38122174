"""Web archives (WARC) compressed with Zstandard: one frame per record.

An archive may begin with a skippable frame that holds the compression dictionary of all its
records, itself compressed or not. Both directions work record by record, so memory is bounded
by the longest record and not by the archive.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import posixpath
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalflow.llm.storage import stored
from loyalflow.llm.text import blocks

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = (0xFD2FB528).to_bytes(4, "little")
SAMPLE_BYTES = 2 << 20  # text that an archive's dictionary is trained on
DICTIONARY_BYTES = 64 << 10
ARCHIVE_BYTES = 1 << 30
CHUNK = 64 << 10
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-record-id", "warc-date", "warc-type", "content-length")

RECORD = (
    "archive string, offset long, record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, fault string"
)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location as Hadoop writes it (``file:/a`` or ``scheme://a``)."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    return fs.FileSystem.from_uri(uri)


def _headers(lines: list[tuple[str, object]]) -> bytes:
    text = "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None)
    return text.encode()


def _record(row: dict, date: str) -> bytes:
    payload = row["payload"]
    http = b"HTTP/1.1 200 OK\r\n" + _headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", row["payload_bytes"])]) + b"\r\n"
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    uri = row["uri"] and row["uri"].replace("\r", "%0D").replace("\n", "%0A")
    head = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{row['record_id']}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()),
        ("WARC-Refers-To", f"<{row['refers_to']}>" if revisit else None),
        ("WARC-Profile", REVISIT if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    return b"WARC/1.1\r\n" + _headers(head) + b"\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html", revisit_bytes: int = 1000
) -> None:
    """Write one record per row of ``pages`` to archives in ``folder``, which all executors reach.

    Record ids are ``urn:page:`` and the key. Of rows with equal bodies of at least
    ``revisit_bytes`` bytes, that with the largest key holds the body and the others refer to
    it. A null body is empty, a null address is left out. A task that runs again replaces its
    own archives.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("uri"), payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    equal = rows.where(F.col("payload_bytes") >= revisit_bytes).groupBy("digest", "payload_bytes")
    copies = stored(equal.agg(F.max("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "equal_payloads")
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    records = rows.join(copies, ["digest", "payload_bytes"], "left").select(
        name("key").alias("record_id"),
        "uri",
        "digest",
        "payload_bytes",
        F.when(F.col("first") != F.col("key"), name("first")).alias("refers_to"),
        F.when(F.col("first").isNull() | (F.col("first") == F.col("key")), F.col("payload")).alias("payload"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        files, root = _open(folder)
        files.create_dir(root, recursive=True)
        task, count, written = TaskContext.get(), 0, 0
        out = compressor = final = None

        def close() -> None:
            out.close()
            files.move(f"{final}.{task.taskAttemptId()}", final)

        for block in blocks(batches, "payload", SAMPLE_BYTES):
            raw = [_record(row, date) for row in block.to_pylist()]
            if out is None and raw:
                final = posixpath.join(root, f"part-{task.partitionId():05d}-{count:05d}.warc.zst")
                out, count, written = files.open_output_stream(f"{final}.{task.taskAttemptId()}", compression=None), count + 1, 0
                try:
                    dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, raw, k=200, d=8)
                    stored_as = zstandard.compress(dictionary.as_bytes())
                    out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(stored_as).to_bytes(4, "little") + stored_as)
                except zstandard.ZstdError:  # too few or too short records to learn from
                    dictionary = None
                compressor = zstandard.ZstdCompressor(dict_data=dictionary)
            for record in raw:
                written += out.write(compressor.compress(record))
            if written > ARCHIVE_BYTES:
                close()
                out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([count])], ["archives"])

    records.mapInArrow(write, "archives long").agg(F.sum("archives")).collect()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def _hex(digest: str | None) -> str | None:
    """A labelled SHA-1 digest in hexadecimal, whether it is stored so or in base 32."""
    label, _, value = (digest or "").partition(":")
    if label.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def parse_record(raw: bytes) -> dict:
    """Fields of one uncompressed record; ``fault`` says what is wrong with it, if anything."""
    out: dict = {"fault": None}
    head, blank, rest = raw.partition(b"\r\n\r\n")
    version, _, head = head.partition(b"\r\n")
    found = _fields(head)
    missing = [name for name in REQUIRED if not found.get(name)]
    out |= {
        "record_id": found.get("warc-record-id", "").strip("<>") or None,
        "record_type": found.get("warc-type"),
        "target_uri": found.get("warc-target-uri"),
        "date": found.get("warc-date"),
        "refers_to": found.get("warc-refers-to", "").strip("<>") or None,
    }
    if not version.startswith(b"WARC/1.") or not blank:
        return out | {"fault": "not a WARC record"}
    if missing:
        return out | {"fault": f"missing {', '.join(missing)}"}
    length = found["content-length"]
    if not length.isdigit() or rest[int(length) :] != b"\r\n\r\n":
        return out | {"fault": f"content length {length} of {max(0, len(rest) - 4)} bytes"}
    payload, declared = rest[: int(length)], None
    if found.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        declared = _fields(http).get("content-length")
    try:
        digest = _hex(found.get("warc-payload-digest"))
    except ValueError:
        return out | {"fault": "payload digest can't be read"}
    if out["record_type"] == "revisit":
        size = int(declared) if declared and declared.isdigit() else None
        return out | {"payload_bytes": size, "payload_digest": digest}
    actual = hashlib.sha1(payload).hexdigest()
    out |= {"payload_bytes": len(payload), "payload_digest": actual, "payload": payload}
    if digest not in (None, actual):
        out["fault"] = "payload digest differs"
    elif declared and declared != str(len(payload)):
        out["fault"] = f"payload of {len(payload)} bytes, {declared} declared"
    return out


def _frames(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each record's frame."""
    import zstandard

    buffer, at = file.read(8), 0
    dictionary = None
    if len(buffer) == 8 and int.from_bytes(buffer[:4], "little") == DICTIONARY_FRAME:
        size = int.from_bytes(buffer[4:], "little")
        data = file.read(size)
        if len(data) < size:
            raise EOFError("the dictionary is cut off")
        if data[:4] == ZSTD_FRAME:
            data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
        dictionary, buffer, at = zstandard.ZstdCompressionDict(data), b"", 8 + size
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while buffer := buffer or file.read(CHUNK):
        frame, parts, used = decompressor.decompressobj(), [], 0
        while True:
            parts.append(frame.decompress(buffer))
            used += len(buffer)
            if frame.eof:
                break
            if not (buffer := file.read(CHUNK)):
                raise EOFError("the last record is cut off")
        buffer = frame.unused_data
        used -= len(buffer)
        yield at, b"".join(parts)
        at += used


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Every record of the ``*.warc.zst`` files in ``folder``, with the columns of ``RECORD``.

    A record that breaks the format keeps what could be read and says so in ``fault``. Where an
    archive can't be decompressed any further, a last row with only archive, offset and fault
    ends it. Payload size and digest of a revisit are those of the page it refers to. Without
    ``payload``, payloads are checked but not returned.
    """
    names = [part.split()[0] for part in RECORD.split(", ")]
    kinds = {"offset": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])

    def records(archive: str) -> Iterator[dict]:
        import zstandard

        files, path = _open(archive)
        offset = 0
        with files.open_input_stream(path, compression=None) as file:
            try:
                for offset, raw in _frames(file):
                    yield {"archive": archive, "offset": offset, **parse_record(raw)}
            except (EOFError, zstandard.ZstdError) as error:
                yield {"archive": archive, "offset": offset, "fault": str(error)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for archive in batch.column("path").to_pylist():
                for row in records(archive):
                    size += len(row.get("payload") or b"")
                    rows.append(row if payload else row | {"payload": None})
                    if len(rows) >= 5000 or size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("path")
    return archives.mapInArrow(read, RECORD)
