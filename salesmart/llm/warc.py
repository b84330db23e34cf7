"""Web archives in ZIP packages: written from pages, read by byte range.

A package holds stored (uncompressed) members: one WARC file whose records
are gzip members of their own, and a CDXJ index with each record's place.
The reader parses the ZIP's central directory, in its plain or ZIP64 form,
finds where the stored members lie, and reads single records by their byte
range. Nothing is extracted, and no package is read whole.

Pages with equal payloads are stored once: the others are revisit records
that refer to it.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored
from salesmart.session import new_run_folder

ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
LEAST_REVISIT_BYTES = 100
PACKAGE_BYTES = 128 << 20
_WIDE = 0xFFFFFFFF  # a field whose value stands in the ZIP64 part


def locate_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes lie in a ZIP file: name to (offset, length).

    Members that are compressed or encrypted cannot be read by range and are
    left out.
    """
    tail_at = max(0, size - 65_557)  # an end record with the longest comment
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    entries, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        entries, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(entries):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("the ZIP file's central directory is damaged")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that didn't fit, in this order
                wide = iter(struct.unpack_from(f"<{min(n, 24) // 8}Q", extra, 4))
                full = next(wide) if full == _WIDE else full
                packed = next(wide) if packed == _WIDE else packed
                header = next(wide) if header == _WIDE else header
            extra = extra[4 + n:]
        if method == 0 and not flags & 1:
            file.seek(header)
            local = file.read(30)
            found[name] = (header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at += 46 + name_size + extra_size + comment_size
    return found


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the digest but no payload."""
    kind = "response" if refers_to is None else "revisit"
    body = payload if refers_to is None else b""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
             "WARC-Target-URI: " + " ".join((url or "").split()), f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    head = "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""])
    return head.encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and body of one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


class PackageWriter:
    """Writes records to one package; the index follows when it is closed."""

    def __init__(self, sink: BinaryIO):
        self.zip = zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED, allowZip64=True)
        self.member = self.zip.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True)
        self.index: list[str] = []
        self.size = 0

    def add(self, page_id: int, record: bytes) -> None:
        packed = gzip.compress(record, 3, mtime=0)
        self.member.write(packed)
        self.index.append(json.dumps({"page": page_id, "offset": self.size, "length": len(packed)}))
        self.size += len(packed)

    def close(self) -> None:
        self.member.close()
        self.zip.writestr(zipfile.ZipInfo(INDEX), "\n".join(self.index))
        self.zip.close()


def read_package(file: BinaryIO, size: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a package, each read by its byte range from the index."""
    members = locate_members(file, size)
    archive, (at, length) = members[ARCHIVE][0], members[INDEX]
    file.seek(at)
    for line in file.read(length).splitlines():
        entry = json.loads(line)
        file.seek(archive + entry["offset"])
        yield parse_record(gzip.decompress(file.read(entry["length"])))


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """page_id, url, payload, digest, and refers_to: the smallest page_id with an equal payload, if another.

    Payloads under ``least_bytes`` never refer to others.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    keys = stored(rows.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest"), "digests")
    first = stored(keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("page_id").alias("pages"))
                   .where("pages > 1").drop("pages"), "digests")
    again = stored(keys.join(first, "digest").where("page_id <> refers_to")
                   .select(F.col("page_id").alias("again"), F.col("digest").alias("known"), "refers_to").distinct(), "digests")
    return rows.join(again, (F.col("page_id") == F.col("again")) & (F.col("digest") == F.col("known")), "left").drop("again", "known")


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write every page as a record to ZIP packages in ``folder``; returns their paths, one a row.

    The folder must be one that all executors reach. A task that is run again
    writes new files, and only the files of finished tasks are returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pafs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        writer = sink = None
        for batch in batches:
            for row in (row for i in range(0, batch.num_rows, 200) for row in batch.slice(i, 200).to_pylist()):
                if writer is None:
                    name = f"pages-{uuid.uuid4().hex}.wacz"
                    sink = system.open_output_stream(f"{root}/{name}")
                    writer = PackageWriter(sink)
                writer.add(row["page_id"], warc_record(**row))
                if writer.size >= package_bytes:
                    writer.close()
                    sink.close()
                    writer = None
                    yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

    return stored(with_revisits(pages).mapInArrow(write, "path string"), "packages")


def read_packages(paths: DataFrame) -> DataFrame:
    """Every record of the packages: page_id, record_type, refers_to, url, digest, payload (null for revisits)."""
    schema = "page_id bigint, record_type string, refers_to bigint, url string, digest string, payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda value: None if value in (None, "<urn:page:None>") else int(value[10:-1])
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = pafs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_file(name) as file:
                    for headers, body in read_package(file, file.size()):
                        revisit = headers["WARC-Type"] == "revisit"
                        rows.append((page(headers["WARC-Record-ID"]), headers["WARC-Type"],
                                     page(headers.get("WARC-Refers-To")), headers["WARC-Target-URI"],
                                     headers["WARC-Payload-Digest"].removeprefix("sha256:"), None if revisit else body))
                        size += len(body)
                        if size >= 8 << 20 or len(rows) >= 10_000:
                            yield _batch(rows, names)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows, names)

    # A task for each package: by size alone, the short list of paths would go to one.
    return paths.repartition(max(1, paths.count())).mapInArrow(read, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def archive_pages(pages: DataFrame, folder: str | None = None, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write all pages to packages, read them back, and describe every record.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    Size and digest are those of the payload as it was read; a revisit has
    those of the record that it refers to. A null html is an empty payload.
    Rows that repeat a page_id are written each, with their own payloads. Without ``folder``, a new one
    under the session's shared folder is used.
    """
    paths = write_packages(pages, folder or _uri(new_run_folder(pages.sparkSession, "packages")), package_bytes)
    read = stored(read_packages(paths).select(
        "page_id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")), "records")
    responses = read.where("record_type = 'response'")
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    referred = responses.select(F.col("page_id").alias("response"), "payload_bytes", "payload_digest").distinct()
    referred = stored(referred.join(revisits.select(F.col("refers_to").alias("response"), F.col("digest").alias(
        "payload_digest")).distinct(), ["response", "payload_digest"]), "records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).unionByName(
        revisits.join(referred, (F.col("refers_to") == F.col("response")) & (F.col("digest") == F.col("payload_digest"))).select(columns))


def _uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else f"file://{path}"

