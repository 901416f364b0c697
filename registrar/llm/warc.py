"""WARC archives of web pages: writing them, and reading them in splits.

Every record is a gzip member of its own. A reader task gets a byte range of
an archive, looks in it for the start of a gzip member that holds a record
header, and from there follows record after record. It owns the records that
start in its range, so a large archive is read by many tasks.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.storage import filesystem, new_folder, stage

MAGIC = b"\x1f\x8b\x08"
# Smaller payloads are always stored in full: a reference would take as much room.
LEAST_REVISIT = 100
SPLIT_BYTES = 16 << 20
CHUNK = 1 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")


def record_bytes(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool
) -> bytes:
    """One compressed record; a revisit keeps the HTTP header but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target}')}>",
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if revisit:
        fields |= {"WARC-Profile": IDENTICAL, "Refers-To-Page-ID": refers_to}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    data = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, path = filesystem(folder)
    files.create_dir(path, recursive=True)
    name, out = f"{uuid.uuid4().hex}.warc.gz", None
    for batch in batches:
        if out is None and len(batch):
            out = files.open_output_stream(f"{path}/{name}", compression=None)
        columns = [batch.column(c) for c in ("page_id", "url", "html", "digest", "first_id")]
        for row in zip(*columns, strict=True):
            page_id, url, html, digest, first = (x.as_py() for x in row)
            revisit = first is not None and first != page_id
            out.write(record_bytes(page_id, url, html.encode(), digest, first, revisit))
    if out is not None:
        size = out.tell()
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write every row of ``page_id, url, html`` as a record; returns ``path, size`` of each archive.

    Of pages with equal payloads of at least 100 bytes, those with the
    smallest id are response records and the others refer to it. Null html is
    an empty payload. Other columns are ignored.
    """
    folder = folder or new_folder(pages.sparkSession, "warc")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        html.alias("html"),
        F.sha2(html.cast("binary"), 256).alias("digest"),
    )
    copied = (
        rows.filter(F.octet_length("html") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    # A payload that very many pages share makes a skewed join, which adaptive execution splits.
    rows = rows.join(copied.hint("merge"), "digest", "left")
    return stage(rows.mapInArrow(lambda b: _write(b, folder), "path string, size long"), "archives")


class _Members:
    """Decodes gzip members one after another from any position of a file."""

    def __init__(self, stream, size: int):
        self.stream, self.size = stream, size

    def read(self, at: int, n: int = CHUNK) -> bytes:
        self.stream.seek(at)
        return self.stream.read(min(n, self.size - at))

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The record that starts at a position and the position after it; None if there is none."""
        unpacker, parts, position = zlib.decompressobj(31), [], at
        while not unpacker.eof:
            data = self.read(position)
            if not data:
                return None
            try:
                parts.append(unpacker.decompress(data))
            except zlib.error:
                return None
            if sum(map(len, parts[:2])) >= 5 and not b"".join(parts[:2]).startswith(b"WARC/"):
                return None
            position += len(data) - len(unpacker.unused_data)
        record = b"".join(parts)
        return (record, position) if record.startswith(b"WARC/") else None

    def first(self, start: int, stop: int) -> int | None:
        """The first record start in a range.

        Compressed data may hold the magic bytes by chance, or even a whole
        member that was stored as it is, so a record counts only if the file
        ends after it or goes on with another member.
        """
        while start < stop:
            data = self.read(start, min(CHUNK, stop - start) + len(MAGIC) - 1)
            at = data.find(MAGIC)
            while at >= 0 and start + at < stop:
                found = self.member(start + at)
                if found and (found[1] == self.size or self.read(found[1], 3) == MAGIC):
                    return start + at
                at = data.find(MAGIC, at + 1)
            start += CHUNK
        return None


def read_range(stream, size: int, start: int, stop: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of all records that start in a byte range."""
    members = _Members(stream, size)
    at = members.first(start, min(stop, size))
    while at is not None and at < min(stop, size):
        found = members.member(at)
        if found is None:
            raise ValueError(f"damaged record at byte {at}")
        record, at = found
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = {k.decode().lower(): v.decode() for k, v in _HEADER.findall(head + b"\r\n")}
        yield fields, rest[: int(fields["content-length"])]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            files, path = filesystem(split["path"])
            rows = []
            with files.open_input_file(path) as stream:
                for fields, block in read_range(stream, split["size"], split["start"], split["stop"]):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    revisit = fields["warc-type"] == "revisit"
                    if not revisit and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != size):
                        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
                    ids = [fields.get(k) for k in ("page-id", "refers-to-page-id")]
                    own, first = (int(x) if x else None for x in ids)
                    rows.append((own, size, digest, fields["warc-type"], first, fields["warc-target-uri"]))
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row per record of the archives ``path, size``, read in splits.

    Gives ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    url``; the digest of every stored payload is checked.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long")))
    splits = archives.filter("size > 0").withColumn("start", starts)
    splits = splits.withColumn("stop", F.col("start") + split_bytes)
    n = archives.sparkSession.sparkContext.defaultParallelism * 4
    return splits.repartition(n, "path", "start").mapInArrow(
        _read,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string",
    )
