"""Writing web pages as WARC archives and reading archives back in splits.

Every record is a gzip member of its own.  The reader cuts each file into byte
ranges; a task looks for the first bytes of a gzip member, accepts a place only
if a WARC header decodes there, and reads the records that start in its range,
the last one beyond the range's end if need be.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of an archive that one task looks through.
SPLIT_BYTES = 16 << 20
_MAGIC, _READ = b"\x1f\x8b\x08", 1 << 20
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_MEMBER = zlib.compressobj(1, zlib.DEFLATED, 31).flush()


def _member(record: bytes) -> bytes:
    """A gzip member that ends in a zero byte: the length field's highest byte,
    or for records over 16 MB that of an empty member after it."""
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    packed = packer.compress(record) + packer.flush()
    return packed if packed[-1] == 0 else packed + _EMPTY_MEMBER


def record(name: str, uri: str | None, payload: bytes | None, size: int, digest: str, refers_to: str | None,
           date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP head alone."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = head + (payload or b"") if refers_to is None else head
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{name}>"),
              ("WARC-Date", date), ("WARC-Target-URI", re.sub(r"[\r\n]+", " ", uri or "")),
              ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _SAME)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _pack(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                out.append(_member(record(row["name"], row["uri"], row["payload"], row["size"], digest,
                                          row["refers_to"], date))[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])
    return run


def write(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per row as .warc-style gzip members into the new folder ``path``.

    Of rows with equal payloads (the html in UTF-8, null: empty) that with the
    smallest id is written in full, the others as revisits of it.  Rows that
    repeat that id and payload are all written in full; rows without id come
    last.  Extra columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("uri"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"))
    full = F.col("id").eqNullSafe(F.col("first"))
    members = (rows.join(first, "digest")
               .select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("name"), "uri",
                       F.when(full, F.col("payload")).alias("payload"), F.octet_length("payload").alias("size"),
                       "digest", F.when(~full, F.col("first").cast("string")).alias("refers_to"))
               .mapInArrow(_pack(dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")), "member binary"))
    # The text writer puts the bytes down as they are; each member's last byte, a zero, is its line separator.
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def _open(path: str):
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return store.open_input_file(inner)


def members(file, start: int, end: int) -> Iterator[bytes]:
    """The WARC records whose gzip members start from ``start`` to before ``end``."""
    held, base = b"", start  # bytes of the file from base on

    def more() -> bool:
        nonlocal held
        new = file.read_at(_READ, base + len(held))
        held += new
        return bool(new)

    at = start
    while at < end:
        held, base = held[at - base:], at
        place = held.find(_MAGIC)
        if place < 0:
            at = base + max(0, len(held) - len(_MAGIC) + 1)
            if not more():
                return
            continue
        at = base + place
        if at >= end:
            return
        unpacker, parts, size, fed = zlib.decompressobj(31), [], 0, place
        try:
            while not unpacker.eof:
                if fed == len(held) and not more():
                    raise zlib.error("the file ends inside a member")
                parts.append(unpacker.decompress(held[fed:]))
                fed, size = len(held), size + len(parts[-1])
                if size >= 7 and size - len(parts[-1]) < 7 and not b"".join(parts).startswith(b"WARC/1."):
                    raise zlib.error("not a WARC record")
            content = b"".join(parts)
            if content.startswith(b"WARC/1.") and b"\r\n\r\n" in content:
                yield content
            at = base + fed - len(unpacker.unused_data)
        except zlib.error:
            at += 1


def parse(content: bytes) -> dict:
    """Header fields of a record (lower-case names), with its block under ``block``."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    fields = {k.lower(): v for k, v in fields.items()}
    return fields | {"block": rest[:int(fields.get("content-length", 0))]}


def _name(field: str | None) -> str | None:
    return field.removeprefix("<urn:page:").removesuffix(">") if field else None


_COLUMNS = [("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(_COLUMNS)],
                                          [n for n, _ in _COLUMNS])

    for ranges in batches:
        for r in ranges.to_pylist():
            rows, held = [], 0
            with _open(r["path"]) as file:
                for content in members(file, r["start"], r["end"]):
                    fields = parse(content)
                    head, _, payload = fields["block"].partition(b"\r\n\r\n")
                    kind = fields["warc-type"]
                    if kind == "response":
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    else:
                        length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
                        size, payload = int(length[1]) if length else None, None
                        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    rows.append((_name(fields["warc-record-id"]), kind, fields.get("warc-target-uri"), size, digest,
                                 _name(fields.get("warc-refers-to")), payload))
                    held += len(payload or b"")
                    if held > _READ * 8 or len(rows) == 5000:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)


def read(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of all archives in the folder ``path``, in no set order.

    ``record_id``, ``record_type``, ``uri``, ``payload_bytes`` and
    ``payload_digest`` (upper-case base32 SHA-1; counted anew for responses,
    from the headers for revisits), ``refers_to`` and ``payload`` (null for
    revisits).  Archives need a file system that pyarrow opens.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "length")
    total = files.agg(F.sum(F.ceil(F.col("length") / split_bytes))).first()[0] or 1
    ranges = (files.where("length > 0")
              .select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1,
                                                   F.lit(split_bytes).cast("long"))).alias("start"))
              .withColumn("end", F.col("start") + split_bytes))
    return (ranges.repartition(int(total))
            .mapInArrow(_read, "record_id string, record_type string, uri string, payload_bytes long, "
                               "payload_digest string, refers_to string, payload binary"))


def new_folder(base: str) -> str:
    """A name for a folder of archives that nothing else uses."""
    return f"{base}/archives-{uuid.uuid4().hex}"
