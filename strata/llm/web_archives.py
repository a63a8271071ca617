"""Converting legacy ARC archives to WARC.

An ARC file begins with a record that names its version and the fields of its header
lines; every record's line ends with the length of what follows. The converter cuts
records by these lengths and gives each what WARC asks for: an identifier that
depends only on its archive and place, an ISO timestamp, a record type, and digests.
Of records with the same payload one stays a response; the others become revisits
that refer to it.

Archives come as rows of (path, content), as Spark's ``binaryFile`` source reads
them, and go out as gzipped WARC files.

Defined results: a record without payload has the digest of no bytes. Repeated
records are kept. A header line whose URL holds spaces is read from its end. An
empty table of archives gives no records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields after the URL in the header lines of both versions.
ARC_FIELDS = {
    b"1": ("ip", "date", "content_type", "length"),
    b"2": ("ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
RECORD_COLUMNS = (
    "record_id string, key string, uri string, ip string, date string, http_headers binary, payload binary,"
    " payload_bytes long, payload_digest string"
)
RECORDS_PER_FILE = 2_000


def read_arc(content: bytes) -> Iterator[tuple[int, dict[str, bytes], bytes]]:
    """Place, header fields and body of each record but the first."""
    at, fields = 0, ()
    while at < len(content):
        end = content.index(b"\n", at)
        line = content[at:end]
        if not line.strip():
            at = end + 1
            continue
        url, *rest = line.rsplit(b" ", len(fields) or 4)
        header = dict(zip(fields or ARC_FIELDS[b"1"], rest), url=url)
        length = int(rest[-1])
        body = content[end + 1 : end + 1 + length]
        if not fields:
            fields = ARC_FIELDS[body[:1]]
        else:
            yield at, header, body
        at = end + 1 + length


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_field(headers: bytes, name: str) -> str | None:
    """A field of an HTTP header block."""
    for line in headers.split(b"\r\n"):
        label, _, value = line.partition(b": ")
        if label.lower() == name.lower().encode():
            return value.decode()
    return None


def records_of(archives: DataFrame, key_field: str) -> DataFrame:
    """Records of (path, content) archives; ``key`` is the HTTP header ``key_field``
    by which the caller knows them."""

    def convert(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for at, header, body in read_arc(content.as_py() or b""):
                    headers, _, payload = body.partition(b"\r\n\r\n")
                    d = header["date"].decode()
                    rows.append(
                        (
                            f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}", http_field(headers, key_field),
                            header["url"].decode(), header["ip"].decode(), f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                            headers, payload, len(payload), sha1(payload),
                        )
                    )
                kinds = [pa.string()] * 5 + [pa.binary()] * 2 + [pa.int64(), pa.string()]
                columns = list(zip(*rows)) or [()] * len(kinds)
                names = [x.split()[0] for x in RECORD_COLUMNS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return archives.select("path", "content").mapInArrow(convert, RECORD_COLUMNS)


def mark_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to`` and ``refers_to_key``: of records with equal payloads of at
    least ``least_bytes``, that with the largest key (as a number) is what the others
    refer to. Null for responses."""
    narrow = records.where(F.col("payload_bytes") >= least_bytes).select(
        "record_id", "payload_digest", "payload_bytes", F.col("key").cast("long").alias("key")
    )
    first = narrow.groupBy("payload_digest", "payload_bytes").agg(F.max(F.struct("key", "record_id")).alias("first"))
    revisits = narrow.join(first, ["payload_digest", "payload_bytes"]).where(~F.col("key").eqNullSafe(F.col("first.key"))).select(
        "record_id", F.col("first.record_id").alias("refers_to"), F.col("first.key").alias("refers_to_key")
    )
    # By record and not by digest, so that a common payload is spread out.
    return records.join(revisits, "record_id", "left")


def _warc_records(batches):
    for batch in batches:
        records = []
        for r in batch.to_pylist():
            revisit = r["refers_to"] is not None
            block = r["http_headers"] + b"\r\n\r\n" + (b"" if revisit else r["payload"])
            fields = {
                "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{r['record_id']}>",
                "WARC-Date": r["date"], "WARC-Target-URI": r["uri"], "WARC-IP-Address": r["ip"],
                "WARC-Payload-Digest": f"sha1:{r['payload_digest']}", "WARC-Block-Digest": f"sha1:{sha1(block)}",
                "Source-Key": r["key"], "Source-Payload-Length": r["payload_bytes"],
                "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
            }
            if revisit:
                fields |= {
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": f"<{r['refers_to']}>", "Refers-To-Source-Key": r["refers_to_key"],
                }
            lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
            records.append(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n")
        yield pa.record_batch([pa.array(records, pa.binary())], ["value"])


def write_warc(records: DataFrame, path: str) -> None:
    """Writes records as gzipped WARC files. A record ends with two line ends; the
    writer of text files adds the second."""
    made = records.mapInArrow(_warc_records, "value binary").select(F.col("value").cast("string"))
    made.write.options(lineSep="\r\n", maxRecordsPerFile=RECORDS_PER_FILE, compression="gzip").text(path)


def read_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        at = start + int(fields["Content-Length"])
        yield fields, content[start:at]
        at += 4


def warc_records(spark: SparkSession, path: str) -> DataFrame:
    """What the records of WARC files say of themselves, checked against their blocks."""

    def read(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in read_warc(gzip.decompress(content.as_py())):
                    if fields["WARC-Block-Digest"] != f"sha1:{sha1(block)}":
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    refers_to = fields.get("Refers-To-Source-Key")
                    rows.append(
                        (
                            fields.get("Source-Key"), fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                            int(fields["Source-Payload-Length"]), refers_to,
                        )
                    )
                kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
                names = ["key", "record_type", "payload_digest", "payload_bytes", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, "key string, record_type string, payload_digest string, payload_bytes long, refers_to string")
