"""Conversion of legacy ARC web archives to WARC, and reading WARC back.

An ARC file is a row of records, each a header line and as many bytes as the line
declares. The file's first record tells the version, and with it the fields of the
lines. Conversion gives every record what WARC asks for and ARC lacks: an identifier
(derived from the record, so a repeated run gives the same), a timestamp in ISO 8601, a
type and a payload digest.

Pages captured again without a change are written as revisits: of the records with
equal payloads the latest is kept whole, and the others refer to its time and address.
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

#: Fields of a record's header line by version of the format.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
#: Smaller payloads are always written whole.
LEAST_REVISIT = 1000
#: Records of a WARC file at most, which bounds the memory for reading one.
FILE_RECORDS = 10_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGES = "date string, uri string, ip string, mime string, http binary, payload binary"


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, content) of the records of an ARC file, the first one left out.

    The first record describes the file. A length that is no number or leads beyond
    the end of the file is an error: what follows it could not be found."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at, fields = 0, None
    while at < len(data):
        if data[at : at + 1] == b"\n":
            at += 1
            continue
        end = data.index(b"\n", at)
        line = data[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        length = int(line[-1])
        content = data[end + 1 : end + 1 + length]
        if len(content) < length:
            raise ValueError(f"ARC record at byte {at} is cut off")
        at = end + 1 + length
        if fields is None:
            fields = ARC_FIELDS[content.split(None, 1)[0].decode()]
            continue
        # A URL may hold spaces, the other fields not.
        url = " ".join(line[: len(line) - len(fields) + 1])
        yield dict(zip(fields, [url, *line[len(line) - len(fields) + 1 :]], strict=True)), content


def read_arc(archives: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per record of some ARC files: date, uri, ip, mime, http, payload.

    ``archives`` has one file a row, as ``spark.read.format("binaryFile")`` gives them,
    plain or compressed. http is the head of an HTTP response and payload its body;
    other content is payload as a whole. Null and empty files have no records."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for head, content in arc_records(data.as_py() or b""):
                    http, gap, payload = content.partition(b"\r\n\r\n")
                    if not (gap and http.startswith(b"HTTP/")):
                        http, payload = b"", content
                    d = head["date"].ljust(14, "0")
                    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
                    rows.append((date, head["url"], head["ip"], head["mime"], http, payload))
                if rows:
                    types = [pa.string()] * 4 + [pa.binary()] * 2
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                    yield pa.record_batch(columns, ["date", "uri", "ip", "mime", "http", "payload"])

    return archives.select(content_col).mapInArrow(read, _PAGES)


def warc_record(date: str, uri: str, ip: str, mime: str, http: bytes, payload: bytes, latest: dict | None) -> bytes:
    """A WARC record without the two line breaks that end it. ``latest`` has the date
    and uri of the capture that a revisit refers to, or is None."""
    own = uuid.uuid5(uuid.NAMESPACE_URL, f"{date} {uri} {hashlib.sha1(http + payload).hexdigest()}")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kind = "revisit" if latest else "response" if http else "resource"
    block = http + b"\r\n\r\n" if http else b""
    if not latest:
        block += payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{own}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-IP-Address": ip,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response" if http else mime,
        "Content-Length": str(len(block)),
    }
    if latest:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To-Date": latest["date"], "WARC-Refers-To-Target-URI": latest["uri"]}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block


def write_warc(pages: DataFrame, folder: str) -> None:
    """Write records as ``read_arc`` gives them to a new folder of compressed WARC files.

    Of records with equal payloads of at least 1,000 bytes the latest (of these, the
    one with the last uri) is written whole and the others as revisits of it. An empty
    table writes no record."""
    capture = F.struct("date", "uri")
    named = pages.where(F.octet_length("payload") >= LEAST_REVISIT).select(F.sha1("payload").alias("sha1"), capture.alias("capture"))
    equal = named.groupBy("sha1").agg(F.max("capture").alias("latest"), F.min("capture").alias("first"))
    again = named.join(equal.where("first < latest"), "sha1").where("capture < latest")
    again = again.select("capture.*", "sha1", "latest").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(n) for n in ("date", "uri", "ip", "mime", "http", "payload", "latest")]
            records = [warc_record(*(x.as_py() for x in row)) for row in zip(*columns, strict=True)]
            yield pa.record_batch([pa.array(records, pa.binary())], ["record"])

    # One address can have several payloads in one second.
    records = pages.withColumn("sha1", F.sha1("payload")).join(again, ["date", "uri", "sha1"], "left")
    records = records.mapInArrow(write, "record binary")
    # The text writer puts the separator behind each record and leaves its bytes alone.
    lines = records.select(F.col("record").cast("string"))
    options = {"lineSep": "\r\n\r\n", "compression": "gzip", "maxRecordsPerFile": FILE_RECORDS}
    lines.write.options(**options).text(folder)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of the records of a WARC file."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        head = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
        start = end + 4
        at = start + int(head["content-length"])
        yield head, data[start:at]
        at += 4


def read_warc(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record of a folder of WARC files: record_id, record_type, date, uri,
    payload_bytes, payload_digest (SHA-1 in hexadecimal), refers_to_date,
    refers_to_uri and, with ``with_payload``, payload (null for revisits).

    Digests and lengths of payloads that are there are computed from them, those of
    revisits are taken from their headers."""
    names = ["record_id", "record_type", "date", "uri", "payload_bytes", "payload_digest", "refers_to_date", "refers_to_uri", "payload"]
    types = [pa.string()] * 4 + [pa.int64()] + [pa.string()] * 3 + [pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for head, block in warc_records(data.as_py()):
                    kind = head["warc-type"]
                    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else block
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    if kind == "revisit":
                        size = int(head["x-payload-length"])
                        digest = base64.b32decode(head["warc-payload-digest"].partition(":")[2]).hex()
                    refers = [head.get(f"warc-refers-to-{k}") for k in ("date", "target-uri")]
                    own = [head["warc-record-id"], kind, head["warc-date"], head["warc-target-uri"]]
                    rows.append((*own, size, digest, *refers, payload if with_payload and kind != "revisit" else None))
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    shape = ", ".join(f"{n} {'long' if t == pa.int64() else t}" for n, t in zip(names, types, strict=True))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    records = files.select("content").mapInArrow(read, shape)
    return records if with_payload else records.drop("payload")
