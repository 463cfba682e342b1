"""Write WARC archives and read them back, also damaged ones.

The writer stores each payload once: later captures of an equal payload are revisit records
that name the first. Archives are WARC 1.0 files, plain or as one gzip member each, which Spark
writes to any store.

The reader checks every record: version line, header, length and digest. A gzip member may
hold one record or many. After a failed check the reader searches for the next version line or
gzip member, goes on from there, and reports the bytes between as a quarantined gap. Of a
damaged member it keeps the records before the damage whose digest proves them right.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads shorter than this are always stored.
LEAST_SHARED_BYTES = 100
RECORDS_PER_FILE = 2000
_EOL = "\r\n"
_DATE = "1970-01-01T00:00:00Z"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_LENGTH = re.compile(rb"(?i)^content-length:[ \t]*(\d+)", re.M)
_GZIP = b"\x1f\x8b\x08"
_START = re.compile(_VERSION.pattern + b"|" + re.escape(_GZIP))
# Compressed bytes that are unpacked at once.
_STEP = 1 << 16


def write(pages: DataFrame, path: str, least_shared: int = LEAST_SHARED_BYTES, compression: str = "none") -> None:
    """Write one record per row of (page_id, url, html); null html is an empty payload.

    Of equal payloads the smallest page_id is stored. Rows that repeat it are stored again.
    With ``compression`` "gzip" archives take a fraction of the space, but of a damaged file only
    the records before the damage can be read.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload")).withColumn("digest", F.sha2("payload", 256))
    long = rows.filter(F.col("size") >= least_shared)
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = rows.join(first, "digest", "left")
    again = F.coalesce((F.col("page_id") != F.col("first")) & (F.col("size") >= least_shared), F.lit(False))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=utf-8{_EOL}Content-Length: "), F.col("size"), F.lit(_EOL * 2))
    block = F.when(again, http).otherwise(F.concat(http, F.col("payload")))
    names = {
        "WARC-Type": F.when(again, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        "WARC-Date": F.lit(_DATE),
        "WARC-Target-URI": F.when(F.col("url") != "", F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(again, F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block),
    }
    header = F.concat_ws(_EOL, F.lit("WARC/1.0"), *[F.concat(F.lit(f"{k}: "), v) for k, v in names.items()])
    record = F.concat(header, F.lit(_EOL * 2), block)
    rows.select(record.alias("value")).write.option("lineSep", _EOL * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression)


def _record(data: bytes, at: int):
    """(end, headers, block) of the record at this place, or None if a check fails."""
    if not _VERSION.match(data, at):
        return None
    top = data.find(b"\r\n\r\n", at)
    length = _LENGTH.search(data, at, top) if top >= 0 else None
    if not length:
        return None
    start, end = top + 4, top + 4 + int(length[1])
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    lines = data[at:top].decode("utf-8", "replace").split(_EOL)[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    block = data[start:end]
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha256:"):
        if hashlib.sha256(block.partition(b"\r\n\r\n")[2]).hexdigest() != digest[7:]:
            return None
    return end + 4, headers, block


def _member(data: bytes, at: int):
    """(end, content, whole) of the gzip member at this place; if damaged, as far as it can be unpacked."""
    unpack, parts, step = zlib.decompressobj(31), [], _STEP
    while at < len(data) and not unpack.eof:
        before = unpack.copy() if step > 1 else None
        try:
            parts.append(unpack.decompress(data[at : at + step]))
        except zlib.error:
            if step == 1:
                break
            # Once more byte by byte, up to the damage.
            unpack, step = before, 1
        else:
            at = min(at + step, len(data))
    return at - len(unpack.unused_data), b"".join(parts), unpack.eof


def _proven(headers: dict | None) -> bool:
    """Whether the record's payload was checked against its digest."""
    return headers is not None and headers.get("warc-type") == "response" and headers.get("warc-payload-digest", "").startswith("sha256:")


def salvage(data: bytes, members: bool = True):
    """Yield (start, end, headers, block) of each record; of a gap, headers and block are None.

    What a gzip member holds has the place of the member. ``members`` is false for its content.
    """
    at = bad = 0
    while at < len(data):
        found = []
        if record := _record(data, at):
            found, end = [(at, *record)], record[0]
        elif members and data.startswith(_GZIP, at):
            end, content, whole = _member(data, at)
            inner = [(h, b) if whole or _proven(h) else (None, None) for _, _, h, b in salvage(content, False)]
            if any(h is not None for h, _ in inner):
                found = [(at, end, h, b) for h, b in inner]
        if found:
            if bad < at:
                yield bad, at, None, None
            yield from found
            at = bad = end
        else:
            following = (_START if members else _VERSION).search(data, at + 1)
            at = following.start() if following else len(data)
    if bad < len(data):
        yield bad, len(data), None, None


def read(spark: SparkSession, path: str) -> DataFrame:
    """All records and gaps of the archives under ``path``.

    Columns: file, start, end, type (``gap`` for quarantined bytes), record_id, refers_to,
    uri, digest, payload_bytes (of a revisit: of the payload it stands for) and payload.
    """

    def run(batches):
        for batch in batches:
            for file, data in zip(batch.column("path"), batch.column("content"), strict=True):
                rows = []
                for start, end, headers, block in salvage(data.as_py()):
                    row = {"file": file.as_py(), "start": start, "end": end, "type": "gap"}
                    if headers is not None:
                        http, _, payload = block.partition(b"\r\n\r\n")
                        told = _LENGTH.search(http)
                        revisit = headers.get("warc-type") == "revisit"
                        row |= {
                            "type": headers.get("warc-type"), "record_id": headers.get("warc-record-id"), "refers_to": headers.get("warc-refers-to"), "uri": headers.get("warc-target-uri"),
                            "digest": headers.get("warc-payload-digest") if revisit else f"sha256:{hashlib.sha256(payload).hexdigest()}",
                            "payload_bytes": int(told[1]) if revisit and told else len(payload), "payload": None if revisit else payload,
                        }
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    text = [(c, pa.string()) for c in ("type", "record_id", "refers_to", "uri", "digest")]
    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), *text, ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInArrow(run, "file string, start long, end long, type string, record_id string, refers_to string, uri string, digest string, payload_bytes long, payload binary")
