"""Web archives: writing pages as WARC records and reading them back.

Every record is a gzip member of its own, so a reader needs no index: it inflates
one member after another from a stream, finds each record's end by its content
length and checks its digests. Pages with equal content are stored once; the others
are short revisit records that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.llm.words import map_stream, texts
from tidegraph.session import cut_lineage, scratch_path
from tidegraph.sources.tables import read_table

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
GZIP = 16 + zlib.MAX_WBITS
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None) -> str:
    """A page's record id: a UUID that ends in the page's number."""
    if page_id is None:
        return f"<{uuid.uuid4().urn}>"
    return f"<{uuid.UUID(int=page_id & (1 << 64) - 1).urn}>"


def page_of(record: str | None) -> int | None:
    """The page whose :func:`record_id` this is; null for a random one."""
    if record is None:
        return None
    number = uuid.UUID(record.strip("<>")).int
    if number >> 64:
        return None
    return number - (1 << 64) if number >> 63 else number


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: the page as a response, or a revisit of ``refers_to`` without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    squeeze = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return squeeze.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def members(stream) -> Iterator[bytes]:
    """The inflated gzip members of a stream, read piece by piece."""
    inflate, parts, data = zlib.decompressobj(GZIP), [], stream.read(READ_BYTES)
    while data:
        parts.append(inflate.decompress(data))
        data = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(GZIP), []
        data = data or stream.read(READ_BYTES)
    if parts:
        raise ValueError("the archive ends inside a record")


def header_fields(head: bytes) -> dict[str, str]:
    """Names in lower case to values of the lines after the first."""
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record whose framing and digests are right."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = header_fields(head)
    length = int(fields["content-length"])
    block = rest[:length]
    if not head.startswith(b"WARC/") or len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} doesn't end where its length says")
    http, _, payload = block.partition(b"\r\n\r\n")
    checks = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (fields["warc-type"] == "response")
    for name, data in checks:
        if name in fields and fields[name] != "sha1:" + sha1_base32(data):
            raise ValueError(f"record {fields.get('warc-record-id')} fails its {name}")
    return fields, header_fields(http), payload


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives into ``folder`` and return the table ``path, records`` of them.

    ``folder`` must be reachable by every executor. Only archives named in the
    result count: a task that was lost and ran again leaves an unnamed file.

    Of pages with equal content of at least ``min_revisit_bytes`` bytes, that with
    the largest id is stored and the others revisit it; rows that repeat that id
    are each stored. Null html is empty content; a null id is written under a random
    record id and never referred to while another page has the content.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    stored = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    linked = rows.join(stored, "digest", "left").select(
        "id", "url", "html", F.when(~F.col("id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        system, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        out, path, n = None, "", 0
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("id", "url", "refers_to")]
            for page, url, refers_to, html in zip(*columns, texts(batch, "html")):
                if out is None:
                    path = f"{uuid.uuid4().hex}.warc.gz"
                    system.create_dir(base)
                    out, n = system.open_output_stream(f"{base}/{path}", compression=None), 0
                out.write(format_record(page, url, html, refers_to, date))
                n += 1
                if out.tell() > ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield {"path": [path], "records": [n]}
        if out is not None:
            out.close()
            yield {"path": [path], "records": [n]}

    return cut_lineage(map_stream(linked, write, "path string, records long"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of ``archives`` (a table with ``path``) in ``folder``, an archive per task.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, url, html``;
    ``html`` is null for revisits, whose length is that of the page they refer to. A
    damaged archive stops the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        system, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "html")
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, size = [], 0
            with system.open_input_stream(f"{base}/{path}", compression=None) as stream:
                for member in members(stream):
                    fields, http, payload = read_record(member)
                    response = fields["warc-type"] == "response"
                    rows.append((page_of(fields["warc-record-id"]), int(http["content-length"]),
                                 fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"],
                                 page_of(fields.get("warc-refers-to")), fields.get("warc-target-uri"),
                                 payload.decode("utf-8") if response else None))
                    size += len(member)
                    if size > 8 * READ_BYTES:
                        yield dict(zip(names, zip(*rows)))
                        rows, size = [], 0
            if rows:
                yield dict(zip(names, zip(*rows)))

    tasks = max(1, archives.count())
    return map_stream(archives.select("path").repartition(tasks), read,
                      "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                      "url string, html string")


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every page written to archives and read back: its digest, and whether it is stored or a revisit."""
    folder = scratch_path(spark, "archives")
    archives = write_archives(read_table(spark, table_dir, "pages"), folder)
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
