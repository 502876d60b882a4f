"""Web archives (WARC 1.1) as a Spark data source.

``spark.write.format("warc")`` writes one archive per task, one gzip member
per record, and lists the archives of finished tasks in a manifest, so files
of lost or repeated tasks are never read.  ``spark.read.format("warc")`` gives
each archive to a task, which reads a record's header first.  Filters on
header columns reach the reader: it skips the members of unwanted records by
the length in their gzip header and inflates no more than their first bytes.
With the option ``payload=false`` no payload is inflated at all.

Options: ``path`` (a folder that all executors share, or any URI that pyarrow
opens), ``payload`` (default true).
"""

from __future__ import annotations

import base64
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

from rollstream.session import filesystem_of, fresh_dir
from rollstream.tables import read_table

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)
#: Header fields of the text columns.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
#: Extension field: revisit records carry no payload to measure.
LENGTH = "Payload-Length"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "_archives"
BLANK = b"\r\n\r\n"
BATCH_BYTES = 8 << 20


def _member(content: bytes) -> bytes:
    """A gzip member whose header's ``sl`` field holds its own length."""
    deflate = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = deflate.compress(content) + deflate.flush()
    length = 10 + 2 + 12 + len(body) + 8
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length, len(content) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def _line(name: str, value) -> str:
    clean = str(value).replace("\r", "%0D").replace("\n", "%0A")
    return f"{name}: {clean}\r\n"


def encode_record(row: dict) -> bytes:
    """One record; ``payload_digest`` is given as hexadecimal SHA-1."""
    block = b""
    payload = row["payload"] or b""
    if row["record_type"] == "response":
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        block += payload
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    values = row | {"payload_digest": f"sha1:{digest}"}
    head = "WARC/1.1\r\n" + "".join(_line(f, values[c]) for c, f in FIELDS.items() if values[c] is not None)
    if row["record_type"] == "revisit":
        head += _line("WARC-Profile", REVISIT)
    head += _line(LENGTH, row["payload_length"]) + _line("Content-Type", "application/http; msgtype=response")
    return _member(f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + BLANK)


class _Record:
    """A record at the current place of a file, inflated as far as needed."""

    def __init__(self, file):
        self.file, self.start = file, file.tell()
        self.inflate, self.text = zlib.decompressobj(31), b""
        first = file.read(1 << 12)
        self.found = bool(first)
        self.length = struct.unpack_from("<I", first, 16)[0] if first[3:4] == b"\x04" and first[12:14] == b"sl" else 0
        if self.found:
            self.text = self.inflate.decompress(first, 1 << 11)
        while self.found and BLANK not in self.text:
            self._more(1 << 11)
        head, _, self.text = self.text.partition(BLANK)
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        self.header = {name.strip().lower(): value.strip() for name, _, value in lines}

    def _more(self, most: int = 0) -> None:
        data = self.inflate.unconsumed_tail or self.file.read(1 << 18)
        if not data and not self.inflate.eof:
            raise EOFError("the archive ends within a record")
        self.text += self.inflate.decompress(data, most)

    def payload(self) -> bytes:
        """The HTTP body, or the block of a record that holds no HTTP message."""
        while not self.inflate.eof:
            self._more()
        block = self.text[: int(self.header.get("content-length", 0))]
        return block.partition(BLANK)[2] if block.startswith(b"HTTP/") else block

    def skip(self) -> None:
        """Go to the next record, without inflating if the length is known."""
        if not self.length:
            while not self.inflate.eof:
                self._more()
                self.text = b""
            self.length = self.file.tell() - len(self.inflate.unused_data) - self.start
        self.file.seek(self.start + self.length)


def _value(column: str, header: dict) -> str | None:
    value = header.get(FIELDS[column].lower())
    if column == "payload_digest" and value and value.startswith("sha1:"):
        return base64.b32decode(value[5:]).hex()
    return value


class Archive(InputPartition):
    def __init__(self, name: str):
        self.name = name


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool, schema: pa.Schema):
        self.path, self.with_payload, self.schema = path, with_payload, schema
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters):
        for filter in filters:
            column = filter.attribute[0] if isinstance(filter, (EqualTo, In)) else None
            if column not in FIELDS or len(filter.attribute) > 1:
                yield filter
                continue
            values = {filter.value} if isinstance(filter, EqualTo) else set(filter.value)
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[Archive]:
        from pyarrow import fs

        files, folder = filesystem_of(self.path)
        found = [i.path for i in files.get_file_info(fs.FileSelector(folder))]
        names = {p.rsplit("/", 1)[-1] for p in found}
        lists = [n for n in names if n.startswith(MANIFEST)]
        if lists:
            names = set()
            for name in lists:
                with files.open_input_stream(f"{folder}/{name}") as file:
                    names |= set(file.read().decode().split())
        return [Archive(n) for n in sorted(names) if n.endswith(".warc.gz")]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        files, folder = filesystem_of(self.path)
        rows: list[dict] = []
        size = 0
        with files.open_input_file(f"{folder}/{partition.name}") as file:
            while (record := _Record(file)).found:
                row = {column: _value(column, record.header) for column in FIELDS}
                if all(row[column] in values for column, values in self.wanted.items()):
                    row["payload_length"] = int(record.header.get(LENGTH.lower(), 0))
                    row["payload"] = record.payload() if self.with_payload else None
                    size += len(row["payload"] or b"") + 500
                    rows.append(row)
                record.skip()
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)


class Written(WriterCommitMessage):
    def __init__(self, name: str):
        self.name = name


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = filesystem_of(self.path)
        files.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{folder}/{name}", compression=None) as file:
            for batch in iterator:
                for row in range(len(batch)):
                    file.write(encode_record({c: v[row].as_py() for c, v in zip(batch.schema.names, batch.columns)}))
        return Written(name)

    def commit(self, messages) -> None:
        files, folder = filesystem_of(self.path)
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/{MANIFEST}-{uuid.uuid4().hex}") as file:
            file.write("\n".join(m.name for m in messages if m).encode())


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        from pyspark.sql.pandas.types import to_arrow_schema

        payload = str(self.options.get("payload", "true")).lower() == "true"
        return WarcReader(self.options["path"], payload, to_arrow_schema(schema))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added; write to a new folder instead")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _urn(id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(id).cast("string"), F.lit("")), F.lit(">"))


def _page(urn: str) -> Column:
    return F.regexp_extract(urn, r"^<urn:page:(-?\d*)>$", 1).try_cast("long")


def page_records(pages: DataFrame, revisit_bytes: int = 1000) -> DataFrame:
    """A record for each row of ``page_id``, ``url`` and ``html``.

    Of equal payloads of at least ``revisit_bytes``, the one with the largest
    page id is the response and the others revisit it without a payload.  Rows
    that also repeat that page id are responses of their own.  A null page is
    an empty payload; a null url has no target.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", body.alias("payload"))
    rows = rows.withColumns(
        {"payload_digest": F.sha1("payload"), "payload_length": F.octet_length("payload").cast("long")}
    )
    first = (
        rows.where(F.col("payload_length") >= revisit_bytes)
        .groupBy("payload_digest", "payload_length")
        .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    again = F.col("page_id") != F.col("first_id")
    again = F.coalesce(again, F.col("first_id").isNotNull())
    return rows.join(first, ["payload_digest", "payload_length"], "left").select(
        _urn("page_id").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(again, _urn("first_id")).alias("refers_to"),
        "payload_digest",
        "payload_length",
        F.when(~again, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and read them back.

    Length and digest of a response are those of the payload as read.
    """
    register(spark)
    path = fresh_dir(spark, "archives")
    page_records(read_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    response = F.col("record_type") == "response"
    return read.select(
        _page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        _page("refers_to").alias("refers_to"),
    )
