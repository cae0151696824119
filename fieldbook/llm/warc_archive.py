"""WARC archives of web pages with a Zstandard dictionary per file.

Web pages share most of their markup, but records must be compressed one by one to stay
readable one by one. So each archive builds a dictionary from all of its records, stores it in
a skippable frame at its start, and compresses every record as a frame of its own with it.
Pages whose payload was archived before are written as ``revisit`` records without payload.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.corpus import file_system, new_folder, open_for_writing, read_corpus

#: Payloads from this size on are stored once.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
#: How much of an archive is read at a time.
PIECE_BYTES = 64 << 10
#: Skippable frame that holds the dictionary of a .warc.zst file.
DICTIONARY_FRAME = 0x184D2A5D
ARCHIVE_DATE = "1970-01-01T00:00:00Z"
FILE_SCHEMA = "address string, n_records long"
RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
)


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def url_fields(url: str) -> dict[str, str]:
    """Header fields of a page's address, which is written as it is. Only line breaks can't stand
    in a header: they are escaped there, and a field of our own restores such an address."""
    line = url.replace("\r", "%0D").replace("\n", "%0A")
    return {"WARC-Target-URI": line} | ({} if line == url else {"X-Page-URL": quote(url, safe="")})


def page_url(fields: dict[str, str]) -> str | None:
    """The address that :func:`url_fields` wrote."""
    return unquote(fields["X-Page-URL"]) if "X-Page-URL" in fields else fields.get("WARC-Target-URI")


def write_record(row: dict, date: str = ARCHIVE_DATE) -> bytes:
    """One WARC record of a page: its payload, or a reference to the page that has it."""
    payload = (row["html"] or "").encode()
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": record_id(row["page_id"], row["digest"]),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "text/html; charset=utf-8",
        "X-Payload-Length": str(row["payload_bytes"]),
    }
    if row["url"] is not None:
        fields |= url_fields(row["url"])
    if row["page_id"] is not None:
        fields["X-Page-ID"] = str(row["page_id"])
    if row["record_type"] == "revisit":
        payload = b""
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = record_id(row["refers_to"], row["digest"])
        fields["X-Refers-To-Page-ID"] = str(row["refers_to"])
    fields["Content-Length"] = str(len(payload))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def write_archive(sink, records: list[bytes]) -> None:
    """Write records with a dictionary built from all of them; too few for one get none."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8, f=20, accel=4)
    except zstandard.ZstdError:
        dictionary = None
    if dictionary:
        data = dictionary.as_bytes()
        sink.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    for record in records:
        sink.write(compressor.compress(record))


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record of an opened archive.

    The archive is read in pieces, so it takes the memory of one record and time in proportion
    to its size. An archive that ends within a record raises an error.
    """
    data, dictionary = source.read(8), None
    if data[:4] == struct.pack("<I", DICTIONARY_FRAME):
        dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", data[4:])[0]))
        data = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or source.read(PIECE_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise EOFError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(PIECE_BYTES)
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, body[: int(fields["Content-Length"])]


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``payload_bytes``, ``digest``, ``record_type`` and ``refers_to`` to ``pages``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the
    smallest ``page_id`` is the response (as are rows that repeat that id) and the others
    revisit it; pages without an id are responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select(
        "page_id", "url", "html", F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    first = pages.where((F.col("payload_bytes") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull())
    first = first.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
    first = first.where("pages > 1").drop("pages")
    revisits = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    return pages.join(first, "digest", "left").select(
        *pages.columns,
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("first")).alias("refers_to"),
    )


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> list[str]:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``.warc.zst`` files in ``folder``.

    Each file holds records of about ``archive_bytes`` before compression, which is also what
    a task holds at a time. A null html is an empty payload. Returns the files' addresses.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def store(records: list[bytes]) -> pa.RecordBatch:
            address, system, path = open_for_writing(folder, "pages.warc.zst")
            with system.open_output_stream(path, compression=None) as sink:
                write_archive(sink, records)
            return pa.RecordBatch.from_arrays([pa.array([address]), pa.array([len(records)])], ["address", "n_records"])

        held, size = [], 0
        for batch in batches:
            for at in range(batch.num_rows):
                held.append(write_record(batch.slice(at, 1).to_pylist()[0]))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield store(held)
                    held, size = [], 0
        if held:
            yield store(held)

    return [row.address for row in classify_pages(pages).mapInArrow(write, FILE_SCHEMA).collect()]


def read_archives(spark: SparkSession, addresses: list[str]) -> DataFrame:
    """One row per record, read back from the archives. Sizes and digests of responses are
    those of the stored payload; revisits give those of the payload that they refer to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        for batch in batches:
            for number in batch.column("id").to_pylist():
                system, path = file_system(addresses[number])
                rows = []
                with system.open_input_stream(path, compression=None) as source:
                    for fields, payload in read_archive(source):
                        whole = fields["WARC-Type"] == "response"
                        numbers = (fields.get(name) for name in ("X-Page-ID", "X-Refers-To-Page-ID"))
                        page_id, refers_to = (None if n is None else int(n) for n in numbers)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        rows.append((
                            page_id,
                            len(payload) if whole else int(fields["X-Payload-Length"]),
                            hashlib.sha256(payload).hexdigest() if whole else digest,
                            fields["WARC-Type"],
                            refers_to,
                            page_url(fields),
                        ))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    count = len(addresses)
    return spark.range(0, count, 1, max(count, 1)).mapInArrow(read, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list the records."""
    addresses = write_archives(read_corpus(spark, base_dir, "pages"), new_folder(spark, "warc"))
    return read_archives(spark, addresses)
