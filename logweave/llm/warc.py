"""Web archives: write records, give every record its own gzip member, read by index.

Crawlers and copy tools often leave one gzip stream over a whole WARC file, which
can only be read from its start.  ``normalise_archives`` inflates such a stream
once, rewrites each record as a member of its own and notes where it starts, so
that any record can be read alone.  Files are opened by URI, so the folder may lie
in any store that Spark's own files lie in.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import corpus_session, stored
from logweave.session import scratch_path, table_path

GZIP = 31
LEVEL = 3
CHUNK = 1 << 20
# Uncompressed bytes after which a writer starts its next archive.
ARCHIVE_BYTES = 1 << 28

HEADER_END = b"\r\n\r\n"
LENGTH = re.compile(rb"\r\nContent-Length: (\d+)", re.IGNORECASE)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header(kind: str, length: int, fields: dict[str, object]) -> bytes:
    """The header of a record with ``length`` content bytes; None fields are left out."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"Content-Length: {length}"]
    for name, value in fields.items():
        if value is not None:
            lines.append(f"{name}: " + re.sub(r"[\r\n]+", " ", str(value)))
    return "\r\n".join(lines).encode() + HEADER_END


def parse_header(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {p[0].lower(): p[1] for p in pairs if len(p) == 2}


def _open(path: str, write: bool = False):
    store, name = fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))
    if write:
        store.create_dir(name.rsplit("/", 1)[0], recursive=True)
        return store.open_output_stream(name, compression=None)
    return store.open_input_file(name)


def inflate(source) -> Iterator[bytes]:
    """Inflate a gzip file of one or more members piece by piece."""
    unzip = zlib.decompressobj(GZIP)
    while data := source.read(CHUNK):
        while data:
            yield unzip.decompress(data, CHUNK)
            data = unzip.unconsumed_tail
            if unzip.eof:
                data, unzip = unzip.unused_data, zlib.decompressobj(GZIP)
    yield unzip.flush()


def split_records(stream: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """(header, content) of the records in an inflated archive, one at a time."""
    held = bytearray()

    def fill(size: int) -> None:
        while len(held) < size:
            more = next(stream, None)
            if more is None:
                raise ValueError("the archive ends inside a record")
            held.extend(more)

    while True:
        seen = 0
        while (end := held.find(HEADER_END, max(0, seen - 3))) < 0:
            seen = len(held)
            more = next(stream, None)
            if more is None:
                if held.strip():
                    raise ValueError("the archive ends inside a header")
                return
            held.extend(more)
        head = bytes(held[:end])
        length = int(LENGTH.search(head)[1])
        fill(end + 4 + length + 4)
        yield head, bytes(held[end + 4 : end + 4 + length])
        del held[: end + 8 + length]


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records(record_id, url, payload)`` as archives of one gzip stream each.

    A null payload counts as empty.  Returns (archive, position, record_id, digest)
    per record.  A task that runs again writes new files; only those of the run
    whose rows were kept are listed.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size, position, path, squeeze = None, 0, 0, "", None
        for batch in batches:
            rows = []
            numbers = batch["record_id"].astype("Int64")
            for record_id, url, payload in zip(numbers, batch["url"], batch["payload"], strict=True):
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    out, size, position, squeeze = _open(path, write=True), 0, 0, zlib.compressobj(LEVEL, wbits=GZIP)
                payload = payload or b""
                digest = payload_digest(payload)
                fields = {
                    "WARC-Record-ID": f"<urn:page:{record_id}>",
                    "WARC-Target-URI": url,
                    "WARC-Payload-Digest": f"sha1:{digest}",
                }
                record = header("response", len(payload), fields) + payload + b"\r\n\r\n"
                out.write(squeeze.compress(record))
                rows.append((path, position, record_id, digest))
                position, size = position + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(squeeze.flush())
                    out.close()
                    out = None
            yield pd.DataFrame(rows, columns=["archive", "position", "record_id", "digest"]).astype(
                {"record_id": "Int64"}
            )
        if out is not None:
            out.write(squeeze.flush())
            out.close()

    return records.select("record_id", "url", "payload").mapInPandas(
        write, "archive string, position long, record_id long, digest string"
    )


def repeated_payloads(records: DataFrame) -> DataFrame:
    """(archive, position, refers_to) of records whose payload an earlier record holds.

    Earlier means the smaller record_id, then the place in the archives.
    """
    place = F.struct("record_id", "archive", "position")
    first = records.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        records.join(first.drop("n"), "digest")
        .where(~place.eqNullSafe(F.col("first")))
        .select("archive", "position", F.col("first.record_id").alias("refers_to"))
    )


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record, each with a sidecar index.

    ``archives(archive, repeats)``: repeats maps positions in the archive to the id
    of the record that holds the same payload; those become revisit records without
    content.  Returns (archive, index, records) of the new files.  The index has a
    JSON line per record with its offset, length and id.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, repeats in zip(batch["archive"], batch["repeats"], strict=True):
                refers = {r["position"]: r["refers_to"] for r in (repeats if repeats is not None else ())}
                path, offset, lines = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
                with _open(archive) as source, _open(path, write=True) as out:
                    for position, (head, content) in enumerate(split_records(inflate(source))):
                        if position in refers:
                            fields = parse_header(head)
                            head = header("revisit", 0, {
                                "WARC-Record-ID": fields.get("warc-record-id"),
                                "WARC-Target-URI": fields.get("warc-target-uri"),
                                "WARC-Payload-Digest": fields.get("warc-payload-digest"),
                                "WARC-Payload-Length": len(content),
                                "WARC-Refers-To": f"<urn:page:{refers[position]}>",
                                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                            })[: -len(HEADER_END)]
                            content = b""
                        squeeze = zlib.compressobj(LEVEL, wbits=GZIP)
                        member = squeeze.compress(head + HEADER_END + content + b"\r\n\r\n") + squeeze.flush()
                        out.write(member)
                        lines.append(json.dumps({"offset": offset, "length": len(member)}))
                        offset += len(member)
                with _open(path + ".index", write=True) as out:
                    out.write("\n".join(lines).encode())
                yield pd.DataFrame([(path, path + ".index", len(lines))], columns=["archive", "index", "records"])

    return _one_each(archives).mapInPandas(rewrite, "archive string, index string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of indexed archives: record_id, url, record_type, refers_to,
    payload (null for revisits), payload_bytes and payload_digest."""
    fields = ["record_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]

    def number(urn: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, index in zip(batch["archive"], batch["index"], strict=True):
                with _open(index) as source:
                    places = [json.loads(line) for line in source.read().splitlines()]
                rows, held = [], 0
                with _open(archive) as source:
                    for place in places:
                        source.seek(place["offset"])
                        record = zlib.decompress(source.read(place["length"]), wbits=GZIP)
                        end = record.index(HEADER_END)
                        head, payload = parse_header(record[:end]), record[end + 4 : -4]
                        if head["warc-type"] == "revisit":
                            size, payload = int(head["warc-payload-length"]), None
                            digest = head["warc-payload-digest"].removeprefix("sha1:")
                        else:
                            size, digest = len(payload), payload_digest(payload)
                        rows.append((
                            number(head.get("warc-record-id")), head.get("warc-target-uri"), head["warc-type"],
                            number(head.get("warc-refers-to")), payload, size, digest,
                        ))
                        held += len(record)
                        if held > CHUNK:
                            yield _frame(rows, fields)
                            rows, held = [], 0
                yield _frame(rows, fields)

    return _one_each(archives.select("archive", "index")).mapInPandas(
        read,
        "record_id long, url string, record_type string, refers_to long, payload binary,"
        " payload_bytes long, payload_digest string",
    )


def _one_each(archives: DataFrame) -> DataFrame:
    """Deal archives out one to a task: their rows are small, the files behind them are not."""
    return archives.repartition(max(1, archives.count()))


def _frame(rows: list[tuple], fields: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=fields)
    return frame.astype({"record_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})


def archive_records(records: DataFrame, folder: str) -> DataFrame:
    """Archive ``records(record_id, url, payload)`` under ``folder`` and return the list
    of finished archives for ``read_archives``.

    Of records with equal payloads the one with the smallest record_id keeps the
    payload.  An empty table gives an empty list.
    """
    written = stored(write_archives(records, f"{folder}/streams"), "archive-records")
    repeats = (
        repeated_payloads(written)
        .groupBy("archive")
        .agg(F.collect_list(F.struct("position", "refers_to")).alias("repeats"))
    )
    streams = stored(written.select("archive").distinct().join(repeats, "archive", "left"), "archive-streams")
    return stored(normalise_archives(streams, f"{folder}/records"), "archives")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table and report every page as read back from the archives."""
    corpus_session(spark)
    pages = spark.read.parquet(table_path(folder, "pages")).select(
        F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload")
    )
    return read_archives(archive_records(pages, scratch_path(spark, "warc"))).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
