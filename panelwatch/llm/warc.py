"""Web archives in WARC form: a writer, and a reader that recovers from damage.

The writer stores each page as one record in a gzip member of its own. Of pages
with equal payloads, the one with the smallest id is stored in full and the
others as *revisit* records that refer to it.

The reader checks every record: the compressed data, the version line, the
declared length and the digest. After a failed check it searches for the next
place that starts a valid record (a gzip member, or a version line in archives
that are not compressed), goes on from there, and reports the bytes in between
as a gap instead of giving up on the rest of the file. A gzip member may hold
several records; after a failed check the search goes on in its content.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.llm.texts import stored, table
from panelwatch.session import shared_dir

#: Payloads shorter than this are always stored in full.
MIN_SHARED_BYTES = 100
GZIP_LEVEL = 4
GZIP_START, PLAIN_START = b"\x1f\x8b\x08", b"WARC/1."
NEXT_RECORD = re.compile(re.escape(GZIP_START) + b"|" + re.escape(PLAIN_START))
LENGTH = re.compile(rb"\r\ncontent-length:\s*([0-9]+)\s*\r\n", re.I)
#: Where a record's header ends, or the next record starts in its place.
HEADER_END = re.compile(b"\r\n(\r\n|" + re.escape(PLAIN_START) + b")")
READ_BYTES = 1 << 20
#: Deflated bytes grow by this factor at most. A record that claims to be longer than what is left of its file can hold is damaged.
MOST_INFLATION = 1032
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Entry(NamedTuple):
    """A record, or a gap if ``problem`` says what was wrong with the bytes from ``start`` to ``end``.

    Of several entries in one gzip member, the last has the member's bytes and the others none.
    """

    start: int
    end: int
    headers: dict[str, str]
    block: bytes
    problem: str | None = None


class DamagedRecord(ValueError):
    pass


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, and the folder's path there."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def record(headers: dict[str, str], block: bytes) -> bytes:
    """A record as a gzip member of its own."""
    lines = headers | {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines.items()) + "\r\n"
    packer = zlib.compressobj(GZIP_LEVEL, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int, url: str | None, date: str, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """The record of a page; a revisit keeps the response's header but not its payload."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "urn:unknown"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return record(headers, http.encode() + (payload or b""))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) as archives below ``folder``; returns their ``archive`` names.

    Each task attempt writes a file of its own, and only those of successful
    attempts are returned, so lost executors and repeated tasks leave no
    record twice in the result. A null page is an empty one, and repeated rows
    each have a record. Of equal pages, those with the smallest id are
    responses; one without an id is a response and is read back without it.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).cast("long").alias("size"), F.sha2(payload, 256).alias("digest"))
    first = pages.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    copy = F.col("page_id") > F.col("first_id")
    told = pages.join(first, "digest", "left").select(
        "page_id", "url", F.when(copy, None).otherwise(F.col("html")).alias("html"), "size", "digest", F.when(copy, F.col("first_id")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    system.create_dir(path)
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                html = row["html"]
                out.write(page_record(row["page_id"], row["url"], date, None if html is None else html.encode(), row["size"], row["digest"], row["refers_to"]))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])

    return stored(told.mapInArrow(write, "archive string"), "archives")


def parse_record(content: bytes) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and whole length of the record that ``content`` starts with."""
    head, found, _ = content.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    if not found or not head.startswith(PLAIN_START):
        raise DamagedRecord("no version line or header end")
    if not headers.get("content-length", "").isdecimal():
        raise DamagedRecord("no length")
    start = len(head) + 4
    end = start + int(headers["content-length"])
    if content[end : end + 4] != b"\r\n\r\n":
        raise DamagedRecord("wrong length")
    block = content[start:end]
    kind, _, digest = headers.get("warc-block-digest", "").partition(":")
    if kind == "sha256" and hashlib.sha256(block).hexdigest() != digest:
        raise DamagedRecord("wrong digest")
    return headers, block, end + 4


def _unpacked(file: pa.NativeFile, at: int, size: int) -> Iterator[tuple[bytes, int | None, zlib.error | None]]:
    """The content of the gzip member at ``at`` in pieces; the last comes with the member's end, or with the error that it ran into."""
    unpacker, position = zlib.decompressobj(31), at
    while not unpacker.eof:
        if position >= size:
            yield b"", None, zlib.error("cut off")
            return
        piece = file.read_at(min(READ_BYTES, size - position), position)
        position += len(piece)
        while piece and not unpacker.eof:
            before = unpacker.copy()
            try:
                content = unpacker.decompress(piece, READ_BYTES)
            except zlib.error as error:
                yield _until_damage(before, piece), None, error
                return
            piece = unpacker.unconsumed_tail
            yield content, position - len(unpacker.unused_data) if unpacker.eof else None, None


def _until_damage(unpacker, piece: bytes) -> bytes:
    """What a damaged piece gives before the damage."""
    content = bytearray()
    try:
        for i in range(len(piece)):
            content += unpacker.decompress(piece[i : i + 1])
    except zlib.error:
        pass
    return bytes(content)


def _take_records(content: bytearray, last: bool, most: int) -> Iterator[tuple[dict[str, str], bytes] | DamagedRecord]:
    """Take all complete records off the front of ``content``; after a failed check, go on at the next version line.

    A record of more than ``most`` bytes is not waited for.
    """
    at = 0
    while at < len(content):
        head_end = content.find(b"\r\n\r\n", at)
        length = LENGTH.search(content, at, head_end + 2) if head_end >= 0 else None
        end = head_end + 8 + int(length[1]) if length else len(content) if head_end < 0 else head_end + 4
        started = PLAIN_START.startswith(content[at : at + len(PLAIN_START)])
        if not last and started and (head_end < 0 or len(content) < end <= at + most):
            break
        try:
            headers, block, size = parse_record(bytes(content[at:end]))
        except DamagedRecord as error:
            yield error
            following = content.find(PLAIN_START, at + 1)
            at = following if following >= 0 else len(content) if last else max(at + 1, len(content) - len(PLAIN_START) + 1)
        else:
            yield headers, block
            at += size
    del content[:at]


def _read_member(file: pa.NativeFile, at: int, size: int) -> Iterator[Entry]:
    """The records in the gzip member at ``at`` and the gaps between them; raises an error if it is damaged or holds no record."""
    content, held, problem = bytearray(), None, None
    for piece, end, error in _unpacked(file, at, size):
        content += piece
        for taken in _take_records(content, end is not None or error is not None, MOST_INFLATION * (size - at)):
            if isinstance(taken, DamagedRecord):
                problem = problem or str(taken)
            elif error is None or taken[0].get("warc-block-digest", "").startswith("sha256:"):  # else nothing vouches for it
                if held:
                    yield held
                if problem:
                    yield Entry(at, at, {}, b"", problem)
                held, problem = Entry(at, at, *taken), None
        if error is not None:
            if held:
                yield held
            raise error
    if held is None:
        raise DamagedRecord(problem or "no record")
    if problem:
        yield held
        held = Entry(at, at, {}, b"", problem)
    yield held._replace(end=end)


def _read_plain(file: pa.NativeFile, at: int, size: int) -> Entry:
    """The uncompressed record at ``at``."""
    head = file.read_at(min(READ_BYTES, size - at), at)
    while at + len(head) < size and not HEADER_END.search(head):
        head += file.read_at(min(len(head), size - at - len(head)), at + len(head))
    length = LENGTH.search(head.partition(b"\r\n\r\n")[0] + b"\r\n")
    needed = head.find(b"\r\n\r\n") + 8 + (int(length[1]) if length else 0)
    if needed > size - at:
        raise DamagedRecord("wrong length")
    headers, block, length = parse_record(head if needed <= len(head) else file.read_at(needed, at))
    return Entry(at, at + length, headers, block)


def _next_start(file: pa.NativeFile, at: int, size: int) -> int:
    """The next place from ``at`` on that looks like the start of a record."""
    overlap = len(PLAIN_START) - 1
    while at < size:
        piece = file.read_at(min(READ_BYTES, size - at), at)
        found = NEXT_RECORD.search(piece)
        if found:
            return at + found.start()
        if at + len(piece) >= size:
            break
        at += len(piece) - overlap
    return size


def read_archive(file: pa.NativeFile) -> Iterator[Entry]:
    """All records of an archive that can be read, and the gaps between them, in order."""
    size, at = file.size(), 0
    lost_from, problem = None, ""
    while at < size:
        try:
            start = file.read_at(min(len(PLAIN_START), size - at), at)
            if start.startswith(GZIP_START):
                entries = _read_member(file, at, size)
            elif start == PLAIN_START:
                entries = iter([_read_plain(file, at, size)])
            else:
                raise DamagedRecord("no record starts here")
            for entry in entries:
                if lost_from is not None:
                    yield Entry(lost_from, at, {}, b"", problem)
                    lost_from = None
                yield entry
                at = entry.end
        except (DamagedRecord, zlib.error) as error:
            if lost_from is None:
                lost_from, problem = at, str(error)
            at = _next_start(file, at + 1, size)
    if lost_from is not None:
        yield Entry(lost_from, size, {}, b"", problem)


def _page_number(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?[0-9]+)>", record_id or "")
    return int(found[1]) if found else None


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read archives back, one row per record or gap.

    Columns: ``archive``, ``start`` and ``end`` (bytes), ``problem`` (null for
    records), ``record_type``, ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest`` (computed anew for responses, as declared for revisits),
    ``refers_to`` and ``payload``. Each archive is read by a task of its own;
    ``archives`` is read twice and should be stored.
    """
    fields = [
        ("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string()), ("record_type", pa.string()),
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ]

    def rows(name: str, file: pa.NativeFile) -> Iterator[dict]:
        for e in read_archive(file):
            row = {"archive": name, "start": e.start, "end": e.end, "problem": e.problem}
            if e.problem is None:
                http, _, payload = e.block.partition(b"\r\n\r\n")
                kind, length = e.headers.get("warc-type"), re.search(rb"(?i)content-length:\s*([0-9]+)", http)
                full = kind == "response"
                row |= {
                    "record_type": kind,
                    "page_id": _page_number(e.headers.get("warc-record-id")),
                    "url": e.headers.get("warc-target-uri"),
                    "payload_bytes": len(payload) if full else int(length[1]) if length else None,
                    "payload_digest": hashlib.sha256(payload).hexdigest() if full else e.headers.get("warc-payload-digest", "").removeprefix("sha256:"),
                    "refers_to": _page_number(e.headers.get("warc-refers-to")),
                    "payload": payload if full else None,
                }
            yield row

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name in batch["archive"].to_pylist():
                with system.open_input_file(f"{path}/{name}") as file:
                    held, size = [], 0
                    for row in rows(name, file):
                        held.append(row)
                        size += len(row.get("payload") or b"")
                        if size > READ_BYTES or len(held) >= 10_000:
                            yield pa.RecordBatch.from_pylist(held, schema=pa.schema(fields))
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema=pa.schema(fields))

    return archives.repartition(max(1, archives.count())).mapInArrow(
        read,
        "archive string, start long, end long, problem string, record_type string, page_id long, url string,"
        " payload_bytes long, payload_digest string, refers_to long, payload binary",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored pages and return what the archives say about each."""
    folder = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    archives = write_archives(table(spark, data_dir, "pages"), folder)
    read = read_archives(archives, folder).where("problem is null")
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
