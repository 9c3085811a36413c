"""Web archives in ZIP packages: write pages as WARC records and read them without extraction.

A package written here holds ``archive/data.warc.gz``, where every record is a gzip member of its
own, and ``indexes/index.cdxj``, one line per record with its place. Both are stored uncompressed
in the ZIP file, so a record can be read by its byte range.

The reader takes any package of this kind: it finds all stored archives (``.warc``, ``.warc.gz``) and
indexes (``.cdx``, ``.cdxj``, also gzipped) from the ZIP directory at the end of the file, in its classic
and 64-bit forms. Indexes only tell where an archive can be cut for reading in parallel, so
records that they leave out are read too; an archive without an index is read by one task, record by record.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import Workspace, open_store, spread

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
MIN_REVISIT_BYTES = 100
CHUNK_BYTES = 4 << 20
PIECE_BYTES = 64 << 10
_RECORD_ID = "urn:starmart:page:"
_DATE, _INDEX_DATE = "2024-01-01T00:00:00Z", "20240101000000"


class Member(NamedTuple):
    """A stored file inside a ZIP package: its name and where its bytes lie."""
    name: str
    start: int
    size: int


def stored_members(file: BinaryIO, size: int) -> list[Member]:
    """Uncompressed members of a ZIP file of ``size`` bytes, from its central directory."""
    tail = min(size, 22 + 0xFFFF + 20)
    file.seek(size - tail)
    end = file.read(tail)
    at = end.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no ZIP directory")
    length, start = struct.unpack_from("<2I", end, at + 12)
    if at >= 20 and end[at - 20:at - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", end, at - 12)[0])
        length, start = struct.unpack_from("<2Q", file.read(56), 40)
    file.seek(start)
    directory, at, found = file.read(length), 0, []
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<2I3H", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode("utf-8", "replace")
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # 64-bit values stand here for those that are full in the 32-bit fields
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n:]
        if method == 0:
            found.append((name, offset, packed))
        at += 46 + n_name + n_extra + n_comment
    members = []
    for name, offset, packed in found:
        file.seek(offset + 26)
        n_name, n_extra = struct.unpack("<2H", file.read(4))
        members.append(Member(name, offset + 30 + n_name + n_extra, packed))
    return members


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, and so the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_RECORD_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {_DATE}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_RECORD_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, lines, at = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
        store, where = open_store(name)
        with store.open_output_stream(where) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                for batch in batches:
                    columns = [batch.column(0), batch.column(1), batch.column(2).cast(pa.binary()), *batch.columns[3:]]
                    for row in zip(*(c.to_pylist() for c in columns)):
                        page_id, url, payload, digest, refers_to = row
                        packer = zlib.compressobj(1, wbits=31)
                        packed = packer.compress(_record(page_id, url, payload or b"", digest, refers_to)) + packer.flush()
                        archive.write(packed)
                        place = {"offset": str(at), "length": str(len(packed)), "filename": ARCHIVE.rpartition("/")[2]}
                        lines.append(f"{quote(url or '', safe=':/?')} {_INDEX_DATE} {json.dumps(place)}\n")
                        at += len(packed)
            package.writestr(INDEX, "".join(lines))
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(lines)], pa.int64())], ["file", "n_records"])
    return run


def write_archives(pages: DataFrame, space: Workspace) -> DataFrame:
    """Write pages (page_id, url, html) as packages; lists file and n_records.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest page_id is a
    full response and the others are revisits of it. Pages without an id are always responses.
    If one page_id has several payloads, a revisit's digest tells which response it refers to.
    """
    store, where = open_store(f"{space.path}/archives")
    store.create_dir(where)
    pages = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    large = pages.where((F.octet_length("html") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull())
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (large.select("page_id", "digest").join(first, "digest").where("page_id <> refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    return space.save(pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "digest", "refers_to")
                      .mapInArrow(_write(f"{space.path}/archives"), "file string, n_records long"), "packages")


def _record_offsets(file: BinaryIO, members: list[Member]) -> dict[str, list[int]]:
    """Where indexed records start, by the name of their archive ('' if the index names none)."""
    found: dict[str, list[int]] = {}
    for m in members:
        if re.search(r"\.cdxj?(\.gz)?$", m.name):
            file.seek(m.start)
            index = file.read(m.size)
            for line in (gzip.decompress(index) if m.name.endswith(".gz") else index).splitlines():
                fields = json.loads(line[line.index(b"{"):]) if b"{" in line else {}
                if "offset" in fields:
                    found.setdefault(posixpath.basename(fields.get("filename", "")), []).append(int(fields["offset"]))
    return found


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of whole records, of about ``CHUNK_BYTES`` each, in all archives of the packages."""
    for batch in batches:
        for name in batch.column(0).to_pylist():
            store, where = open_store(name)
            with store.open_input_file(where) as file:
                members = stored_members(file, file.size())
                offsets = _record_offsets(file, members)
            archives = [m for m in members if re.search(r"\.warc(\.gz)?$", m.name)]
            for m in archives:
                cuts = [0]
                unnamed = offsets.get("", []) if len(archives) == 1 else []
                for offset in sorted(offsets.get(posixpath.basename(m.name), unnamed)):
                    if offset - cuts[-1] >= CHUNK_BYTES:
                        cuts.append(offset)
                rows = [(name, m.start + a, m.start + b, m.name.endswith(".gz")) for a, b in zip(cuts, [*cuts[1:], m.size])]
                yield pa.RecordBatch.from_pylist([dict(zip(("file", "start", "stop", "packed"), r)) for r in rows])


def _unpacked(file: BinaryIO, stop: int) -> Iterator[bytes]:
    """Contents of the gzip members up to ``stop``; small pieces are read, as the rest of one is copied per member."""
    piece, member, parts = b"", zlib.decompressobj(wbits=31), []
    while piece or (piece := file.read(min(PIECE_BYTES, stop - file.tell()))):
        parts.append(member.decompress(piece))
        piece = member.unused_data
        if member.eof:
            yield b"".join(parts)
            member, parts = zlib.decompressobj(wbits=31), []
    if any(parts):
        raise ValueError("an archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is no field."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _records(file: BinaryIO, stop: int, packed: bool) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record up to ``stop``."""
    if packed:
        for data in _unpacked(file, stop):
            at = 0
            while (cut := data.find(b"\r\n\r\n", at)) >= 0:
                fields = _fields(data[at:cut])
                at = cut + 4 + int(fields["content-length"])
                yield fields, data[cut + 4:at]
                at += 4
        return
    at = file.tell()
    while at < stop:
        head = b""
        while b"\r\n\r\n" not in head:
            more = file.read(min(PIECE_BYTES, stop - file.tell()))
            if not more:
                raise ValueError("an archive ends within a record")
            head += more
        cut = head.index(b"\r\n\r\n")
        fields = _fields(head[:cut])
        file.seek(at + cut + 4)
        yield fields, file.read(int(fields["content-length"]))
        at = file.tell() + 4
        file.seek(at)


def read_record(fields: dict[str, str], block: bytes) -> dict:
    """A record's ids, type, address and payload (without HTTP header); a wrong SHA-256 digest is an error."""
    kind, payload, length = fields["warc-type"], block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = _fields(http).get("content-length")
    digest = fields.get("warc-payload-digest")
    if kind == "revisit":
        payload = None
    else:
        length, found = len(payload), f"sha256:{hashlib.sha256(payload).hexdigest()}"
        if digest and digest.startswith("sha256:") and digest != found:
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        digest = found
    ids = {name: fields[f].strip("<>") if f in fields else None
           for name, f in (("record_id", "warc-record-id"), ("refers_to", "warc-refers-to"))}
    return {**ids, "record_type": kind, "target_uri": fields.get("warc-target-uri"), "payload": payload,
            "payload_bytes": None if length is None else int(length), "payload_digest": digest}


_COLUMNS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                      ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("payload", pa.binary())])


def _read(payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start, stop, packed in zip(*(c.to_pylist() for c in batch.columns)):
                store, where = open_store(name)
                with store.open_input_file(where) as file:
                    file.seek(start)
                    rows, held = [], 0
                    for record in _records(file, stop, packed):
                        row = read_record(*record)
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        held += len(row["payload"] or b"") + 500
                        if held >= CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _COLUMNS)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _COLUMNS)
    return run


def read_archives(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``packages`` (column file), of any type.

    Returns record_id, record_type, target_uri, refers_to, payload_bytes, payload_digest and payload.
    A revisit has no payload; its length and digest are those that it states. Other digests are
    'sha256:' and hex digits, taken anew. Without ``payloads`` that column is left NULL.
    """
    ranges = packages.select("file").mapInArrow(_locate, "file string, start long, stop long, packed boolean")
    return spread(ranges, "file", "start").mapInArrow(
        _read(payloads), "record_id string, record_type string, target_uri string, refers_to string, "
        "payload_bytes long, payload_digest string, payload binary")


def round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html; null html: empty) as archives and list what they hold."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    records = read_archives(write_archives(pages, Workspace(pages.sparkSession, "archives")), payloads=False)
    page, target = (F.substring_index(c, ":", -1).try_cast("long") for c in ("record_id", "refers_to"))
    return records.select(page.alias("page_id"), "payload_bytes",
                          F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
                          target.alias("refers_to"))
