"""Web archives packaged as ZIP files, read by ranges without extracting them.

A package holds WARC files (archive/*.warc.gz, one gzip member per record) and an index
with the place of each record (indexes/*.cdxj). All members are stored, not compressed, so a
record can be read straight from the package: the directory at the end of the file says
where members begin, and the index says which bytes hold whole records.
"""

from __future__ import annotations

import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import stored

SHORTEST_REVISIT = 100
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_type string, record_id string, target_uri string, refers_to string, declared_digest string, "
           "declared_bytes long, payload binary")
# Signatures and fixed parts of the records of a ZIP file's directory.
END, END64_PLACE, END64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02", b"PK\x03\x04"
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


# ---- Writing ----------------------------------------------------------------------------

def with_originals(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, refers_to) per page. refers_to names the page with the smallest
    page_id of those with an equal payload of at least SHORTEST_REVISIT bytes, and is null on that page.

    Null payloads count as empty. Rows that repeat the smallest page_id are all originals;
    a page without an id never is one for other pages.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.where(F.octet_length("payload") >= SHORTEST_REVISIT).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record in its own gzip member; a revisit has the HTTP head but no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = "" if page_id is None else page_id
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{name}>"),
            ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("Content-Type", "application/http;msgtype=response")]
    if url is not None:
        head.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if refers_to is None:
        block += payload
    else:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", IDENTICAL)]
    head.append(("Content-Length", str(len(block))))
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_packages(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per page into packages below `folder` (shared by all tasks); one row (path) per package.

    Each task writes a package of its own, named for the attempt, so a repeated task never
    touches another's file; only packages named in the result count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        task = TaskContext.get()
        path = f"{folder}/pages-{task.partitionId():05d}-{task.taskAttemptId()}.wacz"
        system, place = FileSystem.from_uri(path)
        system.create_dir(place.rsplit("/", 1)[0], recursive=True)
        index, offset = [], 0
        with system.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open("archive/data.warc.gz", "w", force_zip64=True) as archive:
                for batch in chain([first], batches):
                    for row in batch.to_pylist():
                        record = warc_record(**row, date=date)
                        archive.write(record)
                        index.append(f"{row['page_id']} {date} " + json.dumps(
                            {"filename": "data.warc.gz", "offset": offset, "length": len(record)}))
                        offset += len(record)
            package.writestr("indexes/index.cdxj", "\n".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    return stored(with_originals(pages).mapInArrow(write, "path string"), "packages")


# ---- Reading ----------------------------------------------------------------------------

def _read(file: BinaryIO, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Name -> (first byte, length) of the members of a ZIP file, from its directory alone.

    Sizes, places and counts that do not fit the plain directory are taken from its
    ZIP64 records. A compressed member cannot be read by ranges and raises ValueError,
    as does a file without a directory.
    """
    tail_at = max(0, size - 22 - FULL16)
    tail = _read(file, tail_at, size - tail_at)
    at = tail.rfind(END)
    if at < 0:
        raise ValueError("not a ZIP file: it has no end of directory")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if FULL16 == count or FULL32 in (length, start):
        place = _read(file, tail_at + at - 20, 20)
        if place[:4] == END64_PLACE:
            end = _read(file, struct.unpack_from("<Q", place, 8)[0], 56)
            if end[:4] != END64:
                raise ValueError("the ZIP64 end of directory is missing")
            count, length, start = struct.unpack_from("<QQQ", end, 32)
    directory, at, members = _read(file, start, length), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != ENTRY:
            raise ValueError("the ZIP directory is damaged")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, names, extras, comments = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode()
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:
            kind, long = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds those of the three numbers that are full above, in this order
                wide = iter(struct.unpack_from(f"<{long // 8}Q", extra, 4))
                full, packed, header = (next(wide) if v == FULL32 else v for v in (full, packed, header))
            extra = extra[4 + long:]
        at += 46 + names + extras + comments
        if name.endswith("/"):
            continue
        if method:
            raise ValueError(f"{name} is compressed; packages hold stored members only")
        local = _read(file, header, 30)
        if local[:4] != LOCAL:
            raise ValueError(f"{name} is not where the directory says")
        members[name] = (header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
    return members


def record_ranges(file: BinaryIO, size: int, most: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """(first byte, length) of stretches of about `most` bytes that hold whole records.

    An archive that no index lists is one stretch.
    """
    members = stored_members(file, size)
    records: dict[str, list[tuple[int, int]]] = {}
    for name, place in members.items():
        if name.startswith("indexes/") and name.endswith(".cdxj"):
            for line in _read(file, *place).decode().splitlines():
                entry = json.loads(line[line.index("{"):])
                records.setdefault(entry["filename"], []).append((int(entry["offset"]), int(entry["length"])))
    for name, (start, length) in members.items():
        if name.startswith("archive/") and length:
            begin = end = 0
            for offset, long in sorted(records.get(name.removeprefix("archive/"), [(0, length)])):
                if offset != end or end - begin >= most:
                    if end > begin:
                        yield start + begin, end - begin
                    begin = offset
                end = offset + long
            yield start + begin, end - begin


def records(data: bytes) -> Iterator[bytes]:
    """The records of consecutive gzip members."""
    while data:
        member = zlib.decompressobj(31)
        yield member.decompress(data)
        data = member.unused_data


def parse_record(record: bytes) -> tuple:
    """The values of RECORDS for one record; a header that is missing gives null."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    declared = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]).get("Content-Length")
    name = lambda key: fields[key].strip("<>") if key in fields else None
    return (fields["WARC-Type"], name("WARC-Record-ID"), fields.get("WARC-Target-URI"), name("WARC-Refers-To"),
            fields.get("WARC-Payload-Digest"), None if declared is None else int(declared),
            payload if fields["WARC-Type"] == "response" else None)


def read_packages(packages: DataFrame) -> DataFrame:
    """The records (columns as in RECORDS) of the packages whose `path` is given.

    One task looks up the stretches of a package; they are then dealt out, so that
    a single large package is read by many tasks.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, place = FileSystem.from_uri(path)
                with system.open_input_file(place) as file:
                    found = list(record_ranges(file, file.size()))
                starts, lengths = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(found), pa.string()), pa.array(starts, pa.int64()),
                                                  pa.array(lengths, pa.int64())], names=["path", "start", "length"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for row in batch.to_pylist():
                system, place = FileSystem.from_uri(row["path"])
                with system.open_input_file(place) as file:
                    found = zip(*map(parse_record, records(_read(file, row["start"], row["length"]))))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], names=names)

    ranges = packages.select("path").where("path IS NOT NULL").mapInArrow(locate, "path string, start long, length long")
    # With a stated number of partitions Spark does not join them, small as these rows are: each stands for MBs to read.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORDS)
