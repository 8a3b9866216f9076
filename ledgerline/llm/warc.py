"""Web pages as WARC records in seekable Zstandard bundles.

Each record is a Zstandard frame of its own, so it can be read alone, while any tool still reads
the file as one stream. The file ends in a skippable frame with the size of each frame (the
public seekable format). The table that the job returns maps each page to its file and frame.

A payload that occurs more than once is stored once. The other records of it are revisits, which
refer to the record that holds it.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.files import create_file, open_file
from ledgerline.sources.sinks import cut_lineage, scratch_path

TABLE_FRAME = 0x184D2A5E
TABLE_END = 0x8F92EAB1
RECORD_ID = "<urn:page:{}>"


def write_archives(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
    folder: str | None = None,
) -> DataFrame:
    """Write one record for each row and return the index: id_col, file, offset, frame and folder.

    Of records with equal payloads of least_bytes bytes or more, that with the smallest id is a
    response and the others are revisits of it; if rows repeat that id, the first of them by URL
    and place in the table is the response. Shorter payloads are always responses. A null payload
    or URL counts as empty. Null ids count as larger than all others and are kept as null. date
    goes into each record's header, as pages have none. Other columns are ignored. An empty table
    gives an empty index. folder must be shared by the cluster; by default a new one is taken in
    the session's work folder.
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "row": F.monotonically_increasing_id()})
    rank = F.struct(F.col("id").isNull().alias("none"), "id", "url", "row")
    groups = rows.where(F.length("payload") >= least_bytes).groupBy("digest")
    shared = groups.agg(F.count("*").alias("copies"), F.min(rank).alias("first")).where("copies > 1")
    records = rows.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first.row") != F.col("row"), F.struct("first.id", "first.url"))
    )
    records = records.select("id", "url", "digest", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), F.length("payload").alias("size"), "refers_to")
    index = records.mapInArrow(_write(folder, date), "id long, file string, offset long, frame long")
    return cut_lineage(index, "archive-index").select(F.col("id").alias(id_col), "file", "offset", "frame", F.lit(folder).alias("folder"))


def read_archives(index: DataFrame) -> DataFrame:
    """Read every record of the archives that an index names.

    Returns record_id, url, record_type, payload_digest (SHA-256 in lower-case hex) and
    payload_bytes, both of the full payload, refers_to (record id or null) and payload (null for
    revisits).
    """
    files = index.select("folder", "file").distinct()
    return files.repartition(max(1, files.count())).mapInArrow(
        _read,
        "record_id string, url string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload binary",
    )


def page_id(record_id: str):
    """The page id (long) in a column of record ids; null stays null."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def record(id_: int | None, url: str, date: str, digest: str, size: int, payload: bytes | None, refers_to: dict | None) -> bytes:
    """One WARC/1.1 record; the payload is the whole block."""
    block = payload or b""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: {RECORD_ID.format(id_)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {_one_line(url)}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {size}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {RECORD_ID.format(refers_to['id'])}",
            f"WARC-Refers-To-Target-URI: {_one_line(refers_to['url'])}",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _one_line(url: str) -> str:
    """A URL without characters that would end its header line, percent-encoded as in any URL."""
    return url.replace("\r", "%0D").replace("\n", "%0A")


def parse_record(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": fields["WARC-Record-ID"],
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload_bytes": int(fields["X-Payload-Length"]),
        "refers_to": fields.get("WARC-Refers-To"),
        "payload": None if revisit else rest[: int(fields["Content-Length"])],
    }


def _write(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, write_content_size=True)
        out, offset, sizes = None, 0, []
        for batch in batches:
            if out is None and batch.num_rows:
                out, name = create_file(folder, f"{TaskContext.get().partitionId():06d}.warc.zst")
            offsets = []
            for row in batch.to_pylist():
                data = record(row["id"], row["url"], date, row["digest"], row["size"], row["payload"], row["refers_to"])
                frame = packer.compress(data)
                out.write(frame)
                offsets.append(offset)
                offset += len(frame)
                sizes.append((len(frame), len(data)))
            if offsets:
                frames = range(len(sizes) - len(offsets), len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([name] * len(offsets)), pa.array(offsets, pa.int64()), pa.array(frames, pa.int64())],
                    ["id", "file", "offset", "frame"],
                )
        if out is not None:
            out.write(seek_table(sizes))
            out.close()

    return write


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The footer: compressed and plain size of each frame, in a frame that other readers skip."""
    entries = b"".join(struct.pack("<II", *pair) for pair in sizes)
    return struct.pack("<II", TABLE_FRAME, len(entries) + 9) + entries + struct.pack("<IBI", len(sizes), 0, TABLE_END)


def read_seek_table(file) -> list[tuple[int, int]]:
    """Sizes of all frames of an open bundle."""
    end = file.size()
    file.seek(end - 9)
    count, _, mark = struct.unpack("<IBI", file.read(9))
    if mark != TABLE_END:
        raise ValueError("the file has no seek table")
    file.seek(end - 9 - 8 * count)
    return list(struct.iter_unpack("<II", file.read(8 * count)))


def read_record(folder: str, name: str, offset: int, frame: int) -> dict:
    """One record, by the file, offset and frame that the index has for it."""
    with open_file(folder, name) as file:
        size, plain = read_seek_table(file)[frame]
        file.seek(offset)
        return parse_record(zstandard.ZstdDecompressor().decompress(file.read(size), max_output_size=plain))


def _read(batches: Iterator[pa.RecordBatch], most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(c, pa.string()) for c in ("record_id", "url", "record_type", "payload_digest")]
        + [("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())]
    )
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        for row in batch.to_pylist():
            with open_file(row["folder"], row["file"]) as file:
                sizes = read_seek_table(file)
                file.seek(0)
                records, held = [], 0
                for size, plain in sizes:
                    records.append(parse_record(unpacker.decompress(file.read(size), max_output_size=plain)))
                    held += plain
                    if held >= most:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, held = [], 0
                if records:
                    yield pa.RecordBatch.from_pylist(records, schema)
