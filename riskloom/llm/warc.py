"""WARC archives: write pages, turn whole-file gzip streams into one gzip member per record, and read records by offset.

An archive compressed as one stream can only be read from its start. The
normaliser inflates such a file once, compresses every record as a member of
its own, and notes each member's place in a sidecar index, after which any
record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.work import qualified, written

ID = "urn:x-page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 16
FILE_BYTES = 1 << 30
GZIP = 16 + zlib.MAX_WBITS
ROW = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
       "payload binary")


def _at(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path``, a URI or a plain local path, and the path in it."""
    scheme, colon, rest = path.partition("://")
    uri = f"s3://{rest}" if colon and scheme in ("s3a", "s3n") else path  # Hadoop's names for the same store
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """A response, or a revisit of the page ``first``, whose block has the HTTP header without the payload."""
    revisit = first is not None and page_id is not None and page_id != first
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{ID}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        head |= {"WARC-Refers-To": f"<{ID}{first}>", "WARC-Profile": REVISIT}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _first_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, first): ``first`` is the smallest page_id that has the same payload."""
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("string").cast("binary"), F.lit("").cast("binary")).alias("payload"))
    digests = payloads.withColumn("sha1", F.sha1("payload"))
    # Written first, so that Spark can split a payload that very many pages share.
    firsts = written(digests.groupBy("sha1").agg(F.min("page_id").alias("first")), "first_pages")
    return digests.join(firsts, "sha1").select("page_id", "url", "payload", "first")


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for every page to archives under ``folder``, each one gzip stream; returns their (path).

    ``pages`` has page_id, url and html; a null html is an empty payload, a
    page without an id always a response. Of pages with equal payloads, those
    with the smallest id are responses and the others revisit it. A task that
    runs again writes new files, and only those of its last run are returned.
    A folder without a scheme is one of Spark's default file system.
    """
    folder = qualified(pages.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _at(folder)
        store.create_dir(base)
        paths, out, size = [], None, 0
        for batch in batches:
            for row in zip(*batch.columns):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, deflate, size = store.open_output_stream(f"{base}/{name}", compression=None), zlib.compressobj(6, wbits=GZIP), 0
                    paths.append(f"{folder}/{name}")
                record = _record(*(v.as_py() for v in row))
                out.write(deflate.compress(record))
                size += len(record)
                if size >= file_bytes:
                    out.write(deflate.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(deflate.flush())
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return written(_first_pages(pages).mapInArrow(run, "path string"), "archives")


class _Inflated:
    """The bytes of a gzip file of one or more members, inflated piece by piece; a file without any byte has no record."""

    def __init__(self, file):
        self.file, self.inflate, self.ready = file, None, bytearray()

    def _fill(self) -> bool:
        """Inflate some more; False at the end of the file, which must be that of a whole member with its checksum."""
        data = (self.inflate and self.inflate.unused_data) or self.file.read(CHUNK)
        if not data:
            if self.inflate and not self.inflate.eof:
                raise EOFError("the archive is cut off")
            return False
        if self.inflate is None or self.inflate.eof:
            self.inflate = zlib.decompressobj(GZIP)
        self.ready += self.inflate.decompress(data)
        return True

    def _more(self) -> None:
        if not self._fill():
            raise EOFError("the archive ends within a record")

    def at_end(self) -> bool:
        while not self.ready:
            if not self._fill():
                return True
        return False

    def head(self) -> bytes:
        """The next record's header with the empty line that ends it."""
        while (at := self.ready.find(b"\r\n\r\n")) < 0:
            self._more()
        return next(self.body(at + 4))

    def body(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes, in pieces."""
        while n:
            if not self.ready:
                self._more()
            piece = bytes(self.ready[:n])
            del self.ready[:n]
            n -= len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def normalize_file(source: str, target: str) -> None:
    """Rewrite one archive with a gzip member for each record, and the index ``target``.idx beside it.

    The index has a JSON line for each record: its id and type, and the
    offset and length of its member. Payloads pass through in pieces.
    """
    (store, path), (to, out_path) = _at(source), _at(target)
    with store.open_input_stream(path, compression=None) as file, \
            to.open_output_stream(out_path, compression=None) as out, \
            to.open_output_stream(f"{out_path}.idx", compression=None) as index:
        records, end = _Inflated(file), 0
        while not records.at_end():
            head = records.head()
            fields, deflate, start = _fields(head), zlib.compressobj(6, wbits=GZIP), end
            for piece in chain([head], records.body(int(fields["content-length"]) + 4), [None]):
                data = deflate.flush() if piece is None else deflate.compress(piece)
                out.write(data)
                end += len(data)
            entry = {"id": fields["warc-record-id"], "type": fields["warc-type"], "offset": start, "length": end - start}
            index.write(json.dumps(entry).encode() + b"\n")


def _dealt(files: DataFrame) -> DataFrame:
    """File names spread over tasks, a few for each."""
    return files.repartition(max(1, min(files.count(), 100_000)))


def normalize(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every archive of ``archives`` (path) into ``folder``; returns the (path) of the new files."""
    folder = qualified(archives.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _at(folder)
        store.create_dir(base)
        for batch in batches:
            done = []
            for path in batch.column(0).to_pylist():
                done.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                normalize_file(path, done[-1])
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["path"])

    return written(_dealt(archives).mapInArrow(run, "path string"), "normalized")


def read_member(file, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record of a normalised archive by its place: header fields in lower case, and the block."""
    file.seek(offset)
    data = zlib.decompress(file.read(length), GZIP)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    return fields, rest[:int(fields["content-length"])]


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix(f"<{ID}").removesuffix(">")
    return int(number) if number else None


def read_archives(archives: DataFrame) -> DataFrame:
    """A row for every record of normalised archives, found by their indexes.

    (page_id, url, payload_bytes, payload_digest, record_type, refers_to,
    payload). A revisit has no payload; its length and digest are those of
    the page it refers to. A payload that doesn't have its digest is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = _at(path)
                with store.open_input_file(name) as file, store.open_input_stream(f"{name}.idx", compression=None) as index:
                    lines = io.TextIOWrapper(index, "utf-8")
                    while entries := list(islice(lines, 256)):
                        yield _rows(file, map(json.loads, entries))

    return _dealt(archives).mapInArrow(run, ROW)


def _rows(file, entries: Iterator[dict]) -> pa.RecordBatch:
    rows = []
    for entry in entries:
        fields, block = read_member(file, entry["offset"], entry["length"])
        http, _, payload = block.partition(b"\r\n\r\n")
        size, digest = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and (size != len(payload) or digest != _digest(payload)):
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        rows.append((_page(fields["warc-record-id"]), fields["warc-target-uri"], size, digest, fields["warc-type"],
                     _page(fields.get("warc-refers-to")), None if revisit else payload))
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in ROW.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
