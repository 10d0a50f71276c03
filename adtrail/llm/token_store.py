"""Token ids of documents in seekable zstandard files.

A file is a sequence of independent zstandard frames, one for each document,
then a skippable frame with the documents' ids, then a seek table in
zstandard's public seekable format: compressed size, plain size and checksum of
every frame.  Any zstandard tool can unpack a file to the ids of its documents
in order; :func:`read_documents` unpacks only the frames asked for.

Documents are laid out in ascending doc_id order over the files.  Every task
writes a file under a name of its own and reports it in its result rows, which
Spark stores as a manifest.  A file of a failed or repeated attempt is never in
the manifest, so lost executors leave no half or doubled data behind.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.texts import documents, slices
from adtrail.llm.tokens import END_ID, encoder, tokenizer_path
from adtrail.session import ship_package, work_path, written

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of zstandard's seekable format
HAS_CHECKSUMS = 0x80
NO_ID = -(2**63)  # stands for a NULL doc_id
FILE_BYTES = 128 * 2**20
LEVEL = 3
MANIFEST = "position int, part int, path string, documents bigint, tokens bigint"


def _open(path: str):
    """The file system of ``path`` (a URI or a local path) and the path on it."""
    return fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes one file; ``close`` adds the document ids and the seek table."""

    def __init__(self, path: str):
        system, at = _open(path)
        system.create_dir(at.rsplit("/", 1)[0], recursive=True)
        self.out = system.open_output_stream(at, compression=None)
        self.path, self.sizes, self.ids, self.tokens, self.written = path, [], [], 0, 0
        self.packer = zstandard.ZstdCompressor(level=LEVEL)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.out.write(frame)
        self.sizes.append((len(frame), len(ids), _checksum(ids)))
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.tokens += len(ids) // 4
        self.written += len(frame)

    def close(self) -> None:
        ids = np.array(self.ids, dtype="<i8").tobytes()
        table = np.array(self.sizes, dtype="<u4").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE - 1, len(ids)) + ids)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table)
        self.out.write(struct.pack("<IBI", len(self.sizes), HAS_CHECKSUMS, SEEKABLE))
        self.out.close()


def read_documents(path: str, wanted: Iterable[int | None] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, ids before it in the file, its ids as bytes) for the ``wanted`` documents, or for all.

    Only the frames of wanted documents are read and unpacked.  A damaged
    frame raises ``ValueError``.
    """
    system, at = _open(path)
    chosen = None if wanted is None else set(wanted)
    with system.open_input_file(at) as source:
        end = source.size()
        count, _, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table_at = end - 9 - 12 * count
        sizes = np.frombuffer(source.read_at(12 * count, table_at), dtype="<u4").reshape(-1, 3)
        ids = np.frombuffer(source.read_at(8 * count, table_at - 8 - 8 * count), dtype="<i8")
        unpacker = zstandard.ZstdDecompressor()
        frame_at = start = 0
        for doc_id, (packed, plain, checksum) in zip(ids.tolist(), sizes.tolist()):
            own = None if doc_id == NO_ID else doc_id
            if chosen is None or own in chosen:
                data = unpacker.decompress(source.read_at(packed, frame_at), max_output_size=plain)
                if _checksum(data) != checksum:
                    raise ValueError(f"{path}: document {own} is damaged")
                yield own, start, data
            frame_at += packed
            start += plain // 4


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every text of ``docs`` and write its ids below ``folder``; returns the manifest.

    ``folder`` is shared storage.  The manifest has one row per file: its
    place in the order, path, documents and tokens.  A NULL or empty text has
    the end id alone, a NULL doc_id comes first, and repeated rows are all
    written, ordered by their text.  Other columns play no part.
    """
    path = tokenizer or tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position, end = TaskContext.get().partitionId(), END_ID.to_bytes(4, "little")
        files: list[FrameWriter] = []
        for batch in slices(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(path).encode(batch.column(1).to_pylist())):
                if not files or files[-1].written > FILE_BYTES:
                    if files:
                        files[-1].close()
                    files.append(FrameWriter(f"{folder}/{position:06d}-{len(files):04d}-{uuid.uuid4().hex}.zst"))
                files[-1].add(doc_id, ids + end)
        if files:
            files[-1].close()
        rows = [(position, part, f.path, len(f.ids), f.tokens) for part, f in enumerate(files)]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(zip(*rows), [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()])],
                names=["position", "part", "path", "documents", "tokens"],
            )

    spark = docs.sparkSession
    ship_package(spark)
    order = [F.col("doc_id"), F.xxhash64("text")]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    ordered = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    return written(ordered.mapInArrow(run, MANIFEST), "token-files")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in the files of ``manifest``; ``start``: ids of all documents before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for doc_id, start, ids in read_documents(path):
                    rows.append((doc_id, base + start, ids))
                    if len(rows) == 1000:
                        yield _id_rows(rows)
                        rows = []
                yield _id_rows(rows)

    ship_package(manifest.sparkSession)
    # One row per file: small enough to sum up in one task.
    earlier = Window.orderBy("position", "part").rowsBetween(Window.unboundedPreceding, -1)
    based = manifest.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    spread = based.repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def _id_rows(rows: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    kinds = [pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds)], names=["doc_id", "start", "ids"])


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents, read the files back and describe each document's ids."""
    stored = read_token_files(write_token_files(documents(spark, tables_dir), work_path(spark, "token-store")))
    return stored.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
