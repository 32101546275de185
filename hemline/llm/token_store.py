"""Token ids on disk: one small compressed frame per document.

All frames share one zstandard dictionary, which lets even short documents
compress well on their own. The store is a Parquet table of blocks. A block
holds the frames of documents with neighbouring ids, the offset index that
finds each frame, and the hash of the dictionary that its frames need.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hemline.llm.common import read_documents, thinned
from hemline.llm.tokenizing import ID_BYTES, default_tokenizer, text_encoder
from hemline.llm.workers import map_batches
from hemline.session import fresh_work_path

END_ID = 2
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_TEXTS = 400
DICTIONARY_TEXT_CHARS = 4000
BLOCK_BYTES = 4 * 1024 * 1024

BLOCK_SCHEMA = ("task int, ids_before long, dictionary_hash long, id_bytes int, doc_ids array<long>, "
                "frame_ends array<long>, n_ids array<long>, frames binary")


def narrow(ids: bytes, id_bytes: int) -> bytes:
    return ids if id_bytes == ID_BYTES else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def trained_dictionary(docs: DataFrame, tokenizer: str, id_bytes: int) -> bytes:
    """A shared dictionary from the id arrays of a few hundred texts.

    The sample is bounded by DICTIONARY_TEXTS and DICTIONARY_TEXT_CHARS. Texts
    and the places where they are cut are picked by hashes of the ids, over the
    whole table. The sample affects only how small the frames get, never what
    they hold.
    """
    room = F.greatest(F.length("text") - DICTIONARY_TEXT_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("cut")), room).cast("int") + 1
    rows = thinned(docs.where(F.length("text") > 0), "doc_id", 2 * DICTIONARY_TEXTS).select(
        F.xxhash64("doc_id").alias("h"), F.substring("text", start, F.lit(DICTIONARY_TEXT_CHARS)).alias("text")
    ).orderBy("h", "text").limit(DICTIONARY_TEXTS).collect()
    samples = [narrow(x, id_bytes) for x in text_encoder(tokenizer).encode([r["text"] for r in rows])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: use them as they are
        return b"".join(samples)[-DICTIONARY_BYTES:] or bytes(8)


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every document and write the blocks in ascending document order."""
    id_bytes = 2 if text_encoder(tokenizer).vocab_size <= 1 << 16 else ID_BYTES
    dictionary = trained_dictionary(docs, tokenizer, id_bytes)
    end, mark = end_id.to_bytes(ID_BYTES, "little"), zlib.crc32(dictionary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer), TaskContext.get().partitionId()
        frames = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        before, block = 0, Block()
        for batch in batches:
            for at in range(0, len(batch), 256):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                for doc, data in zip(ids, encoder.encode(texts)):
                    block.add(doc, frames.compress(narrow(data + end, id_bytes)), len(data) // ID_BYTES + 1)
                    if block.size >= BLOCK_BYTES:
                        yield block.row(task, before, mark, id_bytes)
                        before, block = before + sum(block.n_ids), Block()
        if block.doc_ids:
            yield block.row(task, before, mark, id_bytes)

    spark = docs.sparkSession
    in_order = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(in_order, encode, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(mark, bytearray(dictionary))], "dictionary_hash long, dictionary binary").coalesce(
        1).write.parquet(f"{path}/dictionary")


class Block:
    """Frames of neighbouring documents and where each one ends."""

    def __init__(self) -> None:
        self.doc_ids: list[int] = []
        self.ends: list[int] = []
        self.n_ids: list[int] = []
        self.frames: list[bytes] = []
        self.size = 0

    def add(self, doc_id: int, frame: bytes, n_ids: int) -> None:
        self.size += len(frame)
        self.doc_ids.append(doc_id)
        self.ends.append(self.size)
        self.n_ids.append(n_ids)
        self.frames.append(frame)

    def row(self, task: int, before: int, mark: int, id_bytes: int) -> pa.RecordBatch:
        longs = pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array([task], pa.int32()), pa.array([before], pa.int64()), pa.array([mark], pa.int64()),
             pa.array([id_bytes], pa.int32()), pa.array([self.doc_ids], longs), pa.array([self.ends], longs),
             pa.array([self.n_ids], longs), pa.array([b"".join(self.frames)], pa.binary())],
            names=[f.split()[0] for f in BLOCK_SCHEMA.split(", ")])


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: id, ids before it, number of ids, and the ids.

    ``doc_ids`` reads just those documents: only blocks that list them are
    opened, and only their frames are decompressed.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    saved = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, mark = bytes(saved["dictionary"]), saved["dictionary_hash"]
    wanted = set(doc_ids) if doc_ids is not None else None

    # One row per task that wrote the store, in document order.
    totals = blocks.select("task", F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")
                           ).groupBy("task").agg(F.sum("n").alias("n"))
    firsts = totals.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("task_start"))
    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(i).cast("long") for i in doc_ids])))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary_hash"] != mark:
                    raise ValueError("a block was written with another dictionary")
                start, begin, rows = block["task_start"] + block["ids_before"], 0, []
                for doc, end, n in zip(block["doc_ids"], block["frame_ends"], block["n_ids"]):
                    if wanted is None or doc in wanted:
                        data = frames.decompress(block["frames"][begin:end])
                        if block["id_bytes"] != ID_BYTES:
                            data = np.frombuffer(data, "<u2").astype("<u4").tobytes()
                        rows.append((doc, start, len(data) // ID_BYTES, data))
                    start, begin = start + n, end
                    if len(rows) == 256:
                        yield as_batch(rows)
                        rows = []
                if rows:
                    yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          names=["doc_id", "start", "n_tokens", "ids"])

    return map_batches(
        blocks.join(F.broadcast(firsts), "task"), decode, "doc_id long, start long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back and check-sum each."""
    path = fresh_work_path(spark, "llm", "token_store")
    write_store(read_documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
                path, default_tokenizer())
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
