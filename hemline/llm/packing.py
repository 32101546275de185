"""Pack tokenized documents into training sequences with little padding.

Documents longer than a sequence are cut into full sequences and a rest. The
rests are packed by their lengths alone: a histogram of lengths is turned into
packing patterns, longest lengths first, each going to the emptiest open
sequence that still has room. Every piece then finds its sequence by its rank
among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hemline.llm.common import landed, read_documents
from hemline.llm.tokenizing import ID_BYTES, default_tokenizer, text_encoder
from hemline.llm.workers import map_batches

SEQUENCE_TOKENS = 1024
END_ID = 0

PIECE_SCHEMA = ("doc_id long, start long, length int, ids_crc32 long, doc_tokens long, "
                "task int, nth long, ids binary")


def pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
           sequence: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep_ids: bool = True) -> DataFrame:
    """Tokenize documents, add the end id and cut them into pieces.

    ``task`` and ``nth`` number the pieces of each length within a task.
    """
    end = end_id.to_bytes(ID_BYTES, "little")
    step = sequence * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            for at in range(0, len(batch), 256):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                rows = []
                for doc, data in zip(ids, encoder.encode(texts)):
                    data += end
                    for start in range(0, len(data), step):
                        piece = data[start:start + step]
                        n = len(piece) // ID_BYTES
                        rows.append((doc, start // ID_BYTES, n, zlib.crc32(piece), len(data) // ID_BYTES,
                                     task, seen[n], piece if keep_ids else None))
                        seen[n] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    return map_batches(docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))), cut, PIECE_SCHEMA)


def packing_patterns(histogram: dict[int, int], sequence: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Shortest pack first: patterns of lengths and how many sequences use each.

    Sequences with the same filling are handled as one group, so the work
    depends on the number of distinct lengths and not on that of pieces.
    """
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by tokens used
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for used in sorted(u for u in open_packs if u + length <= sequence):
            while left and open_packs[used]:
                pattern, count = open_packs[used].pop()
                taken = min(left, count)
                if taken < count:
                    open_packs[used].append((pattern, count - taken))
                open_packs[used + length].append((pattern + (length,), taken))
                left -= taken
            if not left:
                break
        # What found no room opens new sequences, several of this length in each if they fit.
        for fit in range(sequence // length, 0, -1):
            if left >= fit:
                open_packs[fit * length].append(((length,) * fit, left // fit))
                left %= fit
    return [p for packs in open_packs.values() for p in packs]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Per slot of each pattern: length, first rank, number of ranks, first sequence, offset."""
    rows, next_rank, sequence_id = [], defaultdict(int), 0
    for pattern, count in sorted(patterns, reverse=True):
        offset = 0
        for length in pattern:
            rows.append((length, next_rank[length], count, sequence_id, offset))
            next_rank[length] += count
            offset += length
        sequence_id += count
    return rows


def packed(cut: DataFrame, sequence: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its sequence and offset.

    ``cut`` is a stored table of pieces. Only the histogram, one row per
    length up to the sequence length, comes to the driver.
    """
    spark = cut.sparkSession
    per_task = landed(cut.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        places(packing_patterns(histogram, sequence)),
        "length int, first_rank long, ranks long, first_sequence long, offset long")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = (cut.join(per_task.select("length", "task", before.alias("before")), ["length", "task"])
              .withColumn("rank", F.col("before") + F.col("nth")))
    fits = ((ranked["length"] == slots["length"]) & (F.col("rank") >= F.col("first_rank"))
            & (F.col("rank") < F.col("first_rank") + F.col("ranks")))
    # The slots number at most a few per length and pattern, whatever the corpus size.
    return ranked.join(F.broadcast(slots), fits).select(
        "doc_id", "start", cut["length"].cast("long").alias("length"), "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset", "ids")


def packed_documents(docs: DataFrame, tokenizer: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Pack all documents; null texts count as empty and hold just the end id.

    One row per piece: its document, place in the document, place in the
    packed sequences and, with ``keep_ids``, the ids as little-endian unsigned
    32-bit integers. Rows that share a document id are packed separately.
    """
    return packed(landed(pieces(docs, tokenizer or default_tokenizer(), keep_ids=keep_ids), "pieces"))


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in sequences of 1024 tokens."""
    return packed_documents(read_documents(spark, tables_dir), keep_ids=False).drop("ids")
