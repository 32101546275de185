"""Exact near-duplicate groups by a set similarity join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. The universe of shingles is cut into segments, more of them for
larger sets, so that two linked sets must agree on some whole segment. Texts
are therefore compared only if they share a segment's content:

* Sets fall into size bands; a band fixes the number of segments. A set whose
  partners may be in the next band is indexed there, too.
* If two sets differ in at most D shingles, at most D segments differ. Each set
  indexes only its D + 1 fullest segments; as their order depends on a segment's
  content alone, linked sets always have one in common.
* For very small sets it costs less to index one-deletion neighbourhoods: a
  segment and everything it becomes by losing one shingle. Then segments may
  differ in one shingle, and fewer, larger segments do.

Candidates are verified on the full sets, so no link is lost and none is wrong.

Copies of one text would all meet each other. Each set is therefore first
compared with one central partner. After that, only sets that are still in
different components are paired, and only if a parity sketch can't rule them out.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hemline.llm.common import free_name, landed, read_documents, row_key
from hemline.llm.workers import map_batches

BAND_GROWTH = 1.5
SHARED_CHANCE = 0.22       # assumed chance that overlapping but unlinked texts share a shingle
OVERLAPPING = 100_000      # assumed number of such texts times their size: short texts are many

SKETCH_WORDS = 16
SKETCH = [f"sketch_{i}" for i in range(SKETCH_WORDS)]

PORTION_ROWS = 500         # texts that are worked on together in a task; must stay under 512
PORTION_BYTES = 4 << 20
SIZE_LIMIT = 1023          # larger segments count as equally full

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX_2 = np.uint64(0xBF58476D1CE4E5B9)
BYTE_BASE = 0xD6E8FEB86659FD93


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * MIX_2
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 1 to n of an odd number and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.full(n, base, np.uint64)) for base in (BYTE_BASE, pow(BYTE_BASE, -1, 1 << 64)))


POWERS = powers(1 << 16)
BREAKS = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * MIX)  # a number for every byte, A-Z like a-z
LETTERS[65:91] = LETTERS[97:123]


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial of its bytes, taken from sums over the whole text."""
    data = np.frombuffer(f" {text or ''} ".encode("utf-8", "replace"), np.uint8)
    edges = np.flatnonzero(np.diff(BREAKS[data]))
    before, last = edges[::2], edges[1::2]
    power, inverse = POWERS if len(data) <= len(POWERS[0]) else powers(len(data))
    sums = LETTERS[data]
    sums *= power[:len(data)]
    np.cumsum(sums, out=sums)
    return mixed((sums[last] - sums[before]) * inverse[before])


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``length`` words.

    Case of A-Z doesn't count. A text with fewer words is one shingle, one
    without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    runs = np.full(len(hashes) - length + 1, length, np.uint64)
    for k in range(length):
        runs = runs * MIX + hashes[k:len(hashes) - length + 1 + k]
    runs = np.sort(mixed(runs))
    return runs[np.append(True, runs[1:] != runs[:-1])]


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with few rows and, single long texts aside, few bytes in its second column."""
    if not len(batch):
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    portion = np.cumsum(sizes, dtype=np.int64) // PORTION_BYTES + np.arange(len(batch)) // PORTION_ROWS
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def list_column(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Lists of the given sizes, cut from ``values`` one after the other."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values.view(np.int64)))


class SegmentIndex:
    """Signatures of shingle sets for one similarity threshold, in percent."""

    def __init__(self, percent: int):
        self.percent = percent

    def max_difference(self, size: int | np.ndarray) -> int | np.ndarray:
        """Most shingles by which a linked set can differ from one of this size."""
        return size * (100 - self.percent) // self.percent

    @functools.cached_property
    def band_starts(self) -> list[int]:
        starts = [1]
        while starts[-1] < 1 << 40:
            starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_GROWTH)))
        return starts

    @functools.lru_cache(maxsize=1000)
    def plan(self, band: int) -> tuple[int, bool]:
        """Number of segments of a band and whether they are indexed with one deletion.

        The cost of a way is its number of signatures plus the unlinked texts
        that they are expected to bring up.
        """
        top = self.band_starts[band + 1] - 1
        differ = self.max_difference(top)

        def cost(signatures: float, size: float) -> float:
            return signatures * (1 + OVERLAPPING / top * SHARED_CHANCE ** size)

        whole, loose = differ + 1, differ // 2 + 1
        if cost(top + loose, top / loose - 1) < cost(whole, top / whole):
            return loose, True
        return whole, False

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of several sets, given and returned end to end, and their number per set.

        At most ``PORTION_ROWS`` sets. Each is indexed in its own band and, if a
        larger set of the next band may be linked with it, in that one.
        """
        differ = self.max_difference(sizes)
        bands = np.searchsorted(self.band_starts, sizes, "right") - 1
        starts = np.array(self.band_starts)
        used = np.flatnonzero(differ > 0)  # without a difference only an equal set can link
        again = used[sizes[used] * 100 // self.percent >= starts[bands[used] + 1]]
        owner, band = np.append(used, again), np.append(bands[used], bands[again] + 1)
        if not len(owner):
            return np.empty(0, np.uint64), np.zeros(len(sizes), np.int64)
        segments, one_deletion = (np.array(column) for column in zip(*map(self.plan, band.tolist())))

        # Every indexed set has its segments side by side in one long row of cells.
        size, first = sizes[owner], np.cumsum(segments) - segments
        skipped = (np.cumsum(sizes) - sizes)[owner] - (np.cumsum(size) - size)
        member = shingles[np.arange(size.sum()) + np.repeat(skipped, size)]
        cell = np.repeat(first, size) + (member % np.repeat(segments.astype(np.uint64), size)).astype(np.int64)
        content = mixed(member * MIX)
        sums = np.zeros(segments.sum(), np.uint64)  # a segment's content is the sum of its shingles' hashes
        np.add.at(sums, cell, content)
        holder = np.repeat(np.arange(len(owner)), segments)
        labels = (np.arange(len(sums)) - first[holder] + (band[holder] << 32)).astype(np.uint64)
        named = segment_name(sums, labels)

        # The fullest segments of a set have its smallest ranks: set, emptiness, content.
        emptiness = SIZE_LIMIT - np.minimum(np.bincount(cell, minlength=len(sums)), SIZE_LIMIT)
        rank = ((holder << 54) + (emptiness << 44)).astype(np.uint64) + (named >> np.uint64(20))
        last = np.sort(rank)[first + np.minimum(differ[owner], segments - 1)]
        chosen = (rank <= last[holder]) | one_deletion[holder]
        loose = np.repeat(one_deletion, size)
        shorter = segment_name(sums[cell[loose]] - content[loose], labels[cell[loose]])

        of = np.append(owner[holder[chosen]], np.repeat(owner, size)[loose]).astype(np.int16)
        return (np.append(named[chosen], shorter)[np.argsort(of, kind="stable")],
                np.bincount(of, minlength=len(sizes)))


def segment_name(content: np.ndarray, label: np.ndarray) -> np.ndarray:
    return mixed((content ^ mixed(label * MIX)) * MIX)


def indexed(docs: DataFrame, id_col: str, text_col: str, length: int, percent: int) -> DataFrame:
    """Per document: size and key of its shingle set, and its signatures."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = SegmentIndex(percent)
        for part in (part for batch in batches for part in portions(batch)):
            sets = [shingle_set(text.as_py(), length) for text in part.column(1)]
            keys = [int.from_bytes(xxhash.xxh3_64_digest(s.tobytes()), "big", signed=True) if len(s) else None
                    for s in sets]
            sizes = np.array([len(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 list_column(*segments.signatures(np.concatenate(sets), sizes))],
                names=["doc_id", "n_shingles", "set_key", "signatures"])

    return map_batches(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col)), index,
        "doc_id long, n_shingles long, set_key long, signatures array<long>")


def meeting_sets(index: DataFrame) -> DataFrame:
    """Signatures that two or more different sets have, one row per set and signature."""
    sets = without_repeats(index.where(F.col("set_key").isNotNull()).select("set_key", "signatures"), "set_key")
    return several(sets.select("set_key", F.explode("signatures").alias("signature")), "signature", "set_key")


def several(rows: DataFrame, group: str, value: str) -> DataFrame:
    """The rows of groups with two or more different values."""
    every = Window.partitionBy(group)
    return (rows.withColumn("_low", F.min(value).over(every)).withColumn("_high", F.max(value).over(every))
            .where("_low <> _high").drop("_low", "_high"))


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (columns a and b).

    Each round hangs the neighbours of a node on the smallest of them, first
    the larger ones, then the smaller ones, until all hang on their component's
    smallest node. Every round is written out, so lineage stays short.
    """
    def hung(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("b", "a"))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = edges.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = landed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        edges = landed(hung(hung(edges, True), False), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("set_key"), F.col("b").alias("component"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("b_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - F.col("shared")
    return (pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * union).select("a", "b"))


def full_sets(texts: DataFrame, length: int) -> DataFrame:
    """Shingles and parity sketch of each text, by set_key.

    A sketch has a bit per cell of shingles: whether their number is odd. Two
    sets differ in at least as many shingles as their sketches do in bits.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in portions(batch)):
            sets = [shingle_set(text.as_py(), length) for text in part.column(1)]
            sizes, shingles, cells = np.array([len(s) for s in sets]), np.concatenate(sets), 64 * SKETCH_WORDS
            cell = np.repeat(np.arange(len(sets)) * cells, sizes) + (shingles % np.uint64(cells)).astype(np.int64)
            odd = (np.bincount(cell, minlength=len(sets) * cells) & 1).astype(np.uint8)
            sketches = np.packbits(odd.reshape(len(sets), cells), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), list_column(shingles, sizes),
                 *(pa.array(column) for column in sketches.T)],
                names=["set_key", "size", "shingles", *SKETCH])

    return map_batches(
        texts.select("set_key", "text"), build,
        "set_key long, size long, shingles array<long>, " + ", ".join(f"{c} long" for c in SKETCH))


def central_pairs(meeting: DataFrame) -> DataFrame:
    """Each set with the most connected set that it meets, if that isn't itself."""
    weighed = meeting.join(meeting.groupBy("set_key").agg(F.count(F.lit(1)).alias("weight")), "set_key")
    centre = weighed.groupBy("signature").agg(F.max(F.struct("weight", "set_key")).alias("centre"))
    return (meeting.join(centre, "signature").groupBy("set_key").agg(F.max("centre").alias("centre"))
            .select(F.col("set_key").alias("a"), F.col("centre.set_key").alias("b")).where("a <> b"))


def unsettled_pairs(meeting: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs that meet, are in different components and may still be similar."""
    labelled = meeting.join(found, "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    left = several(labelled, "signature", "component").join(sets.drop("shingles"), "set_key")
    right = left.select("signature", *(F.col(c).alias(f"r_{c}") for c in left.columns if c != "signature"))
    both = F.col("size") + F.col("r_size")
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"r_{c}"))) for c in SKETCH), F.lit(0))
    possible = ((F.col("set_key") < F.col("r_set_key")) & (F.col("component") != F.col("r_component"))
                & (100 * F.least("size", "r_size") >= percent * F.greatest("size", "r_size"))
                & (differ * (100 + percent) <= both * (100 - percent)))
    right = right.withColumnRenamed("signature", "r_signature")
    return left.join(right, (F.col("signature") == F.col("r_signature")) & possible).select(
        F.col("set_key").alias("a"), F.col("r_set_key").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 5, percent: int = 80) -> DataFrame:
    """Size of every document's shingle set and its component under similarity links.

    A component is named by its smallest document id. Documents with equal sets
    are linked; null texts and texts without words have no shingles and link
    with nothing. Ids must not be null; rows that share an id are one component.
    """
    index = landed(indexed(docs, id_col, text_col, length, percent), "segment_index")
    meeting = landed(meeting_sets(index), "meeting_sets")
    copies = landed(index.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id")), "set_copies")
    needed = copies.join(meeting.select("set_key").distinct(), "set_key", "left_semi")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(needed, "doc_id")
    sets = landed(full_sets(texts, length), "full_sets")

    links = landed(verified(central_pairs(meeting), sets, percent), "central_links")
    found = landed(components(links), "central_components")
    rest = landed(unsettled_pairs(meeting, sets, found, percent), "unsettled_pairs")
    links = links.union(verified(rest, sets, percent))
    found = components(links)

    named = copies.join(found, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = named.join(smallest, "component").select("set_key", "component_id")
    return index.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_repeats(rows: DataFrame, key: str) -> DataFrame:
    """One row of every key. Only rows whose key is repeated are shuffled with their texts."""
    repeated = landed(rows.groupBy(key).count().where("count > 1").select(key), "repeated_rows")
    if repeated.isEmpty():
        return rows
    return rows.join(repeated, key, "left_anti").unionByName(
        rows.join(repeated, key, "left_semi").dropDuplicates([key]))


def without_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group, all columns unchanged.

    Of rows with the same id and text, one stays. Different texts that share an
    id, and texts without an id, are judged one by one. The row with the
    smallest hash of id and text represents its group.
    """
    row = free_name(docs, "_row")
    once = without_repeats(docs.withColumn(row, row_key()), row)
    groups = near_duplicate_groups(once, row, length=length, percent=percent)
    copies = landed(groups.where("component_id <> doc_id").select(F.col("doc_id").alias(row)), "near_copies")
    return once.join(copies, row, "left_anti").select(*(f"`{c}`" for c in docs.columns))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicate_groups(read_documents(spark, tables_dir), length=4, percent=85)
