"""Small helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.session import fresh_work_path

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

# White space as ASCII knows it: a word is a run of anything else.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{tables_dir}/documents.parquet")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{tables_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{tables_dir}/benchmark.parquet")


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    What follows no longer depends on how the rows were made, so a lost
    executor costs a reread instead of a recomputation, and the planner knows
    the table's true size.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def thinned(docs: DataFrame, id_col: str, rows: int) -> DataFrame:
    """About ``rows`` to twice as many rows, picked by a hash of their id; all of a smaller table.

    The choice depends on the ids alone, not on how the table is stored.
    """
    step = max(1, docs.count() // rows)
    return docs.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(step)) == 0)


def row_key() -> Column:
    """A 64-bit hash of a row's id and text.

    It tells apart different texts with one id and texts without an id; rows
    that agree in both have the same key.
    """
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")


def free_name(df: DataFrame, wish: str) -> str:
    """A column name that the table doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column, word_break: str = WORD_BREAK) -> Column:
    """The words of a text in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), word_break), "")


def window_hashes(words: Column, length: int) -> Column:
    """A 64-bit hash of every run of ``length`` words, in order.

    Hashes of two shorter runs that overlap or touch make the hash of a longer
    one, so the cost per word grows with the logarithm of the length. Texts
    with fewer words give an empty array.
    """
    def longer(run: Column, n: int) -> Column:
        if n == length:
            return run
        step = min(n, length - n)
        left = F.greatest(F.size(run) - step, F.lit(0))
        pairs = F.zip_with(F.slice(run, 1, left), F.slice(run, step + 1, left),
                           lambda a, b: F.xxhash64(a, b))
        return let(pairs, lambda r: longer(r, n + step))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda run: longer(run, 1))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a hash of their id, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_sample(labels: DataFrame, label_col: str, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled ids of either class, none of them held out.

    The ids with the smallest hashes are taken, so the choice doesn't depend on
    how the table is stored. Rows without a label are left out.
    """
    usable = labels.where(~held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label_col).cast("int").alias("label"))
    return landed(usable.where("label = 1").orderBy(F.xxhash64("doc_id")).limit(per_class).union(
        usable.where("label = 0").orderBy(F.xxhash64("doc_id")).limit(per_class)), "training_ids")
