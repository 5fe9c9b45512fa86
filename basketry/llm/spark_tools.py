"""Helpers that several corpus operators share: size-checked joins and components."""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import checkpoint_root

#: Rows of a few fixed-width columns that may be broadcast (some tens of MB).
BROADCAST_ROWS = 400_000
#: Texts that Python gets at once, and their bytes.
BATCH_ROWS, BATCH_BYTES = 500, 4 << 20


def ready(spark: SparkSession) -> None:
    """Make sure ``checkpoint()`` has the shared folder the session names."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder: its lineage is cut there."""
    ready(df.sparkSession)
    return df.checkpoint()


def join_checked(large: DataFrame, small: DataFrame, on, how: str = "inner", rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only if it has at most ``rows`` rows.

    ``small`` should be materialised (``saved``) and hold fixed-width columns, so
    that its row count bounds its bytes.  A larger one is joined by a shuffle.
    """
    fits = small.limit(rows + 1).count() <= rows
    return large.join(F.broadcast(small) if fits else small, on, how)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): one row (node, root) per node.

    ``root`` is the component's smallest node.  Large-star and small-star steps
    alternate until nothing changes, each a grouped minimum and a join, so no
    neighbourhood is ever gathered in one place.  The number of steps grows with
    the logarithm of the longest path.  An empty table gives an empty table.
    """
    links = saved(_pointing_down(edges))
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _pointing_down(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(_pointing_down(small.union(lowest.select("a", F.col("m").alias("b")))))
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(hash(a, b))")).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return saved(links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots))


def _pointing_down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand over at most ``BATCH_ROWS`` rows and some ``BATCH_BYTES`` at a time.

    The usual 10,000 rows are made for short rows.  With long texts such a batch takes some 100 MB in
    every task, in the JVM and in Python.  The settings stay lowered for the session.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers live on after their tasks and share the executor's memory with its JVM, so what
    one task has freed should not stay reserved in them.
    """
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError, OSError):  # other C libraries do this by themselves
        ctypes.CDLL(None).malloc_trim(0)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches: as Python objects, texts take far more room than in a batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def keep_texts(
    docs: DataFrame, column: str, decide: Callable[[list[str | None]], list[bool]], release: Callable[[], None] | None = None
) -> DataFrame:
    """Rows of ``docs`` for whose text ``decide`` says true, with all their columns.

    ``decide`` gets a batch of texts (null where null) and answers each.  Rows are judged
    one by one, so repeated ids, extra columns and empty tables need no special care.
    ``release`` frees what ``decide`` keeps in memory, at the end of each task.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield batch.filter(pa.array(decide(batch.column(column).to_pylist()), pa.bool_()))
        if release:
            release()
        give_back_memory()

    small_batches(docs.sparkSession)
    return docs.mapInArrow(kept, docs.schema)
