"""What a corpus is made of, before and after its pipeline."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.spark_tools import in_slices
from basketry.llm.token_counts import encode, encoding_of


def with_token_counts(docs: DataFrame, ranks: bytes, text_column: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the tokens of a text column in place of the text; null and empty texts have 0."""
    kept = [f for f in docs.schema.fieldNames() if f != text_column]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(ranks)
        for batch in in_slices(batches):
            counts = [len(encode(encoding, text or "")) for text in batch.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(counts, pa.int64())], [*kept, name])

    schema = docs.select(*kept).withColumn(name, F.lit(0).cast("bigint")).schema
    return docs.mapInArrow(count, schema)


def corpus_mixture(documents: DataFrame, kept: DataFrame, ranks: bytes) -> DataFrame:
    """Documents, characters and tokens per source and language in a corpus, and in what is kept of it.

    ``documents`` has doc_id, text, lang and source; ``kept`` names the documents that stay by doc_id,
    with their texts unchanged.  Output: source, lang (each value by itself, null too), and
    documents, characters and tokens, each ``_before`` and ``_after``.  Each text is encoded once.
    """
    sized = documents.select("doc_id", "source", "lang", "text", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("characters"))
    ids = kept.select("doc_id").distinct().withColumn("stays", F.lit(1))
    counted = with_token_counts(sized, ranks, name="tokens").withColumn("documents", F.lit(1)).join(ids, "doc_id", "left")
    names = ("documents", "characters", "tokens")
    before = [F.sum(name).alias(f"{name}_before") for name in names]
    after = [F.coalesce(F.sum(F.col(name) * F.col("stays")), F.lit(0)).alias(f"{name}_after") for name in names]
    return counted.groupBy("source", "lang").agg(*before, *after)
