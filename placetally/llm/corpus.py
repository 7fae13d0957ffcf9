"""Helpers for reading corpus tables and joining findings back to their source documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.plans.joins import join_sparse
from placetally.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``embeddings`` table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )


def select_texts_with_id(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id."""
    return docs_df.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), valid_text()
    )


def row_key() -> Column:
    """Build a composite ``row_key`` that handles null or duplicate ids and avoids skew from duplicate texts."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("row_key")


def join_findings(
    docs_df: DataFrame, findings_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join at most one row of ``findings_df`` to each document on ``row_key``.

    With few findings, no text is shuffled. With more, only the matching documents and a few others are shuffled.
    """
    return join_sparse(docs_df, findings_df, ["row_key"], how)


def merge_spans(spans: Column) -> Column:
    """Sort an array of (``start``, ``end``) spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        current = acc["current"]
        with_extended_span = acc.withField(
            "current.end", F.greatest(current["end"], span["end"])
        )
        with_new_span = F.struct(
            F.array_append(acc["closed"], current).alias("closed"),
            span.alias("current"),
        )
        return F.when(span["start"] <= current["end"], with_extended_span).otherwise(
            with_new_span
        )

    def finish(acc: Column) -> Column:
        return F.array_compact(F.array_append(acc["closed"], acc["current"]))

    null_span = F.lit(None).cast("struct<start: int, end: int>")
    initial_acc = F.struct(
        F.array(null_span).alias("closed"), null_span.alias("current")
    )
    return F.aggregate(F.sort_array(spans), initial_acc, merge_span, finish)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
