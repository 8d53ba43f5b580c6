"""Shared helpers for document tables, which have ``doc_id`` and ``text`` columns.

Ids may be duplicated or null. A document is keyed by its id and a digest of its text, so duplicate
rows count as one document, while rows with the same id but different text are distinct.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: long, digest: long>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Return the document join key. It is a struct, so joins on it also match null ids."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("digest")).cast(KEY_TYPE)


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc, text)``: each row's :func:`document_key` and its text (empty if null)."""
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` whose names are not in ``excluded``, ignoring case."""
    excluded_lower = {name.lower() for name in excluded}
    remaining = [name for name in df.columns if name.lower() not in excluded_lower]
    return [F.col("`" + name.replace("`", "``") + "`") for name in remaining]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    Expanding it with a generator prevents a downstream filter from evaluating the struct again.
    """
    fields = F.inline(F.array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the ``doc`` column of ``excluded_df``."""
    key_col = _temp_column_name()
    keyed_df = docs.withColumn(key_col, document_key())
    return keyed_df.join(
        excluded_df.select(F.col("doc").alias(key_col)), key_col, "left_anti"
    ).drop(key_col)


def select_distinct_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by key and keep rows whose key is in ``keys_df``'s ``doc`` column."""
    key_col = _temp_column_name()
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    row_number_col = _temp_column_name()
    deduped_df = docs.withColumn(key_col, document_key()).withColumn(
        row_number_col, row_number
    )
    deduped_df = deduped_df.filter(F.col(row_number_col) == 1)
    return deduped_df.join(
        keys_df.select(F.col("doc").alias(key_col)), key_col, "left_semi"
    ).drop(key_col, row_number_col)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().int}"
