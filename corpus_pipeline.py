"""The training corpus from raw documents, stage by stage.

Toxic documents go, one of each group of near duplicates stays, benchmark
passages are cut out, the sources are mixed to their weights, and what is left
is written as token files.  Each stage works on all that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import apportion, decontaminate, queries, severity, token_files, vantage_trees
from quarry.llm.common import stored
from quarry.session import work_dir
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the labelled ones, does not reject."""
    return severity.clean_texts(docs, severity.fit_severity(docs, read_table(spark, tables_dir, "labels")))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` of each row, as ids may repeat or be missing; written, so that the numbers stay."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates one row: the first with the smallest id, or without an id if none has one."""
    rows = with_row_keys(docs)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    found = vantage_trees.near_duplicates(rows.select(key.alias("key"), "text"), id_col="key")
    gone = found.where(F.col("key") != F.col("component_id")).select("key._row")
    return rows.join(gone, "_row", "left_anti").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark."""
    rows = with_row_keys(docs)
    hits = decontaminate.benchmark_hits(rows, read_table(spark, tables_dir, "benchmark"), id_col="_row")
    left = decontaminate.without_hits(rows, hits, id_col="_row").select(docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return apportion.mixed_documents(docs, apportion.mix_sources(docs, queries.MIX_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's place in the token files, with a checksum of its ids."""
    path = work_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, queries.tokenizer_path(), queries.END_ID)
    return queries.token_digest(token_files.read_token_files(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
