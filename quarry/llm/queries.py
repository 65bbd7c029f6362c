"""Queries over the corpus tables, one for each operator: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    apportion, block_naming, decontaminate, lexical_search, main_text, merkle_manifest, quality_rules, repeats, secret_scan, severity,
    token_files, vantage_trees, zstd_language,
)
from quarry.session import work_dir
from quarry.sources.tables import read_table

END_ID = 2
MIX_WEIGHTS = (5, 2, 1)


def secrets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the strong kinds, their digest, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))
    strong = F.filter("findings", lambda f: ~f["linked"])
    spans = lambda of: F.array_join(F.transform(of, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans(strong), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file of the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the token files written from all documents, with a checksum of its ids."""
    path = work_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path(), END_ID)
    return token_digest(token_files.read_token_files(spark, path))


def token_digest(tokens: DataFrame) -> DataFrame:
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for every document, and the size of its group of equal texts."""
    return block_naming.exact_duplicates(read_table(spark, tables_dir, "documents"))


def severity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxic severity of every document, by a model fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = severity.fit_severity(docs, read_table(spark, tables_dir, "labels"))
    return severity.grade_texts(docs, model)


def in_fold(doc_id: Column, fold: int, folds: int = 3) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out of the dictionaries."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 1)
    known = zstd_language.language_dictionaries(docs.where(~held_out))
    found = zstd_language.identify_language(docs, known)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all sources takes of every document."""
    mixed = apportion.mix_sources(read_table(spark, tables_dir, "documents"), MIX_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    found = vantage_trees.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark windows in every document: words hit, and the items they come from."""
    found = decontaminate.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that the corpus repeats."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).cast("bigint")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def main_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, its blocks joined by empty lines."""
    found = main_text.extract_main_text(read_table(spark, tables_dir, "pages"), keep=("url",))
    blocks = F.transform(F.filter("blocks", lambda b: b["label"] == main_text.GOOD), lambda b: b["text"])
    text = F.array_join(blocks, "\n\n")
    return found.select("page_id", "url", text.alias("text"), F.char_length(text).cast("bigint").alias("n_chars"))


def search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item's words best."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


TOO_REPETITIVE = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document, and whether it passes all quality rules."""
    failed = F.expr(TOO_REPETITIVE)
    rows = quality_rules.judged(read_table(spark, tables_dir, "documents"), exempt=TOO_REPETITIVE)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                       (~failed & F.col("rejected_by").isNull()).alias("kept"), "rejected_by")


MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def manifest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, held against a copy in which some rows' lengths are wrong."""
    docs = read_table(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = [F.col(c) + altered.cast("int") if c == "n_chars" else F.col(c) for c in MANIFEST_FIELDS]
    found = merkle_manifest.merkle_manifest(docs, MANIFEST_FIELDS, claimed)
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
