"""Runnable text jobs: each takes a session and the folder holding the landed
tables (``documents.parquet``, ``embeddings.parquet`` and so on) and returns one
row per input row or query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm import (decontaminate, fill_middle, jaccard_join, language_id, minhash_join, nearest, personal_data,
                          piece_sampling, prefix_trie, sharding, token_counts, token_files, url_rules)
from tripmill.session import run_dir, table_path

END_OF_TEXT = 2
SHARDS = 40


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return jaccard_join.near_duplicates(documents(spark, sf_dir))


def language_model(docs: DataFrame) -> language_id.Model | None:
    """A model learned from the labelled documents outside the held-out third."""
    return language_id.fit(docs.filter(~held_out()))


def held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def identify_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a third is held out of training."""
    docs = documents(spark, sf_dir)
    return language_id.predict(docs, "doc_id", language_model(docs)) \
        .select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.span_report(documents(spark, sf_dir))


def find_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    return decontaminate.contamination(documents(spark, sf_dir), spark.read.parquet(table_path(sf_dir, "benchmark")))


def sample_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document that decodes to its text."""
    return piece_sampling.encode(documents(spark, sf_dir), tokenizer_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one."""
    return nearest.top_k(spark.read.parquet(table_path(sf_dir, "embeddings")), F.col("vec_id") % 100 == 0)


def filter_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the filter list, as it stood at the time of the fetch, blocks each page."""
    return url_rules.capture_verdicts(spark.read.parquet(table_path(sf_dir, "page_captures")),
                                      spark.read.parquet(table_path(sf_dir, "url_filter_list")))


def deal_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in shards of equal row counts that follow the mix of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, sf_dir).select("doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
                                           F.crc32(text).alias("text_crc32"))
    return sharding.interleave(rows, "source", SHARDS) \
        .select("row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"), "row.source")


def store_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids as compressed files and read them back."""
    folder = run_dir(spark, "tokens")
    token_files.write_tokens(documents(spark, sf_dir), folder, tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return token_files.read_tokens(spark, folder, digest=True)


def rearrange_middles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in its fill-in-the-middle form, as digests of that and of the text
    rebuilt from it."""
    rows = fill_middle.fill_in_middle(documents(spark, sf_dir))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What conversations have in common from their first turn on: one row per distinct
    prefix, with a digest of the conversations that it is the whole of."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.join(prefix_trie.digest_members(ends), "node", "left") \
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), digest)


def group_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest id among its near copies, and whether it stays."""
    return minhash_join.near_copies(documents(spark, sf_dir))
