"""The corpus operators applied to whole tables; each query takes the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import bpe, language, main_text, neighbours, packing, quality, rules, similar, token_counts, toxicity, warc, whitening
from tillflow.session import new_run_folder
from tillflow.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of both make two runs comparable."""
    path = tokenizer_path("word_bpe_49k.json")
    tokens = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), path), path)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Lay every document's tokens into training sequences of 4096 tokens with little room left."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packing.pack(pieces)


def deduplicated_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, equal payloads only once, and report the records read back."""
    archives = new_run_folder(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Count every document's tokens and mark those that exceed a context of `limit` tokens."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row's key, by its checksum, falls into one of `folds` parts of the table."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model that has not seen a third of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 3, 1)
    model = quality.train(docs, read_table(spark, folder, "labels"), ~held_out)
    scores = quality.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to each hundredth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name every document's language with a model that has not seen a fifth of the documents."""
    docs, held_out = read_table(spark, folder, "documents").select("doc_id", "text", "lang"), in_fold("doc_id", 5, 0)
    found = language.identify(docs.select("doc_id", "text"), language.train(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and say which ones a training corpus should keep."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text", "lang"), read_table(spark, folder, "labels")
    measured = rules.measure(docs, rules.gram_ratios(docs, labels.where("quality = 1")))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's article as plain text."""
    return main_text.extract(read_table(spark, folder, "pages").select("page_id", "url", "html"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share four fifths of their five-word sequences."""
    return similar.similar_groups(read_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's first sixteen uncorrelated components."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), count=16)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a model that has not seen a third of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 3, 1)
    scores = toxicity.score(docs, toxicity.train(docs, read_table(spark, folder, "labels"), ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
