"""From raw documents to training sequences: filter, keep one text of each kind, pack.

Each stage takes the documents its predecessor kept and the folder of the tables, and its result is
written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import language, packing, rules, similar
from tillflow.llm.common import stored
from tillflow.llm.queries import tokenizer_path
from tillflow.sources.tables import read_table

#: A text whose best language scores less is like none of them.
LEAST_LANGUAGE_SCORE = 0.15


def whole_rows(docs: DataFrame) -> DataFrame:
    """(_row, text): every column within one, so that none clashes with what an operator adds."""
    return docs.select(F.struct("*").alias("_row"), "text")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of fifty words or more that neither repeat themselves nor read like junk."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1")
    return rules.measure(whole_rows(docs), rules.gram_ratios(docs, trusted)).where("kept").select("_row.*")


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus's own labels name."""
    found = language.identify(whole_rows(docs), language.train(docs, F.lit(True)))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("_row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id; repeated rows once."""
    firsts = similar.similar_groups(docs).where("doc_id = component_id or doc_id is null").select(F.col("doc_id").alias("first")).distinct()
    return docs.join(firsts, docs["doc_id"].eqNullSafe(firsts["first"]), "left_semi").dropDuplicates()


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens with their place in a training sequence."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json")))


STAGES = [("quality rules", quality_rules), ("language ID", language_id), ("near duplicates", near_duplicates), ("best-fit packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`: the pieces of the texts kept, packed."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
