"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the documents that the one before it kept, read back from
Parquet, and returns those it keeps; the last returns what the token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobuy.llm import phrase_index, quality_rules, similar_documents, source_mix, token_files
from cobuy.llm.tables import stored, stored_order, table
from cobuy.workspace import run_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_rules.passing_documents(docs, "v1")


def drop_similar_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return similar_documents.one_per_group(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return phrase_index.clean_documents(docs, table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, shuffled."""
    return source_mix.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents encoded into token files in the order of the mix, and where each lies in them."""
    return token_files.encode_documents(docs, order=stored_order(docs))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("similar documents", drop_similar_documents),
    ("benchmark decontamination", drop_contaminated_documents),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs, path = table(spark, source_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, source_dir), f"{path}/{number}")
    return docs
