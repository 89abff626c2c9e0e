"""Pipeline that turns raw documents into packed training sequences.

Each stage's output is materialized to shared storage and read back by the next stage, so losing an executor never
recomputes an earlier stage. Every stage except the last preserves its input columns. See the individual operators
for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from weirline.llm import (
    decontamination,
    packing,
    quality_rules,
    simhash,
    substring_dedup,
)
from weirline.llm.corpus import Workspace, read_corpus_table, store
from weirline.llm.queries import chunk_with_checksums


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or atypical of its language."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, recompute ``n_chars`` and drop documents with no words left."""
    deduped_df = substring_dedup.remove_repeated_substrings(docs).filter(
        "n_removed < n_words"
    )
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    return deduped_df.select(
        *(
            updated_cols.get(name, col("document")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    items = decontamination.split_items(read_corpus_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, items)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, returning one row per chunk with its token ``ids``."""
    return packing.assign_chunks_to_sequences(chunk_with_checksums(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with Workspace() as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
