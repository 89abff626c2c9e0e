"""Queries that run each operator with production parameters on the ``documents`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from weirline.folders import scratch
from weirline.llm import (
    decontamination,
    licenses,
    packing,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
)
from weirline.llm.corpus import read_corpus_table, text_or_empty
from weirline.llm.expressions import normalize_whitespace
from weirline.llm.language_id import LanguageIdentifier
from weirline.llm.lm_scoring import LanguageModel
from weirline.llm.quality_classifier import QualityClassifier
from weirline.llm.tokenization import get_tokenizer_path

GOOD_SCORE_THRESHOLD = 0.7


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier, holding out 25% of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(4, 2)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    predicted = (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted")
    return (
        QualityClassifier.fit(docs, labels)
        .score(docs)
        .select("doc_id", held_out, "score", predicted)
    )


def chunk_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk ``docs``, returning each chunk with its token ``ids`` and their CRC32 checksum."""
    chunks = packing.tokenize_and_chunk(docs, get_tokenizer_path())
    return chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    return packing.assign_chunks_to_sequences(
        chunk_with_checksums(read_corpus_table(spark, data_dir)).drop("ids")
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's removed word count and a digest of the remaining text."""
    digest = sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256")
    deduplicated = substring_dedup.remove_repeated_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("document.doc_id", "n_words", "n_removed", digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and supporting evidence."""
    items = decontamination.split_items(read_corpus_table(spark, data_dir, "benchmark"))
    return decontamination.find_leaks(read_corpus_table(spark, data_dir), items).drop(
        "text_hash"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language reference, and ``kept`` flag."""
    return quality_rules.assess_quality(read_corpus_table(spark, data_dir))


def shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shuffled shards and return a manifest of the written rows."""
    shards = sharding.write_shards(
        read_corpus_table(spark, data_dir), f"{scratch(spark, 'shards').path}/documents"
    )
    return shards.select("document.doc_id", "document.text", "shard", "slot").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its near-duplicate cluster."""
    components = simhash.find_near_duplicates(read_corpus_table(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, by name or by notice text."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "template_labels")).alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model and a unigram baseline, holding out 10% from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(10, 0)
    model = LanguageModel.fit(docs.filter(~held_out))
    scores = (
        model.score(docs)
        .join(model.unigram_baseline(docs), "identity")
        .select("identity.doc_id", "*")
    )
    train_tokens = lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "family")


QUERIES = (
    quality_scores,
    packed_pieces,
    removed_repeats,
    benchmark_leaks,
    quality_verdicts,
    shard_contents,
    near_duplicate_components,
    license_findings,
    language_model_scores,
    language_predictions,
)
