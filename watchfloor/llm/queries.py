"""Queries that apply each operator to a full table in a Parquet directory, replacing large outputs with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from watchfloor.llm.bpe import BytePairCodec, encode_and_decode
from watchfloor.llm.decontamination import find_contamination
from watchfloor.llm.jaccard import jaccard_join
from watchfloor.llm.neighbours import build_index, search_index
from watchfloor.llm.packing import DocumentTokenizer, pack_documents
from watchfloor.llm.paragraph_dedup import remove_duplicate_passages
from watchfloor.llm.quality_classifier import MIN_SCORE, quality_score, train_quality
from watchfloor.llm.quality_rules import compute_quality_metrics
from watchfloor.llm.suffix_dedup import find_repeated_spans, remove_repeated_spans
from watchfloor.llm.toxicity import toxicity_score, train_toxicity
from watchfloor.llm.training import is_held_out


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, sf_dir: str, label_col: str) -> DataFrame:
    """Read one label column as ``(doc_id, label)``, excluding the held-out fold."""
    return (
        read_table(spark, sf_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def load_byte_pair_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual byte-level vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return BytePairCodec.from_ranks(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
        )
    )


def load_word_tokenizer(tokenizer_dir: str | None = None) -> DocumentTokenizer:
    """Load the lowercase vocabulary with end-of-word markers from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return DocumentTokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        2,
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and a checksum of its token IDs."""
    return pack_documents(
        read_table(spark, sf_dir, "documents"), load_word_tokenizer()
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return encode_and_decode(
        read_table(spark, sf_dir, "documents"), load_byte_pair_codec()
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its connected component of exact and near duplicates."""
    joined = jaccard_join(read_table(spark, sf_dir, "documents"))
    return joined.documents.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on labels outside the held-out fold."""
    docs = read_table(spark, sf_dir, "documents")
    return _predict_labels(
        docs,
        toxicity_score(
            train_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
        ),
        0.5,
    )


def deduplicated_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen paragraphs and passages from each document and report how much was removed."""
    deduplicated = remove_duplicate_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), report="cut"
    )
    return deduplicated.selectExpr(
        "doc_id", "cut.*", "cut.n_spans > 0 AS has_repeats", "text"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality, training on labels outside the held-out fold."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    return _predict_labels(docs, quality_score(spark, model), MIN_SCORE)


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts and compression ratio, and whether it passes the quality rules."""
    metrics = read_table(spark, sf_dir, "documents").select(
        "doc_id", compute_quality_metrics().alias("measures")
    )
    return metrics.select("doc_id", "measures.*")


def deduplicated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    docs = read_table(spark, sf_dir, "documents")
    return remove_repeated_spans(docs, find_repeated_spans(docs)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(cardinality(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every vector whose ID is a multiple of 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20, relaxation=1.25
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the IDs of the matching items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(cardinality(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
