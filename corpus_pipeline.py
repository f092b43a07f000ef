"""Build training sequences from raw documents: two quality filters, two deduplication stages, and sequence packing.

Each stage consumes the output of the previous one, and all but the last preserve their input columns.
The first stage drops rows with null or blank text, the third drops duplicate rows, and null IDs sort last.
Empty input produces empty output. See the individual operators for edge-case handling.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from watchfloor.llm.batches import limit_arrow_batch_size
from watchfloor.llm.jaccard import drop_near_duplicates
from watchfloor.llm.packing import pack_documents
from watchfloor.llm.paragraph_dedup import remove_duplicate_passages
from watchfloor.llm.quality_classifier import filter_by_quality_score, train_quality
from watchfloor.llm.quality_rules import filter_by_quality_rules
from watchfloor.llm.queries import read_table, read_training_labels, load_word_tokenizer
from watchfloor.session import build_session, scratch_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too random, including those with null or blank text.

    Each row is evaluated independently on its full text, so duplicate rows and extra columns pass through.
    """
    return filter_by_quality_rules(limit_arrow_batch_size(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on labelled documents that passed the rules, then drop documents it scores as low quality.

    Each row is scored independently on its full text (null is treated as empty), so duplicate rows, null IDs and
    extra columns pass through. Null labels are ignored. If no labels or only positive ones remain, all rows are kept.
    """
    return filter_by_quality_score(
        docs,
        train_quality(
            limit_arrow_batch_size(docs), read_training_labels(spark, sf_dir, "quality")
        ),
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates, preserving all columns.

    Duplicate rows are reduced to one. Texts with no words are never treated as duplicates.
    """
    return drop_near_duplicates(limit_arrow_batch_size(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping the first occurrence, and recompute ``n_chars`` if present.

    All rows and columns are preserved, even if a text becomes empty. Null text stays null.
    """
    deduplicated_df = remove_duplicate_passages(limit_arrow_batch_size(docs))
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4,096-token sequences, returning each piece with its token IDs and checksum.

    All rows are packed, including duplicates and rows with null IDs. Null or empty text yields only the end token,
    long texts span multiple sequences, and extra columns are ignored.
    """
    return pack_documents(
        limit_arrow_batch_size(docs), load_word_tokenizer()
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``, with each stage reading its input from Parquet.

    Each intermediate table is deleted from shared storage once the next stage's output is written. None outlive the run.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ExitStack() as scratch_stack:
        for _, transform in cleaning_stages:
            with scratch_stack.pop_all():
                docs = scratch_stack.enter_context(scratch_tables(spark))(
                    transform(spark, docs, sf_dir)
                )
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
