"""Turn raw documents into packed training sequences in five stages, each materialized as Parquet.

The first four stages preserve all input columns regardless of name, and empty input produces empty output. The quality
filter drops null or empty text. Deduplication keeps one row among exact duplicates or rows sharing an id, and drops
rows with a null id. A null source is treated as a separate source. Only the packing stage splits very long texts.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.corpus import read_documents, split_words
from millrace.llm.mixing import get_sampled_documents
from millrace.llm.packing import pack_chunks, assemble_sequences
from millrace.llm.quality import drop_low_quality
from millrace.llm.secret_scan import redact_secrets
from millrace.llm.simhash import drop_near_duplicates
from millrace.session import build_session
from millrace.storage.scratch import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder without dropping any documents."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents in training order. A document sampled twice appears twice with the same id."""
    return get_sampled_documents(jobs.training_draws(docs, F.size(split_words("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the sampled documents and assign each chunk, with its ids, a position in a training sequence."""
    return pack_chunks(jobs.training_pieces(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output for the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences as Parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
