"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of Parquet tables, and processes the full
output of the previous stage. Every stage except the last preserves the columns of `documents`.

    spark-submit corpus_pipeline.py --tables /data/tables --warehouse /data/corpus
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recension.llm.pii import bootstrap_tagger
from recension.llm.queries import (
    train_production_classifier,
    compile_production_codec,
    plan_production_mixture,
    read_table,
)
from recension.llm.simhash import find_near_duplicates
from recension.plans.scratch import stored
from recension.sources.filesystem import Location
from recension.sources.warehouse import Warehouse

_SOURCE_NOTE = "corpus_tables"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Keep them all unless their labels include both classes."""
    return train_production_classifier(docs, read_table(spark, sf_dir, "labels")).keep(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the lowest id. Null and blank texts form one cluster."""
    return find_near_duplicates(docs).keep_one(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null text stays null."""
    return (
        bootstrap_tagger(docs)
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each document appears at most twice and keeps its original id."""
    return plan_production_mixture(docs).apply(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mixture, returning `doc_id`, `n_tokens` and `ids`. Null text yields no tokens."""
    return compile_production_codec(docs).encode_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def publish(warehouse: Warehouse, sf_dir: str) -> DataFrame:
    """Run the pipeline like `run`, publishing each stage's output as a table named after the stage.

    Each stage is published atomically, and a rerun resumes after the last completed stage. The input tables must not
    change between runs. Raises `ValueError` if the warehouse was initialized from a different source directory.
    """
    spark = warehouse.spark
    source_path = Location(warehouse.spark, sf_dir).absolute()
    if (
        recorded_path := warehouse.latest().notes.get(_SOURCE_NOTE, source_path)
    ) != source_path:
        raise ValueError(f"{warehouse.root} holds the corpus of {recorded_path}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in warehouse.latest():
            with warehouse.publishing() as transaction:
                transaction.notes[_SOURCE_NOTE] = source_path
                transaction.replace(name, stage(spark, docs, sf_dir))
        docs = warehouse.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Publish any pending stages, then print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder for the results of the stages"
    )
    args = parser.parse_args(argv)
    warehouse = Warehouse(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.warehouse
    )
    publish(warehouse, args.tables)
    warehouse_version = warehouse.latest()
    for name, _ in STAGES:
        print(
            name,
            warehouse_version.read(name).count(),
            *warehouse_version.folders(name),
            sep="\t",
        )


if __name__ == "__main__":
    main()
