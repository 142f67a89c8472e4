"""Queries that run the training-data operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and `pages` (page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recension.llm.bpe import BpeCodec, compile_codec
from recension.llm.mixing import Mixture, assign_round_robin_weights, plan_mixture
from recension.llm.pii import bootstrap_tagger
from recension.llm.pii_patterns import PATTERN_KINDS
from recension.llm.quality_classifier import QualityClassifier, train_classifier
from recension.llm.quality_rules import apply_quality_rules
from recension.llm.simhash import find_near_duplicates
from recension.llm.token_store import TokenStore
from recension.llm.tokenizing import LibraryTokenizer, get_tokenizer_path
from recension.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from recension.plans.scratch import new_scratch_location
from recension.plans.sizes import create_local_df

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_production_classifier(
    docs: DataFrame, labels: DataFrame
) -> QualityClassifier:
    return train_classifier(docs, labels.filter(~held_out()))


def plan_production_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture 1.5 times the size of the corpus, with at most two epochs per source."""
    return plan_mixture(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), volume=1.5, max_epochs=2
    )


def compile_production_codec(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> BpeCodec:
    return compile_codec(docs, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, RULE_SCHEMA),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether its label was held out."""
    classifier = train_production_classifier(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return classifier.scores().select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "strength"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition and perplexity metrics, and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def token_store_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store in the shared scratch directory, then read it back and summarise each document."""
    tokenizer = LibraryTokenizer.load(
        spark, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), by_word=True
    )
    docs = read_table(spark, data_dir, "documents")
    store = TokenStore.write(
        docs, str(new_scratch_location(spark)), tokenizer, END_OF_DOCUMENT
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return plan_production_mixture(read_table(spark, data_dir, "documents")).documents()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id",
        compile_production_codec(docs, tokenizer_dir).round_trip().alias("trip"),
    ).selectExpr(
        "doc_id",
        "octet_length(trip.ids) DIV 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the regex matches alone."""
    docs = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return (
        bootstrap_tagger(docs)
        .find(docs)
        .select(
            "doc_id",
            *map(count_matches, PATTERN_KINDS),
            F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
            format_spans(F.col("spans")).alias("spans"),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest document id in its connected component of near-duplicates."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).components()
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
