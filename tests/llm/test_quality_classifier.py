import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recension.llm import queries
from recension.llm.quality_classifier import (
    fit_ranker,
    sample_preference_pairs,
    train_classifier,
)
from recension.llm.quality_features import extract_quality_features
from tests.helpers import collect_dicts, create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def create_labels_df(spark, pairs):
    return create_df(
        spark,
        [{"doc_id": doc_id, "quality": label} for doc_id, label in pairs],
        "doc_id bigint, quality int",
    )


def generate_noisy_text(seed: int, noise_rate: float) -> str:
    """Generate synthetic text in which each word is corrupted with probability `noise_rate`."""
    rng = random.Random(seed)
    return " ".join(
        word + "###" * (rng.random() < noise_rate)
        for word in generate_text(seed, 200).split()
    )


def test_predicts_held_out_labels(spark, data_root):
    scores = {
        row["doc_id"]: row
        for row in collect_dicts(
            queries.quality_scores(spark, str(data_root / "sf0.01"))
        )
    }
    assert len(scores) == len(read_sample_rows(data_root, "documents", "sf0.01"))
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out_rows = [
        row
        for row in read_sample_rows(data_root, "labels", "sf0.01")
        if scores[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scores[row["doc_id"]]["predicted"] == label
                    for row in held_out_rows
                    if row["quality"] == label
                ]
            )
            > 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, data_root):
    docs, labels_df = (
        queries.read_table(spark, str(data_root / "sf0.001"), name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "quality", F.abs(F.col("quality") - queries.held_out().cast("int"))
    )
    original_scores, flipped_scores = (
        collect_sorted_rows(queries.train_production_classifier(docs, df).scores())
        for df in (labels_df, flipped_df)
    )
    assert original_scores == flipped_scores


def test_ranker_orders_unseen_texts_by_noise_rate(spark):
    docs = documents(
        spark, numbered(generate_noisy_text(seed, seed / 60) for seed in range(60))
    )
    pairs = [
        {"better": seed, "worse": seed + gap} for seed in range(60) for gap in (5, 20)
    ]
    ranker = fit_ranker(
        docs,
        create_df(
            spark, [*pairs, {"better": None, "worse": 1}], "better bigint, worse bigint"
        ),
    )
    unseen_docs = documents(
        spark, numbered(generate_noisy_text(100 + step, step / 4) for step in range(5))
    )
    strengths = [
        strength
        for _, strength in collect_sorted_rows(
            unseen_docs.select("doc_id", ranker.strength())
        )
    ]
    assert strengths == sorted(strengths, reverse=True)


def test_threshold_is_quantile_over_all_documents(spark):
    docs = documents(
        spark, numbered(generate_noisy_text(seed, seed / 100) for seed in range(100))
    )
    classifier = train_classifier(
        docs,
        create_labels_df(spark, [(0, 1), (1, 1), (98, 0), (99, 0)]),
        reject_share=0.3,
    )
    assert classifier.keep(docs).count() == pytest.approx(70, abs=1)


def test_edge_case_rows_are_scored_by_text_only(spark):
    rows = make_edge_case_rows() + [
        {"doc_id": 1000 + seed, "text": generate_noisy_text(seed, 1)}
        for seed in range(6)
    ]
    labels = [(row["doc_id"], 1) for row in rows[16:30]] + [
        (1000, 0),
        (1001, 0),
        (1001, 0),
        (1002, 0),
        (1002, 1),
    ]
    docs = documents(spark, rows)
    classifier = train_classifier(
        docs, create_labels_df(spark, [*labels, (None, 0), (1003, None), (-999, 0)])
    )
    scores = collect_dicts(classifier.scores())
    filtered_df = classifier.keep(docs)
    scores_by_id = {row["doc_id"]: row["score"] for row in scores}
    assert len(scores) == len(rows) and all(0 <= row["score"] <= 1 for row in scores)
    assert scores_by_id[rows[0]["doc_id"]] == scores_by_id[rows[1]["doc_id"]]
    assert scores_by_id[2**62] == scores_by_id[rows[20]["doc_id"]]
    assert (
        max(scores_by_id[1000 + seed] for seed in range(6))
        < 0.5
        <= min(scores_by_id[row["doc_id"]] for row in rows[30:38])
    )
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        classifier.scores().filter("predicted = 1"), "doc_id"
    )


@pytest.mark.parametrize(
    "texts, marks", [([], [(0, 1), (1, 0)]), (["a", None], []), (["a", None], [(0, 0)])]
)
def test_all_documents_pass_without_usable_training_data(spark, texts, marks):
    classifier = train_classifier(
        documents(spark, numbered(texts)), create_labels_df(spark, marks)
    )
    assert collect_sorted_rows(classifier.scores(), "score", "predicted") == [
        (0.5, 1)
    ] * len(texts)


def test_preference_pair_count_is_capped(spark):
    pairs = collect_sorted_rows(
        sample_preference_pairs(
            create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(1000)]),
            100,
        )
    )
    assert len(pairs) == 100 and all(
        better % 2 and not worse % 2 for better, worse in pairs
    )


def test_features_are_independent_of_other_rows_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a a b a a"] * 2
    batch_features = extract_quality_features(pa.array(["cut off", *texts])[1:])
    assert np.array_equal(
        batch_features,
        np.vstack([extract_quality_features(pa.array([text])) for text in texts]),
    )
    assert batch_features[-1, -4:-1] ** 2 == pytest.approx([3 / 5, 1 / 5, 2 / 5])
