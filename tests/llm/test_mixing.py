import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from recension.llm import queries
from recension.llm.mixing import plan_mixture
from tests.helpers import collect_dicts, create_df, get_query_plan, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows, words


def create_weights_df(spark, weights):
    rows = [{"source": name, "weight": weight} for name, weight in weights]
    return create_df(spark, rows, "source string, weight double")


def reference_production_targets(sizes):
    """Compute production targets by iteratively redistributing the excess over each cap, using exact fractions."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name)),
            cycle((5, 2, 1)),
            strict=False,
        )
    )
    targets, excess = dict.fromkeys(sizes, Fraction(0)), Fraction(3, 2) * sum(
        sizes.values()
    )
    while excess:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if targets[name] < 2 * sizes[name]
        }
        for name, weight in uncapped_weights.items():
            targets[name] += excess * weight / sum(uncapped_weights.values())
        excess = sum(max(targets[name] - 2 * sizes[name], 0) for name in sizes)
        targets = {
            name: min(target, 2 * sizes[name]) for name, target in targets.items()
        }
    return targets


def assert_production_mix(result, input_rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in input_rows:
        sizes[row["source"]] += len(words(row["text"]))
    for row in result:
        rows_by_source[row["source"]].append(row)
    assert Counter((row["doc_id"], row["size"]) for row in result) == Counter(
        (row["doc_id"], len(words(row["text"]))) for row in input_rows
    )
    for source, target in reference_production_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(float(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1
        )
        copy_counts = {row["copies"] for row in source_rows}
        assert max(copy_counts) <= min(2, min(copy_counts) + 1)
        assert all(row["taken"] == row["copies"] * row["size"] for row in source_rows)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    doc_counts = {"a": 1, "b": 3, "c": 16, "unweighted": 5}
    rows = [
        {"source": name, "text": "w " * 10}
        for name, count in doc_counts.items()
        for _ in range(count)
    ]
    docs_df = documents(
        spark, [row | {"doc_id": doc_id} for doc_id, row in enumerate(rows)]
    )
    weights_df = create_weights_df(
        spark,
        [("a", 6), ("a", 2), ("b", 1), ("c", 1), ("absent", 9), ("unweighted", None)],
    )
    mixture = plan_mixture(docs_df, weights_df, volume=1, max_epochs=3)
    assert collect_sorted_rows(mixture.sources(), "source", "target") == [
        ("a", 30),
        ("b", 90),
        ("c", 130),
        ("unweighted", 0),
    ]
    assert Counter(
        source for (source,) in collect_sorted_rows(mixture.apply(docs_df), "source")
    ) == {"a": 3, "b": 9, "c": 13}
    assert collect_sorted_rows(
        plan_mixture(docs_df, weights_df, volume=9).sources(), "target"
    ) == [(0,), (20,), (60,), (320,)]


def test_handles_edge_case_rows_and_skewed_source(spark, as_if_large):
    rng = random.Random(1)
    rows = make_edge_case_rows() + [{"doc_id": 5000, "source": "blank", "text": None}]
    rows += [
        {"doc_id": 10_000 + i, "source": "😀", "text": "w " * rng.randint(0, 60)}
        for i in range(9000)
    ]
    docs_df = documents(spark, rows)
    mixture = queries.plan_production_mixture(docs_df)
    result = collect_dicts(mixture.documents())
    mixed_df = mixture.apply(docs_df)
    assert_production_mix(result, rows)
    assert mixed_df.columns == docs_df.columns
    expected_copies = Counter(
        row["doc_id"] for row in result for _ in range(row["copies"])
    )
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(mixed_df, "doc_id"))
        == expected_copies
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = documents(
        spark, [{"doc_id": i, "source": "a", "text": "w"} for i in range(200)]
    )
    weights_df = create_weights_df(spark, [("a", 1)])
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            plan_mixture(input_df, weights_df, 0.5, seed=seed).apply(input_df), "doc_id"
        )
        for input_df, seed in ((docs_df, 1), (docs_df.repartition(7), 1), (docs_df, 2))
    )
    assert (
        baseline == repartitioned != reseeded and len(baseline) == len(reseeded) == 100
    )


@pytest.mark.parametrize("rows", [[], [{"doc_id": 1}]])
def test_mixture_is_empty_when_input_has_no_words(spark, rows):
    mixture = queries.plan_production_mixture(documents(spark, rows))
    assert collect_sorted_rows(mixture.documents(), "target", "taken") == [
        (0, 0)
    ] * len(rows)
    assert mixture.apply(documents(spark, rows)).count() == 0


def test_query_meets_targets_and_apply_does_not_shuffle_text(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_production_mix(
        collect_dicts(queries.source_mixture(spark, data_dir)),
        read_sample_rows(data_root, "documents"),
    )
    docs_df = queries.read_table(spark, data_dir, "documents")
    assert "Exchange hashpartitioning" not in get_query_plan(
        queries.plan_production_mixture(docs_df).apply(docs_df)
    )
