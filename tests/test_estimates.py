"""Validate sketches, samples and models against exact results, brute-force references and holdout accuracy."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from math import log2

import numpy as np
import pytest

from recension import History
from recension.analysis import records, sketches
from recension.crime import CODES, REPORTS
from recension.jobs import modelling, sketching
from recension.models import clusters, odds, surprise
from recension.queries import estimates
from recension.queries.dataset import Dataset
from recension.queries.revisions import audit_sample
from recension.queries.shared_sql import (
    FIRST_AND_LAST_VERSIONS,
    REVISIONS,
    TRACKED_COLUMNS,
    VERSIONS,
    offence_class_sql,
)
from recension.queries.versions import apply_snapshot
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    create_df,
    collect_sorted_rows,
    run_sql,
)

_START = datetime(2024, 1, 1)


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, odd_data):
    return data_root / "sf0.01" if request.param == "sample" else odd_data


def _create_history(spark, reports: list[list[dict]]) -> History:
    """Build a History from one list of versions per report, with start dates one day apart."""
    versions = [
        {
            "id": report_id,
            "row_id": 100 * report_id + n,
            "start_date": _START + timedelta(days=n),
        }
        | {"deleted_flag": False}
        | version
        for report_id, report in enumerate(reports)
        for n, version in enumerate(report)
    ]
    return History(create_df(spark, versions, REPORTS.history_schema), REPORTS)


def _area_under_curve(labels: list[bool], scores: list[float]) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_distinct_estimates(spark, folder):
    exact_sql = " UNION ALL ".join(
        f"SELECT file_date, '{name}', count({name}), count(DISTINCT {name}) FROM report_snapshots GROUP BY ROLLUP (1)"
        for name in ("id", "case_number", "block", "location")
    )
    estimated = collect_sorted_rows(
        estimates.approx_distinct_profile(spark, str(folder))
    )
    for actual, expected in zip(
        estimated, collect_sorted_rows(run_sql(exact_sql, folder)), strict=True
    ):
        assert actual == (*expected[:3], pytest.approx(expected[3], rel=0.03))


def test_overlap_estimates(spark, folder):
    rows_by_date = {}
    contents_sql = f"SELECT file_date, id, {TRACKED_COLUMNS} FROM report_snapshots WHERE id IS NOT NULL"
    for file_date, *content in collect_sorted_rows(run_sql(contents_sql, folder)):
        rows_by_date.setdefault(file_date, set()).add(tuple(content))
    expected = [
        (
            a,
            b,
            len(rows_by_date[a] & rows_by_date[b])
            / len(rows_by_date[a] | rows_by_date[b]),
        )
        for a in rows_by_date
        for b in rows_by_date
        if a < b
    ]
    assert_same_rows(
        collect_sorted_rows(estimates.approx_snapshot_overlap(spark, str(folder))),
        expected,
    )


def test_overlap_of_incrementally_stored_snapshots_exceeding_sketch_capacity(
    spark, warehouse
):
    spec = REPORTS.keyed_by(["id"], ["iucr"])
    for day, (start, end) in enumerate(
        [(0, 300_000), (100_000, 400_000), (0, 30_000)], start=1
    ):
        snapshot_df = spark.range(start, end).selectExpr(
            f"DATE '2025-01-0{day}' AS file_date", "id", "'x' AS iucr"
        )
        sketches_df = sketching.store_content_sketches(warehouse, snapshot_df, spec)
    assert all(len(sketch) < 300_000 for _, sketch in collect_sorted_rows(sketches_df))
    similarities = [
        similarity
        for _, _, similarity in collect_sorted_rows(
            sketches.estimate_snapshot_overlap(sketches_df)
        )
    ]
    assert similarities == pytest.approx([0.5, 0.1, 0], abs=0.01)


def test_lag_quantiles(spark, folder):
    lag_sql = "(epoch_us(b.start_date) - epoch_us(b.orig_date)) / 86400e6"
    actual = collect_sorted_rows(
        estimates.approx_revision_lag_quantiles(spark, str(folder))
    )
    assert [row[:2] for row in actual] == [
        (name, p) for name in sorted(REPORTS.tracked) for p in (50, 90, 99)
    ]
    for name, percentile, edit_count, lag_days in actual:
        exact_sql = f"SELECT {lag_sql} FROM {REVISIONS} WHERE a.{name} <> b.{name} AND b.orig_date IS NOT NULL"
        lags = run_sql(exact_sql, folder).column(0).to_numpy()
        assert edit_count == len(lags) and np.isclose(lags, lag_days).any()
        assert (
            (lags < lag_days - 1e-9).mean() - 0.001
            <= percentile / 100
            <= (lags <= lag_days + 1e-9).mean() + 0.001
        )


def test_frequent_blocks(spark, folder):
    exact_sql = "SELECT block, count(*) FROM report_snapshots WHERE block IS NOT NULL GROUP BY block"
    counts = dict(collect_sorted_rows(run_sql(exact_sql, folder)))
    total = sum(counts.values())
    expected = [
        (block, count, total)
        for block, count in counts.items()
        if count >= 0.0045 * total
    ]
    assert (
        collect_sorted_rows(estimates.approx_frequent_blocks(spark, str(folder)))
        == expected
        != []
    )


def test_frequent_values_when_cardinality_exceeds_counters(spark):
    case_sql = "CASE WHEN id % 1000 < 333 THEN 'hot' WHEN id % 1000 < 338 THEN 'just in' WHEN id % 1000 < 341 THEN 'out'"
    df = spark.range(400_000, numPartitions=5).selectExpr(
        f"{case_sql} ELSE string(id) END AS block"
    )
    actual = dict(
        collect_sorted_rows(
            sketches.find_frequent_values(df, "block"), "block", "estimated_rows"
        )
    )
    assert actual == pytest.approx({"hot": 133_200, "just in": 2000}, abs=200)


def test_audit_sample_fills_each_stratum(spark, folder):
    strata = dict(
        collect_sorted_rows(
            run_sql(
                f"SELECT id, primary_type FROM {VERSIONS} WHERE n = versions AND n > 1",
                folder,
            )
        )
    )
    sample = collect_sorted_rows(audit_sample(spark, str(folder), size=3))
    assert len({report_id for _, _, report_id, _, _ in sample}) == len(sample)
    assert_same_rows(
        [
            (stratum, strata[report_id], draw, size, weight)
            for stratum, draw, report_id, size, weight in sample
        ],
        [
            (stratum, stratum, draw, size, size / min(size, 3))
            for stratum, size in Counter(strata.values()).items()
            for draw in range(1, min(size, 3) + 1)
        ],
    )


def test_audit_sample_is_unbiased_and_deterministic_per_seed(spark):
    history = _create_history(
        spark, [[{}] * (2 + report_id % 2) for report_id in range(2000)]
    )

    def sample_ids(source: History, seed: int) -> list[int]:
        return [
            report_id
            for _, report_id in collect_sorted_rows(
                records.draw_audit_sample(source, 400, seed), "draw", "id"
            )
        ]

    sample = sample_ids(history, seed=1)
    assert sample == sample_ids(history.derive(history.rows.repartition(7)), seed=1)
    assert 50 < len(set(sample) & set(sample_ids(history, seed=2))) < 110
    assert 160 < sum(report_id % 2 for report_id in sample) < 240
    assert 160 < sum(report_id < 1000 for report_id in sample) < 240


def test_risk_model_beats_baseline_on_holdout_and_is_persisted(
    spark, warehouse, data_root
):
    data_dir = data_root / "sf0.1"
    baseline_sql = f"""
        WITH labelled AS (
            SELECT a.id, a.primary_type, a.start_date < '2024-07-01' AS trains,
                   IF(a.start_date + INTERVAL 90 DAY <= (SELECT max(start_date) FROM report_history),
                      coalesce(b.start_date <= a.start_date + INTERVAL 90 DAY, false), NULL) AS label
            FROM {VERSIONS} a LEFT JOIN {VERSIONS} b ON b.id = a.id AND b.n = 2 WHERE a.n = 1)
        SELECT id, label, coalesce(
            (SELECT avg(label::INT) FROM labelled t WHERE trains AND t.primary_type = l.primary_type),
            (SELECT avg(label::INT) FROM labelled WHERE trains))
        FROM labelled l WHERE NOT trains"""
    baseline = collect_sorted_rows(run_sql(baseline_sql, data_dir))
    history = Dataset(spark, str(data_dir)).history()
    predictions = collect_sorted_rows(
        modelling.train_revision_risk(warehouse, history, date(2024, 7, 1))
    )
    assert [row[:2] for row in predictions] == [row[:2] for row in baseline]
    assert all(0 < probability < 1 for _, _, probability in predictions)

    auc_by_scorer = {
        scorer: _area_under_curve(
            *zip(*(row[1:] for row in rows if row[1] is not None), strict=True)
        )
        for scorer, rows in [("baseline", baseline), ("model", predictions)]
    }
    assert auc_by_scorer["model"] > auc_by_scorer["baseline"]
    reported_auc = collect_sorted_rows(
        warehouse.read(modelling.RISK_EVALUATION), "scorer", "area_under_curve"
    )
    assert dict(reported_auc) == pytest.approx(auc_by_scorer)
    unlabelled = [
        (report_id, probability)
        for report_id, label, probability in predictions
        if label is None
    ]
    assert_same_rows(
        collect_sorted_rows(modelling.score_revision_risk(warehouse, history)),
        unlabelled,
    )


def test_models_run_after_load_in_same_session(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    apply_snapshot(spark, data_dir)
    assert collect_sorted_rows(estimates.revision_risk_model(spark, data_dir))
    assert collect_sorted_rows(estimates.downgrade_odds_model(spark, data_dir))


def test_odds_ratios_match_newton_method_fit(spark, folder):
    examples = collect_sorted_rows(
        run_sql(
            f"""SELECT a.district, a.arrest IS TRUE, a.domestic IS TRUE, {offence_class_sql("b.iucr")} = 'non-index'
                FROM {FIRST_AND_LAST_VERSIONS} WHERE {offence_class_sql("a.iucr")} = 'index'""",
            folder,
        )
    )
    district_counts = Counter(
        district for district, *_ in examples if district is not None
    )
    districts = sorted(
        district_counts, key=lambda district: (-district_counts[district], district)
    )[1:]
    terms = [
        "intercept",
        "arrest",
        "domestic",
        *(f"district={district}" for district in districts),
    ]
    features = np.array(
        [
            [1, *row[1:3], *(row[0] == district for district in districts)]
            for row in examples
        ],
        float,
    )
    labels = np.array([row[3] for row in examples], float)
    weights, penalty = np.zeros(len(terms)), np.diag([0.0] + [1.0] * (len(terms) - 1))
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features + penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty @ weights
        )

    odds_ratios = (pytest.approx(ratio, rel=1e-6) for ratio in np.exp(weights))
    expected = sorted(
        zip(terms, odds_ratios, features.sum(axis=0), labels @ features, strict=True)
    )
    assert (
        collect_sorted_rows(estimates.downgrade_odds_model(spark, str(folder)))
        == expected
    )


def test_odds_are_empty_for_single_class_labels(spark):
    codes_df = create_df(spark, [{"iucr": "1", "index_code": "I"}], CODES.schema)
    assert (
        collect_sorted_rows(
            odds.compute_downgrade_odds(
                _create_history(spark, [[{"iucr": "1"}]] * 3), codes_df
            )
        )
        == []
    )


def test_beat_clusters_converge_and_are_no_worse_than_revision_rate_quartiles(
    spark, folder
):
    rates_sql = f"""
        SELECT beat, count(*), avg(revised::INT), avg(recoded::INT), avg(flipped::INT), avg(deleted::INT)
        FROM (SELECT first(beat ORDER BY n) AS beat, count(*) > 1 AS revised, count(DISTINCT iucr) > 1 AS recoded,
                     count(DISTINCT arrest) > 1 AS flipped, bool_or(deleted_flag) AS deleted
              FROM {VERSIONS} GROUP BY id)
        WHERE beat IS NOT NULL GROUP BY beat"""
    beats = sorted(
        collect_sorted_rows(estimates.beat_revision_clusters(spark, str(folder))),
        key=lambda row: (row[2], row[0]),
    )
    assert_same_rows(
        [row[:6] for row in beats], collect_sorted_rows(run_sql(rates_sql, folder))
    )

    points = np.array([row[2:6] for row in beats])
    assignments = np.array([row[6] for row in beats])
    assert set(assignments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(points)), assignments]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.001
    assert (assigned_distances**2).sum() <= sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    ) + 1e-12


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_few_distinct_points_get_one_cluster_each(spark, kinds):
    revision_patterns = [
        [{}],
        [{}, {}],
        [{"iucr": "a"}, {"iucr": "b"}],
        [{"arrest": True}, {"arrest": False}],
    ][:kinds]
    reports = [
        [version | {"beat": str(n)} for version in pattern]
        for n, pattern in enumerate(revision_patterns + [[{}]] * 20)
    ]
    distinct_rows = set(
        collect_sorted_rows(
            clusters.cluster_beats_by_revisions(_create_history(spark, reports)).drop(
                "beat"
            )
        )
    )
    assert sorted(row[-1] for row in distinct_rows) == list(range(kinds))


def test_injected_anomaly_ranks_first(spark):
    codes_df = create_df(
        spark,
        [{"iucr": "1", "index_code": "I"}, {"iucr": "2", "index_code": "N"}],
        CODES.schema,
    )
    first_version = {
        "iucr": "1",
        "arrest": False,
        "description": "a",
        "orig_date": _START,
        "updated_on": _START,
    }
    typical_edits = [{"arrest": True}, {"description": "b"}]
    rng = random.Random(0)
    reports = [
        [
            first_version,
            first_version
            | rng.choice(typical_edits)
            | {"updated_on": datetime(2024, 2, 1)},
        ]
        for _ in range(99)
    ]
    reports.append(
        [
            first_version,
            first_version | {"iucr": "2", "orig_date": datetime(2023, 12, 31)},
        ]
    )
    top, second = collect_dicts(
        surprise.rank_unusual_revisions(_create_history(spark, reports), codes_df)
        .orderBy("rank")
        .limit(2)
    )
    assert (top["rank"], top["id"], top["class_move"], second["rank"]) == (
        1,
        99,
        "index to non-index",
        2,
    )


def test_every_revision_is_scored_by_feature_rarity(spark, folder):
    ranked = collect_dicts(estimates.unusual_revisions(spark, str(folder)))
    assert sorted((row["row_id"],) for row in ranked) == collect_sorted_rows(
        run_sql(f"SELECT b.row_id FROM {REVISIONS}", folder)
    )
    features = [
        "edited_columns",
        "class_move",
        "arrest_move",
        "date_move",
        "place_move",
        "stamp",
        "delay",
    ]
    counts = Counter(
        f"{feature}: {row[feature]}" for row in ranked for feature in features
    )
    scores = np.array([row["surprise"] for row in ranked])
    for row in ranked:
        feature_counts = [counts[f"{feature}: {row[feature]}"] for feature in features]
        assert row["surprise"] == pytest.approx(
            sum(log2(len(ranked) / count) for count in feature_counts), abs=1e-5
        )
        assert counts[row["reason"]] == min(feature_counts)
        assert row["rank"] == 1 + (scores > row["surprise"]).sum()
