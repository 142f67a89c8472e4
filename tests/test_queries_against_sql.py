"""Check that every query expressible in SQL returns the same schema and rows as its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.helpers import LARGE_DATA_CONF, QUERIES, SQL, assert_matches_sql, settings
from tests.odd_tables import generate_edge_case_tables, write_tables

# One query for each join-salting or window-splitting strategy in the library.
SKEW_AWARE_QUERIES = (
    "replay_snapshots",
    "duplicate_rank",
    "key_integrity_audit",
    "new_records",
    "snapshot_change_feed",
    "archive_from_feed",
    "malformed_line_quarantine",
    "history_repair",
    "deleted_versions",
    "report_reclassified",
    "report_record_detail",
    "report_deleted_records",
    "changed_versions_page",
    "reverted_edits",
    "index_count_restatement",
    "reissued_records",
    "linked_report_groups",
    "master_index_expire",
    "master_index_nearby",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, odd_data, tmp_path_factory):
    """Yield a mapping from each selected test in this module to a future for its result.

    Small jobs leave most cores idle, so batch queries run concurrently. Streaming queries run sequentially because
    they share one callback channel.
    """
    skewed_data = write_tables(
        tmp_path_factory.mktemp("skewed"), generate_edge_case_tables(seed=2)
    )
    empty_data = write_tables(tmp_path_factory.mktemp("empty"), {})
    skew_spark = spark.newSession()
    checks = {
        test_sample_tables: lambda name: assert_matches_sql(
            spark, name, data_root / "sf0.01"
        ),
        test_odd_tables: lambda name: assert_matches_sql(spark, name, odd_data),
        test_hot_groups_and_no_broadcasts: lambda name: assert_matches_sql(
            skew_spark, name, skewed_data
        ),
        test_empty_tables: lambda name: QUERIES[name](spark, str(empty_data)).collect(),
    }
    with settings(skew_spark, LARGE_DATA_CONF), ThreadPoolExecutor(
        4
    ) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        futures = {}
        for test in request.session.items:
            if test.function in checks:
                name = test.callspec.params["name"]
                futures[test] = (
                    stream_pool if name.startswith("stream_") else batch_pool
                ).submit(checks[test.function], name)
        yield futures
        for future in futures.values():
            future.cancel()


@pytest.fixture
def outcome(request, outcomes) -> Future:
    return outcomes[request.node]


@pytest.mark.parametrize("name", SQL)
def test_sample_tables(name, outcome):
    assert outcome.result() > 0


@pytest.mark.parametrize("name", SQL)
def test_odd_tables(name, outcome):
    assert outcome.result() > 0


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_hot_groups_and_no_broadcasts(name, outcome):
    assert outcome.result() > 0


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(name, outcome):
    assert outcome.result() == (
        [(None, None, "No data", "No data")] if name == "report_load_coverage" else []
    )
