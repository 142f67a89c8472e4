"""Names and schemas of the warehouse tables maintained by the jobs."""

from recension import crime

HISTORY = "history"
CHANGED_RECORDS = "changed_records"
LEDGER = "ledger"
CODES = "codes"
CODE_LEDGER = "code_ledger"
CODE_HISTORY = "code_history"
SNAPSHOTS = "snapshots"
STAGING_LEDGER = "staging_ledger"
CHANGE_FEED = "change_feed"
QUARANTINE = "quarantine"
DROPPED_VERSIONS = "dropped_versions"
MASTER_INDEX = "master_index"

CODES_SCHEMA = f"{crime.CODES.schema}, last_listed date"

ATTEMPT_SCHEMA = (
    "filename string, date_added timestamp_ntz, etl_status string, file_date date"
)

# Per-load metrics stored in the ledger. They are null for rows written before these columns were added.
LOAD_COUNT_COLUMNS = ("records", "new_ids", "changed_ids", "absent_ids", "history_rows")
LEDGER_SCHEMA = ATTEMPT_SCHEMA + "".join(
    f", {name} bigint" for name in LOAD_COUNT_COLUMNS
)

MASTER_INDEX_SCHEMA = (
    "dataset_row_id bigint, dataset_name string, start_date timestamp_ntz, end_date timestamp_ntz, "
    "current_flag boolean, location struct<x: double, y: double>, latitude double, longitude double, "
    "obs_date timestamp_ntz, obs_ts timestamp_ntz"
)
