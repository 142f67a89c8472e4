"""Input data for the predefined queries: a directory of Parquet tables named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from recension import tables
from recension.crime import CODES, REPORTS
from recension.operators.history import History
from recension.plans.scratch import new_scratch_location
from recension.sources.csv_lines import LINES_SCHEMA
from recension.sources.landing import restore_landing_files
from recension.sources.warehouse import Warehouse

SCHEMAS = {
    "report_snapshots": REPORTS.snapshot_schema,
    "report_lines": LINES_SCHEMA,
    "wrapped_lines": LINES_SCHEMA,
    "report_feed": f"file_date date, op string, changed_columns string, {REPORTS.schema}",
    "report_history": REPORTS.history_schema,
    "master_index": tables.MASTER_INDEX_SCHEMA,
    "offence_codes": CODES.schema,
    "code_snapshots": f"file_date date, {CODES.schema}",
    "code_lines": LINES_SCHEMA,
    "load_ledger": tables.ATTEMPT_SCHEMA,
}

_WAREHOUSE_TABLE_NAMES = {
    "report_history": tables.HISTORY,
    "master_index": tables.MASTER_INDEX,
    "offence_codes": tables.CODES,
    "load_ledger": tables.LEDGER,
}


class Dataset:
    """Read-only access to the data directory. Jobs write to their own paths under the checkpoint directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir

    def read(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def history(self) -> History:
        return History(self.read("report_history"), REPORTS)

    def snapshots(self) -> DataFrame:
        return self.read("report_snapshots")

    def codes(self) -> DataFrame:
        return self.read("offence_codes")

    def read_stream(self, name: str) -> DataFrame:
        # The file stream source rejects a path to a single file, so use a glob that matches a file or a directory.
        return self._spark.readStream.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}[.]parquet"
        )

    def new_warehouse(self, *table_names: str) -> Warehouse:
        """Create a scratch warehouse seeded with the given tables, without copying their data."""
        warehouse = Warehouse(self._spark, str(new_scratch_location(self._spark)))
        if table_names:
            with warehouse.publishing() as draft:
                for name in table_names:
                    draft.adopt(
                        _WAREHOUSE_TABLE_NAMES[name], self._path(name), SCHEMAS[name]
                    )
        return warehouse

    def new_landing(self, lines_df: DataFrame, verbatim: bool = False) -> str:
        """Restore files from archived lines into a new landing directory and return its path."""
        landing_dir = str(new_scratch_location(self._spark))
        restore_landing_files(lines_df, landing_dir, verbatim)
        return landing_dir

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"
