"""Version history and change reports for regularly republished tables, on Apache Spark."""

from recension.jobs.loading import Loader, daily_load
from recension.operators.history import History
from recension.sources.warehouse import Warehouse
from recension.spec import Field, Rules, TableSpec

__all__ = [
    "Field",
    "History",
    "Loader",
    "Rules",
    "TableSpec",
    "Warehouse",
    "daily_load",
]
