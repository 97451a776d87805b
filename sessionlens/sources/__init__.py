"""Reading click logs and writing typed tables and prediction files."""

from sessionlens.sources.events import (
    load_events,
    quarantine_events,
    read_events,
    read_events_csv,
    read_predictions_csv,
    write_predictions_csv,
    write_table,
)

__all__ = [
    "load_events",
    "quarantine_events",
    "read_events",
    "read_events_csv",
    "read_predictions_csv",
    "write_predictions_csv",
    "write_table",
]
