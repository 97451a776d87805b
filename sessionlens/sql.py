"""Shared pieces of the DuckDB reference SQL used to test the Spark jobs.

Each job module keeps the reference SQL for what it computes next to its
code, as a top-level constant built from these fragments.  The SQL reads
tables registered under their own names (``train_events``, ``test_events``).
"""

# event_time parsed to a timestamp when it is a real UTC time in one of the
# two accepted layouts, else null.
PARSED_TIME = (
    "CASE WHEN regexp_full_match(event_time, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}\\+00:00|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)') "
    "THEN try_cast(replace(left(event_time, 19), 'T', ' ') AS TIMESTAMP) END"
)


def counted(table: str) -> str:
    """SELECT of a log's counted rows: valid time, parsed into ``ts``, plus calendar parts."""
    return (
        f"SELECT * EXCLUDE (ts_), ts_ AS ts, CAST(year(ts_) AS INTEGER) AS year, "
        f"CAST(month(ts_) AS INTEGER) AS month, CAST(day(ts_) AS INTEGER) AS day, "
        f"CAST(hour(ts_) AS INTEGER) AS hour, CAST(isodow(ts_) - 1 AS INTEGER) AS weekday, "
        f"sin(2 * pi() * hour(ts_) / 24) AS hour_sin, cos(2 * pi() * hour(ts_) / 24) AS hour_cos "
        f"FROM (SELECT *, {PARSED_TIME} AS ts_ FROM {table}) WHERE ts_ IS NOT NULL"
    )


TRAIN = counted("train_events")
TEST = counted("test_events")
