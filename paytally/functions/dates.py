"""Date formatting and parsing for reports and file names."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def format_report_date(run_date: date) -> str:
    """Format the run date as DD/MM/YYYY for a report header."""
    return f"{run_date:%d/%m/%Y}"


def export_stamp(run_date: date) -> str:
    """Format the export month as MMYYYY. Exports use the run month, not the audited month."""
    return f"{run_date:%m%Y}"


def extract_file_month(file_name: Column) -> Column:
    """Extract the last standalone MMYYYY in a file name as ``YYYY-MM``, or null if absent."""
    pattern = r"(?<![0-9])(?:0[1-9]|1[0-2])[0-9]{4}(?![0-9])"
    last_match = F.try_element_at(
        F.regexp_extract_all(file_name, F.lit(pattern), 0), F.lit(-1)
    )
    return F.concat(
        F.substring(last_match, 3, 4), F.lit("-"), F.substring(last_match, 1, 2)
    )


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))
