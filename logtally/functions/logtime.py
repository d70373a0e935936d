"""The time inside a log line, read as a UTC timestamp without a zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.logformat import WS

MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# day/month/year:hour:minute:second, a whitespace character, and an offset of at most 18 hours.
LOG_TIME_PATTERN = (
    r"^[0-9]{1,2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(?!0000)[0-9]{4}"
    rf":(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]{WS}[+\-](?:0[0-9][0-5][0-9]|1[0-7][0-5][0-9]|1800)\z"
)


def with_log_time(df: DataFrame, column: str = "time_raw") -> DataFrame:
    """``df`` with ``log_time`` in place of the text ``column``; NULL where the text names no real time."""
    rest = [c for c in df.columns if c != column]
    parts = F.when(F.col(column).rlike(LOG_TIME_PATTERN), F.split(column, f"[/:]|{WS}"))
    day, month, year, hour, minute, second, offset = (F.col("_time").getItem(i) for i in range(7))
    local = F.try_make_timestamp_ntz(
        year.cast("int"), ((F.position(month, F.lit(MONTHS)) + 2) / 3).cast("int"), day.cast("int"),
        hour.cast("int"), minute.cast("int"), second.cast("decimal(16,6)"),
    )
    sign = F.when(offset.startswith("-"), -1).otherwise(1)
    ahead = F.make_dt_interval(F.lit(0), sign * offset.substr(2, 2).cast("int"), sign * offset.substr(4, 2).cast("int"))
    return df.select(*rest, parts.alias("_time")).select(*rest, (local - ahead).alias("log_time"))
