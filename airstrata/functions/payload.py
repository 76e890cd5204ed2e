"""The raw layer's JSON payload: nine keys, names and time as text, measures as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.spec import FEED_FIELDS, FEED_ITEM_TEXT, MEASURE_FIELDS

RAW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def pack_payload(
    station: Column, sido: Column, data_time: Column, measures: dict[str, Column]
) -> Column:
    """JSON object with all nine keys; missing values are explicit nulls.

    ``data_time`` is a timestamp written as 'yyyy-MM-dd HH:mm:ss'; ``measures``
    maps each measure field name to a decimal column, written as a JSON number.
    """
    parts = [
        station.alias("stationName"),
        sido.alias("sidoName"),
        F.date_format(data_time, RAW_TIME_FORMAT).alias("dataTime"),
        *[measures[f].alias(f) for f in MEASURE_FIELDS],
    ]
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def payload_fields(data: Column) -> Column:
    """Parse a payload into a struct of the nine fields as text.

    JSON strings have their escapes decoded; JSON numbers keep their numeric
    text; JSON null or an absent key gives NULL.
    """
    return F.from_json(data, FEED_ITEM_TEXT)


__all__ = ["FEED_FIELDS", "pack_payload", "payload_fields"]
