"""Events that producers sent again under a new offset.

A coordinate identifies a delivery, not an event: a producer that retries
without idempotence stores the same event twice. Such copies share the
``event_id`` of their payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.payload import json_members
from ledgerflow.functions.text import decode_utf8
from ledgerflow.schemas import COORD

EVENT = ["topic", "event_id"]


def resent_records(log: DataFrame) -> DataFrame:
    """Records whose event an earlier record holds: (topic, partition, offset, event_id, kept_partition, kept_offset).

    Of the records of a topic with the same ``event_id`` the one with the
    earliest timestamp is kept, a missing one counting as latest, then the one
    with the smallest partition and offset. Records without a text ``event_id``
    are events of their own. Repeated log rows count once.
    """
    order = F.struct(F.col("timestamp").isNull().alias("undated"), "timestamp", "partition", "offset")
    event_id = json_members(decode_utf8("value"), event_id="string")["event_id"]
    events = log.select(*COORD, event_id.alias("event_id"), order.alias("at")).where("event_id is not null")
    # Only events with several records meet their copies again.
    several = events.groupBy(*EVENT).agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    return (events.join(several.select(*EVENT, "first"), EVENT).where("at > first").select(
        *COORD, "event_id", F.col("first.partition").alias("kept_partition"), F.col("first.offset").alias("kept_offset")).distinct())


def without_resent(log: DataFrame, resent: DataFrame) -> DataFrame:
    """The log's records, each once, but for the ``resent`` ones."""
    return log.join(resent.select(*COORD), COORD, "left_anti").dropDuplicates(COORD)
