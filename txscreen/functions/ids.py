"""Stable transaction ids.

A transaction id depends only on where its record sits: the source kind
(topic or export file), the topic or file name, the partition and the offset
or line number. Rerunning a job, repartitioning it or batching a stream
differently gives every record the same id, and identical payments at two
places get two ids. A random uuid would change on every task retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOPIC_KIND = "topic"
FILE_KIND = "file"


def location_id(kind: str, origin: Column, part_no: Column, position: Column) -> Column:
    """SHA-256 of the record's location, laid out as a uuid-shaped string.

    The key text is ``kind|origin|part_no|position``. The last two pieces are
    integers and the kind is a fixed word, so two different locations never
    share a key text; the 128 bits kept make a hash collision negligible.
    """
    key = F.concat_ws(
        "|", F.lit(kind), origin, part_no.cast("string"), position.cast("string")
    )
    h = F.sha2(key, 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
