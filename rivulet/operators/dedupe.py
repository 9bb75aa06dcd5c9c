"""Removing repeated deliveries of a record.

Records carry an identity (a topic offset, a change ``seq``, an event id)
and repeated deliveries are exact copies.  On batch input the copies are
removed by a grouped aggregation over all columns, which Spark runs as a
hash aggregate with a map-side step; keeping the first row per identity
would need a sort aggregate.  On streaming input the state is keyed by the
identity alone, which keeps it small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """One row per identity, given that rows sharing an identity are copies.

    On a stream the state holds every identity seen, which is exact but
    grows with the input.  Leave the step out for a source that never
    delivers a record twice.
    """
    return df.dropDuplicates(list(identity)) if df.isStreaming else df.distinct()
