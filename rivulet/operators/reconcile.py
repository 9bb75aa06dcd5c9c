"""Compare two versions of a keyed table (for example source and copy)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(source: DataFrame, target: DataFrame, key: Sequence[str],
              values: Sequence[str]) -> DataFrame:
    """Keys that are ``missing`` from the target, ``extra`` in it, or ``changed``.

    Rows differ when any value differs, null being equal to null.  One full
    outer join on the key; matching rows are left out.
    """
    s = source.select(*key, F.struct(*values).alias("_s"))
    t = target.select(*key, F.struct(*values).alias("_t"))
    joined = s.join(t, list(key), "full_outer")
    status = (F.when(F.col("_t").isNull(), F.lit("missing"))
               .when(F.col("_s").isNull(), F.lit("extra"))
               .when(~F.col("_s").eqNullSafe(F.col("_t")), F.lit("changed")))
    return (joined.withColumn("status", status).filter(F.col("status").isNotNull())
                  .select(*key, "status"))
