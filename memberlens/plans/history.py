"""Every version of each member's details, with the dates between which it held."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.sinks.versioned import VersionedTable

DETAILS = ("email", "full_name")


def record_night(snapshot: DataFrame, night: dt.date, path: str, details: Sequence[str] = DETAILS) -> DataFrame:
    """Merge one night's ``snapshot`` (``user_id`` and ``details``, one row per member) into the
    history saved at ``path``, and return the history.

    A version starts on the night on which a member appears, returns or shows other details
    (null equals null), and ends on the first night on which that is no longer so.  Nights may
    be left out.  Running the latest night again replaces what it recorded, so the same
    snapshot changes nothing; earlier nights are refused, because later ones build on them."""
    spark = snapshot.sparkSession
    table = VersionedTable(spark, path)
    commit = table.latest_commit()
    if commit is not None and commit["note"] > night.isoformat():
        raise ValueError(f"{night} is before the latest recorded night, {commit['note']}")
    columns = ["user_id", "valid_from", "valid_to", *details]
    new = snapshot.select("user_id", F.lit(night).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), *details)
    if commit is None:
        table.replace(new, note=night.isoformat())
        return table.current()
    # The history as it was before this night, should it have been recorded already.
    old = (table.current().where(F.col("valid_from") < F.lit(night))
           .withColumn("valid_to", F.when(F.col("valid_to") < F.lit(night), F.col("valid_to"))))
    ended = old.where("valid_to is not null")
    both = (old.where("valid_to is null").select("user_id", F.struct(*columns).alias("old"), F.struct(*details).alias("had"))
            .join(new.select("user_id", F.struct(*columns).alias("new"), F.struct(*details).alias("has")), "user_id", "full"))
    same = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("had").eqNullSafe(F.col("has"))
    closed = F.col("old").withField("valid_to", F.lit(night))
    versions = F.when(same, F.array("old")).otherwise(F.filter(F.array(closed, F.col("new")), lambda v: v.isNotNull()))
    table.replace(ended.select(*columns).unionByName(both.select(F.explode(versions).alias("v")).select("v.*")), note=night.isoformat())
    return table.current()
