"""Find the campaigns that events count for, without pairing every event with every campaign.

The starts and ends of all campaign windows cut time into segments, inside which the set of
open windows never changes.  Each event is put into its segment once.  After that, a
message id or a campaign name leads directly to the campaigns it stands for, and a campaign
counts if its window covers the segment.  So rows are only made for matches, however many
windows overlap, and totals per window come from running sums over the segments.

Campaigns are a small dimension: what depends on them alone is worked out once, on
the driver, and joined as broadcast tables of a few rows per campaign.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.properties import names_overlap
from memberlens.operators.relational import broadcast_bounded

SECONDS_PER_DAY = 86_400
WINDOWS = "array<struct<campaign_id:string,first:int,past:int>>"


@dataclass(frozen=True)
class CampaignWindow:
    """A campaign and the time, in whole seconds since 1970, in which its events may lie."""

    campaign_id: str
    name: str
    message_ids: Sequence[str]  # the campaign's own id stands for an empty list
    start: int
    end: int


class Segments:
    """The windows of some campaigns as ranges of numbered segments: segment ``k`` begins at
    the ``k``-th bound, and segment 0 lies before all of them."""

    def __init__(self, campaigns: Sequence[CampaignWindow]):
        self.campaigns = campaigns
        self.bounds = sorted({bound for c in campaigns for bound in (c.start, c.end)})
        self.range = {c.campaign_id: (self.number(c.start), self.number(c.end)) for c in campaigns}

    def number(self, bound: int) -> int:
        return bisect_left(self.bounds, bound) + 1

    def locate(self, events: DataFrame, at: str) -> DataFrame:
        """Add the ``segment`` of each event.  Events on days outside all windows go.

        The calendar has one row per day, with the few bounds inside it, so finding an event's
        segment costs one lookup."""
        inside = defaultdict(list)
        for bound in self.bounds:
            inside[bound // SECONDS_PER_DAY].append(bound)
        days = range(min(inside), max(inside) + 1) if inside else []
        calendar = events.sparkSession.createDataFrame(
            [(day, inside.get(day, []), bisect_left(self.bounds, day * SECONDS_PER_DAY)) for day in days],
            "_day bigint, _inside array<bigint>, _before int")
        second = F.unix_seconds(F.col(at))
        passed = F.size(F.filter("_inside", lambda bound: bound <= second))
        return (events.withColumn("_day", F.floor(second / SECONDS_PER_DAY)).join(F.broadcast(calendar), "_day")
                .withColumn("segment", F.col("_before") + passed).drop("_day", "_inside", "_before"))

    def totals(self, counts: dict[int, int]) -> dict[str, int]:
        """Events in each campaign's window from those in each segment, as the difference of
        two running sums."""
        before = [0, *accumulate(counts.get(k, 0) for k in range(len(self.bounds) + 1))]
        return {campaign: before[past] - before[first] for campaign, (first, past) in self.range.items()}

    def takers(self, spark: SparkSession, taking: Iterable[tuple[str, str]]) -> DataFrame | None:
        """For campaigns that take every event of a label, given as (campaign, label): which
        of them do so in each segment."""
        found = defaultdict(list)
        for campaign, label in taking:
            for segment in range(*self.range[campaign]):
                found[segment, label].append(campaign)
        if not found:
            return None
        return F.broadcast(spark.createDataFrame([(*key, ids) for key, ids in found.items()],
                                                 "segment int, label string, campaign_ids array<string>"))


class Matcher:
    """Leads from the message ids and campaign names in ``rows`` to campaigns.

    ``rows`` should be persisted: its distinct names are looked up first."""

    def __init__(self, segments: Segments, rows: DataFrame):
        spark = rows.sparkSession
        windows = {c.campaign_id: (c.campaign_id, *segments.range[c.campaign_id]) for c in segments.campaigns}
        by_message = defaultdict(set)
        for c in segments.campaigns:
            for message in c.message_ids or [c.campaign_id]:
                by_message[message].add(windows[c.campaign_id])
        self.by_message = F.broadcast(spark.createDataFrame(
            [(message, list(found)) for message, found in by_message.items()], f"message_id string, _told {WINDOWS}"))
        campaigns = spark.createDataFrame([(c.name, windows[c.campaign_id]) for c in segments.campaigns],
                                          "campaign string, window struct<campaign_id:string,first:int,past:int>")
        names = rows.select("campaign_name").where("campaign_name is not null").distinct()
        by_name = (names.join(F.broadcast(campaigns), names_overlap(F.col("campaign_name"), F.col("campaign")))
                   .groupBy("campaign_name").agg(F.collect_list("window").alias("_named"))).persist()
        self.by_name = broadcast_bounded(by_name, by_name.count())
        self.release = by_name.unpersist

    def match(self, rows: DataFrame, takers: DataFrame | None = None) -> DataFrame:
        """One row per row of ``rows`` (``message_id, campaign_name, segment, label``) and campaign
        that it counts for, with ``campaign_id`` and ``matched_by``: 'message', else 'name', or
        'fallback' for the campaigns that take every event."""
        def open_now(column: str) -> Column:
            covering = F.filter(F.coalesce(F.col(column), F.array().cast(WINDOWS)),
                                lambda w: (w["first"] <= F.col("segment")) & (F.col("segment") < w["past"]))
            return F.transform(covering, lambda w: w["campaign_id"])

        def marked(ids: Column, how: str) -> Column:
            return F.transform(ids, lambda i: F.struct(i.alias("campaign_id"), F.lit(how).alias("matched_by")))

        joined = rows.join(self.by_message, "message_id", "left").join(self.by_name, "campaign_name", "left")
        told, named = open_now("_told"), open_now("_named")
        found = [marked(told, "message"), marked(F.array_except(named, told), "name")]
        if takers is not None:
            joined = joined.join(takers, ["segment", "label"], "left")
            found.append(marked(F.coalesce("campaign_ids", F.array().cast("array<string>")), "fallback"))
        return (joined.withColumn("_found", F.explode(F.concat(*found)))
                .select(*rows.columns, "_found.campaign_id", "_found.matched_by"))
