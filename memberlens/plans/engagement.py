"""Email campaign engagement: which recipients opened and clicked which campaigns.

The plan, for a set of chosen campaigns:

1. Choose campaigns (channel, status, name search, top ``n`` by send time).
2. Give each an attribution window around its send time.
3. Resolve recipients: each included audience id is a segment if one exists,
   else a list; members are joined against the small (campaign, audience) table.
4. Take the open and click events (each event id once) inside the overall time
   span, and count equal ones: same profile, message, campaign name and segment
   of time (see ``attribution``).
5. Attribute the counts: an event counts for a campaign if its message id belongs
   to the campaign or the campaign names overlap.  When no event of a
   (campaign, metric) matches, all of its window events count (fallback).
6. Count per (campaign, profile), attach to recipients, and total per email.

Events are the largest table and one profile can hold a tenth of them, so they
are reduced to counts before any join, and only tables that grow with the
campaigns, not with the events, are broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions.properties import (
    campaign_name,
    is_flow,
    message_id,
)
from memberlens.functions.text import normalize_email
from memberlens.functions.times import (
    instant_literal,
    parse_instant,
    utc_hour,
    utc_iso_weekday,
    whole_seconds,
)
from memberlens.operators.relational import broadcast_bounded, drop_blank_keys
from memberlens.plans.attribution import CampaignWindow, Matcher, Segments

OPENED_METRIC = "Opened Email"
CLICKED_METRIC = "Clicked Email"
METRIC_LABELS = {OPENED_METRIC: "opened", CLICKED_METRIC: "clicked"}
LABELS = ("opened", "clicked")
DEFAULT_AS_OF = "2025-01-01T00:00:00Z"


@dataclass(frozen=True)
class EngagementParams:
    """Which campaigns to report on and how to attribute events to them.

    ``n=None`` keeps every matching campaign.
    """

    n: int | None = 6
    search: str = "Newsletter"
    as_of: str = DEFAULT_AS_OF
    fallback: bool = True
    channel: str = "email"
    # ``(("opened", id), ("clicked", id))`` when the metric ids are known, which
    # saves the catalogue scan over the events.
    metric_ids: tuple[tuple[str, str], ...] | None = None

    def __post_init__(self):
        if self.n is not None and self.n < 0:
            raise ValueError("n must not be negative")


# ---------------------------------------------------------------- campaigns

def sort_text(campaigns: DataFrame) -> Column:
    """Send time if present and non-empty, else creation time, else ''."""
    send = F.col("send_time")
    created = F.col("created_at")
    return (F.when(send.isNotNull() & (send != ""), send)
            .when(created.isNotNull() & (created != ""), created)
            .otherwise(F.lit("")))


def sent_campaigns(campaigns: DataFrame, search: str = "", channel: str = "email") -> DataFrame:
    """Campaigns on ``channel`` with status exactly 'Sent' whose name contains
    ``search`` (case-sensitive; '' matches all)."""
    cond = (F.col("channel") == channel) & (F.col("status") == "Sent")
    if search:
        cond = cond & F.col("name").contains(search)
    return campaigns.where(cond)


def ranked_campaigns(campaigns: DataFrame, n: int | None, search: str,
                     channel: str = "email") -> DataFrame:
    """Candidates ranked by sort text descending (as text), then id; ranks 1..n.

    The campaigns table is a small dimension, so a global rank over it is cheap.
    """
    cands = sent_campaigns(campaigns, search, channel).withColumn("sort_text", sort_text(campaigns))
    w = Window.orderBy(F.col("sort_text").desc(), F.col("id").asc())
    ranked = cands.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def recent_campaigns(campaigns: DataFrame, n: int = 6, search: str = "Newsletter") -> DataFrame:
    """The ``n`` most recent sent email campaigns whose name contains ``search``."""
    return ranked_campaigns(campaigns, EngagementParams(n=n).n, search) \
        .select("rank", "id", "name", "sort_text")


def campaign_windows(campaigns: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Attribution window of every campaign: one day before to 60 days after its
    send time in whole UTC seconds.  A missing send time falls back to ``as_of``
    minus 30 days, an unparseable one to ``as_of`` minus 60 days."""
    send = F.col("send_time")
    parsed = whole_seconds(parse_instant(send))
    as_of_ts = instant_literal(as_of)
    missing = send.isNull() | (send == "")
    kind = F.when(missing, F.lit("missing")).when(parsed.isNull(), F.lit("invalid")) \
        .otherwise(F.lit("sent"))
    anchor = (F.when(missing, as_of_ts - F.expr("INTERVAL 30 DAYS"))
              .when(parsed.isNull(), as_of_ts - F.expr("INTERVAL 60 DAYS"))
              .otherwise(parsed))
    return campaigns.select(
        "id", anchor.alias("anchor"), kind.alias("anchor_kind"),
        (anchor - F.expr("INTERVAL 1 DAY")).alias("window_start"),
        (anchor + F.expr("INTERVAL 60 DAYS")).alias("window_end"))


# ---------------------------------------------------------------- audiences

def audience_kinds(members: DataFrame) -> DataFrame:
    """``(audience_id, kind)``: the segment when one exists (even an empty one),
    else the list.  A grouped aggregation, combined map-side, so a huge audience
    costs no more shuffle than a small one."""
    return (members.groupBy("audience_id")
            .agg(F.max((F.col("kind") == "segment").cast("int")).alias("_seg"),
                 F.max((F.col("kind") == "list").cast("int")).alias("_list"))
            .select("audience_id",
                    F.when(F.col("_seg") == 1, F.lit("segment"))
                    .when(F.col("_list") == 1, F.lit("list")).alias("kind"))
            .where(F.col("kind").isNotNull()))


def resolved_audiences(campaigns: DataFrame, members: DataFrame, audience_bound: int | None = None) -> DataFrame:
    """``(campaign_id, audience_id, kind, earlier)`` for the included audiences that exist;
    ``earlier`` lists those of the campaign that come before this one in order of their ids.

    ``audience_bound`` is the number of (campaign, audience) entries when the caller
    already counted it.  They come from the campaigns dimension, so the table is broadcast
    and members are never shuffled by audience, of which one may hold a large share."""
    included = campaigns.select(F.col("id").alias("campaign_id"),
                                F.explode("audiences").alias("audience_id")).distinct()
    bound = included.count() if audience_bound is None else audience_bound
    resolved = included.join(audience_kinds(members), "audience_id")
    listed = resolved.groupBy("campaign_id").agg(F.sort_array(F.collect_list(F.struct("audience_id", "kind"))).alias("_all"))
    return broadcast_bounded(listed.select("campaign_id", "_all", F.posexplode("_all").alias("_n", "_one")).select(
        "campaign_id", "_one.audience_id", "_one.kind",
        F.slice("_all.audience_id", F.lit(1), F.col("_n")).alias("earlier")), bound)


def _held_audiences(resolved: DataFrame, members: DataFrame, *person: Column) -> DataFrame:
    """Each ``person`` among the recipients of any campaign, with the included audiences
    that hold it.  Nothing is repeated per campaign, so this grows with the members alone."""
    return (drop_blank_keys(members, ["profile_id", "email"])
            .join(F.broadcast(resolved.select("audience_id", "kind").distinct()), ["audience_id", "kind"], "left_semi")
            .groupBy(*person).agg(F.sort_array(F.collect_set("audience_id")).alias("held")))


def _per_campaign(rows: DataFrame, resolved: DataFrame) -> DataFrame:
    """One row per row of ``rows`` and campaign that includes an audience in ``held``.  Of
    several such audiences the first counts, so no repeats have to be removed afterwards."""
    columns = [c for c in rows.columns if c != "held"]
    return (rows.withColumn("audience_id", F.explode("held")).join(resolved, "audience_id")
            .where(~F.arrays_overlap("held", "earlier")).select("campaign_id", *columns))


def campaign_recipients(campaigns: DataFrame, members: DataFrame,
                        audience_bound: int | None = None) -> DataFrame:
    """Distinct (campaign, profile, email) of each campaign's resolved audiences,
    with non-blank email and profile.  Email keeps its case here."""
    resolved = resolved_audiences(campaigns, members, audience_bound)
    return _per_campaign(_held_audiences(resolved, members, F.col("profile_id"), F.col("email")), resolved)


def count_recipients(resolved: DataFrame, members: DataFrame, name: str, *person: Column) -> DataFrame:
    """``campaign_id`` and the number of different ``person``s among its recipients, as ``name``.

    Persons held by the same audiences are counted together before they meet the campaigns."""
    alike = _held_audiences(resolved, members, *person).groupBy("held").agg(F.count(F.lit(1)).alias("_n"))
    return _per_campaign(alike, resolved).groupBy("campaign_id").agg(F.sum("_n").alias(name))


def audience_sizes(campaigns: DataFrame, members: DataFrame) -> DataFrame:
    """Recipients, profiles and distinct lower-cased emails per campaign that
    lists any audience."""
    sizes = campaigns.where(F.size("audiences") > 0).select(F.col("id").alias("campaign_id"))
    resolved = resolved_audiences(campaigns, members)
    profile, email = F.col("profile_id"), F.col("email")
    for name, person in (("recipients", [profile, email]), ("profiles", [profile]), ("emails", [normalize_email(email).alias("email")])):
        sizes = sizes.join(count_recipients(resolved, members, name, *person), "campaign_id", "left")
    return sizes.select("campaign_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                         for c in ("recipients", "profiles", "emails")])


# ---------------------------------------------------------------- events

def metric_catalog(events: DataFrame) -> DataFrame:
    """Every metric with its event count; the greatest metric id named
    'Opened Email' is labelled opened, likewise clicked."""
    per_metric = events.groupBy("metric_id", "metric_name").agg(
        F.count_distinct("event_id").alias("events"))
    w = Window.partitionBy("metric_name").orderBy(F.col("metric_id").desc())
    label = F.when(F.row_number().over(w) == 1, _label_of(F.col("metric_name")))
    return per_metric.select("metric_id", "metric_name", "events", label.alias("label"))


def _label_of(name: Column) -> Column:
    expr = F.lit(None).cast("string")
    for metric, label in METRIC_LABELS.items():
        expr = F.when(name == metric, F.lit(label)).otherwise(expr)
    return expr


def labelled_metric_ids(events: DataFrame,
                        labels: dict[str, str] | None = None) -> dict[str, str]:
    """``{label: metric_id}``: for each metric name in ``labels`` (default: the
    opened and clicked metrics) the greatest metric id carrying that name.

    One row per wanted name comes back to the driver; the ids then become a
    literal filter that Parquet applies while scanning the events.
    """
    labels = labels or METRIC_LABELS
    rows = (events.where(F.col("metric_name").isin(*labels))
            .groupBy("metric_name").agg(F.max("metric_id").alias("metric_id"))
            .collect())
    return {labels[r["metric_name"]]: r["metric_id"] for r in rows}


def event_message_keys(events: DataFrame) -> DataFrame:
    """Message id, campaign name and flow flag of each distinct event."""
    props = F.col("event_properties")
    return events.dropDuplicates(["event_id"]).select(
        "event_id", message_id(props).alias("message_id"),
        campaign_name(props).alias("campaign_name"), is_flow(props).alias("is_flow"))


def engagement_events(events: DataFrame, metric_ids: dict[str, str],
                      start: dt.datetime | None = None,
                      end: dt.datetime | None = None) -> DataFrame:
    """Open and click events, each event id once, optionally limited to
    ``[start, end)`` so the scan skips row groups outside the span."""
    if not metric_ids:
        return events.where(F.lit(False)).select(
            "event_id", F.lit(None).cast("string").alias("label"), "profile_id", "datetime",
            F.lit(None).cast("string").alias("message_id"),
            F.lit(None).cast("string").alias("campaign_name"))
    cond = F.col("metric_id").isin(*metric_ids.values())
    if start is not None:
        cond = cond & (F.col("datetime") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("datetime") < F.lit(end))
    if "day" in events.columns and start is not None and end is not None:
        # Stored partitioned by UTC day (as the importer writes it): the same
        # span on the partition column prunes whole folders.
        # A time without a zone is in the local one, as in the literals above.
        first, last = (t.astimezone(dt.timezone.utc).date() for t in (start, end))
        cond = cond & F.col("day").between(F.lit(first), F.lit(last))
    label = F.lit(None).cast("string")
    for lab, mid in metric_ids.items():
        label = F.when(F.col("metric_id") == mid, F.lit(lab)).otherwise(label)
    props = F.col("event_properties")
    return (events.where(cond)
            .select("event_id", label.alias("label"), "profile_id", "datetime",
                    message_id(props).alias("message_id"),
                    campaign_name(props).alias("campaign_name"))
            .dropDuplicates(["event_id"]))


def hourly_engagement_profile(events: DataFrame) -> DataFrame:
    """Opens and clicks by UTC ISO weekday and hour, each event once."""
    ev = engagement_events(events, labelled_metric_ids(events))
    return (ev.groupBy(utc_iso_weekday(F.col("datetime")).alias("weekday"),
                       utc_hour(F.col("datetime")).alias("hour"))
            .agg(F.count_if(F.col("label") == "opened").alias("opens"),
                 F.count_if(F.col("label") == "clicked").alias("clicks"),
                 F.count_distinct("profile_id").alias("profiles")))


# ---------------------------------------------------------------- attribution

class Engagement:
    """The attribution pipeline for one set of parameters.

    What depends on the campaigns alone (windows, and totals per segment of time) is
    a few rows per campaign and is worked out once on the driver; every
    fact-sized step stays in Spark.
    """

    def __init__(self, campaigns: DataFrame, members: DataFrame | None, events: DataFrame,
                 params: EngagementParams = EngagementParams()):
        self.campaigns = campaigns
        self.members = members
        self.events = events
        self.params = params

    def release(self) -> None:
        """Drop the persisted event counts once the reports built from this
        pipeline have been written."""
        if "matcher" in self.__dict__:
            self.__dict__.pop("matcher").release()
        for name in ("profile_counts", "activity"):
            if name in self.__dict__:
                self.__dict__.pop(name).unpersist()

    @cached_property
    def _rows(self) -> list[tuple]:
        p = self.params
        ranked = ranked_campaigns(self.campaigns, p.n, p.search, p.channel)
        windows = campaign_windows(self.campaigns, p.as_of)
        return [tuple(r) for r in ranked.join(windows, "id").select(
            "id", "name", "message_ids", "audiences", "rank", "anchor_kind",
            *[F.unix_seconds(t) for t in ("anchor", "window_start", "window_end")]).collect()]

    @cached_property
    def chosen(self) -> DataFrame:
        """Chosen campaigns with rank and window."""
        times = ("anchor", "window_start", "window_end")
        return self.campaigns.sparkSession.createDataFrame(
            self._rows, "campaign_id string, campaign string, message_ids array<string>, audiences array<string>, "
            "rank int, anchor_kind string, anchor bigint, window_start bigint, window_end bigint"
        ).withColumns({t: F.timestamp_seconds(t) for t in times})

    @cached_property
    def segments(self) -> Segments:
        return Segments([CampaignWindow(id_, name, messages or [], start, end)
                         for id_, name, messages, _, _, _, _, start, end in self._rows])

    @cached_property
    def metric_ids(self) -> dict[str, str]:
        if self.params.metric_ids is not None:
            return dict(self.params.metric_ids)
        return labelled_metric_ids(self.events)

    def located(self, metric_ids: dict[str, str]) -> DataFrame:
        """Events of the given metrics inside the overall span, with their segment."""
        bounds = self.segments.bounds
        span = [dt.datetime.fromtimestamp(t, dt.timezone.utc) for t in (bounds[0], bounds[-1])] if bounds else []
        return self.segments.locate(engagement_events(self.events, metric_ids if span else {}, *span), "datetime")

    @cached_property
    def window_events(self) -> DataFrame:
        return self.located(self.metric_ids)

    @cached_property
    def activity(self) -> DataFrame:
        """Equal events counted: everything that attribution looks at is a grouping key.
        Persisted, because the names in it, the fallback flags and the counts all read it."""
        return (self.window_events.groupBy("profile_id", "label", "message_id", "campaign_name", "segment")
                .agg(F.count(F.lit(1)).alias("events")).persist(StorageLevel.MEMORY_AND_DISK))

    @cached_property
    def matcher(self) -> Matcher:
        return Matcher(self.segments, self.activity)

    @cached_property
    def _stats(self) -> list[tuple[str, str, int, int, bool]]:
        per_segment = self.activity.groupBy("segment").agg(*_label_sums()).collect()
        matched = {r["campaign_id"]: r for r in self.matcher.match(self.activity)
                   .groupBy("campaign_id").agg(*_label_sums()).collect()}
        rows = []
        for label in LABELS:
            for campaign, total in self.segments.totals({r["segment"]: r[label] for r in per_segment}).items():
                found = matched[campaign][label] if campaign in matched else 0
                rows.append((campaign, label, total, found, self.params.fallback and found == 0))
        return rows

    @property
    def stats(self) -> DataFrame:
        """Per (chosen campaign, label): events in the window, events matched,
        and whether the take-all fallback applies.  Two rows per campaign."""
        return self.campaigns.sparkSession.createDataFrame(
            self._stats, "campaign_id string, label string, in_window bigint, matched bigint, fallback boolean")

    @cached_property
    def _takers(self) -> DataFrame | None:
        if not self.params.fallback:
            return None
        return self.segments.takers(self.campaigns.sparkSession, [
            (campaign, label) for campaign, label, total, _, fallback in self._stats if fallback and total])

    @cached_property
    def attributed(self) -> DataFrame:
        """(campaign, event) rows that count: matched by message, by name, or
        through the fallback."""
        return self.matcher.match(self.window_events, self._takers).select(
            "campaign_id", "event_id", "label", "profile_id", "datetime", "matched_by")

    @cached_property
    def profile_counts(self) -> DataFrame:
        """Opens and clicks per (campaign, profile), every repeat counted: the
        matched events, or all window events where the label falls back.  Persisted,
        because they are counted before they meet the recipients."""
        active = drop_blank_keys(self.activity, ["profile_id"])
        return (self.matcher.match(active, self._takers)
                .groupBy("campaign_id", "profile_id").agg(*_label_sums())
                .persist(StorageLevel.MEMORY_AND_DISK))

    @cached_property
    def audiences(self) -> DataFrame:
        """The resolved audiences of the chosen campaigns."""
        chosen = self.chosen.select(F.col("campaign_id").alias("id"), "audiences")
        return resolved_audiences(chosen, self.members, sum(len(row[3] or []) for row in self._rows))

    @cached_property
    def recipient_rows(self) -> DataFrame:
        """Recipient (campaign, profile, email) rows, repeats kept, for grouped sums over a
        few campaigns: they do not need repeats removed, which saves a shuffle."""
        return (drop_blank_keys(self.members, ["profile_id", "email"]).join(self.audiences, ["audience_id", "kind"])
                .select("campaign_id", "profile_id", "email"))

    @cached_property
    def recipients(self) -> DataFrame:
        """Distinct recipient (campaign, profile, email) rows."""
        return _per_campaign(_held_audiences(self.audiences, self.members, F.col("profile_id"), F.col("email")), self.audiences)

    def reach(self) -> DataFrame:
        """Distinct lower-cased recipient emails per campaign, as ``recipients``."""
        return count_recipients(self.audiences, self.members, "recipients", normalize_email(F.col("email")).alias("email"))

    @cached_property
    def recipient_counts(self) -> DataFrame:
        """Each recipient of each chosen campaign with its counts; a profile
        listed under several emails credits only the greatest one."""
        joined = self.recipients.join(self.profile_counts, ["campaign_id", "profile_id"], "left")
        w = Window.partitionBy("campaign_id", "profile_id").orderBy(F.col("email").desc())
        first = F.row_number().over(w) == 1
        return joined.select(
            "campaign_id", "profile_id", "email",
            F.when(first, F.coalesce(F.col("opened"), F.lit(0))).otherwise(0)
            .cast("bigint").alias("opened"),
            F.when(first, F.coalesce(F.col("clicked"), F.lit(0))).otherwise(0)
            .cast("bigint").alias("clicked"))

    @cached_property
    def credited(self) -> DataFrame:
        """Per active (campaign, profile) recipient: the email its counts go to
        (the greatest of its emails in that campaign) and the counts.  Members meet
        the active profiles before the campaigns, so they are never repeated for
        campaigns in which they did nothing."""
        counts = self.profile_counts
        # Counted on the persisted per-profile counts, so the check is cheap; when
        # small enough the members are streamed past a broadcast copy
        # instead of being shuffled.
        counts = broadcast_bounded(counts, counts.count())
        active = (drop_blank_keys(self.members, ["profile_id", "email"]).join(counts, "profile_id")
                  .join(self.audiences, ["campaign_id", "audience_id", "kind"]))
        return active.groupBy("campaign_id", "profile_id").agg(
            F.max("email").alias("email"), F.max("opened").alias("opened"),
            F.max("clicked").alias("clicked"))

    def totals(self, *keys: str) -> DataFrame:
        """Opens and clicks summed per lower-cased recipient email, and per campaign if
        ``keys`` holds ``campaign_id``; recipients without activity get zeros.  Every recipient row contributes zeros and
        every credited profile its counts to one grouped sum, so the recipient
        emails need no separate distinct or join."""
        return _sum_by_email(self.recipient_rows, self.credited, list(keys))


def _label_sums(suffix: str = "") -> list[Column]:
    """Events of each label among counted rows."""
    return [F.sum(F.when(F.col("label") == lab, F.col("events")).otherwise(0)).cast("bigint").alias(f"{lab}{suffix}")
            for lab in LABELS]


def _sum_by_email(recipients: DataFrame, credited: DataFrame, keys: list[str]) -> DataFrame:
    """Opens and clicks per ``keys`` and lower-cased email over the recipient
    emails (zeros) and the credited counts, in one grouped aggregation."""
    lower = normalize_email(F.col("email")).alias("email")
    zeros = recipients.select(*keys, lower, F.lit(0).cast("bigint").alias("opened"),
                              F.lit(0).cast("bigint").alias("clicked"))
    counts = credited.select(*keys, lower, F.col("opened").cast("bigint"),
                             F.col("clicked").cast("bigint"))
    return (zeros.unionByName(counts).groupBy(*keys, "email")
            .agg(F.sum("opened").cast("bigint").alias("opened"),
                 F.sum("clicked").cast("bigint").alias("clicked")))


def campaign_engagement(campaigns: DataFrame, members: DataFrame, events: DataFrame,
                        params: EngagementParams = EngagementParams()) -> DataFrame:
    """Total opens and clicks per lower-cased recipient email over the chosen
    campaigns; recipients without activity get zeros."""
    return Engagement(campaigns, members, events, params).totals()


CAMPAIGN_ENGAGEMENT_HEADERS = {"email": "email", "opened": "opened", "clicked": "clicked"}
CAMPAIGN_ENGAGEMENT_ORDER = ("email",)


def engagement_by_horizon(campaigns: DataFrame, members: DataFrame, events: DataFrame,
                          horizons: Sequence[int] = (1, 2, 4, 6),
                          params: EngagementParams = EngagementParams(),
                          engagement: Engagement | None = None) -> DataFrame:
    """``campaign_engagement`` for several campaign counts in one job.

    Attribution and recipient counts are per campaign, so they are computed once
    for the largest horizon; a campaign of rank r then feeds every horizon >= r.
    ``engagement`` may pass a pipeline built for the largest horizon, so the
    caller can release its persisted counts afterwards.
    """
    horizons = sorted(set(horizons))
    if any(h < 0 for h in horizons):
        raise ValueError("horizons must not be negative")
    eng = engagement if engagement is not None else Engagement(
        campaigns, members, events, replace(params, n=max(horizons, default=0)))
    horizon_of = eng.chosen.select(
        "campaign_id",
        F.explode(F.filter(F.array(*[F.lit(int(h)) for h in horizons]),
                           lambda h: h >= F.col("rank"))).alias("horizon"))
    horizon_of = broadcast_bounded(horizon_of, len(eng.segments.campaigns) * len(horizons))
    out = _sum_by_email(eng.recipient_rows.join(horizon_of, "campaign_id"),
                        eng.credited.join(horizon_of, "campaign_id"), ["horizon"])
    return out.select(F.col("horizon").cast("int").alias("horizon"), "email", "opened", "clicked")


def event_attribution(campaigns: DataFrame, events: DataFrame,
                      params: EngagementParams = EngagementParams()) -> DataFrame:
    return Engagement(campaigns, None, events, params).attributed.select(
        "campaign_id", "event_id", "label", "profile_id", "matched_by")


def attribution_stats(campaigns: DataFrame, events: DataFrame,
                      params: EngagementParams = EngagementParams()) -> DataFrame:
    return Engagement(campaigns, None, events, params).stats


def profile_engagement(campaigns: DataFrame, events: DataFrame,
                       params: EngagementParams = EngagementParams()) -> DataFrame:
    return Engagement(campaigns, None, events, params).profile_counts


def recipient_engagement(campaigns: DataFrame, members: DataFrame, events: DataFrame,
                         params: EngagementParams = EngagementParams()) -> DataFrame:
    return Engagement(campaigns, members, events, params).recipient_counts


def campaign_performance(campaigns: DataFrame, members: DataFrame, events: DataFrame,
                         params: EngagementParams = EngagementParams(n=None, search="")
                         ) -> DataFrame:
    """Per sent email campaign: distinct recipient emails, openers and clickers
    among them, and open and click rates."""
    eng = Engagement(campaigns, members, events, params)
    lower = normalize_email(F.col("email"))
    active = (eng.credited.groupBy("campaign_id", lower.alias("email"))
              .agg(F.max("opened").alias("opened"), F.max("clicked").alias("clicked"))
              .groupBy("campaign_id").agg(F.count_if(F.col("opened") > 0).alias("openers"),
                                          F.count_if(F.col("clicked") > 0).alias("clickers")))
    per_campaign = eng.reach().join(active, "campaign_id", "left")
    def rate(c: str) -> Column:
        return F.when(F.col("recipients") > 0, F.col(c) / F.col("recipients")).cast("double")

    return (eng.chosen.select("campaign_id", F.col("campaign").alias("name"))
            .join(per_campaign, "campaign_id", "left")
            .select("campaign_id", "name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("recipients", "openers", "clickers")])
            .withColumn("open_rate", rate("openers"))
            .withColumn("click_rate", rate("clickers")))


def first_open_delays(campaigns: DataFrame, events: DataFrame,
                      params: EngagementParams = EngagementParams(n=None, search="")
                      ) -> DataFrame:
    """Per (campaign, profile): seconds from the campaign's send time to the
    profile's first attributed open, for campaigns with a parsed send time."""
    eng = Engagement(campaigns, None, events, params)
    anchors = eng.chosen.where(F.col("anchor_kind") == "sent").select("campaign_id", "anchor")
    opens = eng.attributed.where((F.col("label") == "opened") & F.col("profile_id").isNotNull()
                                 & (F.col("profile_id") != ""))
    first = opens.groupBy("campaign_id", "profile_id").agg(F.min("datetime").alias("first_open"))
    return first.join(broadcast_bounded(anchors, len(eng.segments.campaigns)), "campaign_id").select(
        "campaign_id", "profile_id",
        (F.unix_seconds(F.col("first_open")) - F.unix_seconds(F.col("anchor"))).alias("delay"))


def campaign_open_delay(campaigns: DataFrame, events: DataFrame,
                        params: EngagementParams = EngagementParams(n=None, search="")
                        ) -> DataFrame:
    """Exact delay statistics from send to first open per campaign.

    Quantiles are found from counts per (campaign, delay) with running sums, so
    the work per campaign is bounded by its distinct delays (at most the window
    length in seconds), never by its number of opens.
    """
    delays = first_open_delays(campaigns, events, params)
    per = delays.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("openers"),
                                            F.avg("delay").alias("mean_delay"))
    hist = delays.groupBy("campaign_id", "delay").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("campaign_id").orderBy("delay") \
        .rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("_c").over(w)).join(per, "campaign_id")
    # Lower median: rank ceil(n/2); p90: rank ceil(9n/10).  Integer arithmetic.
    med_rank = F.floor((F.col("openers") + 1) / 2)
    p90_rank = F.floor((F.col("openers") * 9 + 9) / 10)
    picks = cum.groupBy("campaign_id", "openers", "mean_delay").agg(
        F.min(F.when(F.col("_cum") >= med_rank, F.col("delay"))).alias("median_delay"),
        F.min(F.when(F.col("_cum") >= p90_rank, F.col("delay"))).alias("p90_delay"))
    return picks.select("campaign_id", "openers", F.col("median_delay").cast("bigint"),
                        F.col("p90_delay").cast("bigint"), F.col("mean_delay").cast("double"))


def approx_open_delay_quantiles(campaigns: DataFrame, events: DataFrame,
                                params: EngagementParams = EngagementParams(n=None, search=""),
                                accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of the delay per campaign from a mergeable
    quantile sketch (relative rank error ``1 / accuracy``)."""
    delays = first_open_delays(campaigns, events, params)
    return (delays.groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("openers"),
                 F.percentile_approx("delay", [0.5, 0.9], accuracy).alias("_q"))
            .select("campaign_id", "openers",
                    F.col("_q")[0].cast("double").alias("median_est"),
                    F.col("_q")[1].cast("double").alias("p90_est")))


SKETCH_BITS = 14  # 2 ** 14 registers: a standard error below 1%


def approx_campaign_reach(campaigns: DataFrame, members: DataFrame, events: DataFrame,
                          params: EngagementParams = EngagementParams(n=None, search=""),
                          rsd: float = 0.01) -> DataFrame:
    """Estimated distinct recipient emails and openers per sent campaign.

    Each audience is sketched once, and a campaign unites the sketches of its audiences,
    so members are never repeated for the campaigns that they belong to."""
    eng = Engagement(campaigns, members, events, params)
    lower = normalize_email(F.col("email"))
    sketches = (drop_blank_keys(members, ["profile_id", "email"]).groupBy("audience_id", "kind")
                .agg(F.hll_sketch_agg(lower, F.lit(SKETCH_BITS)).alias("sketch")))
    included = eng.chosen.select("campaign_id", F.explode("audiences").alias("audience_id")).distinct()
    reach = (included.join(audience_kinds(members), "audience_id").join(sketches, ["audience_id", "kind"])
             .groupBy("campaign_id")
             .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("recipients_est")))
    opened = eng.credited.where(F.col("opened") > 0).groupBy("campaign_id").agg(
        F.approx_count_distinct(lower, rsd).cast("double").alias("openers_est"))
    return (eng.chosen.select("campaign_id")
            .join(reach, "campaign_id", "left").join(opened, "campaign_id", "left")
            .select("campaign_id",
                    F.coalesce(F.col("recipients_est"), F.lit(0.0)).alias("recipients_est"),
                    F.coalesce(F.col("openers_est"), F.lit(0.0)).alias("openers_est")))


# Delivery metrics of the email service and the labels used for them.
DELIVERY_LABELS = {"Received Email": "received", "Bounced Email": "bounced",
                   "Unsubscribed": "unsubscribed", "Marked Email as Spam": "marked_spam"}


def campaign_deliverability(campaigns: DataFrame, members: DataFrame, events: DataFrame,
                            params: EngagementParams = EngagementParams(n=None, search="")
                            ) -> DataFrame:
    """Per chosen campaign: distinct recipient emails and the received, bounced,
    unsubscribed and spam-complaint events that name the campaign (by message
    id or campaign name) inside its attribution window, each event once, with
    rates per recipient.  No take-all fallback: an unsubscribe is only charged
    to a campaign that it names."""
    engine = Engagement(campaigns, members, events, params)
    labels = tuple(DELIVERY_LABELS.values())
    ids = labelled_metric_ids(events, DELIVERY_LABELS)
    named = engine.located(ids).groupBy("label", "message_id", "campaign_name", "segment") \
        .agg(F.count(F.lit(1)).alias("events"))
    named = named.persist(StorageLevel.MEMORY_AND_DISK)  # a few rows per campaign and segment, read twice
    counts = (Matcher(engine.segments, named).match(named).groupBy("campaign_id")
              .agg(*[F.sum(F.when(F.col("label") == lab, F.col("events")).otherwise(0)).alias(lab) for lab in labels]))
    out = (engine.chosen.select("campaign_id", F.col("campaign").alias("name"))
           .join(engine.reach(), "campaign_id", "left").join(counts, "campaign_id", "left")
           .select("campaign_id", "name",
                   *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                     for c in ("recipients", *labels)]))
    return out.select("*", *[F.when(F.col("recipients") > 0, F.col(lab) / F.col("recipients"))
                             .cast("double").alias(f"{lab}_rate")
                             for lab in ("bounced", "unsubscribed", "marked_spam")])


# Events after which an address should get no more mail.
STOP_SIGNALS = {"Bounced Email": "bounces", "Unsubscribed": "unsubscribes", "Marked Email as Spam": "complaints"}


def suppression_list(members: DataFrame, events: DataFrame) -> DataFrame:
    """Addresses still in an audience although their mail bounced, they unsubscribed or they
    complained, with their signals of each kind and the number of audiences to clean.

    Signals are counted per profile before they meet the members, so repeated member rows
    and busy profiles cost nothing."""
    signals = (drop_blank_keys(events.where(F.col("metric_name").isin(*STOP_SIGNALS)), ["profile_id"])
               .select("event_id", "metric_name", "profile_id", "datetime").dropDuplicates(["event_id"])
               .groupBy("profile_id").agg(*[F.count_if(F.col("metric_name") == name).alias(kind) for name, kind in STOP_SIGNALS.items()],
                                          F.max("datetime").alias("last_signal")))
    listed = drop_blank_keys(members, ["email"]).select("kind", "audience_id", "profile_id", normalize_email(F.col("email")).alias("email"))
    stopped = (listed.select("profile_id", "email").distinct().join(signals, "profile_id").groupBy("email")
               .agg(*[F.sum(kind).alias(kind) for kind in STOP_SIGNALS.values()], F.max("last_signal").alias("last_signal")))
    audiences = (listed.join(stopped.select("email"), "email", "left_semi").groupBy("email")
                 .agg(F.count_distinct("kind", "audience_id").alias("audiences")))
    return stopped.join(audiences, "email")
