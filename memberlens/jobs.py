"""One runner per report: ``runner(spark, tables_dir) -> DataFrame``.

Each runner scans the raw tables below ``tables_dir`` with their declared
schemas and returns the report's plan with default parameters.  Report plans
are lazy: callers decide whether to show, write or publish the result.
Runners whose job is to write (loads, publishing, batches, streams) write
below a fresh folder of the shared checkpoint root and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.models import anomalies, churn, propensity
from memberlens.operators.ranking import number_rows
from memberlens.plans import dashboard
from memberlens.plans import engagement as eng
from memberlens.plans import logins, loyalty, members, revenue, subscriptions
from memberlens.session import apply_defaults, scratch_path
from memberlens.sinks import publish
from memberlens.sources import loading
from memberlens.sources.tables import Tables
from memberlens.streaming import events as stream_events
from memberlens.streaming import logins as stream_logins
from memberlens.streaming import points as stream_points
from memberlens.streaming.common import table_stream


def _tables(spark: SparkSession, root: str) -> Tables:
    apply_defaults(spark)
    return Tables(spark, root)


# ---------------------------------------------------------------- subscriptions

def subscription_owners(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return subscriptions.subscription_owners(t.wp_posts, t.wp_postmeta, t.wp_users)


def paying_members(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return subscriptions.paying_members(t.wp_posts, t.wp_postmeta, t.wp_users)


def first_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return subscriptions.first_subscriptions(t.wp_posts, t.wp_postmeta, t.wp_users)


def cancel_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return subscriptions.cancel_counts(t.wp_posts, t.wp_postmeta, t.wp_users)


def subscriber_report(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return subscriptions.subscriber_report(t.wp_users, t.wp_usermeta, t.wp_posts, t.wp_postmeta)


def billing_plan_mix(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return subscriptions.billing_plan_mix(t.wp_posts, t.wp_postmeta, t.wp_users)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return subscriptions.order_totals(t.wp_posts, t.wp_postmeta)


def live_subscriptions_by_product(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return subscriptions.live_subscriptions_by_product(
        t.wp_posts, t.wp_woocommerce_order_items, t.wp_woocommerce_order_itemmeta)


def subscription_cohorts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return subscriptions.subscription_cohorts(t.wp_posts, t.wp_postmeta, t.wp_users)


def monthly_subscription_movements(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return subscriptions.monthly_subscription_movements(t.wp_posts, t.wp_postmeta)


# ---------------------------------------------------------------- logins

def login_report(spark: SparkSession, root: str, since: str = logins.DEFAULT_SINCE) -> DataFrame:
    t = _tables(spark, root)
    return logins.login_report(t.wp_simple_login_log, t.wp_users, since).drop("time")


def login_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return logins.login_daily_summary(_tables(spark, root).wp_simple_login_log)


def failed_login_sources(spark: SparkSession, root: str) -> DataFrame:
    return logins.failed_login_sources(_tables(spark, root).wp_simple_login_log)


def dormant_members(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    live = loyalty.live_owners(t.wp_posts, t.wp_postmeta, t.wp_users).select("user_id").distinct()
    return logins.dormant_members(t.wp_simple_login_log, live, t.wp_users)


# ---------------------------------------------------------------- loyalty

def points_ledger(spark: SparkSession, root: str, limit: int = loyalty.DEFAULT_LIMIT) -> DataFrame:
    t = _tables(spark, root)
    return loyalty.points_ledger(t.wp_wlpoints_user_points, t.wp_users, limit)


def required_unlocks(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.required_unlocks(_tables(spark, root).wp_wlpoints_point_rules)


def module_unlock_counts(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.module_unlock_counts(_tables(spark, root).wp_wlpoints_user_points)


def gold_stars(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return loyalty.gold_stars(t.wp_users, t.wp_posts, t.wp_postmeta,
                              t.wp_woocommerce_order_items, t.wp_woocommerce_order_itemmeta,
                              t.wp_wlpoints_user_points, t.wp_wlpoints_point_rules)


def gold_stars_distinct(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return loyalty.gold_stars(t.wp_users, t.wp_posts, t.wp_postmeta,
                              t.wp_woocommerce_order_items, t.wp_woocommerce_order_itemmeta,
                              t.wp_wlpoints_user_points, t.wp_wlpoints_point_rules,
                              distinct=True)


def module_progress(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return loyalty.module_progress(t.wp_users, t.wp_posts, t.wp_postmeta,
                                   t.wp_wlpoints_user_points, t.wp_wlpoints_point_rules)


def module_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return loyalty.module_popularity(t.wp_wlpoints_user_points, t.wp_wlpoints_point_rules)


def points_balance(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.points_balance(_tables(spark, root).wp_wlpoints_user_points)


def points_daily_flow(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.points_daily_flow(_tables(spark, root).wp_wlpoints_user_points)


# ---------------------------------------------------------------- revenue

def campaign_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return revenue.campaign_revenue(t.campaigns, t.audience_members, t.email_events, t.wp_posts, t.wp_postmeta)


def renewal_retention(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return revenue.renewal_retention(t.wp_posts, t.wp_postmeta)


def member_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return revenue.member_lifetime_value(t.wp_users, t.wp_posts, t.wp_postmeta)


# ---------------------------------------------------------------- engagement

def _engagement(spark: SparkSession, root: str, **params) -> eng.Engagement:
    t = _tables(spark, root)
    return eng.Engagement(t.campaigns, t.audience_members, t.email_events,
                          eng.EngagementParams(**params))


def recent_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return eng.recent_campaigns(_tables(spark, root).campaigns)


def campaign_windows(spark: SparkSession, root: str) -> DataFrame:
    return eng.campaign_windows(_tables(spark, root).campaigns)


def campaign_recipients(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return eng.campaign_recipients(t.campaigns, t.audience_members)


def audience_sizes(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return eng.audience_sizes(t.campaigns, t.audience_members)


def event_message_keys(spark: SparkSession, root: str) -> DataFrame:
    return eng.event_message_keys(_tables(spark, root).email_events)


def metric_catalog(spark: SparkSession, root: str) -> DataFrame:
    return eng.metric_catalog(_tables(spark, root).email_events)


def event_attribution(spark: SparkSession, root: str) -> DataFrame:
    return _engagement(spark, root).attributed.select(
        "campaign_id", "event_id", "label", "profile_id", "matched_by")


def attribution_stats(spark: SparkSession, root: str) -> DataFrame:
    return _engagement(spark, root).stats


def profile_engagement(spark: SparkSession, root: str) -> DataFrame:
    return _engagement(spark, root).profile_counts


def recipient_engagement(spark: SparkSession, root: str) -> DataFrame:
    return _engagement(spark, root).recipient_counts


def campaign_engagement(spark: SparkSession, root: str, n: int = 6,
                        search: str = "Newsletter") -> DataFrame:
    return _engagement(spark, root, n=n, search=search).totals()


def engagement_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return eng.engagement_by_horizon(t.campaigns, t.audience_members, t.email_events)


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return eng.campaign_performance(t.campaigns, t.audience_members, t.email_events)


def campaign_open_delay(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return eng.campaign_open_delay(t.campaigns, t.email_events)


def approx_open_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return eng.approx_open_delay_quantiles(t.campaigns, t.email_events)


def approx_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return eng.approx_campaign_reach(t.campaigns, t.audience_members, t.email_events)


def suppression_list(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return eng.suppression_list(t.audience_members, t.email_events)


def campaign_deliverability(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return eng.campaign_deliverability(t.campaigns, t.audience_members, t.email_events)


def hourly_engagement_profile(spark: SparkSession, root: str) -> DataFrame:
    return eng.hourly_engagement_profile(_tables(spark, root).email_events)


# ---------------------------------------------------------------- members

def member_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return members.member_profiles(t.wp_users, t.wp_usermeta)


def member_360(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return members.member_360(t.wp_users, t.wp_posts, t.wp_postmeta, t.wp_simple_login_log,
                              t.wp_wlpoints_user_points, t.email_events, t.audience_members)


def duplicate_email_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return members.duplicate_email_accounts(t.wp_users, t.audience_members)


def orphan_records_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return members.orphan_records_audit(
        t.wp_users, t.wp_usermeta, t.wp_posts, t.wp_postmeta, t.wp_woocommerce_order_items,
        t.wp_woocommerce_order_itemmeta, t.wp_simple_login_log, t.wp_wlpoints_user_points)


def eav_conflicts_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return members.eav_conflicts_audit(t.wp_usermeta, t.wp_postmeta)


def identity_graph(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return members.identity_graph(t.wp_users, t.wp_postmeta, t.audience_members)


def unengaged_subscribers(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    live = loyalty.live_owners(t.wp_posts, t.wp_postmeta, t.wp_users).select("user_id").distinct()
    totals = eng.campaign_engagement(t.campaigns, t.audience_members, t.email_events)
    return members.unengaged_subscribers(live, t.wp_users, totals)


def engagement_by_member_status(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    totals = eng.campaign_engagement(t.campaigns, t.audience_members, t.email_events)
    report = subscriptions.subscriber_report(t.wp_users, t.wp_usermeta, t.wp_posts, t.wp_postmeta)
    return members.engagement_by_member_status(totals, report)


def member_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the current accounts into a fresh dimension below the checkpoint root."""
    t = _tables(spark, root)
    snapshot = members.member_snapshot(t.wp_users, t.wp_usermeta)
    return members.merge_member_dimension(snapshot, scratch_path(spark, "member_dimension"))


# ---------------------------------------------------------------- loads and publishing

def relational_table_load(spark: SparkSession, root: str) -> DataFrame:
    _tables(spark, root)
    return loading.relational_table_load(spark, root, scratch_path(spark, "site_tables"))


def incremental_events_load(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return loading.incremental_events_load(t.email_events, scratch_path(spark, "event_store"),
                                           batch_rows=50_000)


def publish_login_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the login report to a destination and read it back as text."""
    t = _tables(spark, root)
    report = logins.login_report(t.wp_simple_login_log, t.wp_users).drop("time")
    dest = scratch_path(spark, "published/logged_in")
    publish.publish_table(report, dest)
    return publish.read_published(spark, dest).withColumn("id", F.col("id").cast("bigint"))


def global_row_numbers(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    report = logins.login_report(t.wp_simple_login_log, t.wp_users)
    return number_rows(report, [F.col("time"), F.col("id")], "row_no").select("row_no", "id")


def batch_upload(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    ledger = loyalty.points_ledger(t.wp_wlpoints_user_points, t.wp_users)
    out = publish.write_batches(ledger, scratch_path(spark, "batches/bundle_credits"), "position")
    return out.select("position", "sheet_row", "batch", "start_row")


def _ledger_cells(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    ledger = loyalty.points_ledger(t.wp_wlpoints_user_points, t.wp_users)
    return publish.as_text(ledger, {"position": "position", **loyalty.POINTS_LEDGER_HEADERS})


def cell_coercion(spark: SparkSession, root: str) -> DataFrame:
    cells = _ledger_cells(spark, root)
    typed = publish.coerce_cells(cells, {"position": "bigint", "Date": "date", "Points": "bigint"})
    return typed.select("position", F.col("Date").alias("date"), F.col("Email").alias("email"),
                        F.col("Points").alias("points"), F.col("Status").alias("status"),
                        "parse_errors")


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    ledger = loyalty.points_ledger(t.wp_wlpoints_user_points, t.wp_users)
    grid = publish.text_grid(ledger, loyalty.POINTS_LEDGER_HEADERS, ["position"])
    return publish.table_shape(grid)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    _tables(spark, root)
    return dashboard.dashboard_refresh(spark, root, scratch_path(spark, "dashboard"))


# ---------------------------------------------------------------- streaming

def stream_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    _tables(spark, root)
    base = scratch_path(spark, "stream_event_dedup")
    return stream_events.stream_event_dedup(
        table_stream(spark, root, "email_events"), f"{base}/events", f"{base}/checkpoint")


def stream_engagement_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    base = scratch_path(spark, "stream_engagement_counts")
    return stream_events.stream_engagement_counts(
        table_stream(spark, root, "email_events"), eng.labelled_metric_ids(t.email_events),
        f"{base}/counts", f"{base}/checkpoint")


def stream_campaign_engagement(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    base = scratch_path(spark, "stream_campaign_engagement")
    return stream_events.stream_campaign_engagement(
        table_stream(spark, root, "email_events"), t.campaigns, t.audience_members,
        f"{base}/store", f"{base}/published", f"{base}/checkpoint")


def stream_login_failure_windows(spark: SparkSession, root: str) -> DataFrame:
    _tables(spark, root)
    base = scratch_path(spark, "stream_login_failure_windows")
    return stream_logins.stream_login_failure_windows(
        table_stream(spark, root, "wp_simple_login_log"), f"{base}/windows", f"{base}/checkpoint")


def stream_brute_force_alerts(spark: SparkSession, root: str) -> DataFrame:
    _tables(spark, root)
    base = scratch_path(spark, "stream_brute_force_alerts")
    return stream_logins.stream_brute_force_alerts(
        table_stream(spark, root, "wp_simple_login_log"), f"{base}/counts", f"{base}/checkpoint")


def stream_login_sessions(spark: SparkSession, root: str) -> DataFrame:
    _tables(spark, root)
    base = scratch_path(spark, "stream_login_sessions")
    return stream_logins.stream_login_sessions(
        table_stream(spark, root, "wp_simple_login_log"), f"{base}/sessions", f"{base}/checkpoint")


def stream_points_balance(spark: SparkSession, root: str) -> DataFrame:
    _tables(spark, root)
    base = scratch_path(spark, "stream_points_balance")
    return stream_points.stream_points_balance(
        table_stream(spark, root, "wp_wlpoints_user_points"), f"{base}/balances",
        f"{base}/checkpoint")


# ---------------------------------------------------------------- models and sketches

def approx_heavy_logins(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.approx_heavy_logins(_tables(spark, root).wp_simple_login_log)


def login_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return anomalies.login_anomaly_scores(t.wp_simple_login_log, t.wp_users)


def churn_model(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    training = churn.churn_training_set(t.wp_users, t.wp_posts, t.wp_postmeta,
                                        t.wp_simple_login_log, t.wp_wlpoints_user_points,
                                        t.email_events, t.audience_members)
    return churn.churn_model(training, scratch_path(spark, "churn_model")).scores


def churn_scores_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_by_cohort(churn_model(spark, root), first_subscriptions(spark, root))


def engagement_propensity(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return propensity.engagement_propensity(t.campaigns, t.audience_members, t.email_events,
                                            t.wp_users, t.wp_posts, t.wp_postmeta)
