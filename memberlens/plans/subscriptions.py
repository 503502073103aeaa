"""Subscriptions, orders and the subscriber report.

Subscriptions and orders share ``wp_posts``; a subscription links to its first
order through ``post_parent`` and to its owner through the ``_customer_user``
attribute in ``wp_postmeta``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.text import (
    BILLING_PERIOD_LABELS,
    SUBSCRIPTION_STATUS_LABELS,
    digits_to_long,
    fill_missing,
    full_name,
    is_missing,
    map_labels,
    normalize_email,
)
from memberlens.functions.times import calendar_date, month_start
from memberlens.operators.attributes import attribute_columns, attribute_value, has_attribute
from memberlens.operators.ranking import first_per_key

SUBSCRIPTION = "shop_subscription"
ORDER = "shop_order"
PENDING = "wc-pending"
COMPLETED = "wc-completed"
CANCELLED = "wc-cancelled"
LIVE_STATUSES = ("wc-active", "wc-on-hold", "wc-pending-cancel")

# Products that grant a membership, compared as text.
MEMBERSHIP_PRODUCTS = ("52101", "52102", "52110", "52111", "52112", "52120", "52121",
                       "52130", "60007")


def subscriptions(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("post_type") == SUBSCRIPTION)


def started_subscriptions(posts: DataFrame) -> DataFrame:
    """Subscriptions whose status is known and not pending."""
    return posts.where((F.col("post_type") == SUBSCRIPTION) & (F.col("post_status") != PENDING))


def live_subscriptions(posts: DataFrame, statuses: Sequence[str] = LIVE_STATUSES) -> DataFrame:
    return posts.where((F.col("post_type") == SUBSCRIPTION) & F.col("post_status").isin(*statuses))


def post_owner(postmeta: DataFrame, users: DataFrame) -> DataFrame:
    """``(post_id, user_id)`` for posts whose greatest ``_customer_user`` value is
    plain digits naming an existing account."""
    owner = attribute_value(postmeta, "post_id", "_customer_user", "post_id", "_owner_text")
    owner = owner.select("post_id", digits_to_long(F.col("_owner_text")).alias("user_id"))
    accounts = users.select(F.col("ID").alias("user_id"))
    return owner.where(F.col("user_id").isNotNull()).join(accounts, "user_id", "left_semi")


def subscription_owners(posts: DataFrame, postmeta: DataFrame, users: DataFrame) -> DataFrame:
    """One row per subscription post whose owner attribute resolves to an account."""
    subs = subscriptions(posts).select(
        F.col("ID").alias("subscription_id"), "post_date", "post_status", "post_parent")
    owners = post_owner(postmeta, users).withColumnRenamed("post_id", "subscription_id")
    return subs.join(owners, "subscription_id").select(
        "subscription_id", "user_id", "post_date", "post_status", "post_parent")


def paid_subscriptions(owned: DataFrame, posts: DataFrame) -> DataFrame:
    """Non-pending owned subscriptions whose parent is a completed shop order."""
    completed = posts.where((F.col("post_type") == ORDER) & (F.col("post_status") == COMPLETED)) \
        .select(F.col("ID").alias("post_parent"))
    started = owned.where((F.col("post_status") != PENDING) & (F.col("post_parent") > 0))
    return started.join(completed, "post_parent", "left_semi")


def paying_members(posts: DataFrame, postmeta: DataFrame, users: DataFrame,
                   owned: DataFrame | None = None) -> DataFrame:
    """Accounts with at least one paid subscription, and how many they have."""
    owned = owned if owned is not None else subscription_owners(posts, postmeta, users)
    return (paid_subscriptions(owned, posts).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("paid_subscriptions")))


def billing_periods(postmeta: DataFrame) -> DataFrame:
    """``(post_id, billing_period)``: the greatest non-null value per post."""
    return attribute_value(postmeta, "post_id", "_billing_period", "post_id", "billing_period")


def first_subscriptions(posts: DataFrame, postmeta: DataFrame, users: DataFrame,
                        owned: DataFrame | None = None) -> DataFrame:
    """Each account's earliest non-pending subscription; equal dates go to the lower id."""
    owned = owned if owned is not None else subscription_owners(posts, postmeta, users)
    started = owned.where(F.col("post_status") != PENDING)
    first = first_per_key(started, "user_id", ["post_date", "subscription_id"], ["post_status"])
    periods = billing_periods(postmeta).withColumnRenamed("post_id", "subscription_id")
    return first.join(periods, "subscription_id", "left").select(
        "user_id", "subscription_id", "post_date", "post_status", "billing_period")


def cancel_counts(posts: DataFrame, postmeta: DataFrame, users: DataFrame,
                  owned: DataFrame | None = None) -> DataFrame:
    """Cancelled subscriptions per account; accounts without cancels are absent."""
    owned = owned if owned is not None else subscription_owners(posts, postmeta, users)
    return (owned.where(F.col("post_status") == CANCELLED).groupBy("user_id")
            .agg(F.count_distinct("subscription_id").alias("cancels")))


def member_names(usermeta: DataFrame) -> DataFrame:
    """``(user_id, first_name, last_name)`` with the greatest value per key."""
    return attribute_columns(usermeta, "user_id", ["first_name", "last_name"])


def member_subscription_summary(posts: DataFrame, postmeta: DataFrame,
                                users: DataFrame) -> DataFrame:
    """Per account, in one aggregation over its owned subscriptions: whether it
    pays (a non-pending subscription with a completed parent order), its first
    non-pending subscription (earliest date, then lowest id), its numbers of
    cancelled and of non-pending subscriptions, and whether any is live.
    Owners are resolved once for all of them."""
    owned = subscription_owners(posts, postmeta, users)
    completed = (posts.where((F.col("post_type") == ORDER) & (F.col("post_status") == COMPLETED))
                 .select(F.col("ID").alias("post_parent"), F.lit(True).alias("_completed_parent")))
    marked = owned.join(completed, "post_parent", "left")
    started = F.col("post_status") != PENDING
    paid = started & (F.col("post_parent") > 0) & F.col("_completed_parent").isNotNull()
    return (marked.groupBy("user_id")
            .agg(F.max(paid).alias("paying"),
                 F.min(F.when(started, F.struct("post_date", "subscription_id", "post_status")))
                 .alias("_first"),
                 F.count_if(F.col("post_status") == CANCELLED).alias("cancels"),
                 F.count_if(started).alias("subscriptions"),
                 F.max(F.col("post_status").isin(*LIVE_STATUSES)).alias("live"))
            .select("user_id", "paying", F.col("_first.post_date").alias("post_date"),
                    F.col("_first.subscription_id").alias("subscription_id"),
                    F.col("_first.post_status").alias("post_status"), "cancels",
                    "subscriptions", "live"))


def subscriber_report(users: DataFrame, usermeta: DataFrame, posts: DataFrame,
                      postmeta: DataFrame) -> DataFrame:
    """One row per paying member: first subscription's date, status and plan,
    lower-cased email, display name and number of cancelled subscriptions.

    A member who cancelled and rejoined shows the first subscription's status.
    """
    summary = member_subscription_summary(posts, postmeta, users).where(F.col("paying"))
    periods = billing_periods(postmeta).withColumnRenamed("post_id", "subscription_id")
    names = member_names(usermeta)
    accounts = users.select(F.col("ID").alias("user_id"), "user_email")
    plan = F.col("billing_period")
    return (summary.join(periods, "subscription_id", "left")
            .join(accounts, "user_id")
            .join(names, "user_id", "left")
            .select(
                "user_id",
                calendar_date(F.col("post_date")).alias("date"),
                normalize_email(F.col("user_email")).alias("email"),
                full_name(F.col("first_name"), F.col("last_name")).alias("name"),
                map_labels(F.col("post_status"), SUBSCRIPTION_STATUS_LABELS).alias("status"),
                F.when(is_missing(plan), F.lit(""))
                .otherwise(map_labels(plan, BILLING_PERIOD_LABELS)).alias("payment_plan"),
                F.col("cancels").cast("bigint").alias("number_of_cancels"),
            ))


SUBSCRIBER_REPORT_HEADERS = {
    "date": "Date", "email": "Email", "name": "Name", "status": "Status",
    "payment_plan": "Payment Plan", "number_of_cancels": "Number of Cancels",
}
SUBSCRIBER_REPORT_ORDER = ("date", "email", "user_id")


def billing_plan_mix(posts: DataFrame, postmeta: DataFrame, users: DataFrame) -> DataFrame:
    """Subscriptions and distinct owners per (billing period, status)."""
    subs = subscriptions(posts).select(F.col("ID").alias("post_id"), "post_status")
    periods = billing_periods(postmeta)
    owners = post_owner(postmeta, users)
    return (subs.join(periods, "post_id", "left").join(owners, "post_id", "left")
            .select(fill_missing(F.col("billing_period"), "").alias("billing_period"),
                    "post_status", "post_id", "user_id")
            .groupBy("billing_period", "post_status")
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.count_distinct("user_id").alias("owners")))


def order_totals(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Each shop order with owner, status, kind (renewal, parent, other) and total."""
    orders = posts.where(F.col("post_type") == ORDER).select(
        F.col("ID").alias("order_id"), "post_date", "post_status")
    attrs = attribute_columns(postmeta.where(F.col("meta_key").isin(
        "_order_total", "_customer_user", "_subscription_renewal")),
        "post_id", ["_order_total", "_customer_user", "_subscription_renewal"],
        out_id="order_id",
        aliases={"_order_total": "total_text", "_customer_user": "owner_text",
                 "_subscription_renewal": "renewal_text"})
    renewal_rows = has_attribute(postmeta, "post_id", "_subscription_renewal", "order_id") \
        .withColumn("_renewal", F.lit(True))
    parents = subscriptions(posts).where(F.col("post_parent") > 0) \
        .select(F.col("post_parent").alias("order_id")).distinct() \
        .withColumn("_parent", F.lit(True))
    kind = (F.when(F.col("_renewal"), F.lit("renewal"))
            .when(F.col("_parent"), F.lit("parent")).otherwise(F.lit("other")))
    return (orders.join(attrs, "order_id", "left")
            .join(renewal_rows, "order_id", "left")
            .join(parents, "order_id", "left")
            .select("order_id", "post_date", "post_status", kind.alias("kind"),
                    digits_to_long(F.col("owner_text")).alias("owner_id"),
                    digits_to_long(F.col("renewal_text")).alias("renewal_of"),
                    F.trim(F.col("total_text")).try_cast("decimal(12,2)").alias("total")))


def live_subscriptions_by_product(posts: DataFrame, items: DataFrame, itemmeta: DataFrame,
                                  products: Sequence[str] = MEMBERSHIP_PRODUCTS) -> DataFrame:
    """Live subscriptions per product id found on their line items."""
    live = live_subscriptions(posts).select(F.col("ID").alias("order_id"))
    lines = items.where(F.col("order_item_type") == "line_item") \
        .select("order_item_id", "order_id").join(live, "order_id", "left_semi")
    pids = itemmeta.where((F.col("meta_key") == "_product_id") & F.col("meta_value").isNotNull()) \
        .select("order_item_id", F.col("meta_value").alias("product_id"))
    return (lines.join(pids, "order_item_id")
            .groupBy("product_id")
            .agg(F.count_distinct("order_id").alias("live_subscriptions"))
            .withColumn("membership", F.col("product_id").isin(*products)))


def subscription_cohorts(posts: DataFrame, postmeta: DataFrame, users: DataFrame) -> DataFrame:
    """Members by month of first subscription: still live, first cancelled, paying."""
    summary = member_subscription_summary(posts, postmeta, users) \
        .where(F.col("subscription_id").isNotNull())
    return (summary.groupBy(month_start(F.col("post_date")).alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("members"),
                 F.count_if(F.coalesce(F.col("live"), F.lit(False))).alias("live_now"),
                 F.count_if(F.col("post_status") == CANCELLED).alias("first_cancelled"),
                 F.count_if(F.coalesce(F.col("paying"), F.lit(False))).alias("paying")))


def monthly_subscription_movements(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Per month: new subscriptions, completed renewal orders and renewal revenue."""
    new = started_subscriptions(posts).select(
        month_start(F.col("post_date")).alias("month"),
        F.lit(1).alias("new"), F.lit(0).alias("renewal"),
        F.lit(None).cast("decimal(18,2)").alias("amount"))
    renewal_ids = has_attribute(postmeta, "post_id", "_subscription_renewal", "ID")
    totals = attribute_value(postmeta, "post_id", "_order_total", "ID", "total_text")
    renewals = (posts.where((F.col("post_type") == ORDER) & (F.col("post_status") == COMPLETED))
                .join(renewal_ids, "ID", "left_semi")
                .join(totals, "ID", "left")
                .select(month_start(F.col("post_date")).alias("month"),
                        F.lit(0).alias("new"), F.lit(1).alias("renewal"),
                        F.trim(F.col("total_text")).try_cast("decimal(18,2)").alias("amount")))
    return (new.unionByName(renewals).groupBy("month")
            .agg(F.sum("new").cast("bigint").alias("new_subscriptions"),
                 F.sum("renewal").cast("bigint").alias("completed_renewals"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)")
                 .alias("renewal_revenue")))
