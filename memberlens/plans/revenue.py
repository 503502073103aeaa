"""What campaigns, subscriptions and members brought in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions.text import fill_missing, normalize_email
from memberlens.functions.times import month_start
from memberlens.operators.attributes import attribute_value
from memberlens.operators.relational import drop_blank_keys
from memberlens.plans.engagement import Engagement, EngagementParams
from memberlens.plans.subscriptions import (
    billing_periods,
    order_totals,
    post_owner,
    started_subscriptions,
)

COMPLETED = "wc-completed"
REFUNDED = "wc-refunded"
AMOUNT = "decimal(18,2)"


def latest_open_click(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """Give each order its buyer's latest click that still counts: an as-of join with expiry.

    ``orders`` have ``buyer, at, segment``; ``clicks`` have ``buyer, at, segment, past`` and are
    valid up to, but not in, segment ``past``; ties in time go to the greatest ``preference``.
    Returns the orders with ``click``, null without one.

    Each click is carried into the later segments in which its buyer ordered.  As no click
    expires inside a segment, the latest one before an order is then a running maximum,
    and a buyer with many orders is spread over segments."""
    ordered = orders.select("buyer", "segment").distinct()
    carried = (clicks.withColumnRenamed("segment", "first").join(ordered, "buyer")
               .where((F.col("segment") >= F.col("first")) & (F.col("segment") < F.col("past"))))
    names = [c for c in orders.columns if c not in ("buyer", "segment", "at")]
    rows = carried.select("buyer", "segment", "at", F.struct("at", "preference", "campaign_id").alias("click")).unionByName(
        orders.withColumn("order", F.struct(*names)).drop(*names), allowMissingColumns=True)
    upto = Window.partitionBy("buyer", "segment").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("click", F.max("click").over(upto)).where("order is not null")
            .select("buyer", "segment", "at", "order.*", "click"))


def campaign_revenue(campaigns: DataFrame, members: DataFrame, events: DataFrame, posts: DataFrame, postmeta: DataFrame,
                     params: EngagementParams = EngagementParams(n=None, search="", fallback=False)) -> DataFrame:
    """Completed orders, other than renewals, credited to the campaign that the buyer clicked
    last before ordering, while that campaign's window was open.

    One row per chosen campaign, also without orders.  Of clicks at the same time one that
    names the campaign's message wins, then the latest campaign, then the smallest id."""
    engine = Engagement(campaigns, members, events, params)
    emails = attribute_value(postmeta, "post_id", "_billing_email", "order_id", "email")
    bought = (order_totals(posts, postmeta).where((F.col("post_status") == COMPLETED) & (F.col("kind") != "renewal"))
              .join(emails, "order_id").where("email != ''")
              # site times are in UTC
              .select("order_id", "total", normalize_email(F.col("email")).alias("buyer"),
                      F.to_timestamp(F.concat(F.col("post_date").cast("string"), F.lit("+00:00"))).alias("at")))
    orders = engine.segments.locate(bought, "at")
    buyers = orders.select("buyer").distinct()
    profiles = (drop_blank_keys(members, ["profile_id"]).select("profile_id", normalize_email(F.col("email")).alias("buyer"))
                .join(buyers, "buyer", "left_semi").distinct())
    # The better campaign of two clicks at the same time has the greater rank.
    ranks = engine.chosen.select("campaign_id", F.row_number().over(
        Window.orderBy(F.col("anchor"), F.col("campaign_id").desc())).alias("rank"))
    past = campaigns.sparkSession.createDataFrame(
        [(c, first_past[1]) for c, first_past in engine.segments.range.items()], "campaign_id string, past int")
    clicked = engine.matcher.match(engine.window_events.where("label = 'clicked'"))
    clicks = (clicked.join(profiles, "profile_id").join(F.broadcast(ranks.join(past, "campaign_id")), "campaign_id")
              .select("buyer", F.col("datetime").alias("at"), "segment", "past", "campaign_id",
                      F.struct((F.col("matched_by") == "message").alias("message"), "rank").alias("preference"))
              .distinct())
    credited = latest_open_click(orders, clicks).where("click is not null").groupBy(F.col("click.campaign_id").alias("campaign_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("buyer").alias("buyers"), F.sum("total").alias("revenue"))
    return (engine.chosen.select("campaign_id", F.col("campaign").alias("name")).join(credited, "campaign_id", "left")
            .select("campaign_id", "name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders", "buyers")],
                    F.coalesce("revenue", F.lit(0)).cast(AMOUNT).alias("revenue")))


def _months(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def renewal_retention(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Of the subscriptions begun in a month, how many paid a renewal in each later month.

    One row per month and billing period with subscriptions, and per month from the first up
    to that of the latest renewal of all; months without renewals show 0."""
    begun = (started_subscriptions(posts).select(F.col("ID").alias("post_id"), month_start(F.col("post_date")).alias("cohort_month"))
             .join(billing_periods(postmeta), "post_id", "left")
             .select("post_id", "cohort_month", fill_missing(F.col("billing_period"), "").alias("billing_period")))
    paid = (order_totals(posts, postmeta).where((F.col("post_status") == COMPLETED) & F.col("renewal_of").isNotNull())
            .select(F.col("renewal_of").alias("post_id"), _months(F.col("post_date")).alias("paid_month")).distinct()
            .join(begun, "post_id").withColumn("month_no", (F.col("paid_month") - _months(F.col("cohort_month"))).cast("int")))
    keys = ["cohort_month", "billing_period"]
    renewed = paid.groupBy(*keys, "month_no").agg(F.count(F.lit(1)).alias("renewed"))
    latest = paid.agg(F.max("paid_month").alias("latest"))
    # A calendar for every cohort, so that a month without renewals is there too.
    last = F.col("latest") - _months(F.col("cohort_month"))
    calendar = (begun.groupBy(*keys).agg(F.count(F.lit(1)).alias("subscriptions")).join(F.broadcast(latest))
                .where(last >= 0).withColumn("month_no", F.explode(F.sequence(F.lit(0), last.cast("int")))))
    return (calendar.join(renewed, [*keys, "month_no"], "left")
            .select(*keys, "month_no", "subscriptions", F.coalesce("renewed", F.lit(0)).cast("bigint").alias("renewed"))
            .withColumn("retention", F.col("renewed") / F.col("subscriptions")))


def member_lifetime_value(users: DataFrame, posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """What each account with a paid order has paid, less refunds, of completed and refunded
    orders of every kind."""
    refund = attribute_value(postmeta, "post_id", "_refund_amount", "ID", "amount")
    refunds = (posts.where("post_type = 'shop_order_refund'").join(refund, "ID")
               .groupBy(F.col("post_parent").alias("order_id"))
               .agg(F.sum(F.trim("amount").try_cast("decimal(12,2)")).alias("refunded")))
    orders = order_totals(posts, postmeta).where(F.col("post_status").isin(COMPLETED, REFUNDED))
    return (orders.join(post_owner(postmeta, users).withColumnRenamed("post_id", "order_id"), "order_id")
            .join(refunds, "order_id", "left").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT).alias(name) for c, name in (("total", "gross"), ("refunded", "refunded"))],
                 F.min("post_date").alias("first_order"), F.max("post_date").alias("last_order"))
            .select("user_id", "orders", "gross", "refunded", (F.col("gross") - F.col("refunded")).cast(AMOUNT).alias("net"),
                    "first_order", "last_order"))
