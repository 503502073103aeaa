"""Loyalty points: the ledger report, balances and module unlocks (gold stars)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.text import POINTS_STATUS_LABELS, fill_missing, map_labels, normalize_email
from memberlens.functions.times import epoch_day_number, epoch_to_day, epoch_to_instant
from memberlens.operators.ranking import day_cutoff, number_rows
from memberlens.operators.relational import (
    broadcast_bounded,
    exclude_ids,
    join_users,
    product_lines,
    with_count_equal_to,
)
from memberlens.plans.subscriptions import (
    MEMBERSHIP_PRODUCTS,
    live_subscriptions,
    subscription_owners,
)

DEFAULT_LIMIT = 1_499_999
UNLOCK_TRIGGER = "wlm_add_to_membership"
REDEEMED = "redeemed"

# Rule and module ids that never count towards unlocks.
EXCLUDED_MODULES = (5, 6, 10, 16, 21, 25, 31, 39, 48, *range(65, 76), 104, 107)


def points_ledger(points: DataFrame, users: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` latest transactions of known users, numbered oldest first.

    Selection sorts by time descending, then email, points and status ascending;
    ``position`` numbers the kept rows by time, email, points and status.
    Instead of one task merging a top-``limit`` heap, the cut-off day is found
    from daily counts and only rows on or after it are ranked, with global
    numbering that spreads the sort over range partitions.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    known = join_users(points, users, "user_id", ["user_email"]).select(
        "transaction_date",
        epoch_day_number(F.col("transaction_date")).alias("_day"),
        normalize_email(F.col("user_email")).alias("email"),
        F.coalesce(F.col("user_points"), F.lit(0)).alias("points"),
        fill_missing(map_labels(F.col("points_status"), POINTS_STATUS_LABELS), "").alias("status"),
    )
    tie = [F.col("email").asc(), F.col("points").asc(), F.col("status").asc()]
    if limit == 0:
        kept = known.where(F.lit(False))
    else:
        daily = known.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
        cut = day_cutoff(daily, "_day", "_n", limit)
        if cut is None:
            kept = known
        else:
            near = known.where(F.col("_day") >= cut)
            ranked = number_rows(near, [F.col("transaction_date").desc(), *tie], "_rank")
            kept = ranked.where(F.col("_rank") <= limit).drop("_rank")
    numbered = number_rows(kept, [F.col("transaction_date").asc(), *tie], "position")
    return numbered.select(
        "position",
        epoch_to_day(F.col("transaction_date")).alias("date"),
        "email", "points", "status")


POINTS_LEDGER_HEADERS = {"date": "Date", "email": "Email", "points": "Points", "status": "Status"}
POINTS_LEDGER_ORDER = ("position",)


def unlock_rules(rules: DataFrame, excluded: Sequence[int] = EXCLUDED_MODULES) -> DataFrame:
    """Rules that count as required unlocks."""
    return exclude_ids(rules.where((F.col("trigger_slug") == UNLOCK_TRIGGER)
                                   & F.col("trigger_points").isNotNull()), "id", excluded)


def required_unlocks(rules: DataFrame, excluded: Sequence[int] = EXCLUDED_MODULES) -> DataFrame:
    """One row: the number of qualifying unlock rules (a count, not a sum)."""
    return unlock_rules(rules, excluded).agg(F.count(F.lit(1)).alias("required"))


def redemptions(points: DataFrame) -> DataFrame:
    return points.where((F.col("points_flag") == REDEEMED) & F.col("module_id").isNotNull())


def module_unlock_counts(points: DataFrame, excluded: Sequence[int] = EXCLUDED_MODULES) -> DataFrame:
    """Distinct non-excluded modules redeemed per account (deleted accounts too)."""
    return (exclude_ids(redemptions(points), "module_id", excluded)
            .groupBy("user_id").agg(F.count_distinct("module_id").alias("unlocked")))


def live_owners(posts: DataFrame, postmeta: DataFrame, users: DataFrame) -> DataFrame:
    """``(subscription_id, user_id)`` of live subscriptions with a resolved owner."""
    owned = subscription_owners(live_subscriptions(posts), postmeta, users)
    return owned.select("subscription_id", "user_id")


def gold_stars(users: DataFrame, posts: DataFrame, postmeta: DataFrame, items: DataFrame,
               itemmeta: DataFrame, points: DataFrame, rules: DataFrame,
               products: Sequence[str] = MEMBERSHIP_PRODUCTS,
               excluded: Sequence[int] = EXCLUDED_MODULES,
               distinct: bool = False) -> DataFrame:
    """Members of a live membership whose count of distinct redeemed modules equals
    the number of required unlock rules.

    One row per (live subscription, matching line) unless ``distinct``.  Counts
    are compared, not sets.  The required count stays inside the plan as a
    one-row table joined on equality, so both counts come from one snapshot.
    """
    required = required_unlocks(rules, excluded).where(F.col("required") > 0)
    unlocked = module_unlock_counts(points, excluded)
    qualified = with_count_equal_to(unlocked, "unlocked", required, "required") \
        .select("user_id", "unlocked", "required")
    lines = product_lines(items, itemmeta, products)
    live = live_owners(posts, postmeta, users)
    matched = live.join(lines.withColumnRenamed("order_id", "subscription_id"), "subscription_id")
    accounts = users.select(F.col("ID").alias("user_id"),
                            normalize_email(F.col("user_email")).alias("email"))
    rows = matched.join(qualified, "user_id").join(accounts, "user_id")
    if distinct:
        return rows.select("user_id", "email", "unlocked", "required").dropDuplicates(["user_id"])
    return rows.select("user_id", "email")


def module_progress(users: DataFrame, posts: DataFrame, postmeta: DataFrame,
                    points: DataFrame, rules: DataFrame,
                    excluded: Sequence[int] = EXCLUDED_MODULES) -> DataFrame:
    """For each live member: required modules done and missing, extra modules, and
    whether they are complete by count (the gold-stars test) or by set."""
    required_ids = unlock_rules(rules, excluded).select(F.col("id").alias("module_id")) \
        .withColumn("_req", F.lit(True))
    n_required = required_unlocks(rules, excluded)
    redeemed = (exclude_ids(redemptions(points), "module_id", excluded)
                .select("user_id", "module_id").distinct()
                .join(broadcast_bounded(required_ids, rules.count()), "module_id", "left"))
    per_user = redeemed.groupBy("user_id").agg(
        F.count_if(F.coalesce(F.col("_req"), F.lit(False))).alias("done"),
        F.count_if(F.col("_req").isNull()).alias("extra"))
    # The rules table is a small fixed dimension: its count is a scalar.
    required = F.lit(n_required.first()["required"]).cast("bigint")
    members = live_owners(posts, postmeta, users).select("user_id").distinct()
    done = F.coalesce(F.col("done"), F.lit(0))
    extra = F.coalesce(F.col("extra"), F.lit(0))
    return (members.join(per_user, "user_id", "left")
            .select("user_id", done.alias("done"), extra.alias("extra"),
                    (required - done).alias("missing"),
                    ((done + extra) == required).alias("complete_by_count"),
                    (required == done).alias("complete_by_set")))


def module_popularity(points: DataFrame, rules: DataFrame,
                      excluded: Sequence[int] = EXCLUDED_MODULES) -> DataFrame:
    """Members and redemptions per redeemed module, with its rule name and
    whether it is required."""
    required_ids = unlock_rules(rules, excluded).select(F.col("id").alias("module_id")) \
        .withColumn("required", F.lit(True))
    names = rules.select(F.col("id").alias("module_id"), "rule_name")
    per_module = redemptions(points).groupBy("module_id").agg(
        F.count_distinct("user_id").alias("members"),
        F.count(F.lit(1)).alias("redemptions"))
    n_rules = rules.count()
    return (per_module.join(broadcast_bounded(names, n_rules), "module_id", "left")
            .join(broadcast_bounded(required_ids, n_rules), "module_id", "left")
            .select("module_id", "rule_name", "members", "redemptions",
                    F.coalesce(F.col("required"), F.lit(False)).alias("required")))


def _status_sums(points: DataFrame):
    pts = F.coalesce(F.col("user_points"), F.lit(0))
    return [F.sum(F.when(F.col("points_status") == s, pts).otherwise(0)).cast("bigint").alias(s)
            for s in ("added", "deducted", "expired")]


def points_balance(points: DataFrame) -> DataFrame:
    """Points added, deducted and expired per account, the balance, the number of
    transactions and the latest one."""
    return (points.groupBy("user_id")
            .agg(*_status_sums(points),
                 F.count(F.lit(1)).alias("transactions"),
                 F.max("transaction_date").alias("_last"))
            .select("user_id", "added", "deducted", "expired",
                    (F.col("added") - F.col("deducted") - F.col("expired")).alias("balance"),
                    "transactions",
                    epoch_to_instant(F.col("_last")).alias("last_transaction")))


def points_daily_flow(points: DataFrame) -> DataFrame:
    """Points added, deducted and expired per UTC day, with rows and members."""
    return (points.groupBy(epoch_to_day(F.col("transaction_date")).alias("day"))
            .agg(*_status_sums(points),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("user_id").alias("members")))
