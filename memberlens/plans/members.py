"""Member-level views: profiles, the 360 view, duplicates and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.functions.text import digits_to_long, full_name, normalize_email
from memberlens.operators.attributes import attribute_columns
from memberlens.operators.graph import connected_components
from memberlens.operators.ranking import first_per_key
from memberlens.operators.relational import attach_counts
from memberlens.plans import engagement as eng
from memberlens.plans import loyalty
from memberlens.plans import subscriptions as subs
from memberlens.sinks.versioned import VersionedTable

PROFILE_KEYS = ("first_name", "last_name", "billing_phone")


def member_profiles(users: DataFrame, usermeta: DataFrame) -> DataFrame:
    """One row per account with first name, last name, full name and phone."""
    attrs = attribute_columns(usermeta, "user_id", PROFILE_KEYS)
    accounts = users.select(F.col("ID").alias("user_id"),
                            normalize_email(F.col("user_email")).alias("email"))
    return accounts.join(attrs, "user_id", "left").select(
        "user_id", "email", "first_name", "last_name",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "billing_phone")


def profile_emails(members: DataFrame) -> DataFrame:
    """Distinct ``(profile_id, email)`` with lower-cased, non-empty emails."""
    return (members.where(F.col("profile_id").isNotNull() & F.col("email").isNotNull()
                          & (F.col("email") != ""))
            .select("profile_id", normalize_email(F.col("email")).alias("email")).distinct())


def email_activity(events: DataFrame, members: DataFrame) -> DataFrame:
    """All-time opens and clicks per lower-cased email, through the profiles
    that carry that email.  Events are reduced per profile before the join, so
    a profile holding a large share of events is one row by then."""
    metric_ids = eng.labelled_metric_ids(events)
    ev = eng.engagement_events(events, metric_ids)
    per_profile = (ev.where(F.col("profile_id").isNotNull())
                   .groupBy("profile_id")
                   .agg(F.count_if(F.col("label") == "opened").alias("opened"),
                        F.count_if(F.col("label") == "clicked").alias("clicked")))
    return (profile_emails(members).join(per_profile, "profile_id")
            .groupBy("email").agg(F.sum("opened").alias("opened"),
                                  F.sum("clicked").alias("clicked")))


def member_360(users: DataFrame, posts: DataFrame, postmeta: DataFrame, log: DataFrame,
               points: DataFrame, events: DataFrame, members: DataFrame) -> DataFrame:
    """One wide row per account: subscriptions, live state, cancels, successful
    logins, points, unlocked modules and all-time email activity."""
    sub_stats = subs.member_subscription_summary(posts, postmeta, users).select(
        "user_id", "subscriptions", "live", "cancels")
    login_stats = (log.where(F.col("login_result") == 1)
                   .groupBy(F.col("uid").alias("user_id"))
                   .agg(F.count(F.lit(1)).alias("logins"), F.max("time").alias("last_login")))
    pts = F.coalesce(F.col("user_points"), F.lit(0))
    point_stats = points.groupBy("user_id").agg(
        F.sum(F.when(F.col("points_status") == "added", pts).otherwise(0)).alias("points_added"),
        F.sum(F.when(F.col("points_status") == "deducted", pts).otherwise(0)).alias("points_deducted"))
    unlocked = loyalty.module_unlock_counts(points)
    activity = email_activity(events, members)
    accounts = users.select(F.col("ID").alias("user_id"),
                            normalize_email(F.col("user_email")).alias("email"))
    wide = attach_counts(accounts, sub_stats, "user_id", ["subscriptions", "cancels"])
    wide = attach_counts(wide, login_stats, "user_id", ["logins"])
    wide = attach_counts(wide, point_stats, "user_id", ["points_added", "points_deducted"])
    wide = attach_counts(wide, unlocked, "user_id", ["unlocked"])
    wide = attach_counts(wide, activity, "email", ["opened", "clicked"])
    return wide.select("user_id", "email", "subscriptions",
                       F.coalesce("live", F.lit(False)).alias("live"), "cancels", "logins",
                       "last_login", "points_added", "points_deducted", "unlocked", "opened",
                       "clicked")


def duplicate_email_accounts(users: DataFrame, members: DataFrame) -> DataFrame:
    """Lower-cased emails held by several accounts or several profiles."""
    accounts = (users.where(F.col("user_email").isNotNull() & (F.col("user_email") != ""))
                .groupBy(normalize_email(F.col("user_email")).alias("email"))
                .agg(F.count(F.lit(1)).alias("accounts")))
    profiles = (members.where(F.col("email").isNotNull() & (F.col("email") != ""))
                .groupBy(normalize_email(F.col("email")).alias("email"))
                .agg(F.count_distinct("profile_id").alias("profiles")))
    return (accounts.join(profiles, "email", "full")
            .select("email", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
                    F.coalesce("profiles", F.lit(0)).cast("bigint").alias("profiles"))
            .where((F.col("accounts") > 1) | (F.col("profiles") > 1)))


def _orphan_check(name: str, facts: DataFrame, ref: Column, ids: DataFrame,
                  none_value=None) -> DataFrame:
    keyed = facts.select(ref.alias("_ref"))
    known = ids.select(F.col(ids.columns[0]).alias("_ref"), F.lit(True).alias("_known")).distinct()
    orphan = F.col("_known").isNull()
    if none_value is not None:
        orphan = orphan & ~F.coalesce(F.col("_ref") == none_value, F.lit(False))
    return (keyed.join(known, "_ref", "left")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(orphan).alias("orphans"))
            .select(F.lit(name).alias("check_name"), "rows", "orphans"))


def orphan_records_audit(users: DataFrame, usermeta: DataFrame, posts: DataFrame,
                         postmeta: DataFrame, items: DataFrame, itemmeta: DataFrame,
                         log: DataFrame, points: DataFrame) -> DataFrame:
    """Rows per activity table that point at a missing account, post or line.
    The value 0 means 'none' for login uid, post parent and owner."""
    user_ids = users.select("ID")
    post_ids = posts.select("ID")
    item_ids = items.select("order_item_id")
    owners = postmeta.where(F.col("meta_key") == "_customer_user")
    owner_ref = digits_to_long(F.col("meta_value"))
    checks = [
        _orphan_check("usermeta.user_id", usermeta, F.col("user_id"), user_ids),
        _orphan_check("postmeta.post_id", postmeta, F.col("post_id"), post_ids),
        _orphan_check("order_items.order_id", items, F.col("order_id"), post_ids),
        _orphan_check("itemmeta.order_item_id", itemmeta, F.col("order_item_id"), item_ids),
        _orphan_check("login_log.uid", log, F.col("uid"), user_ids, none_value=0),
        _orphan_check("points.user_id", points, F.col("user_id"), user_ids),
        _orphan_check("posts.post_parent", posts, F.col("post_parent"), post_ids, none_value=0),
        _orphan_check("postmeta._customer_user", owners, owner_ref, user_ids, none_value=0),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check_name", F.col("rows").cast("bigint"), F.col("orphans").cast("bigint"))


def _conflicts(meta: DataFrame, source: str, entity: str) -> DataFrame:
    return (meta.groupBy(F.col(entity).alias("entity_id"), "meta_key")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("meta_value").alias("_nonnull"),
                 F.max(F.col("meta_value").isNull().cast("int")).alias("_hasnull"),
                 F.max("meta_value").alias("chosen"))
            .where(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), "entity_id", "meta_key",
                    F.col("copies").cast("bigint"),
                    (F.col("_nonnull") + F.col("_hasnull")).cast("bigint").alias("values"),
                    "chosen"))


def eav_conflicts_audit(usermeta: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Attribute keys stored more than once per account or post, how many
    distinct values the copies hold, and the value reports use."""
    return _conflicts(usermeta, "user", "user_id").unionByName(
        _conflicts(postmeta, "post", "post_id"))


def identity_graph(users: DataFrame, postmeta: DataFrame, members: DataFrame) -> DataFrame:
    """Connected identities over accounts (u:), emails (e:) and profiles (p:).

    Edges: account-email, profile-email, and billing email to the post's owner.
    """
    def email_key(col: Column) -> Column:
        return F.when(col.isNotNull() & (col != ""), F.concat(F.lit("e:"), normalize_email(col)))

    user_key = F.concat(F.lit("u:"), F.col("ID").cast("string"))
    account_edges = users.select(user_key.alias("src"),
                                 F.coalesce(email_key(F.col("user_email")), user_key).alias("dst"))
    profile_key = F.concat(F.lit("p:"), F.col("profile_id"))
    profile_edges = members.where(F.col("profile_id").isNotNull()).select(
        profile_key.alias("src"), F.coalesce(email_key(F.col("email")), profile_key).alias("dst"))
    owners = subs.post_owner(postmeta, users)
    billing = (postmeta.where((F.col("meta_key") == "_billing_email")
                              & F.col("meta_value").isNotNull() & (F.col("meta_value") != ""))
               .select("post_id", email_key(F.col("meta_value")).alias("dst"))
               .join(owners, "post_id")
               .select(F.concat(F.lit("u:"), F.col("user_id").cast("string")).alias("src"), "dst"))
    edges = account_edges.unionByName(profile_edges).unionByName(billing).distinct()
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select("node", "component", F.col("size").cast("bigint"))


def unengaged_subscribers(live_members: DataFrame, users: DataFrame,
                          totals: DataFrame) -> DataFrame:
    """Live members whose email opened none of the chosen campaigns, whether or
    not they were recipients (``totals`` is the campaign engagement result)."""
    accounts = users.select(F.col("ID").alias("user_id"),
                            normalize_email(F.col("user_email")).alias("email"))
    seen = totals.select("email", F.col("opened").alias("_opened"), F.lit(True).alias("_rec"))
    return (live_members.join(accounts, "user_id")
            .join(seen, (accounts["email"] == seen["email"]) & (accounts["email"] != ""), "left")
            .where(F.col("_rec").isNull() | (F.col("_opened") == 0))
            .select("user_id", accounts["email"].alias("email"),
                    F.coalesce(F.col("_rec"), F.lit(False)).alias("recipient")))


def engagement_by_member_status(totals: DataFrame, report: DataFrame) -> DataFrame:
    """Campaign engagement totals split by the recipient's subscriber status;
    emails outside the subscriber report count as 'Not a member'."""
    status = first_per_key(report.select("email", "user_id", "status"), "email",
                           ["user_id"], ["status"]).select("email", "status")
    return (totals.join(status, "email", "left")
            .groupBy(F.coalesce(F.col("status"), F.lit("Not a member")).alias("status"))
            .agg(F.count(F.lit(1)).alias("recipients"),
                 F.sum("opened").cast("bigint").alias("opened"),
                 F.sum("clicked").cast("bigint").alias("clicked"),
                 F.count_if(F.col("opened") > 0).alias("engaged")))


DIMENSION_COLUMNS = ("email", "first_name", "last_name", "registered")


def member_snapshot(users: DataFrame, usermeta: DataFrame) -> DataFrame:
    """The current state of every account for the member dimension."""
    attrs = attribute_columns(usermeta, "user_id", ["first_name", "last_name"])
    return (users.select(F.col("ID").alias("user_id"),
                         normalize_email(F.col("user_email")).alias("email"),
                         F.col("user_registered").alias("registered"))
            .join(attrs, "user_id", "left")
            .select("user_id", *DIMENSION_COLUMNS))


def merge_member_dimension(snapshot: DataFrame, dimension_path: str) -> DataFrame:
    """Merge a snapshot into the member dimension by user id.

    New users are inserted, changed users updated, unchanged rows kept as they
    are, and users missing from the snapshot are marked deleted (never
    removed).  When nothing differs no new version is committed, so merging the
    same snapshot again is a no-op.
    """
    table = VersionedTable(snapshot.sparkSession, dimension_path)
    current = table.current()
    incoming = snapshot.withColumn("deleted", F.lit(False))
    if current is None:
        table.replace(incoming)
        return table.current()
    cur = current.select("user_id", *[F.col(c).alias(f"_old_{c}") for c in DIMENSION_COLUMNS],
                         F.col("deleted").alias("_old_deleted"))
    joined = cur.join(incoming, "user_id", "full")
    present = F.col("deleted").isNotNull()
    merged = joined.select(
        "user_id",
        *[F.when(present, F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c)
          for c in DIMENSION_COLUMNS],
        F.when(present, F.lit(False)).otherwise(F.lit(True)).alias("deleted"),
        (~(F.coalesce(F.col("_old_deleted") == ~present, F.lit(False))
           & _all_same([(F.col(f"_old_{c}"), F.col(c)) for c in DIMENSION_COLUMNS], present)))
        .alias("_changed")).persist()
    try:
        if merged.where(F.col("_changed")).isEmpty():
            return current
        table.replace(merged.drop("_changed"))
    finally:
        merged.unpersist()
    return table.current()


def _all_same(pairs, present: Column) -> Column:
    same = F.lit(True)
    for old, new in pairs:
        same = same & F.when(present, old.eqNullSafe(new)).otherwise(F.lit(True))
    return same
