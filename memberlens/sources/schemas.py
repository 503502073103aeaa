"""Declared schemas of the raw tables.

Nothing is inferred: every table is read with the schema below, so a changed
export fails loudly instead of silently retyping a column.  Site times carry no
zone and load as ``TIMESTAMP_NTZ``; email-service event times are instants.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SITE_TABLES = (
    "wp_users",
    "wp_usermeta",
    "wp_posts",
    "wp_postmeta",
    "wp_woocommerce_order_items",
    "wp_woocommerce_order_itemmeta",
    "wp_simple_login_log",
    "wp_wlpoints_user_points",
    "wp_wlpoints_point_rules",
)

EMAIL_TABLES = ("campaigns", "audience_members", "email_events")

DDL = {
    "wp_users": (
        "ID BIGINT, user_login STRING, user_email STRING, "
        "user_registered TIMESTAMP_NTZ, display_name STRING"),
    "wp_usermeta": "umeta_id BIGINT, user_id BIGINT, meta_key STRING, meta_value STRING",
    "wp_posts": (
        "ID BIGINT, post_author BIGINT, post_date TIMESTAMP_NTZ, post_type STRING, "
        "post_status STRING, post_parent BIGINT, post_title STRING, "
        "post_modified TIMESTAMP_NTZ"),
    "wp_postmeta": "meta_id BIGINT, post_id BIGINT, meta_key STRING, meta_value STRING",
    "wp_woocommerce_order_items": (
        "order_item_id BIGINT, order_item_name STRING, order_item_type STRING, "
        "order_id BIGINT"),
    "wp_woocommerce_order_itemmeta": (
        "meta_id BIGINT, order_item_id BIGINT, meta_key STRING, meta_value STRING"),
    "wp_simple_login_log": (
        "id BIGINT, uid BIGINT, user_login STRING, time TIMESTAMP_NTZ, ip STRING, "
        "login_result INT, data STRING"),
    "wp_wlpoints_user_points": (
        "id BIGINT, user_id BIGINT, transaction_date BIGINT, user_points BIGINT, "
        "points_status STRING, points_flag STRING, module_id BIGINT"),
    "wp_wlpoints_point_rules": (
        "id BIGINT, trigger_slug STRING, trigger_points BIGINT, rule_name STRING"),
    "campaigns": (
        "id STRING, name STRING, status STRING, channel STRING, send_time STRING, "
        "created_at STRING, audiences ARRAY<STRING>, message_ids ARRAY<STRING>, "
        "subject STRING"),
    "audience_members": "kind STRING, audience_id STRING, profile_id STRING, email STRING",
    "email_events": (
        "event_id STRING, metric_id STRING, metric_name STRING, profile_id STRING, "
        "datetime TIMESTAMP, event_properties MAP<STRING, STRING>"),
}

# Columns that may never be null, and whether the first column is a unique key.
NOT_NULL = {
    "wp_users": ("ID", "display_name", "user_email", "user_login", "user_registered"),
    "wp_usermeta": ("meta_key", "umeta_id", "user_id"),
    "wp_posts": ("ID", "post_author", "post_date", "post_modified", "post_parent",
                 "post_status", "post_title", "post_type"),
    "wp_postmeta": ("meta_id", "meta_key", "post_id"),
    "wp_woocommerce_order_items": ("order_id", "order_item_id", "order_item_name",
                                   "order_item_type"),
    "wp_woocommerce_order_itemmeta": ("meta_id", "meta_key", "order_item_id"),
    "wp_simple_login_log": ("id", "time", "uid", "user_login"),
    "wp_wlpoints_user_points": ("id", "points_flag", "points_status",
                                "transaction_date", "user_id"),
    "wp_wlpoints_point_rules": ("id", "trigger_slug"),
    "campaigns": ("audiences", "channel", "created_at", "id", "message_ids", "name",
                  "status"),
    "audience_members": ("audience_id", "kind"),
    "email_events": ("datetime", "event_id", "metric_id", "metric_name"),
}

UNIQUE_FIRST_COLUMN = frozenset(SITE_TABLES) | {"campaigns"}


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a raw table."""
    return StructType.fromDDL(DDL[name])
