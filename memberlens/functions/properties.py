"""Column expressions over email event property maps and campaign attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Property keys that carry an event's message id, in order of precedence.
MESSAGE_KEYS = ("$message", "$attributed_message", "Message ID", "message_id")

# Property keys that carry the campaign name; the second has a trailing space.
CAMPAIGN_NAME_KEYS = ("Campaign Name", "Campaign Name ")

FLOW_KEY = "$flow"


def first_property(props: Column, keys: Sequence[str]) -> Column:
    """The first value among ``keys`` that is present and not ''; else null."""
    return F.coalesce(*[F.nullif(F.try_element_at(props, F.lit(k)), F.lit(""))
                        for k in keys])


def message_id(props: Column) -> Column:
    return first_property(props, MESSAGE_KEYS)


def campaign_name(props: Column) -> Column:
    return first_property(props, CAMPAIGN_NAME_KEYS)


def is_flow(props: Column) -> Column:
    """True when the event came from an automated flow rather than a campaign."""
    return F.coalesce(F.map_contains_key(props, F.lit(FLOW_KEY)), F.lit(False))


def names_overlap(a: Column, b: Column) -> Column:
    """Both non-empty and either contains the other, case-sensitively."""
    both = a.isNotNull() & b.isNotNull() & (a != "") & (b != "")
    return F.coalesce(both & (a.contains(b) | b.contains(a)), F.lit(False))


def campaign_message_ids(message_ids: Column, campaign_id: Column) -> Column:
    """A campaign's message ids; an empty list stands for the campaign id itself."""
    return F.when(F.coalesce(F.size(message_ids), F.lit(0)) > 0, message_ids) \
        .otherwise(F.array(campaign_id))


def has_message(message_ids: Column, campaign_id: Column, msg: Column) -> Column:
    """True if ``msg`` is one of the campaign's message ids."""
    return F.coalesce(
        F.array_contains(campaign_message_ids(message_ids, campaign_id), msg),
        F.lit(False))


def event_match_parts(msg: Column, name: Column, message_ids: Column, campaign_id: Column,
                      campaign: Column) -> tuple[Column, Column]:
    """(matched by message id, matched by name) for an event's extracted message
    id and campaign name against one campaign."""
    return has_message(message_ids, campaign_id, msg), names_overlap(name, campaign)


def event_matches_campaign(props: Column, message_ids: Column, campaign_id: Column,
                           campaign: Column) -> Column:
    """True if the event's first message id belongs to the campaign or the
    campaign names overlap; empty or null properties give false."""
    by_msg, by_name = event_match_parts(message_id(props), campaign_name(props), message_ids,
                                        campaign_id, campaign)
    return by_msg | by_name


def json_field(doc: Column, path: str, default: str | None = None) -> Column:
    """A field of a JSON text by JSONPath (``$.a.b``), or ``default`` when the
    key is missing."""
    value = F.get_json_object(doc, path)
    return value if default is None else F.coalesce(value, F.lit(default))
