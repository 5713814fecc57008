"""Helpers for normalising channel names and parsing page paths, passed as column names or SQL strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

from touchledger.functions.columns import string_literals_sql

# Channel names expected in tracking data, and the subset with ad spend.
CHANNELS = (
    "paid_search",
    "organic_search",
    "email",
    "social_media",
    "direct",
    "referral",
    "paid_social",
)
PAID_CHANNELS = ("paid_search", "paid_social", "social_media", "email")

# Path analysis maps all unknown channels to one group to bound its state space. Groups are sorted by code point.
OTHER_CHANNEL = "other"
CHANNEL_GROUPS = tuple(sorted((*CHANNELS, OTHER_CHANNEL)))


def normalise_name_sql(name: str) -> str:
    """Build SQL that trims and lowercases a name for comparison."""
    return f"lower(trim({name}))"


def alphanumeric_name(name: str) -> Column:
    """Keep only letters and digits, so names match despite differences in whitespace or punctuation."""
    return regexp_replace(name, r"[^\p{L}\p{N}]", "")


def channel_group(channel: str) -> Column:
    """Return the channel, or 'other' if it is unknown or null."""
    return expr(
        f"if({channel} IN ({string_literals_sql(*CHANNELS)}), {channel}, '{OTHER_CHANNEL}')"
    )


def channel_group_index(channel: str) -> Column:
    """Return the channel's group index in ``CHANNEL_GROUPS``, which is cheaper to sort and aggregate than its name."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {CHANNEL_GROUPS.index(name)}" for name in CHANNELS
    )
    return expr(
        f"tinyint(CASE {channel} {when_clauses} ELSE {CHANNEL_GROUPS.index(OTHER_CHANNEL)} END)"
    )


def group_name_sql(group_index: str) -> str:
    """Build SQL that looks up a group name by its index in ``CHANNEL_GROUPS``."""
    return f"get(array({string_literals_sql(*CHANNEL_GROUPS)}), int({group_index}))"


def _path_sql(page: str) -> str:
    return f"substring_index(substring_index({page}, '?', 1), '#', 1)"


def page_path(page: str) -> Column:
    """Strip the query string and fragment from a page URL."""
    return expr(_path_sql(page))


def page_section(page: str) -> Column:
    """Return the first path segment in lower case, or null if the page does not start with a slash."""
    return expr(
        f"if(startswith({page}, '/'), lower(substring_index(substr({_path_sql(page)}, 2), '/', 1)), NULL)"
    )
