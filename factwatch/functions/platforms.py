"""Allowlist of monitored advertising platforms and helpers for matching against it."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, translate, when

# Default platforms to check, unless a table configures its own. Matching is exact.
LISTED_PLATFORMS = (
    "facebook",
    "twitter",
    "youtube",
    "google_ads",
    "tiktok",
    "pinterest",
    "bing",
    "amazon",
    "twitch",
    "dv",
)

_PADDING = " \t\N{NO-BREAK SPACE}"


def is_listed(platform: Column) -> Column:
    """Return whether the platform exactly matches an allowlist entry, or null for null input."""
    return platform.isin(*LISTED_PLATFORMS)


def listed_or_null(platform: Column) -> Column:
    """Return the platform if it is in the allowlist, otherwise null."""
    return when(is_listed(platform), platform)


def likely_platform(platform: Column) -> Column:
    """Return the allowlist entry that matches after trimming and ASCII lowercasing, or null."""
    trimmed = btrim(platform, lit(_PADDING))
    return listed_or_null(
        translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )
