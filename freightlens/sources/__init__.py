"""Readers and writers of the raw feeds and of stored tables."""

from freightlens.sources.feeds import (
    FEED_NAMES,
    MissingFeedsError,
    read_feeds,
    read_stored,
    read_stored_or_empty,
    require_rows,
    write_tables,
)
from freightlens.sources.schemas import FEED_SCHEMAS

__all__ = ["FEED_NAMES", "FEED_SCHEMAS", "MissingFeedsError", "read_feeds",
           "read_stored", "read_stored_or_empty", "require_rows", "write_tables"]
