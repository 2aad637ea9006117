"""Track the source snapshots of each stored silver table to detect stale tables."""

import logging
from collections.abc import Callable

from hashmark.operators.snapshots import get_latest_sizes
from hashmark.plans.silver import TEAMS, SilverTable
from hashmark.sources.feeds import FEEDS, FeedReader
from hashmark.sources.warehouse import Table

log = logging.getLogger(__name__)

SOURCES_KEY = "sources"


def newest_snapshots(feeds: FeedReader, name: str) -> list[str]:
    """Return the scope, date and row count of each of a feed's latest snapshots, as sorted strings."""
    return sorted(
        " ".join(map(str, row))
        for row in get_latest_sizes(feeds(name), FEEDS[name].scope).collect()
    )


def get_source_snapshots(
    table: SilverTable, get_snapshots: Callable[[str], list[str]]
) -> dict[str, list[str]]:
    """Return the snapshots of each source feed, to be stored in the table's metadata under ``SOURCES_KEY``."""
    return {
        name: get_snapshots(name)
        for name in (table.feed, *([TEAMS.feed] if table.team_ids else []))
    }


def is_current(
    stored_table: Table, table: SilverTable, get_snapshots: Callable[[str], list[str]]
) -> bool:
    """Check that the table was built from the latest snapshots. If a feed is missing, accept any recorded lineage."""
    try:
        is_fresh = stored_table.note(SOURCES_KEY) == get_source_snapshots(
            table, get_snapshots
        )
    except FileNotFoundError:
        is_fresh = stored_table.note(SOURCES_KEY) is not None
    if not is_fresh:
        log.warning(
            "%s is older than its feeds and is not used; refresh silver to store it anew",
            stored_table.path,
        )
    return is_fresh
