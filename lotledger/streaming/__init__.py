"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes the available files and returns its table, or keeps running if ``follow`` is set.
Late rows are never dropped, and results do not depend on arrival order, batching or restarts.
"""

from lotledger.streaming.access import stream_access_denials, stream_account_visits
from lotledger.streaming.books import (
    stream_attendance,
    stream_balances,
    stream_catalogue_intake,
)
from lotledger.streaming.ring import (
    stream_entry_rate,
    stream_sale_board,
    stream_walk_in_purchases,
)

__all__ = [
    "stream_access_denials",
    "stream_account_visits",
    "stream_attendance",
    "stream_balances",
    "stream_catalogue_intake",
    "stream_entry_rate",
    "stream_sale_board",
    "stream_walk_in_purchases",
]
