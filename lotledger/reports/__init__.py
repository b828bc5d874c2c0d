"""Read-only reports on sales, prices, agents and clients."""

from lotledger.reports.agents import agent_league, agent_ledger
from lotledger.reports.attendance import (
    attendance_cohorts,
    attendance_history,
    attendance_refresh_literal,
    day_participation,
    recent_registrations,
    similar_attendance,
)
from lotledger.reports.clients import client_statements, resale_matches
from lotledger.reports.estimates import (
    approx_active_clients,
    approx_distinct_buyers,
    approx_heavy_buyers,
    approx_price_quantiles,
)
from lotledger.reports.market import (
    breed_market_report,
    price_indicator,
    session_summary,
    top_buyers_by_breed,
    turnover_rollup,
)
from lotledger.reports.network import (
    stock_movement_trace,
    trade_rank,
    trading_communities,
    trading_pairs,
    trading_rings,
)
from lotledger.reports.sold import (
    ask_books,
    cattle_sold_report,
    session_sold_lots,
    sheep_sold_report,
    sold_reports_literal,
)
from lotledger.reports.totals import (
    answer_total_calls,
    buyer_total,
    party_totals_literal,
    seller_pair_count,
    seller_total,
)

__all__ = [
    "agent_league",
    "agent_ledger",
    "answer_total_calls",
    "approx_active_clients",
    "approx_distinct_buyers",
    "approx_heavy_buyers",
    "approx_price_quantiles",
    "ask_books",
    "attendance_cohorts",
    "attendance_history",
    "attendance_refresh_literal",
    "breed_market_report",
    "buyer_total",
    "cattle_sold_report",
    "client_statements",
    "day_participation",
    "party_totals_literal",
    "price_indicator",
    "recent_registrations",
    "resale_matches",
    "seller_pair_count",
    "seller_total",
    "session_sold_lots",
    "session_summary",
    "sheep_sold_report",
    "similar_attendance",
    "sold_reports_literal",
    "stock_movement_trace",
    "top_buyers_by_breed",
    "trade_rank",
    "trading_communities",
    "trading_pairs",
    "trading_rings",
    "turnover_rollup",
]
