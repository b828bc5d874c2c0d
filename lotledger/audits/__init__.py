"""Audits of ledger data quality, revisions and access."""

from lotledger.audits.access import (
    access_log_audit,
    change_permission_audit,
    denied_bursts,
    effective_privileges,
    grant_usage,
)
from lotledger.audits.integrity import (
    double_registrations,
    duplicate_clients,
    duplicate_lot_keys,
    lot_number_gaps,
    lots_profile,
    misplaced_lots,
    orphan_references,
)
from lotledger.audits.revisions import (
    catalogue_revision_diff,
    lot_history,
    report_restatement,
)
from lotledger.audits.sales import (
    balance_drift,
    day_reconciliation,
    irregular_sales,
    price_outliers,
    sold_report_exclusions,
    unbooked_catalogue_results,
)

__all__ = [
    "access_log_audit",
    "balance_drift",
    "catalogue_revision_diff",
    "change_permission_audit",
    "day_reconciliation",
    "denied_bursts",
    "double_registrations",
    "duplicate_clients",
    "duplicate_lot_keys",
    "effective_privileges",
    "grant_usage",
    "irregular_sales",
    "lot_history",
    "lot_number_gaps",
    "lots_profile",
    "misplaced_lots",
    "orphan_references",
    "price_outliers",
    "report_restatement",
    "sold_report_exclusions",
    "unbooked_catalogue_results",
]
