"""Ledger business logic as DataFrame transforms, shared by jobs, reports, audits and streams."""
