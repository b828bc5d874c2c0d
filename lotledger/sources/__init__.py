"""I/O for ledger tables, versioned output tables, uploaded files and scratch storage."""
