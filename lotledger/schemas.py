"""Schemas and keys of the input tables."""

from collections.abc import Mapping

MONEY = "decimal(18,2)"

LOT_KEY = ["session_id", "lot_no"]
# LOT_KEY as SQL expressions, for stored lots whose session_id has not been normalised.
STORED_LOT_KEY = ["upper(rtrim(session_id))", "lot_no"]
REGISTRATION_KEY = ["day_id", "client_no"]

LOTS = {
    "session_id": "string",
    "lot_no": "bigint",
    "day_id": "bigint",
    "species": "string",
    "seller_no": "bigint",
    "agent_id": "string",
    "auctioneer_id": "string",
    "breed": "string",
    "sex": "string",
    "age": "int",
    "quantity": "int",
    "avg_weight": "decimal(6,2)",
    "reserve": "decimal(5,2)",
    "buyer_no": "bigint",
    "unit_price": "decimal(8,2)",
    "passed_in": "boolean",
    "lot_price": MONEY,
}

REGISTRATION_SCHEMA = {"day_id": "bigint", "client_no": "bigint", "client_id": "string"}

# Job output adds lineage columns: the upload or change, if any, that produced the row.
REGISTRATION_OUTPUT_SCHEMA = REGISTRATION_SCHEMA | {
    "upload_id": "bigint",
    "change_id": "bigint",
}

_CHANGE_METADATA_SCHEMA = {
    "change_id": "bigint",
    "op": "string",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

LEDGER_SCHEMAS = {
    "sale_days": {"day_id": "bigint", "sale_date": "date"},
    "sale_sessions": {
        "session_id": "string",
        "day_id": "bigint",
        "species": "string",
        "start_time": "string",
    },
    "yard_clients": {"client_id": "string", "full_name": "string"},
    "agents": {"agent_id": "string", "full_name": "string"},
    "registrations": REGISTRATION_SCHEMA,
    "lots": LOTS,
}

PENDING_SCHEMAS = {
    "day_requests": {
        "request_id": "bigint",
        "day_id": "bigint",
        "sale_date": "date",
        "lot_type": "string",
        "requested_at": "timestamp_ntz",
    },
    "upload_files": {
        "upload_id": "bigint",
        "day_id": "bigint",
        "kind": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "lot_changes": {**_CHANGE_METADATA_SCHEMA, "entered_by": "string", **LOTS},
    "registration_changes": {**_CHANGE_METADATA_SCHEMA, **REGISTRATION_SCHEMA},
}

ACCESS_SCHEMAS = {
    "access_grants": {
        "grantee": "string",
        "privilege": "string",
        "object_name": "string",
        "grantable": "boolean",
    },
    "access_log": {
        "event_id": "bigint",
        "logged_at": "timestamp_ntz",
        "principal": "string",
        "action_name": "string",
        "object_name": "string",
        "args": "array<string>",
    },
}

AGGREGATE_SCHEMAS = {
    "stored_balances": {
        "day_id": "bigint",
        "client_no": "bigint",
        "sold": MONEY,
        "bought": MONEY,
    },
    "stored_totals": {
        "client_id": "string",
        "total_sold": MONEY,
        "total_bought": MONEY,
        "attended": "bigint",
    },
}

TABLE_SCHEMAS = {
    **LEDGER_SCHEMAS,
    **PENDING_SCHEMAS,
    **ACCESS_SCHEMAS,
    **AGGREGATE_SCHEMAS,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
