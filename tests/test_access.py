"""Check access audits against hand-computed results. All accounts, grants and events are fake."""

from datetime import timedelta

import pytest

from lotledger import audits
from tests.awkward import GRANTS
from tests.support import NOON, format_rows, write_tables

pytestmark = pytest.mark.concurrent


def test_privileges_resolve_by_shortest_path_through_cyclic_roles(spark, tmp_path):
    data_dir = write_tables(tmp_path, access_grants=GRANTS)
    assert format_rows(
        audits.effective_privileges(spark, data_dir, principal="relief")
    ) == [
        "relief ALL sheep_lots 4 False",
        "relief INDEX agents 4 False",
        "relief UPDATE cattle_lots 2 False",
    ]


def test_audit_classifies_access_as_direct_role_based_or_denied(spark, tmp_path):
    expected_via = {
        ("clerk", "update", "CATTLE_LOTS"): "direct",
        ("clerk", "DELETE", "sheep_lots"): "role",
        ("clerk", "UPDATE", "cattle_lots "): "-",
        ("clerk", "ROLE", "ring"): "-",
        ("Clerk", "UPDATE", "cattle_lots"): "-",
        ("reader", "SELECT", "agents"): "direct",
        ("admin", "SELECT", None): "-",
        (None, "SELECT", "agents"): "-",
    }
    log = [(event_id, NOON, *event) for event_id, event in enumerate(expected_via)]
    data_dir = write_tables(tmp_path, access_grants=GRANTS, access_log=log * 2)
    audit_df = audits.access_log_audit(spark, data_dir).select("event_id", "via")
    assert format_rows(audit_df) == [
        f"{event_id} {via}" for event_id, via in enumerate(expected_via.values())
    ]


def test_five_minute_burst_window_has_inclusive_bounds(spark, tmp_path):
    window_end = NOON + timedelta(minutes=5)
    epsilon = timedelta(microseconds=1)
    denials = [
        (NOON, "agents"),
        (window_end, "lots"),
        (window_end, "LOTS"),
        (window_end + epsilon, None),
    ]
    log = [
        (event_id, ts, "stranger", "SELECT", table)
        for event_id, (ts, table) in enumerate(denials)
    ]
    bursts_df = audits.denied_bursts(
        spark, write_tables(tmp_path, access_log=log), min_denials=2
    )
    assert format_rows(bursts_df.select("event_id", "denials", "objects")) == [
        "1 3 2",
        "2 3 2",
        "3 3 1",
    ]
