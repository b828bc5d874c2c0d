"""Sample tables for a fictional saleyard, with five lots so results can be verified by hand."""

from datetime import date

from tests.support import change, lot


def _make_sold_lot(
    session_id, lot_no, seller_no, buyer_no, quantity, avg_weight, unit_price, lot_price
):
    return lot(
        session_id,
        lot_no,
        seller_no=seller_no,
        buyer_no=buyer_no,
        agent_id="p_ann ",
        auctioneer_id="P_ANN",
        breed="Dun",
        quantity=quantity,
        avg_weight=avg_weight,
        unit_price=unit_price,
        lot_price=lot_price,
    )


def make_lot_insert(change_id: int, price: str) -> dict:
    """Build an insert record for the lot change feed."""
    lot_row = lot("C1619", 900, seller_no=57, buyer_no=56, lot_price=price)
    return change(change_id, "insert", lot_row)


SAMPLE_TABLES = {
    "sale_days": [
        (1618, date(2019, 9, 27)),
        (1619, date(2020, 9, 13)),
        (1620, date(2020, 9, 20)),
    ],
    "sale_sessions": [
        (f"{species[0].upper()}{day}", day, species, "09:00:00")
        for day in (1618, 1619, 1620)
        for species in ("cattle", "sheep")
    ],
    "yard_clients": [
        ("GUS01", "Gus"),
        ("Mia02", "Mia"),
        ("KIT03", "Kit"),
        ("NEW04", "Noor"),
    ],
    "agents": [("P_Ann", "Ann")],
    "registrations": [
        (1618, 56, "Mia02"),
        (1618, 57, "KIT03"),
        (1619, 40, "KIT03"),
        (1619, 56, "Mia02"),
        (1619, 57, "GUS01"),
        (1620, 40, "GUS01"),
        (1620, 65, "mia02 "),
    ],
    "lots": [
        _make_sold_lot("C1618", 1, 57, 56, 2, "400.00", "2.50", "2000.00"),
        _make_sold_lot("C1619", 101, 40, 56, 1, "500.25", "2.00", "1000.50"),
        _make_sold_lot("C1619", 102, 40, None, 5, None, None, None),
        _make_sold_lot("c1619", 889, 57, 56, 14, "1023.00", "3.17", "45400.74"),
        _make_sold_lot("S1620", 260, 40, 65, 10, None, "100.00", "1000.00"),
    ],
}
