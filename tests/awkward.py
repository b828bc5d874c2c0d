"""Small synthetic ledger tables in which nearly every row is an edge case.

Keys and timestamps are drawn from narrow ranges, so duplicates, ties, conflicts and orphaned
foreign keys are common. Values lie on the boundaries that the jobs check. The account names and
malformed file lines are also synthetic.
"""

import random
from datetime import date, datetime, timedelta

DATES = [
    None,
    date(2018, 3, 5),
    date(2019, 2, 28),
    date(2019, 6, 30),
    date(2019, 7, 1),
    date(2019, 9, 27),
    date(2019, 9, 28),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2020, 1, 7),
    date(2020, 1, 7),
    date(2020, 2, 29),
    date(2020, 6, 30),
    date(2020, 7, 1),
    date(2020, 9, 27),
    date(2020, 9, 28),
    date(2020, 12, 31),
    date(2021, 1, 1),
]
DAYS = dict(zip([2**40, *range(1606, 1623)], DATES))
UNOPENED_DAYS = [7, 8, 9, 10]

NAMES = [
    "Ann Lee",
    " ann  LEE ",
    "Ann Le",
    "Ann Lea",
    "Änn Lee",
    "Ann\tLee",
    "A",
    "b",
    "",
    "  ",
]
NAMES += [None, "Ann Lee🐄", "Ann Lee🐑", "Bo Hill " * 40, "Bo Hill " * 39 + "Bo Hil"]
CLIENTS = ["Émi01", *(f"Kx{i:03d}" for i in range(len(NAMES) - 1))]
AGENTS = {"P_Ann": "Ann Pell", "q_öz": None, "R_Ann": "Ann Pell"}

ACCOUNTS = ["admin", "clerk", "Clerk", "relief", "reader", "stranger", None]
GRANTS = [
    ("admin", "all", "*", True),
    ("clerk", "UPDATE", "Cattle_Lots", False),
    ("clerk", "update", "cattle_lots", True),
    ("clerk", "Role", "ring", False),
    ("relief", "ROLE", "yard", True),
    ("relief", "ROLE", "Office", False),
    ("yard", "ROLE", "ring", False),
    ("ring", "ROLE", "cover", False),
    ("cover", "ROLE", "yard", False),
    ("cover", "ROLE", "cover", False),
    ("cover", "ROLE", "office", False),
    ("ring", "UPDATE", "cattle_lots", False),
    ("office", "ALL", "sheep_lots", False),
    ("office", "INDEX", "agents", False),
    ("reader", "SELECT", "*", False),
]

# (valid values, invalid values) for each field of a catalogue line.
CATALOGUE_FIELDS = [
    (
        ["1", "2", "00003", " 101 ", '"260"', "99999"],
        ["", "+1", "123456", "1.0", "\\N", "١"],
    ),
    (["56", "+57", "-0", "65535", "", "\\N"], ["65536", "-1", "5 6", "1e1", "9" * 30]),
    (["p_ann", "P_Ann ", "q_öz", "ten_chars_", ""], ["eleven_char", 'P"Ann']),
    (["R_Ann", '"R,Ann"', '"\\N"'], ['"R_Ann', ' "R_Ann"', '"R"Ann"']),
    (["Dun", "DUN", '"Dun, ""Poll"""', "🐄" * 20, '""'], ["x" * 21]),
    (["S", '""""', "", "\t"], ["SS"]),
    (["0", "-128", "127", ""], ["128", "two", "2\r"]),
    (["5", "007", "\\N"], ["-129", "5."]),
    (["400", "400.005", "9999.994", "", "9999.995", "heavy"], []),
    (["2.5", "-2.505", "+999.994", ""], ["999.995", ".5", "2.", "2e1", "NaN"]),
    (["56", "-32768", "", "32768"], []),
    (["3.17", "999999.99", "", "1000000", "n/a"], []),
    (["0", "1", "", "2", "yes"], []),
]
CLIENT_FIELDS = [
    ([*CLIENTS[:4], " kx001 ", '"Kx"', "é"], ["", "\\N", "Kx0001", "a,b"]),
    (["1", "+2", " 056", "65535", "40"], ["", "65536", "-1", '"1"', "1.0"]),
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table, deterministically for a given seed."""
    rng = _RandomRowGenerator(seed)
    days = [*DAYS, *UNOPENED_DAYS[:2]]
    return {
        "sale_days": list(DAYS.items()),
        "sale_sessions": [
            (rng.respelled(f"{species[0]}{day}"), day, species, "09:00:00")
            for day in days
            for species in ("cattle", "sheep")
            if rng.random() < 0.9
        ],
        "yard_clients": [
            (rng.respelled(id_), name) for id_, name in zip(CLIENTS, NAMES)
        ],
        "agents": list(AGENTS.items()),
        "registrations": [
            (day, client_no, rng.client())
            for day in days
            for client_no in (1, 2, 3, 4, 56, 57)
            if rng.random() < 0.9
        ],
        "lots": rng.with_repeats([rng.lot() for _ in range(500)]),
        "day_requests": [rng.request(i) for i in range(40)],
        "upload_files": [rng.upload(i) for i in range(45)],
        "lot_changes": rng.with_repeats([rng.lot_change(i) for i in range(250)]),
        "registration_changes": rng.with_repeats(
            [rng.registration_change(i) for i in range(120)]
        ),
        "access_grants": rng.with_repeats(GRANTS),
        "access_log": rng.with_repeats([rng.event(i) for i in range(500)])
        + rng.with_repeats([rng.load_call(i) for i in range(500, 530)]),
        "stored_balances": [
            (day, client_no, rng.amount(), rng.amount())
            for day in days
            for client_no in (1, 2, 56, 57, 99)
            if rng.random() < 0.8
        ],
        "stored_totals": [
            (rng.respelled(id_), rng.amount(), rng.amount(), rng.randrange(9))
            for id_ in [*CLIENTS[1:], "Gone0"]
        ],
    }


class _RandomRowGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def with_repeats(self, rows: list) -> list:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(with_duplicates, len(with_duplicates))

    def respelled(self, text: str) -> str:
        return self.one_of(text, text.upper(), text.lower()) + self.one_of("", "", "  ")

    def client(self) -> str | None:
        frequent_id = self.choice(CLIENTS[:5])
        any_id = self.choice([*CLIENTS, "Who00", " Kx00", ""])
        client_id = self.one_of(frequent_id, frequent_id, frequent_id, any_id)
        return self.respelled(client_id) if self.random() < 0.95 else None

    def agent(self) -> str | None:
        return self.one_of(*map(self.respelled, [*AGENTS] * 4), "Nobody", None)

    def day(self) -> int:
        return self.choice([*DAYS, *UNOPENED_DAYS, 1619, 1620])

    def instant(self) -> datetime:
        """Return a timestamp near a window boundary, offset from the start of a DST gap."""
        minutes = self.one_of(0, 1, 5, 6, 10, 15, 30, 60, 90, 150, 720, 725)
        return datetime(2021, 3, 14, 2) + timedelta(
            0, 60 * minutes, self.one_of(0, 0, 1, -1)
        )

    def lot_key(self) -> dict:
        day = self.day()
        species = self.one_of("cattle", "sheep")
        return {
            "session_id": self.respelled(f"{species[0]}{day}"),
            "lot_no": self.one_of(-2, 1, 2, 3, 5, 101, 260),
            "day_id": day if self.random() < 0.9 else self.day(),
            "species": species if self.random() < 0.95 else "sheep",
        }

    def lot(self) -> dict:
        return self.lot_key() | {
            "seller_no": self.one_of(1, 2, 3, 4, 56, 57, 99, None),
            "agent_id": self.agent(),
            "auctioneer_id": self.agent(),
            "breed": self.one_of(
                *map(self.respelled, ["Dun", "Dun", "Évrelle", ""]), None
            ),
            "sex": self.one_of("S", "E", "", None),
            "age": self.one_of(0, 2, -128, None),
            "quantity": self.one_of(1, 3, 14, 127, 0, -1, None),
            "avg_weight": self.one_of("400.25", "0.50", "9999.99", "0", "-1.50", None),
            "reserve": self.one_of("3.00", "2.50", "999.99", "0", None),
            "buyer_no": self.one_of(1, 2, 3, 4, 56, 57, 99, None),
            "unit_price": self.one_of(
                *["3.00"] * 4, "1.00", "0.99", "9.00", "9.01", "-0.01", None
            ),
            "passed_in": self.one_of(False, False, True, None),
            "lot_price": self.one_of(
                "100.50", "-100.50", "42.00", "9.00", "0", None, None
            ),
        }

    def change(self, change_id: int) -> dict:
        op = self.one_of("insert", "insert", "update", "delete")
        timestamps = {"changed_at": self.instant(), "received_at": self.instant()}
        return {"change_id": change_id, "op": op, **timestamps}

    def lot_change(self, change_id: int) -> dict:
        header = self.change(change_id) | {"entered_by": self.choice(ACCOUNTS)}
        return header | (self.lot_key() if header["op"] == "delete" else self.lot())

    def registration_change(self, change_id: int) -> dict:
        header = self.change(change_id)
        client_id = None if header["op"] == "delete" else self.client()
        key = {"day_id": self.day(), "client_no": self.one_of(1, 56, 99)}
        return header | key | {"client_id": client_id}

    def request(self, request_id: int) -> tuple:
        day = self.one_of(*UNOPENED_DAYS, 11, 12, 13, -5, 1619, None)
        lot_type = self.one_of(
            "both", "BOTH ", "Cattle", "sheep", " both", "goat", "", None
        )
        return request_id, day, self.choice(DATES), lot_type, self.instant()

    def upload(self, upload_id: int) -> tuple:
        kind = self.one_of("clients", "cattle", "sheep")
        lines = [
            "\ufeffheader",
            *(self.line(kind) for _ in range(self.one_of(0, 1, 2, 25, 25))),
        ]
        text = "".join(line + self.one_of("\n", "\r\n") for line in lines)
        text = self.one_of(text, text, text, text, text[:-1], text[:-1], "")
        return (
            upload_id,
            self.one_of(7, 8, 9, 1619, 1620),
            kind,
            "file.csv",
            self.instant(),
            text,
        )

    def line(self, kind: str) -> str:
        if self.random() < 0.05:
            return self.one_of("", " ", ",", '"', "header")
        fields = CLIENT_FIELDS if kind == "clients" else CATALOGUE_FIELDS
        if kind == "sheep" and self.random() < 0.8:
            fields = fields[:8] + fields[9:]
        choices = (
            invalid if invalid and self.random() < 0.06 else valid
            for valid, invalid in fields
        )
        return ",".join(map(self.choice, choices))

    def amount(self) -> str | None:
        return self.one_of("100.50", "-100.50", "42.00", "0", None)

    def load_call(self, event_id: int) -> tuple:
        routine = self.one_of(
            "load_registrations", "Load_Presale_Lots", "load_presale_lots"
        )
        day = self.one_of(
            "7", " 008 ", "1619", "1619", "5", "+9", "9\n", "9" * 19, "", None
        )
        lot_type = self.one_of("both", "Cattle ", "SHEEP", " both", "clients", None)
        args = self.one_of(
            *[[day, lot_type]] * 5, [day, lot_type, "x"], [day], [], None
        )
        return event_id, self.instant(), self.choice(ACCOUNTS), "Execute", routine, args

    def event(self, event_id: int) -> tuple:
        action = self.one_of(
            "SELECT", "update", "Insert", "execute", "EXECUTE", "ALL", "ROLE"
        )
        target = self.one_of(
            "cattle_lots", "SHEEP_lots", "Seller_Total", "buyer_total", "*", None
        )
        lot_type = self.one_of("both", "Cattle ", "SHEEP", " both", "goat", None)
        client_no = self.one_of(
            "56", " 0000000057 ", "00000000057", "1234", "+1", "1\n", "", None
        )
        args = self.one_of(*[[lot_type, client_no]] * 6, [lot_type], [], None)
        return event_id, self.instant(), self.choice(ACCOUNTS), action, target, args
