"""Small test tables that cover edge cases. All names and malformed CSV lines are synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.support import make_daily_shipments, make_shipment

NAN = float("nan")

COMPANY_NAMES = [
    "Quorvandel Home Supply",
    "Acme",
    "acme",
    " Acme ",
    'The "Big", Co',
    "Kid\\'s Co\\",
    "Two\nLines",
    "Carriage\r\nReturn",
    "NA",
    "#1 Freight",
    "Café",
    "Café",
    "～ Wave",
    "\U0001f69a Truck",
]

# Timestamps on either side of period boundaries, plus one in the US daylight saving time gap.
EDGE_CASE_TIMESTAMPS = [
    "2021-09-30 23:59:59.999999",
    "2021-10-01",
    "2022-09-01 12:00",
    "2023-01-01",
    "2023-03-12 02:30",
    "2023-08-01 23:59:59",
    "2023-08-30 23:59:59",
    "2023-08-31",
    "2023-09-30 23:59:59.999999",
    "2023-10-01",
]

HEADERS = {
    "shipments": "Company,Bill of Lading,Mode,Charge,Date Generated,Week Num",
    "details": "Bill of Lading,Company,Mode,Cleaned Carrier,Charge,Total Weight",
    "accounts": "Company,Active Months,Margin",
    "rosters": "Sales Rep,Company",
}

FILES = {
    ("shipments", "a.csv"): [
        HEADERS["shipments"],
        "Acme,007,LTL,10.5,2023-09-01,35",
        "Acme,007,LTL,10.5,2023-09-01,35",
        '"The ""Big"", Co","NA", Air ,-0.01,9/3/2023,0',
        "Acme,1,,9999999999999999.99,2023-03-12 02:30:00,N/A",
        "",
        ",,,,,",
        " ",
        "Acme,1,LTL,1,2023-09-01",
        "Acme,1,LTL,1,2023-09-01,35,",
        'Ac"me,1,LTL,1,2023-09-01,35',
        '"Acme"x,1,LTL,1,2023-09-01,35',
        '"Acme,1,LTL,1,2023-09-01,35',
        "Acme,1,LTL,x,2023-02-29,x",
        "Acme,1,LTL,1,2023-9-01,1",
        "Acme,1,LTL,1,2023-09-01 24:00:00,1",
        "Acme,1,LTL,1,2023-09-01 23:59:60,1",
        "Acme,1,LTL,1,2023-09-01T10:00:00,1",
        "Acme,1,LTL,1,0000-01-01,1",
        "Acme,1,LTL,1,13/1/2023,1",
        "Acme,1,LTL,1.005,2/29/2020,x",
        "Acme,1,LTL, 1,02/09/2020,1",
        "Acme,1,LTL,1e3,,1",
        "Acme,1,LTL,.5,,1",
        "Acme,1,LTL,10000000000000000,,1",
        "Acme,1,LTL,1,,100",
        "Acme,1,LTL,1,,٣",
        '"' + 'long ""text"", ' * 3000 + '",1,LTL,1,,1',
    ],
    ("shipments", "_b +%.csv"): [
        '"Week Num",Charge,Company,Charge,,Mode,Date Generated,Bill of Lading,Remarks',
        '1,2.00,Kid\\,oops,,Air,2023-08-02,0001,"a,b"',
    ],
    ("shipments", "lacking.csv"): ["Company,Charge", "Acme,3", "Acme"],
    ("shipments", "blank header.csv"): ["", HEADERS["shipments"]],
    ("shipments", "broken header.csv"): ['"Company,Charge', "Acme,3"],
    ("shipments", "only header.csv"): [HEADERS["shipments"]],
    ("shipments", "upper.CSV"): [HEADERS["shipments"], "Other,1,LTL,1,2023-09-01,35"],
    ("shipments/old", "a.csv"): [HEADERS["shipments"], "Other,1,LTL,1,2023-09-01,35"],
    ("details", "a.csv"): [
        HEADERS["details"] + ",Date Generated",
        "001,Acme,LTL,Fast,1.5,20,never",
        "002,Acme,LTL,Fast,NaN,NULL,",
        "003,Acme,LTL,Fast,1,2.125,",
    ],
    ("accounts", "a.csv"): [
        HEADERS["accounts"],
        *(f"Acme,{months},0.{months}" for months in range(10, 27)),
        "NULL,13.0,-7.123456789",
        "Acme,25,12%",
        "Acme,thirteen,1",
        "Acme,13",
    ],
    ("accounts", "b.csv"): [
        "Branch,Active Months,Company,Cost.Center",
        "East,25,Birch,7",
    ],
    ("rosters", "\U0001f69a.csv"): [HEADERS["rosters"], "Rep 1,Acme", "Rep 1"],
    ("rosters", "～.csv"): [
        "Company,Note,Sales Rep",
        "Acme,a\\b,Tavi Orrendal",
        "Kid\\,,",
    ],
}


def make_header_only_files() -> list[tuple]:
    """Build export files that have a header but no data rows."""
    return [("a.csv", 1, folder, header) for folder, header in HEADERS.items()]


def make_edge_case_tables() -> dict[str, list]:
    """Generate edge-case rows for all seven tables."""
    rng = random.Random(7)
    shipments = _make_shipments(rng)
    return {
        "shipments": shipments,
        "shipment_details": _make_details(rng, shipments),
        "accounts": _make_accounts(rng),
        "rosters": _make_rosters(rng),
        "manual_assignments": [
            (2, "Tavi Orrendal", "Step"),
            (1, "Desk", "Link 3"),
            (9, "Desk", "NA"),
        ],
        "company_aliases": _make_aliases(rng),
        "export_lines": [
            (name, 3 * index - 2, folder, text)
            for (folder, name), lines in FILES.items()
            for index, text in reversed(list(enumerate(lines)))
        ],
    }


def _make_shipments(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        random_date = datetime(2023, 10, 8) - timedelta(int(rng.expovariate(1 / 250)))
        timestamp = rng.choice(
            [random_date] * 4
            + [datetime.fromisoformat(rng.choice(EDGE_CASE_TIMESTAMPS))]
        )
        row = make_shipment(
            rng.choice([*COMPANY_NAMES, None] + [COMPANY_NAMES[0]] * 7),
            rng.choice([timestamp] * 12 + [None]),
            rng.choice([None, "TBD", f"{rng.randrange(150):05}"]),
            mode=rng.choice([None, "LTL", "LTL", "ltl", "Air"]),
            charge=rng.choice([None, 0, -5, 10, 10, rng.randrange(10**5) / 100]),
            week_num=rng.choice([None, -1, 0, 52, timestamp.isocalendar().week]),
            remarks=rng.choice([None, "", 'say "hi"\nthere']),
            loaded_at=timestamp + timedelta(rng.choice([-3, 0, 7, 8, 400])),
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    return [
        *rows,
        *make_daily_shipments(
            "Steady", "2021-10-01", [1] * 730, mode="LTL", charge=0.1
        ),
        *make_daily_shipments(
            "Step", "2023-04-04", [1] * 90 + [2] * 90, mode="Air", charge=0.1
        ),
        *make_daily_shipments("Gone", "2023-08-02", [3] * 30, mode="Air", charge=7),
        *make_daily_shipments(
            "Gaps", "2023-01-01", [1] + [0] * 29 + [1] + [0] * 30 + [1]
        ),
        *make_daily_shipments("Midyear", "2023-04-01", [5]),
        make_shipment("Undated", None, week_num=3),
        make_shipment("Unbilled", "2023-09-29", None, charge=4),
        make_shipment("Future", "2023-10-05"),
        make_shipment("Ancient", "1899-12-31", week_num=2**31 - 1),
        make_shipment("Costly", "2023-09-30", mode="Air", charge="9999999999999999.99"),
    ]


def _make_details(rng: random.Random, shipments: list[dict]) -> list[dict]:
    return [
        {
            **row,
            "bill_of_lading": rng.choice([row["bill_of_lading"]] * 5 + ["only here"]),
            "charge": rng.choice([row["charge"]] * 3 + [1]),
            "cleaned_carrier": rng.choice([None, "Fast", "FAST", "Slow"]),
            "total_weight": rng.choice(
                [None, NAN, 0.0, -1.0, 1e6, *[rng.uniform(1, 900)] * 9]
            ),
        }
        for row in rng.sample(shipments[:1000], 500)
        if row["company"] != "acme"
    ] + [
        {"company": "No Shipments", "bill_of_lading": "1", "total_weight": float("inf")}
    ]


def _make_accounts(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.choice([*COMPANY_NAMES, None, "No Shipments"]),
            rng.choice(
                [None, NAN, -1.0, 12.0, 12.5, 13.0, 13.0, 24.0, 24.5, 25.0, 26.0]
            ),
            rng.choice([None, NAN, 0.0, 1.0, -9.0, *[rng.gauss(0.16, 0.05)] * 9]),
            rng.choice(
                [None, date(2023, 3, 12), *(date(2023, m, 1) for m in (1, 2, 6, 9))]
            ),
            rng.choice([None, "", " East"]),
        )
        for _ in range(400)
    ]


def _make_rosters(rng: random.Random) -> list[tuple]:
    companies = [
        *COMPANY_NAMES,
        None,
        "Link 0",
        "Link 20",
        "Loop 1",
        "Acne",
        "ACME.",
        "Stedy",
        "St",
        "!!",
    ]
    return [
        (
            order,
            rng.choice([None, "Rep 1", "Unassigned", "Tavi Orrendal / Tavi Orrendal"]),
            rng.choice(companies),
            rng.choice([None, "East"]),
            rng.choice([None, None, "", 'a "b"\r\nc']),
        )
        for order in rng.sample(range(-50, 500), 90)
    ]


def _make_aliases(rng: random.Random) -> list[tuple]:
    rules = [
        *((f"Link {step}", f"Link {step + 1}") for step in range(21)),
        ("Link 21", "Gone"),
        *((f"Loop {step}", f"Loop {(step + 1) % 4}") for step in (2, 0, 1, 3, 2)),
        ("Lead In", "Loop 0"),
        ("Self", "Self"),
        *((rng.choice(COMPANY_NAMES), rng.choice(COMPANY_NAMES)) for _ in range(12)),
    ]
    rule_orders = sorted(rng.sample(range(-200_000, 400_000), len(rules)))
    return [(order, *rule) for order, rule in zip(rule_orders, rules)]
