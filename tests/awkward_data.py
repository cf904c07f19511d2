"""A small test dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted text. Values are drawn from small
pools so that ties, duplicates and boundary values are common. A third of the rows share a hot key.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from orderloom.model.raw import ORDERS, RAW, REVIEWS
from orderloom.model.spec import DATE, DOUBLE, MONEY, STRING, TIME, Field, TableSpec

STATUSES = ["delivered"] * 8 + [
    "DELIVERED ",
    "delive\u0301red",
    " delivered",
    "",
    "Canceled",
]
STATES = ["SP", "sp ", "ŚP", "S\u0301P", "RJ", "rj", " RJ", "MGX", "", "  ", None]
CITIES = [
    "São Paulo",
    "sao paulo ",
    "SA\u0303O PAULO",
    "rio",
    " rio",
    "Niterói",
    "😀",
    "",
    None,
]
CATEGORIES = [
    "cama",
    "CAMÁ ",
    "bebê",
    "Bebe",
    "Unknown",
    "ﬁo",
    "😀",
    " cama",
    "pet",
    "",
    None,
]
PAYMENT_TYPES = [
    "credit_card",
    "CRÉDIT_CARD ",
    "boleto",
    "Boleto",
    "voucher",
    "debit_card",
    "",
]
AMOUNTS = ["0.00", "0.01", "-0.01", "10.00", "10.00", "19.99", "-5.50", "9999999999.99"]
COMMENTS = [
    None,
    "",
    " ",
    "NULL",
    'say "hi", \\',
    "a\r\nb\nc\r",
    "#\t📦",
    '"',
    "x" * 201,
]
PREFIXES = [0, 1001, 1001, 1001, 2002, 3003, 4004, 2**40]
TIMESTAMPS = [
    None,
    datetime(2024, 3, 9),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 9, 1),
]
COORDINATES = [None, 0.0, -0.0, -23.5, -23.25, 12.0, 90.0, -90.5, 180.0, 181.0]

BAD_TEXT = {
    STRING: ["", " ", "y" * 250, "z" + " " * 250],
    TIME: [
        "2024-02-30",
        "2024-01-01 24:00:00",
        "2024-1-1",
        "0000-01-01",
        "2024-01-01 10:00",
    ]
    + [
        "2024-01-01 10:00:00Z",
        "2024-01-01\n",
        "9999-12-31 23:59:59.5",
        "2024-01-01 10:00:00.",
    ]
    + [" 2024-03-10T02:30:00.4999999 ", "2023-12-31 23:59:59.5", "2024-02-29", " ", ""],
    MONEY: [
        "12,345",
        "-0.005",
        "1.234,56",
        "9999999999.995",
        "1e3",
        ".5",
        "5.",
        "+7",
        "R$1",
        " ",
    ],
    DOUBLE: ["-23,5", "NaN", "Infinity", "1e2", " 12 ", "-0", "1d", ""],
}
BAD_INTEGERS = [
    "01",
    "+1",
    " 2 ",
    "3.0",
    "2147483648",
    "9223372036854775808",
    "１",
    "\t1",
    " ",
    "",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    existing = _generate_raw_rows(rng, orders=260)
    incoming = _generate_raw_rows(rng, orders=330)
    return {
        **{f"raw_{name}": rows for name, rows in existing.items()},
        "staging_orders": _generate_exports(
            rng, ORDERS, incoming["orders"] + existing["orders"][:40]
        ),
        "staging_reviews": _generate_exports(
            rng, REVIEWS, incoming["reviews"] + existing["reviews"][:40]
        ),
        "csv_records": _generate_csv_records(rng, incoming),
        "experiment_assignments": _generate_assignments(rng, existing["orders"]),
    }


def _generate_raw_rows(rng: random.Random, orders: int) -> dict[str, list[tuple]]:
    pick = rng.choice

    def skewed_id(prefix: str, count: int) -> str:
        """Return the hot key a third of the time, otherwise a random id that may not exist."""
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count + count // 10)}"

    def random_address() -> tuple:
        return pick([*PREFIXES, 5005, None]), pick([*CITIES, "c" * 101]), pick(STATES)

    def random_buyer_id() -> str | None:
        return pick([None, "", *[skewed_id("u", 60)] * 9])

    def random_amount() -> Decimal:
        return Decimal(pick(AMOUNTS))

    def random_timestamp() -> datetime | None:
        return pick(TIMESTAMPS)

    customers = orders // 2
    products = orders // 8
    sellers = orders // 20
    measures = [None, -32769, -32768, -1, 0, 255, 256, 32767, 32768]
    return {
        "orders": [
            (
                f"o{n}",
                skewed_id("c", customers),
                pick(STATUSES),
                *_generate_order_timestamps(rng),
            )
            for n in range(1, orders)
        ]
        + [
            (
                "o0",
                "c0",
                "delivered",
                *[datetime(2024, 3, 10, 2, 30)] * 4,
                date(2024, 3, 1),
            )
        ],
        "order_items": [
            (
                skewed_id("o", orders),
                n,
                skewed_id("p", products),
                skewed_id("s", sellers),
                random_timestamp(),
            )
            + (random_amount(), random_amount())
            for n in range(orders * 3)
        ],
        "payments": [
            (
                skewed_id("o", orders),
                n - 5,
                pick(PAYMENT_TYPES),
                pick([-1, 0, 1, 1, 12]),
                random_amount(),
            )
            for n in range(orders * 2)
        ],
        "reviews": [
            (
                f"r{n}",
                skewed_id("o", orders),
                rng.randint(0, 6),
                pick(COMMENTS),
                pick(COMMENTS),
            )
            + (random_timestamp(), random_timestamp())
            for n in range(orders)
        ],
        "customers": [("c0", "u0", 1001, "rio", "RJ")]
        + [
            (f"c{n}", random_buyer_id(), *random_address()) for n in range(1, customers)
        ],
        "sellers": [("s0", 2002, "rio", "RJ")]
        + [(f"s{n}", *random_address()) for n in range(1, sellers)],
        "products": [
            (f"p{n}", pick(CATEGORIES), *rng.choices(measures, k=7))
            for n in range(products)
        ],
        "category_translation": [
            (name, f"en {rng.random():.2f}") for name in rng.sample(CATEGORIES[:-1], 6)
        ],
        "geolocation": [
            (
                pick(PREFIXES),
                pick(COORDINATES),
                pick(COORDINATES),
                pick(CITIES),
                pick(STATES),
            )
            for _ in range(orders * 3)
        ]
        + [(1001, None, 0.0, pick(["Rio", "rio "]), None)] * 100,
    }


def _generate_order_timestamps(rng: random.Random) -> tuple:
    """Return purchase, approval, shipping and delivery times and the estimated delivery date.

    Timestamps may be null, tied or out of order.
    """
    day = date(2024, 1, 29) + timedelta(
        days=rng.choice([0, 1, 2, 7, 14, 31, 41, 93, 160, 200])
    )
    event_time = datetime.combine(
        day, rng.choice([time(0), time(2, 30), time(23, 59, 59)])
    )
    events = [event_time]
    for _ in range(3):
        event_time += timedelta(
            seconds=rng.choice([-1, 0, 1, 3601, 86_400, 86_400, 432_000, 10**7])
        )
        events.append(event_time if rng.random() < 0.9 else None)
    return *events, event_time.date() + timedelta(
        days=rng.choice([-20, -8, -4, -1, -1, 0, 5, 5])
    )


def _generate_assignments(rng: random.Random, orders: list[tuple]) -> list[tuple]:
    """Generate experiment assignments with repeated buyers.

    Each is logged within a second of a purchase, or of the time 90 days before one.
    """
    arms = [
        ("coupon", "control"),
        ("coupon", "small"),
        ("coupon", "Control"),
        ("pilot", "box"),
    ]
    buyers = [None, "", *(f"u{n}" for n in range(80))]
    offsets = [timedelta(days, seconds) for days in (0, 90) for seconds in (-1, 0, 1)]
    return [
        (
            n,
            experiment,
            rng.choice(buyers),
            arm,
            rng.choice(orders)[3] - rng.choice(offsets),
        )
        for n, (experiment, arm) in enumerate(rng.choices(arms, k=250))
    ]


def _as_text(rng: random.Random, field: Field, value: object) -> str | None:
    if rng.random() < 0.08:
        dtype = TIME if field.dtype == DATE else field.dtype
        return rng.choice(BAD_TEXT.get(dtype, BAD_INTEGERS))
    return None if value is None else str(value)


def _generate_text_rows(
    rng: random.Random, spec: TableSpec, rows: list[tuple]
) -> list[list]:
    sampled = rng.choices(rows, k=len(rows) + 10) + rows[:1] * (len(rows) // 2)
    rng.shuffle(sampled)
    return [
        [_as_text(rng, f, row[n]) for n, f in enumerate(spec.fields)] for row in sampled
    ]


def _generate_exports(
    rng: random.Random, spec: TableSpec, rows: list[tuple]
) -> list[tuple]:
    text_rows = _generate_text_rows(rng, spec, rows)
    return [
        (n - 3, datetime(2025, 1, 1 + n % 9), *row) for n, row in enumerate(text_rows)
    ]


def _generate_csv_records(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    def format_field(text: str | None) -> str:
        text = text or ""
        is_quoted = rng.random() < 0.2 or any(char in text for char in '",\r\n')
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    records = [("invoices", "a,b"), ("Orders", "a,b")]
    for name, spec in RAW.items():
        well_formed = [
            ",".join(map(format_field, row))
            for row in _generate_text_rows(rng, spec, tables[name])
        ]
        first = spec.columns[0]
        rest = "," * (len(spec.fields) - 1)
        headers = [",".join(spec.columns), "column1,column2"]
        headers += [f'\ufeff"{first}"{rest}', f'{first},"']
        malformed = [
            "",
            " ",
            f'"open{rest}',
            f'a"b{rest}',
            f'"a"b{rest}',
            f"a\nb{rest}",
            rest + ",",
        ]
        near_misses = [
            rest,
            f" {first}{rest}",
            f"{first.upper()}{rest}",
            f'"{first},x"',
        ]
        near_misses += [f"{first}\ufeff{rest}", f"a\rb{rest}"]
        records += [
            (name, text) for text in well_formed + headers + malformed + near_misses
        ]
    rng.shuffle(records)
    file_names = ["a.csv", 'b "final", v2/é.csv', ""]
    arrival_times = [datetime(2025, 3, 9, hour, 30) for hour in range(3)]
    return [
        (n, dataset, rng.choice(file_names), arrival_times[n * 3 // len(records)], text)
        for n, (dataset, text) in enumerate(records)
    ]
