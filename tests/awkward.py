"""Small test tables covering the edge cases that the data model allows.

All data here is synthetic, including the deliberately corrupted CSV text. Values are sampled from
short lists so that ties, duplicates, nulls and orphaned foreign keys are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from curbhouse.defaults import DONUT_TRUCK, FLAGSHIP_TRUCK
from curbhouse.schema import NEXT_SNAPSHOT_NAMES, TABLES, Table

MAX_LONG_ID = 2**63 - 1
UNKNOWN_ID = 777_777_777_777

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Ana",
    " ana ",
    "ANA",
    "Äna",
    "äna",
    "Null",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "two\nlines",
    "two\r\nlines",
    "carriage\rreturn",
    "back\\slash\\",
    '\\"',
    "#hash",
    "\ttab\t",
    "e\u0301\U0001f32e",
    "x" * 3000,
]
VALID_TIMES = [
    "00:00:00",
    "00:10:00",
    "02:30:00",
    "12:00:00",
    "12:30:00",
    "13:00:01",
    "23:50:00",
]
INVALID_TIMES = [None, "", "noon", "24:00:00", "12:00:00 ", "12:00:00\n", "1:02:03"]
EDGE_CASE_DATES = [
    "2001-01-01",
    "2023-01-01",
    "2025-03-09",
    "2025-03-10",
    "2025-06-20",
    "2025-11-16",
]
MALFORMED_VALUES = [
    "",
    " 5",
    "+5",
    "12.5",
    "1e3",
    "٣",
    "5\n",
    "2025",
    "2025-02-30",
    "0000-01-01",
]
BOUNDARY_VALUES = [
    "007",
    "-0",
    "2147483648",
    "9223372036854775808",
    "9999.99",
    "10000",
    "0001-01-01",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for all source tables, keyed by table name."""
    tables = _generate_snapshot(seed)
    other_tables = _generate_snapshot(-seed - 99)
    rng = Random(seed)
    for table, next_name in NEXT_SNAPSHOT_NAMES.items():
        distinct_rows = dict.fromkeys(tables[table.name])
        next_rows = [
            _maybe_mutate_row(row, rng.choice(other_tables[table.name]), rng)
            for row in distinct_rows
        ]
        next_rows = rng.sample(next_rows, len(next_rows) * 9 // 10) + [
            (UNKNOWN_ID, *next_rows[0][1:])
        ]
        tables[next_name] = (
            next_rows + next_rows[: len(tables[table.name]) - len(distinct_rows)]
        )
    return tables


def _maybe_mutate_row(row: tuple, other_row: tuple, rng: Random) -> tuple:
    """Copy one field (never the first) from ``other_row`` with a probability of about 1/3."""
    index = rng.randrange(1, 3 * len(row))
    return row[:index] + other_row[index : index + 1] + row[index + 1 :]


def _generate_snapshot(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def generate_ids(count: int) -> list[int]:
        return [-42, 0, MAX_LONG_ID, *range(1, count - 2)]

    def sample_fk(parent_ids: list[int]) -> int | None:
        return rng.choices([choice(parent_ids), 1, None, UNKNOWN_ID], [12, 5, 1, 1])[0]

    def sample_date() -> date | None:
        recent_date = date(2025, 12, 13) + timedelta(rng.randrange(5))
        any_date = date(2024, 10, 1) + timedelta(rng.randrange(480))
        return choice(
            [
                None,
                date.fromisoformat(choice(EDGE_CASE_DATES)),
                recent_date,
                any_date,
                any_date,
            ]
        )

    def generate_order_fields() -> tuple:
        order_type = choice([None, "", "Window", "window", "Courier"])
        points = choice([None, -5, 0, 10, 250, 2**31 - 1])
        return (
            sample_date(),
            choice(VALID_TIMES * 3 + INVALID_TIMES),
            order_type,
            points,
            sample_fk(customer_ids),
        )

    def generate_lines(parent_ids: list[int], count: int) -> list[tuple]:
        quantities = [None, -3, 0, 1, 1, 2, 3]
        return [
            (sample_fk(parent_ids), sample_fk(item_ids[:9]), choice(quantities))
            for _ in range(count)
        ]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 5), len(rows) * 6 // 5
        )

    def generate_message(message_id: int) -> tuple:
        sent_at = datetime(2026, 3, 7, 2, 30) + timedelta(hours=rng.randrange(4))
        delay = timedelta(
            hours=choice([-1, 0, 24, 24, 90]), microseconds=choice([0, 1])
        )
        order_id = sample_fk([*order_ids[:25], 900, 901, 902])
        return (
            message_id,
            sent_at,
            sent_at + delay,
            choice([None, False, True]),
            order_id,
            *generate_order_fields(),
        )

    truck_ids = generate_ids(9)
    employee_ids = generate_ids(70)
    customer_ids = generate_ids(40)
    item_ids = generate_ids(24)
    order_ids = generate_ids(400)
    lot_ids = generate_ids(90)
    message_ids = generate_ids(80)
    truck_names = [
        None,
        "",
        "Twin",
        FLAGSHIP_TRUCK,
        DONUT_TRUCK,
        "Twin",
        FLAGSHIP_TRUCK.upper(),
    ]
    truck_names += [DONUT_TRUCK.lower(), f"{DONUT_TRUCK} "]
    item_names = [None, "Soup", "DONUT", "Jam Doughnut", "mini donuts"]
    prices = [None, "0.00", "0.01", "2.25", "7.10", "9999.99"]
    salaries = [None, -1, 0, 30_000, 30_000, 45_001, 2**31 - 1]
    roles = [None, "", "Owner", "Owner", "owner", "Owner ", "Cook"]
    loyalty_numbers = [
        None,
        None,
        None,
        "",
        " ",
        "LP00001",
        "lp00001 ",
        "LP-0042",
        "A",
        "B",
        "C",
        "D",
    ]
    return {
        "trucks": [
            (n, name, choice([None, "", "Pies", "pies"]), sample_fk(employee_ids))
            for n, name in zip(truck_ids, truck_names, strict=True)
        ],
        "employees": [
            (
                n,
                choice(EDGE_CASE_STRINGS),
                choice(EDGE_CASE_STRINGS),
                sample_date(),
                sample_date(),
                choice(salaries),
                choice(roles),
            )
            + (
                sample_fk(truck_ids),
                choice([None, *(sample_fk(employee_ids) for _ in range(6))]),
            )
            for n in employee_ids
        ]
        + [
            (n, "Looping", "Boss", None, None, choice(salaries), "Cook", 1, boss_id)
            for n, boss_id in [
                (100, 100),
                (101, 102),
                (102, 103),
                (103, 101),
                (104, 103),
                (105, 104),
            ]
        ],
        "truck_customers": add_duplicates(
            [
                (
                    n,
                    choice(EDGE_CASE_STRINGS),
                    choice(EDGE_CASE_STRINGS[:6]),
                    choice(loyalty_numbers),
                    sample_fk(truck_ids),
                )
                for n in customer_ids
            ]
        ),
        "menu_items": [
            (n, choice(item_names), choice(prices), None, sample_fk(truck_ids[2:6]))
            for n in item_ids
        ],
        "truck_orders": add_duplicates(
            [(n, *generate_order_fields()) for n in order_ids]
        ),
        "order_lines": add_duplicates(generate_lines(order_ids, 1600)),
        "inventory_lots": add_duplicates(
            [
                (
                    n,
                    choice(EDGE_CASE_STRINGS),
                    sample_date(),
                    choice([sample_date(), sample_date(), date.max]),
                    sample_fk(truck_ids),
                    sample_fk(item_ids),
                )
                for n in lot_ids
            ]
        ),
        "order_feed": add_duplicates([generate_message(n) for n in message_ids]),
        "order_feed_lines": add_duplicates(generate_lines(message_ids, 200)),
        "csv_records": [
            row for n in range(1, 41) for row in _generate_corrupted_drop(n, rng)
        ],
    }


def build_valid_tables() -> dict[str, list[tuple]]:
    """Build seven tables that pass the quality gate with one operator's row count ranges."""
    birth_date, hire_date = "1990-01-01", "2020-01-01"
    return {
        "trucks": [(n, f'Van "{n}", Ltd', "Pies", n) for n in range(1, 5)],
        "employees": [
            (
                n,
                "Ana",
                "Lee",
                birth_date,
                hire_date,
                30_000 + n % 7,
                "Cook",
                n % 4 + 1,
                n // 5 or None,
            )
            for n in range(1, 91)
        ],
        "truck_customers": [(n, "Bo", "Ray", None, n % 4 + 1) for n in range(1, 56)],
        "menu_items": [(n, "Pie", f"{n}.25", 300, n % 4 + 1) for n in range(1, 26)],
        "truck_orders": [
            (n, "2025-05-01", "12:00:00", "Window", 10, n % 55 + 1)
            for n in range(1, 91)
        ],
        "order_lines": [(n, n % 25 + 1, 2) for n in range(1, 91)],
        "inventory_lots": [
            (n, "Flour", "2025-12-01", "2025-12-20", 1, 1) for n in range(1, 86)
        ],
    }


def build_drop_records(drop_id: int, tables: dict[str, list[tuple]]) -> list[tuple]:
    """Serialize tables as the CSV records of one well-formed drop."""
    return [
        (drop_id, table.name, line_no, _format_csv_line(fields))
        for table in TABLES
        if table.name in tables
        for line_no, fields in enumerate(
            _to_csv_rows(table, tables[table.name]), start=1
        )
    ]


def _to_csv_rows(table: Table, rows: list[tuple]) -> list[list[str]]:
    return [
        table.columns,
        *(["" if value is None else str(value) for value in row] for row in rows),
    ]


def _format_csv_line(fields: list[str], quote_all: bool = False) -> str:
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set(',"\r\n')
            else field
        )
        for field in fields
    )


def _generate_corrupted_drop(drop_id: int, rng: Random) -> list[tuple]:
    """Randomly corrupt a valid drop. The error rate is zero, low (most drops) or high."""
    error_rate = [0, 0.01, 0.01, 0.02, 0.3][drop_id % 5]
    records = [(drop_id, "notes", 1, 'not,a "model table')]
    for table in TABLES:
        lines = _generate_corrupted_csv_lines(
            _to_csv_rows(table, build_valid_tables()[table.name]), error_rate, rng
        )
        first_line_no = 2 if rng.random() < error_rate / 4 else 1
        records += [
            (drop_id, table.name, n, text)
            for n, text in enumerate(lines, start=first_line_no)
        ]
    return records


def _generate_corrupted_csv_lines(
    rows: list[list[str]], error_rate: float, rng: Random
) -> list[str]:
    def should_corrupt(factor: float = 1) -> bool:
        return rng.random() < error_rate * factor

    while should_corrupt(3):
        value = rng.choice(
            [
                *EDGE_CASE_STRINGS[1:],
                *MALFORMED_VALUES,
                *BOUNDARY_VALUES,
                *INVALID_TIMES[1:],
                "1",
                "999",
            ]
        )
        rng.choice(rows[1:])[rng.randrange(len(rows[0]))] = value
    if should_corrupt() or (rows[0][-1] == "quantity" and rng.random() < 0.3):
        rows = [row[:-1] for row in rows]
    if rng.random() < 0.3:
        extra_column = rng.choice(
            ["note", "", rows[0][0].upper(), rows[0][0] if should_corrupt(5) else "x"]
        )
        rows = [[*rows[0], extra_column], *([*row, "7"] for row in rows[1:])]
    if rng.random() < 0.3:
        column_order = rng.sample(range(len(rows[0])), len(rows[0]))
        rows = [[row[index] for index in column_order] for row in rows]
    if should_corrupt():
        rng.choice(rows[1:]).pop()
    rng.choice(rows[1:]).append("surplus")

    quote_all = rng.random() < 0.3
    lines = [_format_csv_line(row, quote_all) for row in rows] + [""]
    if should_corrupt():
        lines.append(rng.choice(lines[1:]))
    if should_corrupt():
        lines.append(
            rng.choice(['1,"open', '1,in"side', '"1"x,2', "1\n2", ' "1",2', "1,2\r"])
        )
    if should_corrupt(0.3):
        lines[0] = rng.choice(["", '"broken', '""'])
    return lines[: rng.choice([0, 1, 10])] if should_corrupt(0.5) else lines
