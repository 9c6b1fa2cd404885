"""Small synthetic input tables covering nulls, duplicates, ties and malformed strings."""

import random
from datetime import datetime, timedelta

from tillhouse.schemas import (
    CSV_HEADERS,
    CSV_LINES,
    FACTS,
    FEED,
    INSERTS,
    LOCATION,
    PRODUCT,
    RETAILER,
)

RETAILER_NAMES = [
    "Acme",
    "ACME",
    "Acme ",
    "Acne",
    'The "Corner", Ltd.',
    "Émile",
    "E\u0301mile",
    "店😀",
    "",
    " ",
    None,
]
RETAILER_IDS = [0, 7, 101, 102, 103, 2**40, None]
PRODUCT_NAMES = [
    "Cap",
    "Cap",
    "Cap",
    "cap",
    " Cap",
    "Sock, 3-pack",
    'Bag 24"',
    "Ａ",
    "😀",
    "x" * 300,
    "",
    None,
]
LOCATIONS = [
    ("East", "Maine", "Portland"),
    ("East", "Maine", "Bangor"),
    ("West", "Oregon", "Portland"),
    ("West", "Maine", "Portland"),
    ("west", "Oregon", "Salém"),
    ("", "", ""),
    ("East", "Maine", None),
    ("East", None, "Bangor"),
    (None, "Texas", "Austin"),
]
SALES_METHODS = ["Online", "Online", "In-store", "Outlet", "online", "", None]

# (valid, malformed) raw strings for each typed feed column.
MONEY_TEXTS = (
    [
        "$10.00",
        "$1,200.005",
        "-$0.50",
        "$-400",
        " 7. ",
        ".5",
        "+0012",
        "$0",
        "1$2,",
        "",
        "  ",
        None,
    ],
    [
        "($5.00)",
        "N/A",
        "$",
        "1e3",
        "1.2.3",
        "- 5",
        "5\t",
        "٣",
        "NaN",
        "$99,999,999,999,999,999",
    ],
)
RAW_VALUES_BY_COLUMN = {
    "invoice_date": (
        [
            "5/1/2023",
            "05/01/2023",
            "06/01/2023",
            " 29/2/2024 ",
            "31/12/2022",
            "1/3/1500",
            "",
            None,
        ],
        [
            "31/02/2023",
            "29/02/1500",
            "5/1/23",
            "2023-01-05",
            "1/13/2023",
            "5/1/0999",
            "0/1/2023",
            "5/1/2023 x",
        ],
    ),
    "price_per_unit": MONEY_TEXTS,
    "units_sold": (
        ["2", "3", "2,001", "-3", "+7", "0", "007", "", None],
        ["12.5", "3,000,000,000", "5.", ",", "1 2"],
    ),
    "total_sales": MONEY_TEXTS,
    "operating_profit": MONEY_TEXTS,
    "operating_margin": (
        ["35%", "12.5%", "12.499", "-0.5%", "0.35", "%7", "", None],
        ["250000%", "n/a", "%", "1,5%"],
    ),
}


def _random_sale(rng, malformed_share):
    raw_values = {
        column: rng.choice(malformed if rng.random() < malformed_share else valid)
        for column, (valid, malformed) in RAW_VALUES_BY_COLUMN.items()
    }
    return (
        raw_values
        | dict(
            zip(
                LOCATION.natural_key,
                rng.choice([*LOCATIONS, ("North", "Ohio", "Akron")]),
            )
        )
        | {
            "retailer_name": rng.choice([*RETAILER_NAMES, "Acm", "Newcomer"]),
            "retailer_id": rng.choice(RETAILER_IDS),
            "product_name": rng.choice([*PRODUCT_NAMES, "Hat", "Vest"]),
            "sales_method": rng.choice(SALES_METHODS),
        }
    )


def _random_fact(rng, transaction_id):
    day = rng.choice(
        [
            datetime(2023, 1, 5),
            datetime(2022, 1, 1) + timedelta(days=rng.randrange(730)),
        ]
    )
    return {
        "transaction_id": transaction_id,
        "retailer_entry_id": rng.choice([*range(1, 30), 999, None]),
        "product_id": rng.choice([1] * 8 + [*range(2, 22), 999, None]),
        "location_id": rng.choice([*range(1, 15), 999, None]),
        "invoice_date": rng.choice(
            [day] * 8 + [day + timedelta(hours=23, minutes=59), None]
        ),
        "units_sold": rng.choice([1, 2, 2, 3, 6, 7, 40, 499, -450, 0, None]),
        "total_sales": rng.choice(
            [
                "10.00",
                "10.01",
                "20.00",
                "33.33",
                "4990.00",
                "-400.00",
                "0.00",
                "0.01",
                None,
            ]
        ),
        "operating_profit": rng.choice(["3.00", "-0.50", "1234567.89", None]),
        "operating_margin": rng.choice(["0.35", "0.50", "-0.08", "12.34", None]),
        "sales_method": rng.choice(SALES_METHODS),
    }


def _format_csv_line(values, quote_all=False):
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or "," in field or '"' in field
            else field
        )
        for field in fields
    )


def _generate_csv_file(
    rng, headers=tuple(CSV_HEADERS), malformed_share=0.0, quote_all=False
):
    sales = [_random_sale(rng, malformed_share) for _ in range(25)]
    records = [
        [sale.get(CSV_HEADERS.get(header), 'a "note", ' * 200) for header in headers]
        for sale in sales
    ]
    return [_format_csv_line(values, quote_all) for values in (headers, *records)]


def _generate_csv_files(rng):
    base_lines = _generate_csv_file(rng)
    header = base_lines[0]
    record = _format_csv_line(
        ["Acme", 1, "5/1/2023", "E", "M", "P", "Cap", 1, 1, 1, 1, 1, "Online"]
    )
    return {
        "plain.csv": base_lines,
        "Sent again.csv": ["", *base_lines[:9], "", *base_lines[9:]],
        "reordered.csv": _generate_csv_file(
            rng, ["Notes", *rng.sample(list(CSV_HEADERS), 13)]
        ),
        "quoted.csv": [
            "\ufeff" + line if n == 0 else line
            for n, line in enumerate(_generate_csv_file(rng, quote_all=True))
        ],
        "repeated column.csv": [header + ",Product", record + ",Other"],
        "header only.csv": [header],
        "blank.csv": ["", ""],
        "short of a column.csv": _generate_csv_file(rng, list(CSV_HEADERS)[1:]),
        "broken header.csv": ['"' + header, record],
        "malformed.csv": [
            *_generate_csv_file(rng, malformed_share=0.05),
            header,
            record.replace("Acme,1", "Acme,-1"),
        ],
        "broken.csv": [
            header,
            record,
            record + ",",
            record[:20],
            '"' + record,
            'A"' + record,
            '"A"' + record,
            " ",
        ],
    }


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    retailers = [(1, 101, "Acme")] + [
        (n, rng.choice(RETAILER_IDS), rng.choice(RETAILER_NAMES)) for n in range(2, 15)
    ]
    retailers += [(n, 500 + n // 2, f"Chain {(n + 1) // 2}") for n in range(15, 34)]
    prices = ["10.00", "0.00", "1200.01", "7.00", None]
    products = [(1, "Cap", "10.00")] + [
        (n, rng.choice(PRODUCT_NAMES), rng.choice(prices)) for n in range(2, 25)
    ]
    products += [(n, f"Rare {n}", "3.00") for n in range(30, 36)]
    locations = [
        (n, *location) for n, location in enumerate(LOCATIONS + LOCATIONS[:5], 1)
    ]

    facts = [_random_fact(rng, 3 * n) for n in range(600)]
    duplicate_key = {
        "retailer_entry_id": 1,
        "product_id": 1,
        "location_id": 1,
        "invoice_date": datetime(2023, 1, 5),
    }
    edge_cases = [
        *[
            duplicate_key
            | {"units_sold": 2, "total_sales": "10.00", "sales_method": None}
        ]
        * 3,
        # Repeating-decimal unit prices whose mean is exactly half a cent, both positive and negative.
        *[
            {"product_id": 30, "units_sold": 3, "total_sales": amount}
            for amount in ("0.01", "0.02")
        ],
        *[
            {"product_id": 31, "units_sold": 6, "total_sales": amount}
            for amount in ("-0.02", "-0.02", "-0.05")
        ],
        {
            "product_id": 32,
            "units_sold": None,
            "total_sales": None,
            "invoice_date": datetime(2020, 2, 29),
        },
        *[
            {"product_id": n, "retailer_entry_id": n - 2, "total_sales": "5.00"}
            for n in (33, 34)
        ],
    ]
    facts += [
        _random_fact(rng, 2000 + n) | overrides
        for n, overrides in enumerate(edge_cases)
    ]

    inserts = [_random_fact(rng, n) for n in range(1780, 1950)] + [
        _random_fact(rng, 3000)
        | {
            "product_id": 35,
            "invoice_date": datetime(2020, 2, 29),
            "total_sales": "1.00",
        },
        *[
            _random_fact(rng, 3001 + n)
            | {"invoice_date": datetime(2024, 1, 6) - timedelta(days=n)}
            for n in range(40)
        ],
    ]
    inserts = [
        row | {"inserted_at": datetime(2024, 1, 1) + timedelta(hours=rng.randrange(96))}
        for row in inserts
    ]
    inserts += rng.choices(inserts, k=30) + [inserts[-1]] * 100

    sales = [_random_sale(rng, malformed_share=0.04) for _ in range(380)]
    duplicate_sale = dict(zip(LOCATION.natural_key, LOCATIONS[0])) | {
        "retailer_id": 101,
        "retailer_name": "Acme",
    }
    duplicate_sale |= {
        "product_name": "Cap",
        "invoice_date": "5/1/2023",
        "units_sold": "2",
        "total_sales": "$10",
    }
    sales += (
        rng.choices(sales, k=40)
        + [_random_sale(rng, 0) | duplicate_sale | {"sales_method": None}] * 200
    )
    rng.shuffle(sales)
    feed = [
        sale
        | {
            "row_seq": (n - 5) * 1009,
            "source_file": rng.choice(["a.csv", "b.csv", "b.csv", "é.csv"]),
        }
        for n, sale in enumerate(sales)
    ]
    csv_lines = [
        (name, 2 * n, line)
        for name, lines in _generate_csv_files(rng).items()
        for n, line in enumerate(lines, 1)
    ]

    tables = {
        RETAILER: retailers,
        PRODUCT: products,
        LOCATION: locations,
        FACTS: facts,
        INSERTS: inserts,
        FEED: feed,
        CSV_LINES: csv_lines,
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
