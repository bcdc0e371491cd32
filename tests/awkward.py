"""Edge-case input tables. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import math
import random

from tests.support import after

IDS = [None, "", "  ", "\t", "V1", *(f"s{n}" for n in range(150))]
VINS = [
    None,
    "",
    " ",
    "\t",
    "v1",
    " V1",
    "V-1",
    "V1\n",
    "--",
    "Vé1",
    *(f"V{n}" for n in range(90)),
]
MODELS = [
    *["Alpha"] * 12,
    *["Beta", "Gamma E", "Coupé"] * 3,
    *[
        None,
        "",
        "  ",
        "\t",
        "\u00a0",
        "\u3000\n",
        "alpha",
        "ALPHA ",
        "\u00a0Alpha",
        "Alpah",
        "Bet",
    ],
    *[
        "Coupe\u0301",
        "COUPÉ",
        "Ceta",
        "Gama",
        "🚗🚗Beta",
        "\uffeeBeta",
        "o'; --",
        "x" * 40_000,
    ],
]
COUNTRIES = [
    *["North"] * 5,
    "South",
    "Žemė",
    "NORTH",
    "North ",
    "",
    " ",
    None,
    'q"\\\n\u2028',
]
CURRENCIES = [*["EUR"] * 5, "eur", " EUR ", "\tEUR", "XQA", "€", "", None]
PRICE_STRINGS = [
    *[
        "0",
        "-0",
        "-5",
        "0.0",
        "",
        " ",
        None,
        "n/a",
        "1,000",
        "EUR 5",
        "12d",
        "3f",
        "0x1p3",
        "1_0",
    ],
    *["inf", "1e", ".", "+", "１２", "1 2", "-Infinity", "1e-400"],
    *[
        " 90000 ",
        "\t80000\n",
        "\u00a075000",
        "+70000",
        "1.25E+05",
        "1e5",
        ".5",
        "5.",
        "250000",
    ],
]
BOOLEAN_STRINGS = [
    "true",
    "false",
    "T",
    "f",
    " Yes ",
    "NO",
    "y",
    "n",
    "1",
    "0",
    "1.0",
    "on",
    "",
    None,
]
TIMESTAMP_STRINGS = [
    *[
        "2025-06-01",
        "2025-06-01T00:00:00",
        "2025-06-01 00:00:00",
        " 2025-06-01T00:00:00Z\n",
    ],
    *[
        "2025-05-31T23:59:59.999999",
        "2025-05-31T23:59:59.9999999",
        "2025-05-31T23:30:00-05:00",
    ],
    *[
        "2025-03-30T02:30:00",
        "2025-03-09T02:30:00.5+09:00",
        "2024-02-29",
        "2025-08-15T12:00:00",
    ],
    *[
        "2025-02-29",
        "2025-13-01",
        "2025-06-01T24:00:00",
        "2025-06-01T10:60:00",
        "0000-01-01",
    ],
    *[
        "2025-06-01T23:59:60",
        "2025-06-01T10:00",
        "2025-06-01Z",
        "2025-06-01+02:00",
        "2025-6-1",
    ],
    *[
        "2025-06-01T10:00:00.",
        "2025-06-01T10:00:00 UTC",
        "2025-06-01T10:00:00.123UTC",
        "2025",
    ],
    *["2025-06-01T10:00:00+0200", "01.06.2025 10:00", "10:00:00", "now", "", None],
]
LANDING_TIMES = [
    *[
        after(),
        after(microseconds=-1),
        after(minutes=59),
        after(hours=1),
        after(hours=23.9),
    ],
    *[after(days=30), after(days=60, microseconds=1), after(days=61), after(days=200)],
]

EDGE_CASE_PAYLOADS = [
    *[
        "",
        " \t\r\n",
        "[]",
        " [ ] ",
        "{}",
        "[{}, {}]",
        '{"heartbeat": true}',
        "\u00a0",
        "\f",
    ],
    *[
        "null",
        "503",
        '"ok"',
        "true",
        "<html>",
        "a;b\n1;2",
        "[1, 2]",
        "[null]",
        "[[{}]]",
        "[{}, 1]",
    ],
    *["{", "[", '{"sale_id": "cut', '[{"sale_id": "a"}, {"sale', '[{"sale_id": "a"}'],
    *[
        '{"price": 1,}',
        '{"price": 01}',
        '{"country": "a\nb"}',
        '{"sale_id": "x", "country": "a\n}',
    ],
    *[
        '{"country": {"a": 1,}, "price": 2}',
        '[{"country": {"a": 1,}, "price": 2}]',
        "{'price': 1}",
    ],
    '{"sale_id": "first", "vin_number": "L1", "model_name": "Alpha", "price": 1}\n{"price": 2}',
    '\n [{"sale_id": "s", "vin_number": "L2", "model_name": "Alpha", "price": 1e5}] and "more',
    '\n[]\r\n{\n\n{"sale_id": "later", "vin_number": "L3", "model_name": "Alpha", "price": 3}\r\n',
    '[\n{"sale_id": "inner", "vin_number": "L4", "model_name": "Alpha", "price": 4}\n]',
    '{"sale_id": 7, "vin_number": 8, "model_name": 9.5, "price": "12.5", "is_electric": 1}',
    '{"sale_id": "n1", "vin_number": "N1", "model_name": "Rare", "price": NaN}',
    '{"sale_id": "n2", "vin_number": "N2", "model_name": "Rare", "price": "nan"}',
    '{"sale_id": "n3", "vin_number": "N3", "model_name": "Rare", "price": -Infinity}',
    '{"sale_id": "w", "vin_number": "W1", "model_name": "A", "price": [1], "is_electric": {"a":1}}',
    '{"sale_id": "w", "vin_number": "W2", "model_name": "A", "price": true, "is_electric": 2}',
    '{"sale_id": "c", "vin_number": "C1", "model_name": "A", "price": 5, "Price": 6, "a b.c`": 1}',
    r'{"sale_id": "\u00e9\"\\", "vin_number": "\ud83d\ude97", "model_name": "\t", "price": 5}',
    r'{"note": "{\"a\": 1}", "also": "[", "more": "true", "": "", "deep": {"a": 1, "a": 2}}',
    '[{"price": 1, "country": "twice", "price": "2"}, {"price": null, "price": 3}]',
    '{"note": {"price": 1}, "also": [], "more": false, "file_name": "x", "_reason": null}',
]
EDGE_CASE_FILE_NAMES = [
    *[
        "UP.JSON",
        "sub/deep.json",
        "_hidden.json",
        ".dot.json",
        ".json",
        "a.json.tmp",
        "json",
    ],
    *["with space.json", "pad.json ", "line.json\n", "ünï.json"],
]


def generate_tables() -> dict[str, list[dict]]:
    """Generate all input tables, with exact duplicates and a hot VIN in a third of the sales."""
    rng = random.Random(7)

    def make_sale() -> dict:
        valid_timestamp = (
            f"2025-{rng.randint(4, 6):02}-{rng.randint(1, 28):02}T10:00:00"
        )
        return {
            "sale_id": rng.choice(IDS),
            "vin_number": "HOT" if rng.random() < 1 / 3 else rng.choice(VINS),
            "model_name": rng.choice(MODELS),
            "price": rng.randrange(70_000, 250_001, 10_000),
            "currency": rng.choice(CURRENCIES),
            "country": rng.choice(COUNTRIES),
            "sale_timestamp": rng.choice(
                [valid_timestamp, rng.choice(TIMESTAMP_STRINGS)]
            ),
            "is_electric": rng.choice([True, False, False, None]),
        }

    def make_bronze_record() -> dict:
        row = make_sale()
        return {
            **row,
            "price": rng.choice([str(row["price"]), rng.choice(PRICE_STRINGS)]),
            "is_electric": rng.choice(BOOLEAN_STRINGS),
            "corrupt_record": rng.choice([None] * 20 + ["{", ""]),
            "source_file": f"delivery{rng.randrange(300)}.json",
            "landed_at": rng.choice(LANDING_TIMES),
        }

    def make_silver_row() -> dict:
        row = make_sale()
        return {
            **row,
            "vin_number": rng.choice([row["vin_number"], f"V{rng.randrange(60, 400)}"]),
            "price": rng.choice([row["price"]] * 9 + [None, 0, -1, 9_000, 1_900_000]),
            "dealer_code": rng.choice([None, "D1"]),
            "processed_timestamp": after(days=-rng.randrange(3)),
        }

    def make_payload() -> str:
        sales = [make_sale() for _ in range(rng.randint(1, 4))]
        return json.dumps(sales if len(sales) > 2 else sales[0], indent=4)

    feed = [make_bronze_record() for _ in range(600)]
    silver = [make_silver_row() for _ in range(300)]
    legacy = [make_silver_row() for _ in range(100)] + silver[:10]

    # Prices that cannot be retracted by subtraction. The feed supersedes only some of these sales.
    base_record = {
        **feed[0],
        "corrupt_record": None,
        "sale_id": "x",
        "sale_timestamp": "2025-06-01",
    }
    for n, price in enumerate([math.nan, math.inf, 1e300, math.nan, -math.inf]):
        base_silver_row = {
            **silver[0],
            "sale_id": "x",
            "model_name": f"Odd {n}",
            "sale_timestamp": None,
        }
        silver += [{**base_silver_row, "vin_number": f"P{n}", "price": price}]
        silver += [{**base_silver_row, "vin_number": f"Q{n}", "price": 80_000.25}]
        feed += [
            {
                **base_record,
                "vin_number": f"P{n % 3}",
                "model_name": "Odd 0",
                "price": "70000",
            }
        ]
    feed += [
        {**base_record, "vin_number": "Q3", "model_name": "Odd 3", "price": "80000.25"},
        {**base_record, "vin_number": "R1", "model_name": "Rare", "price": "NaN"},
        {**base_record, "vin_number": "R2", "model_name": "Rare 2", "price": "nan"},
        {
            **base_record,
            "vin_number": "R2",
            "model_name": "Rare 2",
            "price": "+INFINITY",
        },
        {"source_file": "foreign.json", "landed_at": after(days=300)},
        {
            "source_file": "broken.json",
            "landed_at": after(days=301),
            "corrupt_record": "{",
        },
    ]

    payloads = EDGE_CASE_PAYLOADS + [make_payload() for _ in range(120)]
    names = [f"file{n}.json" for n in range(len(payloads))]
    files = [
        *zip(names, payloads),
        *((name, make_payload()) for name in EDGE_CASE_FILE_NAMES),
    ]
    upload_payloads = dict(
        files[-30:] + [(f"new{n}.json", make_payload()) for n in range(20)]
    )
    staged = [
        {
            "file_name": name,
            "upload_run": run,
            "payload": rng.choice(
                [upload_payloads[name], upload_payloads[name], make_payload(), "", "{"]
            ),
        }
        for run in (7, -1, 0, 3)
        for name in rng.sample(list(upload_payloads), 30)
    ]
    revenues = [1.0, 1.005, 1.02, 1e12, 1e12 + 500, math.nan, math.inf, None]
    gold, serving = (
        [
            {"model_name": name, "total_revenue": rng.choice(revenues), "cars_sold": 1}
            for name in [*dict.fromkeys(filter(None, MODELS)), *map(str, range(60))]
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        ]
        for _ in range(2)
    )
    gold.append({"model_name": "Odd 0", "total_revenue": math.nan, "cars_sold": 2})
    return {
        "gold_models": gold,
        "serving_models": serving,
        "staged_files": [
            *staged,
            {"file_name": "notes.txt", "upload_run": 9, "payload": "hi"},
        ],
        "bronze_files": [
            {
                "file_name": name,
                "payload": payload,
                "landed_at": rng.choice(LANDING_TIMES),
            }
            for name, payload in files
        ],
        "bronze_records": feed + feed[:40],
        "silver_sales": silver + silver[:20],
        "silver_legacy": legacy,
        "model_catalog": [
            {"model_name": name, "is_electric": name.endswith(" E")}
            for name in ("Alpha", "Beta", "Zeta", "Gamma E", "Coupé", "Unsold E")
        ],
    }
