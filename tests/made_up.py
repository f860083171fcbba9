"""Builders for small test tables. All sales, addresses and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from deedwright.schema import (
    CHANGE_SCHEMA,
    DELIVERY_SCHEMA,
    LINE_SCHEMA,
    SALE_COLUMNS,
    SALE_SCHEMA,
)

SCHEMAS = {
    "property_sales": SALE_SCHEMA,
    "incoming_sales": DELIVERY_SCHEMA,
    "register_changes": CHANGE_SCHEMA,
    "register_lines": LINE_SCHEMA,
    "extract_lines": LINE_SCHEMA,
}

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "NULL",
    'THE "OLD", MILL',
    "9\\",
    "O'ER",
    " PAD ",
    "TŶ",
    "Ａ",
    "𝔸",
]
EDGE_CASE_PRICES = [
    float("nan"),
    float("inf"),
    -float("inf"),
    -1.0,
    0.0,
    0.5,
    1e6,
    1e6 + 1,
    2e5,
    2.5e7,
]
EDGE_CASE_PRICE_STRINGS = ["POA", "5,000", "£9", "12O", "", "NA", "-1", "007", "1.50"]
EDGE_CASE_DATE_STRINGS = [
    "3/1/1999",
    "2001-02-30",
    "2001-02-03",
    "2001-02-03 04:05:06",
    "2001-02-03 24:00",
]


def sale(**overrides):
    """Return a default sale record with the given fields overridden."""
    return {
        "transaction_id": "{ID}",
        "price": 100_000.0,
        "sale_date": datetime(2001, 2, 3),
        "postcode": "ZZ1 1ZZ",
        "property_type": "T",
        "new_property": "N",
        "duration": "F",
        "paon": "1",
        "saon": None,
        "street": "HIGH STREET",
        "locality": "NETHER END",
        "town": "MIDDLETON",
        "district": "EAST",
        "county": "UPSHIRE",
        "ppd": "A",
        "record_status": "A",
    } | overrides


def csv_line(values):
    """Format values as a CSV line with every field quoted, matching the register's format."""
    fields = []
    for value in values:
        if isinstance(value, datetime):
            value = f"{value:%Y-%m-%d %H:%M}"
        fields.append(
            '"' + ("" if value is None else str(value)).replace('"', '""') + '"'
        )
    return ",".join(fields)


def write_table(path, table_name, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def make_edge_case_tables():
    """Build all five tables with nulls, edge-case values and skew (a third of the rows share a hot key)."""
    rng = random.Random(7)
    sales = [_random_sale(rng) for _ in range(500)]
    sales += [sale(transaction_id="{HOT}")] * 230
    sales += [sale(transaction_id="{HOT}", price=float("nan"), property_type=None)] * 20
    sales += [sale(county="LONE", sale_date=datetime(1899, 12, 31, 23, 59, 59, 999999))]
    sales += [
        sale(saon=text)
        for text in ("A\nB", "A\r\nB", "A\rB", '"', "\t", "#", "X" * 9000)
    ]

    deliveries = []
    for i in range(240):
        received_at = datetime(2023, 7, 3) + timedelta(hours=12 * rng.randrange(200))
        lag = timedelta(
            days=rng.choice([-400, 5, 90, 900]), microseconds=rng.choice([0, 1])
        )
        record = _random_sale(rng) | {"sale_date": received_at - lag}
        if i % 9 == 0:
            record[rng.choice(["district", "county", "duration", "property_type"])] = (
                "UNSEEN"
            )
        deliveries.append(
            {"delivery_id": 2**60 + i, "received_at": received_at, **record}
        )
    deliveries += [
        {"delivery_id": -1, "received_at": datetime(2023, 8, 6, 23), **sale()}
    ] * 120
    deliveries += deliveries[:30]

    # Ordering by published_at deliberately differs from ordering by change_id.
    changes = [
        {
            "change_id": 5 * i - 100,
            "published_at": datetime(2023, rng.randint(7, 11), 28),
            **_random_sale(rng),
            **({"transaction_id": "{HOT}"} if i % 3 == 0 else {}),
            "record_status": rng.choice(["A", "A", "C", "C", "D", "D", "d", None]),
        }
        for i in range(400)
    ]
    invalid_change = {
        "change_id": 9000,
        "published_at": datetime(2023, 1, 1),
        "record_status": "X",
    }
    changes.append(sale() | invalid_change)

    tables = {
        "property_sales": sales,
        "incoming_sales": deliveries,
        "register_changes": changes,
        "register_lines": _make_line_rows(
            rng, {"a.csv": 300, "b.csv": 120, "c.csv": 7}, header=False
        ),
        "extract_lines": _make_line_rows(
            rng, {"x.csv": 90, "y.csv": 0, "z.csv": 30}, header=True
        ),
    }
    tables["register_lines"].append(
        {"line_id": -5, "file_name": "0.csv", "line_text": ""}
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_sale(rng):
    property_type = rng.choice(
        ["D", "D", "S", "S", "T", "T", "T", "F", "F", "O", "d", "T "]
    )
    record = sale(
        transaction_id=f"{{{rng.randrange(350)}}}",
        price=5000.0 * rng.randint(4, 40) * {"D": 4, "S": 2}.get(property_type, 1),
        sale_date=datetime(
            rng.randint(2015, 2021), rng.randint(1, 12), rng.randint(1, 28)
        ),
        property_type=property_type,
        new_property=rng.choice("NNNY"),
        duration="L" if property_type == "F" else rng.choice("FFFFFFLU"),
        district=rng.choice(["EAST", "WEST", "NORTH", "SOUTH", *EDGE_CASE_STRINGS]),
        county=rng.choice(
            ["UPSHIRE", "UPSHIRE", "DOWNSHIRE", "Upshire", "UPSHIRE ", ""]
        ),
    )
    for column in SALE_COLUMNS:
        random_value = rng.random()
        if random_value < 0.02:
            record[column] = None
        elif random_value < 0.12 and column == "price":
            record[column] = rng.choice(EDGE_CASE_PRICES)
        elif random_value < 0.04 and column != "sale_date":
            record[column] = rng.choice(EDGE_CASE_STRINGS)
    return record


def _make_malformed_line(rng):
    record = _random_sale(rng)
    line = csv_line(record.values())
    if rng.random() < 0.6:
        return line
    return rng.choice(
        [
            "",
            "   ",
            ",".join(SALE_COLUMNS),
            line[: rng.randrange(len(line))],
            line[: line.rindex(',"', 0, -10) + 2],
            line + ',"one","too, many"',
            csv_line(sale().values()).replace('"', ""),
            csv_line(
                (record | {"price": rng.choice(EDGE_CASE_PRICE_STRINGS)}).values()
            ),
            csv_line(
                (record | {"sale_date": rng.choice(EDGE_CASE_DATE_STRINGS)}).values()
            ),
        ]
    )


def _make_line_rows(rng, line_counts, header):
    # Start high enough that adjacent ids collide if cast to double.
    rows, line_id = [], 2**60
    for file_name, n_lines in line_counts.items():
        for text in [csv_line(SALE_COLUMNS)] * header + [
            _make_malformed_line(rng) for _ in range(n_lines)
        ]:
            line_id += rng.choice([1, 1, 2, 1000])
            rows.append({"line_id": line_id, "file_name": file_name, "line_text": text})
    return rows
