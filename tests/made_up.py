"""Small edge-case test tables. All payments, scores and malformed lines are synthetic."""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from paysieve import schema
from paysieve.session import create_small_dataframe

SCHEMAS = {
    "card_transactions": schema.TRANSACTIONS,
    "transaction_feed": schema.FEED,
    "deployed_scores": schema.SCORE_LOG,
    "export_lines": schema.EXPORT_LINES,
}

HEADER = (
    "TransactionID,TransactionDate,Amount,MerchantID,TransactionType,Location,IsFraud"
)
HOT_ID = 5_000_000_007

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
LOCATIONS = [
    *["NORTH"] * 6,
    *[
        None,
        "",
        " ",
        " NORTH",
        "north",
        "Missing",
        "all",
        "null",
        "#7",
        "EAST, OLD",
        'THE "HUB"',
    ],
    *["A\\B", "END\\", "TWO\nLINES", "CR\r\nLF", "SÃO", "SA\N{COMBINING TILDE}O"],
    *["\N{FULLWIDTH TILDE}", "\N{CITYSCAPE}"],
]
TYPES = [
    "purchase",
    "purchase",
    "transfer",
    "refund ",
    "Purchase",
    None,
    "",
    " ",
    "\\N",
    "#",
]
AMOUNTS = [None, 0.0, -0.0, -0.5, -1.0, -250.0, 19.99, 19.99, 60.0, 1e7, 1e-7]
MERCHANTS = [7, 7, 7, 7, None, 0, -3, 11, 12, 13, 2**40]
TIMESTAMPS = [
    None,
    datetime(2000, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 2, 29, 6, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2023, 11, 5, 1, 30),
]


def write_tables(directory: Path, **tables: Sequence[tuple]) -> str:
    """Write each table's rows to a new Parquet file, so repeated calls append."""
    for name, rows in tables.items():
        arrow_schema = to_arrow_schema(SCHEMAS[name])
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        table_dir = directory / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), table_dir / ".draft"
        )
        (table_dir / ".draft").rename(table_dir / f"{uuid.uuid4()}.parquet")
    return str(directory)


def corrupt_parquet_data(files: Iterable[Path]) -> None:
    """Overwrite Parquet data pages so reading rows fails, leaving footer statistics intact."""
    for file in files:
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4].ljust(footer_offset, b"\xff") + content[footer_offset:]
        )
        file.with_name(f".{file.name}.crc").unlink()


def payments(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, schema.TRANSACTIONS)


def make_payment(
    transaction_id: int, is_fraud: int | None = 0, **overrides: object
) -> tuple:
    """Build a payment row from default values and the given overrides."""
    defaults = {
        "transaction_date": datetime(2024, 4, 3, 9, 15),
        "amount": 10.0,
        "merchant_id": 1,
        "transaction_type": "purchase",
        "location": "NORTH",
    }
    return (transaction_id, *(defaults | overrides).values(), is_fraud)


def _make_edge_case_payment(
    rng: random.Random, transaction_id: int, labels: Sequence[int | None]
) -> tuple:
    typical_timestamp = datetime(2024, 1, 1) + timedelta(minutes=rng.randrange(200_000))
    typical_amount = round(rng.expovariate(1 / 80), 2)
    return (
        transaction_id,
        rng.choice([rng.choice(TIMESTAMPS), typical_timestamp, typical_timestamp]),
        rng.choice([rng.choice(AMOUNTS), typical_amount, typical_amount]),
        rng.choice([*MERCHANTS, 1000 + transaction_id]),
        rng.choice(TYPES),
        rng.choice(LOCATIONS),
        rng.choice(labels),
    )


def edge_case_history() -> list[tuple]:
    """Return payments with nulls, near-identical strings, duplicate IDs and rows, and a hot key."""
    rng = random.Random(1)
    ids = [*range(-5, 220), *range(0, 220, 7), *[HOT_ID] * 90]
    rows = [
        _make_edge_case_payment(rng, transaction_id, [0, 0, 0, 1])
        for transaction_id in ids
    ]
    rows += [(900, None, None, None, None, None, label) for label in (0, 0, 1)]
    rows += [make_payment(901, amount=0.0), make_payment(901, amount=-0.0)]
    rows += [
        make_payment(902, 1, transaction_date=datetime(2024, 4, 3, hour))
        for hour in (1, 2)
    ]
    rows += [*rows[:30], *[make_payment(903, 1)] * 200]
    rng.shuffle(rows)
    return rows


def odd_feed() -> list[tuple]:
    """Return feed rows with corrections, redeliveries, tied arrival times and delays near 0h and 24h."""
    rng = random.Random(2)
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    delays = [
        0 * day,
        day,
        day + microsecond,
        -microsecond,
        day / 24,
        day / 2,
        90 * day,
        -365 * day,
    ]
    ids = [*range(200, 300), *range(200, 300, 3), *range(0, 20), *[HOT_ID] * 60, 900]
    versions = [
        _make_edge_case_payment(rng, transaction_id, [0, 0, 1, None])
        for transaction_id in ids
    ]
    versions += [*versions[:40], *((*version[:-1], 1) for version in versions[40:60])]
    versions += [
        make_payment(
            950, None, merchant_id=424242, transaction_type="load", location="NEW"
        )
    ]

    delivery_ids = rng.sample(range(8000, 9000), len(versions))
    tied_arrival = datetime(2024, 3, 10, 2, 45)
    return [
        (
            delivery_id,
            rng.choice(
                [tied_arrival, *[(version[1] or tied_arrival) + rng.choice(delays)] * 3]
            ),
            *version,
        )
        for delivery_id, version in zip(delivery_ids, versions)
    ]


def odd_score_log() -> list[tuple]:
    """Return scores with ties, failed calls, duplicates, rescoring, and single-class or unlabelled models."""
    rng = random.Random(3)
    models = {
        "smooth": (lambda: rng.random() ** 4, [0, 0, 1, None]),
        "Smooth ": (lambda: 0.5 + rng.randrange(-50, 50) * 1e-15, [0, 1]),
        'votes, "v2"': (
            lambda: rng.choice([0.0, 0.25, 0.5, 1.0, None]),
            [0, 0, 1, None],
        ),
        "no_fraud": (rng.random, [0]),
        "only_fraud": (rng.random, [1]),
        "unlabelled": (rng.random, [None]),
        "": (lambda: None, [0, 1]),
    }
    rows = []
    for score_id in range(500):
        name = rng.choice([*models, "smooth", "smooth", 'votes, "v2"'])
        sample_score, labels = models[name]
        scored_at = rng.choice(
            [*TIMESTAMPS[1:], datetime(2024, 1, 31), datetime(2024, 5, 1)]
        )
        transaction_id = rng.choice(
            [HOT_ID, rng.randrange(60), rng.randrange(210, 240), 900]
        )
        rows.append(
            (
                score_id,
                transaction_id,
                name,
                scored_at,
                sample_score(),
                rng.choice(labels),
            )
        )
    return [*rows, *rows[:25], *[rows[0]] * 150]


def edge_case_exports() -> dict[str, list[str]]:
    """Return export lines by file name. Lines deliberately violate a rule or test its boundary."""
    valid_line = "1,2024-04-03 09:15:00,10.5,7,purchase,NORTH,0"
    dates = [
        *[
            "2024-03-10T02:30:00.5",
            "2024-02-29 23:59:59.999999",
            "1582-10-10 00:00:00",
            "NA",
            '""',
        ],
        *[
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 10:00:60",
            "2024-01-01",
        ],
        *["2024-01-01 10:00:00.1234567", "2024-01-01 10:00:00Z", "2024-1-1 10:00:00"],
        *["0000-01-01 00:00:00", "2024-13-01 00:00:00", "2024-01-01 10:00:00."],
    ]
    numbers = [
        *[
            "007",
            "0" * 30 + "7",
            str(2**63 - 1),
            str(2**63),
            "-7",
            "+7",
            " 7",
            "7 ",
            "7.0",
            "7.",
        ],
        *[
            ".5",
            "-0.0",
            "1e3",
            "\N{ARABIC-INDIC DIGIT SEVEN}",
            "Infinity",
            "NaN",
            "nan",
        ],
        *['"1,5"', "9" * 400, "7d", "N/A"],
    ]
    texts = [
        *[
            '"EAST, OLD"',
            '"THE ""HUB"""',
            '""""',
            " NORTH",
            '"null"',
            "NULL",
            "A\\B",
            '"END\\"',
        ],
        *[
            'NO"RTH',
            '"NORTH',
            '"NORTH"x',
            ' "NORTH"',
            "SÃO",
            "LINE\N{LINE SEPARATOR}BREAK",
        ],
    ]
    long_note = '"' + 'held, ""voided"" ' * 2000 + '"'
    return {
        "usual.csv": [
            HEADER,
            *[
                valid_line,
                valid_line,
                "",
                " ",
                HEADER,
                valid_line + ",",
                valid_line[:-2],
                ",,,,,,",
                "2,,,,,,1",
            ],
            *(f"3,{date},1,7,purchase,NORTH,1" for date in dates),
            *(
                f"{number},2024-04-03 09:15:00,1,7,purchase,NORTH,0"
                for number in numbers
            ),
            *(f"4,2024-04-03 09:15:00,{number},7,refund,NORTH,1" for number in numbers),
            *(
                f"5,2024-05-03 09:15:00,1,{number},purchase,NORTH,0"
                for number in numbers
            ),
            *(f"6,2024-04-03 09:15:00,1,7,{text},{text},1" for text in texts),
            *(
                valid_line[:-1] + label
                for label in ["", "2", "1.0", " 1", '"1"', "true", "01"]
            ),
        ],
        "reordered & quoted+%41.csv": [
            '"Note","IsFraud","Location","TransactionType","MerchantID","Amount","TransactionDate",'
            '"TransactionID","Note",',
            '"","0","NORTH","purchase","07","10.50","2024-04-03T09:15:00.0","1",3,',
            f"{long_note},1,SOUTH,transfer,8,3,2024-06-01 00:00:00,9,-4,",
        ],
        "2024/only_header.csv": [HEADER],
        "missing.csv": [HEADER.removesuffix(",IsFraud"), valid_line[:-2]],
        "repeated.csv": [HEADER + ",Amount", valid_line + ",1", ""],
        "lower.csv": [
            HEADER.replace("Amount", "amount")
            + ",b|a,\N{FULLWIDTH TILDE},\N{CITYSCAPE}",
            valid_line + ",,,",
        ],
        "badly_quoted.csv": ['"' + HEADER, valid_line],
        "blank_header.csv": ["", HEADER, valid_line],
    }


def edge_case_export_lines() -> list[tuple]:
    """Return ``edge_case_exports`` as shuffled rows with non-contiguous line numbers."""
    rows = [
        (name, 10 * index - 20, line)
        for name, lines in edge_case_exports().items()
        for index, line in enumerate(lines)
    ]
    random.Random(4).shuffle(rows)
    return rows


def write_exports(
    directory: Path, exports: dict[str, list[str]], line_end: str = "\n"
) -> str:
    for name, lines in exports.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(directory)
