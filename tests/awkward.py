"""Small test tables of edge-case values. All data is synthetic and deliberately corrupted."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from review_lakehouse.plans.dataset import TABLES
from review_lakehouse.schemas import CUSTOMER, REVIEW

LINE_TEXTS = [
    "",
    " ",
    " padded ",
    '"open',
    'a "b", c',
    "back\\slash\\",
    "#1",
    "null",
    "é",
    "e\u0301",
    "\uff5e",
    "🎲",
]
LINE_TEXTS += ["plain", "Plain", "\ufeffmark", "next\u2028line\u0085"]
TEXTS = [
    *LINE_TEXTS,
    None,
    "tab\there",
    "two\nlines",
    "windows\r\nlines",
    "return\ronly",
]
NUMBERS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "5",
    "05",
    "+3",
    "-0",
    " 4 ",
    "4.7",
    "-4.",
    ".5",
    "1e2",
    "five",
    "",
    " ",
    "NaN",
]
NUMBERS += [
    "2147483647",
    "2147483648",
    "-2147483648",
    "99999999999999999999",
    "٣",
    "1d",
    "0x1F",
    "1,200",
    "4\u00a0",
]
DATES = [
    "2022-06-01",
    "2023-6-1",
    "2023",
    "2023-02",
    " 2020-02-29 ",
    "2021-02-29",
    "2022-06-01T09:30",
    "",
    "soon",
]
DATES += [
    "2022-06-01 x",
    "06/01/2022",
    "12345",
    "0000-01-01",
    "2022-13-01",
    "2022-06-01x",
    "+2022-06-01",
    "1500-03-01",
]
FLAGS = ["Y"] * 8 + ["N", "N", "y", "Y ", "", None]
CUSTOMER_IDS = ["hot"] * 15 + [f"c{i}" for i in range(25)] + ["", " ", "C1", "é", None]
PRODUCT_IDS = ["hit"] * 10 + [f"p{i}" for i in range(16)] + ["", "🎲", "\uff5e", None]
VOTES = [0, 0, 1, 5, 7, 12, -1, None, 2**31 - 1, -(2**31)]
PURCHASE_DATES = [
    date(2022, 2, 28),
    date(2022, 3, 1),
    date(2022, 3, 29),
    date(2022, 12, 31),
    date(2023, 1, 1),
    None,
]
PURCHASE_DATES += [
    date(2020, 2, 29),
    date(2023, 12, 31),
    date(1969, 12, 31),
    date(1500, 1, 1),
    date(9999, 12, 31),
]
BIRTH_DATES = [
    "1992-02-29",
    "1982-03-01",
    "1987-02-30",
    "2030-01-01",
    "1990-1-1",
    " 1990-01-01",
    "",
    None,
]

# Near the start of US daylight saving time, when this UTC time is read as local wall-clock time.
BASE_TIMESTAMP = datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)


def write_edge_case_tables(folder: Path) -> None:
    """Write each table as a folder of three Parquet files."""
    choice = random.Random(7).choice
    reviews = [_make_review(choice) for _ in range(500)]
    reviews += [
        _make_review(choice) | {"product_id": "hit", "star_rating": 1}
        for _ in range(60)
    ]
    customers = [
        _make_customer(choice, TEXTS) | {"customer_id": customer_id}
        for customer_id in sorted(set(CUSTOMER_IDS) - {None})[:-4]
    ]
    customers += [
        _make_customer(choice, TEXTS) | {"customer_id": customer_id}
        for customer_id in [None, "c2", *["c3"] * 24]
    ]
    players = [*TEXTS, "zephlin"]
    scores = [
        {"player": choice(players), "game": choice(TEXTS[:5]), "score": choice(NUMBERS)}
        for _ in range(400)
    ]
    customer_lines = [
        "\t".join(text or "" for text in _make_customer(choice, LINE_TEXTS).values())
        for _ in range(70)
    ]
    tables = {
        "bronze_reviews": reviews + reviews[:20] + reviews[:1] * 40,
        "storefront_reviews": reviews[::2] + reviews[:1] * 40,
        "bronze_customers": customers + customers[:2],
        "review_messages": [_make_topic_record(choice, index) for index in range(400)],
        "review_lines": _make_file_lines(
            choice, REVIEW.names, [_make_review_line(choice) for _ in range(300)]
        ),
        "customer_lines": _make_file_lines(choice, CUSTOMER.names, customer_lines),
        "game_scores": scores
        + [{}, {"player": "player", "game": "game", "score": "score"}]
        + scores[:1] * 50,
    }
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], to_arrow_schema(TABLES[name]))
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")


def _make_review(choice) -> dict:
    step, delivery_no = choice(list(enumerate([-2, 1, 4, 10])))
    offset_seconds = 20 * step + choice([0, 5, 10, 20, -10, -9, -86_400])
    return {
        "marketplace": choice(["US", "", None]),
        "customer_id": choice(CUSTOMER_IDS),
        "review_id": choice([f"r{i}" for i in range(200)] + ["", None] * 5),
        "product_id": (product_id := choice(PRODUCT_IDS)),
        "product_parent": choice(
            [f"of {product_id}"] * 90 + ["", None, "of p1", "of p2", "p3"]
        ),
        "product_title": choice(TEXTS),
        "product_category": choice(["Toys", "toys", "Games", "", None]),
        "star_rating": choice([1, 1, 2, 3, 4, 5, 5, 5, 0, 10, -3, None]),
        "helpful_votes": choice(VOTES),
        "total_votes": choice(VOTES),
        "vine": choice(FLAGS),
        "verified_purchase": choice(FLAGS),
        "review_headline": choice(TEXTS),
        "review_body": choice(TEXTS * 10 + ["long " * 50_000]),
        "purchase_date": choice(PURCHASE_DATES),
        "review_timestamp": BASE_TIMESTAMP
        + timedelta(seconds=offset_seconds, microseconds=choice([0, 0, 1, 999, 1_000])),
        "delivery_no": delivery_no,
    }


def _make_customer(choice, texts: list) -> dict:
    return {
        "customer_id": choice(CUSTOMER_IDS[14:]),
        "customer_name": choice(texts),
        "gender": choice(["M", "F", "m", "", None]),
        "date_of_birth": choice(BIRTH_DATES),
        "city": choice(texts),
        "state": choice(["OH", "TX", "tx", "TX ", "", None]),
    }


def _make_review_line(choice) -> str:
    fields = _make_review(choice) | {
        name: choice(NUMBERS)
        for name in ("star_rating", "helpful_votes", "total_votes")
    }
    fields |= {
        name: choice(LINE_TEXTS)
        for name in ("product_title", "review_headline", "review_body")
    }
    fields |= {
        "purchase_date": choice(DATES),
        "product_parent": choice(["7", "+8", "4294967296", ""]),
    }
    values = [fields[name] or "" for name in REVIEW.names] + ["surplus", ""]
    return "\t".join(values[: choice([15] * 12 + [1, 3, 14, 16, 17])])


def _make_file_lines(choice, columns: list[str], lines: list[str]) -> list[dict]:
    header = "\t".join(columns)
    lines = (
        lines
        + [choice(lines) for _ in range(5)]
        + ["", "  ", "\t" * (len(columns) - 1), "#note\tx"]
    )
    files = {
        "a.tsv.gz": [header, *lines[:10]],
        "b.tsv.gz": [header, *lines[10:]],
        "c.tsv.gz": [header],
    }
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]


def _make_topic_record(choice, index: int) -> dict:
    value = choice(
        [_make_review_line(choice)] * 12
        + [None, "", "a,b,c", _make_review_line(choice) + "\n", "\t".join(REVIEW.names)]
    )
    return {
        "msg_key": choice([None, b"", "clé".encode()]),
        "msg_value": None if value is None else value.encode(),
        "topic": choice(["reviews"] * 10 + ["Reviews", "smoke-test"]),
        "msg_partition": choice([0, 0, 1, 2**33]),
        "msg_offset": 2**32 + index * 1_000 + choice(range(1_000)),
        "msg_timestamp": BASE_TIMESTAMP
        + timedelta(seconds=5 * index - choice([0, 0, 0, 5, 600]) + choice([0, 7e-6])),
        "timestamp_type": 0,
    }
