"""A small shop dataset covering the edge cases that the table schemas allow.

All texts, ids and malformed CSV lines are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_WORDS = (
    "deck Deck decks screw screws bracket Brackets running hose garden ring spring red steel "
    "cordless drill primer painted painting generously skies builder's the for of with 2x4 in. "
    'bolts, 3" 50% a_b back\\slash é Ørsted İZMİR ΟΔΟΣ 木製 🔨 no\xa0break <br>'
).split(" ")
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "\t",
    "\x0b\f",
    "for the",
    "The ",
    " a",
    "red  red",
    "deck\tscrew\r\n",
    "\xa0",
    "'s",
    "''",
    "%",
    "_",
    ".*",
    "\x01 ",
    "\x1c",
    "\x85",
]
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "n/a",
    "2,33",
    "NaN",
    "1e0",
    "2.",
    ".5",
    "2\n",
    "\t2",
    "٢",
    "9" * 400,
    " 2.5 ",
    "+2",
    "-0.5",
    "2.00",
    "4",
]
_HOT_PRODUCT = 1
_HOT_REQUEST = 5
_START_TIME = datetime(2024, 3, 9, 21)


def write_rows(path, table_name, rows):
    """Write tuples to a Parquet file using the given input table's schema."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table_name].items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


class _DataGenerator(random.Random):
    def text(self, max_words, odd=0.12):
        if self.random() < odd:
            return self.choice(EDGE_CASE_TEXTS)
        words = [
            self.choice(_WORDS) if self.random() < 0.8 else f"XK{self.randrange(900)}"
            for _ in range(self.randint(1, max_words))
        ]
        return " ".join(words)

    def product(self):
        return self.choices([_HOT_PRODUCT, None, self.randrange(60)], [30, 4, 66])[0]

    def voted_request(self):
        return self.choice([_HOT_REQUEST, self.randrange(260), self.randrange(260)])

    def time(self):
        return _START_TIME + timedelta(minutes=30 * self.randrange(120))

    def pair(self):
        query = (
            "deck screws" if self.random() < 0.3 else self.text(self.choice([1, 2, 8]))
        )
        return self.product(), self.text(7), query

    def label(self, title, query):
        if self.random() < 0.12:
            return self.choice(EDGE_CASE_LABELS)
        shared_terms = set((title or "").lower().split()) & set(
            (query or "").lower().split()
        )
        return f"{min(3, 1 + len(shared_terms) + self.randrange(3) / 3):.2f}"

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def _format_csv_line(values, quote_all=False):
    def format_field(value):
        text = "" if value is None else str(value)
        needs_quotes = quote_all or '"' in text or "," in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, values))


def _generate_csv_lines(tables, gen):
    feeds = {
        "train": "train_pairs",
        "test": "test_pairs",
        "attributes": "product_attributes",
        "descriptions": "product_descriptions",
    }
    files = [("returns", "a.csv", ["id,reason", "1,broken"])]
    for feed, table_name in feeds.items():
        columns, rows = list(SCHEMAS[table_name]), tables[table_name]
        midpoint, header = len(rows) // 2, _format_csv_line(columns)
        malformed = [
            None,
            "",
            " ",
            header,
            "1;2;3",
            'a"b,c',
            '"a"b,c',
            '"open,1',
            "," * 9,
        ]
        malformed += [
            "," * (len(columns) - 1),
            f"{_format_csv_line(rows[0])}\n{_format_csv_line(rows[1])}",
        ]
        malformed += [_format_csv_line([' "7", x ', *rows[0][1:]])]
        reordered = [("batch", *reversed(row)) for row in [columns, *rows[midpoint:]]]
        files += [
            (
                feed,
                "a.csv",
                [header, *map(_format_csv_line, rows[:midpoint]), *malformed],
            ),
            (
                feed,
                "_b é/1.csv",
                [_format_csv_line(row, quote_all=True) for row in reordered],
            ),
            (feed, "misnamed.csv", [header.upper(), _format_csv_line(rows[0]), None]),
            (
                feed,
                "twice.csv",
                [f"{header},product_uid", f"{_format_csv_line(rows[0])},1"],
            ),
            (
                feed,
                "marked.csv",
                [f"\N{BYTE ORDER MARK}{header}", _format_csv_line(rows[0])],
            ),
            (feed, "headless.csv", [None, header, _format_csv_line(rows[0])]),
            (feed, "", [header]),
        ]
    lines = [
        (line_index * len(files) + file_index - 50, feed, file_name, text)
        for file_index, (feed, file_name, file_lines) in enumerate(files)
        for line_index, text in enumerate(file_lines)
    ]
    gen.shuffle(lines)
    return lines


def generate_edge_case_tables():
    """Generate rows for every table with nulls, duplicates, ties and product and query skew."""
    gen = _DataGenerator(7)
    train_pairs = [gen.pair() for _ in range(420)]
    attr_names = ["Color", "color", "Brand", "", None]
    attrs = [
        (gen.product(), gen.choice(attr_names), gen.text(3, odd=0.25))
        for _ in range(170)
    ]
    described_products = [*range(45), 2, 3, 3, 70, None, None]
    requests = []
    for key in range(240):
        sent_at = gen.time()
        delay = timedelta(seconds=gen.choice([-5, 1, 3600, 3600.000001, 200_000]))
        requests.append(
            (key, *gen.pair(), None if key % 17 == 0 else sent_at, sent_at + delay)
        )
    votes = [
        (key, gen.voted_request(), grade, gen.time(), _START_TIME)
        for key, grade in enumerate(gen.choices([1, 2, 3, 1, 2, 3, None, 0, 7], k=260))
    ]
    votes.append((999, 999, 2, _START_TIME + timedelta(days=30), _START_TIME))
    updates = [
        (
            key,
            gen.product(),
            gen.text(20),
            key % 5 == 0,
            gen.time().replace(hour=0),
            _START_TIME,
        )
        for key in gen.sample(range(500), 70)
    ]
    tables = {
        "train_pairs": [
            (key - 3, *p, gen.label(*p[1:])) for key, p in enumerate(train_pairs)
        ],
        "test_pairs": [(1000 + key, *gen.pair()) for key in range(300)],
        "product_attributes": [
            *attrs,
            (61, "Color", None),
            (62, None, ""),
            (None, None, None),
        ],
        "product_descriptions": [
            (product, gen.text(40)) for product in described_products
        ],
        "pair_requests": requests,
        "request_grades": votes,
        "description_updates": updates,
    }
    tables = {table_name: gen.with_copies(rows) for table_name, rows in tables.items()}
    tables["stop_words"] = [
        (word,) for word in ["the", "for", "of", "with", "a", "run", "it's"]
    ]
    tables["csv_lines"] = _generate_csv_lines(tables, gen)
    return tables


def write_shop_tables(folder, tables):
    for table_name, rows in tables.items():
        write_rows(f"{folder}/{table_name}.parquet", table_name, rows)
    return str(folder)
