"""Generate a small dataset dense with edge-case values, duplicates, ties and boundary dates.

All data is synthetic, and the text is intentionally malformed.
"""

import csv
import io
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.builders import TODAY, arrow_table
from yardbook.functions.metrics import METRICS
from yardbook.operators.selection import WINDOWS
from yardbook.schema import HEADINGS, LINE_COLUMNS, LOT_COLUMNS, MEASURES
from yardbook.sources.tables import SCHEMAS, table_path

WHITESPACE_CHARS = [" ", "\t", "\xa0", "\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}", "\x85"]
LABELS = {
    "saleyard": [
        "Marrowick Central",
        "Tolvenna",
        "Ondarrick",
        "Long_Flat",
        "Long Flat",
        "Vallée",
    ],
    "category": ["Steer", "Heifer", "Cow", "Bullock"],
    "weight_range": ["280-330", "330-400", "520-750", "1000+"],
    "sale_prefix": ["Feeder", "Processor"],
}
EDGE_CASE_LABELS = [
    *(None, "", " ", "nan", "N/A", "Grand Total", "STEER", "a/b=c%20", "#1", "\N{COW}"),
    *(
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "x" * 31 + "a",
        "x" * 31 + "b",
        'a "b", c',
        "\\",
    ),
]
EDGE_CASE_NUMBERS = [None, None, 0.0, -0.0, -1.0, 0.5, math.nan, math.inf, -math.inf]
EDGE_CASE_NUMBER_STRINGS = [
    "",
    " ",
    "NQ",
    "-",
    "1.2e+03",
    "$900",
    "5d",
    "inf",
    "1e999",
    " 7 ",
    ".5",
    "+5.",
]
EDGE_CASE_DATE_STRINGS = [
    None,
    "",
    " ",
    "(Blank)",
    "31/02/2025",
    "2025-04-15",
    "1/4/25",
    "soon",
]
DAYS = [
    *(
        TODAY - timedelta(days=window - offset)
        for window in WINDOWS
        for offset in (0, 1)
    ),
    *(
        TODAY - timedelta(days=days_ago)
        for days_ago in (-7, 0, 0, 0, 1, 3, 14, 21, 364)
    ),
    *(date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 2)),
]
# UTC month ends, which fall in the next month in time zones ahead of UTC.
BASE_TIMESTAMPS = [datetime(2025, 3, 31, 23, 50), datetime(2025, 4, 13, 23, 59, 30)]
OFFSETS = [0, 0, 1e-6, 15, 30, 30.000001, 60, 600, 1200.000001, 1800]


class _RowGenerator(Random):
    def sometimes(
        self, edge_cases: list, default: object, probability: float = 0.12
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def padded(self, text: str) -> str:
        return self.sometimes(
            [
                self.choice(WHITESPACE_CHARS) + text,
                text + self.choice(WHITESPACE_CHARS),
            ],
            text,
        )

    def label(self, column: str) -> str | None:
        return self.sometimes(
            EDGE_CASE_LABELS, self.padded(self.choice(LABELS[column]))
        )

    def instant(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS) + timedelta(seconds=self.choice(OFFSETS))

    def date_text(self) -> str | None:
        day = self.choice(DAYS)
        date_str = self.sometimes(
            [f"{day.day}/{day.month}/{day.year}"], f"{day:%d/%m/%Y}", 0.3
        )
        return self.sometimes(EDGE_CASE_DATE_STRINGS, self.padded(date_str))

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-50, 5 * count), count)

    def lot(self) -> dict:
        defaults = {name: float(self.randrange(300, 306)) for name in MEASURES}
        defaults["head_count"] = float(self.randrange(1, 4))
        defaults["avg_lwt_ckg"] = self.sometimes(
            [3030.0], self.randrange(3000, 3060) / 10, 0.05
        )
        measures = {
            name: self.sometimes(EDGE_CASE_NUMBERS, value)
            for name, value in defaults.items()
        }
        labels = {name: self.label(name) for name in LABELS}
        return (
            labels
            | measures
            | {"report_date": self.sometimes([None], self.choice(DAYS), 0.04)}
        )

    def lots(self) -> list[dict]:
        rows = [self.lot() for _ in range(900)]
        report = [self.lot() | {"report_date": date(2025, 2, 3)} for _ in range(10)]
        reordered = report[::-1] + report[:2]
        truncated = report[:8]
        copies = {
            "A": report,
            "B": reordered,
            "C": truncated,
            "D": truncated,
            "E": report[:6],
        }
        copied_rows = [
            line | {"saleyard": name}
            for name, lines in copies.items()
            for line in lines
        ]
        return rows + rows[:60] + [rows[0]] * 400 + copied_rows

    def fields(self, lot: dict, columns: list[str]) -> list[str]:
        texts = ("" if lot.get(name) is None else str(lot[name]) for name in columns)
        return [self.sometimes(EDGE_CASE_NUMBER_STRINGS, text, 0.04) for text in texts]

    def file_name(self) -> str:
        saleyard = self.choice(LABELS["saleyard"][:3])
        day = self.choice([TODAY, DAYS[0], DAYS[-2]])
        stem = f"{saleyard.replace(' ', '_')}_{day:%d-%m-%Y}"
        edge_cases = [
            f"{stem}.CSV",
            f"combined{stem}.csv",
            f"_ {stem}.csv",
            f"_{day:%d-%m-%Y}.csv",
        ]
        edge_cases += [
            f"__{day:%d-%m-%Y}.csv",
            "Tolvenna_31-02-2025.csv",
            "Tolvenna_1-4-2025.csv",
        ]
        return self.sometimes(edge_cases, f"{stem}.csv", 0.25)

    def content(self, existing_lots: list[dict]) -> str:
        num_extra_columns = self.choice([1, 9, 13, 13])
        extra_columns = self.sample(
            [*LINE_COLUMNS[1:], "Score", "head_count"], num_extra_columns
        )
        columns = ["category", *extra_columns]
        header = ",".join(HEADINGS.get(name, name) for name in columns)
        num_rows = self.randrange(7)
        rows = [
            ",".join(self.fields(self.choice(existing_lots), columns))
            for _ in range(num_rows)
        ]
        edge_cases = [
            "",
            "\xa0",
            header,
            "Cow",
            "," * len(extra_columns),
            "," * 20,
            '"1,900"' + "," * 13,
        ]
        lines = [
            *self.choice([[], ["Sale report", ""]]),
            *self.sometimes([[], [header.lower()]], [header]),
            *(self.sometimes(edge_cases, row, 0.2) for row in rows),
        ]
        text = self.choice(["\n", "\r\n", "\r"]).join(map(self.padded, lines))
        return self.sometimes(["\N{ZERO WIDTH NO-BREAK SPACE}"], "") + text

    def csv_line(self, lot: dict) -> str:
        day = lot["report_date"]
        date_str = self.sometimes([self.date_text()], day and f"{day:%d/%m/%Y}")
        fields = self.fields(lot | {"report_date": date_str}, list(LOT_COLUMNS))
        edge_cases = [
            [],
            [" "],
            fields[:13],
            [*fields, ""],
            list(HEADINGS.values()),
            [""] * 14,
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            self.sometimes(edge_cases, fields)
        )
        return buffer.getvalue()

    def attempt(self, attempt_id: int) -> tuple:
        outcome = self.choice(
            ["saved", "saved", "saved", "timeout", "error", "Saved", None]
        )
        entry = (
            self.label("saleyard"),
            self.date_text(),
            self.choice([1, 1, 2, 3, None]),
        )
        return (
            attempt_id,
            *entry,
            self.instant(),
            outcome,
            self.sometimes([None], self.file_name()),
        )

    def request(self, request_id: int) -> tuple:
        def generate_filter_values(column: str) -> list | None:
            values = [self.label(column) for _ in range(self.choice([0, 0, 1, 3]))]
            return self.sometimes([None, [None]], values)

        metrics = self.sometimes(
            [None], self.choices([*METRICS, "x", None], k=self.randrange(4))
        )
        focus = self.sometimes(["Tolvenna", "Nowhere", ""], None)
        window = self.sometimes([0, -3, 1000], self.choice(WINDOWS))
        filters = [generate_filter_values(name) for name in LABELS]
        return (
            request_id,
            None,
            self.instant(),
            window,
            *filters,
            focus,
            metrics,
            self.random() < 0.3,
        )


def generate_edge_case_rows(seed: int = 1) -> dict[str, list]:
    """Generate rows for every table, keyed by table name."""
    generator = _RowGenerator(seed)
    lots = generator.lots()
    today_lots = [
        lot
        for lot in lots
        if (lot["saleyard"], lot["report_date"]) == ("Tolvenna", TODAY)
    ]
    attempts = [generator.attempt(row_id) for row_id in generator.ids(150)]
    users = ["head_office", "HEAD_OFFICE", None, "", *(f"user{i}" for i in range(30))]

    def generate_entries(count: int) -> list[tuple]:
        return [
            (row_id, generator.label("saleyard"), generator.date_text())
            for row_id in generator.ids(count)
        ]

    def generate_favourites() -> list[str | None]:
        return [
            generator.sometimes([None, ""], generator.label("saleyard"), 0.55)
            for _ in range(5)
        ]

    return {
        "lots": lots,
        "report_files": [
            (
                row_id,
                generator.file_name(),
                generator.instant(),
                generator.content(today_lots[:6]),
            )
            for row_id in generator.ids(120)
        ],
        "combined_lines": [
            (row_id, generator.csv_line(generator.choice(lots)))
            for row_id in generator.ids(400)
        ],
        "report_catalog": [
            (-90, "Shut", "(Blank)"),
            (-89, "Shut", "1/4/2025"),
            *generate_entries(200),
        ],
        "download_ledger": generate_entries(120),
        "download_attempts": attempts + attempts[:30],
        "favourites": [
            (
                -90,
                "head_office",
                "Tolvenna",
                "",
                "Nowhere",
                "Tolvenna",
                "Marrowick Central",
            ),
            *(
                (row_id, generator.choice(users), *generate_favourites())
                for row_id in generator.ids(60)
            ),
        ],
        "dashboard_requests": [
            generator.request(row_id) for row_id in generator.ids(400)
        ],
    }


def write_tables(data_dir: Path, rows: dict[str, list]) -> str:
    """Write every table to ``data_dir`` as Parquet; tables missing from ``rows`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    return write_tables(data_dir, generate_edge_case_rows(seed))
