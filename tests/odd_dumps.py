"""Small synthetic test dumps containing nulls, duplicate rows, duplicate keys and malformed text."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Mapping, Sequence
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import hex_id, parse_utc_datetime, money
from tillgate.datasets import SHOP_DATASETS
from tillgate.sources.dumps import DUMP_SCHEMAS

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
STATES = [
    ("AA", "Alto", -10.5, -40.0),
    ("BB", "Baixo", 0.0, 20.25),
    ("CC", "Centro", 5.0, 5.0),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2018-02-30 10:00:00",
    "2018-01-01",
    "2018-01-01T10:00:00",
    "2018-01-01 24:00:00",
    "2018-01-01 10:00:00\n",
    " 2018-01-01 10:00:00",
    "2018-1-1 10:00:00",
    "0000-01-01 00:00:00",
]
CITIES = [
    "São Bento",
    "SAO  BENTO ",
    "Sa\N{COMBINING TILDE}o\tBento",
    'Vila "Nova", Sul',
    "two\r\nlines",
    "back\\slash\\",
    "#1 \N{HOUSE BUILDING}",
    "x" * 5_000,
    "NA",
    "",
    None,
]


def write_dumps(tables: Mapping[str, Sequence[tuple]], folder: Path) -> str:
    """Write every dump as Parquet. Dumps missing from ``tables`` are written with no rows."""
    for name, ddl in DUMP_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    generator = _RowGenerator(Random(seed))
    return {
        "raw_customers": generator.with_copies(
            [generator.customer() for _ in range(90)]
        ),
        "raw_orders": generator.with_copies([generator.order() for _ in range(160)]),
        "raw_order_items": generator.with_copies(
            [generator.item() for _ in range(300)]
        ),
        "raw_payments": generator.with_copies(
            [generator.payment() for _ in range(180)]
        ),
        "order_updates": generator.with_copies(
            [generator.update(row_id) for row_id in range(150)]
        ),
        "customer_contacts": generator.with_copies(
            [generator.contact() for _ in range(90)]
        ),
        "weather_responses": [generator.response(row_id) for row_id in range(140)],
        "upload_files": [generator.upload(row_id) for row_id in range(70)],
        "scorer_replies": [generator.reply(row_id) for row_id in range(200)],
        "task_runs": generator.with_copies(
            [generator.attempt(row_id) for row_id in range(120)]
        ),
        "state_codes": STATES,
    }


class _RowGenerator:
    def __init__(self, rng: Random) -> None:
        self.random = rng
        self.pick = rng.choice

    def mostly(self, default, edge_cases: Sequence, edge_case_rate: float = 0.08):
        return (
            self.pick(edge_cases) if self.random.random() < edge_case_rate else default
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + [rows[0]] * 5
        self.random.shuffle(rows)
        return rows

    def key(self, cardinality: int) -> str | None:
        """Return a random key, skewed so that one hot key makes up about a third of the values."""
        key = hex_id(self.mostly(self.random.randrange(cardinality), [0], 1 / 3) + 0xA0)
        return self.mostly(key, [None, "", key.upper(), key + "\n", " " + key], 0.04)

    def time(self) -> str | None:
        start = parse_utc_datetime(
            self.pick(
                [
                    "2016-12-31 23:59:59",
                    "2017-01-01",
                    "2017-10-15 00:30",
                    "2018-02-17 23:30",
                ]
            )
        )
        timestamp = start + timedelta(hours=self.pick([0, 0, 1, 30, 700, 1500]))
        return self.mostly(f"{timestamp:%Y-%m-%d %H:%M:%S}", INVALID_TIMESTAMPS)

    def moment(self, hours: int):
        offset = timedelta(
            hours=self.random.randrange(hours), microseconds=self.pick([0, 0, 0, 1])
        )
        return parse_utc_datetime("2017-10-14 00:30") + offset

    def amount(self):
        valid_amount = self.pick(["10.00", "10.01", "10.50", "11.25"])
        return money(self.mostly(valid_amount, [None, 0, "-7.01", 10_000, "10000.01"]))

    def customer(self) -> tuple:
        state = self.mostly(
            self.pick(["AA", "AA", "BB", "CC"]), [None, "", "aa", "00", "NA"], 0.12
        )
        return (
            self.key(40),
            self.key(25),
            self.pick(["01001", "20002", "1001", None]),
            self.pick(CITIES),
            state,
        )

    def order(self) -> tuple:
        status = self.mostly(
            "delivered",
            ["shipped", "shipped", "canceled", "Delivered", "created", None],
            0.3,
        )
        return self.key(90), self.key(45), status, *(self.time() for _ in range(5))

    def item(self) -> tuple:
        item_number = self.mostly(self.pick([1, 2, 3]), [None])
        return (
            self.key(100),
            item_number,
            self.key(12),
            self.key(16),
            self.time(),
            self.amount(),
            self.amount(),
        )

    def payment(self) -> tuple:
        payment_type = self.mostly(
            self.pick(["credit_card", "voucher"]), [None, "VOUCHER"]
        )
        installments = self.mostly(self.pick([1, 3]), [None, 0, -1, 120, 121], 0.15)
        return (
            self.key(100),
            self.mostly(self.pick([1, 2]), [None], 0.04),
            payment_type,
            installments,
            self.amount(),
        )

    def update(self, row_id: int) -> tuple:
        return (
            row_id,
            self.mostly(row_id // 10, [0], 1 / 3),
            self.moment(6),
            self.key(140),
            *self.order()[1:],
        )

    def contact(self) -> tuple:
        address = f"user{self.random.randrange(30)}@mail.example"
        email = self.mostly(
            address,
            [None, "", f" {address.upper()} ", "a@b", "@a@b.c", "none@mail.example"],
            0.3,
        )
        name = self.pick(
            [
                "Ana Lima",
                " ana lima",
                "Ana Líma",
                "Anna Lim",
                "Bo",
                "B",
                "Rui Costa",
                " ",
                None,
            ]
        )
        return (
            self.mostly(f"id-{self.random.randrange(50)}", [None]),
            name,
            email,
            self.pick(["Alto", "alto", None]),
        )

    def response(self, row_id: int) -> tuple:
        def generate_measurement():
            return self.mostly(
                self.random.randrange(-50, 300) / 10,
                [None, "12.5", True, 7, [1], {"value": 1}],
                0.2,
            )

        def maybe_corrupt_series(values: list):
            return self.mostly(values, [values[:2], values + values, None, "none"], 0.2)

        received_at = self.moment(12) + timedelta(
            hours=self.mostly(0, [47, 48, 400, 3000], 0.2)
        )
        hours = [
            f"{received_at + timedelta(hours=offset):%Y-%m-%dT%H}:00"
            for offset in range(-1, 5)
        ]
        _, _, latitude, longitude = self.pick(STATES[:2])
        payload = {
            "latitude": self.mostly(latitude, [None, str(latitude), -0.0]),
            "longitude": self.mostly(longitude, [int(longitude)]),
            "current": self.mostly(
                {
                    "temperature_2m": generate_measurement(),
                    "wind_speed_10m": generate_measurement(),
                },
                [None, [], {}],
            ),
            "hourly": {
                "time": maybe_corrupt_series(
                    [
                        self.mostly(h, [None, 5, h[:-2] + "30", h.replace("T", " ")])
                        for h in hours
                    ]
                ),
                "temperature_2m": maybe_corrupt_series(
                    [generate_measurement() for _ in hours]
                ),
                "wind_speed_10m": maybe_corrupt_series(
                    [generate_measurement() for _ in hours]
                ),
            },
        }
        payload |= self.mostly(
            {}, [{"a.b": 1, "a": {"b": 2, "c": {"d": {"": {}}}}}, {"Latitude": 1}], 0.2
        )
        body = json.dumps(payload, indent=self.pick([None, 1]))
        invalid_bodies = [
            None,
            "",
            "{}",
            "null",
            body[:-5],
            f"[{body}]",
            body + " x",
            body + body,
            "<html></html>",
        ]
        return (
            row_id,
            self.mostly(200, [404, 500]),
            self.mostly(body, invalid_bodies, 0.2),
            received_at,
        )

    def upload(self, row_id: int) -> tuple:
        dataset = list(SHOP_DATASETS)[row_id % 4]
        row_factories = {
            "customers": self.customer,
            "orders": self.order,
            "items": self.item,
            "payments": self.payment,
        }
        header = [
            *SHOP_DATASETS[dataset].columns,
            self.pick(["updated_by", "a.b", "", "ORDER_ID", "order_id"]),
        ]
        column_order = self.random.sample(range(len(header)), len(header))
        rows = [
            [*row_factories[dataset](), self.pick(["x", "y", "1.5", "TRUE"])]
            for _ in range(self.mostly(6, [0]))
        ]
        if row_id < 12:
            rows = [
                [value if value not in (None, "", "NA") else "1.005" for value in row]
                for row in rows
            ]
        records = [
            [row[index] for index in column_order] for row in [header, *rows, *rows[:1]]
        ]

        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.pick(["\n", "\r\n"]))
        writer.writerows(
            self.mostly(record, [record[:-2], [*record, "surplus"], []], 0.05)
            for record in records
        )
        csv_text = self.mostly(
            buffer.getvalue(), ["", "\n\n", "order_id;price\n1;2\n"], 0.05
        )
        content = self.mostly(
            csv_text, [BYTE_ORDER_MARK + csv_text, "\r\n" + csv_text], 0.3
        )
        return (
            row_id,
            row_id // 4 % 13,
            self.mostly(dataset, ["reviews"], 0.04),
            "a.csv",
            self.moment(3),
            content,
        )

    def reply(self, row_id: int) -> tuple:
        issues = self.random.choices(
            ["Bad ids", 'Odd "names"', "None", "", 3, None], k=self.random.randrange(4)
        )
        payload = {
            "quality_score_1_to_10": self.mostly(
                self.pick([7, 8, 10]), [6, 6.99, 11, -1, None, "8", True], 0.3
            ),
            "issues_found": self.mostly(issues, ["Bad ids", None]),
        }
        text = json.dumps(
            {
                key: value
                for key, value in payload.items()
                if self.random.random() > 0.08
            }
        )
        edge_case_templates = [
            "```\n{}\n```",
            "```JSON\n{}\n```",
            "```json {}",
            "[{}]",
            "{} Done.",
            "```json\n{}``` ```json 1```",
        ]
        template = self.mostly(
            self.pick(["{}", " {}\n", "Here:\n```json\n{}\n```"]),
            edge_case_templates,
            0.2,
        )
        outcome = self.mostly("answered", ["skipped", "failed", "Answered"])
        reply = self.mostly(template.format(text), [None, "", text[:-3]], 0.04)
        return (
            row_id,
            row_id // 3,
            self.pick(list(SHOP_DATASETS)),
            0,
            self.moment(9),
            outcome,
            reply,
            None,
        )

    def attempt(self, row_id: int) -> tuple:
        run_date = parse_utc_datetime("2017-10-08") + timedelta(
            days=self.random.randrange(16)
        )
        state = self.pick(
            ["failed", "failed", "failed", "success", "upstream_failed", "FAILED"]
        )
        error = self.pick([None, "", "Trace\n  line 2"])
        return (
            row_id,
            self.pick(["a", "b"]),
            self.pick(["load", "report"]),
            run_date,
            self.moment(2),
            state,
            error,
        )
