"""Job input files for a synthetic shop with ten valid rows per dataset."""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable
from pathlib import Path

from tests.support import hex_id
from tillgate.datasets import SHOP_DATASETS

NOON = "2018-03-04 12:00:00"
PAYLOAD = json.dumps(
    {
        "latitude": 1,
        "longitude": 2.5,
        "current": {"temperature_2m": 20.5},
        "hourly": {"time": ["2018-03-04T10:00"]},
    }
)


def make_valid_records(dataset: str) -> list[list]:
    """Return the dataset's header row followed by ten valid records."""
    make_record = {
        "customers": lambda key: [key, key, "01001", "Alto", "AA"],
        "orders": lambda key: [key, key, "delivered", *[NOON] * 5],
        "items": lambda key: [key, 1, key, key, NOON, "9.00", "1.00"],
        "payments": lambda key: [key, 1, "voucher", 1, "10.00"],
    }[dataset]
    return [
        list(SHOP_DATASETS[dataset].columns),
        *(make_record(hex_id(index)) for index in range(10)),
    ]


def make_records_with_bad_keys(dataset: str, count: int) -> list[list]:
    records = make_valid_records(dataset)
    for index in range(1, count + 1):
        records[index][0] = f"bad-{index}"
    return records


def write_shop_csvs(folder: Path, **overrides: list[list] | None) -> str:
    """Write the four CSV files. Override a dataset's records by keyword, or pass None to omit its file."""
    folder.mkdir()
    for dataset in SHOP_DATASETS:
        if (records := overrides.get(dataset, make_valid_records(dataset))) is not None:
            with open(
                folder / f"{dataset}.csv", "w", newline="", encoding="utf-8"
            ) as file:
                csv.writer(file).writerows(records)
    return str(folder)


def write_landing_responses(
    path: Path,
    responses: Iterable[tuple[int, int, str | None]],
    received_at: str = NOON,
) -> str:
    """Write ``(response_id, status, body)`` rows to a JSON Lines landing file and return its directory."""
    path.parent.mkdir(exist_ok=True)
    envelopes = (
        {
            "response_id": response_id,
            "status": status,
            "body": body,
            "received_at": received_at.replace(" ", "T") + "Z",
        }
        for response_id, status, body in responses
    )
    path.write_text("\n".join(map(json.dumps, envelopes)))
    return str(path.parent)
