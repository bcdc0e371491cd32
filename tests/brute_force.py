"""Pure-Python reference implementations for expected results that SQL cannot express."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime

from forecourt.schemas import SALE_FIELDS


def number(text: str | None) -> float | None:
    text = (text or "").strip().lower()
    if text not in ("nan", "infinity", "+infinity", "-infinity"):
        if not set(text) <= set("0123456789+-.e"):
            return None
    try:
        return float(text)
    except ValueError:
        return None


def flag(text: str | None) -> bool | None:
    text = (text or "").strip().lower()
    if text in ("true", "t", "yes", "y", "1"):
        return True
    return False if text in ("false", "f", "no", "n", "0") else None


def wall_clock(text: str | None) -> datetime | None:
    text = (text or "").strip()
    pattern = "".join("9" if char in "0123456789" else char for char in text)
    if pattern != "9999-99-99":
        tz_suffix = next(
            (z for z in ("Z", "+99:99", "-99:99") if pattern.endswith(z)), ""
        )
        pattern = pattern.removesuffix(tz_suffix)
        date_time, dot, fraction = pattern.partition(".")
        if (
            date_time not in ("9999-99-99T99:99:99", "9999-99-99 99:99:99")
            or text[11:13] == "24"
        ):
            return None
        if dot and set(fraction) != {"9"}:
            return None
    try:
        return datetime.fromisoformat(text[: len(pattern)])
    except ValueError:
        return None


def is_uploadable(name: str) -> bool:
    return name.endswith(".json") and "/" not in name


def scanned(files: Iterable[Mapping]) -> list[Mapping]:
    return [
        f
        for f in files
        if is_uploadable(f["file_name"]) and f["file_name"][0] not in "_."
    ]


def parse_json_objects(payload: str) -> list[dict] | None:
    """Return the JSON objects in a file's payload, or None if it is malformed."""
    text = payload.lstrip(" \t\r\n")
    if not text:
        return []
    try:
        value, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return None
    objects = value if isinstance(value, list) else [value]
    return objects if all(isinstance(item, dict) for item in objects) else None


def cast_fields(fields: Mapping) -> dict:
    def to_string(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    row = {name: to_string(fields.get(name)) for name in SALE_FIELDS}
    return {
        **row,
        "price": number(row["price"]),
        "is_electric": flag(row["is_electric"]),
    }


def records_of(files: Iterable[Mapping]) -> list[dict]:
    return [
        {"file_name": file["file_name"], **cast_fields(fields)}
        for file in scanned(files)
        for fields in parse_json_objects(file["payload"]) or ()
    ]


def is_filled(text: str | None) -> bool:
    return bool(text and text.strip(" "))


def has_valid_price(row: Mapping) -> bool:
    return row["price"] is not None and (math.isnan(row["price"]) or row["price"] > 0)


def is_valid(row: Mapping) -> bool:
    keys = row["sale_id"], row["vin_number"], row["model_name"]
    return has_valid_price(row) and all(map(is_filled, keys))


def valid_feed_records(records: Iterable[Mapping]) -> list[dict]:
    rows = (
        {**row, **cast_fields(row)} for row in records if row["corrupt_record"] is None
    )
    return [row for row in rows if is_valid(row)]


def edit_distance(a: str, b: str) -> int:
    distances = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        prev_row, distances = distances, [i]
        for j, right in enumerate(b):
            distances.append(
                min(
                    prev_row[j] + (left != right), prev_row[j + 1] + 1, distances[j] + 1
                )
            )
    return distances[-1]


def components(edges: Iterable[tuple]) -> list[set]:
    component_by_node: dict = {}
    for edge in edges:
        small, large = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if small is not large:
            large |= small
            component_by_node.update(dict.fromkeys(small, large))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
