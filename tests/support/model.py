"""Pure-Python, row-by-row reference implementation of the feed's rules, used to verify Spark results."""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from typing import Any
from zoneinfo import ZoneInfo

from lauter.feed import FEED_FIELDS


class JsonNumber(str):
    """A JSON number that preserves its original text."""


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_json(text: str | None, expected_type: type) -> Any:
    """Parse ``text`` as JSON, returning None if it is malformed or not of ``expected_type``."""
    try:
        value = json.loads(
            text or "",
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def compact(value: Any) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def as_text(value: Any) -> str | None:
    return value if value is None or type(value) is str else compact(value)


def as_number(value: Any) -> float | None:
    return float(value) if isinstance(value, JsonNumber) else None


def get_json_type(value: Any) -> str:
    type_names = {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "null")


def texts(record: dict, *keys: str) -> tuple:
    return tuple(as_text(record.get(key)) for key in keys)


def extract_typed_values(record: dict, *keys: str) -> tuple:
    return tuple(
        (as_number if key in ("longitude", "latitude") else as_text)(record.get(key))
        for key in keys
    )


def row_hash(row: dict, fields: Sequence[str] = FEED_FIELDS) -> str:
    values = [row[name] for name in (*sorted(fields), "_rescued_data")]
    return hashlib.md5(
        "||".join(value for value in values if value is not None).encode()
    ).hexdigest()


def to_silver_record(record: dict, fields: Sequence[str] = FEED_FIELDS) -> dict:
    """Convert a feed record to a silver row, including its rescued data and row hash."""
    rescued = {
        key: as_text(record[key])
        for key in sorted(record)
        if key not in fields and record[key] is not None
    }
    row = dict(zip(fields, texts(record, *fields))) | {
        "_rescued_data": compact(rescued) if rescued else None
    }
    return row | {"row_hash": row_hash(row, fields)}


def iter_line_objects(lines: Iterable[dict]) -> Iterator[tuple[dict, dict]]:
    """Yield (line, parsed record) for each line whose payload is a JSON object."""
    for line in lines:
        if (record := parse_json(line["payload"], dict)) is not None:
            yield line, record


def is_unparsable(line: dict) -> bool:
    return (
        line["payload"].strip(" ") != "" and parse_json(line["payload"], dict) is None
    )


def parse_page_items(response: dict) -> list | None:
    return (
        parse_json(response["body"], list) if response["http_status"] == 200 else None
    )


def enumerate_page_objects(items: list | None) -> list[tuple[int, dict]]:
    return [
        (item_no, item)
        for item_no, item in enumerate(items or [], 1)
        if isinstance(item, dict)
    ]


def get_latest_page_items(
    responses: Iterable[dict],
) -> dict[int, dict[int, list | None]]:
    """Return the items of the latest response per run and page, with None for failed pages."""
    pages = defaultdict(dict)
    for response in sorted(responses, key=lambda response: response["response_id"]):
        if 1 <= response["page"] <= 250:
            pages[response["run_id"]][response["page"]] = parse_page_items(response)
    return pages


def get_local_run_date(run: dict) -> date:
    return run["started_at"].astimezone(ZoneInfo("America/Sao_Paulo")).date()


def iter_landed_records(
    runs: Iterable[dict], responses: Iterable[dict]
) -> Iterator[tuple[int, date, dict]]:
    """Yield (feed ID, local date, record) from the latest successful run per feed and date."""
    pages = get_latest_page_items(responses)
    latest_run_ids = {}
    for run in sorted(runs, key=lambda run: (run["started_at"], run["run_id"])):
        if None not in pages[run["run_id"]].values():
            latest_run_ids[run["feed_id"], get_local_run_date(run)] = run["run_id"]
    for (feed_id, day), run_id in latest_run_ids.items():
        for items in pages[run_id].values():
            yield from (
                (feed_id, day, record) for _, record in enumerate_page_objects(items)
            )


def groups(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return each node with the minimum node ID and the size of its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    sizes = Counter(map(find_root, parent))
    return [(node, find_root(node), sizes[find_root(node)]) for node in parent]


def edit_distance(left: str, right: str) -> int:
    prev_costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        costs = [row]
        for column, right_char in enumerate(right, 1):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column] + 1,
                    prev_costs[column - 1] + (left_char != right_char),
                )
            )
        prev_costs = costs
    return prev_costs[-1]
