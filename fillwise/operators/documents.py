"""Nested JSON documents as rows of path and value."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from fillwise.operators.bus import first_delivery

FIELDS = "msg_id bigint, channel string, path string, type string, text string, number double, flag boolean"


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def parse_object(payload: str | None) -> dict:
    """The JSON object in ``payload``; anything else is wrapped as ``raw_message``.  Of a key that
    comes twice the last value counts."""
    try:
        found = json.loads(payload, parse_constant=_no_constant)
    except (TypeError, ValueError, RecursionError):
        found = None
    return found if isinstance(found, dict) else {"raw_message": payload}


def flatten(document: dict) -> Iterator[tuple]:
    """``(path, type, text, number, flag)`` of every value that holds no others, in order."""
    waiting = [("", document)]
    while waiting:
        path, value = waiting.pop()
        if value and isinstance(value, (dict, list)):
            items = value.items() if isinstance(value, dict) else enumerate(value)
            inner = [(f"{path}.{key}" if value is not document else str(key), held) for key, held in items]
            waiting.extend(reversed(inner))
        elif isinstance(value, str):
            # half of a surrogate pair is no character and can't be stored
            yield path, "string", value.encode("utf-16", "surrogatepass").decode("utf-16", "replace"), None, None
        elif isinstance(value, bool):
            yield path, "boolean", None, None, value
        elif isinstance(value, (int, float)):
            yield path, "number", None, _double(value), None
        else:
            yield path, "null" if value is None else "object" if isinstance(value, dict) else "array", None, None, None


def _double(value: int | float) -> float:
    try:
        return float(value)
    except OverflowError:
        return float("inf") if value > 0 else float("-inf")


def message_fields(messages: DataFrame) -> DataFrame:
    """One row for each field of each message's payload, at any depth: its path (keys and places
    in arrays, joined by dots), its type and its value."""
    columns = [c.split()[0] for c in FIELDS.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(m.msg_id, m.channel, *field) for m in batch.itertuples() for field in flatten(parse_object(m.payload))]
            yield pd.DataFrame(rows, columns=columns, dtype=object)

    return first_delivery(messages).select("msg_id", "channel", "payload").mapInPandas(run, FIELDS)
