"""Fallback parser for request bodies that Spark's JSON parser rejects.

Spark's parser limits nesting depth and the length of strings, field names and numbers, and rejects duplicate keys.
Such bodies are still valid JSON, so this module parses them using only the JSON grammar.
"""

import json
import re
from typing import Any, NoReturn

import pyarrow as pa

from wearwatch.schema import SENSORS, MACHINE_TYPE

# Nesting depth of item fields in a batch request. Deeper values only need to be well-formed.
_ITEM_DEPTH = 3
_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.?)*+"?|[\[\]{}]|[^"\[\]{}]++', re.DOTALL)
_ITEM_ARROW_TYPE = pa.struct(dict.fromkeys((MACHINE_TYPE, *SENSORS), pa.string()))


class _RawNumber(str):
    """The original text of a JSON number."""


def _reject_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON.")


def _loads(text: str) -> Any:
    return json.loads(
        text,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=_reject_constant,
    )


def _prune_nested_values(body: str) -> str:
    """Validate arrays and objects nested deeper than ``_ITEM_DEPTH``, innermost first, and replace them with ``[]``."""
    stack: list[list[str]] = [[]]
    for token in _TOKEN_PATTERN.findall(body):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            fragment = "".join(stack.pop())
            if len(stack) > _ITEM_DEPTH:
                _loads(fragment)
                fragment = "[]"
            stack[-1].append(fragment)
    if len(stack) > 1:
        raise ValueError("A bracket stays open.")
    return "".join(stack[0])


def _extract_item(element: Any) -> dict[str, bytes]:
    """Extract the machine type if it is a string, and the text of each numeric or string sensor value."""
    fields = element if isinstance(element, dict) else {}
    valid_names = [sensor for sensor in SENSORS if isinstance(fields.get(sensor), str)]
    if type(fields.get(MACHINE_TYPE)) is str:
        valid_names.append(MACHINE_TYPE)
    return {name: fields[name].encode(errors="replace") for name in valid_names}


def _parse_items(body: str, is_batch: bool) -> list[dict[str, bytes]] | None:
    try:
        document = _loads(_prune_nested_values(body))
    except ValueError:
        return None
    elements = document.get("machines") if is_batch else [document]
    return list(map(_extract_item, elements)) if isinstance(elements, list) else None


def read_items(bodies: pa.Array, is_batch: pa.Array) -> pa.Array:
    """Parse the items from request bodies that start with a JSON object.

    The result is null for a null or malformed body, or a batch without a ``machines`` array.
    """
    requests = zip(bodies.to_pylist(), is_batch.to_pylist())
    return pa.array(
        [
            None if body is None else _parse_items(body, batched)
            for body, batched in requests
        ],
        pa.list_(_ITEM_ARROW_TYPE),
    )
