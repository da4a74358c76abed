"""Detect the layout of conversation records from their field paths and extract their turns."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from hashlib import blake2b
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloom.llm.batches import map_texts


class TurnSpec(NamedTuple):
    """Field mapping for a single turn, or for one turn per element of the list at `each`.

    Paths use dot notation and are relative to the list element, or to the record if `each` is unset.
    The role is either fixed or read from `role_from`. Multiple text fields are joined by a blank line.
    """

    text_from: tuple[str, ...]
    role: str | None = None
    role_from: str | None = None
    each: str | None = None

    def paths(self) -> list[str]:
        relative_paths = [*self.text_from, *filter(None, [self.role_from])]
        return (
            [f"{self.each}[].{path}" for path in relative_paths]
            if self.each
            else relative_paths
        )


class Layout(NamedTuple):
    """A conversation record format. A turn with no text is omitted if all its paths are `optional`."""

    name: str
    turns: tuple[TurnSpec, ...]
    optional: tuple[str, ...] = ()
    role_names: tuple[tuple[str, str], ...] = ()


def _make_exchange_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    turns = (
        TurnSpec(("system",), "system"),
        TurnSpec(prompt_paths, "user"),
        TurnSpec((response_path,), "assistant"),
    )
    return Layout(name, turns, ("system", *prompt_paths[1:]))


def _make_message_list_layout(
    name: str, list_path: str, role_path: str, text_path: str, **role_names: str
) -> Layout:
    turns = TurnSpec(("system",), "system"), TurnSpec(
        (text_path,), role_from=role_path, each=list_path
    )
    return Layout(name, turns, ("system",), tuple(role_names.items()))


LAYOUTS = (
    Layout("turn", (TurnSpec(("text",), role_from="role"),)),
    _make_message_list_layout("messages", "messages", "role", "content"),
    _make_message_list_layout("message_parts", "messages", "role", "content[].text"),
    _make_message_list_layout(
        "speakers", "conversations", "from", "value", human="user", gpt="assistant"
    ),
    _make_exchange_layout("instruction_output", ("instruction", "input"), "output"),
    _make_exchange_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _make_exchange_layout("prompt_completion", ("prompt",), "completion"),
    _make_exchange_layout("prompt_response", ("prompt",), "response"),
    _make_exchange_layout("question_answer", ("question", "context"), "answer"),
)

_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_PARSED_RECORD_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": pa.list_(_TURN_TYPE)}
)


def to_json_records(df: DataFrame, *fields: str) -> DataFrame:
    """Return (conv_id, turn, record) with `fields` serialized as JSON. A missing `turn` column defaults to 0."""
    turn = F.col("turn") if "turn" in df.columns else F.lit(0)
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select("conv_id", turn.cast("long").alias("turn"), record.alias("record"))


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in `record`, adding or replacing `fingerprint`, `layout` and `turns` (role, text).

    The fingerprint hashes only the field paths used by at least one layout, so other fields are
    ignored. The layout is looked up by fingerprint; if none matches, the lookup is retried without
    the all-null paths. Unmatched, null and malformed records are kept with a null layout and no turns.
    Null roles and texts become empty strings, and non-string values are serialized as JSON.
    """
    layouts_by_fingerprint = _index(layouts)
    known_paths = {
        path for layout in layouts for spec in layout.turns for path in spec.paths()
    }

    def parse_record(text: str | None) -> tuple:
        try:
            record = json.loads(text or "")
            leaves = {
                path: values
                for path, values in _flatten_json(record).items()
                if path in known_paths
            }
        except (ValueError, RecursionError):
            return None, None, []
        non_null_paths = (
            path
            for path, values in leaves.items()
            if any(value is not None for value in values)
        )
        for fingerprint in map(schema_fingerprint, (leaves, non_null_paths)):
            if layout := layouts_by_fingerprint.get(fingerprint):
                return fingerprint, layout.name, _apply_layout(layout, record)
        return fingerprint, None, []

    parsed = map_texts(
        "record",
        lambda: lambda texts: pa.array(
            map(parse_record, texts.to_pylist()), _PARSED_RECORD_TYPE
        ),
        "fingerprint string, layout string, turns array<struct<role: string, text: string>>",
    )
    return records_df.withColumns(
        {name: parsed[name] for name in _PARSED_RECORD_TYPE.names}
    )


def schema_fingerprint(paths: Iterable[str]) -> str:
    return blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def _index(layouts: Sequence[Layout]) -> dict[str, Layout]:
    index = {}
    for layout in layouts:
        paths = {path for spec in layout.turns for path in spec.paths()}
        for n_omitted in range(len(layout.optional) + 1):
            for omitted_paths in combinations(layout.optional, n_omitted):
                existing = index.setdefault(
                    schema_fingerprint(paths - set(omitted_paths)), layout
                )
                if existing is not layout:
                    raise ValueError(
                        f"The layouts {existing.name} and {layout.name} have the same fields."
                    )
    return index


def _flatten_json(node: object) -> dict[str, list]:
    """Group the scalar values under `node` by path, preserving order. List elements share the path `[]`."""
    values_by_path = defaultdict(list)

    def visit(value: object, path: str) -> None:
        if isinstance(value, dict):
            for name, child in value.items():
                visit(child, f"{path}.{name}" if path else name)
        elif isinstance(value, list):
            for child in value:
                visit(child, f"{path}[]")
        else:
            values_by_path[path].append(value)

    visit(node, "")
    return values_by_path


def _get_list_at_path(node: object, path: str) -> list:
    for name in path.split("."):
        node = node.get(name) if isinstance(node, dict) else None
    return node if isinstance(node, list) else []


def _to_text(values: list) -> str:
    """Concatenate the non-null values into a string. Unpaired surrogates, which JSON allows, become `?`."""
    parts = (
        value if isinstance(value, str) else json.dumps(value)
        for value in values
        if value is not None
    )
    return "".join(parts).encode(errors="replace").decode()


def _apply_layout(layout: Layout, record: dict) -> list[tuple[str, str]]:
    turns, role_names = [], dict(layout.role_names)
    for spec in layout.turns:
        for leaves in map(
            _flatten_json,
            _get_list_at_path(record, spec.each) if spec.each else [record],
        ):
            text = "\n\n".join(
                filter(None, (_to_text(leaves[path]) for path in spec.text_from))
            )
            role = spec.role or _to_text(leaves[spec.role_from])
            if text or not set(spec.paths()) <= set(layout.optional):
                turns.append((role_names.get(role, role), text))
    return turns
