"""Normalizes chat and instruction records of various layouts into canonical turns, using only built-in Spark functions.

A record's layout is detected from its schema fingerprint: the hash of its nested field paths, limited to those that
some layout reads. The fingerprint selects a declarative mapping. To add a layout, define it and pass it in ``layouts``.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import evaluate_once, sanitize_text, unique_column_name

# Maximum object nesting depth of a field path, as in ``messages[].content[].text``.
MAX_DEPTH = 3


@dataclass(frozen=True)
class Turn:
    """Maps the ``text`` field to one turn, appending the ``extra`` field after a blank line if it is non-empty.

    An ``optional`` turn is omitted if its text is missing or empty.
    """

    role: str
    text: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        return {self.text: not self.optional} | (
            {self.extra: False} if self.extra else {}
        )

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *[F.nullif(_text_at(record, path), F.lit("")) for path in self.paths()],
        )
        turns = F.array(_make_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Maps each element of the array at ``path`` to a turn, using its joined ``parts`` if present, else ``text``."""

    path: str
    role: str
    text: str
    parts: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        message_fields = {self.role: True, self.text: True} | (
            {self.parts: False} if self.parts else {}
        )
        return {
            f"{self.path}[].{name}": is_required
            for name, is_required in message_fields.items()
        }

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _text_at(message, self.role)
            texts = [
                _text_at(message, path) for path in (self.parts, self.text) if path
            ]
            return _make_turn(
                F.coalesce(_map_lookup(self.role_names, role), role), F.coalesce(*texts)
            )

        return F.transform(_list_at(record, self.path), to_turn)


@dataclass(frozen=True)
class Layout:
    """A named sequence of turn mappings. ``unread`` lists fields of other layouts that are allowed but ignored."""

    name: str
    steps: Sequence[Turn | Messages]
    unread: Sequence[str] = ()

    def paths(self) -> dict[str, bool]:
        """Map each allowed field path to whether it is required."""
        return dict.fromkeys(self.unread, False) | dict(
            item for step in self.steps for item in step.paths().items()
        )

    def fingerprints(self) -> list[str]:
        """Return one schema fingerprint for each subset of the optional paths."""
        required = [path for path, is_required in self.paths().items() if is_required]
        optional = [
            path for path, is_required in self.paths().items() if not is_required
        ]
        subsets = (
            subset
            for size in range(len(optional) + 1)
            for subset in combinations(optional, size)
        )
        return [
            hashlib.sha256("\n".join(sorted([*required, *subset])).encode()).hexdigest()
            for subset in subsets
        ]


_SYSTEM_TURN = Turn("system", "system", optional=True)
LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM_TURN, Messages("messages", "role", "content", parts="content[].text")],
        unread=["prompt"],
    ),
    Layout(
        "speakers",
        [
            _SYSTEM_TURN,
            Messages(
                "conversations",
                "from",
                "value",
                None,
                {"human": "user", "gpt": "assistant"},
            ),
        ],
    ),
    Layout(
        "parts",
        [
            _SYSTEM_TURN,
            Messages(
                "contents", "role", "parts", "parts[].text", {"model": "assistant"}
            ),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", extra="input"),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "context",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", extra="context"),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "completion",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "response",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")],
    ),
    Layout(
        "question",
        [
            _SYSTEM_TURN,
            Turn("user", "question", extra="context"),
            Turn("assistant", "answer"),
        ],
    ),
)


def normalize_turns(
    df: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``field_paths``, ``schema_fingerprint``, ``layout`` and ``turns`` (role, text), derived from ``record_col``.

    The record may be a JSON string, variant, map or struct. Null struct fields count as absent, so tables with
    different layouts can be combined with ``unionByName`` first. Fields that no layout reads are ignored, and a null
    role or text becomes an empty string. Records that are null, not objects or of an unknown layout are kept, with a
    null layout and null turns. Preserves duplicate rows, overwrites columns of the same names, and requires no shuffle.
    """
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    parsed_col = unique_column_name(df, "_parsed")
    record_json = (
        sanitize_text(record_col)
        if df.select(record_col).dtypes[0][1] == "string"
        else F.to_json(record_col)
    )
    fingerprint_input = F.array_join(
        F.array_intersect(F.lit(known_paths), "field_paths"), "\n"
    )
    turns_per_layout = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*[step.turns(F.col(parsed_col)) for step in layout.steps]),
        )
        for layout in layouts
    ]
    return (
        df.withColumn(parsed_col, F.try_parse_json(record_json))
        .withColumn(
            "field_paths", F.array_sort(_field_paths(F.col(parsed_col), MAX_DEPTH))
        )
        .withColumn("schema_fingerprint", F.sha2(fingerprint_input, 256))
        .withColumn(
            "layout",
            _map_lookup(_index_by_fingerprint(layouts), F.col("schema_fingerprint")),
        )
        .withColumn("turns", F.coalesce(*turns_per_layout))
        .drop(parsed_col)
    )


def _index_by_fingerprint(layouts: Iterable[Layout]) -> dict[str, str]:
    names = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"the layouts {names[fingerprint]} and {layout.name} can't be told apart"
                )
    return names


def _field_paths(value: Column, depth: int) -> Column:
    """Return a variant's distinct field paths, including nested ones, or an empty array if it isn't an object."""
    fields = F.try_variant_get(value, "$", "map<string,variant>")

    def get_entry_paths(entry: Column) -> Column:
        elements = F.try_variant_get(entry["value"], "$", "array<variant>")
        child_paths = F.transform(
            F.coalesce(elements, F.array(entry["value"])),
            lambda x: _field_paths(x, depth - 1),
        )
        prefixed_paths = evaluate_once(
            F.concat(entry["key"], F.when(elements.isNull(), ".").otherwise("[].")),
            lambda prefix: F.transform(
                F.array_distinct(F.flatten(child_paths)),
                lambda path: F.concat(prefix, path),
            ),
        )
        return F.concat(F.array(entry["key"]), prefixed_paths)

    paths = (
        F.map_keys(fields)
        if depth == 1
        else F.flatten(F.transform(F.map_entries(fields), get_entry_paths))
    )
    return F.coalesce(paths, F.array())


def _list_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")


def _text_at(value: Column, path: str) -> Column:
    """Extract the string at ``path``, concatenating over all elements if the path traverses an array."""
    array_path, _, subpath = path.partition("[].")
    if subpath:
        return F.array_join(
            F.transform(
                _list_at(value, array_path), lambda element: _text_at(element, subpath)
            ),
            "",
        )
    return F.try_variant_get(value, f"$.{path}", "string")


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.create_map(*map(F.lit, chain(*mapping.items()))).cast("map<string,string>"),
        key,
    )
