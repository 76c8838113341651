"""Detect the layout of chat records and normalize them to (role, text) turns.

A record's fingerprint is a hash of its nested field paths, such as `messages[].role`. Records with
the same fingerprint share a schema, so the layout is selected once per fingerprint. Layouts are
declarative: to support a new one, specify the paths to its roles and texts.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

# Path suffix for a field that is present but null.
NULL_MARKER = "=null"
LAYOUT_CACHE_SIZE = 10_000
# Maps dataset-specific role names to the standard roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class TurnSpec:
    """A fixed-role turn with the text at `path`, followed by the text at `more` if present."""

    role: str
    path: str
    more: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.path}

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        texts = [
            _to_text(_get_by_path(record, path))
            for path in (self.path, self.more)
            if path
        ]
        if any(texts) or not self.optional:
            yield self.role, "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class MessageListSpec:
    """One turn per element of the list at `path`; with no path, the record is a single message."""

    path: str | None
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        return {
            f"{self.path}[].{key}" if self.path else key
            for key in (self.role, self.text)
        }

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        for message in filter(
            None, _get_by_path(record, self.path) if self.path else [record]
        ):
            role = _to_text(_get_by_path(message, self.role))
            yield self.aliases.get(role, role), _to_text(
                _get_by_path(message, self.text)
            )


Layouts = Mapping[str, Sequence[TurnSpec | MessageListSpec]]

SYSTEM_TURN = TurnSpec("system", "system", optional=True)
LAYOUTS: Layouts = {
    "single_turn": (MessageListSpec(None, "role", "text"),),
    "messages": (
        SYSTEM_TURN,
        MessageListSpec("messages", "role", "content", ROLE_ALIASES),
    ),
    "conversations": (
        SYSTEM_TURN,
        MessageListSpec("conversations", "from", "value", ROLE_ALIASES),
    ),
    "contents": (
        SYSTEM_TURN,
        MessageListSpec("contents", "role", "parts", ROLE_ALIASES),
    ),
    "instruction": (
        SYSTEM_TURN,
        TurnSpec("user", "instruction", "input"),
        TurnSpec("assistant", "output"),
    ),
    "instruction_context": (
        SYSTEM_TURN,
        TurnSpec("user", "instruction", "context"),
        TurnSpec("assistant", "response"),
    ),
    "prompt_completion": (
        SYSTEM_TURN,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "completion"),
    ),
    "prompt_response": (
        SYSTEM_TURN,
        TurnSpec("user", "prompt"),
        TurnSpec("assistant", "response"),
    ),
    "question_answer": (
        SYSTEM_TURN,
        TurnSpec("user", "question"),
        TurnSpec("assistant", "answer"),
    ),
}


class LayoutSelector:
    """Converts JSON records to turns, caching the selected layout by schema fingerprint."""

    def __init__(self, layouts: Layouts):
        self._layouts = layouts
        self._chosen: dict[str, str | None] = {}

    def convert(
        self, line: str | None
    ) -> tuple[str, str | None, list[tuple[str, str]]]:
        """Return a record's fingerprint, layout name (None if unmatched) and turns."""
        try:
            record = json.loads(line or "{}")
            paths = set(iter_field_paths(record)) if isinstance(record, dict) else set()
        except (ValueError, RecursionError):
            record, paths = {}, set()
        fingerprint = hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[
            :32
        ]
        if fingerprint not in self._chosen:
            if len(self._chosen) >= LAYOUT_CACHE_SIZE:
                self._chosen.clear()
            self._chosen[fingerprint] = self._choose(paths)
        layout_name = self._chosen[fingerprint]
        specs = self._layouts.get(layout_name, ())
        return (
            fingerprint,
            layout_name,
            [turn for spec in specs for turn in spec.turns(record)],
        )

    def _choose(self, paths: set[str]) -> str | None:
        """Select the matching layout with the most non-null required fields.

        A layout matches if all its required fields are present. Ties go to the first layout.
        """
        existing_paths = {path.removesuffix(NULL_MARKER) for path in paths}
        non_null_counts = {}
        for layout_name, specs in self._layouts.items():
            required_paths = set().union(*(spec.required_paths() for spec in specs))
            if required_paths <= existing_paths:
                non_null_counts[layout_name] = len(required_paths & paths)
        return max(non_null_counts, key=non_null_counts.get, default=None)


def iter_field_paths(value: Any, path: str = "") -> Iterator[str]:
    """Recursively yield every field path. All elements of a list share the same path."""
    if isinstance(value, dict):
        for key, child in value.items():
            segment = key if key.replace("-", "_").isidentifier() else json.dumps(key)
            child_path = f"{path}.{segment}" if path else segment
            yield child_path + NULL_MARKER if child is None else child_path
            yield from iter_field_paths(child, child_path)
    elif isinstance(value, list):
        for element in value:
            yield from iter_field_paths(element, f"{path}[]")


def _get_by_path(value: Any, path: str) -> Any:
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _to_text(value: Any) -> str:
    """Convert to text: null is empty, lists are newline-joined, and non-text values become JSON."""
    if value is None:
        return ""
    if isinstance(value, list):
        return "\n".join(map(_to_text, value))
    if isinstance(value, dict) and "text" in value:
        return _to_text(value["text"])
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    # JSON allows unpaired surrogates, which cannot be encoded as UTF-8.
    return text.encode(errors="replace").decode()
