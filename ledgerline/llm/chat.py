"""Chat formatting: conversations in many JSON layouts become one training text.

A record's layout is recognised by a fingerprint, the hash of its nested field paths. The
fingerprint selects a declarative mapping that tells where roles and texts stand. The
canonical turns are then written with turn marks, and a loss mask covers the assistant's
words."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

# Fields that describe a record and don't belong to its layout.
METADATA = ("id", "source", "lang", "meta")


@dataclass(frozen=True)
class TurnList:
    """A layout with a list of turns: the list's field and, in its items, role and text."""
    items: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [self.items, f"{self.items}[]", f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"]

    def turns(self, record: dict) -> list[tuple[str, str]]:
        return [(self.roles.get(t[self.role], t[self.role]) or "", t[self.text] or "") for t in record[self.items]]


@dataclass(frozen=True)
class Fields:
    """A layout with one field per turn: (role, field) in order."""
    fields: tuple[tuple[str, str], ...]

    def paths(self) -> list[str]:
        return [name for _, name in self.fields]

    def turns(self, record: dict) -> list[tuple[str, str]]:
        return [(role, record[name] or "") for role, name in self.fields]


MAPPINGS = (
    TurnList("messages", "role", "content"),
    TurnList("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    Fields((("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "instruction"), ("assistant", "output"))),
    Fields((("system", "system"), ("user", "instruction"), ("assistant", "output"))),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all fields inside a JSON value, list items as `[]`; types don't matter."""
    if isinstance(value, dict):
        inside = [(f"{at}.{k}" if at else k, v) for k, v in value.items() if at or k not in METADATA]
    elif isinstance(value, list):
        inside = [(f"{at}[]", v) for v in value]
    else:
        return set()
    return {p for p, _ in inside}.union(*(field_paths(v, p) for p, v in inside))


def fingerprint(paths: set[str] | list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


# Turn marks. A backslash before them, or before a backslash, makes them ordinary text.
OPEN, CLOSE = "<turn ", "</turn>"
_MARK = re.compile(r"\\|<turn |</turn>")
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>\n((?:[^\\]|\\.)*?)\n</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return _MARK.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """The training text and its loss mask: start, end, start, end, ... in code points."""
    out, at, mask = [], 0, []
    for role, text in turns:
        head, body = f"{OPEN}{escape(role).replace('>', chr(92) + '>')}>\n", escape(text)
        if role == "assistant":
            mask += [at + len(head), at + len(head) + len(body)]
        out.append(f"{head}{body}\n{CLOSE}\n")
        at += len(out[-1])
    return "".join(out), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a training text, as they were before `render`."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = {fingerprint(m.paths()): m for m in MAPPINGS}
    known[fingerprint(["messages"])] = known[fingerprint(MAPPINGS[0].paths())]
    for batch in batches:
        prints, texts, masks = [], [], []
        for raw in batch.column(1).to_pylist():
            try:
                record = json.loads(raw) if raw else None
            except ValueError:
                record = None
            prints.append(fingerprint(field_paths(record)) if isinstance(record, dict) else None)
            mapping = known.get(prints[-1])
            text, mask = render(mapping.turns(record)) if mapping else (None, None)
            texts.append(text)
            masks.append(mask)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(prints, pa.string()), pa.array(texts, pa.string()), pa.array(masks, pa.list_(pa.int64()))],
            names=["conv_id", "layout", "formatted", "loss_mask"])


def format_records(records: DataFrame) -> DataFrame:
    """One training text per record: `conv_id`, `layout`, `formatted`, `loss_mask`.

    `records` has conv_id (long) and record (a JSON object as text). Records in an unknown
    layout keep their fingerprint in `layout` and get NULL text, so that a mapping can be
    added; NULL and malformed JSON has no fingerprint either. NULL roles and texts are empty.
    Repeated rows are formatted alike, an empty table stays empty, other columns are dropped."""
    return records.select("conv_id", "record").mapInArrow(
        _rows, "conv_id long, layout string, formatted string, loss_mask array<long>")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, mask in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            turns = parse(text)
            learnt = "".join(unescape(text[a:b]) for a, b in zip(mask[::2], mask[1::2], strict=True))
            rows.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Reads training texts back: counts and digests of their turns and of the words under
    the loss mask, to compare with the source. Rows without text are left out."""
    return formatted.filter("formatted is not null").select("conv_id", "formatted", "loss_mask").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
