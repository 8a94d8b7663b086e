"""Secrets in documents: known forms, and literals assigned to sensitive names.

Source code and configuration are read as assignments of literals and other names to a
name. Constants are followed from the names that use them to where they are defined,
and literals are scored by the names they end up in.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.words import small_batches

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Parts of names that hold secrets, and how surely they do.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 2, "secret": 3, "token": 2, "apikey": 3,
    "credential": 2, "credentials": 2, "auth": 1, "private": 1, "access": 1, "api": 1, "key": 1, "encryption": 1, "signing": 1,
}
NEEDED_SCORE = 3
_HINT = re.compile("pass|pwd|secret|token|key|credential|auth", re.A)
# A name, perhaps quoted, in brackets or with a type, up to where its value begins.
_TARGET = re.compile(
    r"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)(?:\\?["'])?(?:\[\w*+\]|\])?[ \t]*+
    (?:(?::[ \t]*+)?(?P<type>[A-Za-z_][\w.]*+)(?:\[[^\[\]\n:]*+\]|<[^<>\n:]*+>)?\??[ \t]*+(?==))?
    (?::=|=>|=(?![=~>])|:(?!:))[ \t]*+(?:\([ \t]*+\n?[ \t]*+)?""",
    re.A | re.X,
)
# A quoted text with its escapes; the last group that took part is what stands between the quotes.
_QUOTED = re.compile(
    r'''(?:[rbfu]{1,2}(?=["']))?(?:
    """((?:[^"\\]++|\\.|"(?!""))*+)""" | \'\'\'((?:[^'\\]++|\\.|'(?!''))*+)\'\'\' |
    "((?:[^"\\\n]++|\\.)*+)" | '((?:[^'\\\n]++|\\.)*+)' | `((?:[^`\\]++|\\.)*+)` | \\"([^"\\\n]*+)\\")''',
    re.I | re.S | re.X,
)
_USED_NAME = re.compile(r"\$?\{?([A-Za-z_][\w.]*+)\}?(?![^\s,;)}\]+])", re.A)
_BARE = re.compile(r"""[^\s"'`,;(){}\[\]]++(?!\()""")
_JOINED = re.compile(r"""\s*+(?:\+|\.\.?|&)(?:[ \t]*+\\?\n)?[ \t]*+(?=["'`$A-Za-z_])|[ \t]*+(?:\\?\n[ \t]*+)?(?=["'](?![^"'\n]*+["'][ \t]*+:))""")
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", re.A)
_SAMPLE = re.compile(r"(?i)example|changeme|placeholder|your[_-]|x{4}|\*{3}|<|\$\{", re.A)
SHORTEST = 8


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """Per row of `docs`: id, n_assign, n_access, n_hex, n_literal, and spans.

    spans is an array of (kind, start, end), in characters, end exclusive, by start and
    then in the order of KINDS. `assign`, `access` and `hex` follow fixed patterns;
    `literal` is an assigned value that its names give away and no other span
    covers. With `digest`, spans is text (kind:start:end, comma-joined) and
    base_sha256 the SHA-256 of that text without `literal`. Null texts count as empty.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    shape = "base_sha256 string, spans string" if digest else "spans array<struct<kind:string,start:int,end:int>>"
    return rows.mapInArrow(lambda b: _scan(b, digest), f"id {kind}, {counts}, {shape}").withColumnRenamed("id", id_col)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of one text, in order."""
    low = text.lower()
    found = []
    if any(word in low for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if _HINT.search(low):
        ends: list[tuple[int, int]] = []  # (start, furthest end so far)
        for start, end in sorted((start, end) for _, start, end in found):
            ends.append((start, max(end, ends[-1][1] if ends else 0)))
        for start, end in named_literals(text):
            before = bisect_left(ends, (end, 0))
            if not before or ends[before - 1][1] <= start:
                found.append(("literal", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


class Assignment(NamedTuple):
    """What a name is given: quoted or bare literals, and other names, joined in this order."""

    score: int
    literals: list[tuple[int, int]]
    names: list[str]


def assignments(text: str) -> tuple[list[Assignment], dict[str, list[int]]]:
    """All assignments of a text, and which of them each name has.

    Understands types (`key: str = ...`), keys in quotes and brackets, escapes, quotes
    over several lines, and literals joined by an operator or by standing side by side.
    Assignments within quotes and comments are read as well, since secrets leak there too.
    """
    read, of_name = [], defaultdict(list)
    for target in _TARGET.finditer(text):
        names = [_own_name(name) for name in (target["name"], target["type"]) if name]
        for name in names:
            of_name[name].append(len(read))
        read.append((sum(name_score(name) for name in names), *_value(text, target.end())))
    # A single word that is no name in this text is a value without quotes.
    out = []
    for score, literals, used in read:
        bare = [span for name, span in used if name not in of_name] if len(used) == 1 and not literals else []
        out.append(Assignment(score, literals or bare, [name for name, _ in used if name in of_name]))
    return out, of_name


def _own_name(name: str) -> str:
    return name.removeprefix("self.").removeprefix("this.")


def _value(text: str, at: int) -> tuple[list[tuple[int, int]], list[tuple[str, tuple[int, int]]]]:
    """Where the literals of the value at `at` stand, and the names it uses."""
    literals, names = [], []
    while True:
        if part := _QUOTED.match(text, at):
            literals.append(part.span(part.lastindex))
        elif part := _USED_NAME.match(text, at):
            names.append((_own_name(part[1]), part.span(1)))
        else:
            if not literals and not names and (bare := _BARE.match(text, at)):
                literals.append(bare.span())
            return literals, names
        joined = _JOINED.match(text, part.end())
        if not joined:
            return literals, names
        at = joined.end()


def named_literals(text: str) -> set[tuple[int, int]]:
    """Where literals stand that sensitive names take, directly or through constants.

    A constant may be defined before or after its use. Joined literals are one value, and
    constants too short to be judged alone are judged with what they are joined to.
    """
    found, of_name = assignments(text)
    waiting = [i for i, one in enumerate(found) if one.score >= NEEDED_SCORE]
    sensitive, followed = set(waiting), set()
    while waiting:
        for name in found[waiting.pop()].names:
            if name not in followed:
                followed.add(name)
                fresh = [i for i in of_name[name] if i not in sensitive]
                sensitive.update(fresh)
                waiting += fresh
    spans = set()
    for one in (found[i] for i in sensitive):
        short = [found[of_name[name][-1]].literals for name in one.names]
        short = [own for own in short if own and own[-1][1] - own[0][0] < SHORTEST]
        if looks_random("".join(_plain(text[a:b]) for own in [*short, one.literals] for a, b in own)):
            spans.update((own[0][0], own[-1][1]) for own in [*short, one.literals] if own)
    return spans


def _plain(quoted: str) -> str:
    """A quoted text without the marks of its escapes."""
    return re.sub(r"\\(.)", r"\1", quoted, flags=re.S).strip() if "\\" in quoted else quoted.strip()


def name_score(name: str) -> int:
    """How surely a name holds a secret, from the parts of camelCase, snake_case and dotted names."""
    parts = {part.lower() for part in _PARTS.findall(name)}
    return sum(SENSITIVE.get(part, 0) for part in parts)


def looks_random(value: str) -> bool:
    """True for values of eight or more characters without spaces that vary like a key, not like a word or a sample."""
    if len(value) < SHORTEST or re.search(r"\s", value) or _SAMPLE.search(value) or not re.search(r"\d", value):
        return False
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return bits >= 2.5


def _scan(batches, digest):
    names = ["id", *(f"n_{k}" for k in KINDS), *(["base_sha256", "spans"] if digest else ["spans"])]
    for batch in small_batches(batches, "text"):
        spans = [secret_spans(text or "") for text in batch.column("text").to_pylist()]
        columns = [batch.column("id"), *(pa.array([sum(s[0] == k for s in own) for own in spans], pa.int64()) for k in KINDS)]
        if digest:
            joined = [[",".join(f"{k}:{a}:{b}" for k, a, b in own if full or k != "literal") for own in spans] for full in (False, True)]
            columns += [pa.array([hashlib.sha256(x.encode()).hexdigest() for x in joined[0]]), pa.array(joined[1], pa.string())]
        else:
            shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            columns.append(pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in spans], shape))
        yield pa.RecordBatch.from_arrays(columns, names)
