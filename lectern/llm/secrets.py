"""Secrets in source code and configuration, by assignment-aware lexing.

A lexer steps from one assignment sign to the next and reads the name before it and
the literal behind it, whatever the syntax around (`name = "x"`, `name: str = "x"`,
`"name": "x"`, `NAME=x`).  A literal ends at its own kind of quote, may hold escaped ones,
and may start on the next line.  Literals given to sensitive names are secrets.  A name
that is given another name passes its literal on, so that `k = "..."` followed by
`password = k` marks the first literal, unless `k` was given something else in between.  Keys with a recognisable shape of their own are found
without a name.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from lectern.llm.tables import map_texts

#: Kinds in report order; the first three are the base kinds.
KINDS = ("assign", "access", "hex", "literal", "constant")
BASE_KINDS = KINDS[:3]

#: Names that mark a secret when they stand right before the assignment sign.
SENSITIVE = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Words in longer names and the weight each adds; a name of weight 1 or more is sensitive.
NAME_WEIGHTS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "passcode": 1.0,
    "pwd": 1.0,
    "secret": 1.0,
    "token": 1.0,
    "apikey": 1.0,
    "credential": 1.0,
    "api": 0.5,
    "private": 0.5,
    "access": 0.5,
    "auth": 0.5,
    "key": 0.5,
}

_SIGN = re.compile(r"[:=]")
_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_.-")
_VALUE = re.compile(r" *[\"']?([A-Za-z0-9+/_.=-]+)")
#: A quoted literal behind an assignment sign, perhaps on the next line; its content is the last group.
_LITERAL = re.compile(
    r"""[:=>]?[ \t(]*\\?(?:\r?\n[ \t]*)?[A-Za-z]{0,2}(?:"{3}(.*?)"{3}|'{3}(.*?)'{3}"""
    r"""|"((?:[^"\\\r\n]|\\.)*+)"|'((?:[^'\\\r\n]|\\.)*+)'|`((?:[^`\\\r\n]|\\.)*+)`)""",
    re.DOTALL,
)
_TYPE = re.compile(r"[ \t]*[A-Za-z_][\w.<>\[\]|?, \t]*=(?![=>])")
_NAME_VALUE = re.compile(r"[:=>]? *([A-Za-z_][A-Za-z0-9_.]*) *(?:[;,#)}\r\n]|//|\Z)")
_LINE = re.compile(r"[:=>]?[ \t]*([^\r\n]*)")
_REMARK = re.compile(r"[ \t](?:[#;]|//)")
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
#: Where the shell keeps folders.
_FOLDER_NAMES = ("pwd", "oldpwd")
#: Calls, lists, references and typed declarations, which hold no value themselves.
_CODE = re.compile(r"[$\w.]*[(\[{](?:.*[)\]}][;,]?)?\Z|\$\w+\Z|[\w.\[\]|]+ = \w*,?\Z")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_HEX_DIGITS = bytes(ord("h") if chr(b) in "0123456789abcdef" else ord(".") for b in range(256))


def name_weight(name: str) -> float:
    """How strongly a name suggests that its value is a secret."""
    plain = name.lower()
    return 0.0 if plain in _FOLDER_NAMES else sum(weight for word, weight in NAME_WEIGHTS.items() if word in plain)


def _sensitive_start(text: str, sign: int, least: int) -> int:
    """Where a sensitive name that leads up to the sign begins, or -1."""
    end = sign
    while end > least and text[end - 1] == " ":
        end -= 1
    for stop in (end, end - 1) if end > least and text[end - 1] in "\"'" else (end,):
        before = text[max(least, stop - 8) : stop]
        lower = before.lower() if before.isascii() else "".join(c.lower() if c.isascii() else "\0" for c in before)
        for word in SENSITIVE:
            if lower.endswith(word):
                return stop - len(word)
    return -1


def _name_before(text: str, sign: int) -> tuple[int, str]:
    """Start and text of the whole name that leads up to the sign; the text is empty if there is none."""
    while sign and text[sign - 1] == " ":
        sign -= 1
    sign -= sign > 0 and text[sign - 1] in "\"'"
    start = sign
    while start and text[start - 1] in _NAME_CHARACTERS:
        start -= 1
    name = text[start:sign].lstrip("0123456789.-")
    return sign - len(name), name


def _plain_value(text: str, start: int, sign: int) -> tuple[int, int] | None:
    """The unquoted value up to the end of its line or a remark, if the name at `start` begins the line."""
    for word in ("", "export", "set", "ENV"):
        if text.endswith(word, 0, start):
            start -= len(word)
            while start and text[start - 1] in " \t-\"'":
                start -= 1
    if start and text[start - 1] not in "\r\n":
        return None
    line = _LINE.match(text, sign + 1)
    remark = _REMARK.search(line[1])
    value = (line[1][: remark.start()] if remark else line[1]).rstrip()
    if len(value) < 8 or value[0] in "\"'#" or _CODE.match(value):
        return None
    return line.start(1), line.start(1) + len(value)


def _assignments(text: str) -> list[tuple[str, int, int]]:
    spans: list[tuple[str, int, int]] = []
    held: dict[str, tuple[int, int, bool] | None] = {}  # by name: its literal, if any, and whether that was given to a sensitive name
    waiting: dict[str, set[str]] = {}  # names given a name that has no value yet

    def give(name: str, literal: tuple[int, int, bool] | None) -> None:
        reached = [name]
        while reached:
            name = reached.pop()
            held[name] = literal
            if literal and not literal[2] and name_weight(name) >= 1:
                spans.append(("constant", *literal[:2]))
            reached += waiting.pop(name, ())

    unclear: list[tuple[int, int]] = []  # unquoted values that could be names
    done = read = 0  # where the last value of kind `assign` and the last literal end
    typed = -1  # the sign behind a type, which belongs to the name before the type
    for match in _SIGN.finditer(text):
        sign = match.start()
        if sign < done:
            continue
        start = _sensitive_start(text, sign, done)
        value = _VALUE.match(text, sign + 1) if start >= 0 else None
        covered = 0  # where the span of kind `assign` ends
        if value:
            done = value.end()
            if len(value[1]) >= 8:
                spans.append(("assign", start, done))
                covered = done
        if sign < read or sign == typed:
            continue
        first, target = _name_before(text, sign)
        if not target:
            continue
        if text[sign] == ":" and (declared := _TYPE.match(text, sign + 1)):
            typed = sign = declared.end() - 1
        compared = text.startswith("==", sign)
        if literal := _LITERAL.match(text, sign + 1):
            read = literal.end()
            span = literal.span(literal.lastindex)
            long = span[1] - span[0] >= 8
            if not compared:
                give(target, (*span, name_weight(target) >= 1) if long else None)
            if long and name_weight(target) >= 1 and covered < span[1]:
                spans.append(("literal", *span))
            continue
        if compared:
            continue
        if other := _NAME_VALUE.match(text, sign + 1):
            if other[1] in held:
                give(target, held[other[1]])
            else:
                held.pop(target, None)
                waiting.setdefault(other[1], set()).add(target)
        else:
            give(target, None)
        if name_weight(target) >= 1:
            plain = _plain_value(text, first, sign)
            if plain and covered < plain[1]:
                if _NAME.fullmatch(text[slice(*plain)].rstrip(";,")):
                    unclear.append(plain)
                else:
                    spans.append(("literal", *plain))
    if unclear:  # a name also stands where it is not a value
        values = Counter(text[a:b].rstrip(";,") for a, b in unclear)
        words = Counter(w for w in _NAME.findall(text) if w in values)
        spans += [("literal", a, b) for a, b in unclear if words[v := text[a:b].rstrip(";,")] <= values[v]]
    return spans


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, ordered by start and then by kind.

    Base kinds: `assign`, a sensitive name with a value of 8 characters or more;
    `access`, a cloud access key id; `hex`, 32 or more lower-case hex digits.  Further
    kinds: `literal`, a quoted literal or the unquoted value of a
    line given to a sensitive name, where `assign` does not cover it, and
    `constant`, a literal that reaches a sensitive name through another name.
    """
    raw = text.encode("utf-8", "surrogatepass")
    spans = set(_assignments(text)) if b"=" in raw or b":" in raw else set()
    if b"AKIA" in raw:
        spans |= {("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16}
    if b"h" * 32 in raw.translate(_HEX_DIGITS):
        spans |= {("hex", *m.span()) for m in _HEX.finditer(text)}
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and `found`, an array of (kind, start, end).

    Null and empty texts have no spans; whole texts are read, however long.  Repeated
    rows give repeated results.  Other columns are not read.
    """

    def run(texts: list[str | None]) -> list[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t or "")] for t in texts]
        return [pa.array(rows, pa.list_(kind))]

    return map_texts(docs, [id_col], text_col, "found array<struct<kind: string, start: bigint, end: bigint>>", run)
