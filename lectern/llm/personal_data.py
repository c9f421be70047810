"""Personal data spans by anchor expansion.

One Aho-Corasick pass per text finds short anchors that any span must contain: the
at-sign, a plus before a digit, a dot between digits, neighbouring digits, and cue
words such as "iban".  A local parser then expands the anchor to the span's
boundaries and validates it.  Text without anchors is never looked at twice.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from lectern.llm.tables import map_texts

#: Kinds in report order; the first four are the base kinds.
KINDS = ("email", "ip", "card", "phone", "iban", "account", "login")
BASE_KINDS = KINDS[:4]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[ :#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?i:[ ]?(?:number|no\.?|nr\.?))?[ :#]{1,3}([0-9][0-9-]{5,18}[0-9])(?![0-9])")
_LOGIN = re.compile(r"([^\s:/@]+:[^\s/@]+)@[A-Za-z0-9.-]+")


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn check."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _iban_length(value: str) -> int:
    """Length of the longest part of whole words from the start with valid check digits, or 0."""
    while len(plain := value.replace(" ", "")) >= 15:
        if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return len(value)
        value = value[: max(0, value.rfind(" "))]
    return 0


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    digits = "0123456789"
    for a in digits:
        found.add_word(f"+{a}", ("phone", 2))
        for b in digits:
            found.add_word(f"{a}.{b}", ("ip", 3))
            for gap in ("", " ", "-"):
                found.add_word(f"{a}{gap}{b}", ("card", len(gap) + 2))
    found.add_word("@", ("email", 1))
    for kind, cues in (("iban", ("iban", "Iban", "IBAN")), ("account", ("account", "Account", "ACCOUNT")), ("login", ("://",))):
        for cue in cues:
            found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


def _region_start(text: str, at: int, allowed: str, least: int) -> int:
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, ordered by start and then by kind.

    Base kinds are leftmost, non-overlapping matches of their patterns: addresses of
    mail and of hosts, card numbers that pass the Luhn check, and phone numbers with
    a country prefix.  Further kinds follow a cue: account numbers, IBANs with valid
    check digits, and a user's login inside a URL.
    """
    spans = []
    done = dict.fromkeys(KINDS, 0)  # where the last match or failed region of a kind ended
    for last, (kind, width) in _anchors().iter(text):
        start = last + 1 - width
        if start < done[kind]:
            continue
        if kind == "email":
            first = _region_start(text, start, _LOCAL_CHARACTERS, done[kind])
            domain = _DOMAIN.match(text, start + 1) if first < start else None
            if domain:
                spans.append((kind, first, domain.end()))
                done[kind] = domain.end()
        elif kind == "phone":
            match = _PHONE.match(text, start)
            if match:
                done[kind] = match.end()
                if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                    spans.append((kind, start, match.end()))
        elif kind == "ip":
            first = _region_start(text, start, "0123456789.", done[kind])
            end = _IP_REGION.match(text, start).end()
            for match in _IP.finditer(text, first, end):
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[0].split(".")):
                    spans.append((kind, match.start(), match.end()))
            done[kind] = end
        elif kind == "card":
            match = _CARD.match(text, _region_start(text, start, "0123456789", done[kind]))
            done[kind] = match.end()
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((kind, match.start(), match.end()))
        else:
            match = {"iban": _IBAN, "account": _ACCOUNT, "login": _LOGIN}[kind].match(text, last + 1)
            length = 0 if not match else _iban_length(match[1]) if kind == "iban" else len(match[1])
            if length:
                spans.append((kind, match.start(1), match.start(1) + length))
                done[kind] = match.start(1) + length if kind == "iban" else match.end()
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP_REGION = re.compile(r"[0-9.]+")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and `found`, an array of (kind, start, end).

    Null and empty texts have no spans; whole texts are read, however long.  Repeated
    rows give repeated results.  Other columns are not read.
    """

    def run(texts: list[str | None]) -> list[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t or "")] for t in texts]
        return [pa.array(rows, pa.list_(kind))]

    return map_texts(docs, [id_col], text_col, "found array<struct<kind: string, start: bigint, end: bigint>>", run)
