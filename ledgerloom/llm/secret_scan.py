"""Secrets in text: known credential shapes, and literals assigned to sensitive names.

Three shapes are always reported: an assignment to a password-like word (``assign``), a cloud
access key (``access``) and a long hexadecimal run (``hex``). Beyond them the text is lexed as
source or configuration code into pairs of a name and its literals: quoted strings, values written
out without quotes, and several of them joined by ``+``; unknown names, calls and plain words are none. A name on the right-hand side stands for the literals it was given
before, so a value is found where it is written even if a harmless constant carries it to the
sensitive name. A pair is scored by how sensitive the name is and how random its literal looks.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import replace_column

KINDS = ("assign", "access", "hex", "literal")

_WORDS = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

# A name with its operator, and one term of the expression behind it.
_TARGET = re.compile(
    r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?[ \t]*+(?::=|=>|[:=](?!=))[ \t]*+(?=[^\s])""", re.ASCII
)
_TERM = re.compile(
    r""""((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([A-Za-z_][\w.]*)(?=[\s;,+)}\]]|$)|([^\s"',;]+)""",
    re.ASCII,
)
_JOIN = re.compile(r"[ \t]*\+[ \t]*")

# How much each part of a name says that its value is a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 1.0,
    "credentials": 1.0, "apikey": 1.0, "token": 0.9, "privatekey": 1.0, "accesskey": 1.0, "auth": 0.8,
    "bearer": 0.8, "signature": 0.6, "key": 0.7, "salt": 0.6, "pin": 0.6, "pass": 0.9,
}
#: From this weight on, a value may be a phrase of several words.
PHRASES = 0.9
_NAME = re.compile(r"[A-Za-z_$][\w$-]*(?:\.[\w$-]+)*", re.ASCII)
_CHANGE = re.compile(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")
_PLACEHOLDER = re.compile(r"[<{$%]|example|change.?me|placeholder|your[_-]|dummy|\*{3}|\.{3}", re.I)


class Span(NamedTuple):
    """A finding: ``value`` is where the secret itself starts, ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    value: int


def name_words(name: str) -> list[str]:
    """Words of an identifier (``dbPassword``, ``db-password``), and each two neighbours as one."""
    parts = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower().replace("-", "_").replace(".", "_").split("_")
    pairs = [a + b for a, b in zip(parts, parts[1:], strict=False)]
    return parts + pairs


class Value:
    """What a name stands for: literals ``(start, end)`` and values of other names, in order.

    Only what scoring needs is added up, so a value made from long ones costs no more than its parts.
    """

    def __init__(self) -> None:
        self.parts: list[tuple[int, int] | Value] = []
        self.length = 0
        self.letters: Counter[str] = Counter()
        self.placeholder = False

    def add_literal(self, text: str, span: tuple[int, int]) -> None:
        self.parts.append(span)
        self.length += len(text)
        self.letters.update(text)
        self.placeholder |= bool(_PLACEHOLDER.search(text))

    def add_value(self, other: Value) -> None:
        self.parts.append(other)
        self.length += other.length
        self.letters.update(other.letters)
        self.placeholder |= other.placeholder

    def randomness(self, *, phrases: bool = False) -> float:
        """How much the value looks generated, 0 to 1: entropy of its characters, classes mixed.

        Values with spaces only count if ``phrases`` is set.
        """
        if self.length < 8 or self.placeholder or (not phrases and any(c.isspace() for c in self.letters)):
            return 0.0
        entropy = -sum(k / self.length * math.log2(k / self.length) for k in self.letters.values())
        tests = (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum())
        mixed = sum(any(t(c) for c in self.letters) for t in tests)
        return min(1.0, entropy / 3.5) * (0.3 if mixed == 1 else 1.0)

    def score(self, name: str) -> float:
        """How likely this is a secret, 0 to 1, if it is assigned to ``name``."""
        words = name_words(name)
        weight = max(SENSITIVE.get(w, 0.0) for w in words)
        if "pin" in words and 4 <= self.length <= 12 and all(c in "0123456789" for c in self.letters):
            return weight
        return weight * self.randomness(phrases=weight >= PHRASES)

    def literals(self, seen: set[int]) -> Iterator[tuple[int, int]]:
        """Literals of this value that no value in ``seen`` has given yet."""
        open_: list[tuple[int, int] | Value] = [self]
        while open_:
            part = open_.pop()
            if isinstance(part, tuple):
                yield part
            elif id(part) not in seen:
                seen.add(id(part))
                open_ += reversed(part.parts)


def is_bare_literal(text: str) -> bool:
    """Whether an unquoted value is written out, as in configuration files, rather than named or called.

    Names, paths of names, calls and plain words are not; letters and digits that keep changing are.
    """
    if any(c in "()[]{}" for c in text):
        return False
    changes = len(_CHANGE.findall(text))
    return changes >= 3 or (not _NAME.fullmatch(text) and (changes > 0 or text.isdigit()))


def assigned_literals(text: str, threshold: float) -> list[Span]:
    """Literals whose name and randomness together score at least ``threshold``."""
    known: dict[str, Value] = {}
    found: dict[tuple[int, int], None] = {}
    seen: set[int] = set()
    for target in _TARGET.finditer(text):
        at, value = target.end(), Value()
        while term := _TERM.match(text, at):
            kind = term.lastindex
            if kind is not None and kind > 2:
                if term[kind] in known:
                    value.add_value(known[term[kind]])
                elif is_bare_literal(term[kind]):
                    value.add_literal(term[kind], term.span(kind))
            elif kind is not None:
                value.add_literal(term[kind], term.span(kind))
            if not (plus := _JOIN.match(text, term.end())):
                break
            at = plus.end()
        known[target[1]] = value
        if any(w in SENSITIVE for w in name_words(target[1])) and value.score(target[1]) >= threshold:
            found.update(dict.fromkeys(value.literals(seen)))
    return [Span("literal", a, b, a) for a, b in found if a < b]


def find_secrets(text: str | None, *, threshold: float = 0.6) -> list[Span]:
    """All findings in a text, by start and kind; a literal within another finding is left out."""
    if not text:
        return []
    spans = [Span("hex", m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [Span("access", *m.span(), m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    if "=" in text or ":" in text:
        lower = text.lower()
        if any(w in lower for w in _WORDS):
            spans += [Span("assign", *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
        known = sorted((s.start, s.end) for s in spans)
        for span in assigned_literals(text, threshold):
            if not any(a <= span.start and span.end <= b for a, b in known):
                spans.append(span)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def _digest(text: str | None) -> tuple:
    spans = find_secrets(text)
    base = [s for s in spans if s.kind != "literal"]
    counts = Counter(s.kind for s in base)
    sha = hashlib.sha256(_written(base).encode()).hexdigest()
    return counts["assign"], counts["access"], counts["hex"], sha, _written(spans)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: counts per known shape, a digest of them, and all spans.

    Spans are ``kind:start:end`` in code points, end exclusive, joined by commas. A NULL or empty
    text has none: zero counts, the digest of the empty string and empty ``spans``. Repeated rows are
    scanned each time, an empty table gives an empty result, and long texts take linear time.
    """
    fields = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return replace_column(documents.select("doc_id", "text"), "text", _digest, fields)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret value replaced by ``mark``; names in front of values stay."""
    at, kept = 0, []
    for start, end in sorted((s.value, s.end) for s in find_secrets(text)):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]]) if kept else text


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets cut out of ``text``; ``n_chars``, if there, follows the new text.

    All rows stay. A NULL text stays NULL.
    """
    clean = replace_column(documents, "text", lambda t: (redact(t),), "text string")
    if "n_chars" in documents.columns:
        length = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.char_length("text"))
        clean = clean.withColumn("n_chars", length.cast(documents.schema["n_chars"].dataType))
    return clean.select(*documents.columns)
