"""Personal data by exact patterns and a skip-chain conditional random field.

Patterns find email addresses, IP addresses, payment cards and phone numbers.
The field then looks at every other mention that looks like one (long numbers,
words with an at sign). Mentions next to each other share potentials, and so do
distant ones with the same or similar content; loopy message passing carries the
label of a certain mention to its less certain repeats, such as a phone number
that is later written without its country code. Pattern finds stay as they are.
Texts without any pattern find are labelled too: an address such as name@localhost
is found there, while a number without a country code needs a repeat to tell.

The field's weights are fitted to the pattern finds of the whole corpus, counted
by kind of mention, so what reaches the driver is bounded by the number of kinds.

Spans are in code points, ends exclusive. Null and empty texts have none. Rows
that repeat a doc_id are read one by one. An empty table gives an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HINT = re.compile("[0-9@]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: no later start can match more.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z])[+(]{0,2}[0-9]+(?:[ ().-]{1,2}[0-9]+)*(?![0-9A-Za-z])")
_HANDLE = re.compile(r"(?<!\S)[^\s@]{1,64}@[^\s@]{0,254}[^\s@.,;:!?)]")
_NOT_DIGITS = re.compile("[^0-9]+")

Span = tuple[int, int, int]  # start, end, kind


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def octets(address: str) -> bool:
    """Whether four numbers between dots can be an IP address."""
    return all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in address.split("."))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start, then kind."""
    if not _HINT.search(text):
        return []
    spans: list[Span] = []
    free, at = 0, text.find("@")  # free: where the last address or at sign ended
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, domain.end(), 0))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if octets(m[0]):
            spans.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            spans.append((*m.span(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _traits(mention: str) -> tuple[int, str]:
    """A mention's traits as bits, and what its repeats have in common."""
    digits = _NOT_DIGITS.sub("", mention)
    address = "@" in mention
    traits = (
        address, bool(_IP.fullmatch(mention)) and octets(mention), mention[:1] == "+", len(digits) < 7,
        7 <= len(digits) <= 11, 12 <= len(digits) <= 19, 12 <= len(digits) <= 19 and luhn(digits),
    )
    key = mention.partition("@")[0].casefold() if address else digits[-7:]
    return sum(1 << i for i, trait in enumerate(traits) if trait), key


TRAITS = 7
# Log odds against personal data for what no pattern finds: looks alone must not
# make a date or an order number a phone number.
CAUTION = 4.5


class Mentions:
    """The mentions of a text in order, with their neighbours and last repeats."""

    def __init__(self, text: str, found: list[Span]):
        free = [m.span() for p in (_NUMBER, _HANDLE) for m in p.finditer(text) if m.end() - m.start() >= 7]
        taken = np.zeros(len(text) + 1, dtype=bool)
        for start, end, _ in found:
            taken[start:end] = True
        spans = [*found, *((a, b, -1) for a, b in free if not taken[a:b].any())]
        self.spans = sorted(spans)
        self.labels = np.array([kind for _, _, kind in self.spans])
        last: dict[str, int] = {}
        self.traits, self.repeats = [], []
        for i, (start, end, _) in enumerate(self.spans):
            bits, key = _traits(text[start:end])
            self.traits.append(bits)
            if key in last:
                self.repeats.append((last[key], i))
            last[key] = i


def _near_labels(m: Mentions) -> Iterator[tuple[int, int, int, int, int]]:
    """Traits, own label, and the labels before, after and of a repeat (-1: none)
    of every mention. One that the patterns miss counts as no personal data,
    unless it repeats one that they find: nothing is known of that."""
    labels = np.where(m.labels < 0, OTHER, m.labels).tolist()
    repeat = {}
    for a, b in m.repeats:
        repeat[b] = labels[a]
        repeat.setdefault(a, labels[b])
    for i, own in enumerate(labels):
        if own == OTHER and repeat.get(i, OTHER) != OTHER:
            continue
        yield m.traits[i], own, labels[i - 1] if i else -1, labels[i + 1] if i + 1 < len(labels) else -1, repeat.get(i, -1)


class Field:
    """Potentials of traits, of neighbours and of repeats, all as logarithms."""

    def __init__(self, own: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.own, self.pairs = own, np.stack([(chain + chain.T) / 2, (skip + skip.T) / 2])

    @classmethod
    def fit(cls, rows: np.ndarray, steps: int = 2000) -> "Field":
        """Pseudo-likelihood: each mention's label given those around it. Rows are
        traits, own label, three labels around it, and how often that occurs."""
        labels = OTHER + 1
        x = np.zeros((len(rows), TRAITS + 1 + 2 * labels))
        x[:, :TRAITS] = rows[:, :1] >> np.arange(TRAITS) & 1
        x[:, TRAITS] = 1
        for column, base in ((2, 0), (3, 0), (4, labels)):
            has = np.flatnonzero(rows[:, column] >= 0)
            x[has, TRAITS + 1 + base + rows[has, column]] += 1
        # Half of the weight hides the mentions' own traits, so that neighbours and
        # repeats learn to speak for a mention that doesn't look like much.
        hidden = x * (np.arange(x.shape[1]) >= TRAITS)
        x = np.concatenate([x, hidden])
        weight = np.tile(rows[:, 5:], (2, 1)) / max(1, 2 * rows[:, 5].sum())
        goal, w = np.eye(labels)[np.tile(rows[:, 1], 2)], np.zeros((x.shape[1], labels))
        for _ in range(steps):
            z = x @ w
            p = np.exp(z - z.max(1, keepdims=True))
            w += 1.0 * (x.T @ (weight * (goal - p / p.sum(1, keepdims=True))) - 1e-4 * w)
        return cls(w[: TRAITS + 1], w[TRAITS + 1 : TRAITS + 1 + labels], w[TRAITS + 1 + labels :])

    def label(self, m: Mentions, rounds: int = 8) -> np.ndarray:
        """The likeliest label of each mention, with pattern finds held fixed."""
        bits = np.array(m.traits)[:, None] >> np.arange(TRAITS) & 1
        own = bits @ self.own[:TRAITS] + self.own[TRAITS]
        fixed = np.flatnonzero(m.labels >= 0)
        own[m.labels < 0, OTHER] += CAUTION
        # Only an email address has an at sign, however few digits a number has.
        address = bits[:, 0] == 1
        own[address, 1:OTHER] = own[~address, 0] = -1e3
        own[fixed] = -1e3
        own[fixed, m.labels[fixed]] = 0
        n = len(own)
        links = np.array([*((i, i + 1) for i in range(n - 1)), *m.repeats], dtype=np.int64).reshape(-1, 2)
        kind = np.arange(len(links)) >= n - 1
        source, target = np.concatenate([links, links[:, ::-1]]).T
        table = self.pairs[np.concatenate([kind, kind]).astype(int)]
        back = np.roll(np.arange(len(source)), len(links))
        told = np.zeros((len(source), OTHER + 1))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, told)
            said = (belief[source] - told[back])[:, :, None] + table
            top = said.max(1)
            new = top + np.log(np.exp(said - top[:, None]).sum(1))
            told = 0.5 * told + 0.5 * (new - new.max(1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, told)
        return belief.argmax(1)


def fit_field(docs: DataFrame) -> Field:
    """Fit the field to the pattern finds of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for text in batch[0].to_pylist()
                if text and _HINT.search(text)
                for row in _near_labels(Mentions(text, pattern_spans(text)))
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in zip(*rows)], names=names)

    names = ["traits", "own", "before", "after", "repeat"]
    kinds = docs.select("text").mapInArrow(count, ", ".join(f"{n} int" for n in names))
    rows = kinds.groupBy(*names).count().collect()
    return Field.fit(np.array([tuple(r) for r in sorted(rows)], dtype=np.int64).reshape(-1, 6))


def all_spans(text: str, field: Field) -> list[tuple[int, int, int, bool]]:
    """Pattern finds (marked True) and what the field adds, by start, then kind."""
    found = pattern_spans(text)
    spans = [(*span, True) for span in found]
    if _HINT.search(text):
        m = Mentions(text, found)
        if (m.labels < 0).any():
            for (start, end, kind), label in zip(m.spans, field.label(m).tolist()):
                if kind < 0 and label != OTHER:
                    spans.append((start, end, label, False))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document of (doc_id, text) its ``spans`` of personal data: kind, start,
    end, and whether a pattern found it."""
    field = fit_field(docs)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b, "pattern": p} for a, b, k, p in all_spans(text or "", field)]
                for text in batch[1].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind string, start long, end long, pattern boolean>>"
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents, all columns, with each span in ``text`` replaced by its kind
    in angle brackets. Overlapping spans are masked as one."""
    field = fit_field(docs)
    place = docs.columns.index("text")

    def masked(text: str | None) -> str | None:
        out, at = [], 0
        for start, end, kind, _ in all_spans(text or "", field):
            if start >= at:
                out += text[at:start], f"<{KINDS[kind]}>"
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(t) for t in batch[place].to_pylist()], batch.schema[place].type)
            yield pa.RecordBatch.from_arrays(
                [texts if i == place else c for i, c in enumerate(batch.columns)], names=batch.schema.names
            )

    out = docs.mapInArrow(mask, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
