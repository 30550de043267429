"""Personal data in texts: fixed patterns plus a linear-chain conditional random field.

The patterns find emails, IP addresses, card numbers and phone numbers.  The field reads a text as
a chain of tokens, describes each by its word shape and its neighbours, and was trained on a small
labelled table; it adds spans that the patterns miss, such as access keys, or addresses written
with "at" signs but no dotted host.  Viterbi decoding runs in numpy over many chains at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches a run of digits alone too: one that starts no address at its first digit starts none later.
IP = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    last = 0
    for host in HOST.finditer(text):
        start = host.start()
        while start > last and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < host.start():
            last = host.end()
            yield start, last, "email"


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns as (start, end, kind) by start, then kind as in ``KINDS``."""
    spans = list(_emails(text))
    for m in IP.finditer(text):
        parts = m[0].split(".")
        if len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts):
            spans.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


# --- the conditional random field -------------------------------------------------------------

#: Tokens of interest hold a digit or an "at" sign, stand behind the name of a secret, or are long and
#: change between capitals and small letters again and again; every other word is plain.
MARK = re.compile(
    r"[0-9@][^\s\"'<>]*"
    r"|(?<=[:=])(?:(?<=[Kk][Ee][Yy].)|(?<=[Oo][Kk][Ee][Nn].)|(?<=[Cc][Rr][Ee][Tt].)|(?<=[Ww][Oo][Rr][Dd].)|(?<=[Pp][Ww][Dd].))[ \"']*+[^\s\"'<>]+"
    r"|(?<![A-Za-z])(?=[A-Za-z]{16})(?:[A-Z]*[a-z]+[A-Z]+){4}[^\s\"'<>]*"
)
CUES = re.compile(r"([A-Za-z_]+)[\s\"'=:<>]*$")
SECRET_NAME = re.compile(r"(key|token|secret|password|pwd)$")
LABELS = ("other", *KINDS)
HASHED = 4096


def shape(token: str) -> str:
    """Word shape: runs of capitals, small letters and digits become A, a and 9."""
    return re.sub(r"(.)\1+", r"\1", re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_A-Z]", "a", re.sub(r"[A-Z]", "A", token))))


def _features(text: str, start: int, end: int) -> list[int]:
    """Hashed features of a token: its shape, make-up and length, and the word before it."""
    token = text[start:end].strip(".,;:!?()[]{}*#$%&|")
    digits = sum(c.isdigit() for c in token)
    is_hex = len(token) >= 16 and all(c in "0123456789abcdefABCDEF" for c in token)
    cue = CUES.search(text, max(0, start - 24), start)
    bucket = min(len(token), 48) // 8
    kinds = "".join("A" if c.isupper() else "a" if c.isalpha() else "9" if c.isdigit() else "-" for c in token)
    switches = sum(a != b for a, b in pairwise(kinds))
    word = cue[1].lower() if cue else ""
    named = "secret" if SECRET_NAME.search(word) else word
    names = (
        "bias",
        f"shape={shape(token)[:12]}",
        f"size={bucket}",
        f"hex={is_hex and 0 < digits < len(token)}/{bucket}",
        f"digits={min(digits, 20)}/{digits == len(token)}",
        f"cue={named}",
        f"mixed={''.join(sorted(set(kinds)))}/{min(switches, 12) // 3}",
        f"random={switches >= 6}/{bucket >= 2}",
        f"named={named == 'secret'}/{len(set(kinds)) > 1}",
    )
    return [int.from_bytes(hashlib.blake2b(n.encode(), digest_size=4).digest(), "little") % HASHED for n in names]


@dataclass
class ChainField:
    """Weights of a trained field: ``emit`` (feature, label) and ``move`` (label, next label)."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, chains: list[list[list[int]]]) -> list[np.ndarray]:
        """Best labels of each chain, all chains of a batch step by step together."""
        if not chains:
            return []
        order = sorted(range(len(chains)), key=lambda i: -len(chains[i]))
        longest, n_labels = len(chains[order[0]]), len(LABELS)
        best = np.zeros((len(chains), n_labels))
        back, alive = [], []
        for t in range(longest):
            n = next((k for k, i in enumerate(order) if len(chains[i]) <= t), len(chains))
            scores = self.emit[np.array([chains[i][t] for i in order[:n]])].sum(axis=1)
            if t:
                paths = best[:n, :, None] + self.move
                back.append(paths.argmax(axis=1))
                scores = scores + paths.max(axis=1)
            best[:n] = scores
            alive.append(n)
        labels = [np.zeros(len(chains[i]), dtype=np.int64) for i in order]
        state = best.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            for k in range(alive[t]):
                if t + 1 < len(labels[k]):
                    state[k] = back[t][k, state[k]]
                labels[k][t] = state[k]
        out: list[np.ndarray] = [np.empty(0)] * len(chains)
        for k, i in enumerate(order):
            out[i] = labels[k]
        return out


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(a - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(examples: Iterable[tuple[str, str, str]], rounds: int = 60, rate: float = 0.5, decay: float = 1e-3) -> ChainField:
    """Fit a field by gradient ascent on the conditional likelihood.

    An example is a text, a part of it and the part's kind; other marked tokens are ``other``.  A
    part that is empty labels nothing.
    """
    chains = []
    for text, part, kind in examples:
        at = text.find(part) if part else -1
        for tokens in token_chains(text):
            labels = [LABELS.index(kind) if at >= 0 and s < at + len(part) and e > at else 0 for s, e in tokens]
            chains.append(([_features(text, s, e) for s, e in tokens], labels))
    n = len(LABELS)
    field = ChainField(np.zeros((HASHED, n)), np.zeros((n, n)))
    for _ in range(rounds):
        emit, move = -decay * field.emit, -decay * field.move
        for features, labels in chains:
            scores = field.emit[np.array(features)].sum(axis=1)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for t in range(1, len(labels)):
                ahead[t] += _log_sum(ahead[t - 1][:, None] + field.move, 0)
            for t in range(len(labels) - 2, -1, -1):
                behind[t] = _log_sum(field.move + (scores[t + 1] + behind[t + 1])[None, :], 1)
            total = _log_sum(ahead[-1], 0)
            wrong = -np.exp(ahead + behind - total)
            wrong[np.arange(len(labels)), labels] += 1
            for t, ids in enumerate(features):
                np.add.at(emit, ids, wrong[t] / len(chains) ** 0.5)
            for t in range(1, len(labels)):
                pair = ahead[t - 1][:, None] + field.move + (scores[t] + behind[t])[None, :] - total
                move -= np.exp(pair) / len(chains) ** 0.5
                move[labels[t - 1], labels[t]] += 1 / len(chains) ** 0.5
        field.emit += rate * emit
        field.move += rate * move
    return field


def token_chains(text: str, reach: int = 40) -> list[list[tuple[int, int]]]:
    """Marked tokens in text order, cut into chains where more than ``reach`` characters part two.

    Plain words carry no feature that speaks for personal data, so they end a chain's influence.
    """
    chains: list[list[tuple[int, int]]] = []
    last = 0
    for m in MARK.finditer(text):
        start = m.end() - len(m[0].lstrip(" \"'"))
        while start > last and not text[start - 1].isspace() and text[start - 1] not in "\"'<>":
            start -= 1
        if not chains or start - last > reach:
            chains.append([])
        last = m.end()
        chains[-1].append((start, last))
    return chains


def field_spans(texts: list[str], field: ChainField) -> list[list[Span]]:
    """Spans that the field finds in each text, without surrounding punctuation."""
    chains = [(i, tokens) for i, text in enumerate(texts) for tokens in token_chains(text)]
    labels = field.decode([[_features(texts[i], s, e) for s, e in tokens] for i, tokens in chains])
    spans: list[list[Span]] = [[] for _ in texts]
    for (i, tokens), best in zip(chains, labels):
        for (start, end), label in zip(tokens, best):
            if label:
                token = texts[i][start:end]
                start += len(token) - len(token.lstrip(".,;:!?()[]{}*#$%&|"))
                spans[i].append((start, start + len(token.strip(".,;:!?()[]{}*#$%&|")), LABELS[label]))
    return spans


def find_personal_data(texts: list[str], field: ChainField) -> list[tuple[list[Span], list[Span]]]:
    """Per text: the pattern spans, and those with the field's spans that touch none of them."""
    found = []
    for text, extra in zip(texts, field_spans(texts, field)):
        base = pattern_spans(text)
        new = [s for s in extra if s[0] < s[1] and not any(s[0] < b[1] and b[0] < s[1] for b in base)]
        found.append((base, sorted(base + new, key=lambda s: (s[0], KINDS.index(s[2])))))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def mark_personal_data(docs: DataFrame, examples: Iterable[tuple[str, str, str]]) -> DataFrame:
    """``docs`` with the personal data of each row in ``base_spans`` and ``spans``.

    Columns of ``docs`` with these names are replaced.  A null text has none.  Spans are ``kind:start:end`` in code points, joined by commas.
    ``masked`` is the text with each span replaced by its kind in angle brackets; null stays null.
    """
    field = train(examples)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = find_personal_data([t or "" for t in texts], field)
            new = {
                "base_spans": [_joined(base) for base, _ in found],
                "spans": [_joined(spans) for _, spans in found],
                "masked": [t if t is None else mask(t, spans) for t, (_, spans) in zip(texts, found)],
            }
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, pa.string()) for c in new.values())], [*batch.schema.names, *new]
            )

    docs = docs.drop("base_spans", "spans", "masked")
    schema = StructType([*docs.schema, *(StructField(n, StringType()) for n in ("base_spans", "spans", "masked"))])
    return docs.mapInArrow(mark, schema)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; of overlapping spans the first one counts."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def count_personal_data(marked: DataFrame) -> DataFrame:
    """Counts per kind and the digest of the pattern spans, beside all spans."""
    kinds = F.transform(F.split("base_spans", ","), lambda s: F.substring_index(s, ":", 1))
    counts = {f"n_{kind}": (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long") for kind in KINDS[:4]}
    return marked.select(
        "doc_id", *[c.alias(n) for n, c in counts.items()], F.sha2(F.col("base_spans"), 256).alias("base_sha256"), "spans"
    )
