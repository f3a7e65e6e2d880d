"""Find personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in full.  What they miss is often a
second, shorter or sloppier mention of the same thing.  A skip-chain
conditional random field adds those: tokens with digits or an ``@`` are its
nodes and neighbours are linked.  Repeated or similar tokens anywhere in a
document are all linked to one shared node, which takes its kind from the clear
mentions among them, so that these speak for every unclear one, however many lie
between.  Loopy message passing then finds each token's likeliest kind.  Tokens
without digits or ``@`` are never personal data here, so they need no node.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"\S+")
SUSPECT = re.compile(r"[0-9@]")
EDGES = "\"'.,;:!?|<>[]{}*#$%&"

# Token forms are told apart by a hash below this number.
SHAPES = 1 << 16
# Below this probability a token stays outside.
CERTAIN = 0.9
# Messages have settled when none changes by more.
SETTLED = 1e-4

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with the longest local part before it and a dotted domain after it."""
    free = 0
    for sign in re.finditer("@", text):
        at = sign.start()
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(c.isdigit() for c in found) <= 15


def pattern_spans(text: str) -> list[Span]:
    """All ``(start, kind, end)`` that the fixed patterns find, in order."""
    if not SUSPECT.search(text):
        return []
    spans = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern, holds in ((1, IP, _is_ip), (2, CARD, _is_card), (3, PHONE, _is_phone)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return sorted(spans)


def _shape(token: str) -> int:
    """A number for a token's form: its letters as ``a``, its digit runs by length.

    Forms of many short runs, like those of random codes, all count as one.
    """
    form = re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 20)}", re.sub(r"[^\W\d_]+", "a", token))
    return zlib.crc32((form if len(form) <= 24 else "code").encode("utf-8", "surrogatepass")) % SHAPES


@dataclass
class _Graph:
    """A document's suspect tokens: places, forms, links to neighbours, and a number that similar tokens share."""

    bounds: list[tuple[int, int]]
    shapes: np.ndarray
    chain: np.ndarray
    things: np.ndarray

    @classmethod
    def of(cls, text: str) -> _Graph:
        bounds, shapes, chain, things = [], [], [], []
        numbers: dict[str, int] = {}
        words_ago = 2
        for m in TOKEN.finditer(text):
            word = m[0]
            words_ago += 1
            if not SUSPECT.search(word) or not (bare := word.strip(EDGES)):
                continue
            start = m.start() + word.index(bare)
            node = len(bounds)
            bounds.append((start, start + len(bare)))
            shapes.append(_shape(bare))
            if words_ago == 1 and node:
                chain.append((node - 1, node))
            words_ago = 0
            digits = re.sub(r"[^0-9]", "", bare)
            key = digits if len(digits) >= 6 and "@" not in bare else bare.lower()
            things.append(numbers.setdefault(key, len(numbers)))
        whole = lambda values: np.array(values, dtype=np.int64)
        return cls(bounds, whole(shapes), whole(chain).reshape(-1, 2), whole(things))

    def repeats(self) -> np.ndarray:
        """Pairs of each repeated token and its next mention."""
        order = np.argsort(self.things, kind="stable")
        same = self.things[order[:-1]] == self.things[order[1:]]
        return np.stack([order[:-1][same], order[1:][same]], axis=1)

    def labels(self, spans: list[Span]) -> np.ndarray:
        """For every token the kind (from 1) of a span that overlaps it, else 0."""
        own = np.zeros(len(self.bounds), dtype=np.int64)
        starts = np.array([b[0] for b in self.bounds])
        ends = np.array([b[1] for b in self.bounds])
        for start, kind, end in spans:
            own[np.searchsorted(ends, start, side="right") : np.searchsorted(starts, end)] = kind + 1
        return own


@dataclass(frozen=True)
class PersonalDataModel:
    """Log-potentials: by token form, between neighbours, between similar tokens, and of what these share."""

    forms: np.ndarray
    chain: np.ndarray
    skips: np.ndarray
    shared: np.ndarray

    def beliefs(self, graph: _Graph, known: np.ndarray) -> np.ndarray:
        """Probability of every kind for every token, by loopy message passing.

        Tokens in ``known`` spans keep their kind, and a shared node has one of
        the kinds of its known tokens, if there are any.
        """
        own = self.forms[graph.shapes].copy()
        sure = np.flatnonzero(known)
        own[sure] = -np.inf
        own[sure, known[sure]] = 0.0
        tokens = len(own)
        mentions = np.bincount(graph.things)
        repeated = np.flatnonzero(mentions[graph.things] > 1)
        nodes = np.cumsum(mentions > 1) - 1
        shared = np.repeat(self.shared[None], np.count_nonzero(mentions > 1), axis=0)
        clear = repeated[known[repeated] > 0]
        shared[nodes[graph.things[clear]]] = -np.inf
        shared[nodes[graph.things[clear]], known[clear]] = 0.0
        own = np.concatenate([own, shared])
        skips = np.stack([tokens + nodes[graph.things[repeated]], repeated], axis=1)
        links = np.concatenate([graph.chain, skips])
        sources, targets = np.concatenate([links, links[:, ::-1]]).T
        n, m = len(graph.chain), len(skips)
        parts = [np.repeat(p[None], k, axis=0) for p, k in ((self.chain, n), (self.skips, m), (self.chain.T, n), (self.skips.T, m))]
        potentials = np.concatenate(parts)
        back = np.roll(np.arange(len(sources)), len(links))
        messages = np.zeros((len(sources), own.shape[1]))
        total = own
        # Messages that keep swinging are damped more and more, so that they settle too.
        change, rounds = float(len(links)), 0
        while change > SETTLED:
            step = 0.5 ** (1 + rounds // 100)
            rounds += 1
            sent = (total[sources] - messages[back])[:, :, None] + potentials
            most = sent.max(axis=1, keepdims=True)
            new = np.log(np.exp(sent - most).sum(axis=1)) + most[:, 0]
            moves = step * (new - new.max(axis=1, keepdims=True) - messages)
            messages = messages + moves
            change = np.abs(moves).max()
            total = own.copy()
            np.add.at(total, targets, messages)
        total = total[:tokens]
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)

    def find(self, text: str) -> tuple[list[Span], list[Span]]:
        """Spans of the fixed patterns, and the spans that the field adds."""
        base = pattern_spans(text)
        if not SUSPECT.search(text):
            return base, []
        graph = _Graph.of(text)
        if not graph.bounds:
            return base, []
        known = graph.labels(base)
        beliefs = self.beliefs(graph, known)
        kinds = np.where((known == 0) & (beliefs.max(axis=1) >= CERTAIN), beliefs.argmax(axis=1), 0)
        neighbours = {int(b) for a, b in graph.chain}
        added: list[Span] = []
        for node in np.flatnonzero(kinds):
            start, end = graph.bounds[node]
            kind = int(kinds[node]) - 1
            if added and node in neighbours and kinds[node - 1] == kinds[node]:
                added[-1] = (added[-1][0], kind, end)
            else:
                added.append((start, kind, end))
        return base, added


def train(docs: DataFrame, text_col: str = "text", smoothing: float = 1.0) -> PersonalDataModel:
    """Estimate each potential on its own from what the fixed patterns find in all documents.

    Tasks count token forms by kind, and pairs of kinds over both sorts of
    links; at most ``SHAPES`` times the number of kinds of counts leave them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[int, int, int]] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if not SUSPECT.search(text):
                    continue
                graph = _Graph.of(text)
                kinds = graph.labels(pattern_spans(text))
                seen.update((0, int(s), int(k)) for s, k in zip(graph.shapes, kinds))
                for sort, links in ((1, graph.chain), (2, graph.repeats())):
                    seen.update((sort, int(kinds[a]), int(kinds[b])) for a, b in links)
        columns = list(zip(*((*key, n) for key, n in seen.items()))) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["sort", "a", "b", "n"])

    texts = docs.select(text_col).dropna()
    counts = texts.mapInArrow(count, "sort bigint, a bigint, b bigint, n bigint").groupBy("sort", "a", "b").agg(F.sum("n").alias("n")).collect()
    size = len(KINDS) + 1
    tables = [np.zeros((SHAPES, size)), np.zeros((size, size)), np.zeros((size, size))]
    for r in counts:
        tables[r.sort][r.a, r.b] += r.n
    # A form that was never seen says nothing, so it counts as outside.
    forms = tables[0] + smoothing * np.eye(1, size)
    forms = np.log((forms + 0.01) / (forms + 0.01).sum(axis=1, keepdims=True))

    def affinity(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        joint = pairs + smoothing * (0.1 + np.eye(size))
        joint /= joint.sum()
        first = joint.sum(axis=1)
        return np.log(joint / np.outer(first, joint.sum(axis=0))), np.log(first)

    return PersonalDataModel(forms, affinity(tables[1])[0], *affinity(tables[2]))


def personal_data(model: PersonalDataModel, text: Column | str = "text") -> Column:
    """A struct of ``base`` and ``added`` spans, each an array of ``start, kind, end`` in characters.

    A null or empty text has none.
    """
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("base array<struct<start:int,kind:int,end:int>>, added array<struct<start:int,kind:int,end:int>>")
    def find(texts: pa.Array) -> pa.Array:
        found = [model.find(t.as_py() or "") for t in texts]
        rows = lambda spans: [dict(zip(("start", "kind", "end"), s)) for s in spans]
        arrays = [pa.array([rows(f[i]) for f in found], pa.list_(span)) for i in (0, 1)]
        return pa.StructArray.from_arrays(arrays, ["base", "added"])

    return find(text)


def render_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
