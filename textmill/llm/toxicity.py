"""Toxicity of documents, and the sentence that makes them so.

Only whole documents are labelled, yet a few sentences decide.  Each sentence
gets a probability from its letter n-grams; the document is toxic if at least
one sentence is (noisy-or).  The n-gram weights are trained through that rule,
so the document labels alone teach which sentences offend.  Weights are never
negative: harmless words around an insult don't excuse it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.text import gram_hashes, labelled_sample, letter_stream

BITS = 18
GRAMS = (4, 5)
# An n-gram needs about as many toxic documents that nothing else explains to get a weight.
SUPPORT = 0.2
# N-grams whose weights are looked up at a time while learning; a longer document is looked up whole.
BLOCK_GRAMS = 1 << 20
SENTENCE_END = re.compile(r"[.!?\n]+")


def _sentences(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram hashes of ``text``, where each sentence with any begins, and its number among all sentences."""
    stream, at = letter_stream(text)
    shorter, longer = (gram_hashes(stream, n, BITS) for n in GRAMS)
    if not len(longer):
        return longer, np.empty(0, np.int64), np.empty(0, np.int64)
    ends = np.array([m.end() for m in SENTENCE_END.finditer(text.lower())], dtype=np.int64)
    own = np.searchsorted(ends, at[1 : len(longer) + 1], side="right")
    begins = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1])
    return np.column_stack([shorter[: len(longer)], longer]).astype(np.int32).ravel(), begins * 2, own[begins]


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of every n-gram hash, and the log-odds of a sentence without any."""

    weights: np.ndarray
    base: float

    def score(self, text: str | None) -> tuple[float, float, int | None, int | None]:
        """The document's probability, its worst sentence's, and where that begins and ends.

        The places are counted in characters of ``text`` as long as lower-casing keeps its length.
        """
        text = text or ""
        grams, begins, numbers = _sentences(text)
        if not len(grams):
            return 0.0, 0.0, None, None
        odds = self.base + np.add.reduceat(self.weights[grams], begins)
        clean = -np.logaddexp(0, odds)
        worst = int(np.argmax(odds))
        ends = [0, *(m.end() for m in SENTENCE_END.finditer(text.lower())), len(text)]
        return float(-np.expm1(clean.sum())), float(-np.expm1(clean[worst])), ends[numbers[worst]], ends[numbers[worst] + 1]


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    per_class: int = 2500,
    rounds: int = 50,
    support: float = SUPPORT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit sentence weights on a bounded sample of labelled documents (1 toxic, 0 clean).

    At most ``per_class`` whole documents of each label are used.  Without toxic examples every score is near 0.
    A lower ``support`` lets fewer documents teach an n-gram, which long texts
    need where few of them are labelled.
    """
    sample, _ = labelled_sample(docs, labels, label_col, per_class, id_col, text_col)
    parts = [(_sentences(text), label) for text, label in sample]
    parts = [(p, label) for p, label in parts if len(p[0])]
    if not any(label for _, label in parts):
        return ToxicityModel(np.zeros(1 << BITS), -30.0)
    sizes = np.array([len(p[0]) for p, _ in parts])
    first = np.cumsum(sizes) - sizes
    grams = np.concatenate([p[0] for p, _ in parts])
    begins = np.concatenate([p[1] + at for (p, _), at in zip(parts, first)])
    documents = np.cumsum([len(p[1]) for p, _ in parts]) - [len(p[1]) for p, _ in parts]
    toxic = np.array([label for _, label in parts]) == 1
    del sample, parts
    return _fit(grams, begins, documents, toxic, rounds, support)


def _fit(grams: np.ndarray, begins: np.ndarray, documents: np.ndarray, toxic: np.ndarray, rounds: int, support: float) -> ToxicityModel:
    """Adam steps on the likelihood of the documents' labels under noisy-or.

    Each step goes through the documents in blocks, so that only the n-grams of
    one block are held as weights, however many there are in all.
    """
    # Each block's first document.
    edges = np.unique(np.searchsorted(begins[documents], np.arange(0, len(grams), BLOCK_GRAMS)))
    edges = [*edges[edges < len(documents)], len(documents)]
    sentences = np.append(documents, len(begins))
    places = np.append(begins, len(grams))
    theta = np.zeros((1 << BITS) + 1)
    theta[-1] = -9.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    slope = np.empty(len(begins))
    for step in range(1, rounds + 1):
        gradient = np.zeros_like(theta)
        for first, end in zip(edges, edges[1:]):
            own = slice(sentences[first], sentences[end])
            block = grams[places[own.start] : places[own.stop]]
            odds = theta[-1] + np.add.reduceat(theta[block], begins[own] - places[own.start])
            chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            clean = np.add.reduceat(-np.logaddexp(0, odds), documents[first:end] - own.start)
            whole = np.maximum(-np.expm1(clean), 1e-9)
            push = np.where(toxic[first:end], -(1 - whole) / whole, 1.0)
            slope[own] = chance * np.repeat(push, np.diff(sentences[first : end + 1])) / len(documents)
            np.add.at(gradient, block, np.repeat(slope[own], np.diff(places[own.start : own.stop + 1])))
        gradient[-1] = slope.sum()
        gradient[:-1] += support / len(documents)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        np.maximum(theta[:-1], 0, out=theta[:-1])
    return ToxicityModel(theta[:-1], float(theta[-1]))


def toxicity(model: ToxicityModel, text: Column | str = "text") -> Column:
    """A struct of the document's ``score`` and its worst sentence: ``sentence_score, start, end``.

    Null and empty texts, and those with fewer than five letters and gaps in a
    row, score 0 and have no worst sentence.
    """

    @F.arrow_udf("score double, sentence_score double, start int, end int")
    def score(texts: pa.Array) -> pa.Array:
        found = list(zip(*(model.score(t.as_py()) for t in texts))) or [()] * 4
        kinds = [pa.float64(), pa.float64(), pa.int32(), pa.int32()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], ["score", "sentence_score", "start", "end"])

    return score(text)
