"""Which languages a document is written in, and in which proportions.

Each language is a distribution over hashed letter trigrams, counted over all
labelled documents.  A document is taken as a mixture: expectation-maximisation
finds the proportions under which its trigrams are likeliest.  A further
language is only admitted if the likelihood rises by more than its penalty, so
stray foreign words don't make a document multilingual.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.text import gram_hashes, letter_stream

BITS = 16
GRAM = 3
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages and, for each trigram hash, its probability in each of them."""

    languages: list[str]
    chances: np.ndarray
    penalty: float = 0.02

    def mixture(self, text: str | None) -> tuple[list[str], list[float], float]:
        """Languages of ``text``, likeliest first, their proportions, and the first one's score.

        The score is the first language's proportion if every learned language
        were admitted.  Without letters, or without learned languages, the
        text's language is ``und`` with score 0.
        """
        grams = gram_hashes(letter_stream(text or "")[0], GRAM, BITS)
        if not len(grams) or not self.languages:
            return [UNKNOWN], [1.0], 0.0
        distinct, counts = np.unique(grams, return_counts=True)
        chances = self.chances[distinct]
        everything = list(range(len(self.languages)))
        shares, most = self._fit(chances, counts, everything)
        alone = counts @ np.log(chances)
        chosen = [int(np.argmax(alone))]
        proportions, reached = np.ones(1), float(alone[chosen[0]])
        # Trigrams overlap, so each letter is counted GRAM times.
        cost = GRAM * (0.5 * np.log(len(grams)) + self.penalty * len(grams))
        for language in np.argsort(-shares, kind="stable"):
            if most - reached <= cost:
                break
            if language in chosen:
                continue
            wider, better = self._fit(chances, counts, [*chosen, int(language)])
            if better - reached > cost:
                chosen, proportions, reached = [*chosen, int(language)], wider, better
        order = np.argsort(-proportions, kind="stable")
        first = chosen[order[0]]
        return [self.languages[chosen[i]] for i in order], [float(proportions[i]) for i in order], float(min(1.0, shares[first]))

    def _fit(self, chances: np.ndarray, counts: np.ndarray, among: list[int]) -> tuple[np.ndarray, float]:
        """Expectation-maximisation over the proportions of some languages."""
        own = np.ascontiguousarray(chances[:, among])
        total = counts.sum()
        shares = np.full(len(among), 1 / len(among))
        for _ in range(30):
            update = shares * ((counts / (own @ shares)) @ own) / total
            settled = np.abs(update - shares).max() < 1e-3
            shares = update
            if settled:
                break
        return shares, float(counts @ np.log(own @ shares))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.1) -> LanguageModel:
    """Count letter trigrams by language over all rows with a text and a language.

    Only the counts leave the tasks: at most 65,536 numbers for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams = gram_hashes(letter_stream(text)[0], GRAM, BITS)
                total = seen.setdefault(lang, np.zeros(1 << BITS, dtype=np.int64))
                np.add.at(total, grams, 1)
        for lang, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["lang", "gram", "n"])

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counts = labelled.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((1 << BITS, len(languages)), smoothing)
    table[counts["gram"].to_numpy(), np.searchsorted(languages, counts["lang"].to_numpy())] += counts["n"].to_numpy()
    return LanguageModel(languages, table / table.sum(axis=0, keepdims=True))


def has_letters(text: Column | str = "text") -> Column:
    """Whether a text has any letter to tell its language by.  A null text has none."""

    @F.arrow_udf("boolean")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([len(letter_stream(t.as_py() or "")[0]) > 0 for t in texts], pa.bool_())

    return search(text)


def identify(model: LanguageModel, text: Column | str = "text") -> Column:
    """A struct of ``lang_pred``, its ``score``, and all ``languages`` with their ``shares``."""

    @F.arrow_udf("lang_pred string, score double, languages array<string>, shares array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.mixture(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [
                pa.array([f[0][0] for f in found], pa.string()),
                pa.array([f[2] for f in found], pa.float64()),
                pa.array([f[0] for f in found], pa.list_(pa.string())),
                pa.array([f[1] for f in found], pa.list_(pa.float64())),
            ],
            ["lang_pred", "score", "languages", "shares"],
        )

    return predict(text)
