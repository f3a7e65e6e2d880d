"""Text quality from compressibility.

Text of one kind compresses better after text of its own kind.  Two zstandard
dictionaries hold passages labelled good and bad; a text is compressed with
each of them, and the difference of the sizes, by byte of text, becomes a
probability through a calibration on other labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.text import labelled_sample

# Texts are compressed in blocks, so that the dictionary counts in all parts of a long one.
BLOCK_BYTES = 4096


@dataclass
class QualityModel:
    """Passages of good and of bad text, and the calibration of their size difference."""

    good: bytes = b""
    bad: bytes = b""
    slope: float = 0.0
    offset: float = 0.0
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_compressors": []}

    def difference(self, text: str | None) -> float:
        """Compressed size after bad passages less that after good ones, by byte of text."""
        if not self._compressors:
            for passages in (self.bad, self.good):
                dictionary = zstandard.ZstdCompressionDict(passages, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                dictionary.precompute_compress(level=3)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        data = (text or "").encode("utf-8", "surrogatepass")
        if not data or not self.good or not self.bad:
            return 0.0
        bad, good = (sum(len(c.compress(data[i : i + BLOCK_BYTES])) for i in range(0, len(data), BLOCK_BYTES)) for c in self._compressors)
        return (bad - good) / len(data)

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that ``text`` is good; an empty text counts as no evidence."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -30, 30))))


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    per_class: int = 2400,
    passages: int = 1000,
    passage_chars: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model on a bounded sample of labelled texts (1 good, 0 bad).

    At most ``per_class`` texts of each label are used: ``passages`` of them,
    or half if there are fewer, give up to ``passage_chars`` characters each,
    from all parts of the text, to the dictionaries, and the others calibrate
    the score.  The classes weigh as
    much as they have labelled rows.  With a single class the score is constant.
    """
    sample, sizes = labelled_sample(docs, labels, label_col, per_class, id_col, text_col)
    by_class = {label: [t for t, own in sample if own == label] for label in (0, 1)}
    total = sum(sizes.values())
    if not by_class[0] or not by_class[1]:
        good = (sizes.get(1, 0) + 1) / (total + 2)
        return QualityModel(offset=float(np.log(good / (1 - good))))
    taken = {label: min(passages, max(1, len(texts) // 2)) for label, texts in by_class.items()}
    good, bad = ("\n".join(_spread(t, passage_chars) for t in by_class[k][: taken[k]]).encode("utf-8", "surrogatepass") for k in (1, 0))
    model = QualityModel(good, bad)
    rest = {label: texts[taken[label] :] or texts for label, texts in by_class.items()}
    x = np.array([model.difference(t) for label in (0, 1) for t in rest[label]])
    y = np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])
    weight = np.where(y == 1, sizes[1] / len(rest[1]), sizes[0] / len(rest[0])) / total
    model.slope, model.offset = _calibrate(x, y, weight)
    return model


def _spread(text: str, chars: int, parts: int = 4) -> str:
    """``chars`` characters of a text in ``parts`` pieces, from its beginning to its end."""
    if len(text) <= chars:
        return text
    size = max(1, chars // parts)
    starts = [(len(text) - size) * i // (parts - 1) for i in range(parts)]
    return "\n".join(text[at : at + size] for at in starts)


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic curve, by damped Newton steps."""
    scale = x.std() or 1.0
    design = np.column_stack([x / scale, np.ones_like(x)])
    ridge = np.diag([1e-4, 1e-6])
    loss = lambda w: weight @ np.logaddexp(0, np.where(y == 1, -1, 1) * (design @ w)) + w @ ridge @ w / 2
    w = np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (weight * (p - y)) + ridge @ w
        step = np.linalg.solve((design.T * (weight * p * (1 - p))) @ design + ridge, gradient)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-6:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def quality(model: QualityModel, text: Column | str = "text") -> Column:
    """The probability that a text is good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
