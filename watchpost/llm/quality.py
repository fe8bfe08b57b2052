"""Document quality from a linear-chain conditional random field over lines.

Every line gets features of its own and of its neighbours, and the field labels
it good or bad. A document's score is the mean chance of good lines, weighted
by length.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchpost.llm.storage import unused_name

# Bounds of the labelled sample that a model is fitted on.
MAX_TRAINING_DOCUMENTS = 4_000
MAX_TRAINING_CHARS = 20_000_000
MAX_TRAINING_LINES = 1_000_000
THRESHOLD = 0.7
# Bounds of what is worked on at a time: characters of texts, and entries of an array of lines.
BATCH_CHARS = 4_000_000
BATCH_ENTRIES = 1_000_000
# Longer documents are fitted in stretches of this many lines.
STRETCH_LINES = 1_000

_UPPER = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_MARKS = b"!\"#$%&*+/<=>?@[\\]^_`{|}~"
_STOPS = b".,;:'()-"


def line_features(line: str, seen: set[str]) -> tuple[float, ...]:
    """Features of one line; ``seen`` holds the earlier lines of its document."""
    data = line.encode()
    words, size = data.split(), max(1, len(data))
    n = max(1, len(words))
    share = lambda chars: (size - len(data.translate(None, chars))) / size if data else 0.0
    distinct = len(set(words))
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    again = line in seen
    seen.add(line)
    return (1.0, np.log1p(len(words)), distinct / n, repeated / n, share(_UPPER), share(_DIGITS),
            share(_MARKS), share(_STOPS), min(size / n, 30) / 10, float(again), float(not words),
            float(data[-1:] in (b".", b"!", b"?")), np.log(n / max(1, distinct)))


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row for each line, its neighbours' features beside its own, and line lengths."""
    lines, seen = (text or "").split("\n"), set()
    own = np.array([line_features(x, seen) for x in lines])
    pad = np.zeros((1, own.shape[1]))
    return (np.hstack([own, np.vstack([pad, own[:-1]]), np.vstack([own[1:], pad])]),
            np.array([len(x) + 1.0 for x in lines]))


@dataclass
class LineField:
    """Weights of the features, and of neighbours' labels: bad-good, good-bad, good-good."""
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray


def _padded(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences, longest first, as columns of one array, with the mask of their real entries."""
    sizes = np.array([len(p) for p in parts])
    inside = np.arange(sizes.max())[:, None] < sizes
    out = np.zeros(inside.shape)
    out.T[inside.T] = np.concatenate(parts)
    return out, inside


def _messages(emission: np.ndarray, inside: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of good at each line from the lines up to it, and from those after it."""
    bad_good, good_bad, good_good = pairs
    forward, back = emission.copy(), np.zeros_like(emission)
    going_on = inside.sum(axis=1)  # sequences that reach this line
    for t in range(1, len(emission)):
        r = forward[t - 1, :going_on[t]]
        forward[t, :going_on[t]] += np.logaddexp(r + good_good, bad_good) - np.logaddexp(r + good_bad, 0)
    for t in range(len(emission) - 2, -1, -1):
        s = (emission[t + 1] + back[t + 1])[:going_on[t + 1]]
        back[t, :going_on[t + 1]] = np.logaddexp(good_good + s, good_bad) - np.logaddexp(bad_good + s, 0)
    return forward, back


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def line_chances(field: LineField, features: list[np.ndarray]) -> list[np.ndarray]:
    """Chance of each line to be good, for a list of documents.

    Documents of similar length share an array, which holds at most
    `BATCH_ENTRIES` lines with padding, or one longer document.
    """
    order, chances, at = sorted(range(len(features)), key=lambda i: -len(features[i])), [None] * len(features), 0
    while at < len(order):
        some = order[at:at + max(1, BATCH_ENTRIES // len(features[order[at]]))]
        emission, inside = _padded([(features[i] - field.mean) / field.spread @ field.weights for i in some])
        forward, back = _messages(emission, inside, field.pairs)
        for column, i in enumerate(some):
            size = len(features[i])
            chances[i] = _sigmoid(forward[:size, column] + back[:size, column])
        at += len(some)
    return chances


def fit_field(features: list[np.ndarray], labels: np.ndarray, rounds: int = 150,
              rate: float = 0.05, decay: float = 1e-3) -> LineField:
    """Fit by gradient steps on the likelihood; a document's label holds for its lines."""
    stretches = [(f[at:at + STRETCH_LINES], y) for f, y in zip(features, labels) for at in range(0, len(f), STRETCH_LINES)]
    features, labels = zip(*sorted(stretches, key=lambda part: -len(part[0])))
    rows = np.concatenate(features)
    mean, spread = rows.mean(axis=0), rows.std(axis=0)
    constant = spread < 1e-9
    mean[constant], spread[constant] = 0, 1
    rows = (rows - mean) / spread
    sizes = np.array([len(f) for f in features])
    cuts = np.cumsum(sizes)[:-1]
    good = np.repeat(labels, sizes)
    pair_labels, pair_weight = np.repeat(labels, sizes - 1), np.repeat(1 / np.sqrt(sizes), sizes - 1)
    weight = np.repeat(1 / np.sqrt(sizes), sizes)  # long documents count less than their lines
    theta = np.zeros(rows.shape[1] + 3)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        emission, inside = _padded(np.split(rows @ theta[:-3], cuts))
        bad_good, good_bad, good_good = theta[-3:]
        forward, back = _messages(emission, inside, theta[-3:])
        missed = (good - _sigmoid((forward + back).T[inside.T])) * weight
        paired = inside[1:].T  # lines that have one before them
        r, s = forward[:-1].T[paired], (emission + back)[1:].T[paired]
        odds = np.stack([bad_good + s, good_bad + r, good_good + r + s, np.zeros_like(r)])
        chance = np.exp(odds - np.logaddexp.reduce(odds, axis=0))
        pairs = [((seen - c) * pair_weight).sum() for seen, c in zip((0, 0, pair_labels), chance)]
        grad = np.append(missed @ rows, pairs) / weight.sum() - decay * theta
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        theta += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LineField(mean, spread, theta[:-3], theta[-3:])


def fit_on_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  max_documents: int = MAX_TRAINING_DOCUMENTS,
                  max_chars: int = MAX_TRAINING_CHARS, max_lines: int = MAX_TRAINING_LINES) -> LineField | None:
    """Fit a field on labelled documents, chosen by a hash of their ids.

    At most ``max_documents`` are read, and of these as many as hold
    ``max_chars`` characters and ``max_lines`` lines. Rows without a label are
    left out. Without any labelled document there is no model.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_documents))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id")
    features, marks, chars, lines = [], [], 0, 0
    for row in rows.toLocalIterator():
        text = row.text or ""
        chars, lines = chars + len(text), lines + text.count("\n") + 1
        if features and (chars > max_chars or lines > max_lines):
            break
        features.append(document_features(text)[0])
        marks.append(float(row.label))
    return fit_field(features, np.array(marks)) if features else None


def _slices(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in order, in lists of at most `BATCH_CHARS` characters or one longer text."""
    some, chars = [], 0
    for text in texts:
        size = len(text or "") + 1
        if some and chars + size > BATCH_CHARS:
            yield some
            some, chars = [], 0
        some.append(text)
        chars += size
    if some:
        yield some


def quality_of(text: Column, field: LineField | None) -> Column:
    """Struct of ``score`` (0 to 1) and ``bad_lines`` (their places, from 0) for a text.

    Null counts as an empty text, which is one empty line. Without a model every
    score is 1 and no line is bad.
    """
    @F.pandas_udf("score double, bad_lines array<int>")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            found = []
            for some in _slices(texts):
                if field is None:
                    found += [(1.0, [])] * len(some)
                    continue
                features, sizes = zip(*map(document_features, some))
                found += [(float(np.average(p, weights=n)), np.flatnonzero(p < 0.5).tolist())
                          for p, n in zip(line_chances(field, features), sizes)]
            yield pd.DataFrame(found, columns=["score", "bad_lines"])

    return score(text)


def drop_low_quality(docs: DataFrame, field: LineField | None, text_col: str = "text",
                     threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    out = unused_name(docs, "quality")
    return docs.withColumn(out, quality_of(F.col(text_col), field)) \
        .where(F.col(out)["score"] >= threshold).drop(out)
