"""Document quality by co-training a text-content and a page-metadata classifier.

The content view sees which byte pairs a text is made of and how much of it
repeats.  The metadata view sees what is recorded about the document (source,
language) and its layout (length, lines, shares of capitals, digits and marks).
Both are logistic models.  In each round, each view labels the unlabelled
rows that it is surest of, and the other learns from them.  Each view is then
calibrated on labelled rows kept out of training, and the calibrated log odds
are averaged, weighted by how well the view did there.

Models are fitted on a bounded sample (``LABELLED_ROWS``,
``UNLABELLED_ROWS``); every document is scored.  Null and empty texts get
the features of an empty text, null source or language counts as its own value.
Without labels of both kinds nothing can be learned, and that raises an error.
"""

from __future__ import annotations

import dataclasses
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsentinel.llm.text_chunks import text_slices

# Bounds of the sample that models are fitted on.
LABELLED_ROWS = 4_000
UNLABELLED_ROWS = 4_000
CONTENT_WIDTH = 1_024
NAME_SLOTS = 32
ROUNDS = 3
# Share of the unlabelled rows that a view labels for the other in a round, per class.
CONFIDENT_SHARE = 0.05
# Documents whose probability of good quality is below this are rejected.
MIN_SCORE = 0.5

_CLASSES = np.full(256, 4)  # 0 blank, 1 capital, 2 digit, 3 mark, 4 other
_CLASSES[[9, 10, 11, 12, 13, 32]] = 0
_CLASSES[65:91] = 1
_CLASSES[48:58] = 2
_CLASSES[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 3


def content_features(texts: list[bytes]) -> np.ndarray:
    """Square roots of byte-pair shares, hashed, and the shares of distinct words and lines."""
    out = np.zeros((len(texts), CONTENT_WIDTH + 2), np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer(text, np.uint8).astype(np.uint32)
        if len(data) > 1:
            pairs = ((data[:-1] * 256 + data[1:]) * np.uint32(2654435761)) >> np.uint32(22)
            out[row, :CONTENT_WIDTH] = np.sqrt(np.bincount(pairs, minlength=CONTENT_WIDTH) / len(pairs))
        words, lines = text.split(), text.split(b"\n")
        out[row, CONTENT_WIDTH] = len(set(words)) / max(len(words), 1) ** 0.9
        out[row, CONTENT_WIDTH + 1] = len(set(lines)) / len(lines)
    return out


def metadata_features(texts: list[bytes], sources: list[str | None], langs: list[str | None]) -> np.ndarray:
    """Hashed source and language, and measures of layout."""
    out = np.zeros((len(texts), 2 * NAME_SLOTS + 7), np.float32)
    for row, (text, source, lang) in enumerate(zip(texts, sources, langs)):
        out[row, zlib.crc32(repr(source).encode()) % NAME_SLOTS] = 1
        out[row, NAME_SLOTS + zlib.crc32(repr(lang).encode()) % NAME_SLOTS] = 1
        shares = np.bincount(_CLASSES[np.frombuffer(text, np.uint8)], minlength=5) / max(len(text), 1)
        lines = text.count(b"\n") + 1
        out[row, 2 * NAME_SLOTS:] = [np.log1p(len(text)) / 10, np.log1p(lines) / 5,
                                     np.log1p(len(text) / lines) / 10, *np.sqrt(shares[:4])]
    return out


@dataclasses.dataclass
class Logistic:
    """A logistic model on standardised features, with a calibration of its log odds."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    trust: float = 1.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        raw = ((features - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]
        return self.slope * raw + self.shift


def _descend(features: np.ndarray, labels: np.ndarray, ridge: float, steps: int) -> np.ndarray:
    """Weights, the last one the constant, by accelerated gradient descent with balanced classes."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    share = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6)) / len(labels)
    rate = 1 / (0.25 * np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2 + ridge)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slope = x.T @ (share * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - labels)) + ridge * ahead
        new = ahead - rate * slope
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return weights


def fit(features: np.ndarray, labels: np.ndarray) -> Logistic:
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    return Logistic(mean, scale, _descend((features - mean) / scale, labels, 1e-2, 200))


def calibrate(model: Logistic, features: np.ndarray, labels: np.ndarray) -> None:
    """Fit slope and shift of the log odds on rows apart from training; trust follows the remaining loss."""
    odds = model.log_odds(features)
    spread = odds.std() + 1e-6
    slope, shift = _descend((odds / spread)[:, None], labels, 1e-3, 300)
    model.slope, model.shift = float(slope / spread), float(shift)
    chance = np.clip(1 / (1 + np.exp(-np.clip(model.log_odds(features), -30, 30))), 1e-6, 1 - 1e-6)
    model.trust = 1 / (1e-2 + float(-np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))))


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray) -> tuple[Logistic, Logistic]:
    """Two calibrated models from two views of the same rows; ``labels`` is 1, 0 or, if unknown, -1."""
    known = np.flatnonzero(labels >= 0)
    if len(np.unique(labels[known])) < 2:
        raise ValueError("labelled documents of good and of bad quality are needed")
    kept_out = known[::4]  # rows come in hash order
    train = [{i: int(labels[i]) for i in np.setdiff1d(known, kept_out)} for _ in views]
    pool = np.flatnonzero(labels < 0)
    models = []
    for left in range(ROUNDS, -1, -1):
        models = [fit(v[list(rows)], np.array(list(rows.values()))) for v, rows in zip(views, train)]
        if not left:
            break
        for view, model, other in zip(views, models, reversed(train)):
            fresh = np.array([i for i in pool if i not in other], int)
            if not len(fresh):
                continue
            odds, most = model.log_odds(view[fresh]), int(np.ceil(CONFIDENT_SHARE * len(pool)))
            order = np.argsort(odds, kind="stable")
            other.update({int(fresh[i]): 0 for i in order[:most] if odds[i] < -2})
            other.update({int(fresh[i]): 1 for i in order[-most:] if odds[i] > 2})
    for view, model in zip(views, models):
        calibrate(model, view[kept_out], labels[kept_out])
    return models[0], models[1]


def learn(docs: DataFrame, labels: DataFrame) -> tuple[Logistic, Logistic]:
    """The two models from ``docs`` (doc_id, text, source, lang) and ``labels`` (doc_id, quality)."""
    by_hash = F.xxhash64("doc_id"), F.col("doc_id")
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")))
    marked = known.join(docs.select("doc_id").distinct(), "doc_id").orderBy(*by_hash).limit(LABELLED_ROWS)
    others = (docs.select("doc_id").join(known, "doc_id", "left_anti").where(F.col("doc_id").isNotNull())
              .orderBy(*by_hash).limit(UNLABELLED_ROWS).distinct())
    chosen = marked.unionByName(others.withColumn("label", F.lit(-1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, metadata = _views(batch, batch.column("text").cast(pa.large_string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([r.tobytes() for r in content], pa.binary()),
                 pa.array([r.tobytes() for r in metadata], pa.binary())],
                names=["doc_id", "label", "content", "metadata"])

    rows = (docs.select(F.col("doc_id").cast("long"), "text", "source", "lang").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(run, "doc_id long, label int, content binary, metadata binary")
            # One row per id, however often the table repeats it.
            .groupBy("doc_id").agg(F.min(F.struct("content", "metadata", "label")).alias("row"))
            .select("doc_id", "row.*").toArrow().to_pylist())
    rows.sort(key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["doc_id"], r["content"]))
    views = tuple(np.stack([np.frombuffer(r[v], np.float32) for r in rows]) if rows else np.empty((0, 1))
                  for v in ("content", "metadata"))
    return co_train(views, np.array([r["label"] for r in rows], int))


def _views(batch: pa.RecordBatch, texts: pa.Array, row: int = 0) -> tuple[np.ndarray, np.ndarray]:
    data = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    sources, langs = (batch.column(c).slice(row, len(texts)).to_pylist() for c in ("source", "lang"))
    return content_features(data), metadata_features(data, sources, langs)


def score(docs: DataFrame, models: tuple[Logistic, Logistic]) -> DataFrame:
    """``docs`` plus the chance of good quality by each view and both: ``content_score``, ``metadata_score``, ``score``."""
    added = ["content_score", "metadata_score", "score"]
    kept = [c for c in docs.columns if c not in added]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(c, T.DoubleType()) for c in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trust = np.array([m.trust for m in models])
        for batch in batches:
            for row, texts in text_slices(batch.column("text")):
                odds = np.stack([m.log_odds(v) for m, v in zip(models, _views(batch, texts, row))])
                odds = np.vstack([odds, trust @ odds / trust.sum()])
                chances = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(row, len(texts)) for i in range(len(kept))]
                    + [pa.array(c, pa.float64()) for c in chances], names=[*kept, *added])

    return docs.select(*kept).mapInArrow(run, schema)
