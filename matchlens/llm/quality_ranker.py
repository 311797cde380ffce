"""Score texts for quality by pairwise ranking.

Every pair of a good and a bad document is a preference.  The Bradley-Terry model gives each
document a score linear in its features, and the probability of a preference is the logistic
function of the difference of the scores.  Scores are then placed so that the share of the
labelled documents that is bad falls under the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Byte classes whose shares are features, then features of words and lines.
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*@^~", b"|<>{}[]=_\\/+", b"!?", b".,;:'\"()-", b" \t",
                b"\r\n"]
N_FEATURES = len(BYTE_CLASSES) + 6
CLASS_OF = np.zeros((256, len(BYTE_CLASSES)))
for k, members in enumerate(BYTE_CLASSES):
    CLASS_OF[list(members), k] = 1


def features(text: str | None) -> np.ndarray:
    """What a text's score depends on; zeros for a null or blank one."""
    words = text.split() if text else []
    if not words:
        return np.zeros(N_FEATURES)
    raw = np.frombuffer(text.encode(), np.uint8)
    n, lines = len(words), text.split("\n")
    repeats = sum(map(eq, words, words[1:])) / n
    distinct = len(set(words)) / n
    return np.concatenate([
        np.bincount(raw, minlength=256) @ CLASS_OF / len(raw),
        [repeats, distinct, distinct * np.log1p(n) / 10, min(len(raw) / n, 40) / 10, np.log1p(n) / 10,
         1 - len(set(lines)) / len(lines)]])


@dataclass
class Ranker:
    """A fitted model: the score of a text is ``logistic(shift + slope * weights . features)``."""

    weights: np.ndarray
    slope: float
    shift: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.shift + self.slope * (rows @ self.weights), -500, 500)))


def _descend(gradient, start: np.ndarray, steps: int = 100) -> np.ndarray:
    """Newton's method for a convex loss; ``gradient`` returns the gradient and the Hessian."""
    for _ in range(steps):
        g, h = gradient(start)
        move = np.linalg.solve(h, g)
        start = start - move / max(1.0, np.abs(move).max())
        if np.abs(move).max() < 1e-8:
            break
    return start


def fit(rows: np.ndarray, good: np.ndarray, threshold: float, pairs: int = 100_000, ridge: float = 1e-3) -> Ranker:
    """Learn from feature rows and their labels; without both labels every text scores 0.5."""
    if good.all() or not good.any():
        return Ranker(np.zeros(N_FEATURES), 0.0, 0.0)
    spread = rows.std(0)
    scale = np.where(spread > 1e-9, 1 / np.maximum(spread, 1e-9), 0)
    scaled, rng = rows * scale, np.random.default_rng(0)
    better, worse = (rng.choice(np.flatnonzero(x), pairs) for x in (good, ~good))
    difference = scaled[better] - scaled[worse]

    def preference(w):
        p = 1 / (1 + np.exp(difference @ w))
        return (ridge * w - difference.T @ p / pairs,
                ridge * np.eye(len(w)) + (difference * (p * (1 - p))[:, None]).T @ difference / pairs)

    weights = _descend(preference, np.zeros(N_FEATURES))
    raw = scaled @ weights
    cut = np.quantile(raw, 1 - good.mean())
    offset = np.log(threshold / (1 - threshold))

    def calibration(s):
        p = 1 / (1 + np.exp(-np.clip(offset + s[0] * (raw - cut), -500, 500)))
        return (np.array([ridge * s[0] + ((p - good) * (raw - cut)).mean()]),
                np.array([[ridge + (p * (1 - p) * (raw - cut) ** 2).mean()]]))

    slope = max(1e-3, float(_descend(calibration, np.zeros(1))[0]))
    return Ranker(weights * scale, slope, float(offset - slope * cut))


def train(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_rows: int = 20_000) -> Ranker:
    """Learn from up to ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without either are ignored.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
              .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["quality"] == 1, "row": [features(t) for t in batch["text"]]})

    # At most max_rows labels, and as many rows of features on the driver.
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
             .mapInPandas(measure, "good boolean, row array<double>").limit(max_rows).toPandas())
    rows = np.array(found["row"].tolist()).reshape(-1, N_FEATURES)
    return fit(rows, found["good"].to_numpy(bool), threshold)


def score_quality(docs: DataFrame, ranker: Ranker, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from ``threshold`` on) to every document.

    Only the text counts.  Null and blank texts get the score of a text without features.
    Repeated rows stay; input columns named like a result column are replaced.
    """
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            rows = np.array([features(t) for t in batch]).reshape(-1, N_FEATURES)
            yield pd.Series(ranker.score(rows))

    return (docs.select(*[c for c in docs.columns if c not in ("score", "predicted")], score("text").alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0)))
