"""A quality classifier for texts: logistic regression over hashed word n-grams.

A text is cut into runs of letters and digits and runs of other signs; a run equal to the one before it becomes a
sign for repetition. Single runs and pairs of neighbours are hashed to DIMENSIONS weights. Each feature counts once, and a
text's features are scaled to unit length, so a text's length doesn't decide its score. Training makes
follow-the-regularised-leader updates, one labelled text after another, which leave most weights at zero. A score is a
sparse dot product.

The classifier is trained on at most `max_rows` labelled texts, those with the smallest hashes of their identifier. Scoring
covers every text.

Nulls, ties and odd rows: a null text counts as empty and gets the score of the bias alone. A label that is null or has no text
is not used. Without any labelled text, every score is 0.5. An empty table gives an empty result, and further columns may have any name.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from reelsync.llm.text import each_utf8, give_back, make_room, utf8

DIMENSIONS = 1 << 18
RUNS = regex.compile(r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+")
AGAIN = np.uint32(xxh32_intdigest(b"again"))
#: Words that a task remembers; beyond that it starts afresh.
REMEMBERED = 300_000


class _Runs(dict):
    """The hashes, 4 bytes each, of the runs in each word that a task has met."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = b"".join([xxh32_intdigest(run).to_bytes(4, "little") for run in RUNS.findall(word.decode())])
        return found


def features(text: bytes, known: dict[bytes, bytes]) -> np.ndarray:
    """The places, sorted and each once, of a text's single runs and pairs."""
    runs = np.frombuffer(b"".join([known[word] for word in text.split()]), "<u4").copy()
    if not len(runs):
        return np.zeros(0, np.int32)
    again = np.flatnonzero(runs[1:] == runs[:-1]) + 1
    runs[again] = AGAIN
    pairs = (runs[:-1] * np.uint32(0x9E3779B1)) ^ (runs[1:] * np.uint32(0x85EBCA77))
    places = np.concatenate([runs, pairs ^ (pairs >> np.uint32(15))]) % np.uint32(DIMENSIONS)
    return np.unique(places).astype(np.int32)


def train(rows: list[tuple[np.ndarray, int]], epochs: int = 4, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.1, l2: float = 0.0) -> np.ndarray:
    """Weights, the bias last, from (features, label) by follow-the-regularised-leader updates."""
    z, n, weights = (np.zeros(DIMENSIONS + 1) for _ in range(3))

    def weigh(places: np.ndarray) -> np.ndarray:
        lead = z[places]
        return np.where(np.abs(lead) <= l1, 0.0, -(lead - np.sign(lead) * l1) / ((beta + np.sqrt(n[places])) / alpha + l2))

    for _ in range(epochs):
        for own, label in rows:
            places, values = np.append(own, DIMENSIONS), np.append(np.full(len(own), max(1, len(own)) ** -0.5), 1.0)
            now = weigh(places)
            slope = (1 / (1 + np.exp(-(now @ values))) - label) * values
            z[places] += slope - (np.sqrt(n[places] + slope**2) - np.sqrt(n[places])) / alpha * now
            n[places] += slope**2
    every = np.arange(DIMENSIONS + 1)
    weights[:] = weigh(every)
    return weights


def fit(docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int = 6000, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Weights learnt from the labelled documents, at most `max_rows` of them."""
    hashed = F.xxhash64("id")
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    some = known.orderBy(hashed, "id", "label").limit(max_rows)

    def places(texts: pa.Array) -> pa.Array:
        make_room()
        runs = _Runs()
        return pa.array([features(text, runs).tobytes() for text in utf8(texts)], pa.binary())

    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    rows = texts.join(F.broadcast(some), "id").select("id", "label", F.arrow_udf(places, "binary")("text").alias("places"))
    found = rows.limit(max_rows).collect()  # repeated identifiers could make more rows
    found.sort(key=lambda row: (xxh32_intdigest(str(row["id"])), row["places"], row["label"]))
    return train([(np.frombuffer(row["places"], np.int32), row["label"]) for row in found])


def score(text: Column, weights: np.ndarray) -> Column:
    """How likely each text has the label 1."""
    shared, known = weights.astype(np.float32), _Runs()  # no attribute of the function: such a cycle would outlive its task

    def scores(texts: pa.Array) -> pa.Array:
        make_room()
        found = []
        for data in each_utf8(texts):
            own = features(data, known)
            found.append(float(shared[own].sum(dtype=np.float64)) * max(1, len(own)) ** -0.5 + float(shared[-1]))
        give_back()
        return pa.array(1 / (1 + np.exp(-np.array(found, np.float64))), pa.float64())

    return F.arrow_udf(scores, "double")(text)
