"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the bytes of a fixed-length window; the
strongest response of each filter over the window feeds a softmax. The network
is trained in numpy on windows of labelled texts and then reads every whole
text window by window. A text's language has the highest mean log-probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.byte_hashes import joined
from postlens.llm.expressions import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# Labelled texts to train on for each language, about; one window is taken of each.
TEXTS_PER_LANGUAGE = 1000
EPOCHS = 12
UNKNOWN = "und"
# Also finds fractions and raised digits, which are no letters.
LETTER_LIKE = re.compile(r"[^\W\d_]")
BLOCK = 1 << 12


def has_letter(text: str) -> bool:
    return any(x.group().isalpha() for x in LETTER_LIKE.finditer(text))


def _folded(text: np.ndarray) -> np.ndarray:
    """Bytes with A to Z, and the accented capitals of Western European languages, in lower case."""
    low = np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint8)
    capital = (low[1:] >= 0x80) & (low[1:] <= 0x9E) & (low[:-1] == 0xC3)
    low[1:][capital] += 32
    return low


class ByteNetwork:
    """One table per filter position: the response to a byte there."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = random.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01) -> ByteNetwork:
        """Adam on the cross entropy, in batches of 64 windows."""
        random = np.random.default_rng(11)
        weights = [*self.tables, self.out]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(epochs):
            for batch in np.array_split(random.permutation(len(windows)), max(1, len(windows) // 64)):
                step += 1
                x, hidden, peaks = windows[batch], [], []
                for table, width in zip(self.tables, WIDTHS, strict=True):
                    span = WINDOW - width + 1
                    response = sum(table[j][x[:, j : j + span]] for j in range(width))
                    peaks.append(response.argmax(1))
                    hidden.append(response.max(1))
                features = np.hstack([*hidden, np.ones((len(x), 1), np.float32)])
                error = _softmax(features @ self.out)
                error[np.arange(len(x)), labels[batch]] -= 1
                error /= len(x)
                back = (error @ self.out.T)[:, :-1].reshape(len(x), len(WIDTHS), FILTERS)
                gradients = []
                for k, (table, width) in enumerate(zip(self.tables, WIDTHS, strict=True)):
                    gradient = np.zeros_like(table)
                    for j in range(width):
                        seen = np.take_along_axis(x, peaks[k] + j, 1)
                        np.add.at(gradient[j], (seen, np.arange(FILTERS)), back[:, k])
                    gradients.append(gradient)
                gradients.append(features.T @ error)
                for weight, gradient, (m, v) in zip(weights, gradients, moments, strict=True):
                    m += 0.1 * (gradient - m)
                    v += 0.001 * (gradient * gradient - v)
                    weight -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def compiled(self) -> list[list[tuple[int, np.ndarray]]]:
        """Per width, responses to pairs of bytes, which halves the lookups."""
        out = []
        for table, width in zip(self.tables, WIDTHS, strict=True):
            pairs = [
                (j, (table[j][:, None] + table[j + 1][None]).reshape(65536, FILTERS)) for j in range(0, width - 1, 2)
            ]
            out.append(pairs + ([(width - 1, table[width - 1])] if width % 2 else []))
        return out

    def log_probabilities(self, windows: np.ndarray, compiled: list) -> np.ndarray:
        """One row per window."""
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        features = [np.ones((len(windows), 1), np.float32)]
        for lookups, width in zip(reversed(compiled), reversed(WIDTHS), strict=True):
            span = WINDOW - width + 1
            response = None
            for j, table in lookups:
                part = table[(pairs if len(table) > 256 else windows)[:, j : j + span]]
                response = part if response is None else np.add(response, part, out=response)
            features.insert(0, response.max(1))
        return np.log(_softmax(np.hstack(features) @ self.out) + 1e-9)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def _windows(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in zero-padded windows, and the text that each window belongs to."""
    counts = -(-np.diff(bounds) // WINDOW)
    first = np.cumsum(counts) - counts
    padded = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    padded[np.arange(len(text)) + np.repeat(first * WINDOW - bounds[:-1], np.diff(bounds))] = text
    return padded.reshape(-1, WINDOW), np.repeat(np.arange(len(counts)), counts)


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork:
    """Fit a network to about ``texts_per_language`` windows for each value of ``lang``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. The sample is chosen by
    a hash of the id, so it does not depend on the layout of the data.
    """
    known = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "lang", "text")
    shares = {r["lang"]: min(1.0, texts_per_language / r["count"]) for r in known.groupBy("lang").count().collect()}
    share = F.coalesce(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")], F.lit(0.0)) if shares else F.lit(0.0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    at = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    rows = known.filter(draw < share * 1_000_003).select(
        "doc_id", "lang", F.col("text").substr(at.cast("int"), F.lit(WINDOW)).alias("text")
    )
    sample = rows.toPandas().sort_values(["doc_id", "text"])
    network = ByteNetwork(sorted(shares) or [UNKNOWN])
    windows = np.zeros((len(sample), WINDOW), np.uint8)
    random = np.random.default_rng(3)
    for row, text in zip(windows, sample.text, strict=True):
        data = _folded(np.frombuffer(text.encode(), np.uint8))[:WINDOW]
        # Half of the windows are cut short, as short texts are to be told apart too.
        data = data[: random.integers(4, WINDOW)] if random.random() < 0.5 else data
        row[: len(data)] = data
    labels = np.searchsorted(network.languages, sample.lang.to_numpy(str)) if len(sample) else np.zeros(0, int)
    return network.fit(windows, labels) if len(sample) else network


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for each row, from its whole text alone.

    A null text or one without a letter gets ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = network.compiled()
        for batch in batches:
            text, bounds = joined(batch.column("text"))
            count = len(bounds) - 1
            windows, owner = _windows(_folded(text), bounds)
            totals = np.zeros((count, len(network.languages)))
            for at in range(0, len(windows), BLOCK // 16):
                part = slice(at, at + BLOCK // 16)
                np.add.at(totals, owner[part], network.log_probabilities(windows[part], compiled))
            means = _softmax(totals / np.maximum(np.bincount(owner, minlength=count), 1)[:, None])
            best = means.argmax(1)
            known = np.array([x is not None and has_letter(x) for x in batch.column("text").to_pylist()], bool)
            names = np.where(known, np.array(network.languages)[best], UNKNOWN)
            scores = np.where(known, means[np.arange(count), best], 0.0)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(names.tolist(), pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of the id, that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a network trained on the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    network = train(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs, network).withColumn("held_out", held_out(F.col("doc_id")))
