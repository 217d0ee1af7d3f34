"""Document quality by attention over passages.

A document is a bag of passages of which only some show whether it is worth
keeping. Every passage is encoded from its character patterns; a gated
attention layer, trained from document labels alone, decides how much each
passage counts, and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerlake.llm.texts import BLANK_SEPARATED, byte_table, packed, prefix_hash, span_hash, text_slices, words

PASSAGE_BYTES = 512

# Kinds of characters whose pairs describe a passage.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!", "?",
          "'\"()-", "|", "*#", "$%&", "<>{}[]=/\\_+~^`@"]
_KIND = np.full(256, len(_KINDS), dtype=np.int64)
for _i, _letters in enumerate(_KINDS):
    _KIND[[ord(c) for c in _letters]] = _i
_KIND[128:] = len(_KINDS) + 1
_PAIRS = (len(_KINDS) + 2) ** 2
#: Frequencies of kind pairs, share of words that repeat the word before, share of words seen before in the slice's passage, passage fill.
FEATURES = _PAIRS + 3

_WORD, _CODES = byte_table(BLANK_SEPARATED)


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the n + 1 offsets of the documents into the rows.

    Passages are consecutive blocks of ``PASSAGE_BYTES``; an empty document has one empty passage.
    """
    sizes = np.diff(offsets)
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    bounds = np.concatenate(([0], np.cumsum(passages)))
    n = int(bounds[-1])
    out = np.zeros((n, FEATURES), dtype=np.float32)
    if not len(data):
        return out, bounds
    at = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    passage = np.repeat(bounds[:-1], sizes) + at // PASSAGE_BYTES
    kind = _KIND[data]
    pair = kind[:-1] * (len(_KINDS) + 2) + kind[1:]
    same = passage[:-1] == passage[1:]
    counts = np.bincount(passage[:-1][same] * _PAIRS + pair[same], minlength=n * _PAIRS).reshape(n, _PAIRS)
    out[:, :_PAIRS] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    starts, ends, _ = words(data, offsets, _WORD)
    if len(starts):
        hashes, where = span_hash(prefix_hash(data, _CODES), starts, ends), passage[starts]
        held = np.maximum(np.bincount(where, minlength=n), 1)
        again = where[1:][(hashes[1:] == hashes[:-1]) & (where[1:] == where[:-1])]
        out[:, _PAIRS] = np.bincount(again, minlength=n) / held
        order = np.lexsort((hashes, where))
        h, w = hashes[order], where[order]
        out[:, _PAIRS + 1] = np.bincount(w[1:][(h[1:] == h[:-1]) & (w[1:] == w[:-1])], minlength=n) / held
    out[:, _PAIRS + 2] = np.bincount(passage, minlength=n) / PASSAGE_BYTES
    return out, bounds


@dataclass
class QualityModel:
    """Weights of the encoder, the gated attention and the document score."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, bounds[:-1]
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        signal, gate = np.tanh(encoded @ w["signal"]), 1 / (1 + np.exp(-encoded @ w["gate"]))
        raw = (signal * gate) @ w["attend"]
        lengths = np.diff(bounds)
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), lengths))
        weight /= np.repeat(np.add.reduceat(weight, starts), lengths)
        document = np.add.reduceat(encoded * weight[:, None], starts, axis=0)
        logit = np.clip(document @ w["score"] + w["score_bias"], -30, 30)
        return {"encoded": encoded, "signal": signal, "gate": gate, "weight": weight,
                "document": document, "score": 1 / (1 + np.exp(-logit))}

    def gradient(self, x: np.ndarray, bounds: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its derivative by each document's logit."""
        w, f, lengths = self.weights, self.forward(x, bounds), np.diff(bounds)
        d_document = np.repeat(error[:, None] * w["score"], lengths, axis=0)
        along = (f["encoded"] * d_document).sum(axis=1)
        mean = np.repeat(np.add.reduceat(along * f["weight"], bounds[:-1]), lengths)
        d_raw = f["weight"] * (along - mean)
        d_signal = d_raw[:, None] * w["attend"] * f["gate"] * (1 - f["signal"] ** 2)
        d_gate = d_raw[:, None] * w["attend"] * f["signal"] * f["gate"] * (1 - f["gate"])
        d_encoded = d_document * f["weight"][:, None] + d_signal @ w["signal"].T + d_gate @ w["gate"].T
        d_inner = d_encoded * (1 - f["encoded"] ** 2)
        return {"encode": x.T @ d_inner, "encode_bias": d_inner.sum(axis=0), "signal": f["encoded"].T @ d_signal,
                "gate": f["encoded"].T @ d_gate, "attend": (f["signal"] * f["gate"]).T @ d_raw,
                "score": f["document"].T @ error, "score_bias": error.sum(keepdims=True)}


def fit_quality(x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, epochs: int = 40, width: int = 24,
                step: float = 0.01, decay: float = 1e-4, seed: int = 3) -> QualityModel:
    """Train from document labels (0 or 1) with Adam; both classes weigh the same."""
    rng = np.random.default_rng(seed)
    start = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    model = QualityModel({"encode": start(x.shape[1], width), "encode_bias": np.zeros(width, np.float32),
                          "signal": start(width, width), "gate": start(width, width), "attend": start(width),
                          "score": start(width), "score_bias": np.zeros(1, np.float32)})
    if not len(labels):
        return model
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    lengths, t = np.diff(bounds), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for picked in np.array_split(order, max(1, len(order) // 64)):
            t += 1
            rows = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in picked])
            part = np.concatenate(([0], np.cumsum(lengths[picked])))
            error = (model.forward(x[rows], part)["score"] - labels[picked]) * balance[picked] / len(picked)
            for k, g in model.gradient(x[rows], part, error.astype(np.float32)).items():
                g = g + decay * model.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                model.weights[k] = (model.weights[k] - step * (first[k] / (1 - 0.9 ** t))
                                    / (np.sqrt(second[k] / (1 - 0.999 ** t)) + 1e-8)).astype(np.float32)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 4000,
                  max_text_bytes: int = 32_768) -> QualityModel:
    """Train on at most ``max_documents`` labelled documents, picked by a hash of their id.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1). Rows with a null id,
    text or quality and contradictory labels of one id teach nothing, nor do
    texts above ``max_text_bytes``; the two bounds limit what the driver
    receives. Without any usable label every document scores about 0.5.
    """
    clean = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("_low"), F.max("quality").alias("_high"))
             .where("_low = _high").select("doc_id", F.col("_low").cast("int").alias("label")))
    sample = clean.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    short = docs.where(F.octet_length("text") <= max_text_bytes).select("doc_id", "text")
    rows = (short.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
            .select("doc_id", "text", "label").toArrow().sort_by("doc_id").combine_chunks())
    if not rows.num_rows:
        return fit_quality(np.zeros((0, FEATURES), np.float32), np.zeros(1, np.int64), np.zeros(0))
    parts = [passage_features(*packed(part.column("text"))) for part in text_slices(iter(rows.to_batches()))]
    lengths = np.concatenate([np.diff(bounds) for _, bounds in parts])
    return fit_quality(np.concatenate([x for x, _ in parts]), np.concatenate(([0], np.cumsum(lengths))),
                       rows.column("label").to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score`` (0 to 1, higher is better) from every passage of the whole text.

    Null and empty texts count as one empty passage and so all get the same
    score. Rows are scored one by one, repeated rows alike. An input column
    named ``score`` is replaced.
    """
    docs = docs.drop("score")
    kept = docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            score = model.forward(*passage_features(*packed(part.column("text"))))["score"]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score.astype(np.float64))], names=[*kept, "score"])

    return docs.mapInArrow(scored, docs.limit(0).withColumn("score", F.lit(0.0)).schema)
