"""Languages of a document as a mixture.

Every language is a distribution over letter trigrams, learned from labelled
documents. A document is read as a mixture of languages:
expectation-maximisation estimates the proportions that explain its trigrams
best, and a penalised likelihood decides how many languages it really holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enerlake.llm.texts import packed, text_slices

#: Trigrams are hashed to this many cells; a model holds this many numbers per language.
CELLS = 4096

# Letters keep their (lower-cased) byte; everything else is one separator.
_LETTER = np.full(256, 32, dtype=np.uint32)
_LETTER[128:] = np.arange(128, 256)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)


def trigram_cells(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash cell of every trigram with at least two letters in a row."""
    code = _LETTER[data]
    if len(code) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    a, b, c = code[:-2], code[1:-1], code[2:]
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = (b != 32) & ((a != 32) | (c != 32)) & (doc[:-2] == doc[2:])
    cells = ((a[keep] * np.uint32(65_599) + b[keep]) * np.uint32(65_599) + c[keep]) * np.uint32(2_654_435_761)
    return doc[:-2][keep], (cells >> np.uint32(20)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Names of the languages and their trigram probabilities (one row each)."""

    names: tuple[str, ...]
    trigrams: np.ndarray


def _lowered(text: str = "text") -> Column:
    return F.lower(F.col(text)).alias("text")


def learn_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Trigram distributions from all rows of ``labelled`` (``text``, ``lang``).

    Rows with a null text or language teach nothing. Counts are added up on
    the executors; the driver receives ``CELLS`` numbers per language.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in text_slices(batches):
            names = part.column("lang").to_pylist()
            known = sorted(set(names))
            index = np.array([known.index(x) for x in names])
            doc, cells = trigram_cells(*packed(part.column("text")))
            counts = np.bincount(index[doc] * CELLS + cells, minlength=len(known) * CELLS).reshape(-1, CELLS)
            for name, row in zip(known, counts):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "cell": used, "n": row[used]})

    rows = (labelled.where("text is not null and lang is not null").select(_lowered(), "lang")
            .mapInArrow(counted, "lang string, cell long, n long")
            .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    names = tuple(sorted(rows["lang"].unique()))
    counts = np.full((len(names), CELLS), smoothing)
    if len(names):
        counts[rows["lang"].map({x: i for i, x in enumerate(names)}), rows["cell"]] += rows["n"]
    return LanguageModel(names, (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _fit(counts: np.ndarray, model: np.ndarray, allowed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages per document, and the log-likelihood they reach."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    for _ in range(steps):
        share = share * ((counts / (share @ model)) @ model.T) / total
        share = np.maximum(share, 1e-6) * allowed
        share /= share.sum(axis=1, keepdims=True)
    return share, (counts * np.log(share @ model)).sum(axis=1)


def mixtures(counts: np.ndarray, model: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Language proportions of each document (row of trigram counts); unused languages are 0.

    Candidate sets are the 1, 2, ... strongest languages of the unrestricted
    fit. Each further language must raise the log-likelihood by ``penalty``
    times the logarithm of the number of trigrams.
    """
    n, languages = len(counts), len(model)
    full, ceiling = _fit(counts, model, np.ones((n, languages), dtype=np.float32), steps)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    price = penalty * np.log(np.maximum(counts.sum(axis=1), 2))
    best = (rank == 0).astype(np.float32)
    value = (counts * np.log(best @ model)).sum(axis=1) - price
    for size in range(2, languages + 1):
        # No set of this size can beat the unrestricted fit, so most documents stop here.
        open_ = np.flatnonzero(ceiling - size * price > value)
        if not len(open_):
            continue
        share, fit = _fit(counts[open_], model, (rank[open_] < size).astype(np.float32), steps)
        better = fit - size * price[open_] > value[open_]
        best[open_[better]] = share[better]
        value[open_[better]] = (fit - size * price[open_])[better]
    return best


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 1.0) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``languages`` to every document.

    ``languages`` maps each language of the document to its proportion,
    ``lang_pred`` is the one with the largest and ``score`` that proportion.
    Texts that are null or have no letter are ``und`` with score 0 and no
    languages; so is every text if the model knows no language. Whole texts
    are read. Input columns of the new names are replaced.
    """
    names, probabilities = model.names, model.trigrams
    docs = docs.drop("lang_pred", "score", "languages")
    kept = docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_lowered"):
            has_letter = part.column("_letter").to_pylist()
            data, offsets = packed(part.column("_lowered"))
            doc, cells = trigram_cells(data, offsets)
            found = []
            for first in range(0, part.num_rows, 256):
                last = min(first + 256, part.num_rows)
                a, b = np.searchsorted(doc, (first, last))
                counts = np.bincount((doc[a:b] - first) * CELLS + cells[a:b], minlength=(last - first) * CELLS)
                found.append(mixtures(counts.reshape(-1, CELLS).astype(np.float32), probabilities, penalty)
                             if names else np.zeros((last - first, 0)))
            shares = np.concatenate(found)
            label, score, maps = [], [], []
            for row, letter in zip(shares, has_letter):
                if not letter or not names:
                    label.append("und"), score.append(0.0), maps.append([])
                    continue
                top = int(np.argmax(row))
                label.append(names[top]), score.append(min(1.0, float(row[top])))
                maps.append([(names[i], float(row[i])) for i in np.flatnonzero(row > 0)])
            columns = [part.column(c) for c in kept]
            new = [pa.array(label), pa.array(score, pa.float64()), pa.array(maps, pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*columns, *new], names=[*kept, "lang_pred", "score", "languages"])

    schema = docs.limit(0).withColumns({
        "lang_pred": F.lit("und"), "score": F.lit(0.0), "languages": F.expr("cast(map() as map<string, double>)")}).schema
    return (docs.withColumn("_lowered", F.lower("text"))
            .withColumn("_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
            .mapInArrow(predict, schema))
