"""Toxicity of documents by a chain of classifiers.

The label columns are predicted one after the other. Each is a sparse linear model on the words of a
text and on the probabilities of the labels before it. So that a later model learns from
probabilities as they will be for new texts, those of its training rows come from models that did not
see the row (out of fold).

The models learn from about `ROWS` labelled documents, chosen by a hash of doc_id; this part alone
runs on the driver. Defined results: null and empty texts have no words and get what the labels alone
suggest; a label that is null counts as 0; without a labelled document every probability is 0.
Repeated rows are predicted each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.common import word_hashes
from dwellspark.llm.linear import Example, fit_ftrl, softmax

ROWS = 8_000
FOLDS = 4
LEAST_CHANCE = 0.1       # documents less likely toxic are not flagged, however few examples there were
MIN_DOCS = 3             # documents of the sample that must have a word for it to count
FIT = {"epochs": 3, "rate": 0.5, "l2": 0.1}
L1 = 0.07                # penalty on words, times the root of the number of texts: chance hits grow like it


@dataclass(frozen=True)
class Chain:
    """`words` are sorted word hashes; each link's weights cover them, a constant and the links before.

    `threshold` parts the last label best in texts that the models had not seen.
    """

    words: np.ndarray
    links: tuple[np.ndarray, ...]
    threshold: float = 0.5

    def chances(self, text: str | None) -> list[float]:
        """Probability of every label, in the order of the chain."""
        return chances(known_words(word_hashes(text), self.words), len(self.words), self.links)


def known_words(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Numbers of the known words among some word hashes."""
    if not len(words):
        return np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.unique(at[words[at] == hashes])


def _row(found: np.ndarray, size: int, before: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text: its words, a constant, and the probabilities of earlier labels."""
    return (np.concatenate([found, np.arange(size, size + 1 + len(before))]),
            np.concatenate([np.ones(len(found) + 1), before]))


def chances(found: np.ndarray, size: int, links: Sequence[np.ndarray]) -> list[float]:
    out: list[float] = []
    for link in links:
        used, values = _row(found, size, out)
        out.append(float(softmax(values @ link[used])[1]))
    return out


def best_threshold(chance: np.ndarray, truth: np.ndarray) -> float:
    """The threshold with the highest F1 score, in the middle of the gap below it; 0.5 if no row is positive."""
    if not truth.any():
        return 0.5
    order = np.argsort(-chance, kind="stable")
    ranked, hits = chance[order], np.cumsum(truth[order])
    score = 2 * hits / (np.arange(1, len(hits) + 1) + truth.sum())
    last = np.append(ranked[1:] < ranked[:-1], True)          # equal chances stay together
    at = int(np.argmax(np.where(last, score, 0)))
    return float((ranked[at] + (ranked[at + 1] if at + 1 < len(ranked) else 0)) / 2)


def fit_chain(texts: list[np.ndarray], labels: np.ndarray, size: int) -> tuple[tuple[np.ndarray, ...], float]:
    """One model per column of `labels`, for texts given as numbers of known words, and the last one's threshold."""
    links, before = [], np.zeros((len(texts), 0))
    fit = FIT | {"l1": L1 * len(texts) ** 0.5}
    folds = np.random.default_rng(0).permutation(len(texts)) % FOLDS       # labels may follow the order of rows
    for k in range(labels.shape[1]):
        examples: list[Example] = [(*_row(t, size, b), int(y)) for t, b, y in zip(texts, before, labels[:, k], strict=True)]
        links.append(fit_ftrl(examples, size + 1 + k, 2, **fit))
        unseen = np.zeros(len(texts))
        for fold in range(FOLDS):
            model = fit_ftrl([e for e, own in zip(examples, folds, strict=True) if own != fold], size + 1 + k, 2, **fit)
            for i in np.flatnonzero(folds == fold):
                used, values, _ = examples[i]
                unseen[i] = softmax(values @ model[used])[1]
        before = np.column_stack([before, unseen])
    return tuple(links), max(LEAST_CHANCE, best_threshold(before[:, -1], labels[:, -1]))


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str]) -> Chain:
    """Fit the chain on labelled documents; `labels` has doc_id and a 0/1 column for each category."""
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *[F.coalesce(F.max(c).cast("int"), F.lit(0)).alias(f"y{i}") for i, c in enumerate(categories)])
    share = min(1.0, ROWS / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "y": batch.filter(regex=r"^y\d").to_numpy().tolist(),
                                "words": [np.unique(word_hashes(t)).tobytes() for t in batch["text"]]})

    rows = docs.select("doc_id", "text").join(chosen, "doc_id") \
        .mapInPandas(words, "doc_id long, y array<int>, words binary").collect()
    if not rows:
        return Chain(np.empty(0, np.uint64), tuple(np.zeros((1 + k, 2), np.float32) - [0, 99] for k in range(len(categories))))
    rows.sort(key=lambda r: (r["doc_id"], r["words"]))
    texts = [np.frombuffer(r["words"], np.uint64) for r in rows]
    seen, counts = np.unique(np.concatenate(texts), return_counts=True)
    seen = seen[counts >= MIN_DOCS]
    links, threshold = fit_chain([known_words(t, seen) for t in texts], np.array([r["y"] for r in rows]), len(seen))
    used = np.flatnonzero(np.any([np.any(link[:len(seen)], axis=1) for link in links], axis=0))
    return Chain(seen[used], tuple(np.concatenate([link[used], link[len(seen):]]) for link in links), threshold)


def rate_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"),
                  threshold: float | None = None) -> DataFrame:
    """doc_id, a probability p_<category> for each category, and flagged: whether the last one, toxicity,
    reaches the threshold, by default the one that served best on texts the models had not seen."""
    chain = train_chain(docs, labels, categories)
    threshold = chain.threshold if threshold is None else threshold
    names = [f"p_{c}" for c in categories]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([chain.chances(text) for text in batch["text"]], columns=names, dtype=float)
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out.assign(flagged=out[names[-1]] >= threshold)

    fields = ", ".join(f"`{n}` double" for n in names)
    return docs.select("doc_id", "text").mapInPandas(apply, f"doc_id long, {fields}, flagged boolean")
