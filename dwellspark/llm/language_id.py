"""Language identification of whole texts.

A sparse multinomial logistic regression on TF-IDF weights of hashed character n-grams, trained
with the follow-the-regularised-leader rule under an elastic-net penalty. Part of the training
rows is set aside to fit one temperature, which turns the scores into honest probabilities.

Document frequencies cover every labelled row. The classifier itself learns from about
`ROWS_PER_LANGUAGE` rows of each language, chosen by a hash of doc_id, so training costs the same
at every corpus size; this part alone runs on the driver.

Defined results: a text that is null or has no letter is `und` with score 0, and so is every text
when no labelled row exists. Repeated rows are predicted each. Only doc_id, text and lang are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellspark.llm.common import worker_value
from dwellspark.llm.linear import fit_ftrl, softmax

ROWS_PER_LANGUAGE = 500
BUCKETS = 1 << 15
CHUNK = 1 << 20          # code points handled at once, so that a very long text needs no more memory
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray          # float32, one weight per n-gram bucket
    weights: np.ndarray      # float32, buckets x languages
    temperature: float


def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed one- to three-letter n-grams of a text; None if it has no letter.

    Everything but letters counts as a word boundary.
    """
    if not text:
        return None
    is_letter = worker_value("letters", _letters)
    counts, found = np.zeros(BUCKETS, np.int64), False
    text = text.lower()
    for at in range(0, len(text), CHUNK):
        part = text[max(0, at - 2):at + CHUNK].encode("utf-32-le", "surrogatepass")
        code = np.frombuffer(part, np.uint32)
        mask = is_letter[code]
        found = found or bool(mask.any())
        code = np.where(mask, code, np.uint32(32))
        grams = code * np.uint32(2654435761)
        for size in (1, 2, 3):
            if size > 1:
                grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(2246822519) \
                    + code[size - 1:] * np.uint32(3266489917)
            seen = min(at, 2) - (size - 1) if at else 0   # n-grams the previous chunk has counted
            counts += np.bincount(grams[max(0, seen):] >> np.uint32(17), minlength=BUCKETS)
    return counts if found else None


def features(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vector of unit length, with dampened counts."""
    out = np.log1p(counts.astype(np.float32)) * idf
    return out / (np.sqrt(out @ out) or 1.0)


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, rows = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            if (counts := gram_counts(text)) is not None:
                total += counts > 0
                rows += 1
    used = np.flatnonzero(total)
    yield pd.DataFrame({"bucket": np.append(used, -1), "n": np.append(total[used], rows)})


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            if (counts := gram_counts(text)) is not None:
                used = np.flatnonzero(counts)
                rows.append((lang, used.astype(np.uint16).tobytes(), counts[used].astype(np.uint32).tobytes()))
        yield pd.DataFrame(rows, columns=["lang", "buckets", "counts"])


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the given labels are most likely.

    As if one more row of every kind had been seen, no label counts as quite certain; otherwise rows
    without an error would call for endless confidence.
    """
    rows, classes = scores.shape if len(labels) else (0, 0)
    if classes < 2:
        return 1.0
    doubt = 1 / (rows + 2)
    target = np.full((rows, classes), doubt / (classes - 1))
    target[np.arange(rows), labels] = 1 - doubt
    steps = np.exp(np.linspace(np.log(0.01), np.log(20), 200))
    loss = [-(target * np.log(softmax(scores / t) + 1e-12)).sum(axis=1).mean() for t in steps]
    return float(steps[int(np.argmin(loss))])


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit a model on the rows (doc_id, text, lang); rows without lang are left out."""
    rows = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    frequency = {r["bucket"]: r["n"] for r in rows.select("text")
                 .mapInPandas(_document_frequencies, "bucket long, n long")
                 .groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    idf = np.full(BUCKETS, np.log1p(frequency.pop(-1)), np.float32)
    for bucket, n in frequency.items():
        idf[bucket] -= np.log1p(n) - 1
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, ROWS_PER_LANGUAGE / n)])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003
    sample = rows.where(chosen).select("lang", "text").mapInPandas(
        _examples, "lang string, buckets binary, counts binary").collect()
    languages = tuple(sorted({r["lang"] for r in sample}))
    if not languages:
        return None
    examples = []
    for r in sorted(sample, key=lambda r: (r["lang"], r["buckets"], r["counts"])):
        used = np.frombuffer(r["buckets"], np.uint16).astype(np.int64)
        values = np.log1p(np.frombuffer(r["counts"], np.uint32).astype(np.float32)) * idf[used]
        examples.append((used, values / (np.sqrt(values @ values) or 1.0), languages.index(r["lang"])))
    aside = examples[::5]
    weights = fit_ftrl([x for i, x in enumerate(examples) if i % 5] or examples, BUCKETS, len(languages))
    scores = np.array([values @ weights[used] for used, values, _ in aside])
    return LanguageModel(languages, idf, weights,
                         fit_temperature(scores, np.array([label for *_, label in aside])))


def predictor(model: LanguageModel | None):
    """A column function from text to struct(lang_pred, score)."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            counts = gram_counts(text) if model else None
            if counts is None:
                rows.append((UNKNOWN, 0.0))
                continue
            chance = softmax(features(counts, model.idf) @ model.weights / model.temperature)
            best = int(chance.argmax())
            rows.append((model.languages[best], float(chance[best])))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return predict


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(True))


def train_on_open(docs: DataFrame) -> LanguageModel | None:
    """A model trained on the labelled documents that are not held out."""
    return train(docs.where(~held_out(F.col("doc_id"))))


def identify_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row, by a model trained on those not held out."""
    predict = predictor(train_on_open(docs))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("found")) \
        .select("doc_id", "held_out", "found.lang_pred", "found.score")


def keep_identified(docs: DataFrame, min_score: float = 0.4) -> DataFrame:
    """The rows of `docs` whose language is known with at least this probability.

    Without labelled rows to learn from no language is known; then every text with letters is kept.
    """
    model = train_on_open(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(predictor(model)("text")["score"] >= min_score)
