"""Toxicity scores from a small convolutional text classifier in numpy.

Words are hashed to embeddings, filters of several widths slide over them, and
the strongest response of each filter over the whole text feeds a logistic
output.  The weights are learned from a bounded sample of labelled documents,
the thresholds from all others; scoring reads every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrow import FEW_IDS, bound_batches, map_texts, text_slices, whole_text
from clicktide.llm.wordhash import LETTER_BYTES, word_hashes

# The training sample: so many documents of either label at most, none longer than this.
SAMPLE_PER_LABEL = 5_000
SAMPLE_CHARS = 20_000
# Words in fewer documents of the sample, or in a smaller share of it, have no
# embedding, so that the model can't learn single documents by heart.
LEAST_DOCUMENTS = 4
LEAST_SHARE = 0.002
BUCKETS = 1 << 15
WIDTHS = (1, 2, 3)
FILTERS = 8
EMBEDDING = 12
# Thresholds are chosen from counts of logits in steps of this size, up to the limit on either side.
LOGIT_STEP = 1 / 64
LOGIT_LIMIT = 30
LEAST_TOXIC = 20  # toxic documents that a language needs for a threshold of its own
GAP = max(WIDTHS)  # empty places behind each text


@dataclass
class TextClassifier:
    """Word buckets, embeddings, filters and output weights of a trained model."""

    words: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)
    training: bool = False

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Embedding row of each word: 0 for words not learned."""
        if len(self.words) == 0:
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, 1 + (hashes % np.uint64(BUCKETS - 1)).astype(np.int64), 0)

    def features(self, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter per text, and where it is."""
        length, n = len(rows) - GAP, len(starts)
        best, at = np.empty((n, len(self.bias)), dtype=np.float32), np.empty((n, len(self.bias)), dtype=np.int64)
        edges = np.stack([starts, starts + sizes + 1], axis=1).ravel()
        for k, weights in enumerate(self.filters):
            response = np.zeros((length, FILTERS), dtype=np.float32)
            for j, part in enumerate(weights):
                response += (self.embeddings @ part)[rows[j : j + length]]
            cells = slice(k * FILTERS, (k + 1) * FILTERS)
            best[:, cells] = np.maximum.reduceat(response, edges)[::2]
            if self.training:
                spots = np.where(response == np.repeat(best[:, cells], np.diff(np.append(starts, length)), axis=0), np.arange(length)[:, None], length)
                at[:, cells] = np.minimum.reduceat(spots, edges)[::2]
        return np.maximum(best + self.bias, 0), at

    def logits(self, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self.features(rows, starts, sizes)[0] @ self.output + self.offset

    def text_logits(self, texts: pa.Array) -> np.ndarray:
        hashes, bounds = word_hashes(texts, LETTER_BYTES)
        return self.logits(*_laid_out(self.buckets(hashes), bounds)).astype(np.float64)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability-like score of each text, 0 to 1; 0.5 parts the labels best."""
        return 1 / (1 + np.exp(-self.text_logits(texts)))

    def flags(self, scores: np.ndarray, langs: pa.Array) -> np.ndarray:
        """Whether each score reaches the threshold of its language."""
        return scores >= np.array([self.thresholds.get(str(lang), 0.5) for lang in langs.to_pylist()])


def _laid_out(rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts one behind the other with empty places between, so that filters never span two."""
    sizes = np.diff(bounds)
    starts = bounds[:-1] + GAP * np.arange(len(sizes))
    out = np.zeros(len(rows) + GAP * (len(sizes) + 1), dtype=np.int64)
    out[np.arange(len(rows)) + np.repeat(GAP * np.arange(len(sizes)), sizes)] = rows
    return out, starts, sizes


def train(hashes: Sequence[np.ndarray], labels: np.ndarray, epochs: int = 6, seed: int = 1) -> TextClassifier:
    """Fit a classifier to texts given as arrays of word hashes, by Adam on the logistic loss."""
    random = np.random.default_rng(seed)
    words, documents = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, hashes)]), return_counts=True)
    model = TextClassifier(
        words[documents >= max(LEAST_DOCUMENTS, LEAST_SHARE * len(hashes))],
        random.normal(0, 0.1, (BUCKETS, EMBEDDING)).astype(np.float32),
        [random.normal(0, 0.3, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32),
        random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
        training=True,
    )
    # The first coordinate starts as the word's evidence: the log ratio of its shares in the two labels.
    marked = np.concatenate([np.zeros(0, np.uint64), *(np.unique(h) for h, y in zip(hashes, labels) if y)])
    toxic = np.searchsorted(np.sort(marked), model.words, side="right") - np.searchsorted(np.sort(marked), model.words)
    clean = documents[np.searchsorted(words, model.words)] - toxic
    share = max(1.0, float(labels.sum())) / max(1, len(labels))
    evidence = np.log((toxic + 2 * share) / (clean + 2 * (1 - share)) * (1 - share) / share) if 0 < share < 1 else 0 * toxic
    model.embeddings[model.buckets(model.words), 0] = evidence
    model.embeddings[0] = 0
    model.filters[0][0, 0] = np.abs(model.filters[0][0, 0])
    model.output[:FILTERS] = np.abs(model.output[:FILTERS])
    if len(set(labels.tolist())) < 2:
        model.output[:], model.offset, model.training = 0, -2.0, False
        return model
    rows = [model.buckets(h) for h in hashes]
    offset = np.zeros(1, dtype=np.float32)
    weights = [model.embeddings, *model.filters, model.bias, model.output, offset]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step, batch = 0, 64
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for first in range(0, len(order), batch):
            chosen = order[first : first + batch]
            laid, starts, sizes = _laid_out(np.concatenate([rows[i] for i in chosen]), np.cumsum([0, *(len(rows[i]) for i in chosen)]))
            pooled, at = model.features(laid, starts, sizes)
            model.offset = float(offset[0])
            error = (1 / (1 + np.exp(-(pooled @ model.output + model.offset))) - labels[chosen]).astype(np.float32) / len(chosen)
            active = error[:, None] * model.output * (pooled > 0)
            slopes = [np.zeros_like(model.embeddings), *map(np.zeros_like, model.filters), active.sum(0), pooled.T @ error, error.sum(keepdims=True)]
            for k, w in enumerate(WIDTHS):
                cells = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(w):
                    seen = laid[at[:, cells] + j]
                    slopes[1 + k][j] = np.einsum("dfe,df->ef", model.embeddings[seen], active[:, cells])
                    np.add.at(slopes[0], seen, active[:, cells, None] * model.filters[k][j].T[None])
            slopes[0][0] = 0
            step += 1
            rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for w, slope, (m, v) in zip(weights, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                w -= rate * m / (np.sqrt(v) + 1e-8)
    model.offset, model.training = float(offset[0]), False
    return model


def _best_threshold(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The middle of the gap between logits that gives the best F1."""
    order = np.argsort(-logits)
    hits, taken = np.cumsum((labels * weights)[order]), np.cumsum(weights[order])
    f1 = 2 * hits / (taken + (labels * weights).sum())
    f1[:-1][np.diff(logits[order]) == 0] = 0
    best = int(np.argmax(f1))
    return float(logits[order][best : best + 2].mean())


def _logit_counts(docs: DataFrame, labelled: DataFrame, model: TextClassifier, learned: np.ndarray) -> pa.Table:
    """Number of labelled documents, other than the ``learned`` ones, by language, label and step of their logit."""
    shared = docs.sparkSession.sparkContext.broadcast((model, learned))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        classifier, seen = shared.value
        batch = batch.filter(pa.array(~np.isin(batch["doc_id"].to_numpy(), seen)))
        if batch.num_rows == 0:
            steps = np.zeros(0, dtype=np.int32)
        else:
            logits = classifier.text_logits(batch["text"])
            steps = np.floor(np.clip(logits, -LOGIT_LIMIT, LOGIT_LIMIT) / LOGIT_STEP).astype(np.int32)
        return pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], pa.array(steps)], ["doc_id", "lang", "step"])

    texts = docs.select("doc_id", whole_text(), F.coalesce("lang", F.lit("None")).alias("lang"))
    if labelled.count() <= FEW_IDS:  # else it's cheaper to score all texts than to move the labelled ones
        texts = texts.join(F.broadcast(labelled.select("_id")), F.col("doc_id") == F.col("_id"), "left_semi")
    placed = map_texts(texts, place, "doc_id long, lang string, step int")
    return placed.join(labelled, F.col("doc_id") == F.col("_id")).groupBy("lang", "toxic", "step").agg(F.count(F.lit(1)).alias("n")).toArrow()


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column) -> TextClassifier:
    """Learn from the labelled rows of ``docs`` where ``learn_from`` holds.

    The sample takes up to ``SAMPLE_PER_LABEL`` documents of either label in
    hashed order, each id once; only the texts of the sample are moved.  Three
    quarters of it train the weights.  All other labelled documents, however long,
    set the thresholds: one for all texts, which becomes score 0.5, and one for
    each language with enough toxic examples.
    """
    labelled = labels.select(F.col("doc_id").alias("_id"), "toxic").where("toxic in (0, 1)")
    read = docs.where(learn_from).select("doc_id", "text", "lang", F.coalesce(F.length("text"), F.lit(0)).alias("_chars"))
    known = read.select("doc_id", "_chars").join(labelled, F.col("doc_id") == F.col("_id"))
    counted = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    ids = known.where(F.col("_chars") <= SAMPLE_CHARS).select("_id", "toxic").distinct()
    parts = [ids.where(F.col("toxic") == t).orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_PER_LABEL) for t in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))  # at most SAMPLE_PER_LABEL ids of either label
    found = read.where(F.col("_chars") <= SAMPLE_CHARS).join(chosen, F.col("doc_id") == F.col("_id"))
    one = found.groupBy("doc_id", "toxic").agg(F.min(F.struct("text")).alias("d"))
    sample = one.select("doc_id", "toxic", "d.text", F.xxhash64("doc_id").alias("place")).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in ("toxic", "place", "doc_id")])
    texts, toxic = sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(np.float32)
    flat, bounds = word_hashes(texts, LETTER_BYTES)
    hashes = [flat[a:b] for a, b in zip(bounds, bounds[1:])]
    tuning = np.arange(len(hashes)) % 4 == 3
    model = train([h for h, t in zip(hashes, tuning) if not t], toxic[~tuning])
    found = _logit_counts(read, labelled, model, sample["doc_id"].to_numpy()[~tuning])
    truth, n = found["toxic"].to_numpy().astype(np.float64), found["n"].to_numpy()
    if len(set(truth.tolist())) < 2:
        return model
    logits = (found["step"].to_numpy() + 0.5) * LOGIT_STEP
    # The training part is missing here, so either label counts as much as it does among all documents.
    weight = n * np.where(truth == 1, counted[1] / n[truth == 1].sum(), counted[0] / n[truth == 0].sum())
    middle = _best_threshold(logits, truth, weight)
    model.offset -= middle
    spoken = np.array(found["lang"].to_pylist())
    for lang in set(spoken.tolist()):
        own = spoken == lang
        if n[own & (truth == 1)].sum() >= LEAST_TOXIC:
            model.thresholds[lang] = float(1 / (1 + np.exp(middle - _best_threshold(logits[own], truth[own], weight[own]))))
    return model


def score_documents(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score``, ``predicted`` and ``flagged``.

    The score depends on the text alone (NULL: empty).  ``predicted`` is 1 from
    score 0.5 on; ``flagged`` applies the threshold calibrated for the
    document's ``lang``, or 0.5 for a language without one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = shared.value.score(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(shared.value.flags(scores, batch.column("lang")))],
            ["doc_id", "score", "predicted", "flagged"],
        )

    return map_texts(docs.select("doc_id", whole_text(), "lang"), score, "doc_id long, score double, predicted int, flagged boolean")


def clean_documents(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """The rows of ``docs`` that ``score_documents`` doesn't flag, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(~shared.value.flags(shared.value.score(batch["text"]), batch["lang"])))

    bound_batches(docs.sparkSession)
    return docs.mapInArrow(keep, docs.schema)
