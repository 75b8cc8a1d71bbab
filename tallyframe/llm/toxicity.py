"""Toxic spans and document scores from a linear-chain conditional random field.

Documents carry a label, words don't, so token labels are derived first: a word
is evidence if it stands in far more distinct sentences of toxic documents than
of clean ones, and evidence inside a toxic document is labelled toxic. The
field has two tags and reads each sentence as one chain. Its forward-backward
marginals tag the offending words; the evidence in these and their highest
marginal give the document score, by a logistic curve fitted to the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text import LOWER, documents, fold, map_rows, map_slices, prefix_hash, runs, span_hash, spread, utf8
from tallyframe.sources.tables import read_table

# Labelled documents learned from, at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
# Chains the field is fitted to, chosen by a hash; longer sentences are several chains.
TRAINING_CHAINS = 1_000
CHAIN_WORDS = 32
EVIDENCE_WORDS = 2_000
# Log-likelihood ratio that makes a word evidence: about seven toxic sentences and no clean one.
EVIDENCE = 30.0
THRESHOLD = 0.3

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
BREAK = np.zeros(256, bool)
BREAK[[10, 33, 46, 63]] = True  # line break ! . ?


@dataclass
class Sentences:
    """Words of a slice of texts: hash, byte span, and the bounds of sentences and texts among them."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # first word of each sentence, and the end
    texts: np.ndarray  # first word of each text, and the end
    data: np.ndarray
    offsets: np.ndarray


def sentences(column: pa.Array) -> Sentences:
    data, offsets = utf8(column)
    low = LOWER[data]
    starts, ends = runs(LETTER[low], offsets)
    texts = np.searchsorted(starts, offsets)
    cuts = np.searchsorted(starts, np.flatnonzero(BREAK[data]))
    bounds = np.unique(np.concatenate([texts, cuts, [0, len(starts)]]))
    return Sentences(span_hash(prefix_hash(low), starts, ends), starts, ends, bounds, texts, data, offsets)


@dataclass
class Field:
    """Evidence words with their weight of evidence, chain parameters and the score's curve."""

    words: np.ndarray
    weight: np.ndarray
    emission: np.ndarray
    transition: np.ndarray
    curve: np.ndarray

    def evidence(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words))
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.weight[at], 0.0)


def features(weight: np.ndarray) -> np.ndarray:
    """Per word: constant, is evidence, its weight, and whether a neighbour is evidence."""
    is_evidence = (weight > 0).astype(float)
    near = np.zeros_like(is_evidence)
    near[:, 1:] += is_evidence[:, :-1]
    near[:, :-1] += is_evidence[:, 1:]
    return np.stack([np.ones_like(weight), is_evidence, weight, near], axis=2)


def marginals(
    weight: np.ndarray, length: np.ndarray, emission: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``weight`` has a row for each chain, filled up to the longest. Returns the
    probability of the toxic tag for each word, and the expected transitions.
    """
    n, width = weight.shape
    inside = np.arange(width) < length[:, None]
    score = np.zeros((n, width, 2))
    score[:, :, 1] = features(weight) @ emission
    local, step = np.exp(np.clip(score, -30, 30)), np.exp(np.clip(transition, -30, 30))
    forward, backward = np.ones((n, width, 2)), np.ones((n, width, 2))
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, width):
        f = (forward[:, t - 1] @ step) * local[:, t]
        forward[:, t] = f / f.sum(axis=1, keepdims=True)
    for t in range(width - 2, -1, -1):
        b = (backward[:, t + 1] * local[:, t + 1]) @ step.T
        backward[:, t] = np.where(inside[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1.0)
    joint = forward * backward
    toxic = np.where(inside, joint[:, :, 1] / joint.sum(axis=2), 0.0)
    pair = forward[:, :-1, :, None] * step * (local * backward)[:, 1:, None, :]
    pair /= pair.sum(axis=(2, 3), keepdims=True)
    return toxic, (pair * inside[:, 1:, None, None]).sum(axis=(0, 1))


def fit_chain(chains: list[np.ndarray], toxic: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights; a word is labelled toxic if it is evidence in a toxic document."""
    length = np.array([len(x) for x in chains])
    weight = np.zeros((len(chains), max(2, length.max(initial=0))))
    for i, x in enumerate(chains):
        weight[i, : len(x)] = x
    inside = np.arange(weight.shape[1]) < length[:, None]
    tags = ((weight > 0) & toxic[:, None].astype(bool) & inside).astype(int)
    seen = np.zeros((2, 2))
    np.add.at(seen, (tags[:, :-1][inside[:, 1:]], tags[:, 1:][inside[:, 1:]]), 1)
    emission, transition, found = np.zeros(4), np.zeros((2, 2)), features(weight)
    speed = [np.zeros(4), np.zeros((2, 2))]
    for _ in range(rounds):
        expected, pairs = marginals(weight, length, emission, transition)
        slope = ((tags - expected)[:, :, None] * found).sum(axis=(0, 1)) / len(chains) - 0.01 * emission
        turn = (seen - pairs) / len(chains) - 0.01 * transition
        speed = [0.8 * speed[0] + 0.2 * slope, 0.8 * speed[1] + 0.2 * turn]
        emission, transition = emission + speed[0], transition + 0.2 * speed[1]
    return emission, transition


def tag(found: Sentences, field: Field) -> tuple[np.ndarray, np.ndarray]:
    """Words of the sentences that hold evidence, and each one's probability of being toxic.

    Sentences without evidence are left out: they tell nothing apart.
    """
    weight = field.evidence(found.words)
    which = np.unique(np.searchsorted(found.bounds, np.flatnonzero(weight > 0), "right") - 1)
    first, length = found.bounds[which], found.bounds[which + 1] - found.bounds[which]
    order = np.argsort(length, kind="stable")
    at, chance = [np.zeros(0, np.int64)], [np.zeros(0)]
    while len(order):
        # Chains of like length together, about a quarter of a million words at once.
        take = max(1, int(np.searchsorted(length[order] * np.arange(1, len(order) + 1), 1 << 18)))
        now, order = order[:take], order[take:]
        column = np.arange(max(2, length[now].max()))
        inside = column < length[now][:, None]
        place = np.where(inside, first[now][:, None] + column, 0)
        toxic, _ = marginals(np.where(inside, weight[place], 0), length[now], field.emission, field.transition)
        at.append(place[inside])
        chance.append(toxic[inside])
    return np.concatenate(at), np.concatenate(chance)


def train(docs: DataFrame, labels: DataFrame) -> Field:
    """Fit a field to ``toxic`` of ``labels`` on at most ``TRAINING_DOCUMENTS`` documents."""
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
    )
    sample = documents(docs).join(F.broadcast(picked), "doc_id").checkpoint()

    def words(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, toxic = sentences(batch.column("text")), batch.column("toxic").to_numpy()
        size = np.diff(found.bounds)
        sentence = np.add.reduceat(np.append(found.words, np.uint64(0)), found.bounds[:-1]) if len(size) else found.words
        text = np.searchsorted(found.texts, np.arange(len(found.words)), "right") - 1
        columns = [found.words.view(np.int64), np.repeat(sentence, size).view(np.int64), toxic[text]]
        return pa.record_batch([pa.array(x) for x in columns], ["word", "sentence", "toxic"])

    # Each distinct sentence counts once, so that copies of a document add nothing.
    seen = map_slices(sample, words, "word bigint, sentence bigint, toxic int").distinct()
    per_word = seen.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    bad, good = seen.select("sentence", "toxic").distinct().agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    none = Field(np.zeros(0, np.uint64), np.zeros(0), np.zeros(4), np.zeros((2, 2)), np.array([-30.0, 0.0, 0.0]))
    if not bad or not good:
        return none
    share = bad / (bad + good)
    n = F.col("bad") + F.col("good")
    ratio = 2 * (
        F.col("bad") * F.log(F.col("bad") / n / share)
        + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / n / (1 - share))).otherwise(0)
    )
    strong = per_word.where((F.col("bad") > 3 * share * n) & (ratio >= EVIDENCE)).orderBy(F.desc(ratio), "word")
    rows = strong.limit(EVIDENCE_WORDS).toPandas().sort_values("word", key=lambda x: x.to_numpy().view(np.uint64))
    weight = np.log((rows.bad + 0.5) / (bad + 1)) - np.log((rows.good + 0.5) / (good + 1))
    field = Field(rows.word.to_numpy(np.int64).view(np.uint64), weight.to_numpy(float), none.emission, none.transition, none.curve)

    def chains(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, toxic = sentences(batch.column("text")), batch.column("toxic").to_numpy()
        weight = field.evidence(found.words)
        which = np.unique(np.searchsorted(found.bounds, np.flatnonzero(weight > 0), "right") - 1)
        length = found.bounds[which + 1] - found.bounds[which]
        many = -(-length // CHAIN_WORDS)
        first = np.repeat(found.bounds[which], many) + CHAIN_WORDS * spread(np.zeros_like(many), many)
        last = np.minimum(first + CHAIN_WORDS, np.repeat(found.bounds[which + 1], many))
        text = np.searchsorted(found.texts, first, "right") - 1
        parts = pa.array([weight[a:b].tolist() for a, b in zip(first, last, strict=True)], pa.list_(pa.float64()))
        columns = [batch.column("doc_id").take(pa.array(text)), pa.array(first - found.texts[text]), parts, pa.array(toxic[text])]
        return pa.record_batch(columns, ["doc_id", "place", "chain", "toxic"])

    cut = map_slices(sample, chains, "doc_id bigint, place bigint, chain array<double>, toxic int")
    made = cut.orderBy(F.xxhash64("doc_id", "place"), "doc_id", "place", "chain").limit(TRAINING_CHAINS).collect()
    if made:
        field.emission, field.transition = fit_chain([np.array(r.chain) for r in made], np.array([r.toxic for r in made]))
    known = scored(sample, field, keep="toxic").select("total", "top", "toxic").toPandas()
    field.curve = fit_curve(np.log1p(known.total.to_numpy()), known.top.to_numpy(), known.toxic.to_numpy())
    return field


def fit_curve(total: np.ndarray, top: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small ridge."""
    x, w = np.stack([np.ones(len(top)), top, total], axis=1), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.diag([1e-6, 0.1, 0.1])
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(3), x.T @ (toxic - p) - ridge @ w)
    return np.array([w[0], max(w[1], 0), max(w[2], 0)])


def _summary(texts: pa.Array, field: Field) -> tuple[np.ndarray, np.ndarray, np.ndarray, Sentences, np.ndarray]:
    """Evidence in the toxic words, their highest chance and the score of each text, and those words."""
    found = sentences(texts)
    at, chance = tag(found, field)
    likely = chance >= 0.5
    at, chance = at[likely], chance[likely]
    text = np.searchsorted(found.texts, at, "right") - 1
    total, top = np.zeros(len(texts)), np.zeros(len(texts))
    np.add.at(total, text, chance * field.evidence(found.words[at]))
    np.maximum.at(top, text, chance)
    z = field.curve[0] + field.curve[1] * top + field.curve[2] * np.log1p(total)
    return total, top, 1 / (1 + np.exp(-z)), found, np.sort(at)


def scored(docs: DataFrame, field: Field, keep: str | None = None) -> DataFrame:
    """``(doc_id, score, spans, total, top)`` of every row, spans in code points; null texts are empty."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def one_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        total, top, score, found, at = _summary(batch.column("text"), field)
        spans: list[list[dict[str, int]]] = [[] for _ in range(batch.num_rows)]
        text = np.searchsorted(found.texts, at, "right") - 1
        for i in np.unique(text).tolist():
            base = found.offsets[i]
            characters = np.cumsum((found.data[base : found.offsets[i + 1]] & 0xC0) != 0x80)
            for w in at[text == i].tolist():
                start, end = found.starts[w] - base, found.ends[w] - base
                spans[i].append({"start": int(characters[start]) - 1, "end": int(characters[end - 1])})
        columns = [batch.column("doc_id"), pa.array(score), pa.array(spans, span), pa.array(total), pa.array(top)]
        names = ["doc_id", "score", "spans", "total", "top"]
        if keep:
            columns, names = [*columns, batch.column(keep)], [*names, keep]
        return pa.record_batch(columns, names)

    schema = "doc_id bigint, score double, spans array<struct<start bigint, end bigint>>, total double, top double"
    return map_slices(docs, one_slice, schema + (f", {keep} int" if keep else ""))


def score_documents(docs: DataFrame, field: Field) -> DataFrame:
    """``(doc_id, score, spans)``: chance that a document is toxic, and the offending words."""
    return scored(documents(docs), field).select("doc_id", "score", "spans")


def without_toxic(docs: DataFrame, field: Field, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, that score below ``threshold``."""
    return map_rows(docs, lambda batch: pa.array(_summary(batch.column("text"), field)[2] < threshold))


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from three of four folds; the fourth is marked as held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    found = score_documents(docs, train(docs, labels.where(fold("doc_id", 4) != 2)))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", predicted, "spans")
