"""Toxic spans by a linear-chain conditional random field.

Words are tagged toxic or not.  A word's score adds up weights of the word and its prefixes,
so inflected forms share what is known of their stem; transition weights link neighbours.
Forward-backward gives each word's marginal probability.  A document's score is the chance
that any of its words is toxic, and the offending words come with their offsets.

Training starts from document labels.  Words and prefixes that occur almost only in toxic
documents tag the tokens of these; all other tokens are tagged clean.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepline.llm.words import map_batches

# Labelled documents used for training: those with the smallest hash, toxic or not.
TRAINING_DOCUMENTS = 6000
LETTERS = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^\n.!?]+")
# A longer sentence is tagged in pieces of so many words.
CHAIN = 64
PREFIXES = (4, 5, 6, 7)
HELD_OUT_OF = 5
DOCUMENTS_PER_STEP = 512
SPAN_CHANCE = 0.5


def features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)]


def chains(text: str | None) -> list[list[str]]:
    """The lower-cased words of each sentence, in pieces of at most ``CHAIN``."""
    found = [LETTERS.findall(s) for s in SENTENCE.findall((text or "").lower())]
    return [s[i:i + CHAIN] for s in found for i in range(0, len(s), CHAIN)]


def layout(lengths: np.ndarray) -> list[np.ndarray]:
    """For each position in a chain, the token rows of all chains that reach it, longest
    chain first, so that the chains of one step are a prefix of those of the step before."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    return [starts[:np.searchsorted(-lengths, -step)] + step for step in range(lengths[0] if len(lengths) else 0)]


def marginals(scores: np.ndarray, steps: list[np.ndarray], move: np.ndarray,
              times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """P(toxic) per token, and the expected number of each transition, by forward-backward.
    ``scores`` is the log-odds of toxic per token and ``move[a, b]`` the weight from a to b;
    a token's transition counts ``times`` its number."""
    step_weight = np.exp(move)
    emit = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -40, 40))], axis=1)
    emit /= emit.sum(axis=1, keepdims=True)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for t, rows in enumerate(steps):
        new = emit[rows] if t == 0 else (forward[steps[t - 1][:len(rows)]] @ step_weight) * emit[rows]
        forward[rows] = new / new.sum(axis=1, keepdims=True)
    moved = np.zeros((2, 2))
    for t in range(len(steps) - 1, 0, -1):
        rows, last = steps[t], steps[t - 1][:len(steps[t])]
        ahead = emit[rows] * backward[rows]
        both = forward[last][:, :, None] * step_weight * ahead[:, None]
        both /= both.sum(axis=(1, 2), keepdims=True)
        moved += both.sum(axis=0) if times is None else np.tensordot(times[rows], both, 1)
        new = ahead @ step_weight.T
        backward[last] = new / new.sum(axis=1, keepdims=True)
    chance = forward * backward
    return chance[:, 1] / chance.sum(axis=1), moved


def telling_features(texts: list[str | None], toxic: list[int]) -> set[str]:
    """Features whose documents are toxic far more often than chance allows, given how many
    features there are to choose from, and at least four times in five."""
    seen, bad = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        found = {f for w in {w for s in chains(text) for w in s} for f in features(w)}
        seen.update(found)
        if label:
            bad.update(found)
    share = min(max(sum(toxic) / max(1, len(toxic)), 1e-3), 0.8)
    needed = np.log(len(seen) + 1) + 1
    telling = set()
    for f, n in bad.items():
        rate = n / seen[f]
        surprise = n * np.log(rate / share) + ((seen[f] - n) * np.log((1 - rate) / (1 - share)) if rate < 1 else 0)
        if rate >= 0.8 and surprise >= needed:
            telling.add(f)
    return telling


def train(texts: list[str | None], toxic: list[int], steps: int = 150) -> dict:
    """Weights of the field, by gradient ascent on the penalised likelihood of the tags.

    Sentences without any telling feature differ only in length, so one stands for all of
    the same length, with their number as its weight.
    """
    telling = telling_features(texts, toxic)
    known: dict[str, int] = {}
    parts: dict[str, list[int]] = {}
    plain, sentences = Counter(), []
    for text, label in zip(texts, toxic, strict=True):
        for sentence in chains(text):
            for word in sentence:
                if word not in parts:
                    parts[word] = [known.setdefault(f, len(known)) for f in features(word) if f in telling]
            found = [parts[w] for w in sentence]
            if any(found):
                sentences.append((found, label, 1))
            elif found:
                plain[len(found)] += 1
    sentences += [([[]] * n, 0, count) for n, count in sorted(plain.items())]
    if not sentences:
        return {"weights": {}, "bias": -8.0, "move": np.zeros((2, 2))}
    rows = [w for found, _, _ in sentences for w in found]
    tags = np.array([bool(label and w) for found, label, _ in sentences for w in found], float)
    times = np.array([n for found, _, n in sentences for _ in found], float)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    part = np.fromiter(chain.from_iterable(rows), np.int64, len(owner))
    places = layout(np.array([len(found) for found, _, _ in sentences]))
    target = np.zeros((2, 2))
    for t in range(1, len(places)):
        np.add.at(target, (tags[places[t - 1][:len(places[t])]].astype(int), tags[places[t]].astype(int)), times[places[t]])
    weights, move, bias = np.zeros(len(known)), np.zeros((2, 2)), -4.0
    squares = [np.full(len(known), 1e-6), np.full((2, 2), 1e-6), 1e-6]
    for _ in range(steps):
        score = bias + np.bincount(owner, weights[part], len(rows))
        chance, moved = marginals(score, places, move, times)
        error = (tags - chance) * times
        slopes = [np.bincount(part, error[owner], len(known)) - 0.02 * weights, target - moved - 0.5 * move, error.sum() - 0.02 * bias]
        squares = [s + g * g for s, g in zip(squares, slopes, strict=True)]
        weights, move, bias = (x + 0.5 * g / np.sqrt(s) for x, g, s in zip((weights, move, bias), slopes, squares, strict=True))
    return {"weights": {f: float(weights[i]) for f, i in known.items()}, "bias": float(bias), "move": move}


class WordScores(dict):
    """Log-odds per word, worked out when a word is first seen."""

    def __init__(self, model: dict):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        score = self.model["bias"] + sum(self.model["weights"].get(f, 0.0) for f in features(word))
        if len(self) < 1 << 20:
            self[word] = score
        return score


def tag_texts(texts: list[str | None], scores: WordScores) -> tuple[np.ndarray, np.ndarray]:
    """P(toxic) of every word, and the number of words per text."""
    found = [chains(x) for x in texts]
    lengths = np.array([len(s) for t in found for s in t if s], np.int64)
    counts = np.array([sum(map(len, t)) for t in found], np.int64)
    odds = np.fromiter(map(scores.__getitem__, chain.from_iterable(chain.from_iterable(found))), float, int(counts.sum()))
    return marginals(odds, layout(lengths), scores.model["move"])[0], counts


def toxic_words(text: str, chances: np.ndarray) -> list[dict]:
    """Offsets (characters of the lower-cased text) and chances of the offending words."""
    words = [(s.start() + m.start(), s.start() + m.end()) for s in SENTENCE.finditer(text.lower()) for m in LETTERS.finditer(s.group())]
    return [{"start": words[i][0], "end": words[i][1], "chance": float(chances[i])} for i in np.flatnonzero(chances >= SPAN_CHANCE)]


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, score (0 to 1) and spans (start, end, chance) for every row of ``docs``.

    NULL and empty texts have no words and the score 0.  Only the text is looked at.
    """
    scores = WordScores(model)

    def run(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        chance, counts = tag_texts(texts, scores)
        bounds = np.concatenate(([0], np.cumsum(counts))).tolist()
        # A word's chance counts in full from one half on, and less the smaller it is, so that
        # the faint doubts about thousands of words do not add up.
        doubt = np.log1p(-np.minimum(chance, 1 - 1e-12)) * np.minimum(1, 2 * chance) ** 3
        total = np.concatenate(([0], np.cumsum(doubt)))
        score = 1 - np.exp(total[bounds[1:]] - total[bounds[:-1]])
        bad = np.concatenate(([0], np.cumsum(chance >= SPAN_CHANCE)))[bounds]
        spans = [toxic_words(t, chance[a:b]) if y > x else [] for t, a, b, x, y in zip(texts, bounds, bounds[1:], bad, bad[1:])]
        return {"doc_id": batch.column("doc_id"), "score": np.clip(score, 0, 1), "spans": spans}

    return map_batches(docs.select("doc_id", "text"), run,
                       f"doc_id {dict(docs.dtypes)['doc_id']}, score double, spans array<struct<start:int,end:int,chance:double>>", DOCUMENTS_PER_STEP)


def held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_OF == 0, F.lit(False))


def train_from_labels(docs: DataFrame, labels: DataFrame) -> dict:
    """Train on at most ``TRAINING_DOCUMENTS`` labelled documents outside the held-out part.
    A document with several labels counts as toxic if one of them says so."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").filter(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "toxic").collect()
    return train([r.text for r in rows], [int(r.toxic > 0) for r in rows])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_toxicity(docs, train_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
