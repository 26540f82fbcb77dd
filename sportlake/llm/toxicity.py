"""Toxicity scores from subword-bag embeddings under a linear softmax.

A word is the bag of its character n-grams; their embeddings are averaged, and
a linear softmax over two classes turns the average into a probability.  A
document is as toxic as its worst word (or passage of a few words), so one
insult counts the same in a short and a long text.
Misspelt or inflected insults share most n-grams with known ones.

Training is joint over embeddings and softmax, in numpy, on a bounded sample
of labelled documents.  Scoring reads every text once; as the softmax is
linear, a word's share in the score is one number that each task remembers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportlake.llm.words import REMEMBERED_WORDS, slices, texts_of

BUCKETS = 1 << 18
#: Words of a passage; one, as an average over more drowns a single insult in the noise of its neighbours.
PASSAGE_WORDS = 1
#: Learning rate of the embeddings.
RATE = 0.05
#: Occurrences by which every n-gram is taken to be seen beforehand, at the classes' shares.
SMOOTHING = 5


def bare(word: bytes) -> bytes:
    """The word without punctuation around it, unless it is nothing else."""
    return word.strip(b".,;:!?()\"'") or word


def subwords(word: bytes) -> list[int]:
    """Buckets of the character n-grams of three to five letters, and of the whole word."""
    letters = f"<{word.decode('utf-8', 'replace')}>"
    grams = {letters[i:i + n] for n in (3, 4, 5) for i in range(len(letters) - n + 1)} | {letters}
    return [zlib.crc32(gram.encode()) % BUCKETS for gram in grams]


def passage_ends(n_words: int) -> np.ndarray:
    """Where the passages of a text begin, each ``PASSAGE_WORDS`` long but the last."""
    return np.arange(0, max(n_words, 1), PASSAGE_WORDS)


@dataclass
class ToxicityModel:
    """``weights`` holds each bucket's embedding multiplied with the softmax's difference of classes."""

    weights: np.ndarray
    bias: float


def _averages(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sizes = np.diff(np.append(starts, len(values)))
    return np.add.reduceat(values, starts) / sizes


def train_toxicity(documents: DataFrame, labels: DataFrame, most_documents: int = 1500, longest_text: int = 10_000,
                   epochs: int = 30, dimensions: int = 8, seed: int = 7) -> ToxicityModel:
    """Fit a model to ``documents(doc_id, text)`` with ``labels(doc_id, toxic)``.

    The sample holds up to ``most_documents`` documents of either class with at
    most ``longest_text`` characters, in the order of a hash, and is all that
    reaches the driver.  It is chosen by number, label and length alone; only
    the chosen texts are then read.  Of rows with the same doc_id the first
    text in code-point order counts.  Rows without text or label are left out;
    with only one class left, every text gets that class's share of the labels.
    """
    usable = documents.where(F.length("text").between(1, longest_text))
    known = usable.select("doc_id").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id").distinct()
    order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    chosen = [known.where(F.col("toxic") == label).orderBy(*order).limit(most_documents) for label in (0, 1)]
    texts = usable.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).orderBy(*order, "toxic").collect()
    return fit([([*map(bare, row.text.encode().lower().split())], row.toxic) for row in rows], epochs, dimensions, seed)


def fit(texts: list[tuple[list[bytes], int]], epochs: int, dimensions: int, seed: int) -> ToxicityModel:
    """Train embeddings and softmax together on the words and labels of documents."""
    texts = [(words, toxic) for words, toxic in texts if words]
    labels = np.array([toxic for _, toxic in texts], dtype=np.float64)
    if len(set(labels)) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.01
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))

    numbers: dict[bytes, int] = {}
    tokens = np.array([numbers.setdefault(word, len(numbers)) for words, _ in texts for word in words])
    bags = [subwords(word) for word in numbers]
    grams = np.concatenate(bags)
    bag_sizes = np.array([len(bag) for bag in bags])
    bag_starts, bag_of = np.cumsum(bag_sizes) - bag_sizes, np.repeat(np.arange(len(bags)), bag_sizes)
    lengths = np.array([len(words) for words, _ in texts])
    begins = np.cumsum(lengths) - lengths
    passages = [begin + passage_ends(n) for begin, n in zip(begins, lengths, strict=True)]
    starts, firsts = np.concatenate(passages), np.cumsum([0, *map(len, passages[:-1])])
    sizes = np.diff(np.append(starts, len(tokens)))

    # Embeddings start along the softmax's direction, as long as the n-gram's log ratio between the classes.
    softmax = np.random.default_rng(seed).normal(0, 1, dimensions)
    toxic_share = np.bincount(tokens, np.repeat(labels, lengths), len(bags)) / np.bincount(tokens, minlength=len(bags))
    often = np.bincount(tokens, minlength=len(bags))[bag_of]
    bad = np.bincount(grams, often * toxic_share[bag_of], BUCKETS) + SMOOTHING * labels.mean()
    good = np.bincount(grams, often * (1 - toxic_share[bag_of]), BUCKETS) + SMOOTHING * (1 - labels.mean())
    ratio = np.log(bad / good) - np.log(bad.sum() / good.sum())
    embeddings = ratio[:, None] * softmax[None, :] / (softmax @ softmax)
    used, bias = np.unique(grams), 0.0
    seen_e, seen_s, seen_b = np.full((len(used), 1), 1e-8), np.full(dimensions, 1e-8), 1e-8
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for _ in range(epochs):
        by_word = np.add.reduceat((embeddings @ softmax)[grams], bag_starts) / bag_sizes
        values = _averages(by_word[tokens], starts)
        worst = np.array([first + np.argmax(part) for first, part in
                          zip(firsts, np.split(values, firsts[1:]), strict=True)])
        error = (1 / (1 + np.exp(-np.clip(values[worst] + bias, -30, 30))) - labels) * balance / len(labels)
        # Back through the worst passages to words and n-grams.
        places = np.concatenate([np.arange(starts[w], starts[w] + sizes[w]) for w in worst])
        each = np.repeat(error / sizes[worst], sizes[worst])
        to_word = np.bincount(tokens[places], each, len(bags)) / bag_sizes
        to_gram = np.bincount(grams, to_word[bag_of], BUCKETS)[used]
        step_e, step_s = to_gram[:, None] * softmax[None, :], embeddings[used].T @ to_gram
        seen_e += np.square(step_e).mean()
        seen_s += np.square(step_s)
        seen_b += error.sum() ** 2
        embeddings[used] -= RATE * step_e / np.sqrt(seen_e)
        softmax -= 0.3 * step_s / np.sqrt(seen_s)
        bias -= 0.5 * error.sum() / np.sqrt(seen_b)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = embeddings[used] @ softmax
    return ToxicityModel(weights, float(bias))


class _WordShares(dict):
    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.weights = model.weights.tolist()

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        core = bare(word)
        if core == word:
            bag = subwords(word)
            share = sum(map(self.weights.__getitem__, bag)) / len(bag)
        else:
            share = self[core]
        self[word] = share
        return share


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents(doc_id, text)``; score is the probability of toxic text.

    A null or empty text gets the score of a text without evidence.  Repeated
    rows and null ids keep their rows; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = _WordShares(model)
        for batch in slices(batches, "text"):
            found = np.empty(batch.num_rows)
            for i, text in enumerate(texts_of(batch.column("text"))):
                words = text.lower().split()
                values = np.fromiter(map(shares.__getitem__, words), dtype=np.float64, count=len(words))
                found[i] = _averages(values, passage_ends(len(words))).max() if words else 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(found + model.bias, -30, 30))))],
                names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
