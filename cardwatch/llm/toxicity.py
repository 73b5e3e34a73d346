"""Score texts for toxicity with a recurrent network over overlapping windows.

Each word enters as three numbers: how much more often the word itself occurs
in toxic labelled texts than in others, and the greatest and mean of the same
for its character n-grams, which also covers inflected and unseen words. A
bidirectional gated recurrent network with attention pooling reads windows of
words; a text's score comes from its highest window, so one passage in a very
long text counts fully.
"""

from __future__ import annotations

import uuid
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import per_batch, text_bytes, whole_text
from .recurrent import Arrays, forward, sigmoid, train

#: Words in a window, and from one window to the next.
WINDOW, STRIDE = 48, 36
#: The network is fitted on at most this many labelled texts of either class, each of at most so many bytes.
TRAINING_TEXTS, TRAINING_BYTES = 4000, 20_000
#: Hashed words and n-grams, and the n-grams' length in characters.
SLOTS, GRAM = 1 << 18, 5
#: Characters above which a word is read in parts.
PART = 60
#: Texts of both classes, in their usual shares, that every word is taken to occur in beforehand.
PRIOR = 2.0
#: Words remembered by a worker, and windows scored at once.
WORDS, WINDOWS = 700_000, 4096


def words_of(text: bytes) -> list[bytes]:
    """What stands between ASCII white space, long words in parts that overlap so that no n-gram is cut."""
    words = text.split()
    if max(map(len, words), default=0) <= PART:
        return words
    out, step = [], PART - GRAM + 1
    for word in words:
        if len(word) <= PART:
            out.append(word)
        else:
            chars = word.decode("utf-8", "replace")
            out += [chars[i:i + PART].encode() for i in range(0, max(1, len(chars) - GRAM + 1), step)]
    return out


def slots_of(word: bytes) -> list[int]:
    """Slots of the word and then of its n-grams, ends marked, in lower case and without outer marks."""
    text = word.decode("utf-8", "replace").lower().strip(".,;:!?\"'()|*#$%&")
    marked = f"<{text}>"
    parts = [marked, *("+" + marked[i:i + GRAM] for i in range(max(1, len(marked) - GRAM + 1)))]
    return [zlib.crc32(x.encode()) % SLOTS for x in parts]


def slot_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct slots of each text's words and n-grams."""
    known: dict[bytes, np.ndarray] = {}
    split = [set(words_of(text)) for text in texts]
    for word in set().union(*split):
        known[word] = np.array(slots_of(word), np.int32)
    return [np.unique(np.concatenate([known[w] for w in words] or [np.zeros(0, np.int32)])) for words in split]


def odds(slots: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """Per slot the log ratio of its rate in toxic texts to that in others, near 0 if rare."""
    counts = np.stack([np.bincount(np.concatenate([s for s, y in zip(slots, label, strict=True) if y == k]), minlength=SLOTS) for k in (0, 1)])
    sizes = np.array([(label == 0).sum(), (label == 1).sum()])[:, None]
    smooth = np.log(counts / sizes + PRIOR / sizes.sum())
    return (smooth[1] - smooth[0]).astype(np.float32)


@dataclass
class WordInputs:
    """Turns words into network inputs, remembering those seen. Row 0 is for places without a word."""

    odds: np.ndarray
    known: dict[bytes, int] = field(default_factory=dict)
    rows: np.ndarray = field(default_factory=lambda: np.zeros((1024, 3), np.float32))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The row in ``rows`` of each word."""
        try:
            return np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))
        except KeyError:
            pass
        for word in set(words).difference(self.known):
            number = self.known[word] = len(self.known) + 1
            if number == len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            whole, *grams = self.odds[slots_of(word)]
            self.rows[number] = whole, max(grams), sum(grams) / len(grams)
        return np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))


def windows_of(numbers: np.ndarray) -> np.ndarray:
    """All overlapping windows over a text's words; the last is filled up with 0. No words give one empty window."""
    n = max(1, -(-(len(numbers) - WINDOW) // STRIDE) + 1)
    filled = np.zeros((n - 1) * STRIDE + WINDOW, np.int32)
    filled[:len(numbers)] = numbers
    return np.lib.stride_tricks.sliding_window_view(filled, WINDOW)[::STRIDE]


def score_windows(network: Arrays, inputs: WordInputs, windows: np.ndarray) -> np.ndarray:
    """Log-odds of each window, some at a time."""
    return np.concatenate([forward(network, inputs.rows[part.T], part.T > 0)[0]
                           for part in np.split(windows, range(WINDOWS, len(windows), WINDOWS))])


@dataclass
class Model:
    """The words' odds, the network, and the line that turns a text's highest log-odds into a calibrated score."""

    odds: np.ndarray
    network: Arrays
    line: tuple[float, float]

    def score(self, texts, inputs: WordInputs) -> np.ndarray:
        """Scores of UTF-8 texts. Windows of many texts are scored together; texts may have any length."""
        best: list[np.ndarray] = []
        held, starts, size = [], [], 0

        def flush() -> None:
            nonlocal held, starts, size
            if held:
                best.append(np.maximum.reduceat(score_windows(self.network, inputs, np.concatenate(held)), starts))
            held, starts, size = [], [], 0

        for text in texts:
            if len(inputs.known) > WORDS:
                flush()
                inputs.known.clear()
            own = windows_of(inputs.numbers(words_of(text)))
            held.append(own)
            starts.append(size)
            size += len(own)
            if size >= WINDOWS:
                flush()
        flush()
        logits = np.concatenate([*best, np.zeros(0, np.float32)]).astype(float)
        return sigmoid(self.line[0] * logits + self.line[1])


def calibration(logit: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit of ``label`` on ``logit``, drawn toward (1, 0), by bounded Newton steps."""
    x, at = np.stack([logit, np.ones_like(logit)], 1), np.array([1.0, 0.0])
    for _ in range(60):
        p = sigmoid(x @ at)
        slope = x.T @ (weight * (p - label)) + (at - [1, 0])
        at = at - np.clip(np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2), slope), -0.5, 0.5)
    return max(float(at[0]), 0.05), float(at[1])


def fit(texts: list[bytes], label: np.ndarray, weight: np.ndarray) -> Model:
    """Fit on labelled texts; ``weight`` is how many texts of the corpus each stands for.

    Odds for the texts that train the network come from the other half, so that
    the network learns how far odds of unseen texts can be trusted. It learns
    from each text's window with the highest n-gram odds.
    """
    fold, slots = np.zeros(len(texts), int), slot_sets(texts)
    for k in (0, 1):  # both halves hold texts of both classes
        fold[np.flatnonzero(label == k)[::2]] = 1
    sides, inputs = [], []
    for k in (0, 1):
        own = np.flatnonzero(fold == k)
        inputs.append(WordInputs(odds([slots[i] for i in np.flatnonzero(fold != k)], label[fold != k])))
        sides.append((own, [windows_of(inputs[k].numbers(words_of(texts[i]))) for i in own]))
    x, order = [], []
    for (own, windows), words in zip(sides, inputs, strict=True):
        for i, w in zip(own, windows, strict=True):
            values = words.rows[w]
            x.append(values[values[..., :2].max((1, 2)).argmax()])
            order.append(i)
    x = np.stack(x, 1)
    network = train(x, (x != 0).any(2), label[order])
    best = np.zeros(len(texts))
    for (own, windows), words in zip(sides, inputs, strict=True):
        sizes = np.cumsum([0, *map(len, windows)])[:-1]
        best[own] = np.maximum.reduceat(score_windows(network, words, np.concatenate(windows)), sizes)
    return Model(odds(slots, label), network, calibration(best, label, weight))


def training_rows(docs: DataFrame, labels: DataFrame) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A bounded draw of labelled texts, by a hash of the id: at most ``TRAINING_TEXTS`` of either class."""
    known = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").alias("label"))
    known = known.filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, min(1.0, 0.9 * TRAINING_TEXTS / counts.get(1, 1))).otherwise(min(1.0, 0.9 * TRAINING_TEXTS / counts.get(0, 1)))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = (docs.select("doc_id", whole_text().alias("text")).filter(F.octet_length("text") <= TRAINING_BYTES)
            .join(F.broadcast(drawn), "doc_id").orderBy(F.xxhash64("doc_id")).collect())
    label = np.array([r.label for r in rows], float)
    taken = {k: max(1, (label == k).sum()) for k in (0, 1)}
    weight = np.array([counts[int(k)] / taken[int(k)] for k in label])
    return [r.text.encode() for r in rows], label, weight * len(rows) / max(weight.sum(), 1)


_remembered: dict[str, WordInputs] = {}


def remembered(name: str, model: Model) -> WordInputs:
    """The word inputs that this worker process holds for the model ``name``; others are let go."""
    if name not in _remembered:
        _remembered.clear()
        _remembered[name] = WordInputs(model.odds)
    return _remembered[name]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    The model learns from ``labels.toxic`` of rows whose id's CRC-32 is not 0
    modulo 5; others are held out. Only the text enters a score. Null texts
    count as empty. Without labelled texts of both classes every score is the
    share of toxic ones, or one half. An empty table gives no rows.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    texts, label, weight = training_rows(docs, labels)
    if len(set(label)) < 2 or min((label == 0).sum(), (label == 1).sum()) < 4:
        share = float(label.mean()) if len(label) else 0.5
        return rows.select("doc_id", "held_out", F.lit(share).alias("score"), F.lit(int(share >= 0.5)).alias("predicted"))
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, label, weight))
    name = uuid.uuid4().hex

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        score = model.value.score(text_bytes(batch.column("text")), remembered(name, model.value))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("held_out"), pa.array(score, pa.float64()), pa.array((score >= 0.5).astype(np.int32))],
            ["doc_id", "held_out", "score", "predicted"])

    return rows.mapInArrow(per_batch(step), "doc_id long, held_out boolean, score double, predicted int")
