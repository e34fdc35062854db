"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained here, in numpy, on a bounded sample of labelled texts. It gives every byte
position of a text language probabilities; a text's are their mean over all its positions.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.storage import add_from_text, documents, hashed_share, stored

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
PREDICTION = "struct<lang:string,score:double>"
# The recurrence starts anew every WINDOW bytes, which bounds its memory; windows cover the whole text.
WINDOW = 128
HIDDEN = 8
# Training reads about this many texts, but so many of every language that has them, and this many
# characters from a hashed place in each.
SAMPLE_TEXTS = 4000
LEAST_TEXTS = 20
SAMPLE_BYTES = 4 * WINDOW
STEPS = 250
BATCH = 128


class Cell(NamedTuple):
    """One direction: gate inputs by byte, recurrent weights, and output weights."""

    inputs: np.ndarray
    recurrent: np.ndarray
    out: np.ndarray


class Network(NamedTuple):
    """Both directions, the output bias and the languages in order."""

    forward: Cell
    backward: Cell
    bias: np.ndarray
    languages: list[str]


def advance(cell: Cell, byte: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the recurrence: new state, both gates, candidate, and its recurrent part."""
    hidden = state.shape[1]
    gates, back = cell.inputs[byte], state @ cell.recurrent
    both = gates[:, :2 * hidden] + back[:, :2 * hidden]
    np.negative(both, out=both)
    np.exp(both, out=both)
    both += 1
    np.reciprocal(both, out=both)
    reset, keep = both[:, :hidden], both[:, hidden:]
    inner = back[:, 2 * hidden:]
    candidate = np.tanh(gates[:, 2 * hidden:] + reset * inner)
    return candidate + keep * (state - candidate), reset, keep, candidate, inner


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows as rows of bytes, longest first, with each one's length and text."""
    flat = np.frombuffer(b"".join(texts) + bytes(WINDOW), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    number = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(texts)), number)
    place = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * WINDOW
    length = np.minimum(sizes[text] - place, WINDOW)
    order = np.argsort(-length, kind="stable")
    start = ((np.cumsum(sizes) - sizes)[text] + place)[order]
    return flat[start[:, None] + np.arange(WINDOW)], length[order], text[order]


def window_probabilities(net: Network, rows: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Sum of the language probabilities over each window's positions; longest windows first."""
    active = np.searchsorted(-length, -np.arange(WINDOW), side="left")  # windows that reach a position
    logits = np.empty((WINDOW, len(rows), len(net.languages)), np.float32)
    total = np.zeros((len(rows), len(net.languages)))
    columns = np.ascontiguousarray(rows.T)
    state = np.zeros((len(rows), HIDDEN), np.float32)
    for t in range(WINDOW):
        if not (n := active[t]):
            break
        state = advance(net.forward, columns[t, :n], state[:n])[0]
        logits[t, :n] = state @ net.forward.out + net.bias
    state = np.zeros((len(rows), HIDDEN), np.float32)
    for t in reversed(range(WINDOW)):
        if n := active[t]:
            state[:n] = advance(net.backward, columns[t, :n], state[:n])[0]
            odds = np.exp(logits[t, :n] + state[:n] @ net.backward.out)
            total[:n] += odds / odds.sum(axis=1, keepdims=True)
    return total


def probabilities(net: Network, texts: list[bytes], at_once: int = 2048) -> np.ndarray:
    """Language probabilities of whole texts: the mean over all byte positions; 0 for an empty text."""
    rows, length, text = windows_of(texts)
    total = np.zeros((len(texts), len(net.languages)))
    for at in range(0, len(rows), at_once):
        part = slice(at, at + at_once)
        found = window_probabilities(net, rows[part], length[part])
        for language in range(found.shape[1]):
            total[:, language] += np.bincount(text[part], found[:, language], len(texts))
    return total / np.maximum([len(t) for t in texts], 1)[:, None]


def gradients(net: Network, rows: np.ndarray, target: np.ndarray) -> tuple[list[np.ndarray], float]:
    """Backpropagation through time of the cross entropy at every position of full windows."""
    trace = {}
    logits = np.repeat(net.bias[None], WINDOW * len(rows), 0).reshape(WINDOW, len(rows), -1)
    for name, cell, times in (("f", net.forward, range(WINDOW)), ("b", net.backward, range(WINDOW - 1, -1, -1))):
        state, trace[name] = np.zeros((len(rows), HIDDEN), np.float32), []
        for t in times:
            step = advance(cell, rows[:, t], state)
            trace[name].append((t, state, *step))
            state = step[0]
            logits[t] += state @ cell.out
    odds = np.exp(logits - logits.max(axis=2, keepdims=True))
    odds /= odds.sum(axis=2, keepdims=True)
    hit = odds[:, np.arange(len(rows)), target]
    loss = float(-np.log(hit + 1e-9).mean())
    odds[:, np.arange(len(rows)), target] -= 1
    error = (odds / (WINDOW * len(rows))).astype(np.float32)
    found = []
    for name, cell in (("f", net.forward), ("b", net.backward)):
        inputs, recurrent, out = (np.zeros_like(x) for x in cell)
        back = np.zeros((len(rows), HIDDEN), np.float32)
        for t, before, state, reset, keep, candidate, inner in reversed(trace[name]):
            out += state.T @ error[t]
            back += error[t] @ cell.out.T
            d_candidate = back * (1 - keep) * (1 - candidate * candidate)
            d_keep = back * (before - candidate) * keep * (1 - keep)
            d_reset = d_candidate * inner * reset * (1 - reset)
            gates = np.hstack([d_reset, d_keep, d_candidate])
            order = np.argsort(rows[:, t], kind="stable")
            byte, first = np.unique(rows[order, t], return_index=True)
            inputs[byte] += np.add.reduceat(gates[order], first)
            gates[:, 2 * HIDDEN:] *= reset
            recurrent += before.T @ gates
            back = back * keep + gates @ cell.recurrent.T
        found += [inputs, recurrent, out]
    return [*found, error.sum(axis=(0, 1))], loss


def train(texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 7) -> Network:
    """Fit a network to labelled texts; every language is drawn equally often.

    A text shorter than a window is repeated to fill it.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    cells = [(rng.normal(0, 0.3, (256, 3 * HIDDEN)), rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)),
              rng.normal(0, 0.1, (HIDDEN, len(languages)))) for _ in range(2)]
    weights = [x.astype(np.float32) for cell in cells for x in cell] + [np.zeros(len(languages), np.float32)]
    rows, length, text = windows_of([t if len(t) >= WINDOW else (t * WINDOW)[:WINDOW] for t in texts])
    rows, text = rows[length == WINDOW], text[length == WINDOW]
    target = np.searchsorted(languages, labels)[text]
    chance = 1 / np.bincount(target, minlength=len(languages))[target]
    chance /= chance.sum()
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]

    def net() -> Network:
        return Network(Cell(*weights[:3]), Cell(*weights[3:6]), weights[6], languages)

    for step in range(1, steps + 1 if len(languages) > 1 else 1):
        pick = rng.choice(len(rows), BATCH, p=chance)
        slopes, _ = gradients(net(), rows[pick], target[pick])
        size = min(1.0, 1.0 / (np.sqrt(sum(float((g * g).sum()) for g in slopes)) + 1e-9))
        rate = 0.02 * (1 - step / (steps + 1))
        for weight, slope, (mean, square) in zip(weights, slopes, moments, strict=True):
            slope = slope * size
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return net()


def texts_of_each(rows: list[int]) -> int:
    """How many texts to take of each language at most, from the languages' numbers of rows.

    What small languages leave of ``SAMPLE_TEXTS`` goes to the larger ones.
    """
    left, most = SAMPLE_TEXTS, LEAST_TEXTS
    for place, count in enumerate(sorted(rows)):
        most = max(LEAST_TEXTS, left // (len(rows) - place))
        left -= min(count, most)
    return most


def train_on_sample(docs: DataFrame, allowed: Column, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Network | None:
    """Train on a bounded number of texts of every language among the labelled rows that ``allowed``
    selects, those with the smallest hashes of their key; None if there are none."""
    size = F.greatest(F.length(text) - SAMPLE_BYTES, F.lit(0)) + 1
    part = F.substring(F.col(text), F.pmod(F.xxhash64(key, F.lit(1)), size).cast("int") + 1, F.lit(SAMPLE_BYTES))
    labelled = docs.where(allowed & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(key).alias("key"), part.alias("text"), F.col(lang).alias("lang"))
    counts = stored(labelled.groupBy("lang").agg(F.count("*").alias("rows")), "languages")
    most = texts_of_each([r["rows"] for r in counts.select("rows").collect()])
    drawn = labelled.join(F.broadcast(counts), "lang").where(hashed_share("key", F.col("rows"), most)).select(
        F.xxhash64("key").alias("rank"), "text", "lang").collect()
    taken, rows = Counter(), []
    for row in sorted(drawn):
        if taken[row["lang"]] < most:
            taken[row["lang"]] += 1
            rows.append(row)
    return train([r["text"].encode().lower() for r in rows], [r["lang"] for r in rows]) if rows else None


def add_language(docs: DataFrame, net: Network | None, text: str = "text", out: str = "language") -> DataFrame:
    """Add a struct of the predicted language and its mean probability; all other columns stay.

    A null text, one without a letter, and any text without a trained network are ``und`` with 0.
    """
    def predict(texts: pa.Array) -> pa.Array:
        texts = [t or b"" for t in texts.to_pylist()]
        found = [net is not None and LETTER.search(t.decode()) is not None for t in texts]
        lang, score = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if places := [i for i, f in enumerate(found) if f]:
            chances = probabilities(net, [texts[i].lower() for i in places])
            for i, best, chance in zip(places, chances.argmax(axis=1).tolist(), chances.max(axis=1).tolist(), strict=True):
                lang[i], score[i] = net.languages[best], min(chance, 1.0)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return add_from_text(docs, text, out, PREDICTION, predict)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of them, by a hash of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, data_dir)
    net = train_on_sample(docs, ~held_out)
    return add_language(docs.select("doc_id", "text"), net).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
