"""Toxicity of texts: a small bidirectional recurrent network over overlapping windows.

Words enter as evidence for toxicity that labelled texts give, once by the word and
once by its groups of four characters, which also covers words never seen. Gated recurrent units
read each word with those around it in both directions, attention weighs their states
over a window, and a text scores as its most toxic window. The network is trained with
numpy on a bounded sample of labelled texts, and then scores every window of every
text: one starts at each word. Each word is read once for all windows that hold it.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loanlens.llm.tokens import UnitCache

#: Labelled texts of each class to learn from, at most.
SAMPLE = 1000
#: Words in a window, and words around it that are read along with it, at least.
WINDOW, CONTEXT = 32, 16
UNITS, INPUTS = 8, 4
#: Texts that score as much or more are toxic.
THRESHOLD = 0.3
#: Stretches of one window's length that are read together, and words that are held at a time, about.
_BATCH, _HELD = 1024, 60_000


def split_words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _bare(word: str) -> str:
    return word.strip(string.punctuation + "¿¡«»“”„’")


def _grams(word: str) -> set[str]:
    marked = f"<{word}>"
    return {marked[i:i + 4] for i in range(max(len(marked) - 3, 1))}


@dataclass(frozen=True)
class Evidence:
    """How strongly words and character groups speak for a toxic text, in standard errors."""

    words: dict[str, float]
    grams: dict[str, float]

    def inputs(self, word: str) -> tuple[float, ...]:
        """The network's inputs for a word as it stands in a text."""
        word = _bare(word)
        grams = [self.grams.get(g, 0.0) for g in _grams(word)]
        return self.words.get(word, 0.0), max(grams), sum(grams) / len(grams), min(len(word), 20) / 20


def gather_evidence(texts: list[list[str]], toxic: np.ndarray, fold: np.ndarray) -> list[Evidence]:
    """Log odds of words and groups between the classes, over their standard error.

    First from all texts, then for each fold from the texts outside it.
    """
    folds = range(int(fold.max(initial=-1)) + 1)
    sizes = np.array([[(fold == f)[toxic == c].sum() for c in (0, 1)] for f in folds]).reshape(-1, 2)

    def weigh(parts: Callable[[str], Iterable[str]]) -> list[dict[str, float]]:
        numbers: dict[str, int] = {}
        known = UnitCache(lambda word: tuple(numbers.setdefault(p, len(numbers)) for p in parts(_bare(word))))
        found = [np.fromiter(set(chain.from_iterable(known[w] for w in set(text))), "i4") for text in texts]
        table = np.zeros((len(folds), 2, len(numbers)), "i4")
        for own, label, f in zip(found, toxic, fold):
            table[f, label, own] += 1
        # Whatever occurs in one text only says nothing about others.
        often = table.sum(axis=(0, 1)) > 1
        table, names = table[:, :, often], [name for name, kept in zip(numbers, often) if kept]
        out = []
        for skip in (None, *folds):
            keep = [f for f in folds if f != skip]
            clean, bad = table[keep].sum(axis=0) + 0.5
            n = np.maximum(sizes[keep].sum(axis=0), 1)
            bad = bad - 0.5 + 0.5 * n[1] / n[0]
            z = (np.log(bad / n[1]) - np.log(clean / n[0])) / np.sqrt(1 / bad + 1 / clean)
            out.append({names[i]: float(v) for i, v in zip(np.flatnonzero(abs(z) >= 1),
                                                           np.clip(z[abs(z) >= 1], -4, 4) / 2)})
        return out

    return [Evidence(w, g) for w, g in zip(weigh(lambda word: (word,)), weigh(_grams))]


def _sigmoid(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Two gated recurrent layers, one per direction, attention over their states, one output."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None, seed: int = 0):
        random = np.random.default_rng(seed)

        def start(*shape):
            return (random.normal(size=shape) / np.sqrt(shape[0])).astype("f4")

        self.weights = weights or {
            **{f"{name}_{way}": value for way in "fb" for name, value in (
                ("x", start(INPUTS, 3 * UNITS)), ("h", start(UNITS, 3 * UNITS)), ("c", np.zeros(3 * UNITS, "f4")))},
            "attend": start(2 * UNITS, UNITS), "query": start(UNITS, 1),
            "out": start(2 * UNITS, 1), "bias": np.zeros(1, "f4")}

    def _read(self, inputs: np.ndarray, way: str, keep: bool):
        """States of one direction over (time, window, input) projections; gates too if ``keep``."""
        recur = self.weights[f"h_{way}"]
        state = np.zeros((inputs.shape[1], UNITS), "f4")
        states, gates = np.empty((*inputs.shape[:2], UNITS), "f4"), []
        order = range(len(inputs)) if way == "f" else range(len(inputs) - 1, -1, -1)
        for t in order:
            through = state @ recur
            both = _sigmoid(inputs[t, :, :2 * UNITS] + through[:, :2 * UNITS])
            update, reset = both[:, :UNITS], both[:, UNITS:]
            new = np.tanh(inputs[t, :, 2 * UNITS:] + reset * through[:, 2 * UNITS:])
            if keep:
                gates.append((t, state, update, reset, new, through[:, 2 * UNITS:]))
            state = new + update * (state - new)
            states[t] = state
        return states, gates

    def _pool(self, states: np.ndarray, mask: np.ndarray):
        w = self.weights
        keys = np.tanh(states @ w["attend"])
        raw = np.where(mask, (keys @ w["query"])[:, :, 0], -30)
        share = np.exp(raw - raw.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return keys, share, pooled, (pooled @ w["out"])[:, 0] + w["bias"][0]

    def project(self, words: np.ndarray) -> dict[str, np.ndarray]:
        """What each word adds to the gates of either direction, computed once per word."""
        return {way: words.astype("f4") @ self.weights[f"x_{way}"] + self.weights[f"c_{way}"] for way in "fb"}

    def read(self, projected: dict[str, np.ndarray], numbers: np.ndarray, starts: np.ndarray):
        """What attention gives each word of the stretches at ``starts``, and its share of the output.

        Both by (place, stretch). ``numbers`` are those of the words, one after the other.
        """
        before, after = np.arange(-CONTEXT, WINDOW)[:, None], np.arange(WINDOW + CONTEXT)[:, None]
        states = np.concatenate([self._read(projected["f"][numbers[starts + before]], "f", False)[0][CONTEXT:],
                                 self._read(projected["b"][numbers[starts + after]], "b", False)[0][:WINDOW]], axis=2)
        w = self.weights
        return (np.tanh(states @ w["attend"]) @ w["query"])[:, :, 0], (states @ w["out"])[:, :, 0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, by back-propagation through time."""
        w, sides = self.weights, {}
        for way in "fb":
            sides[way] = self._read(x @ w[f"x_{way}"] + w[f"c_{way}"], way, True)
        states = np.concatenate([sides[way][0] for way in "fb"], axis=2)
        keys, share, pooled, raw = self._pool(states, mask)
        slope = ((_sigmoid(raw) - labels) / len(labels)).astype("f4")
        grads = {"out": pooled.T @ slope[:, None], "bias": slope.sum(keepdims=True)}
        d_pooled = slope[:, None] * w["out"][:, 0]
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_raw = share * (d_share - (share * d_share).sum(axis=0))
        d_keys = d_raw[:, :, None] * w["query"][:, 0] * (1 - keys**2)
        grads["query"] = np.einsum("tbk,tb->k", keys, d_raw)[:, None]
        grads["attend"] = np.einsum("tbh,tbk->hk", states, d_keys)
        d_states = share[:, :, None] * d_pooled + d_keys @ w["attend"].T
        for i, way in enumerate("fb"):
            own, recur = d_states[:, :, i * UNITS:(i + 1) * UNITS], w[f"h_{way}"]
            d_x, d_h = np.zeros_like(w[f"x_{way}"]), np.zeros_like(recur)
            d_c, carried = np.zeros(3 * UNITS, "f4"), 0
            for t, before, update, reset, new, through in reversed(sides[way][1]):
                d = own[t] + carried
                d_new = d * (1 - update) * (1 - new**2)
                d_update = d * (before - new) * update * (1 - update)
                d_reset = d_new * through * reset * (1 - reset)
                d_in = np.concatenate([d_update, d_reset, d_new], axis=1)
                d_through = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                d_x += x[t].T @ d_in
                d_c += d_in.sum(axis=0)
                d_h += before.T @ d_through
                carried = d * update + d_through @ recur.T
            grads |= {f"x_{way}": d_x, f"h_{way}": d_h, f"c_{way}": d_c}
        return grads

    def fit(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, rounds: int = 25, rate: float = 0.02) -> None:
        """Train on windows, (time, window, input), with Adam."""
        random = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(rounds):
            order = random.permutation(len(labels))
            for part in np.array_split(order, max(1, len(order) // 200)):
                step += 1
                for k, g in self.gradients(x[:, part], mask[:, part], labels[part]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (
                        np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)


def _window_sums(values: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Sums over the windows that start at each place of each stretch, from (place, stretch).

    A window is the end of one stretch and the beginning of the next, if one ``follows``.
    """
    sums = np.cumsum(values[::-1], axis=0)[::-1]
    heads = np.cumsum(values, axis=0)[:-1, 1:]
    sums[1:, :-1] += np.where(follows[:-1], heads, 0)
    return sums


class _Words:
    """Numbers for words, and what each adds to the network's gates, computed once per word."""

    def __init__(self, evidence: Evidence, network: Network, limit: int = 100_000):
        self.evidence, self.network, self.limit = evidence, network, limit
        self._start()

    def _start(self) -> None:
        self.new: list[tuple[float, ...]] = [(0.0,) * INPUTS]
        self.known = 0
        self.numbers = UnitCache(self._add, limit=2**62)
        self.projected = {way: np.empty((1024, 3 * UNITS), "f4") for way in "fb"}

    def _add(self, word: str) -> int:
        self.new.append(self.evidence.inputs(word))
        return self.known + len(self.new) - 1

    def number(self, text: str | None) -> np.ndarray:
        words = split_words(text)
        return np.fromiter(map(self.numbers.__getitem__, words), "i4", len(words))

    def project(self) -> dict[str, np.ndarray]:
        """What each known word adds to the network's gates, by its number."""
        if self.new:
            total = self.known + len(self.new)
            for way, added in self.network.project(np.array(self.new, "f4")).items():
                if total > len(self.projected[way]):
                    grown = np.empty((total + total // 2, 3 * UNITS), "f4")
                    grown[:self.known] = self.projected[way][:self.known]
                    self.projected[way] = grown
                self.projected[way][self.known:total] = added
            self.known, self.new = total, []
        return self.projected

    def forget(self) -> None:
        """Start anew when there are too many words; their numbers change."""
        if self.known > self.limit:
            self._start()


class Scorer:
    """Scores whole texts with a trained network. ``shift`` puts the threshold where it belongs."""

    def __init__(self, evidence: Evidence, network: Network, shift: float = 0.0):
        self.evidence, self.network, self.shift = evidence, network, shift
        self.words: _Words | None = None

    def __getstate__(self):
        return {**self.__dict__, "words": None}

    def _most_toxic(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log odds of each text's most toxic window, from the numbers of its words."""
        sizes = np.array([len(t) for t in texts])
        stretches = np.maximum(-(-sizes // WINDOW), 1)
        # Texts lie one after the other with an empty stretch before and after each.
        bases = WINDOW * (np.cumsum(stretches + 1) - stretches)
        numbers = np.zeros(WINDOW * (stretches.sum() + len(texts) + 1), "i4")
        there = np.zeros(len(numbers), bool)
        for base, text in zip(bases, texts):
            numbers[base:base + len(text)] = text
            there[base:base + max(len(text), 1)] = True  # a text without words has one empty word
        owner = np.repeat(np.arange(len(texts)), stretches)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        starts = bases[owner] + nth * WINDOW

        projected = self.words.project()
        parts = [self.network.read(projected, numbers, starts[i:i + _BATCH]) for i in range(0, len(starts), _BATCH)]
        attention, output = (np.concatenate(x, axis=1).astype("f8") for x in zip(*parts))
        place = np.arange(WINDOW)[:, None]
        attention = np.exp(attention) * there[starts + place]
        follows = np.append(owner[1:] == owner[:-1], False)
        total = _window_sums(attention, follows)
        full = nth * WINDOW + place <= np.maximum(sizes[owner] - WINDOW, 0)  # other windows would run over the end
        odds = _window_sums(attention * output, follows) / np.where(full, total, 1)
        most = np.where(full, odds, -np.inf).max(axis=0)
        return np.maximum.reduceat(most, np.cumsum(stretches) - stretches) + self.network.weights["bias"][0]

    def log_odds(self, texts: Iterable[str | None]) -> np.ndarray:
        """The log odds of each text's most toxic window. Few texts are held at a time."""
        self.words = self.words or _Words(self.evidence, self.network)
        found, part, held = [np.zeros(0)], [], 0
        for text in texts:
            part.append(self.words.number(text))
            held += max(len(part[-1]), WINDOW)
            if held >= _HELD:
                found.append(self._most_toxic(part))
                part, held = [], 0
                self.words.forget()
        return np.concatenate(found + ([self._most_toxic(part)] if part else []))

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        return _sigmoid(self.log_odds(texts) + self.shift)


def _telling_window(inputs: list[tuple], random) -> tuple[int, int]:
    """Where a text's window with the most evidence starts, and another one at random."""
    strong = np.cumsum([0.0] + [max(x[0], 0) for x in inputs])
    last = max(len(inputs) - WINDOW, 0)
    ends = np.minimum(np.arange(last + 1) + WINDOW, len(inputs))
    return int((strong[ends] - strong[:last + 1]).argmax()), int(random.integers(last + 1))


def _around(inputs: list[tuple], start: int) -> tuple[list[tuple], int, int]:
    """What the network reads of a text's window: its words and those around it, their place, the window's length."""
    first = max(start - CONTEXT, 0)
    return (inputs[first:start + WINDOW + CONTEXT], CONTEXT - (start - first), min(max(len(inputs) - start, 1), WINDOW))


def _examples(windows: list[tuple[list[tuple], int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and mask, by (time, window)."""
    x = np.zeros((WINDOW + 2 * CONTEXT, len(windows), INPUTS), "f4")
    mask = np.zeros(x.shape[:2], bool)
    for i, (near, at, length) in enumerate(windows):
        if near:
            x[at:at + len(near), i] = near
        mask[CONTEXT:CONTEXT + length, i] = True
    return x, mask


def train(texts: list[str | None], toxic: np.ndarray, folds: int = 5,
          stands_for: tuple[float, float] = (1, 1)) -> Scorer:
    """Learn from labelled texts.

    The network trains on evidence that was gathered without the text at hand, as it
    will meet new ones. A toxic text teaches by its most telling window, a clean one
    also by another. The threshold is set where it separates the texts best that the
    training texts were drawn from: a clean and a toxic one stand for so many each.
    Without texts of both classes there is nothing to tell apart, and all texts score 0.
    """
    if not 0 < toxic.sum() < len(texts):
        return Scorer(Evidence({}, {}), Network(), -np.inf)
    same = UnitCache(str)  # one string for each distinct word
    words = [[same[w] for w in split_words(t)] for t in texts]
    fold, random = np.arange(len(texts)) % folds, np.random.default_rng(2)
    evidence, *apart = gather_evidence(words, toxic, fold)
    found, labels = [], []
    known = [UnitCache(own.inputs, limit=20_000) for own in apart]
    for own, label, f in zip(words, toxic, fold):
        inputs = [known[f][w] for w in own]
        starts = _telling_window(inputs, random)[:1 if label else 2]
        found += [_around(inputs, start) for start in starts]
        labels += [label] * len(starts)
    del known
    network = Network()
    network.fit(*_examples(found), np.array(labels, "f4"))
    odds = np.zeros(len(texts))
    for f in range(len(apart)):
        mine = np.flatnonzero(fold == f)
        odds[mine] = Scorer(apart[f], network).log_odds([texts[i] for i in mine])
    order = np.argsort(-odds, kind="stable")
    weight = np.array(stands_for, "f8")[toxic[order]]
    hits = np.cumsum(weight * toxic[order])
    quality = 2 * hits / (np.cumsum(weight) + hits[-1])
    best = int(quality.argmax())
    cut = float(odds[order[best:best + 2]].mean())
    return Scorer(evidence, network, float(np.log(THRESHOLD / (1 - THRESHOLD))) - cut)


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", sample: int = SAMPLE) -> Scorer:
    """Train on at most ``sample`` labelled texts of each class, chosen by hash of their key.

    Rows of ``labels`` without a label are left out. Only the sample reaches the driver.
    The threshold follows the classes' shares among all labels, not those in the sample.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, label)
    counts = {row[label]: row["count"] for row in known.groupBy(label).count().collect()}
    chosen = None
    for value in (0, 1):
        part = known.where(F.col(label) == value).orderBy(F.xxhash64(key), key).limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select(key, text).join(F.broadcast(chosen), key)  # at most 2 * sample rows
            .orderBy(F.xxhash64(key), key).toPandas())
    clean, toxic = (max(counts.get(value, 0) / sample, 1) for value in (0, 1))
    return train(rows[text].tolist(), rows[label].to_numpy("i8"), stands_for=(clean, toxic))


def score_toxicity(docs: DataFrame, scorer: Scorer, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add each whole text's score, from 0 to 1; texts at ``THRESHOLD`` or more are toxic.

    Null and empty texts score as a window without words. Rows and other columns
    stay; a column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.score(text.as_py() for text in texts), "double")
        shared.value.words = None  # Python workers live on after their task, and would keep it

    return docs.withColumn(into, score(F.col(text)))
