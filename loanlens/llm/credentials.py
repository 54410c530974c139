"""Secrets in texts: patterns find the known kinds, inferred grammars find their like.

Credentials that the patterns find are the labelled examples. The prefix tree of each
kind's examples is folded into a probabilistic automaton by merging states whose
continuations are statistically compatible; one more automaton is inferred from
ordinary words. A long token that no pattern covers is a secret if a credential
automaton finds it about as likely as its own examples, and clearly likelier than a
compound of ordinary words and numbers.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from loanlens.session import materialize

#: Names before a value, in either case of the basic letters.
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{12,}"
_HEX = r"[0-9a-f]{32,}"
#: Tokens that the automata judge: runs long enough to hold a key.
_CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "format")

#: Examples per kind, and ordinary tokens, that the automata are inferred from.
SAMPLE = 1000
#: Longer credentials are found like any others, but are no examples for a grammar.
EXAMPLE_CHARS = 512
#: Natural logarithm by which a credential grammar must beat ordinary words, per character.
MARGIN = 0.3
#: Share of a grammar's held-back examples that may be less likely than a secret has to be.
ATYPICAL = 0.005
SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Automaton:
    """Per state, the logarithm of each next character's probability with its state, and of the end's."""

    moves: tuple[dict[str, tuple[int, float]], ...]
    ends: tuple[float, ...]
    unseen: tuple[float, ...]

    def log_probability(self, token: str) -> float:
        """Logarithm of the token's probability; an unseen character leaves the state as it is."""
        state, total = 0, 0.0
        for char in token:
            state, step = self.moves[state].get(char) or (state, self.unseen[state])
            total += step
        return total + self.ends[state]

    def likelihood(self, token: str) -> float:
        """Logarithm of the token's probability, per character."""
        return self.log_probability(token) / (len(token) + 1)


def infer_automaton(examples: list[str], alpha: float = 0.05, signs: int = 70) -> Automaton:
    """Fold the examples' prefix tree into an automaton.

    A state merges with the one that makes its continuations likeliest, unless the
    frequencies of some continuation differ beyond the Hoeffding bound at level
    ``alpha`` for all. ``signs`` is
    how many characters could follow, for the probability of unseen ones.
    """
    seen, ended, moves = [0], [0], [{}]
    for example in sorted(examples):
        state = 0
        seen[0] += 1
        for char in example:
            if char not in moves[state]:
                moves[state][char] = len(moves)
                seen.append(0)
                ended.append(0)
                moves.append({})
            state = moves[state][char]
            seen[state] += 1
        ended[state] += 1
    passed = [{c: seen[t] for c, t in m.items()} for m in moves]
    rare = 0.05  # weight of what was never seen
    bound = math.sqrt(0.5 * math.log(2 / alpha))

    def differ(a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > bound * (n ** -0.5 + m ** -0.5)

    def compatible(kept: int, other: int) -> bool:
        pairs = [(kept, other)]
        while pairs:
            a, b = pairs.pop()
            if not seen[a] or not seen[b] or bound * (seen[a] ** -0.5 + seen[b] ** -0.5) >= 1:
                continue  # too few to tell, and so is all that follows in the tree
            if differ(ended[a], seen[a], ended[b], seen[b]):
                return False
            for char in passed[a].keys() | passed[b].keys():
                if differ(passed[a].get(char, 0), seen[a], passed[b].get(char, 0), seen[b]):
                    return False
                if char in moves[a] and char in moves[b]:
                    pairs.append((moves[a][char], moves[b][char]))
        return True

    def fit(kept: int, other: int) -> float:
        """Logarithm of the probability that the state gives to the other's continuations."""
        pairs, total = [(kept, other)], 0.0
        while pairs:
            a, b = pairs.pop()
            size = seen[a] + rare * (signs + 1)
            total += ended[b] * math.log((ended[a] + rare) / size)
            for char, target in moves[b].items():
                total += passed[b][char] * math.log((passed[a].get(char, 0) + rare) / size)
                if char in moves[a]:
                    pairs.append((moves[a][char], target))
        return total

    def fold(kept: int, other: int) -> None:
        pairs = [(kept, other)]
        while pairs:
            a, b = pairs.pop()
            seen[a] += seen[b]
            ended[a] += ended[b]
            for char, target in moves[b].items():
                passed[a][char] = passed[a].get(char, 0) + passed[b][char]
                if char in moves[a]:
                    pairs.append((moves[a][char], target))
                else:
                    moves[a][char] = target

    states, at = [0], 0
    known = {0}
    while at < len(states):
        state = states[at]
        at += 1
        for char in sorted(moves[state]):
            target = moves[state][char]
            if target in known:
                continue
            like = max((s for s in states if compatible(s, target)), key=lambda s: fit(s, target), default=None)
            if like is None:
                known.add(target)
                states.append(target)
            else:
                moves[state][char] = like
                fold(like, target)
                at = 0  # any state on the way may have new followers
                break
    number = {s: i for i, s in enumerate(states)}
    total = [seen[s] + rare * (signs + 1) for s in states]
    return Automaton(
        tuple({c: (number[t], math.log((passed[s][c] + rare) / n)) for c, t in moves[s].items()}
              for s, n in zip(states, total)),
        tuple(math.log((ended[s] + rare) / n) for s, n in zip(states, total)),
        tuple(math.log(rare / n) for n in total))


#: What identifiers, paths and dates are put together from.
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+|[^A-Za-z0-9]")


@dataclass(frozen=True)
class Grammar:
    """The automaton of a kind of credentials, and how likely a token of its format is at least."""

    automaton: Automaton
    least: float


@dataclass(frozen=True)
class Formats:
    """The grammars of credentials, by kind, and the automaton of ordinary words in small letters."""

    credentials: dict[str, Grammar]
    words: Automaton

    def ordinary(self, token: str) -> float:
        """Logarithm of the token's probability as a compound of words, numbers and signs, per character."""
        total = 0.0
        for part in _PARTS.findall(token):
            total += math.log(1 / 3)  # word, number or sign
            if part.isalpha():
                total += self.words.log_probability(part.lower())
            elif part.isdigit():
                total += len(part) * math.log(1 / 10) + (len(part) - 1) * math.log(3 / 4) + math.log(1 / 4)
        return total / (len(token) + 1)

    def is_secret(self, token: str) -> bool:
        least = self.ordinary(token) + MARGIN
        return any(g.automaton.likelihood(token) >= max(g.least, least) for g in self.credentials.values())


def infer_grammar(examples: list[str]) -> Grammar:
    """Infer the automaton from three quarters of the examples and the least likelihood from the others."""
    placed = sorted(set(examples), key=lambda e: zlib.crc32(e.encode()))
    automaton = infer_automaton([e for i, e in enumerate(placed) if i % 4 or len(placed) < 4])
    likely = sorted(automaton.likelihood(e) for e in placed[::4])
    return Grammar(automaton, likely[int(ATYPICAL * len(likely))])


def _sampled(values: DataFrame, size: int) -> DataFrame:
    """At most ``size`` distinct values of each kind, those with the least hashes.

    Hashes are even, so twice the share that ``size`` is of a kind holds them all,
    and no task has to order every value of a kind.
    """
    values = materialize(values.distinct())
    share = values.groupBy("kind").agg((2 * size / F.count("*")).alias("_share"))  # one row per kind
    place = F.xxhash64("value")
    order = Window.partitionBy("kind").orderBy(place, "value")
    return (values.join(F.broadcast(share), "kind").where(place / 2.0**64 + 0.5 <= F.col("_share"))
            .withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= size).drop("_at", "_share"))


def learn_formats(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> Formats:
    """Infer the grammars from the texts: ``sample`` credentials of each kind, as many ordinary words.

    Credentials are sought in all texts; ordinary words come from ``sample`` texts. Only
    credentials of up to ``EXAMPLE_CHARS`` characters are examples. A kind without
    examples has no grammar.
    """
    value = F.coalesce(F.col(text), F.lit(""))

    def found(kind: str, pattern: str, group: int, least: int) -> DataFrame:
        return (docs.where(value.rlike(pattern))
                .select(F.lit(kind).alias("kind"),
                        F.explode(F.regexp_extract_all(value, F.lit(pattern), F.lit(group))).alias("value"))
                .where(F.length("value").between(least, EXAMPLE_CHARS)))

    labelled = found("assign", _ASSIGN, 1, 8).union(found("access", _ACCESS, 0, 16)).union(found("hex", _HEX, 0, 32))
    # The limit falls on hashes alone, so no task gathers texts.
    place = F.xxhash64(value)
    last = docs.select(place.alias("at")).distinct().orderBy("at").limit(sample).agg(F.max("at")).first()[0]
    few = docs.where(place <= F.lit(last)).select(value.alias("value"))
    usual = F.regexp_replace("value", f"{_ASSIGN}|{_ACCESS}|{_HEX}", " ")
    words = few.select(F.lit("ordinary").alias("kind"), F.explode(F.regexp_extract_all(
        F.lower(usual), F.lit("[a-z]{2,%d}" % EXAMPLE_CHARS), F.lit(0))).alias("value"))
    examples: dict[str, list[str]] = {}
    for row in _sampled(labelled, sample).union(_sampled(words, sample)).collect():
        examples.setdefault(row["kind"], []).append(row["value"])
    words = infer_automaton(examples.pop("ordinary", []))
    return Formats({kind: infer_grammar(values) for kind, values in sorted(examples.items())}, words)


class _Scanner:
    def __init__(self, formats: Formats):
        self.formats = formats
        self.assign, self.access, self.hex, self.candidate = (
            re.compile(p, re.ASCII) for p in (_ASSIGN, _ACCESS, _HEX, _CANDIDATE))

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """All secrets by start, then by kind as listed."""
        found = []
        small = text.lower()
        if any(name in small for name in _NAMES):
            found += [("assign", *m.span()) for m in self.assign.finditer(text) if len(m[1]) >= 8]
        if "AKIA" in text:
            found += [("access", *m.span()) for m in self.access.finditer(text)]
        runs = [m.span() for m in self.candidate.finditer(text)]
        for start, end in runs:
            found += [("hex", *m.span()) for m in self.hex.finditer(text, start, end)]
        if runs:
            known = sorted(span[1:] for span in found)
            found += [("format", start, end) for start, end in runs
                      if not any(a < end and start < b for a, b in known)
                      and self.formats.is_secret(text[start:end])]
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, formats: Formats, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the secrets of each row's whole text: an array of (kind, start, end), by start.

    Kinds are ``assign`` (a named value), ``access`` (an access key id), ``hex`` (a
    long hexadecimal key) and ``format`` (likely by its grammar). Positions are code
    points, ends exclusive. Null and empty texts have none. Rows and other columns
    stay; a column named ``into`` is replaced.
    """
    scanner = _Scanner(formats)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in scanner.spans(t or "")]
                         for t in texts.to_pylist()], span)

    return docs.withColumn(into, spans(F.col(text)))


def redacted(text: Column, secrets: Column) -> Column:
    """The text with each secret replaced by ``[secret]``; overlapping ones by one mark."""
    @F.arrow_udf("string")
    def cover(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, done = [], 0
            for s in found or []:
                if s["start"] >= done:
                    parts += [value[done:s["start"]], "[secret]"]
                done = max(done, s["end"])
            out.append("".join(parts) + value[done:] if parts else value)
        return pa.array(out, pa.string())

    return F.when(F.size(secrets) > 0, cover(text, secrets)).otherwise(text)
