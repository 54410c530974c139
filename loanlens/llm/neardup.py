"""Near duplicates by weighted samples of their shingles.

A document is its runs of five words, weighted by how often it has them and how few
other documents do. Consistent weighted sampling draws the same run from two
documents with a probability equal to their weighted Jaccard similarity. Bands of
draws name buckets; in a bucket, every document is compared with the most central
one, and where that leaves any over, all of its documents are linked exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.tokens import small_batches
from loanlens.operators.joins import skew_safe_join
from loanlens.session import materialize, new_work_dir

WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, 14 bands of 4 draws miss 6 pairs of 10,000.
BANDS, DRAWS = 14, 4

#: Shingles fall into so many features, whose document frequencies are counted.
FEATURES = 1 << 18
#: Shingles in a smaller share of the documents have full weight, so that a large
#: group of copies doesn't lower the weight of its own text.
RARE = 0.01
LEAST_WEIGHT = 0.1

#: Documents of one bucket that are compared in one task, about.
BLOCK = 2048

#: Shingles drawn from at a time, which keeps the arrays in the processor's cache.
_CHUNK = 40_000
#: Random numbers of a draw. Shingles that share one are told apart by the rest of their hash.
_LEVELS = 1 << 14
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


#: Which code points are white space; the last entry stands for all higher ones.
_SPACE = np.array([chr(code).isspace() for code in range(0x3001)] + [False])
#: Characters whose words are hashed at a time, about.
_STRETCH = 1 << 20
_BASE = 0x5851F42D4C957F2D


class Shingler:
    """Distinct shingles of a text, in order, and how often each occurs.

    Words are what white space separates, in lower case. A text of fewer than five
    words is one shingle; a blank one has none. A word's hash is a polynomial of its
    characters, summed for all words of a text at once.
    """

    def __init__(self):
        self._grow(1 << 14)

    def _grow(self, size: int) -> None:
        """Powers of the base, and of its inverse, for so many places."""
        self.powers, self.inverse = (
            np.cumprod(np.concatenate([np.ones(1, "u8"), np.full(size - 1, base, "u8")]), dtype="u8")
            for base in (_BASE, pow(_BASE, -1, 2**64)))

    def _words(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        if len(codes) > len(self.powers):
            self._grow(2 * len(codes))
        edges = np.flatnonzero(np.diff(_SPACE[np.minimum(codes, len(_SPACE) - 1)], prepend=True, append=True))
        if not len(edges):
            return np.empty(0, "u8")
        terms = (codes + np.uint32(1)) * self.powers[:len(codes)]
        inner = edges[:-1] if edges[-1] == len(codes) else edges
        return _mixed(np.add.reduceat(terms, inner)[::2] * self.inverse[edges[::2]])

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        text, start, hashes = (text or "").lower(), 0, []
        while start < len(text):
            end = text.find(" ", start + _STRETCH)
            end = len(text) if end < 0 else end
            hashes.append(self._words(text[start:end]))
            start = end
        hashes = np.concatenate([np.empty(0, "u8"), *hashes])
        if not len(hashes):
            return hashes, np.empty(0, "i8")
        n = max(len(hashes) - WORDS + 1, 1)
        runs = hashes[:n].copy()
        for i in range(1, min(WORDS, len(hashes))):
            runs = _mixed(runs) + hashes[i:i + n]
        return np.unique(_mixed(runs), return_counts=True)


def _features(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(46)).astype("i8")


def shingle_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The weight of each feature, from its document frequency over all texts.

    Tasks count on their own, and their counts meet in slices, first in groups of
    tasks; the result has a fixed size, whatever the number of documents.
    """
    slices, groups = 16, 256

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, counts, texts, mark = Shingler(), np.zeros(FEATURES, "i8"), 0, 0
        for batch in small_batches(batches):
            found = [_features(shingler(value.as_py())[0]) for value in batch["text"]]
            counts += np.bincount(np.concatenate(found), minlength=FEATURES)
            texts += len(found)
            mark = hash(texts) % groups
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(slices), pa.int32()), pa.array([mark] * slices, pa.int32()),
             pa.array([texts] * slices, pa.int64()), pa.array([c.tobytes() for c in np.split(counts, slices)])],
            ["part", "group", "texts", "counts"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, "i8") for c in parts["counts"])
        return pd.DataFrame({"part": parts["part"].iloc[:1], "group": 0, "texts": parts["texts"].sum(),
                             "counts": [total.tobytes()]})

    shape = "part int, group int, texts long, counts binary"
    rows = (docs.select(F.col(text).alias("text")).mapInArrow(count, shape)
            .groupBy("part", "group").applyInPandas(add, shape)
            .groupBy("part").applyInPandas(add, shape).orderBy("part").collect())
    if not rows:
        return np.ones(FEATURES, "f4")
    share = np.concatenate([np.frombuffer(r["counts"], "i8") for r in rows]) / max(rows[0]["texts"], 1)
    with np.errstate(divide="ignore"):
        return np.clip(np.log(share) / np.log(RARE), LEAST_WEIGHT, 1).astype("f4")


@dataclass(frozen=True)
class _Draw:
    """The random numbers of one draw, for each level that a shingle's hash can pick."""

    factor: np.uint64
    r: np.ndarray
    beta: np.ndarray
    log_c: np.ndarray
    plain: np.ndarray  # the value of each level for a weight of 1, as an integer, in ascending order


def _ordered(value: np.ndarray) -> np.ndarray:
    """Floats as integers in the same order."""
    bits = value.astype("f4").view("u4")
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))


def _draws(number: int) -> list[_Draw]:
    random = np.random.default_rng(20)
    draws = []
    for _ in range(number):
        # In half the usual precision, as every worker holds all draws.
        r, log_c = random.gamma(2, 1, _LEVELS).astype("f4"), np.log(random.gamma(2, 1, _LEVELS)).astype("f4")
        beta = random.random(_LEVELS).astype("f4")
        order = np.argsort(log_c + r * beta - r)
        r, log_c, beta = r[order], log_c[order], beta[order]
        draws.append(_Draw(np.uint64(int(random.integers(1 << 62)) * 2 + 1), r, beta, log_c,
                           _ordered(log_c + r * beta - r)))
    return draws


def weighted_samples(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray,
                     draws: list[_Draw]) -> np.ndarray:
    """One sample per draw for each document, whose shingles begin at ``starts``.

    For a weight w, the draw's quantised logarithm is t = floor(ln w / r + beta), and
    the shingle with the least ln c - r (t - beta) - r wins; (shingle, t) is the sample.
    Levels are in order of that value for a weight of 1, so among shingles of weight 1
    the least hash wins, and only the others need their values worked out.
    """
    odd = np.flatnonzero(weights != 1)
    logs, owner = np.log(weights[odd]), np.searchsorted(starts, odd, side="right") - 1
    none, half, up = np.uint64(2**64 - 1), np.uint64(0xFFFFFFFF), np.uint64(32)
    out = np.empty((len(starts), len(draws)), "u8")
    for k, draw in enumerate(draws):
        hashes = shingles * draw.factor
        own = hashes[odd]
        hashes[odd] = none
        least = np.minimum.reduceat(hashes, starts)
        best = np.where(least == none, none, draw.plain[least >> np.uint64(50)].astype("u8") << up | (least >> np.uint64(18)) & half)
        if len(odd):
            at, name = own >> np.uint64(50), (own >> np.uint64(18)) & half
            t = np.floor(logs / draw.r[at] + draw.beta[at])
            value = draw.log_c[at] - draw.r[at] * (t - draw.beta[at]) - draw.r[at]
            other = _mixed(own + t.astype("i8").view("u8") * _MIX) & half
            np.minimum.at(best, owner, _ordered(value).astype("u8") << up | np.where(t == 0, name, other))
        out[:, k] = best
    return out


def _weighted(counts: np.ndarray, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return ((1 + np.log(counts)) * weights[_features(shingles)]).astype("f4")


def sketch(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's digest of its text and its band keys; blank texts have no bands."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, draws = Shingler(), _draws(BANDS * DRAWS)

        def bands(parts):
            sizes = [len(s) for s, _ in parts]
            full = np.flatnonzero(sizes)
            out = [None] * len(parts)
            if len(full):
                shingles = np.concatenate([s for s, _ in parts])
                counts = np.concatenate([c for _, c in parts])
                starts = np.cumsum([0] + [sizes[i] for i in full[:-1]])
                drawn = weighted_samples(shingles, _weighted(counts, shingles, shared.value), starts, draws)
                drawn = drawn.reshape(len(full), BANDS, DRAWS)
                keys = drawn[:, :, 0]
                for i in range(1, DRAWS):
                    keys = _mixed(keys) + drawn[:, :, i]
                for i, row in zip(full, _mixed(keys).view("i8")):
                    out[i] = row
            return out

        for batch in small_batches(batches):
            found, parts, held = [], [], 0
            texts = batch["text"].to_pylist()
            for value in texts:
                parts.append(shingler(value))
                held += len(parts[-1][0])
                if held >= _CHUNK:
                    found += bands(parts)
                    parts, held = [], 0
            found += bands(parts)
            digests = [hashlib.md5((v or "").encode("utf-8", "surrogatepass")).digest() for v in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(digests, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                ["key", "digest", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(sketched, f"key {kind}, digest binary, bands array<long>"))


def _similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Jaccard similarity of two sorted shingle sets, weighted or plain, whichever is higher.

    So a pair that shares four fifths of its shingles is never lost to their weights.
    """
    at = np.searchsorted(a[0], b[0])
    at[at == len(a[0])] = 0
    same = a[0][at] == b[0]
    shared = np.minimum(a[1][at[same]], b[1][same]).sum(dtype="f8")
    plain = same.sum()
    return max(shared / (a[1].sum(dtype="f8") + b[1].sum(dtype="f8") - shared),
               plain / (len(a[0]) + len(b[0]) - plain))


def _shingle_sets(docs: DataFrame, weights: np.ndarray, key: str, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sets(batches):
        shingler = Shingler()
        for batch in batches:
            found = [shingler(value) for value in batch["text"]]
            short = [(s >> np.uint64(32)).astype("u4") for s, _ in found]
            yield pd.DataFrame({"key": batch["key"], "shingles": [s.tobytes() for s in short],
                                "weights": [_weighted(c, s, shared.value).astype("f2").tobytes() for s, c in found]})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(sets, f"key {kind}, shingles binary, weights binary"))


def _read_set(shingles: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(shingles, "u4"), np.frombuffer(weights, "f2").astype("f4")


def _cross_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links between similar documents of a bucket that are in different components so far.

    Documents outside the component of the bucket's center are compared with all
    others, one against all at a time; one link joins two components.
    """
    sets = [_read_set(*x) for x in zip(group["shingles"], group["weights"])]
    names, component = group["first"].to_numpy(), group["component"].to_numpy().copy()
    starts = np.cumsum([0] + [len(s) for s, _ in sets[:-1]])
    shingles, where = np.unique(np.concatenate([s for s, _ in sets]), return_inverse=True)
    weights = np.concatenate([w for _, w in sets])
    total, sizes = np.add.reduceat(weights, starts, dtype="f8"), np.array([len(s) for s, _ in sets])
    own, links = np.zeros(len(shingles), "f4"), []
    for i in np.flatnonzero(group["apart"].to_numpy()):
        mine = slice(starts[i], starts[i] + len(sets[i][0]))
        own[where[mine]] = weights[mine]
        both = own[where]
        shared = np.add.reduceat(np.minimum(both, weights), starts, dtype="f8")
        plain = np.add.reduceat(both > 0, starts, dtype="i8")
        own[where[mine]] = 0
        for j in np.flatnonzero((shared >= SIMILARITY * (total + total[i] - shared))
                                | (plain >= SIMILARITY * (sizes + sizes[i] - plain))):
            if component[i] != component[j]:
                links.append((names[i], names[j]))
                component[component == component[j]] = component[i]
    return pd.DataFrame(links, columns=["a", "b"])


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's group: ``key`` and ``group_id``, the smallest key in its group.

    Documents are in one group if a chain of pairs with a weighted Jaccard similarity
    of 0.8 or more joins them, or if their texts are equal; null and empty texts are
    equal. Others are groups of their own. One row per distinct key; rows without a
    key are left out. The texts are read three times: pass a stored table.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(key).isNotNull())
    kind = docs.schema[key].dataType.simpleString()
    weights = shingle_weights(docs, text)
    folder = new_work_dir(spark, "sketches")
    sketch(docs, weights, key, text).write.parquet(folder)
    sketches = spark.read.parquet(folder)
    firsts = materialize(sketches.groupBy("digest").agg(F.min("key").alias("first"), F.min("bands").alias("bands")))

    rows = firsts.select("first", F.posexplode("bands").alias("band", "bucket")).where("bucket is not null")
    sizes = rows.groupBy("band", "bucket").count().where("count > 1")
    rows = materialize(rows.join(sizes, ["band", "bucket"]))
    # Documents that share most buckets with others are compared with everything around them.
    central = rows.groupBy("first").agg(F.sum("count").alias("around"))
    rows = materialize(rows.drop("count").join(central, "first"))
    centers = rows.groupBy("band", "bucket").agg(F.max_by("first", F.struct("around", -F.col("first"))).alias("center"))
    rows = materialize(rows.drop("around").join(centers, ["band", "bucket"]))
    pairs = materialize(rows.where("first <> center").select("first", "center").distinct())

    members = rows.select(F.col("first").alias(key)).distinct()
    folder = new_work_dir(spark, "shingles")
    _shingle_sets(docs.select(key, text).join(members, key, "left_semi"), weights, key, text).write.parquet(folder)
    sets = spark.read.parquet(folder).dropDuplicates(["key"])

    @F.pandas_udf("double")
    def similarity(s1: pd.Series, w1: pd.Series, s2: pd.Series, w2: pd.Series) -> pd.Series:
        return pd.Series([_similarity(_read_set(a, b), _read_set(c, d)) for a, b, c, d in zip(s1, w1, s2, w2)],
                         dtype="f8")

    own = sets.select(F.col("key").alias("first"), F.col("shingles").alias("s1"), F.col("weights").alias("w1"))
    other = sets.select(F.col("key").alias("center"), F.col("shingles").alias("s2"), F.col("weights").alias("w2"))
    # The center of a large group is in as many pairs as the group has documents.
    compared = materialize(skew_safe_join(pairs, other, "center").join(own, "first")
                           .select("first", "center", (similarity("s1", "w1", "s2", "w2") >= SIMILARITY).alias("like")))
    links = compared.where("like").select(F.col("first").alias("a"), F.col("center").alias("b"))
    found = connected_components(links).withColumnRenamed("node", "first")

    # Buckets whose documents are not all joined yet may hide links that bypass their center.
    rows = rows.join(found, "first", "left").withColumn("component", F.coalesce("component", "first"))
    middle = rows.where("first = center").select("band", "bucket", F.col("component").alias("main"))
    rows = rows.join(middle, ["band", "bucket"]).withColumn("apart", F.col("component") != F.col("main"))
    mixed = (rows.groupBy("band", "bucket").agg(F.count("*").alias("size"), F.max("apart").alias("any"))
             .where("any").select("band", "bucket", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    # Large buckets are compared block against block, so no task holds a whole one.
    block = F.pmod(F.xxhash64("first"), F.col("blocks"))
    blocked = (rows.join(mixed, ["band", "bucket"]).withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .select("first", "component", "apart", "band", "bucket",
                       F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    more = (blocked.join(sets.withColumnRenamed("key", "first"), "first")
            .groupBy("band", "bucket", "low", "high").applyInPandas(_cross_links, f"a {kind}, b {kind}"))
    final = connected_components(links.union(more)).select(F.col("node").alias("first"), "component")
    return (sketches.join(firsts.select("digest", "first"), "digest").join(final, "first", "left")
            .groupBy(F.col("key").alias(key)).agg(F.min(F.coalesce("component", "first")).alias("group_id")))
