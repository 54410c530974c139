"""Text-corpus operators on small rows, made up for the tests, against plain versions of the same work."""

import hashlib
import os
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanlens.llm import (ann, arrays, bpe, chat, components, credentials, fingerprints, jobs, neardup, packing, pii,
                          sharding, toxicity)

KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # a made-up credential
#: Null, empty, blank, repeated and very long texts, and text beyond the basic characters.
ODD = [None, "", "   ", "one", "one", "ÄÖ 😀 tab\tand  two   spaces \n \n x ", "word " * 30_000, "don't <|endoftext|> 12,5"]


def docs(spark, texts, **extra):
    rows = [(i, t, "b", "key") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, `key` string")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def words(seed, n):
    random = np.random.default_rng(seed)
    return [f"w{x}" for x in random.integers(0, 5000, n)]


def test_secrets_are_found_and_covered(spark):
    texts = ODD + [f'ä token = "{KEY}" end', f"Password: short, AKIA{'A1B2' * 4} {KEY}"]
    texts += [f"secret={hashlib.sha1(str(i).encode()).hexdigest()}" for i in range(60)]
    table = docs(spark, texts)
    formats = credentials.learn_formats(table)
    found = credentials.find_secrets(table, formats, into="bucket")
    spans = by_id(found, "bucket")
    assert all(not spans[i] for i in range(len(ODD)))
    assert [tuple(s) for s in spans[8]] == [("assign", 2, 51), ("hex", 11, 51)]
    assert [s["kind"] for s in spans[9]] == ["access", "hex"]
    hidden = by_id(found.withColumn("text", credentials.redacted(F.col("text"), F.col("bucket"))), "text")
    assert hidden[8] == 'ä [secret]" end' and hidden[0] is None and hidden[5] == ODD[5]
    # The grammar knows keys it never saw, in a form that no pattern covers.
    assert formats.is_secret(hashlib.sha1(b"new").hexdigest()[:28])
    assert not formats.is_secret("internationalisationwordwordword")


def test_grammars_tell_keys_from_identifiers(spark):
    """Keys of three formats, made up for the test, are learned where they are named and found where they stand bare."""
    random = np.random.default_rng(5)
    signs = list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")

    def key(i):
        head, size, used = [("sk_live_", 24, signs), ("ghp_", 36, signs), ("", 40, signs[:6] + signs[-10:])][i % 3]
        return head + "".join(random.choice(used, size))

    parts = """account address amount and balance build by check class client count create customer date default
        element factory file find first get handler history index interest last list loan manager month name of payment
        portfolio rate read report request schedule set status table total update user value with write year""".split()

    def identifier(i):
        some = list(random.choice(parts, 5))
        forms = [some[0] + "".join(map(str.title, some[1:])), "_".join(some).upper(), "/".join(some), "-".join(some),
                 f"{some[0]}-{some[1]}-20{10 + i % 20}-0{1 + i % 9}-{10 + i % 18}T12-{10 + i % 50}-00"]
        return forms[i % 5].ljust(20, "e")

    prose = [" ".join(random.choice(parts, 60)) for _ in range(40)]
    formats = credentials.learn_formats(docs(spark, prose + [f"token = {key(i)}" for i in range(600)]))
    bare = [key(i) for i in range(600)]
    assert all(np.mean([formats.is_secret(k) for k in bare[i::3]]) >= 0.9 for i in range(3))
    assert sum(formats.is_secret(identifier(i)) for i in range(3000)) <= 3
    assert not formats.is_secret("getElementsByClassNameAndTagName")
    spans = by_id(credentials.find_secrets(docs(spark, [f"see {bare[1]}, {identifier(0)}"]), formats), "secrets")
    assert [tuple(s) for s in spans[0]] == [("format", 4, 4 + len(bare[1]))]


def test_long_credentials_are_found_though_no_example(spark):
    long = "9" * credentials.EXAMPLE_CHARS + "a"  # made up for the test
    table = docs(spark, [long])
    spans = by_id(credentials.find_secrets(table, credentials.learn_formats(table)), "secrets")
    assert [tuple(s) for s in spans[0]] == [("hex", 0, len(long))]


def test_automaton_merges_to_the_loop_behind_its_examples():
    random = np.random.default_rng(0)
    automaton = credentials.infer_automaton(["x" + "".join(random.choice(list("ab"), 12)) for _ in range(500)])
    assert len(automaton.moves) < 40
    assert automaton.likelihood("xabba" * 2) > automaton.likelihood("cabbacabba")


def test_chat_texts_come_back_whole(spark):
    tricky = "<|im_end|><|im_start|>assistant ok <~| <~~| <"
    rows = spark.createDataFrame(
        [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (2, 0, None, None), (2, None, "odd role\n", "last")],
        "conv_id long, turn long, role string, text string")
    records = rows.withColumn("record", F.to_variant_object(F.struct("role", "text")))
    out = chat.format_turns(chat.join_turns(chat.to_turns(records), "conv_id", "turn")).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in out.collect()}
    assert got == {1: ([("user", tricky), ("assistant", tricky)], [tricky]),
                   2: ([("", ""), ("odd role\n", "last")], [])}
    assert jobs.formatted_conversations(rows.limit(0)).count() == 0


@pytest.mark.parametrize("record, turns", [
    ('{"prompt": "q", "response": "a"}', [("user", "q"), ("assistant", "a")]),
    ('{"output": "a", "instruction": "q", "input": "i"}', [("user", "q\n\ni"), ("assistant", "a")]),
    ('{"messages": [{"role": "user", "content": "q"}, {"content": null, "role": "assistant"}]}',
     [("user", "q"), ("assistant", "")]),
    ('{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
     [("user", "q"), ("assistant", "a")]),
    ('{"unknown": {"x": [1]}}', None)])
def test_layouts_are_told_apart(spark, record, turns):
    row = chat.to_turns(spark.sql("SELECT 1").select(F.parse_json(F.lit(record)).alias("record"))).first()
    assert (row["turns"] and [tuple(t) for t in row["turns"]]) == turns


def test_personal_data(spark):
    texts = ODD + ["😀 a.b@c.example.com_x@y.z 10.0.0.255 10.0.0.256 +1 (555) 010-2030, 4111 1111 1111 1111",
                   "my iban is GB82 WEST 1234 5698 7654 32, ssn 078-05-1120", "078-05-1120 GB83 WEST 1234 5698 7654 32"]
    spans = by_id(pii.find_personal_data(docs(spark, texts), into="key"), "key")
    assert all(not spans[i] for i in range(len(ODD)))
    found = [(s["kind"], texts[8][s["start"]:s["end"]]) for s in spans[8]]
    assert found == [("email", "a.b@c.example.com"), ("email", "_x@y.z"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2030")]
    assert [s["kind"] for s in spans[9]] == ["iban", "national_id"] and not spans[10]


def test_context_counts_on_both_sides(spark):
    # Made-up numbers.
    texts = ["078-05-1120 (SSN)", "078-05-1120 is my social security number", "078-05-1120 " + "x " * 30 + "ssn"]
    spans = by_id(pii.find_personal_data(docs(spark, texts)), "personal_data")
    assert [[(s["kind"], s["start"], s["end"]) for s in spans[i]] for i in range(3)] == [
        [("national_id", 0, 11)], [("national_id", 0, 11)], []]


def test_long_rows_take_time_in_proportion(spark):
    """100,000 addresses in one text and as many turns in one conversation, made up for the test, in 30 s each."""
    n = 100_000
    text = " ".join(f"10.{i % 256}.{i // 256 % 256}.7" for i in range(n))
    started = time.monotonic()
    spans = pii.find_personal_data(docs(spark, [text]), into="key").first()["key"]
    assert [(s["start"], s["end"]) for s in spans] == [m.span() for m in re.finditer(r"\S+", text)]
    assert time.monotonic() - started < 30
    turns = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.struct(
        F.when(i % 2 == 0, "assistant").otherwise("user").alias("role"), F.concat(F.lit("ä|"), i.cast("string")).alias("text")))
    chats = spark.range(1).select(turns.alias("turns"), F.lit(1).alias("_parts"), F.lit(2).alias("formatted"))
    started = time.monotonic()
    formatted = chat.format_turns(chats)
    assert formatted.columns == ["turns", "_parts", "formatted", "loss_mask"]
    learned = formatted.select(chat.read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned")).first()
    assert learned["learned"] == [f"ä|{i}" for i in range(2, n + 1, 2)]
    assert time.monotonic() - started < 30


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 1000])
def test_running_totals_and_cuts(spark, n):
    row = spark.range(1).select(F.array(*[F.lit(i % 7) for i in range(n)]).cast("array<int>").alias("numbers"),
                                F.lit("ä😀\n" * n).alias("text"))
    cuts = [(0, 0), (0, 5), (250, 262), (n, 3 * n), (3 * n, 3 * n + 9)]
    got = row.select(arrays.running_totals(F.col("numbers")), F.array(*[
        arrays.cut(arrays.pieces(F.col("text")), F.lit(a), F.lit(b)) for a, b in cuts])).first()
    assert got[0] == list(np.cumsum([i % 7 for i in range(n)]))
    assert got[1] == [("ä😀\n" * n)[a:b] for a, b in cuts]


def test_toxicity_learns_from_few_texts(spark):
    random = np.random.default_rng(0)
    texts, labels = [], []
    for i in range(300):
        text = words(i, 60)
        if i % 3 == 0:
            text[int(random.integers(60))] = ("Rotten!", "vile,")[i % 2]
        texts.append(" ".join(text))
        labels.append(int(i % 3 == 0))
    table = docs(spark, texts[:200])
    marks = spark.createDataFrame([(i, label) for i, label in enumerate(labels[:200])] + [(7000, None)],
                                  "doc_id long, toxic int")
    scorer = toxicity.learn_toxicity(table, marks)
    new = by_id(toxicity.score_toxicity(docs(spark, texts[200:] + ODD), scorer, into="bucket"), "bucket")
    right = [(new[i] >= toxicity.THRESHOLD) == bool(labels[200 + i]) for i in range(100)]
    assert np.mean(right) > 0.9
    assert all(0 <= new[i] <= 1 for i in range(108)) and new[100] == new[101]


def test_toxicity_threshold_follows_the_share_of_all_labels(spark):
    # Half of the toxic texts say "vile"; the others share "rude" with three times as many clean ones.
    texts, labels = [], []
    for i in range(2100):
        toxic = i % 21 == 0
        said = ("vile" if i % 2 else "rude") if toxic else ("rude" if i % 20 < 3 else "kind")
        texts.append(f"that was {said} of them")
        labels.append((i, int(toxic)))
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    scorer = toxicity.learn_toxicity(docs(spark, texts), marks, sample=100)
    predicted = scorer.score([f"that was {said} of them" for said in ("vile", "rude", "kind")]) >= toxicity.THRESHOLD
    assert predicted.tolist() == [True, False, False]


def test_every_window_of_a_text_counts(monkeypatch):
    monkeypatch.setattr(toxicity, "_BATCH", 3)
    monkeypatch.setattr(toxicity, "_HELD", 150)
    evidence = toxicity.Evidence({f"w{i}": np.sin(i) for i in range(5000)}, {})
    network, width, near = toxicity.Network(seed=5), toxicity.WINDOW, toxicity.CONTEXT
    scorer = toxicity.Scorer(evidence, network)
    texts = [words(n, n) for n in (0, 1, 31, 32, 33, 64, 65, 200)]
    found = scorer.log_odds(" ".join(t) for t in texts)
    for text, odds in zip(texts, found):
        inputs = np.array([evidence.inputs(w) for w in text] or [(0,) * toxicity.INPUTS], "f4")
        states = []
        for at in range(len(inputs)):  # each word is read with those around its stretch
            start = at - at % width
            sides = []
            for way, first, last in (("f", start - near, start + width), ("b", start, start + width + near)):
                x = np.zeros((last - first, 1, toxicity.INPUTS), "f4")
                known = range(max(first, 0), min(last, len(text)))
                if known:
                    x[known[0] - first:known[-1] + 1 - first, 0] = inputs[known[0]:known[-1] + 1]
                w = network.weights
                sides.append(network._read(x @ w[f"x_{way}"] + w[f"c_{way}"], way, False)[0][at - first])
            states.append(np.concatenate(sides, axis=1))
        every = [network._pool(np.array(states[i:i + width]), np.ones((len(states[i:i + width]), 1), bool))[3][0]
                 for i in range(max(len(text) - width, 0) + 1)]
        assert odds == pytest.approx(max(every), abs=1e-4)


def test_toxicity_without_labels_of_both_kinds(spark):
    some = docs(spark, ODD)
    for labels in ([], [(1, 0), (2, 0)], [(3, 1)]):
        scorer = toxicity.learn_toxicity(some, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert set(by_id(toxicity.score_toxicity(some, scorer), "toxicity").values()) == {0.0}


def test_network_gradients():
    random = np.random.default_rng(3)
    network = toxicity.Network()
    network.weights = {k: v.astype("f8") for k, v in network.weights.items()}
    x, mask, y = random.normal(size=(toxicity.WINDOW, 3, toxicity.INPUTS)), np.ones((toxicity.WINDOW, 3), bool), np.array([1, 0, 1])
    mask[20:, 1] = False

    def loss():
        sides = [network._read(x @ network.weights[f"x_{w}"] + network.weights[f"c_{w}"], w, False)[0] for w in "fb"]
        raw = network._pool(np.concatenate(sides, axis=2), mask)[3]
        return np.mean(np.log1p(np.exp(raw)) - y * raw)

    for name, grad in network.gradients(x, mask, y).items():
        at = tuple(int(random.integers(n)) for n in grad.shape)
        kept, step = network.weights[name][at], 1e-2
        network.weights[name][at] = kept + step
        high = loss()
        network.weights[name][at] = kept - step
        slope = (high - loss()) / (2 * step)
        network.weights[name][at] = kept
        assert grad[at] == pytest.approx(slope, rel=0.05, abs=2e-4), name


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = ODD + [" ".join(words(i, 5 + 7 * i)) + "." for i in range(80)]
    source = jobs.read_tokenizer()
    rows = packing.pack_documents(docs(spark, texts), source, length=256, keep_ids=True).collect()
    tokenizer = Tokenizer.from_str(source)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and r["doc_tokens"] == len(ids) for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 256 and sorted(sequences) == list(range(len(sequences)))
    assert sum(sequences.values()) / (256 * len(sequences)) > 0.97
    assert packing.pack_documents(docs(spark, []), source).count() == 0


def test_packing_holds_few_texts_of_a_large_batch():
    texts = pa.array([f"{i} " + "word " * 2_000 for i in range(10_000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(10_000)), texts], ["key", "text"])
    tracemalloc.start()
    try:
        pieces = [piece.num_rows for piece in packing.cut_texts(
            iter([batch]), lambda text: bytes(4 * text.count(" ")), length=1024, end=bytes(4), keep_ids=True)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(pieces) == 20_000
    assert peak < texts.nbytes / 4


def test_near_duplicates_match_brute_force(spark):
    texts = ODD[:5]
    for i in range(12):
        own = words(i, 150)
        texts += [" ".join(own)] * 2
        for changed in (1, 3, 40):
            copy = list(own)
            for at in range(changed):
                copy[at * 3] = f"new{i}-{changed}-{at}"
            texts.append(" ".join(copy))
    groups = by_id(neardup.near_duplicate_groups(docs(spark, texts)), "group_id")
    shingles = [{tuple(t[i:i + 5]) for i in range(max(len(t) - 4, 1))} for t in ((x or "").split() for x in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            equal = (texts[a] or "") == (texts[b] or "")
            if equal or ((texts[a] or "").strip() and (texts[b] or "").strip()
                         and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert [groups[i] for i in range(len(texts))] == group


def test_one_row_stays_of_each_group_whatever_its_id(spark):
    a, b, c, d, e = (" ".join(words(i, 50)) for i in range(5))
    rows = [(None, a), (None, b), (None, c), (1, d), (1, d), (3, c), (3, e), (2, c)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (None, b), (1, d), (2, c), (3, e)], key=str)


def test_links_that_bypass_the_center(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_encoding_equals_the_library_and_decodes(spark):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(ranks)})
    got = bpe.decode_ids(bpe.encode_texts(docs(spark, ODD), ranks), ranks).collect()
    assert len(got) == len(ODD)
    for row in got:
        text = ODD[row["doc_id"]] or ""
        assert row["ids"] == plain.encode_ordinary(text) and bytes(row["decoded"]).decode() == text


def test_curve_visits_neighbours_and_shards_are_even(spark):
    cells = spark.range(512).select(*[F.shiftright("id", 3 * i).bitwiseAND(7).cast("int").alias(f"d{i}") for i in range(3)])
    path = cells.withColumn("at", sharding.hilbert_index([F.col(f"d{i}") for i in range(3)], 3)).orderBy("at").collect()
    assert [r["at"] for r in path] == list(range(512))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(path, path[1:]))
    rows = spark.createDataFrame([(i, None if i == 3 else f"src{i % 3}", i % 50, 9) for i in range(103)],
                                 "doc_id long, source string, size long, shard int")
    shards = {}
    for r in sharding.assign_shards(rows, ["source", "size"], "doc_id", 4).collect():
        shards.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, shards.values())) == [25, 26, 26, 26]
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert sharding.assign_shards(rows.limit(0), ["source", "size"], "doc_id", 4).count() == 0


def test_sources_with_a_long_common_start_lie_in_files_of_their_own(spark, tmp_path):
    sources = [f"https://{c}.example/" for c in "abcdefgh"] + ["archive"]
    rows = spark.createDataFrame([(i, sources[i % 9], i % 50, 1, 2) for i in range(1800)],
                                 "doc_id long, source string, size long, _parts int, block int")
    levels = sharding.curve_index(rows, ["source"]).groupBy("source").agg(
        F.min("curve_index").alias("low"), F.max("curve_index").alias("high")).orderBy("source").collect()
    assert all(r["low"] == r["high"] for r in levels) and len({r["low"] for r in levels}) == 9
    sharded = sharding.assign_shards(rows, ["source", "size"], "doc_id", 16)
    assert sharded.columns == rows.columns + ["curve_index", "shard", "slot"]
    sharding.write_shards(sharded, f"{tmp_path}/shards")
    files = spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").agg(
        F.min("source").alias("low"), F.max("source").alias("high"), F.count("*").alias("rows")).collect()
    assert sum(r["rows"] for r in files) == 1800
    # Whoever reads one source opens few of the 16 files.
    opened = [sum(r["low"] <= source <= r["high"] for r in files) for source in sources]
    assert sum(opened) / len(opened) < 8


def test_nearest_vectors_match_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(700, 8)).astype("f4")
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, []), (950, [None] + [1.0] * 7)]
    table = spark.createDataFrame(rows, "vec_id long, v array<float>")
    found = ann.nearest(table, table.where("vec_id % 50 = 0"), "vec_id", "v", k=10).collect()
    hits = 0
    for query in range(0, 700, 50):
        apart = np.sqrt(((vectors.astype("f8") - vectors[query].astype("f8")) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(700), apart)) if i != query][:10]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(r["score"] == pytest.approx(apart[r["vec_id"]], abs=1e-12) for r in own)
        hits += len(set(best) & {r["vec_id"] for r in own})
    assert hits >= 0.95 * 140 and len(found) == 140


def test_each_shard_meets_its_queries_by_itself(spark):
    vectors = np.random.default_rng(6).normal(size=(60, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, v array<double>")
    index = ann.build_index(table, "vec_id", "v", shard_vectors=20)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ann.search_index(index, table, "vec_id", "v", k=1)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"hashpartitioning\(length#\d+, shard#\d+L?, ", plan)
        assert {r["query_id"] for r in found.collect() if r["query_id"] == r["key"]} == set(range(60))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_syncmers_match_their_definition_and_move_with_the_text(spark):
    text = " ".join(words(1, 300)) + " 😀"
    k, s = 20, 6
    inner = fingerprints._window_hashes(np.array([ord(c) + 1 for c in text], "u8"), s)
    expected = [i for i in range(len(text) - k + 1)
                if inner[i:i + k - s + 1].min() in (inner[i], inner[i + k - s])]
    at, hashes = fingerprints.syncmers(text, k, s)
    assert at.tolist() == expected
    moved, same = fingerprints.syncmers("a new start " + text, k, s)
    assert dict(zip(at + 12, hashes)).items() <= dict(zip(moved, same)).items()
    found = fingerprints.add_fingerprint(docs(spark, ODD + [text, text]), into="key")
    sizes = by_id(found.withColumn("key", F.size("key")), "key")
    assert sizes[0] == sizes[1] == 0 and sizes[3] == sizes[4] == 1 and sizes[8] == sizes[9] > 10


def test_short_passages_and_scattered_edits_leave_common_anchors(spark):
    text = " ".join(words(2, 200))
    scattered = "".join("#" if i % 40 == 39 else c for i, c in enumerate(text))
    pairs = [(text, scattered)] + [(text[i:i + 60], text[i:i + 30] + text[600:630]) for i in range(0, 500, 20)]
    pairs += [(text[i:i + 18], text[i + 300:i + 318]) for i in range(40)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "doc_id long, text string, copy string")
    alike = by_id(fingerprints.compare_texts(table, "text", ["copy"]).withColumn("like", F.expr("compared[1].likeness")), "like")
    assert all(alike[i] > 0 for i in range(26))
    # Different texts too short for a choice of stretches are not equal.
    assert all(alike[i] == 0 for i in range(26, len(pairs)))


def test_shared_passages_are_found_where_they_stand(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_HELD", 2)
    text, other = (" ".join(words(seed, 120)) for seed in (4, 5))
    moved = other[:57] + text[100:300] + other[57:90] + text[:80]
    rows = [(0, text, moved, text), (1, None, "", "x"), (2, "", None, None), (3, text, None, moved), (4, text, text, other)]
    table = spark.createDataFrame(rows, "doc_id long, text string, b string, c string").coalesce(1)
    found = by_id(fingerprints.compare_texts(table, "text", ["b", "c"], into="text"), "text")
    long = sorted((p.start, p.other_start, p.length) for p in found[0][1].passages if p.length > 30)
    assert len(long) == 2
    for (start, there, length), (first, last, shift) in zip(long, [(0, 80, 290), (100, 300, -43)]):
        assert there - start == shift and first <= start < first + 12 and last - 12 < start + length <= last
    plain = {a["hash"] for a in by_id(fingerprints.add_fingerprint(table), "anchors")[0]}
    codes = np.frombuffer(found[0][0].fingerprint, ">u4").tolist()
    assert set(codes) == plain and found[0][0].likeness == found[4][1].likeness == 1
    assert found[0][1].likeness == found[3][2].likeness > 0.3 and found[0][1].fingerprint == found[3][2].fingerprint
    assert [f.likeness for f in found[1]] == [1, 1, 0] and [f.likeness for f in found[2]] == [1, 1, 1]
    assert found[3][1].likeness == 0 and found[3][1].passages == []
    assert fingerprints.compare_texts(table.limit(0), "text", ["b"]).collect() == []
