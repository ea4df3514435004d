"""Training-data operators on small rows, against brute force, exact round trips and held-out labels.

All texts, labels and urls are made up for these tests.
"""

import io
import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqforge.llm import (fingerprint, mixing, near_duplicates, packing, ppm, quality_model, quality_rules, toxicity,
                          url_filter, warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, block string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def documents(spark, texts, sources=(None, "a", "b")):
    """Rows with clashing extra columns; doc_id counts from 0."""
    rows = [(i, t, "en" if i % 2 else None, sources[i % len(sources)], len(t or ""), -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def sentence(draw, n, words=300):
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


def odd_texts():
    draw = random.Random(1)
    return [None, "", " \t\n", "one", "Ünï cødé", "one", "a b c d e", sentence(draw, 9000), "x" * 30000] + [
        sentence(draw, 80) for _ in range(20)]


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    docs = documents(spark, odd_texts() + [sentence(draw, draw.randrange(200)) for _ in range(300)])
    sizes = mixing.document_sizes(docs).persist()
    plan = {r.source: r for r in mixing.mix_plan(sizes).collect()}
    total = sum(r.source_size for r in plan.values())
    assert sum(r.target for r in plan.values()) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r.source_size for r in plan.values())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(F.size(F.expr(
        "filter(split(coalesce(text, ''), '[ \\t\\n]+'), x -> x <> '')"))).alias("words")).collect()}
    longest = sizes.groupBy("source").agg(F.max("size").alias("m")).collect()
    for r in longest:
        assert abs(taken[r.source] - plan[r.source].target) <= r.m
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_water_filling_caps_small_sources(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, weights=(1,), budget=1.0).collect()}
    assert got == pytest.approx({"a": 20, "b": 995, "c": 995})


def test_mix_cut_in_the_lowest_bucket(spark):
    """The only document of the middle source has a draw in the lowest of all buckets."""
    sizes = spark.createDataFrame([(1, "a", 20), (2419, "b", 60), (3, "c", 20)], "doc_id long, source string, size long")
    plan = {r.source: r for r in mixing.mix_plan(sizes).collect()}
    assert len(plan) == 3 and plan["b"].cut is None


def test_mixing_leaves_texts_where_they_are(spark):
    mixed = mixing.mix_documents(documents(spark, ["x y"] * 30))
    mixed.collect()
    moved = [line for line in mixed._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in line]
    assert not moved


def test_mix_of_nothing(spark):
    assert mixing.mix_documents(documents(spark, ["x"]).limit(0)).count() == 0


def test_sketches_estimate_containment(spark):
    draw = random.Random(3)
    long_text = sentence(draw, 4000, 10 ** 6)
    part = " ".join(long_text.split()[:1000])
    rows = [(0, long_text, part), (1, "Same Text", "same text"), (2, None, ""), (3, "", "word"), (4, long_text, sentence(draw, 500))]
    df = spark.createDataFrame(rows, "doc_id long, a string, b string")
    both = fingerprint.with_sketch(fingerprint.with_sketch(df, "a", "x"), "b", "y")
    got = {r.doc_id: r.c for r in both.select("doc_id", fingerprint.containment(F.col("x"), F.col("y")).alias("c")).collect()}
    assert got[0] == 1.0 and got[1] == 1.0 and got[2] == 1.0 and got[3] == 0.0 and got[4] == 0.0


def test_short_excerpts_are_never_called_absent(spark):
    draw = random.Random(9)
    long_words = sentence(draw, 3000, 10 ** 6).split()
    long_text = " ".join(long_words)
    rows = [(i, long_text, " ".join(long_words[i * 12:i * 12 + 12])) for i in range(200)]
    both = spark.createDataFrame(rows, "doc_id long, a string, b string")
    both = fingerprint.with_sketch(fingerprint.with_sketch(both, "a", "x"), "b", "y")
    x, y = F.col("x"), F.col("y")
    got = both.select(fingerprint.containment(x, y).alias("c"), (fingerprint.merged(x, y) == x).alias("same")).collect()
    assert {r.c for r in got} <= {1.0, None} and sum(r.c is None for r in got) < 10
    assert all(r.same for r in got)


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        k = min(size, len(words))
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set())
    top = list(range(len(texts)))

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            low, high = sorted((root(i), root(j)))
            top[high] = low
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def edited(draw, words, n):
    words = list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"e{draw.randrange(10 ** 6)}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(4)
    source = sentence(draw, 200, 10 ** 6).split()
    chain = sentence(draw, 100, 10 ** 6).split()
    family = [edited(draw, source, draw.randrange(1, 12)) for _ in range(60)]
    chained = [" ".join(chain[k:k + 60]) for k in range(0, 40, 4)]
    passage = sentence(draw, 60, 10 ** 6)
    sharing = [passage + " " + sentence(draw, draw.randrange(10, 40), 10 ** 6) for _ in range(40)]
    texts = odd_texts() + family + chained + sharing + [" ".join(source)] * 3
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.duplicate_groups(docs).collect()}
    assert got == brute_groups(texts, 5, 80)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({c for _, c in got.values()})
    assert near_duplicates.duplicate_groups(docs.limit(0)).count() == 0
    # A load that came twice, and rows without an id, still leave one row of each group.
    twice = docs.union(docs).withColumn("doc_id", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id")))
    kept = near_duplicates.keep_one_of_each(twice.select("*", F.lit(1).alias("row")))
    blank = [t for t in texts if not (t or "").strip()]
    assert kept.count() == len({c for _, c in got.values()}) + len(blank) and "row" in kept.columns


def test_best_two_fit():
    lengths = [7, 6, 5, 4, 3, 3, 2, 2, 1, 10]
    packed = packing.best_two_fit(lengths, 10)
    assert sorted(at for s in packed for at in s) == list(range(len(lengths)))
    assert all(sum(lengths[at] for at in s) <= 10 for s in packed) and len(packed) == 5
    # 6 leaves a gap of 4 that only 3 fits; 2 + 2 fill it.
    assert sorted(map(sorted, ([[6, 3, 2, 2][at] for at in s] for s in packing.best_two_fit([6, 3, 2, 2], 10)))) == [[2, 2, 6], [3]]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    texts = odd_texts() + ["İstanbul ΟΔΟΣ é 가나", "a b <|endoftext|> don't"]
    docs = documents(spark, texts)
    ids = {i: Tokenizer.from_file(TOKENIZER).encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    pieces = packing.token_pieces(docs, TOKENIZER, 512, keep_ids=True).collect()
    rebuilt = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(rebuilt.setdefault(r.doc_id, [])) and r.length == len(r.ids) <= 512
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        rebuilt[r.doc_id] += r.ids
    assert rebuilt == ids
    placed = packing.pack_documents(docs, TOKENIZER, 512).orderBy("sequence_id", "offset").collect()
    for _, rows in itertools.groupby(placed, key=lambda r: r.sequence_id):
        filled = 0
        for r in rows:
            assert r.offset == filled
            filled += r.length
        assert filled <= 512


def test_word_model_is_a_distribution():
    """In the trie of a few words, the chances of all continuations of a context add up to one."""
    words = sorted([b"ab ", b"abc ", b"b "])
    flat = b"  " + b"  ".join(w.strip() for w in words) + b"  "
    codes = Counter(int.from_bytes(flat[i:i + 3], "big") for i in range(len(flat) - 2) if flat[i + 1] != 32 or flat[i] == 32)
    short = ppm.ShortContexts(np.array(list(codes)), np.array(list(codes.values())))
    first = sorted({bytes([b]) for b in range(256)} | set(words))
    seen = np.array([{b"ab ": 5, b"abc ": 2, b"b ": 3}.get(w, 0) for w in first])
    chances = ppm.trie_scores(first, seen, 0, short)
    single = [10 ** c for w, c in zip(first, chances) if len(w) == 1 and w not in (b"a", b"b")]
    known = 1 - 2 / (2 + 4 * 10)
    assert sum(single) + known == pytest.approx(1, abs=1e-6)


def test_text_scores(spark):
    draw = random.Random(5)
    texts = odd_texts() + [sentence(draw, 60, 40) for _ in range(200)]
    learn = F.col("doc_id") % 10 != 0
    got = {r.doc_id: r for r in ppm.score_documents(documents(spark, texts), learn).collect()}
    tokens = [(t or "").encode().lower().split() + [b"\n"] for t in texts]
    seen = Counter(w for i, words in enumerate(tokens) if i % 10 for w in words)
    n = sum(seen.values())
    for i, words in enumerate(tokens):
        base = sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (len(seen) + 1))) for w in words)
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == n
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(seen[w] > 0 for w in words))
        assert got[i].score < 0 and got[i].held_out == (i % 10 == 0)


def test_texts_score_above_their_shuffled_words(spark):
    """On sentences made up from a small grammar; equal words in another order score lower."""
    draw = random.Random(12)
    slots = [["the", "a", "every"], ["old", "red", "quiet"], ["cat", "farmer", "river"], ["sees", "likes", "finds"],
             ["their", "some"], ["houses", "friends", "gardens"]]

    def prose(n):
        return [draw.choice(slot) for _ in range(n) for slot in slots]

    held = [prose(12) for _ in range(20)]
    texts = [" ".join(prose(20)) for _ in range(300)]
    texts += [" ".join(words) for words in held] + [" ".join(draw.sample(words, len(words))) for words in held]
    got = {r.doc_id: r.score for r in ppm.score_documents(documents(spark, texts), F.col("doc_id") < 300).collect()}
    assert all(got[300 + i] > got[320 + i] + 3 for i in range(20))


def test_first_bytes_behind_a_word_are_a_distribution():
    draw = np.random.default_rng(3)
    codes = draw.integers(97, 103, (500, 3)) @ [1 << 16, 1 << 8, 1]
    model = ppm.Joints(*np.unique(codes, return_counts=True))
    for tail in (b"ab", b"zb", b"zz"):
        all_bytes = [int.from_bytes(tail + bytes([b]), "big") for b in range(256)]
        assert sum(10 ** model.chance(code, set()) for code in all_bytes) == pytest.approx(1)
        assert sum(10 ** (model[code] + model.chance(code, set(), 0)) for code in all_bytes) == pytest.approx(1)


def test_archives_round_trip(spark, scratch_dir):
    noise = random.Random(6).randbytes(3000).decode("latin-1")
    pages = [(0, "http://a/\r\n x", "<p>one</p>"), (1, None, None), (2, "http://b", ""), (3, "http://c", "<p>one</p>"),
             (4, "http://d", noise), (5, "http://e", "ü" * 70000), (3, "http://c", "<p>one</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    files = warc.write_archives(df, "file://" + scratch_dir + "/w")
    for split in (97, 1 << 20):
        rows = sorted(warc.read_archives(files, split).collect(), key=lambda r: r.record_id)
        assert [r.record_id[-1] for r in rows] == list("01233" "45")
        for r, (_, _, html) in zip(rows, sorted(pages, key=lambda p: p[0])):
            payload = (html or "").encode()
            assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
            assert bytes(r.payload) == (b"" if r.record_type == "revisit" else payload)
        assert {r.record_id[-1]: r.refers_to[-1] for r in rows if r.refers_to} == {"2": "1", "3": "0"}


def test_archives_are_read_by_many_tasks(spark, scratch_dir):
    pages = spark.createDataFrame([(i, f"http://{i}", random.Random(i).randbytes(900).hex()) for i in range(200)],
                                  "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(pages, "file://" + scratch_dir + "/w"), 4096)
    assert len({r[0] for r in records.select(F.spark_partition_id()).collect()}) > 8


def test_reader_skips_damage():
    good = [warc._member(i, "http://a", b"x" * 50 * i, None) for i in range(4)]
    damaged = good[0] + b"\x1f\x8b\x08 no member" + good[1] + good[2][:40] + good[3]
    found = list(warc.read_members(io.BytesIO(damaged), 0, len(damaged)))
    assert [warc.parse_record(r)[1] for r in found] == [0, 50, 150]


def test_rule_counts_and_verdicts(spark):
    text = b"a b c\na b c\n \nx* y a b c"
    t = quality_rules.Measures(text)
    assert (t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words) == (11, 12, 1, 1, 9)
    fine = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [fine, None, "", "short", fine.upper(), fine.replace(" ", "*** "), "same " * 90])
    assert [r.doc_id for r in quality_rules.keep_passing(docs).collect()] == [0]
    assert sorted(quality_rules.rule_order(docs)) == sorted(quality_rules.RULES)
    assert quality_rules.keep_passing(docs.limit(0)).count() == 0


def test_quality_model_learns_held_out_labels(spark):
    draw = random.Random(7)
    texts = [sentence(draw, 60) if i % 3 else sentence(draw, 60).replace(" ", "### ") for i in range(240)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(121, None), (None, 1)], "doc_id long, quality int")
    model = quality_model.fit_quality(docs, labels)
    kept = quality_model.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.where("doc_id < 240").collect()} == {i for i in range(240) if i % 3}
    untaught = quality_model.fit_quality(docs, labels.limit(0))
    assert untaught.rules == () and quality_model.keep_good(docs, untaught).count() == len(texts)


def test_toxic_words_are_tagged(spark):
    draw = random.Random(8)
    # "grub" stands for a toxic word, in several inflected forms.
    texts = [sentence(draw, 40) + (f" Grub{draw.randrange(5)}, grubby!" if i % 4 == 0 else "") + " é end" for i in range(200)]
    docs = documents(spark, texts + [None, "", "grubling"])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(150, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    rows = docs.select("doc_id", "text", toxicity.tagged(F.col("text"), model).alias("t")).select("doc_id", "text", "t.*").collect()
    for r in rows:
        toxic = r.doc_id == 202 or r.doc_id < 200 and r.doc_id % 4 == 0
        assert (r.score >= 0.5) == toxic and 0 <= r.score <= 1
        assert all(r.text[s.start:s.end].lower().startswith("grub") for s in r.spans) and bool(r.spans) == toxic
    assert toxicity.fit_toxicity(docs, labels.limit(0)).tag([b"grub"]) == (0.0, [])


def test_toxic_words_that_clean_texts_hold_too_are_evidence(spark):
    draw = random.Random(10)
    # "grub" stands for a toxic word: often in one text of ten, once in a few of the others.
    texts = [sentence(draw, 40) + "".join(f" grub{draw.randrange(10 ** 4)}" for _ in range(6 if i % 10 == 0 else i % 10 == 1))
             for i in range(500)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert all(model.tag(texts[i].encode().split())[0] >= 0.5 for i in range(400, 500, 10))
    assert all(model.tag(texts[i].encode().split())[0] < 0.5 for i in range(400, 500) if i % 10 > 1)


def test_toxic_chances_equal_the_sum_over_all_taggings():
    evidence, weights = np.array([0.0, 1.5, 0.0, 2.5, 0.7, 0.0]), (-2.0, 1.3, -0.4, 0.3, 0.9)
    moves = {(0, 0): 0.0, (0, 1): weights[2], (1, 0): weights[3], (1, 1): weights[4]}
    total, toxic = 0.0, np.zeros(len(evidence))
    for tags in itertools.product((0, 1), repeat=len(evidence)):
        fit = sum(t * (weights[0] + weights[1] * e) for t, e in zip(tags, evidence)) + sum(map(moves.get, zip(tags, tags[1:])))
        total += math.exp(fit)
        toxic += math.exp(fit) * np.array(tags)
    assert np.allclose(toxicity.marginals(evidence, weights), toxic / total)


def test_field_learns_the_weights_that_drew_its_tags():
    """Tags drawn from known chances: words with evidence are toxic three times in four, others never."""
    draw = np.random.default_rng(3)
    evidence = (draw.random((8, 4000)) < 0.3).astype(float)
    tags = evidence * (draw.random(evidence.shape) < 0.75)
    weights = toxicity.fit_field(evidence, tags, np.ones(4000), steps=600)
    chances = np.array([toxicity.marginals(column, weights) for column in evidence.T]).T
    assert abs(chances[evidence == 1].mean() - 0.75) < 0.03 and chances[evidence == 0].max() < 0.05
    assert np.allclose(toxicity.fit_field(evidence, tags, np.full(4000, 7.0), steps=600), weights)


def test_every_word_is_in_one_training_window(spark):
    """Made-up words: "grub" is evident in both halves, "vex" in the other half only."""
    texts = ["a " * 70 + "grub " + "b " * 5, "grub vex " * 30, "", "c " * 64, "a vex"]
    examples = spark.createDataFrame([(t.encode(), int(i < 2), 0) for i, t in enumerate(texts)], "text binary, toxic int, half int")
    rows = toxicity.tagged_windows(examples, [{b"=grub": 2.0}, {b"=grub": 3.0, b"=vex": 1.0}]).collect()
    found = {(np.frombuffer(r.evidence, "f4").tobytes(), np.frombuffer(r.tags, "f4").tobytes()): r.times for r in rows}
    assert len(found) == len(rows)
    evident = sum(r.times * np.count_nonzero(np.frombuffer(r.evidence, "f4")) for r in rows)
    tagged = sum(r.times * np.count_nonzero(np.frombuffer(r.tags, "f4")) for r in rows)
    assert (evident, tagged) == (1 + 60 + 1, 1 + 30)


def test_urls_are_judged_by_rule_then_template(spark):
    urls = ([f"http://Shop.example/cart/{i}?x" for i in range(80)] + [f"http://shop.example/item/{i}" for i in range(80)]
            + [None, "no scheme", "http://bad.example/x", "http://a.bad.example/ok/1", "http://notbad.example/x"])
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"bad.example/": "block", "bad.example/ok/": "allow"} | {f"shop.example/cart/{i}": "block" for i in range(10, 40)}
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[160 + i].verdict for i in range(5)] == ["allow", "allow", "block", "allow", "allow"]
    assert (got[160].host, got[160].path, got[0].host, got[0].path) == ("", "", "shop.example", "/cart/0")
    # Thirty listed carts condemn the others like them, and no item.
    assert {got[i].verdict for i in range(80)} == {"block"} and {got[i].verdict for i in range(80, 160)} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_small_and_deep_sections_keep_their_own_template(spark):
    sections = [f"http://wide.example/s{k}/{i}" for k in range(200) for i in range(20)]
    deep = [f"http://deep.example/a/b/c/d/e/s{k}/{i}" for k in range(40) for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(sections + deep)), "page_id long, url string")
    rules = {"wide.example/s7/": "block", "deep.example/a/b/c/d/e/s7/": "block"}
    got = url_filter.judge_urls(pages, rules).collect()
    assert len(got) == len(sections + deep)
    assert all((r.verdict == "block") == ("/s7/" in r.path) for r in got)
