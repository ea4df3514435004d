"""Fill-in-the-middle cuts, sentence pieces and collocations, against plain loops and the tokenizer library.

All texts are made up for these tests.
"""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from seqforge.llm import collocations, infill, sentence_pieces
from tests.llm.test_operators import documents, odd_texts, sentence


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_infill(doc_id, text):
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(tokens)
    h = [int(sha(f"1:{doc_id}")[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    i, j = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:i], tokens[i:j], tokens[j:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_a_plain_loop(spark):
    draw = random.Random(4)
    letters = "abcXYZé😀<PSM> \n.1"
    texts = odd_texts() + ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(400)]
    texts += ["a" * 70000 + ".-" * 70000, "ab<" * 3000, ". " * 40000 + "word " * 40000, "x<P>y"]
    examples = infill.infill_examples(documents(spark, texts))
    rows = examples.select("*", infill.restored(examples["output"], examples["form"]).alias("back")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert tuple(row)[1:6] == plain_infill(row.doc_id, text)
        assert row.back == text


@pytest.mark.parametrize("positions", [
    [0], [5, 70000, 200000], range(0, 150000, 2), range(150000), [*range(9), *range(65530, 65540), 10 ** 6],
    sorted(random.Random(5).sample(range(300000), 90000))])
def test_every_boundary_is_found(positions):
    held = infill.BoundarySet(np.array(positions))
    step = max(1, len(positions) // 500)
    for rank in [*range(0, len(positions), step), len(positions) - 1]:
        assert held.select(rank) == positions[rank]


def test_ids_are_those_of_the_library(spark):
    draw = random.Random(6)
    letters = " \n\t▁abcé.,;)('<>0x41sthe漢😀\x00"
    texts = odd_texts() + ["".join(draw.choice(letters) for _ in range(draw.randrange(50))) for _ in range(3000)]
    texts += ["<s>", "<0x41>", "ab" * 20000, "\n\n a\n  b "]
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = sentence_pieces.encode_texts(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.agrees
        assert row.decoded == library.decode(ids)


def plain_collocations(rows, top, at_least):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts.update((lang or "und", tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    found = {key: a for key, a in counts.items() if a >= at_least and len(key[1]) > 1}
    result = []
    for lang, total in totals.items():
        kept = []
        for (own, phrase), a in found.items():
            if own != lang:
                continue
            longer = [b for (other, p), b in found.items() if other == lang and len(p) > len(phrase) and any(
                p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if any(100 * b >= 80 * a for b in longer):
                continue
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((2000000 * a // (x + y), k) for k, (x, y) in enumerate(cuts))
            kept.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        for rank, (score, a, phrase, x, y) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, x, y, total, -score))
    return sorted(result)


@pytest.mark.parametrize("top", [15, 2000])
def test_phrases_match_a_plain_count(spark, top):
    draw = random.Random(7)
    passage = sentence(draw, 30, 50)
    texts = odd_texts() + ["Same words, " * 50, "again " * 3000, "é ß é ß. " * 40]
    texts += [f"{sentence(draw, 60, 12)}. {passage}; {sentence(draw, 9, 9)}\t{sentence(draw, 9, 9)}" for _ in range(150)]
    docs = documents(spark, texts)
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    got = sorted(tuple(r) for r in collocations.collocations(docs, top=top, at_least=30).collect())
    assert got == plain_collocations(rows, top, 30) and len(got) > 10


def test_no_documents(spark):
    nothing = documents(spark, ["x"]).limit(0)
    assert infill.infill_examples(nothing).count() == 0
    assert sentence_pieces.encode_texts(nothing).count() == 0
    assert collocations.collocations(nothing).count() == 0
    assert collocations.collocations(documents(spark, [None, ""])).count() == 0


def test_words_are_counted_while_texts_are_cut(spark):
    docs = documents(spark, ["one two. two three", "Two\tthree, one two", None]).selectExpr("'en' AS lang", "text")
    chunks = collocations.distinct_chunks(docs)
    assert {bytes(r.chunk): r.held for r in chunks.where("starts = 0").collect()} == {b"one": 2, b"two": 4, b"three": 2}
    assert chunks.selectExpr("sum(held * starts)").first()[0] == 8
