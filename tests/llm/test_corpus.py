"""Corpus operators against brute-force versions on small made-up texts, with odd rows among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from panelcast.llm import benchmarks, licences, packing, quality, repeats, sharding, similarity, tokencount, toxicity, vectors

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def made_up(rng, n):
    return " ".join("".join(rng.choice("abcdefghé") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    base = [made_up(rng, rng.randint(3, 150)) for _ in range(60)]
    rows = [(i, rng.choice(base) if rng.random() < 0.5 else made_up(rng, 40)) for i in range(150)]
    for i in range(150, 200):  # near copies: one word changed
        parts = rng.choice(base).split()
        parts[rng.randrange(len(parts))] = "changed"
        rows.append((i, " ".join(parts)))
    odd = [None, "", " \n", "a", "A", "CC BY cc-by, all rights reserved", "GNU General Public License, version 3", "x<|endoftext|>y", made_up(rng, 4000)]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # extra columns whose names clash with result columns
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, 5) for i, t in texts], "doc_id long, text string, source string, n_words int")


def test_shards_are_even_and_mixed(docs):
    rows = sharding.shard_documents(docs, 7).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
    assert len(rows) == docs.count() and len(shards) == 7
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    source = {r.doc_id: r.source for r in docs.collect()}
    mixture = Counter((source[r.doc_id], r.shard) for r in rows)
    for s in set(source.values()):
        counts = [mixture[s, k] for k in range(7)]
        assert max(counts) - min(counts) <= 2


def test_phrases_of_licences(docs, texts):
    phrases = {tuple(n.words.split()): n.label for n in licences.PHRASES}
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licences.licence_report(docs).collect()}
    for i, text in texts:
        w = words(text)
        at = [(k, label) for p, label in phrases.items() for k in range(len(w)) if tuple(w[k : k + len(p)]) == p]
        places = [k for k, _ in at]
        assert got[i] == (len(w), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at})))


def test_pieces_fill_sequences(docs, texts):
    rows = packing.pack(docs, VOCABULARY, capacity=256).collect()
    tokenizer, text = Tokenizer.from_file(VOCABULARY), dict(texts)
    sequences, ids = defaultdict(list), {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in text.items()}
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    bins = []  # first fit, longest first
    for n in sorted((r.length for r in rows), reverse=True):
        at = next((k for k, used in enumerate(bins) if used + n <= 256), None)
        bins = [*bins, n] if at is None else [*bins[:at], bins[at] + n, *bins[at + 1 :]]
    assert len(sequences) <= len(bins)


@pytest.mark.parametrize("block", [500_000, 20])
def test_benchmark_passages(spark, docs, texts, monkeypatch, block):
    monkeypatch.setattr(benchmarks, "BLOCK_WORDS", block)
    items = [(1, " ".join(texts[0][1].split()[:30])), (2, "general public license"), (3, None), (4, "!?"), (10, texts[5][1]), (10, texts[5][1])]
    windows = defaultdict(set)
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(str(i))
    got = {r[0]: tuple(r[1:]) for r in benchmarks.passage_digest(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in texts:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        assert got[i] == (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))


def test_token_counts(docs, texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokencount.token_budget(docs, VOCABULARY).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in texts}


def test_token_counts_of_odd_characters():
    tokenizer, count = Tokenizer.from_file(VOCABULARY), tokencount.TokenCounter(tokencount.MergeTable(tokencount.read_vocabulary(VOCABULARY)))
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("ab cé ²½Ⅷ٣\x1c\x85\xa0\t\n'st''ll_!?一🙂́Ωª") for _ in range(rng.randint(0, 14)))
        assert count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, texts, width, percent):
    sets = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        sets[i] = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if root[a] < root[b] and x and 100 * len(x & y) >= percent * len(x | y):
                    root[b], changed = root[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs, width, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_rows_delivered_twice_stay_once(spark):
    rng = random.Random(9)
    rows = [(i, made_up(rng, 30)) for i in range(6)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got)) == rows


def test_pairs_of_short_documents_are_exchanged():
    # only 4 and 3 together can take the place of 6
    lengths = np.array([10] * 40 + [4, 3] + [993, 6] + [999] * 410)
    bins = np.array([0] * 42 + [1] * 2 + list(range(2, 412)))
    fill = np.bincount(packing.empty_bins(lengths, bins, 1000), weights=lengths)
    assert fill[0] == 406 and fill[1] == 1000 and fill.sum() == lengths.sum()


def test_similar_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    rows = [(i, [*map(float, centres[i % 30] + rng.normal(size=16) * 0.12)], i % 2) for i in range(400)]
    # a second width, whose vectors are also beginnings of longer ones
    rows += [(500 + i, rows[i][1][:9], i % 2) for i in range(100)] + [(700 + i, [*rows[i][1][:9], *[0.0] * 7], i % 2) for i in range(50)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, rows[0][1], 0), (905, [1.0], 0), (906, [], 0)]
    got = {r[0]: tuple(r[1:]) for r in vectors.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [*rows, odd[4]]
    ids, label, width = (np.array([f(r) for r in usable]) for f in (lambda r: r[0], lambda r: r[2], lambda r: len(r[1])))
    unit = np.array([[*r[1], *[0.0] * (16 - len(r[1]))] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & (width[:, None] == width)
    root = ids.copy()
    for _ in range(len(ids)):
        root = np.where(near, root[None, :], 10**6).min(axis=1)
    want = {int(i): (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, near.sum(1), root, strict=True)}
    assert near.sum() > len(ids) and got == {i: (0, i, True) for i, _, _ in odd} | want


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(5)
    passage = made_up(rng, 60)
    parts = [(i, made_up(rng, 30), made_up(rng, 30)) for i in range(20)]
    rows = [(i, f"{a}\n{passage if i < 10 else ''} {b}") for i, a, b in parts] + [(50, None), (51, ""), (52, "x")]
    got = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].text == text for i, text in rows if i == 0 or i >= 10)
    for i, a, b in parts[1:10]:
        assert a in got[i].text and b in got[i].text and passage not in got[i].text and got[i].n_removed >= 30


def test_repeats_inside_one_document_go(spark):
    rng = random.Random(6)
    passage, a, b, c = (made_up(rng, n) for n in (80, 30, 30, 30))
    rows = [(1, f"{a}\n{passage}\n{b}\n{passage}\n{c}"), (2, made_up(rng, 90))]
    got = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text.startswith(f"{a}\n{passage}\n{b}") and got[1].text.endswith(c)
    assert got[1].text.count(passage) == 1 and got[1].n_removed >= 50 and got[2].n_removed == 0


def test_many_repeats_mark_few_other_texts(spark, monkeypatch):
    """Tables that hold the anchors of many repeated texts still leave out texts that repeat nothing."""
    monkeypatch.setattr(repeats, "FILTER_BITS", 16)
    rnd = np.random.default_rng(5)
    texts = [" ".join(map(str, rnd.integers(1 << 40, size=100))) for _ in range(1200)]
    copied, single = texts[:600], pa.array(texts[600:])
    tables = repeats._anchor_tables(spark.createDataFrame([(t,) for t in copied * 2], "text string"), 25)
    found = repeats.Passages(single, 25)
    assert repeats.Passages(pa.array(copied), 25).units(*tables).row.max() == 599
    assert len(found.units(*tables).row) < 0.05 * len(found.blocks.row)


def test_repeats_are_cut_to_their_ends(spark):
    rng = random.Random(8)
    passages = [made_up(rng, n) for n in (24, 25, 26, 40, 51, 51, 60, 200)]
    short_lines = "one two\nthree\n\nfour five six"
    rows = []
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else made_up(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]
        rows.append((i, rng.choice([" ", "\n"]).join(parts) + (f"\n{short_lines}\nend{i}" if i % 5 == 0 else "")))
    rows += [(200, "same " * 70), (201, None), (202, ""), (203, rows[3][1]), (204, "one two\nthree"), (205, "one two\nthree"), (None, rows[3][1])]
    seen, want = set(), {}
    for i, text in rows:
        found, gone = list(re.finditer(r"\S+", text or "")), set()
        tokens = [m[0] for m in found]
        line = [text[: m.start()].count("\n") for m in found]
        starts = [k for k in range(len(line)) if not k or line[k] != line[k - 1]] + [len(line)]
        ranges = [(k, k + 25, tuple(tokens[k : k + 25])) for k in range(len(tokens) - 24)]
        ranges += [(a, d, tuple(tuple(tokens[x:y]) for x, y in ((a, b), (b, c), (c, d)))) for a, b, c, d in zip(starts, starts[1:], starts[2:], starts[3:])]
        for a, b, key in ranges if i is not None else []:
            gone |= set(range(a, b)) if key in seen else set()
            seen.add(key)
        want[i] = ([t for k, t in enumerate(tokens) if k not in gone], len(gone))
    got = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    assert {i: ((r.text or "").split(), r.n_removed) for i, r in got.items()} == want
    assert all(got[i].text == text for i, text in rows if not want[i][1]) and sum(n for _, n in want.values()) > 5000


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_models_on_held_out_rows(spark, kind):
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(900):
        marked = i % 4 == 0
        # made-up insult and made-up junk
        text = made_up(rng, 40) + ((" grobnik" if kind == "toxic" else " %%% ### %%%") if marked else "")
        rows.append((i, text))
        labels.append((i, int(marked), int(not marked)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    score = toxicity.toxicity_scores if kind == "toxic" else quality.quality_scores
    got = score(docs, spark.createDataFrame(labels, "doc_id long, toxic int, quality int")).where(F.col("held_out") | (F.col("doc_id") >= 1000)).collect()
    truth = {i: t if kind == "toxic" else q for i, t, q in labels}
    assert all(0 <= r.score <= 1 for r in got)
    known = [r for r in got if r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in known]) > 0.95


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    empty_vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in (
        sharding.shard_documents(docs), licences.licence_report(docs), packing.pack(docs, VOCABULARY), benchmarks.passage_digest(docs, items),
        tokencount.token_budget(docs, VOCABULARY), similarity.similar_documents(docs), repeats.remove_repeats(docs), vectors.similar_vectors(empty_vectors),
        toxicity.toxicity_scores(docs, labels), quality.quality_scores(docs, labels),
    ):
        assert result.count() == 0
