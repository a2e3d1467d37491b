"""Quality verdicts and the filter audit against brute-force versions, with odd rows."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from panelcast.llm import audit, supervision

SPACE = "\x20\x09-\x0D"


def made_up(rng, n):
    return " ".join("".join(rng.choice("abcdefghé") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    phrase, line = made_up(rng, 12), "Same line, again."
    texts = [made_up(rng, rng.choice([3, 60, 120, 300])) for _ in range(60)]
    texts += [t.upper() for t in texts[:9]] + [re.sub(" ", "# ", t) for t in texts[:9]] + texts[:20]
    texts += ["\n".join([line, made_up(rng, 20), line, "", " ", "", line]), f"{phrase} x {phrase}", phrase * 20]
    texts += [None, "", " \n\t", "a", "A", "|", "a b", "aa aa aa aa", "É\x0bé\x0cé\xa0é #", "\r\n\r\nx\r\nx\r\n", made_up(rng, 5000)]
    return [(i, t, rng.choice(["en", "de", "", None])) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # a repeated row, a row without an id, and columns whose names clash with measures and counts
    more = [*rows, rows[70], (None, rows[0][1], "en")]
    return spark.createDataFrame([(i, t, p, 5, "x", 1) for i, t, p in more], "doc_id long, text string, lang string, n_words int, mask string, quality int")


def base_measures(text):
    words, lines = re.findall(f"[^{SPACE}]+", text or ""), [x for x in (text or "").split("\n") if re.search(f"[^{SPACE}]", x)]
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    n = len(words)
    failed = n < 50 or 100 * len(repeated) > 50 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_measures(docs):
    got = supervision.quality_verdicts(docs.repartition(3)).collect()
    want = Counter((r.doc_id, *base_measures(r.text)) for r in docs.collect())
    assert Counter(tuple(r[:7]) for r in got) == want
    assert not any(r.kept and r.base_failed for r in got) and all(0 <= r.quality <= 1 for r in got)


def test_trust_is_found_without_labels():
    rng = np.random.default_rng(1)
    good = rng.random(20_000) < 0.85
    right_on_good, right_on_bad = np.array([0.999, 0.999, 0.998, 0.999, 0.999]), np.array([0.6, 0.5, 0.4, 0.5, 0.1])
    right = rng.random((20_000, 5)) < np.where(good[:, None], right_on_good, right_on_bad)
    votes = np.where(right == good[:, None], 1, -1) * (rng.random((20_000, 5)) < 0.9)
    trust = supervision.estimate(votes, np.ones(20_000))
    assert abs(trust.good - 0.85) < 0.03 and np.abs(trust.right[1] - right_on_bad).max() < 0.06
    held = (supervision.log_odds(trust, votes) >= 0) == good
    assert held.mean() > 0.97


def test_bad_texts_go_and_good_ones_stay(spark):
    rng = random.Random(2)

    def prose():
        return " ".join(made_up(rng, 12).capitalize() + "." for _ in range(8))

    # made-up junk: menus, shouting, marks stuck to words
    junk = [lambda t: t.replace(" ", " | ").replace(".", ""), lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "$$$ ")]
    rows = [(i, prose() if i % 10 else junk[i // 10 % 3](prose())) for i in range(1500)]
    got = supervision.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.kept == (r.doc_id % 10 > 0) for r in got)


def test_filters_in_all_orders(spark, docs):
    labels = [(i, i % 3 % 2, i % 2) for i in range(0, 100, 2)] + [(4, 1, None), (4, 0, 1), (None, 1, 1)]
    good, toxic = ({i for i, *x in labels if x[k] == 1 and i is not None} for k in (0, 1))
    all_rows, want = docs.select("doc_id", "text", "lang").collect(), defaultdict(lambda: [0] * 7)
    first = {}
    for i, text, _ in all_rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, part in all_rows:
        text = text or ""
        words = re.findall(f"[^{SPACE}]+", text)
        fails = {k for k, x in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and first[text] < i,
        }.items() if x}
        for order in permutations("ABCDE"):
            gone = False
            for step, f in enumerate(order, 1):
                cell, removed = want[part or "", "".join(order), step], f in fails and not gone
                redundant, gone = f in fails and gone, gone or f in fails
                for k, x in enumerate([not gone, removed, redundant, fails == {f}, removed and i in good, removed and i in toxic]):
                    cell[k] += x
    shapley = Counter()
    for (part, order, step), cell in want.items():
        shapley[part, order[step - 1]] += cell[1]
    for (part, order, step), cell in want.items():
        cell[6] = shapley[part, order[step - 1]]
    got = audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == len(want) == 3 * 600 and {tuple(r[:3]): list(r[3:]) for r in got} == dict(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert supervision.quality_verdicts(docs).count() == 0
    assert audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
