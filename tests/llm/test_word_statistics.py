"""Toxic passages, spelling variants and collocations against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ohlcflow.llm import collocations, spelling, toxicity
from tests.llm.helpers import ODD, documents, lower_ascii, prose


def plain_passages(weights):
    """Maximal runs by their definition: the heaviest run, then the same on both sides of it."""
    best = max(((sum(weights[a:b]), -(b - a), -a) for a in range(len(weights)) for b in range(a + 1, len(weights) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    start = -best[2]
    end = start - best[1]
    after = [(a + end, b + end, w) for a, b, w in plain_passages(weights[end:])]
    return [*plain_passages(weights[:start]), (start, end, best[0]), *after]


def test_passages_equal_their_definition():
    chosen = random.Random(3)
    for _ in range(2000):
        weights = [chosen.choice([-1, -1, -1, 3, 2, -4]) * 1.0 for _ in range(chosen.randint(0, 12))]
        at = [i for i, weight in enumerate(weights) if weight != -1]
        found = toxicity.heaviest_passages(at, [weights[i] for i in at], -1.0)
        # Of equally heavy runs either may be reported, so compare what all definitions share: weights and covered places of clear maxima.
        assert sorted(w for _, _, w in found) == sorted(w for _, _, w in plain_passages(weights)), weights
        assert all(sum(weights[a:b]) == w for a, b, w in found)
        assert all(b <= c for (_, b, _), (c, _, _) in zip(found, found[1:]))


def test_toxic_documents_are_found(spark):
    # "grob" and "mies" are invented insults.
    chosen = random.Random(4)
    toxic = [i % 5 == 0 for i in range(600)]
    texts = [f"{prose(40, i)} {' '.join(chosen.choice(['grob', 'mies']) for _ in range(3)) if bad else 'gut'} {prose(60, -i)}" for i, bad in enumerate(toxic)]
    docs = documents(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic) if i % 3] + [(0, None), (1, 0)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels).orderBy("doc_id").collect()
    assert len(found) == 600 + len(ODD)
    assert [r["score"] >= 0.5 for r in found] == toxic + [False] * len(ODD)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {(p["start"], p["end"]) for p in found[0]["passages"]} == {(len(toxicity.words_of(prose(40, 0))), len(toxicity.words_of(prose(40, 0))) + 3)}
    assert found[-1]["score"] == found[-2]["score"]


def test_toxicity_without_anything_to_learn(spark):
    docs = documents(spark, ["some text", None])
    labels = spark.createDataFrame([(0, 0)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        assert [r["score"] for r in toxicity.score_toxicity(docs, known).collect()] == [0, 0]
    assert toxicity.score_toxicity(docs.where("false"), labels).collect() == []
    assert len(toxicity.score_toxicity(docs.union(docs), labels).collect()) == 4


def plain_spellings(texts, commoner):
    n = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", lower_ascii(text or "")))
    n = {word: count for word, count in n.items() if len(word) >= 7 and count >= 2}
    cut = {word: {word[:i] + word[i + 1:] for i in range(len(word))} for word in n}
    apart = lambda a, b: (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1) or a in cut[b] or b in cut[a]
    near = {a: [b for b in n if a != b and apart(a, b)] for a in n}
    best = {a: min(near[a], key=lambda b: (-n[b], b), default=None) for a in n}
    form = {a: b if b and n[b] >= commoner * n[a] else None for a, b in best.items()}
    rows = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return rows


@pytest.mark.parametrize("longest, cells", [(20_000, 4_000_000), (3, 50)])
def test_spellings_equal_all_comparisons(spark, monkeypatch, longest, cells):
    monkeypatch.setattr(spelling, "MAX_LIST", longest)  # long lists are split
    monkeypatch.setattr(spelling, "MAX_CELLS", cells)
    chosen = random.Random(5)
    stems = ["aaaaaaa", "abababab", "straßenbahn", "Élégances", "zebrazebra", "aaaaaaaa"]
    texts = [*ODD]
    for _ in range(1500):
        word = chosen.choice(stems)
        for _ in range(chosen.choice([0, 0, 0, 1, 1, 2])):
            i = chosen.randrange(len(word))
            word = word[:i] + chosen.choice(["", "a", "b", "é", word[i] * 2]) + word[i + chosen.choice([0, 1]):]
        texts.append(f"{word}, {chosen.choice([word, word.upper(), 'x'])} {word}")
    found = {tuple(r) for r in spelling.group_spellings(documents(spark, texts), commoner=3).collect()}
    expected = plain_spellings(texts, 3)
    assert len(expected) > 100 and any(form and form != root for _, form, root, *_ in expected)
    assert found == expected
    assert spelling.group_spellings(documents(spark, [])).collect() == []


def plain_collocations(rows, least, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower_ascii(text or "")):
            words = tuple(re.findall("[^ \t]+", piece))
            n[lang] += len(words)
            f.update((lang, words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    covered = {(lang, words[i:i + k]) for (lang, words), longer in frequent.items() for k in range(2, len(words)) for i in range(len(words) - k + 1)
               if 100 * longer >= 80 * f[lang, words[i:i + k]]}
    found = defaultdict(list)
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            cuts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
            left, right = min(cuts, key=lambda cut: 2_000_000 * a // sum(cut))
            found[lang].append((-(2_000_000 * a // (left + right)), -a, " ".join(words).encode(), left, right))
    return {(lang, i + 1, phrase.decode(), -a, left, right, n[lang], -score)
            for lang, phrases in found.items() for i, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top])}


@pytest.mark.parametrize("held", [500_000, 40])
def test_collocations_equal_plain_counts(spark, monkeypatch, held):
    for name, value in (("MAX_PHRASES", held), ("MAX_WORDS", held), ("BURST", held // 10), ("CHUNK", held)):
        monkeypatch.setattr(collocations, name, value)
    chosen = random.Random(6)
    words = ["the", "New", "york", "one two three", "of all the things", "é", "É", "a.b", "c", "\x1cd", "ﬀ"]
    rows = [(i, chosen.choice(["en", "de", None]), "".join(chosen.choice(words) + chosen.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(30))) for i in range(300)]
    rows += [(1000 + i, "en", text) for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    expected = plain_collocations([(lang or "und", text) for _, lang, text in rows], 8, 40)
    assert {len(row[2].split(" ")) for row in expected} == {2, 3, 4}
    assert {tuple(r) for r in collocations.find_collocations(docs, 8, 40).collect()} == expected
    assert collocations.find_collocations(docs.where("false")).collect() == []
