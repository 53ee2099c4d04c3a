"""Secret scan, personal data, document quality, and the whole pipeline."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from ohlcflow.llm import personal_data, quality, secret_scan
from ohlcflow.llm.spans import apart, span
from tests.llm.helpers import ODD, documents, prose

# Made-up fragments of credentials and addresses.
PARTS = ["a", "b", "@", ".", "1", "23", "555", " ", "-", "+", "(", ")", "token", "=", "'", ":", "Secret", "AKIA", "0123456789abcdef", "ABCDEFGHIJ", "4111111111111111", "255", "x.com", "ſecret", "\n", "é", "api_key", "_"]


def mixed(n):
    chosen = random.Random(6)
    return ["".join(chosen.choice(PARTS) for _ in range(chosen.randint(0, 14))) for _ in range(n)]


def plain(patterns, text):
    return sorted((m.start(), kind, m.end()) for kind, (pattern, fits) in enumerate(patterns) for m in re.finditer(pattern, text) if fits(m))


def digits(match):
    return re.sub("[^0-9]", "", match[0])


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


SECRETS = [
    (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("[0-9a-f]+", lambda m: len(m[0]) >= 24)]
PERSONAL = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]


@pytest.mark.parametrize("find, patterns", [(lambda t: secret_scan.find_patterns(t)[0], SECRETS), (personal_data.find_patterns, PERSONAL)])
def test_patterns_equal_plain_search(find, patterns):
    for text in mixed(20_000):
        assert sorted((s["start"], s["kind"], s["end"]) for s in find(text)) == plain(patterns, text), text


@pytest.mark.parametrize("text", ["1" * 300_000, "a" * 300_000 + "@", "a.b" * 100_000, "+(" * 100_000, "0a" * 150_000, "token" + " " * 300_000])
def test_long_runs_take_little_time(text):
    personal_data.find_patterns(text)
    secret_scan.find_patterns(text)


def test_inferred_formats_find_unnamed_credentials(spark):
    chosen = random.Random(8)
    key = lambda: "".join(chosen.choice("0123456789abcdefXYZ") for _ in range(32))
    texts = [f"api_key = {key()} {prose(5, i)}" for i in range(60)] + [f"see {key()} there", "see an-ordinary-compound-word-2 there", *ODD]
    found = secret_scan.scan_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert all(r["spans"][:len(r["base"])] == r["base"] for r in found)
    assert [(s["start"], s["kind"], s["end"]) for s in found[60]["spans"]] == [(4, 3, 36)]
    assert not any(r["spans"] for r in found[61:])
    assert secret_scan.scan_secrets(documents(spark, [])).collect() == []


def test_the_automaton_scores_every_secret(spark):
    chosen = random.Random(9)
    key = lambda: "".join(chosen.choice("0123456789abcdef") for _ in range(32))
    texts = [f"token = {key()}" for _ in range(50)] + ["token = change.me_to.yours_or.fail"]  # made up
    found = secret_scan.scan_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert all(len(r["spans"]) == len(r["likelihoods"]) for r in found)
    assert found[50]["likelihoods"][0] < min(r["likelihoods"][0] for r in found[:50])


def test_spans_apart_from_others():
    chosen = random.Random(3)
    for _ in range(300):
        cuts = sorted(chosen.sample(range(40), 8))
        own = [span(a, 0, b) for a, b in zip(cuts[::2], cuts[1::2])]
        taken = [span(a, 1, a + chosen.randint(1, 9)) for a in chosen.choices(range(40), k=chosen.randint(0, 4))]
        assert apart(own, taken) == [s for s in own if not any(s["start"] < t["end"] and t["start"] < s["end"] for t in taken)]


def test_dense_long_texts_take_one_pass(spark):
    # Made-up numbers and keys.
    texts = ["+1 212 555 0100 and (212) 555-0101, a1b2c3d4e5f6a7b8c9, token=abcdef0123456789 " * 60_000]
    for scan in (personal_data.scan_personal_data, secret_scan.scan_secrets):
        assert len(scan(documents(spark, texts)).first()["base"]) == 60_000


def test_automaton_merges_repetition():
    automaton = secret_scan.Automaton(["0" * n for n in range(20, 30)] * 20)
    assert automaton.score("0" * 25) > automaton.score("0z" * 12)


def test_votes_decide_on_numbers(spark):
    texts = [f"{prose(3, i)} phone (212) 555-01{i:02d} now" for i in range(40)] + [f"version {10**12 + 7 * i + 1} of it" for i in range(40)] + [f"+1 212 555 01{i:02d}" for i in range(40)] + ODD
    found = personal_data.scan_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    added = [len(r["spans"]) - len(r["base"]) for r in found]
    assert added[:40] == [1] * 40
    wrong = [i for i in range(40, 80) if added[i] and not found[i]["base"]]
    assert not wrong and not any(added[80:])
    assert personal_data.scan_personal_data(documents(spark, [])).collect() == []


@pytest.mark.parametrize("number, vote", [("00421 2 5555 0199", 1), ("00385 1 5555 019", 1), ("00999 1 5555 019", 0), ("0421 5555 019", -1)])
def test_calling_codes_vote_on_numbers_from_abroad(number, vote):
    assert personal_data.label(number, 0, len(number))["by_code"] == vote


def test_reliable_labelers_outvote_a_random_one():
    votes = np.array([[1, 1, 0], [1, 1, 1], [0, 0, 0], [0, 0, 1]], float)
    assert (personal_data.estimate_reliability(votes, np.full(4, 100.0)) > 0.5).tolist() == [True, True, False, False]


def corpus(spark, n=900):
    texts = [prose(60 + i % 50, i) if i % 3 else "|".join(prose(60, i).split()) + "!!" for i in range(n)]
    docs = documents(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, n, 2)] + [(0, None, None)], "doc_id long, quality int, toxic int")
    return docs, labels, n


def test_quality_on_documents_without_labels(spark):
    docs, labels, n = corpus(spark)
    found = quality.score_quality(docs, labels).orderBy("doc_id").collect()
    assert len(found) == n + len(ODD)
    assert np.mean([found[i]["keep"] == (i % 3 > 0) for i in range(1, n, 2)]) > 0.98
    assert found[-1]["score"] == found[-2]["score"]
    assert quality.score_quality(docs.where("false"), labels).collect() == []
    assert {r["keep"] for r in quality.score_quality(docs, labels.where("quality = 1")).collect()} == {True}


def test_pipeline(spark, tmp_path):
    docs, labels, n = corpus(spark)
    benchmark = prose(40, 7777)
    extra = documents(spark, [f"{prose(80, 1)}", f"{benchmark} {prose(30, 9000)}"], 5000)
    docs.where("length(text) > 100").union(extra).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert all(r["is_exact"] and r["n_tokens"] * 4 == len(r["ids"]) for r in kept.values())
    assert 5001 not in kept and not any(i % 3 == 0 for i in kept if i < n)
    assert len([i for i in kept if i < n]) > 0.95 * n * 2 / 3


def test_one_copy_of_each_repeated_text_stays(spark):
    copied, spaced = "First line\nsecond line", "Third line\n\nfourth line"
    texts = ["own\nsecond line", *[copied] * 12, *[spaced] * 10, "Second line", None, ""]
    kept = corpus_pipeline.drop_common_lines(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["text"]) for r in kept] == [(0, "own"), (1, copied), (13, spaced), (23, "Second line"), (24, ""), (25, "")]


@pytest.mark.parametrize("stage", range(5))
def test_stages_take_an_empty_table(spark, tmp_path, stage):
    docs, labels, _ = corpus(spark, 6)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "a b")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    name, function = corpus_pipeline.STAGES[stage]
    assert function(spark, docs.where("false"), str(tmp_path)).collect() == []
    assert stage == 4 or function(spark, docs, str(tmp_path)).columns == docs.columns


def test_quality_labels_join_without_a_shuffle_of_texts(spark, monkeypatch):
    plans = []

    def stop(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        raise InterruptedError

    monkeypatch.setattr(quality, "staged", stop)
    documents = spark.createDataFrame([(1, "made up for this test")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.raises(InterruptedError):
            quality.score_quality(documents, labels)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plans[0]


def test_quality_measures_texts_without_a_pandas_copy(spark, monkeypatch):
    write, plans = quality.staged, []

    def stop_at_features(df, name):
        if name != "quality-features":
            return write(df, name)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        raise InterruptedError

    monkeypatch.setattr(quality, "staged", stop_at_features)
    documents = spark.createDataFrame([(i, "made up for this test") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    with pytest.raises(InterruptedError):
        quality.score_quality(documents, labels)
    assert "MapInArrow" in plans[0] and "MapInPandas" not in plans[0]
