"""Language-model scores, quality scores, secrets and source mixing on small tables."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from corpus_refinery.llm import backoff_lm, mixing, quality, secret_scan
from corpus_refinery.llm.batches import id_bucket


def invented_texts(n: int, seed: int = 1) -> list[str]:
    """Made-up sentences in which every word has a few usual successors."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        word, out = rng.randrange(50), []
        for _ in range(rng.randrange(5, 60)):
            out.append(f"W{word}")
            word = (word * 3 + rng.randrange(3)) % 50
        texts.append(" ".join(out))
    return texts


def test_language_model_counts_and_probabilities(spark, monkeypatch):
    monkeypatch.setattr(backoff_lm, "SHARD_KEYS", 40)
    texts = [*invented_texts(200), "", None, "new words only", "W1\u00a0W2 É"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r["doc_id"]: r for r in backoff_lm.score_texts(df, id_bucket("doc_id", 10) == 0).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in enumerate(texts)}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(ws), sum(w in counts for w in ws), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws), rel_tol=1e-9)
    unseen = [r for i, r in rows.items() if held[i]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_probabilities_after_a_history_sum_to_one():
    model = backoff_lm.Smoothing({1: 3, 2: 2, 5: 1})
    counts = np.array([1, 1, 1, 2, 2, 5, 0])  # the last one stands for all unknown words
    assert math.isclose(model.word(counts).sum(), 1)
    followers = np.array([0, 0, 2, 1, 0, 0, 0])
    left = model.novelty(np.array([3]))[0]
    assert 0 < left < 1 and math.isclose(((1 - left) * followers / 3 + left * model.word(counts)).sum(), 1)


def test_language_model_without_rows_or_training(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert backoff_lm.score_texts(df.where("false"), F.lit(False)).count() == 0
    row = backoff_lm.score_texts(df, F.lit(True)).first()
    assert row["train_tokens"] == row["n_known"] == 0 and math.isfinite(row["score"])


def test_quality_on_held_out_documents(spark):
    # Made-up good and bad documents: plain sentences, and the same with symbols behind each word.
    good = invented_texts(300)
    bad = [" ".join(w + "%%%" for w in t.split()) for t in invented_texts(150, 2)]
    docs = [*[(t, 1) for t in good], *[(t, 0) for t in bad]]
    df = spark.createDataFrame([(i, t, q, "s") for i, (t, q) in enumerate(docs)], "doc_id long, text string, quality int, score string")
    scored = quality.score_quality(df, df.where("doc_id % 3 <> 1"))
    rows = scored.join(df.select("doc_id", "quality"), "doc_id").where("doc_id % 3 = 1").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) > 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)


def test_quality_of_odd_texts_and_missing_labels(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    assert quality.score_quality(df, labels).count() == 4
    assert {r["score"] for r in quality.score_quality(df, labels.where("false")).collect()} == {0.5}
    assert quality.score_quality(df.where("false"), labels).count() == 0


def test_secrets_are_told_from_lookalikes(spark):
    rng = random.Random(4)
    rows, keys = [], {}
    for i in range(120):  # invented keys and addresses
        keys[i] = "".join(rng.choices("0123456789abcdef", k=40))
        mail = f"some.person{i}@mail.example.com"
        rows.append((i, f"Text with token = \"{keys[i]}\" and {mail} or {rng.randrange(10**15, 10**16)} in it.", "src", 7))
    rows += [(500, None, None, 1), (501, "", "src", 1), (502, "nothing here", None, 1), (503, f"again {keys[3]} bare", "src", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, value int")
    found = secret_scan.scan_secrets(df)
    secrets = {(r["doc_id"], r["value"]) for r in found.where("is_secret").collect()}
    assert {(i, k) for i, k in keys.items()} <= secrets and all("@" not in v and not v.isdigit() for _, v in secrets)
    masked = {r["doc_id"]: r for r in secret_scan.mask_secrets(df, found).collect()}
    assert len(masked) == len(rows) and all(k not in masked[i]["text"] and "[SECRET]" in masked[i]["text"] for i, k in keys.items())
    assert masked[502]["text"] == "nothing here" and masked[500]["text"] is None
    assert secret_scan.scan_secrets(df.where("false")).count() == 0


def test_short_and_unusual_secrets_are_found(spark):
    # Passwords and keys made up for this test.
    keys = ["Ab#9!x", "hunter2", "p@ss,w0rd!", "MFRGGZDFMZTWQKNQ", "x7\\E$1"]
    rows = [(i, f"the password = \"{k}\" opens an internationally known door, see some.person@mail.example.com", "src") for i, k in enumerate(keys * 8)]
    rows += [(100, "run with password=Zq!4 now, as Password: required says", "src"), (101, "password = 'door' opens the door", "src")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_scan.scan_secrets(df)
    secrets = {(r["doc_id"], r["value"]) for r in found.where("is_secret").collect()}
    assert {(i, k) for i, k in enumerate(keys * 8)} | {(100, "Zq!4")} <= secrets
    assert not {v for _, v in secrets} & {"internationally", "some.person@mail.example.com"}
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(df, found.withColumn("is_secret", F.expr("is_secret OR value = 'door'"))).collect()}
    assert all(masked[i].startswith("the password = \"[SECRET]\" opens an internationally") for i in range(len(keys) * 8))
    assert masked[101] == "password = '[SECRET]' opens the door"


def test_the_forest_works_after_an_observed_job(spark):
    # An observation leaves the session with parts that cannot be sent to tasks.
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get["n"] == 3
    rows = [(i, f"token = \"{i:020x}\" and some.person{i}@mail.example.com", "src") for i in range(40)]  # made-up keys
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert found.where("is_secret").select("doc_id").distinct().count() == 40


def test_every_occurrence_of_a_candidate_is_found(spark):
    key = "0123456789abcdef0123"  # made up for this test
    text = f"é😀 x/{key}/y then {key} bare, and token = \"{key}\" again"
    df = spark.createDataFrame([(1, text, "src"), (2, key, None)], "doc_id long, text string, source string")
    found = secret_scan.find_candidates(df).collect()
    assert all(text[r["start"] - 1 :].startswith(r["value"]) for r in found if r["doc_id"] == 1)
    places = {r["start"] - 1: r for r in found if r["doc_id"] == 1 and r["value"] == key}
    assert sorted(places) == [text.index(f" {key}") + 1, text.index(f"\"{key}") + 1]
    assert all(text[:k].endswith(r["before"]) and text[k + len(key) :].startswith(r["after"]) for k, r in places.items())
    assert [(r["start"], r["before"], r["after"]) for r in found if r["doc_id"] == 2] == [(1, "", "")]
    masked = secret_scan.mask_secrets(df, secret_scan.scan_secrets(df.where("doc_id = 1"))).where("doc_id = 1").first()
    assert key not in masked["text"]


def test_long_texts_give_the_same_candidates_in_blocks(spark, monkeypatch):
    rng = random.Random(9)
    # Invented pieces: keys, assignments over several lines, long runs without spaces, and signs outside the basic plane.
    pieces = ["token =\n\n  ", "password: ", "'", '"', "=", "0123456789abcdef" * 2, "x" * 300, "some.person@mail.example.com", "é😀", "\t", "\n", " word ", "a1b2c3d4e5f6,"]
    rows = [(i, "".join(rng.choices(pieces, k=n)), "src") for i, n in enumerate([5, 40, 200, 200, 900])]
    df = spark.createDataFrame([*rows, (9, None, None), (10, "", "src")], "doc_id long, text string, source string")
    monkeypatch.setattr(secret_scan, "BLOCK", 10**6)
    whole = secret_scan.find_candidates(df).collect()
    monkeypatch.setattr(secret_scan, "BLOCK", 90)
    assert len(whole) > 300 and Counter(whole) == Counter(secret_scan.find_candidates(df).collect())


def test_raking_meets_all_targets():
    rng = np.random.default_rng(2)
    members = [rng.integers(0, 3, 40), rng.integers(0, 4, 40)]
    mass, targets = rng.random(40) + 0.1, [np.array([0.5, 0.3, 0.2]), np.array([0.1, 0.2, 0.3, 0.4])]
    factors = mixing.rake(mass, members, targets)
    for member, target in zip(members, targets, strict=True):
        assert np.allclose(np.bincount(member, weights=mass * factors / mass.sum()), target, atol=1e-6)


def test_sample_follows_targets(spark):
    rows = [(i, "big" if i % 4 else "small", [None, "en", "de"][i % 3], 10) for i in range(20000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens int")
    targets = {"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.6, "*": 0.4}}
    kept = mixing.sample_to_targets(df, targets, F.col("tokens"))
    assert kept.count() == len(rows)
    kept = kept.where("sampled")
    n = kept.count()
    assert abs(kept.where("source = 'small'").count() / n - 0.5) < 0.02 and abs(kept.where("lang = 'en'").count() / n - 0.6) < 0.02
    assert kept.exceptAll(mixing.sample_to_targets(df, targets, F.col("tokens")).where("sampled")).count() == 0
    assert mixing.sample_to_targets(df.where("false"), targets, F.col("tokens")).count() == 0
    tempered = {r["value"]: r["share"] for r in mixing.tempered_targets(df, "lang", F.col("tokens")).collect()}
    assert set(tempered) == {"en", "de", "*"} and math.isclose(sum(tempered.values()), 1)


def test_every_source_has_its_own_target(spark):
    # 500 sources of 10 tokens and 1,500 of 1 token.
    df = spark.range(2000).selectExpr("id AS doc_id", "concat('s', id) AS source", "IF(id < 500, 10, 1) AS tokens")
    cells = mixing.sampling_probabilities(df, {"source": mixing.tempered_targets(df, "source", F.col("tokens"))}, F.col("tokens")).collect()
    assert len(cells) == 2000
    assert all(math.isclose(r["probability"], r["tokens"] ** -0.3, rel_tol=1e-9) for r in cells)


def test_fit_as_tables_equals_fit_in_memory(spark, monkeypatch):
    rows = [(i, f"s{i % 7}", [None, "en", "de"][i % 3], i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens int")
    targets = {"source": mixing.tempered_targets(df, "source", F.col("tokens")), "lang": {"en": 0.6, "*": 0.4, "absent": 0.2}}
    small = {tuple(r)[:3]: r["probability"] for r in mixing.sampling_probabilities(df, targets, F.col("tokens")).collect()}
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", 0)
    large = {tuple(r)[:3]: r["probability"] for r in mixing.sampling_probabilities(df, targets, F.col("tokens")).collect()}
    assert len(small) == 21 and small.keys() == large.keys() and all(math.isclose(p, large[k], rel_tol=1e-6) for k, p in small.items())
