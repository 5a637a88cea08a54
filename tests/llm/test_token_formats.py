"""Token tables, sampled pieces and text sketches: exact round trips and brute-force answers."""

from __future__ import annotations

import heapq
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_refinery.llm import piece_sampling, text_sketch, token_files
from corpus_refinery.llm.queries import tokenizer_file
from corpus_refinery.session import new_run_dir

ODD_TEXTS = [None, "", " ", "  two  spaces \n\n tab\t", "it's O'Neil's 3rd ΣΑΣ I'm", "▁ literal ▁▁ marks", "日本語 テキスト 😀👍🏽", "a\u0000b\r\n", "e\u0301 combining \u00a0 \u3000 wide", "x" * 5000, "<|endoftext|> as text", "1234567 !!! ...", "Don't!'S x'll'd ''re A1B2 <|ENDOFTEXT|> \x1c a\x7fb's _'ve", "日" * 700]


def test_token_table_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 700)
    rng = random.Random(1)
    texts = [*ODD_TEXTS, *[" ".join(rng.choices(["the", "Word", "naïve", "zzz9", "of,"], k=rng.randrange(300))) for _ in range(60)]]
    ids = random.Random(2).sample(range(-50, 1000), len(texts))
    df = spark.createDataFrame([(i, t, "s") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, start string").repartition(4)
    path = new_run_dir(spark, "tokens")
    token_files.write_token_table(token_files.tokenize(df, tokenizer_file("word_bpe_49k.json"), 1), path)
    got = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in token_files.read_token_table(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 0
    for i, t in sorted(zip(ids, texts, strict=True)):
        expected = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        assert got[i] == (start, expected)
        start += len(expected)


def test_word_tokens_stay_right_when_parts_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_files, "MAX_PARTS", 40)
    definition = Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    tokenizer, words, rng = Tokenizer.from_str(definition), token_files.WordTokens(definition), random.Random(6)
    pieces = ["the", "Éa", "É", "×", "İ", "日", "'s", "<|endoftext|>", "\x01", " ", "\n", "123", "!", "Σ", "\u0301", "\u00a0", "\x7f", "ǅ"]
    for _ in range(60):
        texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(rng.randrange(1, 9))]
        expected = [[*tokenizer.encode(x, add_special_tokens=False).ids, 1] for x in texts]
        assert [np.frombuffer(x, "<u4").tolist() for x in words.encode([x.encode() for x in texts], 1).to_pylist()] == expected


def test_words_are_tokenized_once(monkeypatch):
    words = token_files.WordTokens(Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8"))
    added, add = [], words._add
    monkeypatch.setattr(words, "_add", lambda parts: (added.extend(parts), add(parts)))
    monkeypatch.setattr(token_files, "MAX_PARTS", 8)
    for text in (b"one two three four", b"five six seven eight nine", b"One two, three four"):
        words.encode([text], 1)
    assert added == [b"one", b"two", b"three", b"four", b"five", b"six", b"seven", b"eight", b"nine", b","]


def test_empty_token_table(spark):
    path = new_run_dir(spark, "tokens")
    token_files.write_token_table(spark.createDataFrame([], "doc_id long, ids binary"), path)
    assert token_files.read_token_table(spark, path).count() == 0


def huffman_cost(counts: list[int]) -> int:
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        cost += pair
        heapq.heappush(heap, pair)
    return cost


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 5, 1, 1, 2, 9, 40, 0, 3])
    lengths = token_files.code_lengths(counts)
    assert (lengths * counts).sum() == huffman_cost([int(c) for c in counts if c])
    steep = np.array([2**k for k in range(30)])
    assert token_files.code_lengths(steep, 6).max() <= 6 and sum(2.0**-x for x in token_files.code_lengths(steep, 6)) <= 1
    with pytest.raises(ValueError, match="need codes"):
        token_files.code_lengths(np.ones(9), 3)


def test_code_round_trip():
    rng = np.random.default_rng(1)
    for tokens in (np.zeros(0, np.int64), np.full(3, 4), rng.zipf(1.3, 3000) % 5000, rng.integers(0, 9, token_files.CHECKPOINT * 2)):
        code = token_files.Code(token_files.code_lengths(np.bincount(tokens, minlength=2)))
        bits, checkpoints = code.encode(tokens)
        assert code.decode(bits, checkpoints, tokens.size).tolist() == tokens.tolist()


def test_pieces_decode_to_the_text_and_repeat(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*ODD_TEXTS, "same words", "same words"])], "doc_id long, text string, pieces string")
    encoded = piece_sampling.encode(df, model, seed=3)
    rows = {r["doc_id"]: r for r in piece_sampling.decode(encoded, model).collect()}
    assert all(rows[i]["decoded"] == (t or "") for i, t in enumerate(ODD_TEXTS))
    again = piece_sampling.encode(df.repartition(5), model, seed=3)
    assert {r["doc_id"]: r["pieces"] for r in again.collect()} == {i: r["pieces"] for i, r in rows.items()}
    assert piece_sampling.encode(df.where("false"), model).count() == 0


def test_decoding_needs_no_second_python_worker(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = piece_sampling.encode(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), model)
    plan = piece_sampling.decode(encoded, model)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
    assert "from_json" not in plan  # the pieces' texts are read once, not for each row


def test_decoding_given_pieces(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    known = piece_sampling.PieceModel(model)
    split = [int(known.byte_ids[x]) for x in "é\0😀".encode()]
    df = spark.createDataFrame([(1, [known.ids[b" the"], *split], "old"), (2, [], "old"), (3, None, "old")], "id int, ids array<int>, plain string")
    decoded = piece_sampling.decode(df, model, "ids", "plain")
    assert decoded.columns == ["id", "ids", "plain"]
    assert {r["id"]: r["plain"] for r in decoded.collect()} == {1: " theé\0😀", 2: "", 3: ""}


def test_segmentations_are_drawn_by_weight():
    model = piece_sampling.PieceModel(tokenizer_file("piece_bpe_32k.model"))

    def paths(text: str) -> dict[tuple[int, ...], float]:
        if not text:
            return {(): 1.0}
        heads = [((i, model.weights[i]), text[k:]) for k in range(1, len(text) + 1) if (i := model.ids.get(text[:k].encode()))]
        return {(i, *rest): w * p for (i, w), tail in heads for rest, p in paths(tail).items()}

    exact = paths(" then")
    n = 40_000
    found, sizes = piece_sampling.sample(model, [b" then"] * n, np.arange(n), 0)
    drawn = Counter(tuple(x.tolist()) for x in np.split(found, np.cumsum(sizes)[:-1]))
    for path, weight in exact.items():
        share = weight / sum(exact.values())
        assert abs(drawn[path] / n - share) < 5 * math.sqrt(share / n) + 1e-4
    assert set(drawn) <= set(exact)


def test_long_segments_are_cut_where_no_piece_crosses(monkeypatch):
    monkeypatch.setattr(piece_sampling, "LONG_SEGMENT", 8)
    model = piece_sampling.PieceModel(tokenizer_file("piece_bpe_32k.model"))
    rng = random.Random(4)
    texts = ["".join(rng.choices("日本語のは。на стоthe==😀", k=rng.randrange(60))).encode() for _ in range(200)]
    data, starts, _ = piece_sampling.segments(texts)
    expected = set(starts.tolist())
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), data.size], strict=True):
        span = data[a:b].tobytes()
        crossed = {k for i in range(len(span)) for j in range(i + 2, len(span) + 1) if span[i:j] in model.ids for k in range(i + 1, j)}
        if len(span) > 8:
            expected |= {a + k for k in range(len(span)) if k not in crossed and span[k] & 0xC0 != 0x80}
    assert set(model.split_long(data, starts).tolist()) == expected
    found, sizes = piece_sampling.sample(model, texts, np.arange(200), 0)
    assert [b"".join(model.text[i] for i in x) for x in np.split(found, np.cumsum(sizes)[:-1])] == texts
    alone, _ = piece_sampling.sample(model, texts[7:8], np.array([7]), 0)
    assert alone.tolist() == found[sizes[:7].sum() : sizes[:8].sum()].tolist()  # neighbours change nothing


def slow_digests(text: str) -> set[int]:
    return set(text_sketch.passage_digests([text.encode()])[0].view(np.int64).tolist())


def test_sketches_recover_the_differing_passages(spark):
    rng = random.Random(8)
    rows = []
    for i in range(80):
        words = rng.choices(["aa", "bb", "cc\n", "dd", "ee"], k=rng.randrange(400))
        changed = [*words[: len(words) // 2], "new", *words[len(words) // 2 :]] if i % 3 else [*words[: len(words) * 2 // 3], *["other\n"] * 90]
        rows.append((i, " ".join(words), " ".join(changed), "f"))
    rows += [(900, None, None, "f"), (901, "a", None, "f"), (902, "", "b c", "f"), (903, "x y", "x y", "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, other string, fingerprint string")
    got = {r["doc_id"]: r for r in text_sketch.compare_versions(df, ["other"]).collect()}
    for i, old, new, _ in rows:
        a, b, r = slow_digests(old or ""), slow_digests(new or ""), got[i]
        assert set(r["other_removed"]) == a - b and set(r["other_added"]) == b - a
        assert math.isclose(r["other_likeness"], 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0, abs_tol=1e-12)
        assert (r["fingerprint"] == r["other_fingerprint"]) == ((old or "") == (new or ""))
    assert text_sketch.compare_versions(df.where("false"), ["other"]).count() == 0


def test_stored_fingerprints_tell_small_differences(spark):
    words = [f"word{k}" for k in range(4000)]
    changed = [*words[:8], "other", *words[9:-4]]
    rows = [(1, " ".join(words), " ".join(changed)), (2, "", ""), (3, " ".join(words), " ".join(words[::-1]))]
    found = {r["doc_id"]: r for r in text_sketch.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, other string"), ["other"]).collect()}
    differ = {k: text_sketch.compare_fingerprints(r["fingerprint"], r["other_fingerprint"]) for k, r in found.items()}
    assert differ[1] == (sorted(found[1]["other_removed"]), sorted(found[1]["other_added"])) and len(differ[1][0]) == 3
    assert differ[2] == ([], []) and differ[3] is None
