"""Named queries on the small tables equal plain Python versions."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_refinery.llm import queries


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_byte_pair_digests(spark, request, folder):
    source = request.getfixturevalue(folder)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text in spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((str(doc_id), len(ids), digest(",".join(map(str, ids))), digest(text or "")))
    got = [(str(r["doc_id"]), r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in queries.byte_pair_digests(spark, source).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_whitened_vectors(spark, request, folder):
    source = request.getfixturevalue(folder)
    rows = [r for r in spark.read.parquet(f"{source}/embeddings.parquet").collect() if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all()]
    x = np.floor(64 * np.array([r["embedding"] for r in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    whitened = np.abs((n * x - sums) / n @ axes[:, :16] / np.sqrt(values[:16]))
    want = sorted((r["vec_id"], k + 1, n, int(d), v) for r, d, line in zip(rows, ((n * x - sums) ** 2).sum(axis=1), whitened, strict=True) for k, v in enumerate(line))
    got = sorted((r["vec_id"], r["component"], r["n"], r["deviation"], abs(r["whitened"])) for r in queries.whitened_vectors(spark, source).collect())
    assert [x[:4] for x in got] == [x[:4] for x in want]
    assert np.allclose([x[4] for x in got], [x[4] for x in want], atol=1e-8)
