"""Sampling towards a target, against a version that scores and sorts all documents at once."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tablelens.llm import target_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [crc32(w.encode()) % 10_000 for w in WORD.findall(lower)]


def expected(docs, target):
    words = [(i, buckets(t)) for i, t in docs]
    source, aim = Counter(b for _, found in words for b in found), Counter(b for t in target for b in buckets(t))
    s_all, t_all = sum(source.values()) + 10_000, sum(aim.values()) + 10_000
    rows = []
    for i, found in words:
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(order[: len(order) * 10 // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


def test_draws_what_sorting_everything_draws(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(target_sampling, "PIECE_BYTES", 50)
    random, names = np.random.default_rng(1), ["River", "stone", "é中", "A1", "x-y", "the", "sells"]
    docs = [(i, " ".join(random.choice(names, int(random.integers(0, 60))))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "-- !"), (303, "word" * 90), (None, "stone " * 30), (5, docs[5][1]), (5, docs[5][1])]
    target = [None, "", "the river sells the stone", "river river"]
    spark.createDataFrame([(*d, 1, "clash") for d in docs], "doc_id long, text string, score int, rank string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(t,) for t in target], "text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = target_sampling.sampled_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, target)


def test_copies_across_the_cutoff_are_drawn_to_the_exact_number(spark):
    docs = spark.createDataFrame([(1, "stone " * 30)] * 40, "doc_id long, text string")
    ranks = [r["rank"] for r in target_sampling.draw_documents(docs, docs).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4] and len(ranks) == 40
    assert target_sampling.draw_documents(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("block_rows", [7, 1 << 20])
def test_every_place_has_its_key(spark, monkeypatch, block_rows):
    monkeypatch.setattr(target_sampling, "BLOCK_ROWS", block_rows)
    keys = [(int(a), int(b)) for a, b in np.random.default_rng(2).integers(-9, 9, (400, 2))]
    table = spark.createDataFrame(keys, "major long, minor long").repartition(4).cache()
    for place in (0, 1, 57, 200, 398, 399):
        assert target_sampling.cutoff_key(table, place) == sorted(keys)[place]
