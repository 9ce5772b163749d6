from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from ledgerloom.llm.importance import draw_like_target, kth_highest
from ledgerloom.llm.rows import keep_documents

BUCKETS = 50


def features(text: str | None, max_run: int) -> list[int]:
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    runs = [" ".join(words[i : i + n]) for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]
    return [crc32(r.encode()) % BUCKETS for r in runs]


@pytest.mark.parametrize("max_run", [1, 2])
def test_draw_matches_sorting_all_scores(spark, docs, max_run):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    wanted = ["Und page long report", "ÉTÉ déjà 漢字", None]
    source = Counter(f for _, t in rows for f in features(t, max_run))
    target = Counter(f for t in wanted for f in features(t, max_run))
    n_s, n_t = source.total(), target.total()
    gains = [math.floor(1000 * math.log((target[b] + 1) * (n_s + BUCKETS) / ((source[b] + 1) * (n_t + BUCKETS)))) for b in range(BUCKETS)]
    scores = []
    for i, text in rows:
        found = features(text, max_run)
        weight = sum(gains[f] for f in found) // len(found) if found else 0
        noise = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        scores.append((i, len(found), weight, score, len(features(text, 1)) >= 5))
    drawn = sorted((-s[3], -1 if s[0] is None else s[0]) for s in scores if s[4])
    drawn = drawn[: len(drawn) * 40 // 100]
    target_rows = spark.createDataFrame([(t,) for t in wanted], "text string")
    found = draw_like_target(docs, target_rows, percent=40, min_words=5, buckets=BUCKETS, max_run=max_run, seed=7)
    got = found.collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(s[:4] for s in scores)
    ranked = sorted((r["rank"], -r.score, -1 if r.doc_id is None else r.doc_id) for r in got if r["rank"])
    assert ranked == [(n + 1, *d) for n, d in enumerate(drawn)]
    kept = keep_documents(docs, found.where("rank is not null"))
    assert kept.columns == docs.columns and 0 < kept.count() <= len(drawn)


def test_nothing_to_draw(spark, docs, no_docs):
    target = docs.select("text")
    assert draw_like_target(no_docs, target).count() == 0
    none = draw_like_target(docs, target.limit(0), min_words=10**9)
    assert none.where("rank is null").count() == docs.count()


def test_kth_highest_of_values_with_many_ties(spark):
    values = [7] * 300 + list(range(-50, 50)) + [10**15, -(10**15)]
    frame = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    order = sorted(values, reverse=True)
    for k in (1, 2, 43, 200, 343, 344, len(values)):
        assert kth_highest(frame, k) == order[k - 1]
    with pytest.raises(ValueError):
        kth_highest(frame, len(values) + 1)
