from __future__ import annotations

import datetime as dt
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.minhash import borrowing_order, edited_text, fingerprint, fingerprint_neighbours, likeness
from ledgerloom.llm.mixing import mixed_documents, mixture, permuted, target_sizes
from ledgerloom.llm.packing import encoder, packed_documents, plan_sequences, read_ranks, token_ids
from ledgerloom.llm.personal import pattern_spans, personal_data
from ledgerloom.llm.quality import fit_quality_scorer, rule_votes, score_quality, word_shapes
from ledgerloom.llm.revisits import canonical_url, resolve_revisits


def test_targets_are_shared_until_none_exceeds_its_limit():
    assert target_sizes([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert target_sizes([10, 100, 190], [3, 1, 1]) == [30, 135, 135]
    assert target_sizes([0, 0], [1, 1]) == [0, 0]


def test_permutation_visits_every_index_once():
    for size in (1, 2, 5, 64, 1000):
        index = np.arange(size)
        assert sorted(permuted(index, np.full(size, size), np.full(size, 7))) == list(index)


def test_mix_broadcasts_no_slots(docs):
    mixed = mixture(docs, [1, 2, 3], block_words=4)[1]
    assert mixed.collect()
    # Adaptive execution picks the joins while the query runs.
    final = mixed._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert re.search(r"SortMergeJoin(\(skew=\w+\))? \[number#\d+, block#\d+L\]", final)


def test_mix_meets_its_targets_and_limits(docs, no_docs, rows):
    sized, mixed = mixture(docs, [1, 2, 3], block_words=4)
    owners = sized.select("doc_id", "text_key", "source").distinct()
    per_doc = mixed.join(owners, ["doc_id", "text_key"]).groupBy("source").sum("words").collect()
    taken = {r["source"]: r["sum(words)"] for r in per_doc}
    per_source = {r.source: r for r in sized.collect()}
    for source, words in taken.items():
        # The row without an id does not survive the plain join above.
        if source not in ("s1", None):
            assert abs(words - per_source[source].target) <= 8
    repeats = mixed.groupBy("doc_id", "text_key").sum("words").collect()
    size = {(r.doc_id, r.text_key): r["size"] for r in sized.collect()}
    copies = Counter((r.doc_id, r.text_key) for r in sized.collect())
    assert all(r["sum(words)"] <= 3 * size[r.doc_id, r.text_key] * copies[r.doc_id, r.text_key] for r in repeats)
    assert mixture(no_docs, [1, 2, 3])[1].count() == 0

    passages = mixed_documents(docs, [1, 2, 3], block_words=4)
    assert passages.columns == docs.columns
    texts = {t for t in rows.text if t}
    assert all(any(r.text in t for t in texts) and r.n_chars == len(r.text) for r in passages.collect())


def test_sequences_are_planned_tightly():
    draw = random.Random(5)
    lengths = [min(256, int(draw.lognormvariate(4, 1)) + 1) for _ in range(5000)]
    places = plan_sequences(Counter(lengths), 256)
    filled = Counter()
    for length, _, times, sequence, offset in places.tolist():
        for i in range(times):
            assert filled[sequence + i] == offset
            filled[sequence + i] += length
    assert max(filled.values()) <= 256
    assert sum(filled.values()) == sum(lengths)
    assert len(filled) <= 1.01 * sum(lengths) / 256 + 1


def test_packed_pieces_give_the_texts_back(docs, no_docs, rows):
    ranks = read_ranks()
    tokenizer = encoder(ranks)
    found = packed_documents(docs, ranks, max_tokens=256).collect()
    by_place = {}
    for r in found:
        assert r.length == len(r.ids) and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        assert (r.sequence_id, r.offset) not in by_place
        by_place[r.sequence_id, r.offset] = r.length
    for sequence, offset in by_place:
        assert offset == 0 or any(s == sequence and o + n == offset for (s, o), n in by_place.items())
        assert offset + by_place[sequence, offset] <= 256
    unique = {}
    for r in sorted(found, key=lambda r: r.piece):
        if r.doc_id not in (None, 3):
            unique.setdefault(r.doc_id, []).extend(r.ids)
    for i, text in zip(rows.doc_id.astype(object), rows.text, strict=True):
        if i in unique:
            assert unique[i][-1] == 0 and tokenizer.decode(unique[i][:-1]) == (text or "")
    assert packed_documents(no_docs, ranks).count() == 0


def test_ids_are_those_of_the_tokenizer_file(spark, sf001):
    ranks = read_ranks()
    fast, named = encoder(ranks), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    assert len(texts) >= 1000
    for text, encoding in zip(texts, named.encode_batch(texts, add_special_tokens=False), strict=True):
        assert token_ids(text, fast, ranks).tolist() == encoding.ids


def test_a_million_spaces_are_packed(spark):
    # Made-up text: a run of white space that is too long for the fast tokenizer.
    text = "Before<|endoftext|> the gap" + " " * 1_000_000 + "après 漢字 it's over"
    ranks = read_ranks()
    found = packed_documents(spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string"), ranks).collect()
    ids = [i for r in sorted(found, key=lambda r: r.piece) if r.doc_id == 1 for i in r.ids]
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert ids == [*exact.encode(text).ids, 0]
    assert encoder(ranks).decode(ids[:-1]) == text


def test_quality_scorer_separates_held_out_labels(spark, sf001, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = score_quality(docs, fit_quality_scorer(docs)).join(labels, "doc_id").select("quality", "__good").collect()
    good = [r["__good"] >= 0.5 for r in scored if r.quality == 1]
    bad = [r["__good"] < 0.5 for r in scored if r.quality == 0]
    assert np.mean(good) > 0.98
    assert np.mean(bad) > 0.9
    assert score_quality(no_docs, fit_quality_scorer(no_docs)).count() == 0


def test_copies_do_not_swell_the_training_sample(spark):
    copied = "the same plain words about rivers and bridges in the old town"
    texts = [copied] * 3000 + [f"{i} || @@ ## ~~ {{}} <<>> %% {i}" for i in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_quality_scorer(docs, train_rows=400)
    assert 300 < model.train_rows < 500


def test_scoring_works_after_a_job_with_an_observation(docs):
    seen = Observation("rows")
    docs.observe(seen, F.count("*").alias("rows")).write.format("noop").mode("overwrite").save()
    assert seen.get["rows"] == docs.count()
    assert score_quality(docs, fit_quality_scorer(docs)).where("__good is null").count() == 0


def test_rules_and_shapes():
    assert rule_votes(None) == rule_votes(" \n 12 || ") == (0, 0, 0, 0, 0)
    assert rule_votes("A plain line, with some (quiet) words in it.") == (1, 1, 2, 1, 1)
    assert rule_votes("go " * 60) == (1, 1, 0, 1, 0)
    assert rule_votes("LOUD @@ WORDS ## ALL |") == (0, 0, 2, 0, 1)
    assert word_shapes("The ÉTÉ of 1999-2001\n漢字 a a b||") == [b"Aa", b"AA", b"a", b"0-0", b"a", b"=", b"a", b"a||"]


def test_quality_handles_odd_rows(docs, rows):
    scored = score_quality(docs, fit_quality_scorer(docs))
    assert scored.columns == [*docs.columns, "__good"]
    assert scored.count() == len(rows)


def test_likeness_follows_the_shared_share():
    draw, order = random.Random(4), borrowing_order()
    words = [str(draw.random()) for _ in range(4000)]
    whole = fingerprint(" ".join(words[:2000]), order)
    for shared in (0, 500, 1000, 1800, 2000):
        other = fingerprint(" ".join(words[2000 - shared : 4000 - shared]), order)
        assert likeness(whole, other) == pytest.approx(shared / (4000 - shared), abs=0.08)
    assert fingerprint(" \n", order) == "" and likeness("", "") == 1 and likeness("", whole) == 0


def test_fingerprints_meet_the_next_document(docs, no_docs, rows):
    plain = sorted({(int(i), t or "") for i, t in zip(rows.doc_id, rows.text, strict=True) if not pd.isna(i) and i != 3})
    expected = {i: edited_text(t, n) for (i, t), (_, n) in zip(plain, plain[1:], strict=False) if i != 0}
    found = fingerprint_neighbours(docs)
    got = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows)
    assert all(got[i].edited_text == text for i, text in expected.items())
    order = borrowing_order()
    assert all(got[i].fingerprint == fingerprint(t, order) for i, t in plain)
    assert fingerprint_neighbours(no_docs).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_pattern_spans_match_plain_searches():
    # Random strings of the signs that the patterns use; none of it is real data.
    draw = random.Random(8)
    for _ in range(3000):
        text = "".join(draw.choices("a1@.- +0(é)", [4, 8, 3, 5, 2, 2, 2, 3, 1, 1, 1], k=40))
        spans = pattern_spans(text)
        for kind in ("email", "ip", "phone"):
            expected = [m.span() for m in re.finditer(PATTERNS[kind], text)]
            if kind == "ip":
                expected = [(a, b) for a, b in expected if all(int(p) < 256 for p in text[a:b].split("."))]
            if kind == "phone":
                expected = [(a, b) for a, b in expected if 9 <= len(re.sub(r"\D", "", text[a:b])) <= 15]
            assert [(a, b) for k, a, b in spans if k == kind] == expected


def test_personal_data_keeps_patterns_and_adds_secrets(spark, docs, no_docs, rows):
    # Made-up credentials and numbers.
    secret = 'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432" now'
    texts = [secret, "pay 4111 1111 1111 1111 or a.b@c.example", "ref 4111111111111112 here", "plain words", "Schraubenzieher2000modell"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 20)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data(table).collect()}
    assert found[0] == [("secret", 13, 53)]
    assert found[1] == [("card", 4, 23), ("email", 27, 40)]
    assert found[3] == []
    assert personal_data(docs).count() == len(rows)
    assert personal_data(no_docs).count() == 0


def test_announced_strings_are_found_whole(spark):
    # Made-up numbers and credentials; none of them is real.
    private = [
        ("my account", "account", " number is ", "12345678", ""),
        ("his ", "account", "ssn: ", "123-45-6789", " on file"),
        ("her ", "account", "passport ", "C01X00T47", ", valid"),
        ("the ", "secret", "PIN: ", "4821", "."),
        ("pay to ", "account", "IBAN ", "GB00 ABCD 1234 5678 9012 34", " today"),
        ("use ", "secret", "password: ", "hunter2!", " here"),
        ("ring ", "phone", "phone: ", "(555) 010-4567", " now"),
        ("set ", "secret", "token = ", "123e4567-e89b-12d3-a456-426614174000", ""),
    ]
    plain = ["a password reset is due", "the key points of 2015", "account 2015-01-02 closed", "phone 12 times", "pin it to the wall"]
    texts = [a + b + value + c for a, _, b, value, c in private] + plain
    table = spark.createDataFrame(list(enumerate(texts * 20)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id % len(texts)][s.start : s.end]) for s in r.spans] for r in personal_data(table).collect()}
    assert [found[i] for i in range(len(texts))] == [[(kind, value)] for _, kind, _, value, _ in private] + [[] for _ in plain]


def test_canonical_urls(spark):
    pairs = [
        ("HTTP://www.Example.com:80/a?b=2&a=1#top", "example.com/a?a=1&b=2"),
        ("https://example.com", "example.com/"),
        ("example.com/A", "example.com/A"),
        ("http://example.com?x=1", "example.com/?x=1"),
        (None, None),
    ]
    table = spark.createDataFrame(pairs, "url string, expected string")
    assert all(r.got == r.expected for r in table.select("expected", canonical_url(table.url).alias("got")).collect())


def test_revisits_take_the_latest_earlier_response(spark):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    schema = "record_id long, url string, fetched_at timestamp, status int, headers array<struct<name: string, value: string>>, body string, state string"

    def record(i, url, hours, status, tag=None, body=None, **more):
        headers = [("ETag", tag)] * bool(tag) + [(k.replace("_", "-"), v) for k, v in more.items()]
        return i, url, None if hours is None else start + dt.timedelta(hours=hours), status, headers, body, "extra"

    records = [
        record(1, "http://a.example/x", 0, 200, '"1"', "old", Content_Length="3", Server="one"),
        record(2, "https://www.a.example/x#top", 5, 200, '"2"', "new", Content_Length="3", Server="one"),
        record(3, "http://a.example/x", 4.9, 304, 'W/"1"', Content_Length="0", Server="two"),
        record(4, "http://a.example/x", 90, 304, '"2"'),
        record(5, "http://a.example/x", 5, 304, '"1"'),
        record(6, "http://a.example/x", 6, 304, '"1"'),
        record(7, "http://b.example/", 6, 304, '"1"'),
        record(8, None, 6, 304),
        record(9, "http://a.example/x", None, 304, '"1"'),
        record(10, "http://a.example/x", 7, 500, '"9"', "error"),
        record(11, "http://a.example/x", 8, 304, Last_Modified="then"),
    ]
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(records, schema)).collect()}
    stored_twice = resolve_revisits(spark.createDataFrame([*records, records[0], records[1]], schema)).collect()
    assert sorted(stored_twice, key=lambda r: r.record_id) == [found[i] for i in sorted(found)]
    assert {i: (r.state, r.base_id, r.body) for i, r in found.items()} == {
        3: ("resolved", 1, "old"),
        4: ("resolved", 2, "new"),
        5: ("resolved", 1, "old"),
        6: ("changed", 2, None),
        7: ("unknown", None, None),
        8: ("unknown", None, None),
        9: ("unknown", None, None),
        11: ("changed", 2, None),
    }
    assert {h.name: h.value for h in found[3].headers} == {"ETag": 'W/"1"', "Content-Length": "3", "Server": "two"}
    assert resolve_revisits(spark.createDataFrame([], schema)).count() == 0
