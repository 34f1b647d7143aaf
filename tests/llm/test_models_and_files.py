"""Learned models, archives and training order, on small rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from countylens.llm import language_model, warc
from countylens.llm.byte_bpe import ByteEncoder, load_ranks
from countylens.llm.language_model import score_texts
from countylens.llm.toxicity import TermAutomaton, drop_toxic, fit_toxicity, is_quoted, toxicity_score
from countylens.llm.training_order import permute, read_training_order, write_training_order


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i, *row]
        for j, y in enumerate(b, 1):
            row[j] = min(row[j + 1] + 1, row[j - 1] + 1, row[j] + (x != y))
        row.pop()
    return row[-1]


def test_automaton_finds_stems_and_single_edits():
    pick = random.Random(3)
    terms = {"blarg": True, "blurt": True, "zonk": False, "blargest": True}
    automaton = TermAutomaton(terms)
    for _ in range(3000):
        word = list(pick.choice(list(terms)))
        for _ in range(pick.randint(0, 2)):
            at = pick.randrange(len(word))
            word[at : at + pick.randint(0, 1)] = pick.choice(["", "a", "x", "r", "xy"])
        word = "".join(word) or "a"
        _, found, wrong = automaton.find(np.array([ord(c) for c in f" {word} "], dtype=np.uint32))
        exact = any(word.startswith(term) for term in terms)
        close = any(fuzzy and edits(word, term) <= 1 for term, fuzzy in terms.items())
        assert bool(len(found)) == (exact or close), word
        assert not len(found) or bool(wrong[0]) == (not exact), word


def test_automaton_tells_all_letters_apart():
    automaton = TermAutomaton({"日本語字": False, "한국말": False, "𝒳𝒴": False})
    for text, found in [("日本語字", 1), ("日本字語", 0), ("語語語語", 0), ("한국말", 1), ("국말한", 0), ("𝒳𝒴", 1), ("𝒴𝒳", 0)]:
        assert len(automaton.find(np.array([ord(c) for c in text], dtype=np.uint32))[0]) == found, text


def test_scores_equal_the_mixed_estimates(spark, monkeypatch):
    weights = np.linspace(0.0, 0.9, language_model.BUCKETS)
    monkeypatch.setattr(language_model, "learn_weights", lambda counts: weights)
    pick = random.Random(9)
    texts = [" ".join(pick.choices(["A", "a", "b", "ç", "d,", "e" * 1024], k=pick.choice([0, 1, 9, 60]))) for _ in range(80)] + [None, "", "a  \t\n a", "new words"]
    rows = [(i, text, i % 4 > 0 if i % 9 else None, 1.0) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, training boolean, score double").repartition(4)
    tokens = [["^", *re.findall("[^ \t\n\v\f\r]+", (text or "").replace("A", "a")), "$"] for text in texts]
    words, contexts, pairs = Counter(), Counter(), Counter()
    for (_, _, training, _), own in zip(rows, tokens):
        if training:
            words.update(own[1:])
            contexts.update(own[:-1])
            pairs.update(zip(own, own[1:]))
    found = score_texts(documents, F.col("training")).collect()
    assert len(found) == len(texts)
    for row in found:
        want = 0.0
        for before, word in zip(tokens[row["doc_id"]], tokens[row["doc_id"]][1:]):
            weight = weights[min(math.ceil(math.log2(contexts[before] + 1)), language_model.BUCKETS - 1)]
            single = (words[word] + 1) / (words.total() + len(words) + 1)
            want += math.log10(weight * pairs[before, word] / max(1, contexts[before]) + (1 - weight) * single)
        assert row["score"] == pytest.approx(want, rel=1e-9), row


def test_toxicity_is_learned_and_quotation_counts_less(spark):
    pick = random.Random(5)
    filler = ["".join(pick.choices("abcdefgh", k=6)) for _ in range(200)]
    # "blarghead" stands for an insult; it is no real word.
    rows = [(i, " ".join(pick.choices(filler, k=40) + ["Blarghead"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(300)]
    documents = spark.createDataFrame([(i, text, 0.5) for i, text, _ in rows] + [(None, None, None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = fit_toxicity(documents, labels)
    assert set(model.terms) == {"blarghead"}
    texts = ["you blarghead", "you blarghaed b1arghead", "he said: blarghead is rude", "nice day", "", None]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select(toxicity_score(model, "text").alias("s")).collect()
    plain, wrong, quoted, *clean = (row["s"] for row in found)
    assert plain > wrong >= 0.5 > quoted > max(clean) and len(set(clean)) == 1
    kept = drop_toxic(documents, model)
    assert kept.columns == documents.columns and kept.count() == 241
    assert is_quoted("they wrote “blarghead” there", 12, 9) and not is_quoted("a blarghead there", 2, 9)


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = fit_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.terms == {} and drop_toxic(documents, model).count() == 1


def test_language_model_scores(spark):
    pick = random.Random(11)
    # Words follow each other in a fixed order most of the time, so a bigram model must beat unigrams.
    def text() -> str:
        at, out = pick.randrange(50), []
        for _ in range(60):
            at = (at + 1) % 50 if pick.random() < 0.8 else pick.randrange(50)
            out.append(f"W{at}")
        return " \n".join(out)

    texts = [text() for _ in range(200)] + ["", None, "unseen words"]
    documents = spark.createDataFrame([(i, x, i % 4 != 0 if x != "unseen words" else None) for i, x in enumerate(texts)], "doc_id long, text string, score boolean")
    found = {row["doc_id"]: row for row in score_texts(documents, F.col("score")).collect()}
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    counts = Counter(token for i, own in enumerate(tokens) if i % 4 and i != 202 for token in own)
    total, distinct = counts.total(), len(counts)
    for i, own in enumerate(tokens):
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(token in counts for token in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[token] + 1) / (total + distinct + 1)) for token in own))
    held_out = [row for i, row in found.items() if i % 4 == 0 and i < 200]
    assert sum(row["score"] for row in held_out) > 0.6 * sum(row["base_score"] for row in held_out)


def test_permutation_has_every_place_once():
    for size in (1, 2, 3, 17, 1000):
        places = permute(np.arange(size), size, 5)
        assert sorted(places.tolist()) == list(range(size))
    assert permute(np.arange(1000), 1000, 5).tolist() != permute(np.arange(1000), 1000, 6).tolist()


def test_training_order_round_trip(spark, tmp_path):
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = ["some words and more " * n for n in range(40)] + [None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    path = str(tmp_path / "order")
    placed = {row["slot"]: row for row in write_training_order(documents, ranks, path, 9, length=64, shard_sequences=8).collect()}
    assert sorted(placed) == list(range(len(placed)))
    read = {row["slot"]: row["token_ids"] for row in read_training_order(spark, path, 0, len(placed), 64, 8).collect()}
    assert sorted(read) == sorted(placed)
    end, encoder = max(ranks.values()) + 1, ByteEncoder(ranks)
    tokens = Counter(token for slot, ids in read.items() for token in ids[: placed[slot]["n_tokens"]])
    assert tokens == Counter(token for text in texts for token in [*encoder.encode(text).tolist(), end])
    assert {i for row in placed.values() for i in row["doc_ids"]} == set(range(len(texts)))
    for slot, row in placed.items():
        shard = next((tmp_path / "order" / f"shard={row['shard']}").glob("part-*")).read_bytes()
        assert np.frombuffer(shard, "<u2", 64, row["offset"]).tolist() == read[slot]
    some = read_training_order(spark, path, 5, 12, 64, 8).collect()
    assert {row["slot"]: row["token_ids"] for row in some} == {slot: read[slot] for slot in range(5, 12)}


def test_archives_round_trip_and_assembly(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1</p>"
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(page.encode())}\r\n\r\n"
    digest = base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
    kind = "application/http; msgtype="
    rows = [
        ("r1", "response", None, None, None, kind + "response", http + page),
        ("q1", "request", "r1", None, None, kind + "request", "GET / HTTP/1.1\r\n\r\n"),
        ("m1", "metadata", "r1", None, None, "application/warc-fields", "via: x"),
        ("v1", "revisit", "q2", "r1", digest, kind + "response", http),
        ("q2", "request", None, None, None, kind + "request", None),
        ("q3", "request", "gone", None, None, kind + "request", ""),
    ]
    names = "record_id string, record_type string, concurrent_to string, refers_to string, payload_digest string, content_type string, block string"
    records = spark.createDataFrame(rows, names).withColumns({"date": F.lit("2024-01-01T00:00:00Z"), "target_uri": F.lit("http://a.example/")})
    path = tmp_path / "archives"
    warc.write_archives(records, str(path))
    (path / "cut.warc.gz").write_bytes(gzip.compress(b"WARC/1.0\r\nContent-Length: 99\r\n\r\nshort"))
    read = warc.read_archives(spark, str(path))
    assert read.filter("record_type = 'damaged'").count() == 1
    found = {row["record_id"]: row for row in warc.assemble_captures(read.union(read)).collect()}
    assert set(found) == {"r1", "v1"}
    assert [other["record_id"] for other in found["r1"]["others"]] == ["m1", "q1"]
    assert [other["record_id"] for other in found["v1"]["others"]] == ["q2"]
    first, again = found["r1"]["capture"], found["v1"]["capture"]
    assert bytes(first["payload"]).decode() == page and again["payload"] is None
    assert first["payload_digest"] == again["payload_digest"] == digest
    assert first["payload_bytes"] == again["payload_bytes"] == len(page.encode())


def test_revisits_and_digests(spark):
    pages = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, ""), (5, None)], "k long, body string")
    signed = pages.withColumns({"digest": warc.base32_sha1("body"), "size": F.octet_length(F.coalesce("body", F.lit("")))})
    for row in signed.collect():
        assert row["digest"] == base64.b32encode(hashlib.sha1((row["body"] or "").encode()).digest()).decode()
    found = lambda least: {row["k"]: row["first"] for row in warc.find_revisits(signed, "digest", "size", "k", least).collect()}
    assert found(0) == {1: None, 2: None, 3: 1, 4: None, 5: 4}
    assert found(1) == {1: None, 2: None, 3: 1, 4: None, 5: None}
