"""Phrase mining, importance resampling and personal data against plain-Python versions.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from countylens.llm import jobs
from countylens.llm.importance_sampling import draw_for_target, rank_for_target
from countylens.llm.personal_data import find_plain, mask_personal_data, personal_data
from countylens.llm.phrases import mine_phrases

LOWER = {i: i + 32 for i in range(65, 91)}
# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, lang string, text string, word string, phrase int, rank int, score double, id string, found int"


def made_up_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Random words with set phrases among them, and odd rows: nulls, repeats, one long text."""
    pick = random.Random(5)
    words = [*"abcdef", "Éa", "日本", "new", "york", "x" * 300, "a\0b"]
    phrases = ["New York city", "of the", "De La Cruz", "tic tac", "日本 x"]
    rows: list[tuple[int | None, str | None, str | None]] = []
    for i in range(300):
        parts = pick.choices(words + phrases, weights=[2] * len(words) + [3] * len(phrases), k=pick.choice([0, 5, 40]))
        text = "".join(part + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "-"]) for part in parts)
        rows.append((i, pick.choice(["en", "fr", "", None]), text))
    long = " ".join(pick.choices(words + phrases, k=60_000))
    return rows + [(300, "en", long), (301, "en", None), (302, None, ""), (303, "de", "only once"), (304, "en", rows[5][2]), (305, "en", " . , "), (None, "en", "one two " * 15)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*row, "clash", 1, 2, 0.5, "clash", 3) for row in made_up_rows()], SCHEMA).repartition(6)


def test_phrases_equal_counting_them_all(documents):
    counts: dict[str, Counter] = {}
    for _, lang, text in made_up_rows():
        own = counts.setdefault(lang if lang is not None else "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    want = []
    for lang, own in counts.items():
        total, found = sum(n for phrase, n in own.items() if " " not in phrase), []
        frequent = {phrase: n for phrase, n in own.items() if " " in phrase and n >= 10}
        for phrase, a in frequent.items():
            words, cuts = phrase.split(" "), []
            for k in range(1, len(words)):
                left, right = own[" ".join(words[:k])], own[" ".join(words[k:])]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            if not any(f" {phrase} " in f" {longer} " and longer != phrase and 100 * n >= 50 * a for longer, n in frequent.items()):
                score, _, left, right = min(cuts)
                found.append((-score, -a, phrase.encode(), left, right))
        want += [(lang, i + 1, p.decode(), -a, le, r, total, -s) for i, (s, a, p, le, r) in enumerate(sorted(found)[:15])]
    found = [tuple(row) for row in mine_phrases(documents, kept=15).collect()]
    assert sorted(found) == sorted(want) and len(want) > 20


def test_resampling_equals_the_formulas(spark, documents):
    target = spark.createDataFrame([("New York CITY in a b",), (None,), ("",), ("tic tac, tic tac",)], "text string")

    def features(text: str | None) -> tuple[int, list[int]]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    own = [(row[0], *features(row[2])) for row in made_up_rows()]
    s = Counter(bucket for _, _, held in own for bucket in held)
    t = Counter(bucket for row in target.collect() for bucket in features(row["text"])[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    want, drawn = {}, []
    for i, n_words, held in own:
        weight = sum(gain[b] for b in held)
        score = None
        if i is not None:
            h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if n_words >= 20:
                drawn.append((-score, i))
        want[i] = (len(held), weight, score)
    ranks = {i: rank + 1 for rank, (_, i) in enumerate(sorted(drawn)[: 5 * len(drawn) // 100])}
    found = rank_for_target(documents, target).collect()
    assert len(found) == len(own) and len(ranks) > 3
    for row in found:
        assert (row["n_features"], row["weight"], row["score"]) == want[row["doc_id"]], row
        assert row["rank"] == ranks.get(row["doc_id"])
    kept = draw_for_target(documents, target)
    assert kept.columns == documents.columns and {row["doc_id"] for row in kept.collect()} == set(ranks)


def by_patterns(text: str) -> list[tuple[str, int, int]]:
    """Identifiers found by trying each pattern at every place."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], ("email", "ip", "card", "phone").index(s[0])))


def test_plain_identifiers_equal_the_patterns():
    pick = random.Random(11)
    parts = ["a@b.c", "@", ".", "-", " ", "+", "x_y", "1", "25", "255", "256", "4111111111111111", "4111 1111 1111 1111", "+1 (555) 010-9999", "é", "%", "10.0.0.1", "..", "00", "(", "\n"]
    for _ in range(30_000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 12)))
        assert find_plain(text) == by_patterns(text), text
    # Long runs of one character must not take time that grows with their square.
    for text in ("a" * 10**6, "1" * 10**6, "1." * 10**5, "+1" + " " * 10**6, "a.b@" * 10**5):
        find_plain(text)


@pytest.mark.parametrize("text, want", [
    ("write jo.doe at mail dot example dot com now", "email jo.doe at mail dot example dot com"),
    ("🎉 jo [at] mail (dot) com", "email jo [at] mail (dot) com"),
    ("x jo＠mail．com", "email jo＠mail．com"),
    ("jо@mаil.com, with Cyrillic letters", "email jо@mаil.com"),
    ("ring plus one five five five zero one zero nine nine nine nine", "phone plus one five five five zero one zero nine nine nine nine"),
    ("one nine two dot one six eight dot one dot seven", "ip one nine two dot one six eight dot one dot seven"),
    ("4111 1111​ 1111 1111", "card 4111 1111​ 1111 1111"),
    ("we met at noon and saw polka dot dresses at example.com", ""),
    ("point de vue, one two three four five", ""),
    ("a@b.com or (at) 10.0.0.1", "email a@b.com, ip 10.0.0.1"),
    ("", ""), (None, ""),
])
def test_disguised_identifiers(spark, text, want):
    rows = spark.createDataFrame([(text, "clash")], "text string, found string")
    (row,) = rows.select(personal_data("text").alias("spans")).collect()
    assert ", ".join(f"{s['kind']} {text[s['start'] : s['end']]}" for s in row["spans"]) == want
    (masked,) = mask_personal_data(rows).collect()
    for part in filter(None, want.split(", ")):
        kind, _, written = part.partition(" ")
        assert written not in masked["text"] and f"<{kind}>" in masked["text"]
    assert want or masked["text"] == text


def test_empty_documents(spark, documents):
    none, target = documents.limit(0), documents.select("text")
    assert mine_phrases(none).isEmpty()
    assert rank_for_target(none, target).isEmpty()
    assert rank_for_target(documents, target.limit(0)).count() == documents.count()
    assert mask_personal_data(none).isEmpty()


def test_jobs_over_a_folder(spark, documents, tmp_path):
    texts = ["a@b.com then 10.0.0.1 or jo at b dot com", None, "4111 1111 1111 1111 +1 (555) 010-9999"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row["doc_id"]: row for row in jobs.personal_data_spans(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        plain = by_patterns(text or "")
        listed = [f"{kind}:{start}:{end}" for kind, start, end in plain]
        assert [rows[i][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [sum(k == kind for k, _, _ in plain) for kind in ("email", "ip", "card", "phone")]
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert rows[i]["spans"] == ",".join(listed + ["email:25:40"] * (i == 0))
    documents.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    documents.limit(3).select("id", "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert jobs.benchmark_like_documents(spark, str(tmp_path)).columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert jobs.phrase_collocations(spark, str(tmp_path)).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
