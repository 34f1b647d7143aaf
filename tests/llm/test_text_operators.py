"""Operators on texts against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from countylens.llm.byte_bpe import ByteEncoder, load_ranks
from countylens.llm.decontamination import drop_contaminated, find_contamination
from countylens.llm.fingerprints import fingerprint, likeness
from countylens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from countylens.llm.repeated_passages import drop_repeats, strip_repeats
from countylens.llm.sentencepiece_codec import PieceCodec, decode_tokens, encode_texts, read_model
from countylens.llm.token_counts import count_field_tokens, count_line_tokens

LOWER = {i: i + 32 for i in range(65, 91)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, id string, row int"


def made_up_texts(seed: int = 7) -> list[str | None]:
    """Random words, near and exact copies, shared passages, and odd rows."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeéñ日", k=pick.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.choice([3, 30, 90, 400]))) for _ in range(50)]
    for _ in range(20):
        words = pick.choice(texts[:50]).split()
        for _ in range(max(1, len(words) // 60)):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        texts.append(" ".join(words).upper() if pick.random() < 0.3 else " ".join(words))
    texts += [texts[3], texts[3], texts[5] + "!\n" + texts[7], texts[9][: len(texts[9]) // 2] + " new end"]
    texts += [texts[8].replace(" ", "  "), "one two three", "One, two; THREE", "", "", None, "...", "...", "\0\n\t", "x " * 3000]
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, text, "clash", i) for i, text in enumerate(made_up_texts())], SCHEMA).repartition(5)


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def test_near_duplicates_equal_all_pairs(documents):
    bags = {}
    for i, text in enumerate(made_up_texts()):
        own = words(text)
        bags[i] = Counter(tuple(own[j : j + 5]) for j in range(max(1, len(own) - 4))) if own else Counter([text or ""])
    root = {i: i for i in bags}
    for a in bags:
        for b in range(a):
            shared = sum((bags[a] & bags[b]).values())
            if shared >= 0.8 * (bags[a].total() + bags[b].total() - shared):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    found = {row["doc_id"]: row["class_id"] for row in group_near_duplicates(documents).collect()}
    assert found == root
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {row["doc_id"] for row in kept.collect()} == set(root.values())


def test_few_near_duplicates_in_a_large_group_of_one_template(spark):
    # Made-up pages of one template: two of them overlap by about 0.7, and only planted pairs by more than 0.8.
    pick = random.Random(17)
    template = [f"w{i}" for i in range(300)]

    def changed(words: list[str], times: int, label: str) -> list[str]:
        out = list(words)
        for n, at in enumerate(pick.sample(range(2, 298, 5), times)):
            out[at] = f"{label}x{n}"
        return out

    pages = [changed(template, 5, f"p{i}") for i in range(1000)]
    pages += [changed(pages[i], 6, f"q{i}") for i in range(100)]
    bags = [{tuple(page[j : j + 5]) for j in range(296)} for page in pages]
    want = {i: i for i in range(len(pages))}
    for a in range(len(pages)):
        for b in range(a):
            shared = len(bags[a] & bags[b])
            if shared >= 0.8 * (len(bags[a]) + len(bags[b]) - shared):
                old, new = max(want[a], want[b]), min(want[a], want[b])
                if old != new:
                    want = {i: new if r == old else r for i, r in want.items()}
    assert 100 <= sum(i != r for i, r in want.items()) < 200
    rows = spark.createDataFrame([(i, " ".join(page)) for i, page in enumerate(pages)], "doc_id long, text string")
    assert {row["doc_id"]: row["class_id"] for row in group_near_duplicates(rows).collect()} == want


def test_repeated_passages_equal_a_search_of_every_string(documents):
    first: dict[bytes, int] = {}
    want = {}
    for i, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = [True] * 50
        runs = sum(own and not (at and gone[at - 1]) for at, own in enumerate(gone))
        want[i] = (len(data), sum(gone), runs, bytes(byte for byte, own in zip(data, gone) if not own))
    found = {row["doc_id"]: (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) for row in strip_repeats(documents).collect()}
    assert found == want
    left = drop_repeats(documents)
    assert left.columns == documents.columns
    assert {row["doc_id"]: row["text"] for row in left.collect()} == {i: x[3].decode(errors="ignore") for i, x in want.items()}


def test_contamination_equals_a_search_of_every_window(spark, documents):
    texts = made_up_texts()
    items = [(i, " ".join(words(texts[i])[5:30]).title()) for i in (2, 4, 6)] + [(90, "one two three"), (91, None), (92, "..."), (None, texts[1]), (10, texts[4])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {row["doc_id"]: (row["n_words"], row["n_hit"], row["items"]) for row in find_contamination(documents, benchmark).collect()}
    for i, text in enumerate(texts):
        own, hit, held = words(text), set(), set()
        for item, passage in items:
            parts = words(passage)
            size = min(10, len(parts))
            windows = {tuple(parts[j : j + size]) for j in range(len(parts) - size + 1)} if size and item is not None else set()
            for at in range(len(own)):
                if tuple(own[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    held.add(str(item))
        assert found[i] == (len(own), len(hit), sorted(held)), i
    clean = drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert {row["doc_id"] for row in clean.collect()} == {i for i, x in found.items() if not x[1]}


def test_long_regular_words_are_told_apart(spark):
    # Words of 1,024 letters made by a rule for which simple polynomial hashes agree.
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    documents = spark.createDataFrame([(1, f"x {one} y"), (2, f"x {other} y")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, one)], "item_id long, text string")
    assert {row["doc_id"]: row["n_hit"] for row in find_contamination(documents, benchmark).collect()} == {1: 1, 2: 0}


def test_contamination_without_items(spark, documents):
    found = find_contamination(documents, spark.createDataFrame([], "item_id long, text string"))
    assert found.filter("n_hit > 0 or size(items) > 0").isEmpty()
    assert found.count() == documents.count()


def test_fingerprints_follow_shared_text(spark):
    texts = made_up_texts()
    long = " ".join(text for text in texts[:50])
    rows = [(long, long), (long, "new start " + long), (long, long[: len(long) // 2]), (long, "y" * 5000), ("", None), (None, long)]
    found = spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint("a"), fingerprint("b")).alias("x"), fingerprint("a").alias("f")).collect()
    same, moved, half, other, empty, missing = (row["x"] for row in found)
    assert same == empty == 1.0 and other == missing == 0.0
    assert moved > 0.98 and half == pytest.approx(0.5, abs=0.02)
    lengths = [int(found[0]["f"][i + 10 : i + 12], 16) for i in range(0, len(found[0]["f"]), 12)]
    assert sum(lengths) == len(long.encode())


def test_pieces_equal_the_sentencepiece_library(spark, documents):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), read_model(path)
    odd = ["  two  spaces ", "🎉 日本語\r\n", "<s> </s> <unk>", "a\0b", "é" * 500]
    assert [ids.tolist() for ids in PieceCodec(model).encode(odd)] == library.encode(odd)
    encoded = encode_texts(documents, model)
    for row in decode_tokens(encoded, model).collect():
        assert row["token_ids"] == library.encode(row["text"] or "") and row["n_tokens"] == len(row["token_ids"])
        assert row["restored"] and row["decoded"] == (row["text"] or "")


def test_line_tokens_add_up(spark, documents):
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoder = ByteEncoder(ranks)
    for row in count_line_tokens(documents, ranks).collect():
        text = made_up_texts()[row["doc_id"]] or ""
        assert row["n_tokens"] == len(encoder.encode(text)) == sum(row["line_tokens"])
        assert row["line_chars"] == [len(line) for line in re.findall(r"[^\n]*\n|[^\n]+", text)]
    # "ab" may be one token: it goes to the field that holds more of it.
    fields = count_field_tokens(spark.createDataFrame([("hello", "world", 1), (None, "", 2)], "a string, b string, field_tokens int"), ranks, ["a", "b"])
    first, second = fields.collect()
    assert sum(first["field_tokens"]) == len(encoder.encode("hello\nworld")) and sum(second["field_tokens"]) == len(encoder.encode("\n"))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert group_near_duplicates(none).isEmpty()
    assert strip_repeats(none).isEmpty()
    assert drop_repeats(none).isEmpty()
