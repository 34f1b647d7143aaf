"""All stages of the corpus pipeline on a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    pick = random.Random(8)
    vocabulary = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(3, 8))) for _ in range(2000)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    texts = [prose(120) for _ in range(200)]
    # "blarghead" stands for an insult; it is no real word.
    toxic = set(range(0, 200, 10))
    for i in toxic:
        texts[i] += " you blarghead"
    passage, question = prose(70), prose(15)
    near = texts[1].split()
    near[5] = "changed"
    odd = {"exact copy": texts[2], "near copy": " ".join(near), "first": f"{prose(60)} {passage}", "second": f"{passage} {prose(60)}", "leak": f"{prose(50)} {question} {prose(50)}", "null": None, "unlabelled": f"{prose(80)} blarghead", "dots": "..."}
    ids = {name: 200 + i for i, name in enumerate(odd)}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate([*texts, *odd.values()])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, question.upper()), (8, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    encoded = {row["doc_id"]: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    gone = toxic | {ids[name] for name in ("exact copy", "near copy", "leak", "unlabelled")}
    assert set(encoded) == set(range(len(rows))) - gone
    assert all(row["restored"] and row["n_tokens"] == len(row["token_ids"]) for row in encoded.values())
    assert encoded[ids["null"]]["n_tokens"] == 0
    # The passage stays where it stood first.
    assert encoded[ids["second"]]["n_tokens"] < 0.7 * encoded[ids["first"]]["n_tokens"]
