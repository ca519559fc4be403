"""The corpus pipeline over made-up documents with one case for each stage."""

import os
import random

from corpus_pipeline import run

QUESTION = "How many litres of water does the blue tank hold after the third pump has run for nine hours?"


def prose(seed: int, size: int = 120) -> str:
    rng = random.Random(seed)
    said = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(size)]
    return ". ".join(" ".join(said[i : i + 9]).capitalize() for i in range(0, size, 9)) + "."


def tables_left(folder: str) -> set[str]:
    return {path for path, _, files in os.walk(folder) if "_SUCCESS" in files}


def test_each_stage_does_its_work_and_only_the_mix_is_left(spark, tmp_path):
    good = {i: prose(i) for i in range(120)}
    junk = {i: " ".join(["$$$!!", "###", "A1"] * 40) + f" {i}" for i in range(200, 320)}
    copy = good[7].split()
    copy[50] = "changed"
    cases = {
        400: " ".join(copy), 401: f"{prose(401)} {QUESTION} {prose(402)}",
        403: f"{prose(403)} Write to ana.silva@example.com soon. {prose(404)}",
    }
    texts = good | junk | cases
    docs = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()]
    labels = [(i, int(i < 200), 0) for i in [*good, *junk]]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    work = os.path.join(spark.conf.get("spark.checkpoint.dir"), "tillsight-work")
    before = tables_left(work)
    mixed = {r.doc_id: r.text for r in run(spark, str(tmp_path)).collect()}
    assert len(tables_left(work) - before) == 1
    assert not mixed.keys() & junk.keys() and 401 not in mixed
    assert len(mixed.keys() & {7, 400}) <= 1 and len(mixed.keys() & good.keys()) > 100
    assert 403 not in mixed or "ana.silva" not in mixed[403] and "soon" in mixed[403]
    run(spark, str(tmp_path))
    assert len(tables_left(work) - before) == 2
