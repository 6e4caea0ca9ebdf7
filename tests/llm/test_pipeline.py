"""The whole corpus pipeline on documents with known survivors."""

import random
import re

import corpus_pipeline
from coursepulse.llm import jobs
from coursepulse.llm.decontamination import remove_contaminated


def test_known_documents_survive(spark, tmp_path):
    # Prose made up for this test.
    rng = random.Random(8)
    words = ("the river carried small boats past old houses while people in market streets talked about weather and bread "
             "that morning he had to find a letter of his sister for whom it was written with care").split()

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n)) + "."
    kept = {i: prose(120) for i in range(40)}
    passage = " ".join(f"{rng.choice(words)}{i}" for i in range(40))
    rows = [(i, t, "en", f"s{i % 7}") for i, t in kept.items()]
    rows += [(100, kept[3], "en", "copy"), (101, kept[4].replace("river", "stream", 1), "en", "copy"), (102, "too short", "en", "junk"),
             (103, f"{prose(60)} {passage} {prose(60)}", "en", "leak"), (104, None, "en", "junk")]
    frame = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "line dedup", "near duplicates", "benchmark decontamination", "packing"]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    text = " ".join(t for r in packed for t in r.texts if t)
    assert sorted(re.findall(r"\S+", text)) == sorted(w for t in kept.values() for w in t.split())


def test_rows_that_repeat_an_id_are_judged_one_by_one(spark, docs):
    # Texts made up for this test.
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, a), (2, a), (2, b), (2, b), (None, c), (None, a), (3, None), (3, "")]
    left = [(r.doc_id, r.text) for r in jobs.one_per_group(docs(rows)).collect()]
    assert sorted(left, key=str) == sorted([(1, a), (2, b), (None, c), (3, None), (3, "")], key=str)
    items = spark.createDataFrame([(1, a)], "item_id long, text string")
    left = [(r.doc_id, r.text) for r in remove_contaminated(docs(rows), items).collect()]
    assert sorted(left, key=str) == sorted([(2, b), (2, b), (None, c), (3, None), (3, "")], key=str)


def test_stages_take_an_empty_table(docs, spark, tmp_path):
    spark.createDataFrame([(1, "an item of a few words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    empty = docs([(1, "a")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).collect() == []
