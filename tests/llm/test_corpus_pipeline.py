"""The corpus pipeline from end to end, over documents made up for the test."""

import random

import corpus_pipeline

VOCABULARY = ["".join(random.Random(i).choices("abcdeilnorst", k=3 + i % 6)) for i in range(3000)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    item, banner = prose(900, 40), "accept all cookies to go on reading"
    clean = {i: prose(i, 200) for i in range(40)}
    texts = clean | {
        50: clean[3], 51: clean[3] + " end",  # near copies of one document
        52: f"{prose(52, 100)} {item} {prose(53, 100)}",  # holds a benchmark item
        54: "too short", 55: "again and " * 100, 56: None,  # fail the quality rules
    } | {i: f"{banner}\n{prose(i, 200)}" for i in range(60, 66)}  # share a line of their site
    docs = [(i, t, "en", "site" if i >= 60 else f"host{i}", 0) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in clean], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(left) == {*clean, *range(60, 66)}
    from eddyline.llm import bpe

    made = bpe.coder(bpe.tokenizer_json())
    assert left[0].ids == made.encode([clean[0]])[0].tolist()
    assert left[60].ids == made.encode([texts[60].split("\n")[1]])[0].tolist()
