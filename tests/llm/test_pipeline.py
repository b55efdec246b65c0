import os

import pytest

import corpus_pipeline as pipeline
from tabstudy.llm import segment

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up documents.
LONG = " ".join(f"word{i}" for i in range(60))
PASSAGE = "the quick brown fox jumps over the lazy dog again and again"
ROWS = [
    (1, f"A header of the site\n{LONG}", "en", "a", 1),
    (2, f"A header of the site\n{LONG}", "en", "a", 1),
    (3, "A header of the site\nThen something that nobody else has to say", "en", None, None),
    (4, None, "en", "a", 1),
    (5, "12345 !!", None, "a", 1),
    (6, f"Before. {PASSAGE.upper()}! After.", "en", "b", 1),
    (7, "Noch ein Satz in einer anderen Sprache", "de", "b", 1),
]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_stages_take_effect(spark, scratch):
    spark.createDataFrame(ROWS, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in pipeline.STAGES[:-1]:
        columns = docs.dtypes
        docs = stage(spark, docs, scratch)
        assert docs.dtypes == columns
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert set(left[0]) == {1, 2, 3, 6, 7}
    assert set(left[1]) == {1, 3, 6, 7} and left[1][3] == ROWS[2][1].split("\n")[1]
    assert left[2] == left[1]
    assert set(left[3]) == {1, 3, 7}
    done = pipeline.run(spark, scratch)
    decoded = segment.decode(done, segment.load_vocabulary()).select("row.doc_id", "text").collect()
    assert {r["doc_id"]: r["text"] for r in decoded} == left[3]
    assert done.groupBy("doc_id").count().where("count <> 2").count() == 0


def test_each_stage_on_repeated_and_missing_rows(spark, scratch):
    spark.createDataFrame([(None, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    odd = spark.createDataFrame([*ROWS[:1] * 3, *ROWS[:2], (None, LONG, None, None, None), (None, None, None, None, None)], COLUMNS)
    counts = [stage(spark, odd, scratch).count() for _, stage in pipeline.STAGES[:-1]]
    assert counts == [6, 6, 3, 7]
    assert [stage(spark, odd.limit(0), scratch).count() for _, stage in pipeline.STAGES[:-1]] == [0] * 4


def test_texts_in_no_known_language_go(spark, scratch):
    # Made-up documents in two labelled languages, one in an unknown script and one of random letters.
    odd = [(20, "Этот текст никто не сможет прочесть здесь", None, None, None), (21, "xqzj vwkq jjxz qqzv kxwj zzqx vjqk", None, None, None)]
    kept = pipeline.keep_known_languages(spark, spark.createDataFrame([*ROWS, *odd], COLUMNS), scratch)
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 6, 7}
