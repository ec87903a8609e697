"""The whole pipeline on a small table with odd rows added."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardiolake.llm import pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_cuts_keep_whole_characters_and_replacement_marks(spark):
    shared = "é " + "a passage that several documents of this test share word for word, made up for it " + "日"
    texts = [(1, f"one {shared} end"), (2, f"kept � mark {shared} �"), (3, f"ê {shared[2:]}旦 tail"), (4, None), (5, ""), (6, shared), (7, "x")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA)
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert got[1] == texts[0][1] and got[2] == "kept � mark�" and got[4] is None and got[7] == "x"
    assert 6 not in got and "�" not in got[3] and got[3].startswith("ê") and got[3].endswith(" tail")


def test_all_stages_run_on_odd_rows(spark, sf_small, tmp_path):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select(*[c.split()[0] for c in SCHEMA.split(", ")])
    odd = spark.createDataFrame([(10_001, None, None, None, None), (10_002, "", "en", "a", 0), (10_003, "word " * 60_000, "en", "a", 300_000), (10_004, "�", "", "", 1)], SCHEMA)
    docs.unionByName(odd).withColumn("score", F.lit("clash")).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    decoded = pieces.decode_pieces(got.withColumn("document", F.struct("doc_id")), pieces.default_model())
    assert 0 < got.count() <= docs.count() + 4 and got.select("doc_id").distinct().count() == got.count()
    assert decoded.where("decoded is null").count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, sf_small, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), sf_small).count() == 0
