import pytest
from texts import documents, invented_texts, odd_texts

import corpus_pipeline


@pytest.mark.parametrize("texts", [[], odd_texts() + invented_texts(30) * 2])
def test_every_stage_takes_what_the_one_before_returns(spark, tmp_path, texts):
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 as quality").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    packed = corpus_pipeline.run(spark, str(tmp_path)).where("sequence is not null")
    assert (packed.count() > 0) == bool(texts)
    assert packed.groupBy("sequence", "doc_id", "first_word").count().where("count > 1").count() == 0
