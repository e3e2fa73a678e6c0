import pytest

import corpus_pipeline
from tests.llm.rows import ODD, texts

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, position string, size long"


@pytest.mark.parametrize("count", [0, 90])
def test_all_stages_take_odd_rows(spark, tmp_path, count):
    rows = texts(count)[:count] + [ODD[7]] * 3 * bool(count)
    docs = [(i if i % 40 else None, t, None, f"s{i % 3}" if i % 7 else None, None, "x", "y", 1) for i, t in enumerate(rows)]
    docs += docs[5:9]  # whole rows that repeat
    folder = str(tmp_path)
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0, 0) for i in range(1, count // 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert [r.position for r in found].count(None) == 0 and all(r.n_tokens == len(r.token_ids) for r in found)
    known = {i for i, *_ in docs}
    assert {r.doc_id for r in found} <= known and (len(found) > count / 3 or not count)
