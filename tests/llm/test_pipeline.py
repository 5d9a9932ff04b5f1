"""The whole pipeline from Parquet to shards, with and without labels."""

import pytest

import corpus_pipeline
from test_documents import prose


@pytest.mark.parametrize("labelled", [0, 60])
def test_clean_documents_reach_a_shard(spark, scratch_dir, labelled):
    """Made-up documents: one copy with a capital, one holding a benchmark item, a null text; the toxic ones insult the reader."""
    texts = {i: prose(i, 80 + i % 7) for i in range(60)}
    toxic = [i for i in range(60) if labelled and i % 3 == 0]
    texts |= {i: texts[i] + " you stupid idiot, you worthless moron" for i in toxic}
    item = prose(900, 40)
    texts |= {100: texts[1].capitalize(), 101: f"{prose(901, 30)} {item} {prose(902, 30)}", 102: None}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(labelled)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    placed = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {row.doc_id for row in placed}
    assert {i for i in range(60) if i not in toxic} <= kept | {102} and not kept & {100, 101}
    assert all(row.text == texts[row.doc_id] and 0 <= row.shard < 8 for row in placed)
    assert len(kept & set(toxic)) <= len(toxic) // 4
