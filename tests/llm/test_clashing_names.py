"""Stages that return whole documents keep columns named like those that they add for a while."""

from tallyflow.llm.benchmark_index import drop_contaminated
from tallyflow.llm.passages import remove_passages


def test_extra_columns_stay(spark):
    shared = " ".join(f"word{i}" for i in range(70))
    docs = spark.createDataFrame([(1, shared, 5, 6, 7, 8), (2, f"{shared} and more of it", 5, 6, 7, 8)],
                                 "doc_id long, text string, cuts int, Cut_id int, hit_id int, hit_key int")
    cut = {row.doc_id: row for row in remove_passages(docs).collect()}
    assert cut[1].text == shared and cut[2].text.strip() == "and more of it" and cut[2][2:] == (5, 6, 7, 8)
    items = spark.createDataFrame([("a", "and more of it")], "item_id string, text string")
    left = drop_contaminated(docs, items).collect()
    assert [tuple(row) for row in left] == [(1, shared, 5, 6, 7, 8)]
