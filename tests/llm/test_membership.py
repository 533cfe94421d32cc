"""Splitting rows by a list of ids loses no row and sorts out nearly all that are not listed."""

from shelfline.llm.membership import split_by_membership


def test_split_keeps_every_row(spark):
    rows = spark.range(-500, 5000).selectExpr("if(id = 7, null, id) as doc_id", "id as part", "'x' as bits")
    ids = spark.range(-500, 5000, 9).selectExpr("id as listed")
    possible, others = split_by_membership(rows, "doc_id", ids)
    assert possible.columns == others.columns == rows.columns
    possible, others = [r.part for r in possible.collect()], [r.part for r in others.collect()]
    assert sorted(possible + others) == list(range(-500, 5000))
    listed = {i for i in range(-500, 5000, 9) if i != 7}
    assert listed <= set(possible) and len(possible) < len(listed) + 20


def test_empty_list(spark):
    possible, others = split_by_membership(spark.range(5), "id", spark.range(0))
    assert possible.count() == 0 and others.count() == 5
