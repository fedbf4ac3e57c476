"""Small operators on made-up rows: single-pass recode, polygon grouping and geometry re-attachment."""

from linkflow.operators import relational as R


def test_recode_by_is_single_pass_and_last_wins(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "node long")
    mapping = spark.createDataFrame([(1, 2, 0), (2, 3, 0), (3, 30, 0), (3, 31, 1)], "old long, new long, o int")
    got = sorted((r[0] is None, r[0]) for r in R.recode_by(df, "node", mapping, "old", "new", "o").collect())
    assert got == [(False, 2), (False, 3), (False, 31), (True, None)]
