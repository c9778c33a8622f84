"""Cleaning rules on hand-made cells."""

from pyspark.sql import functions as F

from salespulse.functions.text import norm_office, scope_list


def test_office_code_normalisation(spark):
    df = spark.createDataFrame([("2104.0",), (" 2199",), ("10.05",), ("2101 ",)], "c string")
    assert [r[0] for r in df.select(norm_office(F.col("c"))).collect()] == ["2104", "2199", "105", "2101"]


def test_scope_list(spark):
    df = spark.createDataFrame([('["2104", "2105.0"]',), ("1, 2,,3 ",), ("",), ("[]",), (None,)], "v string")
    got = [r[0] for r in df.select(scope_list(F.col("v"))).collect()]
    assert got == [["2104", "2105.0"], ["1", "2", "3"], None, None, None]
