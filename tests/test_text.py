"""Two-decimal metric text: nearest to the stored double's exact value, ties to even."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.functions.text import two_decimals


def test_two_decimals(spark):
    df = spark.createDataFrame([(1, 2.675), (2, 0.125), (3, 0.375), (4, None), (5, -1.005), (6, 100.0)],
                               "k int, v double")
    got = {r.k: (r.t, r.c) for r in df.select("k", two_decimals(F.col("v")).alias("t"),
                                             two_decimals(F.col("v"), " °C").alias("c")).collect()}
    assert got[1] == ("2.67", "2.67 °C")      # 2.675 is stored just below 2.675
    assert got[2][0] == "0.12" and got[3][0] == "0.38"   # exact ties go to the even digit
    assert got[4] == (None, None)
    assert got[5][0] == "-1.00" and got[6][0] == "100.00"
