from pyspark.sql import functions as F

from payscope.functions.expressions import age_bucket, percent_text, round_half_up_2


def test_percent_text_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 32), (23, 160), (0, 0), (None, 5), (2, 3), (-1, 3), (5, 5)], "n long, d long")
    got = [r.p for r in df.select(percent_text("n", "d").alias("p")).collect()]
    assert got == ["3.13%", "14.38%", None, None, "66.67%", "-33.33%", "100.00%"]


def test_percent_text_is_exact_for_large_denominators(spark):
    # Pick n / d whose basis-point quotient lies just below a whole number, where a
    # quotient rounded to a fixed scale would round up one basis point too far.
    k = 3334
    d = 10**12
    while (d * (2 * k - 1)) % 20000 != 1:
        d += 1
    n = (d * (2 * k - 1) - 1) // 20000
    bp = (20000 * n + d) // (2 * d)
    assert bp == k - 1
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(percent_text("n", "d")).first()[0] == f"{bp // 100}.{bp % 100:02d}%"


def test_round_half_up_two_decimals(spark):
    df = spark.createDataFrame([(201, 200), (220, 2), (1, 3), (-201, 200), (5, 0)], "n long, d long")
    got = [r.a for r in df.select(round_half_up_2("n", "d").alias("a")).collect()]
    assert got == [1.01, 110.0, 0.33, -1.01, None]


def test_age_bucket_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(90,), (91,), (720,), (721,), (-5,), (None,)], "d int")
    got = [r.b for r in df.select(age_bucket(F.col("d")).alias("b")).collect()]
    assert got == ["< 3 month", "3 - 6 month", "21 - 24 month", "> 2 year", "< 3 month", "> 2 year"]
