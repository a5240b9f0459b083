"""Order-free fingerprints of texts; all texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from fillwise.llm.fingerprints import as_hex, fingerprint, likeness, with_passages, without_passages

A = "The boat came home. It was late in the year, and cold.\nNobody waited at the pier."
B = "A letter lay on the table! Who had sent it?"


def prints(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r[0] for r in df.orderBy("i").select(fingerprint(F.col("text"))).collect()]


def test_order_is_of_no_account_but_number_is(spark):
    a, same, turned, twice, null, empty, blank = prints(spark, [A, A, "\n".join(reversed(A.split("\n"))), f"{A}\n{A}", None, "", " \n\t"])
    assert a == same == turned != twice
    assert len(a) == 128 and any(a)
    assert null == empty == blank == [0] * 128


def test_passages_are_put_in_and_taken_out(spark):
    df = spark.createDataFrame([(A, B, f"{A}\n{B}"), ("", B, B), (None, "x " * 90_000, "x " * 90_000)], "a string, b string, both string")
    a, b, both = (fingerprint(F.col(c)) for c in ("a", "b", "both"))
    for row in df.select(with_passages(a, b) == both, without_passages(both, b) == a).collect():
        assert all(row)


def test_likeness_follows_the_common_share(spark):
    lines = [f"line {i} tells of boat {i * 7}." for i in range(200)]
    cases = [(lines, lines, 1.0), (lines, lines[:150] + [x.upper() for x in lines[150:]], 0.75), (lines, [x.upper() for x in lines], 0.0), ([], lines, 0.0), ([], [], 1.0)]
    df = spark.createDataFrame([("\n".join(a), "\n".join(b), share) for a, b, share in cases], "a string, b string, share double")
    for row in df.select("share", likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect():
        assert abs(row[0] - row[1]) < 0.2 and 0 <= row[1] <= 1
    hexes = [r[0] for r in df.select(as_hex(fingerprint(F.col("b")))).collect()]
    assert {len(h) for h in hexes} == {512} and hexes[-1] == "0" * 512
