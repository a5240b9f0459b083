"""Jobs that run again after a failure, rows that move, and texts that look like markers."""

from __future__ import annotations

import datetime as dt
from fillwise.sources import sinks


def test_backup_keeps_texts_that_look_like_markers(spark, tmp_path):
    texts = ["", None, "\\N", "\\", "\\\\N", '"', 'a "b", c', " x ", "line\nbreak", "cr\r\nlf", "''"]
    df = spark.createDataFrame([*enumerate(texts)], "id int, t string")
    sinks.backup_csv(df, f"{tmp_path}/csv")
    assert [r.t for r in sinks.restore_csv(spark, f"{tmp_path}/csv", df.schema).orderBy("id").collect()] == texts
