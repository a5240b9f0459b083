"""Payload fields by their JSON type, flattened documents, and handlers of the user's own.

All messages are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from fillwise.operators import documents
from fillwise.plans import operations
from fillwise.streaming import handlers

AT = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
SCHEMA = "msg_id bigint, channel string, payload string, received_at timestamp"


def messages(spark, payloads, channel="alert_events", first=0):
    return spark.createDataFrame([(i, channel, p, AT + dt.timedelta(seconds=i)) for i, p in enumerate(payloads, first)], SCHEMA)


def test_documents_are_flattened(spark):
    nested = '{"legs": [{"price": 1.5, "ok": true}, [], {}], "a.b": "\\u00e9\\ud800", "n": null, "k": 1, "k": "12"}'
    df = messages(spark, [nested, "{}", "[1]", "plain", '{"x": NaN}', '{"big": 1e999, "huge": ' + "9" * 400 + "}"])
    found = {}
    for r in documents.message_fields(df.union(df)).collect():
        found.setdefault(r.msg_id, {})[r.path] = (r.type, r.text, r.number, r.flag)
    assert found[0] == {
        "legs.0.price": ("number", None, 1.5, None), "legs.0.ok": ("boolean", None, None, True), "legs.1": ("array", None, None, None),
        "legs.2": ("object", None, None, None), "a.b": ("string", "é�", None, None), "n": ("null", None, None, None), "k": ("string", "12", None, None),
    }
    assert found[1] == {"": ("object", None, None, None)}
    assert [found[i]["raw_message"][1] for i in (2, 3, 4)] == ["[1]", "plain", '{"x": NaN}']
    assert found[5]["big"][2] == found[5]["huge"][2] == float("inf")


def test_every_message_has_fields(spark, sf_small):
    assert operations.message_fields(spark, sf_small).select("msg_id").distinct().count() == spark.read.parquet(f"{sf_small}/bus_messages.parquet").select("msg_id").distinct().count()


def test_each_message_is_handled_once_across_restarts(spark, tmp_path):
    own = handlers.MessageHandlers()
    own.register("alert_events", lambda p: p["n"] * 2, name="double")
    own.register("alert_events", lambda p: 1 / (p["n"] - 2), name="fails at two")
    source = f"{tmp_path}/in"
    run = lambda: handlers.run_handlers(spark, spark.readStream.schema(SCHEMA).parquet(source), own, f"{tmp_path}/out", f"{tmp_path}/ckpt").collect()
    messages(spark, ['{"n": 1}', '{"n": 2}']).write.parquet(source)
    messages(spark, ['{"n": 1}'], channel="other", first=9).write.mode("append").parquet(source)
    assert len(run()) == 4
    messages(spark, ['{"n": 2}', '{"n": 3}', "no object"], first=1).write.mode("append").parquet(source)
    found = {(r.msg_id, r.handler): (r.result, r.error) for r in run()}
    assert len(found) == len(run()) == 8
    assert found[1, "double"] == ("4", None) and found[2, "double"] == ("6", None)
    assert found[1, "fails at two"] == (None, "ZeroDivisionError: division by zero") and found[3, "double"][1] == "KeyError: 'n'"
