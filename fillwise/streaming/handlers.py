"""Functions of the user's own, run on the messages of a bus channel as they arrive."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.operators.documents import parse_object
from fillwise.streaming import events, runner

Handler = Callable[[dict], object]
OUTCOMES = "msg_id bigint, channel string, handler string, result string, error string, received_at timestamp"
SEEN = "msg_id bigint, received_at timestamp"


class MessageHandlers:
    """Handlers by channel.  A handler takes a payload as a dictionary and returns what to keep
    of it, as anything that JSON can hold, or nothing."""

    def __init__(self) -> None:
        self.by_channel: dict[str, dict[str, Handler]] = {}

    def register(self, channel: str, handler: Handler, name: str | None = None) -> Handler:
        """Run ``handler`` on every message of ``channel``, under its own name unless given."""
        own, name = self.by_channel.setdefault(channel, {}), name or handler.__name__
        if name in own:
            raise ValueError(f"{channel} has a handler named {name} already")
        own[name] = handler
        return handler

    def outcomes(self, messages: DataFrame) -> DataFrame:
        """What each handler returned for each message of its channel, or the error it raised;
        an error stops neither the other handlers nor the next message."""
        by_channel, columns = self.by_channel, [c.split()[0] for c in OUTCOMES.split(", ")]

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for m in batch.itertuples():
                    for name, handler in by_channel[m.channel].items():
                        result = error = None
                        try:
                            returned = handler(parse_object(m.payload))
                            result = None if returned is None else json.dumps(returned)
                        except Exception as raised:
                            error = f"{type(raised).__name__}: {raised}"
                        rows.append((m.msg_id, m.channel, name, result, error, m.received_at))
                yield pd.DataFrame(rows, columns=columns)

        return messages.where(F.col("channel").isin(*by_channel)).select("msg_id", "channel", "payload", "received_at").mapInPandas(run, OUTCOMES)


def run_handlers(spark: SparkSession, messages: DataFrame, handlers: MessageHandlers, out: str, checkpoint: str) -> DataFrame:
    """Run ``handlers`` on everything new in the stream ``messages`` and return all outcomes so far.

    A message delivered twice is handled once, also across restarts from ``checkpoint``.  After a
    lost executor a handler may see a message again, but only one outcome is kept.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = batch.where(F.col("channel").isin(*handlers.by_channel))
        first = events.first_deliveries(own, batch_id, f"{out}_seen", "msg_id", "received_at", SEEN)
        runner.append_batch(first.select("msg_id", "received_at"), f"{out}_seen", batch_id)
        runner.append_batch(handlers.outcomes(first), out, batch_id)

    runner.run_available(messages.writeStream.foreachBatch(handle), checkpoint, "handlers")
    return runner.read_appended(spark, out, OUTCOMES)


def failed_job(payload: dict) -> dict | None:
    """Name and duration of a batch job that failed."""
    return {"job": payload["job_name"], "seconds": payload.get("duration")} if payload["status"] == "FAILED" else None


def pressing_alert(payload: dict) -> str | None:
    """Text of a critical alert."""
    return f"{payload.get('symbol') or 'all'}: {payload['message']}" if str(payload.get("severity")).upper() == "CRITICAL" else None


def custom_message_handlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The desk's own handlers over the whole bus feed: failed jobs and critical alerts."""
    handlers = MessageHandlers()
    handlers.register("batch_events", failed_job)
    handlers.register("alert_events", pressing_alert)
    checkpoint, out = runner.workspace(spark, "handlers")
    return run_handlers(spark, runner.replay(spark, data_dir, "bus_messages"), handlers, out, checkpoint)
