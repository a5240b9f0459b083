"""Scoring whole texts for toxicity with a recurrent network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.llm import recurrent

FOLDS = 5
CHUNK = 1 << 20
LEAST_STEPS = 140


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never trained on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def train_toxicity(docs: DataFrame, labels: DataFrame, positives: int = 600, negatives: int = 1200, longest: int = 100_000) -> recurrent.Params:
    """Fit the network on at most ``positives`` and ``negatives`` labelled documents, chosen
    by a hash of their ids outside the held-out fifth.

    These texts are gathered in one place, so those of more than ``longest`` characters teach
    nothing; they are scored whole all the same.  Only texts and their labels are read.  Null labels and texts are left out.  Without any
    labelled document the network stays untrained.
    """
    known = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label, most in ((1, positives), (0, negatives))]
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest)
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    batches = max(1, len(rows) // 64)
    return recurrent.train([t.encode() for t in rows.text], rows.toxic.to_numpy(), epochs=max(5, LEAST_STEPS // batches))


def score_toxicity(docs: DataFrame, params: recurrent.Params) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), the highest score of any window of the text.

    Windows overlap and cover every word.  Null texts and those without words score 0, and
    repeated rows score alike.  All columns stay; one named ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    schema = docs.withColumn("toxicity", F.lit(0.0)).schema
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(place).to_pylist()]
            scores, at = [], 0
            while at < len(texts):
                size, end = len(texts[at]), at + 1
                while end < len(texts) and size + len(texts[end]) < CHUNK:
                    size, end = size + len(texts[end]), end + 1
                scores.append(recurrent.text_logits(params, texts[at:end]).astype(float))
                at = end
            score = np.concatenate(scores) if scores else np.empty(0)
            score = np.where(score <= -30, 0, 1 / (1 + np.exp(-score)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, schema)
