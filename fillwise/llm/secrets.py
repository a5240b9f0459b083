"""Finding credentials in texts: a trigram index picks the texts that each rule is run on."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwise.llm.common import arrow_schema, record_batch
from fillwise.llm.trigrams import TrigramIndex, candidates, required


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or
    more.  Patterns read ASCII classes and may ignore case."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = 0


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
#: A key up to its END line, or to the end of its own lines where that is missing; line ends
#: may be escaped, as in JSON.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*(?:-(?!----)[^-]*)*-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*|[A-Za-z0-9+/]{24,}={0,2}))*"
    r"(?:(?:[\r\n]|\\[nr])+[A-Za-z0-9+/]+={0,2}(?=[\r\n\\\"']|$))?)"
)
PROVIDER_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("url_login", r"[a-z]{2,10}://[^\s/:@]+:[^\s/:@]+@[A-Za-z0-9.-]+"),
)
SPANS = "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>"


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + PROVIDER_RULES) -> DataFrame:
    """All secrets of every document, as spans in code points (end exclusive) by start, then
    in the order of ``rules``.

    Each Arrow batch is a segment with an index of its own: postings answer a rule's trigram
    query, and its pattern runs on the texts found.  A rule without such a query runs on all.
    Matches of one rule do not overlap; those of different rules may.  A null or empty text
    has no spans, repeated rows have theirs each, and an empty table gives no rows.
    """
    rules = tuple(rules)
    queries = [required(r.pattern, r.flags | re.ASCII) for r in rules]
    trigrams = {g for query in queries for clause in query for alternative in clause for g in alternative}
    schema = arrow_schema(SPANS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(trigrams)
        patterns = [re.compile(r.pattern, r.flags | re.ASCII) for r in rules]
        for batch in batches:
            texts = batch.column(1).to_pylist()
            postings = index.postings([t.encode() for t in texts])
            spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for k, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                for row in candidates(query, postings, len(texts)):
                    spans[row] += [(m.start(), k, m.end()) for m in pattern.finditer(texts[row]) if len(m[rule.group]) >= rule.least]
            found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(s)] for s in spans]
            yield record_batch(list(zip(batch.column(0).to_pylist(), found)), schema)

    slim = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return slim.mapInArrow(run, SPANS)
