"""Finding and redacting personal data.

Strict formats (addresses, card numbers that pass their checksum, international phone
numbers) are always redacted.  Beside them, loose patterns propose whatever looks alike, and
boosted trees judge each proposal by its shape and the words before it.

The trees learn from the corpus itself.  Strict finds, rewritten as people write them loosely
(national numbers, ``name (at) host``), are examples of personal data; dates, amounts, version
numbers and the like, found or put in the same places, are examples of what is none.  Other
proposals may be either, so nothing is learned from them.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fillwise.llm.boosting import BoostedTrees, threshold_for
from fillwise.llm.common import arrow_schema, record_batch

Span = tuple[int, int, int]  # start, kind, end

KINDS = ("email", "ip", "card", "phone", "contact", "number")
SPANS = "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>"
EXAMPLES = "text_hash bigint, features binary, personal binary"

#: Features are whole numbers; those from here on count as one.
FEATURE_VALUES = 64
#: Steps between 0 and 1 in which scores are counted to set thresholds.
SCORE_STEPS = 10_000
#: Examples handled at a time.
BLOCK = 1 << 16

MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
DIGITS = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Loose patterns, as (kind, pattern).  Mailbox names have up to 64 characters, host labels 63;
#: numbers have up to 19 digits.
PROPOSALS = (
    (
        "contact",
        re.compile(
            r"(?<![\w.])[\w.+-]{2,64}\s?(?:@|\(at\)|\[at\])\s?[\w-]{2,63}\s?(?:\.|\(dot\)|\[dot\])\s?[a-z]{2,63}\b"
            r"(?:(?:\.|\x20\.\x20|\s?\(dot\)\s?|\s?\[dot\]\s?)[a-z0-9-]{2,63}\b)*",
            re.IGNORECASE,
        ),
    ),
    ("number", re.compile(r"(?<![\w.])[(+]?(?=[0-9().\x20/-]{7})[0-9](?:[().\x20/-]{0,5}[0-9]){3,18}(?!\w)")),
)

#: What tells that a number is a date, an amount or a version.
DATE = re.compile(r"(?:(?:19|20)[0-9]{2}([-/.\x20])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])|(?:0?[1-9]|[12][0-9]|3[01])([-/.\x20])(?:0?[1-9]|[12][0-9]|3[01])\2(?:19|20)[0-9]{2})(?:\x20[0-9]{1,2})?")
UNIT_BEFORE = re.compile(r"(?:[$€£¥]|\b(?:EUR|USD|GBP|CHF|v|version|release|build))[.\s]?$", re.IGNORECASE)
UNIT_AFTER = re.compile(r"\s?(?:[$€£¥%]|(?:EUR|USD|GBP|CHF)\b)")
#: Words that announce a phone number.
CALLS = ("tel", "telefon", "teléfono", "téléphone", "phone", "call", "fax", "mobile", "mobil", "móvil", "cell", "handy", "whatsapp", "ruf", "llama", "appelez")
CALL = re.compile(rf"\b(?:{'|'.join(CALLS)})\w*[\s:.]*$", re.IGNORECASE)

#: Sizes of the groups in which national phone numbers are written.
PHONE_GROUPS = ((3, 3, 4), (3, 7), (4, 6), (4, 7), (3, 4, 4), (2, 2, 2, 2, 2), (3, 3, 3), (5, 6), (3, 8), (3, 4), (3, 2, 2, 3))
#: Numbers that are no personal data; each ``#`` is any digit, ``Y`` a year and ``M`` a day or month.
ORDINARY = (
    "Y-M-M", "M.M.Y", "M/M/Y", "Y/M/M", "YMM", "Y-M-M ##", "Y-Y", "Y/Y", "Y - Y", "M.M.Y - M.M.Y",
    "1#.###.###", "1 ###", "2 ###.##", "1## ###", "3# ###.##", "4 ### ###", "5## ### ###", "6######", "7#######", "8###.##", "9####.##", "1######.##",
    "1#.#.#####", "1.##.#-##", "##.#.####.##", "1#.#.#####.####", "2.#.#-##", "#.##.##.#", "3.########", "4#.######", "#.#######",
    "978-3-##-######-#", "978-#-####-####-#", "### (Y) ###-###", "## (Y) ##-##", "1###-1###", "2## - 3##", "# # # # #", "## ## ##", "## ## ## ##", "1#########",
)


def strict_spans(text: str) -> list[Span]:
    """Finds of the strict formats; those of one kind do not overlap."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(MAILBOX))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, 0, free))
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub(r"[\x20-]", "", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def proposals(text: str) -> list[Span]:
    """Loose candidates; they may overlap each other and strict finds."""
    if "@" not in text and not re.search(r"[0-9]{2}|[(\[][aA][tT][)\]]", text):
        return []
    return [(m.start(), KINDS.index(kind), m.end()) for kind, pattern in PROPOSALS for m in pattern.finditer(text)]


def ordinary(text: str, span: Span) -> bool:
    """Whether a number is told to be a date, an amount or a version by its form or neighbours."""
    start, kind, end = span
    return KINDS[kind] == "number" and bool(DATE.fullmatch(text, start, end) or UNIT_BEFORE.search(text[max(0, start - 12) : start]) or UNIT_AFTER.match(text, end))


def no_card(text: str, span: Span) -> bool:
    """Whether a number is as long as those of cards but fails their checksum."""
    digits = re.sub("[^0-9]", "", text[span[0] : span[2]])
    return KINDS[span[1]] == "number" and len(digits) >= 14 and not luhn(digits)


def features(text: str, span: Span) -> list[float]:
    """Shape of a candidate and of what stands before and after it, without leading marks."""
    start, kind, end = span
    found, before, after = text[start:end].lstrip("+("), text[max(0, start - 24) : start], text[end : end + 8]
    groups = re.split(r"[^0-9A-Za-z]+", found)
    word = re.findall(r"[^\W\d_]+", before.lower())[-1:] or [""]
    return [
        kind, len(found), sum(map(str.isdigit, found)), len(groups), max(map(len, groups)), min(map(len, groups)),
        found.count(" "), found.count("-"), found.count("."), found.count("/"), found.count(")") + found.count("]"),
        len(groups[0]), len(groups[-1]), found[0] == "0", CALL.search(before) is not None, groups[0][:2] in ("19", "20"), re.search(r"[^\s.]\.\s", found) is not None, re.search(r"\s@\S", found) is not None,
        len(word[0]), sum(word[0].encode()) % 61, before.rstrip()[-1:] == ":", before[-1:].isspace(), after[:1].isalnum(), before.count("\n") + after.count("\n"),
    ]


def mailbox(found: str, words: list[str], rng: random.Random) -> tuple[str, str]:
    """Name and host of an address, or others of ``words``, so that not they but the form tells."""
    name, host = found.split("@")
    a, b, c = (rng.choice(words).lower() for _ in range(3))
    return rng.choice([name, a, f"{a}.{b}", f"{a[0]}.{b}"]), rng.choice([host, f"{c}.{host.rsplit('.', 1)[1]}", f"{b}-{c}.{rng.choice(('com', 'org', 'de', 'fr', 'es', 'net'))}"])


def loosely_written(found: str, kind: str, words: list[str], rng: random.Random) -> str:
    """A strict find as people write it who do not keep to the format."""
    if kind == "email":
        name, host = mailbox(found, words, rng)
        at, dot = rng.choice(["(at)", " (at) ", "[at]", " [at] ", " @ "]), rng.choice([".", ".", "(dot)", " (dot) ", "[dot]", " [dot] ", " . "])
        return name + at + host.replace(".", dot)
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return rng.choice(["", ".", "/", " - "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    form = rng.randrange(8)
    if form == 0:
        return found
    if form == 1:
        return "00" + found[1:]
    national = re.sub(r"^\+[0-9]{1,3}[\x20.-]*(?=[(0-9])", "", found)
    if form == 2:
        return national
    sizes = rng.choice(PHONE_GROUPS)
    digits, groups = (digits[-10:] * 2)[: sum(sizes)], []
    if sum(sizes) > 7 and (len(sizes) != 3 or rng.random() < 0.4):
        digits = "0" + digits[1:]
    for size in sizes:
        groups.append(digits[:size])
        digits = digits[size:]
    if form < 5 and 2 < len(groups[0]) < 6 and sum(sizes) > 7:
        return f"({groups[0]}) " + rng.choice(" -").join(groups[1:])
    if form == 5 and groups[0][0] == "0":
        return groups[0] + rng.choice(["/", " / ", ""]) + "".join(groups[1:])
    return rng.choice(" -." if sum(sizes) > 7 else "-").join(groups)


def ordinary_text(found: str, kind: str, words: list[str], rng: random.Random) -> str:
    """Something that looks like a loosely written ``found`` and is no personal data."""
    if kind == "email":
        a, (b, c) = mailbox(found, words, rng)[0], (rng.choice(words) for _ in range(2))
        return rng.choice([f"{a} @{b}. {c.title()}", f"{a} @{b}.{c}", f"{a}\n@{b}.{c}", f"{a} (at) {b}. {c.title()}", f"{a} @ {b}. {c.title()}"])
    number = re.sub("Y", lambda _: str(rng.randrange(1900, 2040)), rng.choice(ORDINARY))
    number = re.sub("M", lambda _: f"{rng.randrange(1, 13):0{rng.choice((1, 2, 2))}}", number)
    return re.sub("#", lambda _: str(rng.randrange(10)), number)


def examples(text: str, rng: random.Random, forms: int = 12) -> Iterator[tuple[list[float], bool]]:
    """Features of loose candidates in ``text`` of which it is known whether they are personal
    data: all ordinary numbers, and ``forms`` of either sort in the place of each strict find."""
    for span in proposals(text):
        if ordinary(text, span):
            yield features(text, span), False
    for start, k, end in strict_spans(text):
        if KINDS[k] == "ip":
            continue
        before, after, kind = text[max(0, start - 60) : start], text[end : end + 60], KINDS[k]
        words = re.findall(r"[^\W\d_]{2,10}", before + after) or ["look", "home"]
        loose = KINDS.index("contact" if kind == "email" else "number")
        for form in range(2 * forms):
            personal = form % 2 == 0
            put, lead = (loosely_written if personal else ordinary_text)(text[start:end], kind, words, rng), before
            if personal and kind == "phone" and rng.random() < 0.4:
                lead += rng.choice(CALLS) + rng.choice([" ", ": ", ". "])
                put = rng.choice([put, re.sub("[^0-9]", "", put)[-10:]])
            changed, place = lead + put + after, (len(lead), loose, len(lead) + len(put))
            for span in proposals(changed):
                if span[1] == loose and overlaps(span, [place]):
                    yield features(changed, span), personal


def overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[0] < end and start < span[2] for start, _, end in others)


def training_examples(docs: DataFrame) -> DataFrame:
    """``features`` and ``personal`` of the examples in every distinct text, a byte for each
    value, and the text's hash.

    Texts are read where they lie; only their examples are moved, to drop those of copies.
    """
    texts = docs.where(F.col("text").rlike("@|[0-9]{2}")).select(F.xxhash64("text").alias("text_hash"), "text")
    schema = arrow_schema(EXAMPLES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
                shapes, personal = bytearray(), bytearray()
                for shape, is_personal in examples(text, random.Random(text_hash)):
                    shapes += bytes(min(int(f), FEATURE_VALUES - 1) for f in shape)
                    personal.append(is_personal)
                if personal:
                    found.append((text_hash, bytes(shapes), bytes(personal)))
            yield record_batch(found, schema)

    return texts.mapInArrow(run, EXAMPLES).dropDuplicates(["text_hash"])


def example_blocks(rows: Iterator[Row]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features, labels and whether the text is kept from the trees, for many examples at once."""

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        y = np.frombuffer(b"".join(r.personal for r in held), np.uint8)
        x = np.frombuffer(b"".join(r.features for r in held), np.uint8).reshape(len(y), -1)
        return np.asfortranarray(x), y, np.repeat([r.text_hash % 3 == 0 for r in held], [len(r.personal) for r in held])

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.personal)
        if size >= BLOCK:
            yield block()
            held, size = [], 0
    if held:
        yield block()


def train_redaction(docs: DataFrame, precision: float = 0.99) -> tuple[BoostedTrees, dict[int, float]]:
    """Trees and a threshold for each loose kind, from the examples in all texts.

    A third of the texts is kept from the trees to set the thresholds: at least ``precision``
    of the examples above one must be personal data, among those of its kind and among all.
    The examples stay with the executors; the trees grow by sums over them.
    Without any examples, as in an empty table, only strict finds are redacted.
    """
    kinds = {KINDS.index(kind): float("inf") for kind, _ in PROPOSALS}
    blocks = training_examples(docs).rdd.mapPartitions(example_blocks)
    blocks = blocks.coalesce(docs.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    try:

        def total(part: Callable[[np.ndarray, np.ndarray], np.ndarray], test: bool = False) -> np.ndarray:
            return blocks.map(lambda b: part(b[0][b[2] == test], b[1][b[2] == test])).reduce(np.add)

        personal, count = blocks.map(lambda b: np.array([b[1][~b[2]].sum(), (~b[2]).sum()], int)).fold(np.zeros(2, int), np.add)
        if not 0 < personal < count:
            return BoostedTrees(), kinds
        trees = BoostedTrees(bins=FEATURE_VALUES).fit_total(total)

        def by_score(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            """Personal and all examples by kind and score."""
            place = x[:, 0].astype(int) * (SCORE_STEPS + 1) + (trees.score(x) * SCORE_STEPS).astype(int)
            cells = len(KINDS) * (SCORE_STEPS + 1)
            return np.array([np.bincount(place, w, cells).reshape(len(KINDS), -1) for w in (y, None)])

        right, seen = total(by_score, test=True)
    finally:
        blocks.unpersist()

    def threshold(right: np.ndarray, seen: np.ndarray) -> float:
        steps = np.flatnonzero(seen)
        return threshold_for(steps / SCORE_STEPS, right[steps], precision, seen[steps])

    every = threshold(right.sum(0), seen.sum(0))
    return trees, {kind: max(every, threshold(right[kind], seen[kind])) if seen[kind].any() else every for kind in kinds}


def find_spans(text: str, trees: BoostedTrees, thresholds: dict[int, float]) -> list[Span]:
    strict = strict_spans(text)
    whole = [s for s in strict if KINDS[s[1]] != "ip" or not re.match(r"\.[0-9]", text[s[2] : s[2] + 2])]
    loose = [s for s in proposals(text) if thresholds[s[1]] < np.inf and not (overlaps(s, whole) or ordinary(text, s) or no_card(text, s))]
    if loose:
        score = trees.score(np.array([features(text, s) for s in loose], float))
        loose = [s for s, p in zip(loose, score) if p >= thresholds[s[1]]]
    return sorted(strict + loose)


def find_personal_data(docs: DataFrame, trees: BoostedTrees, thresholds: dict[int, float]) -> DataFrame:
    """Spans of personal data in every document, in code points, by start and kind.

    Null and empty texts have none; repeated rows have theirs each; an empty table gives no rows.
    """
    schema = arrow_schema(SPANS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(text, trees, thresholds)] for text in batch.column(1).to_pylist()]
            yield record_batch(list(zip(batch.column(0).to_pylist(), found)), schema)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")).mapInArrow(run, SPANS)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping ones, replaced by its first kind."""
    out, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            out += [text[end:start], f"[{KINDS[kind]}]"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def redact_documents(docs: DataFrame, trees: BoostedTrees, thresholds: dict[int, float]) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; other columns and rows stay as they are."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redact(t, find_spans(t, trees, thresholds)) for t in batch.column(place).to_pylist()]
            columns = [*batch.columns]
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
