"""Corpus operators on small made-up texts, against plain Python versions.

All credentials, contact data and insults below are invented for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fillwise.llm import decontamination, near_duplicates, packing, passages, personal_data, quality, recurrent, secrets, sharding, token_files, toxicity
from fillwise.llm.bktree import BKTree
from fillwise.llm.boosting import BoostedTrees, threshold_for
from fillwise.llm.suffix_array import common_prefixes, suffix_array
from fillwise.llm.tokens import Encoder
from fillwise.llm.trigrams import required

WORDS = "the sky over town was grey when an old boat came home with salt and news from far away places".split()
DOCS = "doc_id bigint, text string, lang string, source string, part string, code string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, a shared passage, a repeated row, and null, empty and long texts."""
    base, shared = prose(1, 300), prose(2, 30)
    found = [(i, prose(10 + i, 20 + 9 * i)) for i in range(12)]
    found += [(20, base), (21, base), (22, base.replace(base.split()[150], "other", 1)), (23, f"{prose(3, 40)} {shared} {prose(4, 9)}"), (24, f"Éa {shared}")]
    found += [(30, None), (31, ""), (32, " \n\t"), (33, "one"), (34, prose(5, 30_000)), (35, "a" * 400), (36, "a" * 300), (37, "Ünïcode ñ " * 30)]
    return found + [found[14]] + [(None, prose(6, 60)), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None if i == 3 else "s", "x", "y") for i, t in texts], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_trigram_queries_follow_from_patterns():
    assert required("abcd") == [frozenset({frozenset({b"abc", b"bcd"})})]
    assert required("(abc|xyz)[0-9]+") == [frozenset({frozenset({b"abc"}), frozenset({b"xyz"})})]
    assert required("[0-9a-f]{32,}") == [] and required("(abc)?") == [] and required("(abc)*de") == []
    assert required("AP[IK]_?key", re.I | re.A) == required("ap(i|k)_?key")


def test_secrets_equal_plain_regex_matching(spark):
    rng = random.Random(3)
    bits = ['password = "Ab1+/xyz99"', "API_KEY:12345678", "token=short", "AKIA" + "Q7" * 8, "AKIA12", "0af3" * 9, "secret", "pass", "wörd", "://u:p@h.x", "g" * 40]
    texts = ["", *(" ".join(rng.choices(bits, k=rng.randrange(9))) for _ in range(200))]
    found = secrets.find_secrets(spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id bigint, text string"))
    by_id = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert by_id.pop(None) == []
    order = {r.kind: k for k, r in enumerate(secrets.BASE_RULES + secrets.PROVIDER_RULES)}
    for i, text in enumerate(texts):
        plain = [(r.kind, m.start(), m.end()) for r in secrets.BASE_RULES + secrets.PROVIDER_RULES for m in re.finditer(r.pattern, text, r.flags | re.A) if len(m[r.group]) >= r.least]
        assert by_id[i] == sorted(plain, key=lambda s: (s[1], order[s[0]]))


def test_secrets_are_found_to_their_end(spark):
    begin, end, line = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "Ab1+/" * 12 + "wxyz"
    keys = [
        f"{begin}\n{line}\n{line}\nQUJD=\n{end}",
        f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{line}\n{end}",
        f"{begin}\\n{line}\\n{end}",
        f"{begin}\n{line}\n{line}\nQUJD=",
        begin,
        f"https://reader:{'t0k-' * 40}@host.example",
        f"https://{'reader' * 20}:pass@host.example",
    ]
    docs = spark.createDataFrame([(i, f"see {key}\nand so on, {end[:8]}") for i, key in enumerate(keys)], "doc_id bigint, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind in ("private_key", "url_login")] for r in secrets.find_secrets(docs).collect()}
    assert found == {i: [(4, 4 + len(key))] for i, key in enumerate(keys)}


def test_passages_of_benchmark_items_are_counted(spark, docs, texts):
    items = [(1, prose(2, 30)), (2, "one"), (3, None), (None, prose(3, 20)), (10, " ".join(prose(34, 200).split()[:14]))]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    wanted = []
    for doc_id, text in texts:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            own = split(passage)
            n = min(13, len(own))
            for k in range(len(own) - n + 1) if n else []:
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == own[k : k + n]:
                        hit |= {*range(at, at + n)}
                        found |= {str(item)} - {"None"}
        wanted.append((doc_id, len(words), len(hit), sorted(found)))
    found = decontamination.find_contamination(docs, bench)
    assert rows(found.drop("text_key")) == sorted(wanted, key=repr)
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.count() == found.where(~decontamination.contaminated()).count()
    clashing = docs.withColumns({"bad_id": F.col("doc_id"), "bad_key": F.lit(1), "bits": F.lit(2), "words": F.lit(3)})
    assert decontamination.drop_contaminated(clashing, bench).count() == kept.count()
    assert decontamination.find_contamination(docs.limit(0), bench).count() == 0
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_bk_tree_finds_all_within_the_radius():
    rng = random.Random(1)
    codes = [rng.getrandbits(12) for _ in range(300)]
    tree = BKTree(codes)
    for q in codes[:50]:
        assert sorted(tree.within(q, 2)) == sorted({c for c in codes if (c ^ q).bit_count() <= 2})


def test_near_duplicates_equal_all_pairs(docs, texts):
    def simhash(text: str | None) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = [simhash(t) for _, t in texts]
    root = [*range(len(texts))]
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    least = {r: min((i for (i, _), x in zip(texts, root) if x == r and i is not None), default=None) for r in root}
    wanted = [(i, f"{p:016x}", least[r]) for (i, _), p, r in zip(texts, prints, root)]
    assert rows(near_duplicates.group_near_duplicates(docs)) == sorted(wanted, key=repr)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted(least.values(), key=repr)


def test_near_duplicates_of_an_id_with_several_texts(spark):
    first, second, third = prose(1, 50), prose(2, 50), prose(3, 50)
    given = [(1, first), (2, first), (2, second), (3, second), (4, third), (4, f"{third} "), (None, first), (None, prose(4, 50)), (None, prose(4, 50))]
    docs = spark.createDataFrame([(i, t, 7) for i, t in given], "doc_id int, text string, text_hash int")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.text.strip()) for r in kept), key=repr) == [(1, first), (2, second), (4, third), (None, prose(4, 50))]
    assert {r.text_hash for r in kept} == {7}


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(1)
    for _ in range(300):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 60)).astype(np.uint8)
        assert suffix_array(text, 100).tolist() == sorted(range(len(text)), key=lambda i: text.tobytes()[i:])


def test_common_prefixes_of_neighbouring_suffixes():
    rng = np.random.default_rng(2)
    for _ in range(300):
        text = rng.integers(0, rng.integers(1, 4), rng.integers(1, 90)).astype(np.uint8)
        text = np.append(text, text[: rng.integers(0, 60)])
        order = suffix_array(text, 20)
        order = order[order % 7 > 0] if rng.random() < 0.5 else order
        shared = common_prefixes(text, order, 20)
        for a, b in zip(order[:-1].tolist(), order[1:].tolist()):
            plain = len(os.path.commonprefix([text[a:].tobytes(), text[b:].tobytes()]))
            assert min(shared[b], 20) == min(plain, 20)


def test_repeated_passages_with_the_largest_id(spark):
    shared, largest = prose(1, 30), passages.LARGEST_ID
    docs = spark.createDataFrame([(largest, shared), (None, shared), (largest - 1, "short"), (5, f"{shared} more")], "doc_id bigint, text string")
    found = {r.doc_id: r.n_removed for r in passages.remove_repeated_passages(docs).collect()}
    assert found == {largest: len(shared), None: len(shared), largest - 1: 0, 5: 0}


def test_repeated_passages_equal_plain_search(docs, texts):
    first: dict[bytes, int] = {}
    for i, text in texts:
        data, i = (text or "").encode(), passages.LARGEST_ID if i is None else i
        for k in range(len(data) - 49):
            first[data[k : k + 50]] = min(i, first.get(data[k : k + 50], i))
    wanted = []
    for i, text in texts:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < (passages.LARGEST_ID if i is None else i):
                gone |= {*range(k, k + 50)}
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        wanted.append((i, len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest(), kept))
    found = [(*r[:5], bytes(r.kept)) for r in passages.remove_repeated_passages(docs).collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_personal_data_and_its_redaction(spark):
    text = "Mail a.b@c-d.org, +49 (30) 123-4567 89 or 10.0.0.255; card 4111 1111 1111 1111, not 4111 1111 1111 1112 or 10.0.0.256."
    found = [(personal_data.KINDS[k], text[a:b]) for a, k, b in sorted(personal_data.strict_spans(text))]
    assert found == [("email", "a.b@c-d.org"), ("phone", "+49 (30) 123-4567 89"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices("a@.%- ", k=rng.randrange(24)))
        assert [(a, b) for a, k, b in personal_data.strict_spans(text) if k == 0] == [m.span() for m in pattern.finditer(text)]
    docs = spark.createDataFrame([(1, f"{prose(1, 9)} a@b.cd +1 234 567 8901", 7), (2, None, 8), (3, "clean 2024-01-02", 9)], "doc_id bigint, text string, spans int")
    trees = personal_data.train_redaction(docs)
    assert [r.text for r in personal_data.redact_documents(docs, *trees).orderBy("doc_id").collect()] == [f"{prose(1, 9)} [email] [phone]", None, "clean 2024-01-02"]
    assert personal_data.find_personal_data(docs.limit(0), *trees).count() == 0


def test_loosely_written_personal_data_is_redacted(spark):
    rng = random.Random(8)
    strict = [f"{prose(i, 12)} {rng.choice(WORDS)}.{i}@mail{i % 7}.example.com {prose(i + 1, 5)} +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} now" for i in range(300)]
    loose = ["(030) 1234567", "0171 2345678", "323-555-9830", "call 3235559830", "jo.do (at) mail.example.com", "jo [at] example [dot] org", "maria(at)web(dot)de"]
    harmless = ["2024-01-02", "02.01.2024", "1998-2004", "12 345 678", "1234567.89", "$1 234 567.50", "10.0.19045.3570", "978-3-16-148410-0", "4111111111111112", "thanks @john.smith", "at @home. Then"]
    texts = [f"the old boat {x} came home" for x in loose * 40 + harmless * 40]
    docs = spark.createDataFrame([*enumerate(strict + texts)], "doc_id bigint, text string")
    found = personal_data.redact_documents(docs, *personal_data.train_redaction(docs)).where(F.col("doc_id") >= len(strict))
    clean = {texts[r.doc_id - len(strict)]: r.text for r in found.collect()}
    for x in loose:
        assert re.fullmatch(r"the old boat (call )?\[(contact|number)\] came home", clean[f"the old boat {x} came home"]), x
    for x in harmless:
        assert clean[f"the old boat {x} came home"] == f"the old boat {x} came home"


def test_boosted_trees_learn_and_are_calibrated():
    rng = np.random.default_rng(2)
    x = rng.random((2000, 4))
    y = ((x[:, 0] > 0.5) != (x[:, 2] > 0.3)).astype(float)
    score = BoostedTrees().fit(x[:1500], y[:1500]).score(x[1500:])
    assert ((score > 0.5) == y[1500:]).mean() > 0.97
    limit = threshold_for(score, y[1500:], 0.99)
    assert y[1500:][score >= limit].mean() >= 0.99


def test_gradients_of_the_recurrent_network():
    params = {k: v.astype(float) for k, v in recurrent.new_params(1).items()}
    words = recurrent.Words([b"You are a clown today", b"nice day", b"", b"a b c d " * 12])
    first, end, _ = words.windows()
    label = np.arange(len(first)) % 2.0
    _, found = recurrent.gradients(params, words, first, end, label)
    for name, value in params.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), value.shape)
        loss = []
        for step in (1e-4, -1e-4):
            moved = params | {name: value.copy()}
            moved[name][at] += step
            loss.append(recurrent.gradients(moved, words, first, end, label)[0])
        assert (loss[0] - loss[1]) / 2e-4 == pytest.approx(found[name][at], rel=1e-3)


def test_toxicity_is_learnt_and_held_out_accuracy(spark):
    rng = random.Random(4)
    data = [(i, f"{prose(i, rng.randrange(5, 90))} {rng.choice(['clownish', 'scumbag']) if i % 3 == 0 else ''} {prose(-i, 20)}") for i in range(400)]
    docs = spark.createDataFrame([*data, (400, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([*((i, int(i % 3 == 0)) for i, _ in data), (5, None), (None, 1)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).where(toxicity.held_out(F.col("doc_id"))).collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 3 == 0 and r.doc_id < 400) for r in scored]) > 0.95
    assert all(0 <= r.toxicity <= 1 for r in scored)
    untrained, short = recurrent.train([], np.empty(0)), toxicity.train_toxicity(docs, labels, longest=9)
    assert all(np.array_equal(untrained[k], short[k]) for k in untrained)


def test_token_ids_by_word_equal_whole_texts(tokenizer, texts):
    encoder = Encoder(tokenizer, remembered=50)
    odd = ["<|endoftext|> A<|endoftext|>b", "İstanbul ΣΑΣ. ﬁ ǅ Straße ÉCOLE. c\x1cd 12 3a 你好。 ́x. ok?! it's. IT'S", "\x85 x", "heat*** Ärger$$$ (so)!? 'tis' x_ a1% don't' ***"]
    for text in [*odd, *(t or "" for _, t in texts)]:
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_in_use_are_encoded_once(tokenizer):
    """However many new words pass by, a word that keeps coming up stays remembered."""
    encoder, seen = Encoder(tokenizer, remembered=20), []
    whole = encoder._whole
    encoder._whole = lambda word: seen.append(word) or whole(word)
    for i in range(100):
        encoder.encode(f"often7 {i}x".encode())
    assert len(seen) == 101
    encoder.encode(b"heat*** cold***")
    assert seen[101:] == ["***"]


def test_packing_covers_each_token_once(docs, texts, tokenizer):
    encoder, pieces = Encoder(tokenizer), packing.pack_documents(docs, tokenizer, group_bytes=50_000).collect()
    held: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == held.get(p.sequence_id, 0)
        held[p.sequence_id] = p.offset + p.length
    assert all(n == 2048 or n & (n - 1) == 0 for n in held.values()) and max(held.values()) <= 2048
    ids = {i: encoder.encode((t or "").encode()) + b"\1\0\0\0" for i, t in texts if i is not None}
    assert sum(p.length for p in pieces) == sum(len(encoder.encode((t or "").encode())) // 4 + 1 for _, t in texts)
    assert all(zlib.crc32(ids[p.doc_id][4 * p.start : 4 * (p.start + p.length)]) == p.ids_crc32 for p in pieces if p.doc_id is not None)


def test_token_files_give_documents_back(spark, docs, texts, tokenizer, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/files", tokenizer, file_bytes=60_000)
    encoder, read = Encoder(tokenizer), token_files.read_token_files(spark, f"{tmp_path}/files")
    plain = sorted(((i is not None, i or 0, (t or "").encode()) for i, t in texts))
    found = sorted(read.collect(), key=lambda r: (r.file, r.place))
    assert [r.ids for r in found] == [np.frombuffer(encoder.encode(t), "<u4").tolist() + [2] for _, _, t in plain]
    starts = [r.start for r in token_files.token_offsets(read).orderBy("file", "place").collect()]
    assert starts == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert {r.doc_id for r in token_files.read_token_files(spark, f"{tmp_path}/files", doc_ids=[5, 34]).collect()} == {5, 34}


def test_damaged_token_frames_are_noticed(spark, docs, tokenizer, tmp_path):
    token_files.write_token_files(docs.where("doc_id = 5"), f"{tmp_path}/files", tokenizer)
    content = next((tmp_path / "files").glob("part-*")).read_bytes()
    entry = token_files.seek_table(content)[0]
    damaged = bytearray(content)
    damaged[int(entry["size"]) - 2] ^= 1
    with pytest.raises(Exception):
        token_files.read_ids(bytes(damaged), entry)


def test_quality_counts_and_thresholds(spark, docs, texts):
    found = {r.doc_id: r for r in quality.filter_quality(docs).collect() if r.doc_id is not None}
    for i, text in texts:
        if i is None:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 3000 else set()
        assert (found[i].n_words, found[i].word_chars) == (len(words), sum(map(len, words)))
        if len(words) < 3000:
            assert found[i].n_repeat_words == len(repeated)
            assert found[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    odd = [(i, prose(i, 80) if i else " ".join(w + "#" * 9 for w in prose(0, 80).split()), "en", "s") for i in range(300)]
    kept = {r.doc_id: r.kept for r in quality.filter_quality(spark.createDataFrame(odd, "doc_id bigint, text string, lang string, source string")).collect()}
    assert not kept.pop(0) and all(kept.values())


def test_quality_limits_follow_each_group(spark):
    """Symbols are usual in one source and rare in the other; one text of each has a tenth."""
    marked = lambda i, every: " ".join(w + "#" * (k % every == 0) for k, w in enumerate(prose(i, 90).split()))
    rows = [(i, marked(i, 2 + i % 3), "en", "code") for i in range(400)] + [(i, marked(i, 80), "en", "news") for i in range(400, 800)]
    rows += [(900, marked(1, 2), "en", "code"), (901, marked(2, 2), "en", "news"), (902, marked(2, 2), "en", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality.filter_quality(docs).collect()}
    assert kept[900] and not kept[901] and all(kept[i] for i in range(800))
    limits = {r.source: r.symbol_share_bounds.high for r in quality.thresholds(quality.measure_documents(docs)).collect()}
    assert limits["news"] < limits[None] < 2 * limits["code"]
    assert quality.filter_quality(docs.limit(0)).count() == 0


def test_personal_data_without_examples(spark):
    """An empty table, and texts without a digit."""
    for rows in ([], [(1, "no number here"), (2, None), (3, "mail to a@b.example")]):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        trained = personal_data.train_redaction(docs)
        assert personal_data.find_personal_data(docs, *trained).count() == personal_data.redact_documents(docs, *trained).count() == len(rows)
    assert len(list(personal_data.examples("2024-01-05, " * 20_000, random.Random(1)))) == 20_000


def test_redaction_learns_from_all_texts(spark):
    """Each distinct text teaches once, with all its finds; the addresses are made up for the test."""
    text = "on 2024-01-05 write to " + ", ".join(f"jo{i}@mail.example.com" for i in range(5))
    docs = spark.range(600).selectExpr("id as doc_id", f"concat('{text} ', id div 2) as text")
    rows = personal_data.training_examples(docs)
    assert rows.count() == rows.select("text_hash").distinct().count() == 300
    assert rows.where("length(personal) > 5 * 12 and length(features) = 24 * length(personal)").count() == 300


def test_shards_move_only_to_the_new_one(spark):
    many = spark.range(20_000).selectExpr("if(id = 7, null, id) as doc_id", "cast(id as string) as text")
    found = sharding.shard_documents(many, shards=5).collect()
    slots: dict[int, list[int]] = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == [*range(len(s))] and abs(len(s) - 4000) < 400 for s in slots.values()) and len(slots) == 5
    assert abs(sum(r.grown_shard == 5 for r in found) - 20_000 / 6) < 400
