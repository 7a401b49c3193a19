"""Operators against plain Python over rows that the tests make up."""

import base64
import hashlib
import json
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import corpus
import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cobuy.llm import phrase_index, quality_rules, repeated_lines, source_mix, token_counts, token_files, web_archive

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    return corpus.rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, corpus.SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], corpus.SCHEMA)


def as_key(row):
    return tuple((x is None, x) for x in row)


def test_archive_round_trip(spark, rows):
    pages = [(r[0], f"http://site/{i}\r\nX: y", r[1]) for i, r in enumerate(rows)]
    path = tempfile.mkdtemp(prefix="cobuy-case-") + "/archive"
    web_archive.write_archive(web_archive.page_captures(spark.createDataFrame(pages, "page_id long, url string, html string")), path)
    got = web_archive.read_archive(spark, path).collect()
    first = {}
    for p, _, html in sorted(pages, key=lambda x: (x[0] is None, x[0] or 0)):
        first.setdefault(html or "", p)
    assert len(got) == len(pages)
    assert Counter((r.page_id, bytes(r.payload)) for r in got) == Counter((p, (h or "").encode()) for p, _, h in pages)
    for r in got:
        assert r.payload_digest == base64.b32encode(hashlib.sha1(r.payload).digest()).decode()
        assert r.payload_bytes == len(r.payload)
        assert r.refers_to == (first[r.payload.decode()] if r.record_type == "revisit" else None)
        assert "\r\nX: y" not in r.header
    assert sum(r.record_type == "response" for r in got) == len(first) == spark.read.parquet(f"{path}/payloads").count()
    web_archive.export_warc(web_archive.read_archive(spark, path), path + "-warc")
    assert sum(x.value.count("WARC/1.1") for x in spark.read.text(path + "-warc").collect()) == len(pages)


def test_damaged_payload_is_reported(spark):
    path = tempfile.mkdtemp(prefix="cobuy-case-") + "/archive"
    captures = spark.createDataFrame([(1, "u", bytearray(b"abc"))], "page_id long, url string, payload binary")
    web_archive.write_archive(captures, path)
    spark.read.parquet(f"{path}/payloads").selectExpr("digest", "CAST('abd' AS BINARY) AS payload").write.parquet(f"{path}-2/payloads")
    spark.read.parquet(f"{path}/headers").write.parquet(f"{path}-2/headers")
    with pytest.raises(Exception, match="does not match its digest"):
        web_archive.read_archive(spark, f"{path}-2").collect()


def test_repeated_lines(docs, rows):
    seen, want = set(), {}
    for doc_id, text in sorted({(r[0] is not None, r[0] or 0, r[1]) for r in rows if r[1] is not None} and {(r[0], r[1]) for r in rows if r[1] is not None},
                               key=lambda x: (x[0] is not None, x[0] or 0)):
        lines = text.split("\n")
        gone = set()
        for i in range(max(len(lines) - 2, 1 if text.strip() else 0)):
            w = tuple(lines[i : i + 3])
            if w in seen:
                gone.update(range(i, i + len(w)))
            seen.add(w)
        want[doc_id, text] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    got = repeated_lines.remove_repeated_lines(docs).collect()
    expect = Counter((r[0], *(want[r[0], r[1]] if r[1] is not None else (None, 0))) for r in rows)
    assert Counter((r.doc_id, r.text, r.n_removed_lines) for r in got) == expect


def test_copies_of_texts_under_three_lines_are_removed(spark):
    texts = ["one long line", "one long line", "two\nlines", "two\nlines", " ", " ", "", "", "two\nlines\nand more", None]
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    changed = {1: ("", 1, 1), 3: ("", 2, 2)}
    want = {i: changed.get(i, (t, 0 if t is None else t.count("\n") + 1, 0)) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in got} == want


def test_long_texts_lose_their_repeated_passages(spark):
    first = [f"line {i}" for i in range(30_000)]
    second = [line + " changed" if i % 10 == 0 else line for i, line in enumerate(first)]
    docs = spark.createDataFrame([(1, "\n".join(first)), (2, "\n".join(second))], "doc_id long, text string")
    got = {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert got == {1: "\n".join(first), 2: "\n".join(second[::10])}


def plain_measures(text):
    words = WORD.findall(text or "")
    phrases = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    hit = {i + k for i in range(len(words) - 7) if phrases[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)


def test_quality_measures_policies_and_ablations(docs, rows):
    ledger = quality_rules.measure(docs).cache()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect())
    assert got == Counter((r[0], *plain_measures(r[1])) for r in rows)
    base = {(r.doc_id, r.ok) for r in ledger.select("doc_id", quality_rules.passes("base").alias("ok")).collect()}
    assert base == {(r[0], not (m[0] < 20 or 100 * m[4] > 30 * m[0])) for r in rows for m in [plain_measures(r[1])]}
    kept = ledger.where(quality_rules.passes("v1")).count()
    for r in quality_rules.ablations(ledger, "v1").collect():
        mask = quality_rules.policy_mask("v1") & ~(1 << list(quality_rules.RULES).index(r.rule))
        assert ledger.where(f"(fail_bits & {mask}) = 0").count() - kept == r.n_only


def test_token_counts_equal_whole_text_encoding(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, path).collect())
    assert got == Counter((r[0], len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in rows)
    for text in [t for t in corpus.texts(2) if t]:
        assert token_counts.count_in_chunks(model, text, chunk=37, overlap=3) == len(model.encode(text)), text[:80]


def test_token_files_round_trip(docs, rows):
    tok = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = [], 0
    for doc_id, text in sorted([(r[0], r[1]) for r in rows], key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tok.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.encode_documents(docs).collect()), key=as_key) == sorted(want, key=as_key)


RULES = {
    "as they are": {},
    "a space before each text": {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": True, "trim_offsets": True, "use_regex": True}},
    "no cuts": {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}},
    "lower case": {"normalizer": {"type": "Lowercase"}},
    "limited length": {"truncation": {"direction": "Right", "max_length": 2, "strategy": "LongestFirst", "stride": 0}},
}


@pytest.mark.parametrize("rules", sorted(RULES))
def test_encoder_gives_the_ids_of_any_tokenizer(scratch_dir, rules):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        changed = json.load(file) | RULES[rules]
    path = f"{scratch_dir}/tokenizer.json"
    with open(path, "w", encoding="utf-8") as file:
        json.dump(changed, file)
    whole, by_word = Tokenizer.from_file(path), token_files.Encoder(path)
    whole.no_truncation()
    for text in [*corpus.texts(5), "It's Ann's new-year's CAFÉ, isn't it? 北京 ½x2 a\u0301b"]:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(by_word.encode(text), "<u4").tolist() == ids, text[:80]


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packing_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack(packed, bits, 1001) == ids).all()
    assert (token_files.unpack(packed, bits, 77, 501) == ids[501:578]).all()


def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination(spark, docs, rows):
    long = [r[1] for r in rows if r[1] and len(r[1]) > 300]
    items = [(1, long[0][50:290].upper()), (2, long[3][:200]), (10, "the a1"), (11, None), (12, "..."), (13, "word " * 20), (14, long[5][:90] + " absent"), (2, long[3][:200])]
    want = set()
    windows = {(i, tuple(w[k : k + 13])) for i, t in items if (w := item_words(t)) for k in range(max(1, len(w) - 12))}
    for doc_id, text, *_ in rows:
        words, hit, found = item_words(text), set(), set()
        for i, w in windows:
            for k in range(len(words) - len(w) + 1):
                if tuple(words[k : k + len(w)]) == w:
                    hit.update(range(k, k + len(w)))
                    found.add(str(i))
        want.add((doc_id, len(words), len(hit), ",".join(sorted(found)), bool(hit) and 20 * len(hit) >= len(words)))
    got = phrase_index.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.n_words, r.n_hit, ",".join(r.item_ids), r.contaminated) for r in got.collect()} == want


def test_near_copies_are_found_wherever_words_changed(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(str(i), rng.choices(vocabulary, k=n)) for i, n in enumerate([13, 16, 20, 11, 5])]
    items[0][1][4] = "absent"
    texts = [rng.choices(vocabulary, k=n) for n in (0, 5, 12, 13, 90, 200)]
    for _, words in items:
        for k in range(len(words)):  # made-up near copies: each lacks another word, and some are out of order
            copy = [*words[:k], "changed", *words[k + 1 :]]
            texts.append(rng.choices(vocabulary, k=k % 4 * 5) + (copy[::-1] if k % 3 else copy))
    want = {}
    for doc_id, words in enumerate(texts):
        for item_id, item in items:
            windows = [set(item[k : k + 13]) for k in range(max(1, len(item) - 12))]
            for start in range(max(1, len(words) - 12)):
                if (n := max(len(w & set(words[start : start + 13])) for w in windows)) >= 9:
                    want[doc_id, item_id, start] = n
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = phrase_index.near_matches(docs, spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id string, text string"), 9)
    assert {(r.key_id, r.item_id, r.start): r.n_shared for r in found.collect()} == want
    assert {item for _, item, _ in want} == {"0", "1", "2", "3"}


def test_mix_meets_its_targets(spark, rows):
    many = [(i, (rows[i % 60][1] or "")[: 40 + i % 200], "en", f"s{min(i % 13, 5)}", 0) for i in range(3000)] + [(None, None, None, None, None)] * 2
    many += [(9000 + i, "one two three", None, None, 1) for i in range(30)]
    df = spark.createDataFrame(many, corpus.SCHEMA)
    plan, mix = source_mix.plan_mix(df)
    per_doc = plan.collect()
    assert len(per_doc) == len(many)
    size, taken = defaultdict(int), defaultdict(int)
    for r in per_doc:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 3
    names, total = sorted(size), sum(size.values())
    weight, capped = {s: i % 3 + 1 for i, s in enumerate(names)}, set()
    while True:
        unit = (total - sum(3 * size[s] for s in capped)) / sum(weight[s] for s in names if s not in capped)
        if not (over := {s for s in names if s not in capped and unit * weight[s] > 3 * size[s]}):
            break
        capped |= over
    for r in per_doc:
        assert r.target == pytest.approx(3 * size[r.source] if r.source in capped else unit * weight[r.source])
    for s in names:
        assert abs(taken[s] - (3 * size[s] if s in capped else unit * weight[s])) <= 60
    shards = Counter(r.shard for r in mix.collect())
    assert len(shards) == 16
    assert source_mix.mixed_documents(df).count() == sum(r.copies for r in per_doc)


def test_many_small_sources_are_dealt_from_counts(spark):
    rows = [(f"host{i}", b, 1) for i in range(3000) for b in range(1 + i % 3)] + [("large", b, p) for b in range(800) for p in (1, 2)]
    path = tempfile.mkdtemp(prefix="cobuy-case-") + "/tree"
    dealt = source_mix.split_quotas(spark.createDataFrame(rows, "source string, block long, pass int"), path).collect()
    assert sorted((r.source, r.block, r["pass"]) for r in dealt) == sorted(rows)
    sizes = [len(rows)]
    for level in range(5):
        counts = spark.read.parquet(f"{path}/{level}").collect()
        assert len(counts) == len({(r.source, r.shard) for r in counts})
        total = Counter()
        for r in counts:
            total[r.shard] += r.n
        assert [total[k] for k in range(2**level)] == sizes
        sizes = [half for n in sizes for half in (n // 2, n - n // 2)]
    assert Counter((r.source, r.shard) for r in dealt) == Counter({(r.source, r.shard): r.n for r in counts})
    assert all(50 < n < 150 for (source, _), n in Counter((r.source, r.shard) for r in dealt).items() if source == "large")


def test_empty_tables(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        repeated_lines.remove_repeated_lines(empty), quality_rules.measure(empty), token_counts.token_counts(empty, path),
        token_files.encode_documents(empty), phrase_index.contamination(empty, items), source_mix.mixed_documents(empty),
    ]
    assert [r.count() for r in results] == [0] * 6
