"""Corpus operators against brute force over small made-up documents."""

import hashlib
import os
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import fingerprints, near_dedup, packing, quality, recompression, repeats, suffix_dedup, tokens, topk, url_filter
from salesmart.llm.bpe import vocabulary
from salesmart.llm.queries import ADDRESS_RULES, tokenizer

SPACE = re.compile("[^\x20\x09-\x0d]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, version string, row int"


def sentence(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 400, n))


@pytest.fixture(scope="module")
def texts():
    shared, long = sentence(1, 40), sentence(2, 6000)
    return {
        1: f"{sentence(3, 30)} {shared} {sentence(4, 30)}",
        2: f"é{shared}é {sentence(5, 10)}",
        3: None,
        4: "",
        5: " \n\t ",
        6: "one",
        7: long,
        8: long[:-9] + " changed",
        9: "ab " * 300,
        10: "-" * 500,
        11: f"{shared} {shared}",
        12: sentence(6, 90),
        13: sentence(6, 90),
        14: sentence(6, 90).upper(),
        15: "One <|endoftext|> ΟΔΟΣ don't 123    x\u0000y 世界 👩‍👧",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, x, None, None, len(x or ""), "v", 1) for i, x in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def removed(units, length):
    """Per document, which units are covered by a window that also starts earlier."""
    seen, out = set(), {}
    for i in sorted(units):
        out[i] = [False] * len(units[i])
        for at in range(len(units[i]) - length + 1):
            window = tuple(units[i][at : at + length])
            if window in seen:
                out[i][at : at + length] = [True] * length
            seen.add(window)
    return out


def test_repeated_strings(docs, texts):
    units = {i: (x or "").encode() for i, x in texts.items()}
    cut = removed(units, 100)
    for row in suffix_dedup.repeated_string_report(docs).collect():
        gone = cut[row.doc_id]
        kept = bytes(x for x, y in zip(units[row.doc_id], gone, strict=True) if not y)
        runs = sum(y and not before for y, before in zip(gone, [False, *gone], strict=False))
        assert row[1:] == (len(gone), sum(gone), runs, hashlib.sha256(kept).hexdigest())


def test_cut_texts_keep_whole_characters_and_columns(docs):
    out = suffix_dedup.cut_repeated_strings(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert out.where("n_chars != length(text)").count() == 0


def test_maximal_repeats_have_all_occurrences():
    text = b"xabcdyabcdzabcq"
    data = np.frombuffer(text, np.uint8)
    at = np.arange(len(text))
    order, common = suffix_dedup.suffix_array(data, at, np.full(len(text), len(text)))
    left = np.where(order > 0, data[order - 1].astype(int), -1)
    found = {text[order[a] : order[a] + n]: sorted(order[a : b + 1].tolist()) for n, a, b in suffix_dedup.maximal_repeats(common, left, 3)}
    assert found == {b"abcd": [1, 6], b"abc": [1, 6, 11]}


def test_repeated_words(docs, texts):
    units = {i: SPACE.findall(x or "") for i, x in texts.items()}
    cut = removed(units, 20)
    for row in recompression.repeated_word_report(docs).collect():
        gone = cut[row.doc_id]
        kept = " ".join(x for x, y in zip(units[row.doc_id], gone, strict=True) if not y)
        assert row[1:] == (len(gone), sum(gone), hashlib.sha256(kept.encode()).hexdigest())


@pytest.mark.parametrize(
    ("runs", "slices", "settle", "length"),
    [(suffix_dedup.anchored_runs, suffix_dedup.byte_slices, suffix_dedup.settle_bytes, 100), (recompression.symbol_runs, recompression.word_slices, recompression.settle_words, 20)],
)
def test_common_phrase_in_different_surroundings_is_spread(spark, runs, slices, settle, length):
    phrase = " ".join(f"p{x:04}" for x in range(15))
    texts = {i: f"{sentence(2 * i, 25)} {phrase} {sentence(2 * i + 1, 25)}" for i in range(6000)}
    texts |= {i: texts[i - 100] for i in range(5900, 5950)} | {i: "x " + texts[i - 200][60:] for i in range(5950, 6000)}

    def bounded(data, bounds, doc, start):
        assert len(doc) < 4000
        return settle(length, data, bounds, doc, start)

    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3)
    found = repeats.repeats(docs, partial(runs, length), slices, bounded).select("row.doc_id", "items", "more")
    units = {i: x.encode() if length == 100 else x.split() for i, x in texts.items()}
    cut = removed(units, length)
    for row in found.collect():
        gone = [False] * len(units[row.doc_id])
        for span in [*(x for x in row["items"] or [] if x.grp is None), *(row.more or [])]:
            gone[span.start : span.stop] = [True] * (span.stop - span.start)
        assert gone == cut[row.doc_id]


def test_near_groups(docs, texts):
    rows = {x.doc_id: x for x in near_dedup.near_groups(docs, 4, 80).collect()}
    same = {8: 7, 13: 12, 14: 12}
    assert {i: x.component_id for i, x in rows.items()} == {i: same.get(i, i) for i in texts}
    assert [rows[i].n_shingles for i in (3, 4, 5, 6)] == [0, 0, 0, 1]
    assert {x.doc_id for x in near_dedup.drop_near_copies(docs).collect()} == {*texts} - {*same}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_round_trip(docs, texts, name):
    library = Tokenizer.from_str(tokenizer(name))
    for row in tokens.round_trip_report(docs, tokenizer(name)).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_token_counts_and_packing(docs, texts):
    source = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(source)
    ids = {i: [*library.encode(x or "", add_special_tokens=False).ids, 0] for i, x in texts.items()}
    assert {x.doc_id: x.n_tokens for x in tokens.token_counts(docs, source).collect()} == {i: len(x) - 1 for i, x in ids.items()}
    pieces, used = {}, {}
    for row in packing.pack(docs, source).collect():
        part = ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        pieces.setdefault(row.doc_id, []).append((row.piece, row.start, row.length))
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert {i: sum(n for _, _, n in x) for i, x in pieces.items()} == {i: len(x) for i, x in ids.items()}
    assert all(n == 2048 for x in pieces.values() for _, _, n in sorted(x)[1:])
    for places in used.values():
        assert [a for a, _ in sorted(places)] == [0, *np.cumsum([n for _, n in sorted(places)])[:-1]]
        assert sum(n for _, n in places) <= 2048


def test_configurations_hold_every_piece():
    counts = Counter(np.random.default_rng(3).integers(1, 2049, 5000).tolist())
    plan = packing.configurations(counts, 2048)
    held = Counter()
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern.items()) <= 2048
        held.update({size: n * times for size, n in pattern.items()})
    assert held == counts
    assert sum(times for _, times in plan) < 1.05 * sum(size * n for size, n in counts.items()) / 2048


def test_plans_are_never_larger_than_best_fit():
    for n in (50, 1000, 10_000):
        counts = Counter(np.random.default_rng(n).integers(300, 1500, n).tolist())
        left = np.zeros(2049, np.int64)
        left[[*counts]] = [*counts.values()]
        assert packing.sequences(packing.configurations(counts, 2048)) <= packing.sequences(packing.best_fit(left))


def test_very_long_words_are_merged_as_in_the_library():
    texts = ["".join(np.random.default_rng(1).choice([*"abcdeinth"], 50_000)), "a" * 5001, "the" * 3000 + " x"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        own, library = vocabulary(tokenizer(name)), Tokenizer.from_str(tokenizer(name))
        ids, bounds = own.encode(texts)
        for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("times", [1, 1000])
def test_few_lengths_that_fill_no_sequence_are_packed_well(times):
    counts = {1030: 6 * times, 530: 6 * times, 520: 6 * times, 490: 12 * times}
    plan = packing.configurations(counts, 2048)
    held = Counter()
    for pattern, n in plan:
        assert sum(size * k for size, k in pattern.items()) <= 2048
        held.update({size: k * n for size, k in pattern.items()})
    assert held == counts
    assert sum(n for _, n in plan) == 9 * times


def test_top_scores(spark):
    values = np.random.default_rng(1).integers(-3, 4, (300, 4)) / 8
    rows = [(i, x.tolist()) for i, x in enumerate(values)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (None, [9.0] * 4)]
    found = topk.top_scores(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4), lambda x: x % 50 == 0)
    whole = np.floor(256 * values).astype(int)
    expected = set()
    for i in range(0, 300, 50):
        best = sorted((-int(whole[i] @ x), j) for j, x in enumerate(whole) if j != i)[:5]
        expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert {tuple(x) for x in found.collect()} == expected


def test_address_rules(spark):
    urls = ["http://WWW.Example.com/en/a?b", "https://x.example.com/en/", "ftp://com/", "http://badexample.com", "x", None, "http://a.net/fr/1#/es/", "http://spam-farm.org/", "http://a\nb.net/fr/"]
    rules = [url_filter.Rule(*x) for x in (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/fr/"))]
    rows = url_filter.judge_addresses(spark.createDataFrame(enumerate(urls), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(x.rule, x.verdict) for x in rows] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), (None, "allow"),
        (None, "allow"), (None, "allow"), ("net/fr/", "block"), (None, "block"), ("net/fr/", "block"),
    ]
    assert (rows[0].host, rows[0].path) == ("www.example.com", "/en/a")


def test_addresses_equal_a_check_of_every_rule(spark):
    # Addresses made up for the test.
    hosts = ["Casino.example.org", "my-casino-7.net", "casinoroyale.org", "free-music-download.com", "free.download.com", "x.org", "www.bets.com", "a.example.com", "ads-x.org", "loads.org"]
    urls = [f"http://{host}{path}" for host in hosts for path in ("", "/", "/en/a", "/es/casino", "?q=://porn.org/")] + [None, "casino.org", "://"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string").repartition(3)
    rules = ADDRESS_RULES
    found = {x.page_id: x for x in url_filter.judge_addresses(pages, rules).collect()}
    for i, url in enumerate(urls):
        host, path = url_filter.parts(url)
        fitting = [x for x in rules if f".{host}".endswith(f".{x.host}") and path.startswith(x.path)]
        rule = max(fitting, key=lambda x: len(x.text), default=None)
        junk = any(x in host for x in ("casino.", "-casino-", "free-music-download", "bets", "ads-"))
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule and rule.text)
        assert found[i].verdict == (rule.verdict if rule else "block" if junk else "allow")
    assert found[5].category == "gambling" and found[25].category is None


def test_fingerprints_estimate_generalised_jaccard(spark):
    one, two = sentence(8, 900), sentence(9, 900)
    rows = [(1, one, one[: len(one) // 2] + two), (2, None, " "), (3, one, one), (4, one, None)]
    found = fingerprints.compare_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, other string"), ["other"]).orderBy("doc_id").collect()
    assert abs(found[0].near_other - 450 / 1800) < 0.2
    assert [x.near_other for x in found[1:]] == [1, 1, 0]
    assert found[0].fingerprint == found[2].fingerprint


def test_quality_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{x}.parquet") for x in ("documents", "labels"))
    rows = quality.quality_report(docs, labels).join(labels, "doc_id").where("held_out").collect()
    good = [x.score for x in rows if x.quality == 1]
    bad = [x.score for x in rows if x.quality == 0]
    assert np.mean([a > b for a in good for b in bad]) > 0.9
    assert np.mean([x >= 0.3 for x in good]) > 0.95


def test_empty_tables(docs):
    none = docs.where("false")
    source = tokenizer("byte_bpe_50k.json")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    results = [
        suffix_dedup.repeated_string_report(none), recompression.repeated_word_report(none), near_dedup.near_groups(none),
        tokens.token_counts(none, source), packing.pack(none, source), fingerprints.compare_fingerprints(none), quality.quality_report(none, labels),
    ]
    assert [x.count() for x in results] == [0] * len(results)
    assert quality.keep_good(docs, labels).columns == docs.columns
