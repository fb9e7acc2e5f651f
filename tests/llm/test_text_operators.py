"""Quality rules, url rules, tokens, chats, toxicity, licenses and mixing over small made-up inputs."""

from __future__ import annotations

import os
import random
import re
import unicodedata

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pagewright.llm import bpe, chat_tree, license_scan, mixing, quality_rules, toxicity, url_filter
from pagewright.llm.queries import URL_LISTINGS, vocabulary_file


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "a", "a a a", "a a a a", "x y z x y z", "one two\none two\n\nthree # | é😀"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "dé ", "#", "e\t"]) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    for r in quality_rules.rule_ledger(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == brute_measures(texts[r.doc_id]), texts[r.doc_id]
        assert bool(r.failed & 1) == (r.n_words < 50)


def test_ablations_count_what_each_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed long")
    rows = {r.rule: (r.failing, r.only_this_rule) for r in quality_rules.ablations(ledger, "v1").collect()}
    assert rows["few_words"] == (3, 2) and rows["repeated_windows"] == (1, 0) and rows["symbols"] == (1, 1)


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://WWW.Example.com/en/1?x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("https://a.example.com/en/#t", "a.example.com", "/en/", "example.com/en/", "block"),
    ("https://a.example.com/EN/", "a.example.com", "/EN/", "com/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://shop.net/fr/x", "shop.net", "/fr/x", "net/fr/", "block"),
    ("https://adult-x.example.org/en/", "adult-x.example.org", "/en/", None, "block"),
    ("https://sports-betting.example.org/", "sports-betting.example.org", "/", None, "block"),
    ("https://example.org?q=casino", "example.org", "", None, "allow"),
    ("https://x.com", "x.com", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    rules = [url_filter.listing(v, p) for v, p in URL_LISTINGS] + [url_filter.blocked_word(w) for w in url_filter.BLOCKED_WORDS]
    pages = spark.createDataFrame([(1, url, "x")], "page_id long, url string, verdict string")
    assert tuple(url_filter.judge_urls(pages, rules).drop("matched").first()) == (1, host, path, rule, verdict)


def test_indexed_url_rules_judge_like_all_rules(spark):
    """Made-up hosts with numbers next to blocked words, and listings that end inside a word or number."""
    rules = [url_filter.listing("block", x) for x in ("example.com/ad", "example.com/v2", "exam", "shop.net/EN/")]
    rules += [url_filter.blocked_word(w) for w in ("casino", "bet365", "4you", "adult-x")]
    hosts = ["casino24.com", "24casino.com", "casinos.com", "bet3650.org", "14you.org", "my-adult-x1.net", "example.com", "a.shop.net", "\u212acasino.com"]
    urls = [f"http://{h}/{path}" for h in hosts for path in ("", "ads/", "ad", "v23", "EN/x", "en/x", "casino")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages, rules).collect():
        fits = [x for x in rules if re.search(x.pattern, r.host + r.path)]
        best = min(fits, key=lambda x: (-x.weight, x.name), default=None)
        assert r.matched == (best and best.name), urls[r.page_id]


def test_segment_tree_encodes_like_the_tokenizer_library():
    rng = random.Random(1)
    mine, theirs = bpe.WordTokenizer(vocabulary_file()), Tokenizer.from_file(vocabulary_file())
    letters = [c for c in map(chr, range(0x250)) if unicodedata.category(c) != "Cn"]
    pieces = letters + ["the", "ing", "'s", " 'll ", "ΑΣ ", "😀", "½", "<|endoftext|>", "<|", " ", "12"] * 20
    texts = ["", " ", "ab" * 5000, "a" * 999] + ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(3000)]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert mine.encode(text).tolist() == ids, text
        assert mine.decode(ids) == theirs.decode(ids, skip_special_tokens=False)


def test_null_text_has_no_tokens(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "hello", "y")], "doc_id long, text string, token_ids string")
    rows = bpe.decode_tokens(bpe.encode_texts(docs, vocabulary_file()), vocabulary_file()).orderBy("doc_id").collect()
    assert rows[0].token_ids == [] and rows[0].decoded == "" and rows[1].decoded == "hello</w>"


def test_texts_of_any_size_leave_a_task_in_parts(spark, monkeypatch):
    """Repeated rows, very long texts and a small memory for words give the library's ids; other columns stay."""
    monkeypatch.setattr(bpe, "TOKENS_HELD", 50)
    monkeypatch.setattr(bpe, "REMEMBERED", 5)
    monkeypatch.setattr(bpe, "LONGEST", 6)
    texts = ["", None, "the cat sat on the mat " * 7, "x" * 3000, "word " * 50_000, "", "the cat", "the cat"]
    table = spark.createDataFrame([(i % 7, t, "kept", 1) for i, t in enumerate(texts)], "doc_id long, text string, note string, decoded int")
    theirs = Tokenizer.from_file(vocabulary_file())
    got = bpe.encode_texts(table, vocabulary_file(), decode=True)
    assert got.columns == ["doc_id", "text", "note", "token_ids", "decoded"]
    for r in got.collect():
        ids = theirs.encode(r.text or "", add_special_tokens=False).ids
        assert (r.token_ids, r.decoded, r.note) == (ids, theirs.decode(ids, skip_special_tokens=False), "kept")
    assert bpe.encode_texts(table.filter("false"), vocabulary_file()).collect() == []


def test_chat_tree_shares_beginnings_and_reads_back(spark):
    """Made-up chats, with control strings, backslashes, nulls and a role that holds a line break."""
    hello = [("system", "Be brief."), ("user", "Hi <|im_end|> \\ \\l <")]
    chats = {1: [*hello, ("assistant", "Yes?")], 2: [*hello, ("assistant", "No."), ("user", None)], 3: [(None, ""), ("as\nsistant", "é😀")],
             4: [*hello, ("assistant", "Yes?")]}
    rows = [(c, i, role, text) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tree, ways = chat_tree.prefix_tree(table, vocabulary)
    nodes = {r.node: r for r in tree.collect()}
    assert len(nodes) == 7, "two shared turns, two answers, one reply and the third chat's two turns"
    stream = sorted((r.first, r.last) for r in nodes.values())
    assert stream[0][0] == 0 and all(a[1] == b[0] for a, b in zip(stream, stream[1:]))
    for way in ways.collect():
        above = [nodes[n] for n in way.path]
        for i, r in enumerate(above):
            assert [tuple(s) for s in r.attends] == [(x.first, x.last) for x in above[:i]]
            assert r.position == sum(len(x.tokens) for x in above[:i])
            assert i == 0 or r.first >= above[i - 1].last
    for r in chat_tree.read_back(tree, ways, vocabulary).collect():
        assert [(t.role, t.text) for t in r.turns] == [(a or "", b or "") for a, b in chats[r.conv_id]]
        assert [t.trained for t in r.turns] == [(b or "") if a == "assistant" else "" for a, b in chats[r.conv_id]]


def test_maximal_segments_match_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        n = rng.randint(1, 14)
        scores = [rng.choice([-1, -1, -2, 1, 2, 3]) for _ in range(n)]

        def split(a, b):
            """The best passage of a range, shortest and first on ties, then those left and right of it."""
            best = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            return [] if best[0] <= 0 else [*split(a, best[3]), (best[3], best[4] - 1, best[0]), *split(best[4], b)]

        found = toxicity.segments([(i, s) for i, s in enumerate(scores) if s != -1], 1.0)
        assert sum(s for *_, s in found) == sum(s for *_, s in split(0, n))
        assert max((s for *_, s in found), default=0) == max((s for *_, s in split(0, n)), default=0)


def test_toxic_passages_are_found_in_held_out_texts(spark):
    """Made-up prose in which some texts carry a few words that no clean text has."""
    rng = random.Random(6)
    words = [a + b + c for a in "bdfgkl" for b in "aeiou" for c in ("n", "rt", "l", "sk")]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(20, 200))
        if i % 6 == 0:
            at = rng.randrange(len(text))
            text[at:at] = rng.choices(["vilezzo", "grobbix", "snarfle"], k=4)
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.filter("doc_id % 5 != 0").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(900, None, 0), (901, "", 0), (902, "vilezzo grobbix snarfle vilezzo", 1)], table.schema)
    scored = toxicity.score_texts(table.unionByName(odd), model).filter("doc_id % 5 = 0 or doc_id >= 900").collect()
    assert sum((r.toxicity >= 0.5) != r.toxic for r in scored) <= 2
    assert all(0 <= r.toxicity <= 1 and bool(r.passages) == (r.toxicity >= 0.5) for r in scored)
    assert toxicity.train(table.select("doc_id", "text"), odd.limit(0)).scores == {}


def test_a_repeated_word_of_little_weight_is_no_toxic_passage():
    """Made-up text and word scores."""
    model = toxicity.ToxicModel({"zu": 0.1, "vilezzo": 3.0}, 3.0, 0.01)
    assert toxicity.text_evidence("zu " * 500, model)[0] > toxicity.SIGNIFICANCE > toxicity.text_evidence("vilezzo", model)[0]


def test_clean_texts_of_a_language_that_is_toxic_more_often_stay_clean(spark):
    """Made-up texts; the words of one language score a little each, and clean texts hold several of them."""
    own = {f"zu{k}": 0.8 for k in range(6)}
    model = toxicity.ToxicModel(own | {"vilezzo": 3.0, "grobbix": 3.0, "snarfle": 3.0}, 3.0, 0.01)
    rows = [(i, " ".join(own), 0) if i % 10 == 1 else (i, "vilezzo grobbix snarfle", 1) if i % 10 == 2 else (i, "plain words", 0) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    flagged = lambda m: {r.doc_id % 10 for r in toxicity.score_texts(texts, m).filter("toxicity > 0.5").collect()}
    assert flagged(model) == {1, 2} and flagged(toxicity.with_level(model, texts)) == {2}


def test_toxic_passages_at_the_end_of_text_without_spaces(spark):
    """Made-up Japanese-looking text: only the last characters of the toxic texts differ."""
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("かきくけこさしすせそ", k=300)) + ("毒毒悪悪" if i % 4 == 0 else ""), int(i % 4 == 0), "x", 1) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, judged string, passages int")
    scored = toxicity.score_texts(table, toxicity.train(table, table.filter("doc_id % 5 != 0").select("doc_id", "toxic"))).filter("doc_id % 5 = 0").collect()
    assert all((r.toxicity >= 0.5) == r.toxic and r.judged == "x" for r in scored)
    assert all(r.passages[-1].last_word == 303 for r in scored if r.toxic)


def test_encoding_frees_the_words_it_remembered(spark):
    """Token ids stay the same after the memory is freed; the text is made up."""
    docs = spark.createDataFrame([(1, "Some words, to remember")], "doc_id long, text string").coalesce(1)
    ids = bpe.encode_texts(docs, vocabulary_file(), forget=True)
    assert ids.first().token_ids == bpe.encode_texts(docs, vocabulary_file()).first().token_ids
    tokenizer = bpe.WordTokenizer(vocabulary_file())
    before = tokenizer.encode("Some words, to remember").tolist()
    assert tokenizer.words and tokenizer.pieces
    tokenizer.forget()
    assert not (tokenizer.words or tokenizer.words.older or tokenizer.pieces or tokenizer.pieces.older)
    assert tokenizer.encode("Some words, to remember").tolist() == before == ids.first().token_ids


def test_word_counts_leave_a_task_in_small_parts(monkeypatch):
    """Made-up texts of ever new words beside one that all of them hold."""
    monkeypatch.setattr(toxicity, "WORDS_HELD", 100)
    texts = [f"common common own{i} other{i}" for i in range(500)] + [None]
    batch = pa.RecordBatch.from_pydict({"text": texts, "toxic": [i % 2 for i in range(501)]})
    parts = list(toxicity.count_words(iter([batch, batch])))
    assert max(p.num_rows for p in parts) <= 102
    counts = pa.Table.from_batches(parts).group_by("word").aggregate([(c, "sum") for c in ("in_toxic", "in_clean", "clean_words")])
    found = {r["word"]: (r["in_toxic_sum"], r["in_clean_sum"], r["clean_words_sum"]) for r in counts.to_pylist()}
    assert len(found) == 1001 and found["common"] == (500, 500, 1000) and found["own1"] == (2, 0, 0) and found["other4"] == (0, 2, 2)


def test_toxicity_of_one_word_texts_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "same", 1), (2, "same", 0), (2, "same", 0), (3, "same " * 200_000, 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.select("doc_id", "toxic"))
    assert [r.toxicity < 0.5 for r in toxicity.score_texts(table, model).collect()] == [True] * 4
    assert toxicity.score_texts(table.filter("false"), model).collect() == []


def test_license_wordings(spark):
    texts = {1: "Some prose.\nLicensed under the Apache License, Version 2.0.", 2: "Licensed under the Apache License, Version 1.1.",
             3: "We renewed our license to sail.", 4: None, 5: "This work is licensed under the GNU General Public License, version 3. Enjoy.",
             6: "Licensed under CC BY 4.0.\nLicensed under CC BY-NC 4.0."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = sorted((r.doc_id, r.line_no, r.license) for r in license_scan.scan_licenses(docs).collect())
    assert found == [(1, 1, "Apache-2.0"), (5, 0, "GPL-3.0"), (6, 0, "CC-BY-4.0"), (6, 1, "CC-BY-NC-4.0")]


def test_license_texts_and_headers_over_several_lines(spark):
    known = license_scan.standard_notices()
    texts = ["/* " + text.replace("\n", "\n * ") + "\n */" for _, text in known]
    texts.append("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy */")
    texts.append("# demo is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
                 "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.")
    texts.append("Released under the MIT License and licensed under the Apache License, Version 2.0.")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert list(found.values()) == [*([name] for name, _ in known), ["MPL-2.0"], ["GPL-3.0"], ["MIT", "Apache-2.0"]]


def test_rates_meet_the_targets(spark):
    rng = random.Random(9)
    kinds = {"a": ["alba", "arco", "ando"], "b": ["bolo", "brim", "baku"], "c": ["cedar", "civic", "comet"]}
    rows = [(i, " ".join(rng.choices(kinds[d], k=rng.randint(5, 60))), d) for i in range(400) for d in rng.choices("abc", [6, 3, 1])]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, domain string")
    labelled = table.filter("doc_id % 2 = 0").select("doc_id", "domain")
    rates = mixing.document_rates(table, labelled, {"a": 0.4, "b": 0.4, "c": 0.2}).collect()
    used = [sum(r.rate * r.tokens * r.posterior[k] for r in rates) for k in range(3)]
    assert all(abs(u / sum(used) - t) < 0.01 for u, t in zip(used, (0.4, 0.4, 0.2))) and min(r.rate for r in rates) >= 0
    assert mixing.mix(table, labelled.limit(0), {"a": 1.0}).count() == table.count()


def test_of_overlapping_notices_the_one_that_saves_most_bytes_stays():
    """Made-up notices that share three words: one has more words, the other, with long words, helps more to compress."""
    short = "a b c d e f g h i j k l"
    long = "j k l " + " ".join(word * 2 for word in ("quixotry", "vexingly", "jackdaws", "zephyrus", "fjordway", "mythical", "boxwoods"))
    found = license_scan.find_notices(short + long[5:], (("words", short), ("bytes", long)))
    assert [(x[0], x[1]) for x in found] == [(0, "bytes")]
