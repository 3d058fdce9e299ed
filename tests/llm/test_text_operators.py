"""Text operators on small rows made for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from soundstar.llm import byte_bpe, chat, credentials, decontaminate, licenses, queries, toxicity, warc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_benchmark_windows_equal_brute_force(spark):
    item = "What is the Größe of 3 red apples, and why do they fall down?"
    rows = [(1, f"Intro: {item} -- {item.upper().replace('GRÖSSE', 'Größe')}", 0), (2, "what is the", 0), (3, None, 0),
            (4, "Short one here, short  ONE!", 0), (5, "", 0), (1, "why do they fall", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items int")
    bench = spark.createDataFrame([(10, item), (11, "short one"), (12, "..."), (None, "what is"), (13, None), (10, item)],
                                  "item_id long, text string")
    windows = {}
    for i, text in [(10, item), (11, "short one")]:
        words = WORD.findall(text.lower())
        for k in range(max(1, len(words) - 9)):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(i)
    got = decontaminate.mark_benchmark_passages(docs, bench).collect()
    assert len(got) == len(rows)
    for row in got:
        words, hit, items = WORD.findall((row["text"] or "").lower()), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    items |= ids
        hits = row["hits"]
        assert (hits["n_words"], hits["n_hit"], set(hits["item_ids"])) == (len(words), len(hit), items)
        assert sum(len(WORD.findall(row["text"][a:b].lower())) for a, b in hits["spans"]) >= len(hit)
    assert decontaminate.mark_benchmark_passages(docs, bench.limit(0)).where("hits.n_hit > 0").count() == 0
    assert decontaminate.mark_benchmark_passages(docs.limit(0), bench).count() == 0
    with pytest.raises(ValueError, match="max_bytes"):
        decontaminate.mark_benchmark_passages(docs, bench, max_bytes=20)


def test_windows_of_any_length_equal_brute_force():
    draw = random.Random(3)
    for _ in range(500):
        words, window = [b"w%d" % k for k in range(draw.choice([2, 3, 70]))], draw.choice([1, 2, 3, 5, 10])
        items = [(k, b" ".join(draw.choices(words, k=draw.randint(0, 16)))) for k in range(draw.randint(0, 5))]
        doc = draw.choices([*words, b"other"], k=draw.randint(0, 30)) + (draw.choice(items)[1].split() if items else [])
        hit, found = set(), set()
        for item, text in items:
            text = text.split()
            for at in range(max(1, len(text) - window + 1) if text else 0):
                part = text[at:at + window]
                for k in range(len(doc) - len(part) + 1):
                    if doc[k:k + len(part)] == part:
                        hit.update(range(k, k + len(part)))
                        found.add(item)
        n, runs, got = decontaminate.Windows(items, window).scan(b" ".join(doc))
        assert (n, got) == (len(doc), sorted(found)) and {k for a, b in runs for k in range(a, b)} == hit


def test_a_large_benchmark_takes_one_scan(spark):
    items = spark.range(20_000).select(F.col("id").alias("item_id"), F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(25)), lambda k: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", k), F.lit(5000)))), " ").alias("text"))
    docs = items.where("item_id % 50 = 0").select("item_id", F.concat(F.lit("before "), "text", F.lit(" after")).alias("text"))
    assert items.agg(F.sum(F.length("text"))).first()[0] > 2_500_000
    marked = decontaminate.mark_benchmark_passages(docs, items)
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert marked.where("hits.n_hit = 25 and hits.item_ids = array(item_id)").count() == 400


def test_tokens_equal_the_library_on_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS)
    plain = byte_bpe.RankFile(path).encoder
    assert isinstance(plain, tiktoken.Encoding)
    texts = ["", None, "it's 12 o'clock\n\n  now", "naïve 日本語 🙂 <|endoftext|>", "a1b2 don't  stop\t" * 9000, "x" * 70_000]
    codec = byte_bpe.BytePairCodec(spark, path)
    got = (spark.createDataFrame(list(enumerate(texts)), "k int, text string")
           .select("k", codec.encode(F.col("text")).alias("ids")).select("k", "ids", codec.decode(F.col("ids")).alias("back")))
    for k, ids, back in got.collect():
        assert ids == plain.encode_ordinary(texts[k] or "") and bytes(back) == (texts[k] or "").encode()


def test_chat_turns_parse_back(spark):
    # Made up for the test: texts full of control strings.
    rows = [(1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 1, "user", r"a \[INST] \\</s> b\ "), (1, 3, "tool[/ROLE]", "[ROLE"),
            (None, 1, None, None), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (3, None, "assistant", "end\\")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parsed = chat.parse_conversations(chat.format_conversations(turns))
    assert sorted((r["role"], r["text"]) for r in parsed.collect()) == sorted((r or "", t or "") for _, _, r, t in rows)
    got = {r["conv_id"]: r for r in chat.conversation_digests(parsed).collect()}
    assert {k: r["n_turns"] for k, r in got.items()} == {1: 3, None: 1, 2: 2, 3: 1}
    expected = "".join(f"{r}\n{t}\n" for _, r, t in sorted((n, r, t) for c, n, r, t in rows if c == 1))
    assert got[1]["turns_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(rows[0][3].encode()).hexdigest() and got[1]["loss_chars"] == 21
    assert chat.conversation_digests(parsed.limit(0)).count() == 0


def test_archives_give_back_every_page(spark, tmp_root):
    big, twin = "é\r\n\r\nWARC/1.1\r\n" * 9000, "same " * 300
    rows = [(1, "http://a b/", big), (2, None, twin), (3, "u", twin), (7, "u", twin), (4, "u", None), (5, "u", "tiny"),
            (6, "u", "tiny"), (None, "u", twin), (7, "u", twin)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_root}/a", chunk_bytes=4096, records_per_file=7)
    got = sorted(map(tuple, warc.read_pages(spark, f"{tmp_root}/a").collect()), key=repr)

    def expected(page, html):
        data = (html or "").encode()
        again = html == twin and page != 7
        return page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 7 if again else None

    assert got == sorted((expected(p, h) for p, _, h in rows), key=repr)


def test_secrets_by_owner(spark):
    # Made up for the test: none of these is a real credential.
    example, own = "EXAMPLEexample0123456789", "q8Zr4TnV1xKc7LmB9wYd2HsF5"
    rows = [(k, f"s{k}", f'été 🙂 api_key = "{example}" end') for k in range(4)]
    rows += [(10, "s1", f"PassWord:{own} and {own}"), (11, None, None), (12, "s1", ""), (12, "s1", "token: short"),
             (13, "s2", "AKIA" + "Z9" * 8 + " " + "0123456789abcdef" * 2)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, owners int")
    found = credentials.secret_spans(docs).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    span = by_id[0]["secrets"][0]
    assert by_id[0]["text"][span["start"]:span["end"]] == f'api_key = "{example}'
    assert (span["owners"], span["repos"], span["live"]) == (4, 4, False)
    assert [(s["kind"], s["live"]) for s in by_id[10]["secrets"]] == [("assign", True), ("bare", True)]
    assert [s["kind"] for s in by_id[13]["secrets"]] == ["access", "hex"] and by_id[11]["secrets"] == []
    masked = credentials.secret_spans(docs).select("doc_id", credentials.mask_spans(F.col("text"), F.col("secrets")))
    assert dict(map(tuple, masked.collect()))[10] == "[SECRET] and [SECRET]"
    assert credentials.secret_spans(docs.limit(0)).count() == 0


def test_long_secret_with_a_late_digit(spark):
    # Made up for the test: not a real credential.
    value = "qWxZ" * 15 + "7bN"
    docs = spark.createDataFrame([(1, "s1", f"see {value} here"), (2, "s1", "x" * 70)], "doc_id long, source string, text string")
    got = {r["doc_id"]: [(s["kind"], s["value"]) for s in r["secrets"]] for r in credentials.secret_spans(docs).collect()}
    assert got == {1: [("bare", value)], 2: []}


def test_license_lines_equal_full_comparison(spark):
    texts = ["intro\nReleased under the MIT License.\nend", "released, the license (MIT) under", "MIT license MIT License", None, "",
             "Licensed under CC BY-NC 4.0", "the under license of general public things"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for k, text, got in licenses.license_notices(docs).collect():
        expected = set()
        for line, content in enumerate((text or "").split("\n")):
            block = set(WORD.findall(content.lower()))
            for label, templates in licenses.TEMPLATES.items():
                for template in templates:
                    words = set(WORD.findall(template.lower()))
                    if len(block & words) >= 0.8 * len(words):
                        expected.add((line, label, len(block & words) / len(words)))
        assert {tuple(b) for b in got["blocks"]} == expected
    assert licenses.license_notices(docs).where("doc_id = 2").first()["notices"]["places"] == [0, 2]


def test_license_notices_wrapped_over_lines(spark):
    bsd = ("/*\n * Redistribution and use in source and binary forms, with or without\n"
           " * modification, are permitted provided that\n */")
    texts = [bsd, f"{bsd}\ncode\n{bsd}", "Redistribution and use in source\n" + "other words here\n" * 9 + "and binary forms, with or without modification"]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r["doc_id"]: [tuple(b) for b in r["notices"]["blocks"]] for r in found.collect()}
    assert got == {0: [(1, "bsd", 1.0)], 1: [(1, "bsd", 1.0), (6, "bsd", 1.0)], 2: []}


def test_toxicity_on_held_out_texts(spark):
    # Made up for the test: invented insults in invented sentences.
    insults = ["you grumblewit", "you snorkelhead"]
    plain = ["the green boat sails home", "we read long books", "rain falls on the roof", "my garden needs water"]
    rows = [(f"{plain[k % 4]} number {k} {insults[k % 2] if k % 3 == 0 else 'for you'}", int(k % 3 == 0)) for k in range(180)]
    rows += [("you grumblewit snorkelhead", 1)] * 5
    rows = [(k, *row) for k, row in enumerate([*rows, (None, 0), ("x", None)])]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.drop("toxic"), labelled.drop("text"))
    tests = ["a grumblewit here", "a grumble-wit here", "a grumxblewit here", "books about boats", "", None, "g " * 9000]
    scores = dict(enumerate(r[0] for r in spark.createDataFrame([(t,) for t in tests], "text string").select(
        model.score(F.col("text"))).collect()))
    assert min(scores[k] for k in (0, 1, 2)) >= 0.7 > 0.3 > max(scores[k] for k in (3, 4, 5, 6))
    one_class = toxicity.train(labelled.drop("toxic"), labelled.drop("text").where("toxic = 0"))
    assert spark.range(1).select(one_class.score(F.lit("a"))).first()[0] == 0.0


def test_rare_insults_are_found_beside_common_ones(spark):
    # Made up for the test: invented insults in invented sentences, one of them ten times rarer.
    insults = ["grumblewit"] * 10 + ["snorkelhead"]
    rows = [(k, f"the boat number {k} sails {f'you {insults[k // 3 % 11]}' if k % 3 == 0 else 'for you'}", int(k % 3 == 0)) for k in range(396)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.drop("toxic"), labelled.drop("text"))
    assert sorted(model.landmarks) == [b"grumblewit", b"snorkelhead"]
    tests = spark.createDataFrame([("a snorkelhead here",), ("a grumblewit here",), ("a boat here",)], "text string")
    scores = [r[0] for r in tests.select(model.score(F.col("text"))).collect()]
    assert min(scores[:2]) >= toxicity.REJECT > scores[2]
