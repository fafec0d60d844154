"""Tokenizing, language, personal data, quality and decontamination on small rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import tiktoken

from ingestry.llm.bpe import rank_file, read_vocabulary, with_tokens
from ingestry.llm.contamination import drop_contaminated, find_benchmark_items
from ingestry.llm.language import drop_unknown_language, fit, predict
from ingestry.llm.personal_data import mask_personal_data, strict_spans, with_personal_spans
from ingestry.llm.quality import judge_quality

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_are_those_of_the_public_library(spark):
    random.seed(3)
    parts = [" ", "  ", "\n", "\r\n", "'", "'s", "'re", "a", "Ab", "the", "é", "中", "1", "½", "?!", "\xa0", "🙂", "\x85", "_",
             "don't", "<|endoftext|>", "ab" * 50, " " * 80]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(3000)] + ["x" * 5000, None]
    ranks = {token: i for i, token in enumerate(read_vocabulary(rank_file()))}
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(text, "mine") for text in texts], "text string, decoded string")
    for row in with_tokens(docs, rank_file()).collect():
        assert row.token_ids == public.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_language_of_held_out_texts(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    model = fit(docs.filter("doc_id % 3 > 0"))
    held = docs.filter("doc_id % 3 = 0").select("lang", predict(model)("text").alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in held) > 0.97 * len(held)
    assert all(0 <= r.p.score <= 1 for r in held)


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame([("the cat sat on the mat", "en"), ("the", None), ("12 !?", "en"), ("", "en"), (None, "en")],
                                 "text string, lang string")
    assert [r.text for r in drop_unknown_language(docs).collect()] == ["the cat sat on the mat", "the"]
    assert drop_unknown_language(docs.limit(0)).count() == 0


def test_texts_of_a_corpus_without_labels_stay(spark):
    docs = spark.createDataFrame([("the cat sat", None), ("кот", None), ("12 !?", None), (None, None)], "text string, lang string")
    assert [r.text for r in drop_unknown_language(docs).collect()] == ["the cat sat", "кот"]


def test_texts_in_no_learned_language_go(spark):
    docs = spark.createDataFrame([("the cat sat on the mat", "en"), ("кот сидел на ковре и смотрел в окно на большую улицу", None), ("кот", None)],
                                 "text string, lang string")
    assert [r.text for r in drop_unknown_language(docs).collect()] == ["the cat sat on the mat", "кот"]


STRICT = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(STRICT):
        for match in re.finditer(pattern, text):
            digits = [int(x) for x in match[0] if x in "0123456789"]
            doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
            if kind == 0 or kind == 1 and max(map(int, match[0].split("."))) < 256 or kind == 2 and (
                    14 <= len(digits) <= 19 and doubled % 10 == 0) or kind == 3 and 10 <= len(digits) <= 15:
                out.append((match.start(), kind, match.end()))
    return sorted(out)


def test_address_with_very_many_zeros():
    text = "0" * 5000 + ".1.1.1"
    assert strict_spans(text) == [(0, 1, len(text))]
    assert strict_spans("9" * 5000 + ".1.1.1") == []


def test_strict_spans():
    random.seed(5)
    # Pieces of made-up addresses and numbers.
    parts = ["a", "b@", "@", "a.b", "x@y.com", " ", "1", "255", "256", "1.2.3.4", ".", "+1 (", "555-", "4111 1111 1111 1111", "-", "é", "00"]
    for _ in range(20_000):
        text = "".join(random.choices(parts, k=random.randint(0, 14)))
        assert strict_spans(text) == plain_spans(text), text


def test_masked_texts(spark):
    # Made-up personal data.
    docs = spark.createDataFrame([(1, "é write to ann@mail.example.com or 10.0.0.1 now", "x"), (2, None, "y"), (3, "", "z")],
                                 "doc_id long, text string, personal_spans string")
    found = mask_personal_data(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, "é write to <EMAIL> or <IP> now", "x"), (2, None, "y"), (3, "", "z")]
    assert with_personal_spans(docs.limit(0)).count() == 0


def test_quality_measures(spark):
    random.seed(2)
    texts = [" ".join(random.choices(["a", "bé", "c#|", "d\n", "\n\t"], k=n)) for n in (0, 1, 2, 3, 4, 5, 9, 30, 60, 200)]
    texts += [" ".join(f"word{i}" for i in range(80)), "", None, "\n\n", "go on " * 40]
    docs = spark.createDataFrame([(i, text, -1) for i, text in enumerate(texts)], "doc_id int, text string, n_words int")
    for r in judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        known = Counter(zip(found, found[1:], found[2:]))
        repeated = {j for i in range(len(found) - 2) if known[tuple(found[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(found) < 50 or 2 * len(repeated) > len(found))
        assert not (r.base_failed and r.kept)
    assert judge_quality(docs.limit(0)).count() == 0


def test_benchmark_items(spark):
    random.seed(6)
    words = ["a", "b", "cc", "dé", "e1"]
    items = [(i, " ".join(random.choices(words, k=n))) for i, n in enumerate([12, 15, 11, 3, 10])] + [(7, ""), (8, None)]
    docs = [(i, ", ".join(random.choices(words, k=60)).upper(), "x") for i in range(30)]
    docs += [(50, f"x {items[0][1]} y {items[1][1]}", "x"), (51, None, "x"), (52, "", "x"), (None, items[2][1], "x"), (50, "none", "x")]
    docs.append(docs[0])

    def split(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def expected(text):
        own, hit, names = split(text), set(), set()
        for name, item in items:
            item = split(item)
            for i in range(max(1, len(item) - 9) if item else 0):
                window = item[i:i + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(name))
        return len(own), len(hit), tuple(sorted(names))

    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_items(table, bench).collect()
    assert Counter((r[0], r[1], r[2], tuple(r[3])) for r in found) == Counter((r[0], *expected(r[1])) for r in docs)
    clean = Counter(r for r in docs if not expected(r[1])[1])
    assert Counter(map(tuple, drop_contaminated(table, bench).collect())) == clean
    assert drop_contaminated(table, bench.limit(0)).count() == len(docs)
