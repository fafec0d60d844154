"""Repeated passages and near duplicates against brute force on small rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import xxhash

from ingestry.llm.components import components
from ingestry.llm.repeated_bytes import remove_repeated_bytes
from ingestry.llm.repeated_words import remove_repeated_words
from ingestry.llm.simhash import keep_one_of_each_group, links, near_duplicate_groups, fingerprint_of
from ingestry.llm.suffix_order import blind_trie_order, deep_shallow_order

SCHEMA = "doc_id long, text string, kept_text string"


def rows(seed: int = 4) -> list[tuple]:
    """Made-up texts: unrelated ones, shared passages, copies, periodic and odd rows."""
    random.seed(seed)

    def prose(n):
        return " ".join("".join(random.choices("abcdeé", k=random.randint(1, 6))) for _ in range(n))

    passage = prose(60)
    texts = [prose(120) for _ in range(6)]
    texts += [f"{prose(20)} {passage}\n{prose(15)}" for _ in range(4)]
    texts += [texts[0], texts[0], texts[1][:-5], "la " * 90, passage + " " + passage, "x" * 700, "", None, " \n\t ", "one"]
    out = [(i, text, "mine") for i, text in enumerate(texts)]
    return out + [(None, texts[2], None), out[3], out[3]]


def covered(items, window, known):
    hit = [False] * len(items)
    for i in range(len(items) - window + 1):
        if known[tuple(items[i:i + window])] > 1:
            hit[i:i + window] = [True] * window
    return hit


def brute(texts, window, split):
    lists = [split(t or "") for t in texts]
    known = Counter(tuple(x[i:i + window]) for x in lists for i in range(len(x) - window + 1))
    return [(x, covered(x, window, known)) for x in lists]


@pytest.mark.parametrize("window", [35, 12, 150])
def test_repeated_words(spark, window):
    data = rows()
    expected = Counter((r[0], len(x), sum(hit), " ".join(w for w, h in zip(x, hit) if not h)) for r, (x, hit) in zip(
        data, brute([r[1] for r in data], window, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t))))
    assert Counter(map(tuple, remove_repeated_words(spark.createDataFrame(data, SCHEMA), window).collect())) == expected


@pytest.mark.parametrize("max_group", [50_000, 2])
def test_repeated_bytes(spark, max_group):
    data = rows()
    expected = Counter()
    for r, (x, hit) in zip(data, brute([r[1] for r in data], 200, lambda t: list(t.encode()))):
        runs = sum(h and not before for h, before in zip(hit, [False, *hit]))
        expected[r[0], len(x), sum(hit), runs, bytes(b for b, h in zip(x, hit) if not h)] += 1
    found = remove_repeated_bytes(spark.createDataFrame(data, SCHEMA), max_group=max_group).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in found) == expected


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_words(empty).count() == 0
    assert remove_repeated_bytes(empty).count() == 0
    assert keep_one_of_each_group(empty).count() == 0


@pytest.mark.parametrize("order", [blind_trie_order, deep_shallow_order])
def test_suffix_order(order):
    random.seed(1)
    for _ in range(500):
        stem = bytes(random.choices(b"ab\0", k=random.choice([0, 3, 20, 40])))
        strings = [stem[:random.randint(0, len(stem))] + bytes(random.choices(b"ab\0", k=random.randint(0, 6)))
                   for _ in range(random.choice([1, 2, 5, 30]))]
        places, prefixes = order(strings)
        found = [strings[i] for i in places]
        assert found == sorted(strings)
        assert list(prefixes) == [0] + [len(os.path.commonprefix(pair)) for pair in zip(found, found[1:])]


def fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints(spark):
    data = [*rows(), (90, "A b", None), (91, "É B c D", None)]
    docs = spark.createDataFrame(data, SCHEMA)
    found = docs.select("text", fingerprint_of()("text").alias("f")).collect()
    assert all(r.f == signed(fingerprint(r.text)) for r in found)


@pytest.mark.parametrize("max_bits", [1, 2])
def test_groups_of_fingerprints(spark, max_bits):
    random.seed(8)
    prints = [random.getrandbits(64) for _ in range(5)]
    for _ in range(60):  # chains of small steps
        prints.append(random.choice(prints) ^ sum(1 << random.randrange(64) for _ in range(random.randint(0, 3))) % (1 << 64))
    ids = [i * 7 % 101 for i in range(len(prints))]
    group = dict(zip(ids, ids))
    for _ in ids:
        for a, f in zip(ids, prints):
            for b, g in zip(ids, prints):
                if (f ^ g).bit_count() <= max_bits:
                    group[a] = group[b] = min(group[a], group[b])
    table = spark.createDataFrame([(i, signed(f)) for i, f in zip(ids, prints)], "doc_id long, fingerprint long")
    found = near_duplicate_groups(table, max_bits=max_bits).collect()
    assert {r.doc_id: r.component_id for r in found} == group


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame([(2, "a b c d", "x"), (1, "a b c d", "y"), (1, "a b c d", "y"), (None, "a b c d", "z"),
                                  (5, "quite another text", None), (None, None, None)], SCHEMA)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
        (1, "a b c d", "y"), (5, "quite another text", None), (None, None, None)]))


@pytest.mark.parametrize("max_bits", [1, 2])
def test_variants_of_fingerprints_are_never_broadcast(spark, tmp_path, capsys, max_bits):
    """Fingerprints look small to Spark, but each has many variants."""
    prints = [(7 << 20) ^ x for x in (0, 1, 2, 3, 7)] + [1 << 40]
    spark.createDataFrame([(x,) for x in prints], "fingerprint long").write.parquet(f"{tmp_path}/prints")
    found = links(spark.read.parquet(f"{tmp_path}/prints"), max_bits)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    groups = {r.node: r.root for r in components(found).collect()}
    assert groups == {x: min(prints[:5]) for x in prints[:5] if x != min(prints[:5])}
