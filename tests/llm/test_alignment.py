"""Token alignment against linking every token by loops."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ingestry.llm import alignment as A

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute(texts):
    """Rows as the report gives them, by loops over tokens."""
    first, second = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    first.encode_special_tokens = True
    own = A._byte_level()
    each = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        spelt_a = [bytes(own[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        spelt_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or not b"".join(spelt_a) == b"".join(spelt_b) == (" " + text).encode():
            each.append([])
            continue
        groups, left, right, x, y = [], [], [], 0, 0
        while a or b:
            if x <= y and a or not b:
                left.append(a.pop(0))
                x += len(spelt_a.pop(0))
            else:
                right.append(b.pop(0))
                y += len(spelt_b.pop(0))
            if x == y:
                groups.append((left, right))
                left, right = [], []
        each.append(groups)
    links = [Counter((p, q) for left, right in groups for p in left for q in right) for groups in each]
    count = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (p, _), n in count.items():
        best[p] = max(best[p], n)
    for groups, found in zip(each, links):
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        yield (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(found.values()), hashlib.sha256(written.encode()).hexdigest() if groups else "",
               sum(n for pair, n in found.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in found.items()))


def test_same_links_as_by_loops(spark):
    random.seed(5)
    parts = [" ", "  ", "\n", "\t", "the", " the", " of", "tion", "é", "中文", "🙂", "▁", "<|endoftext|>", "<s>", "1", "2024", "!!", "ab", "\x00", " ", "ﬁ", "don't"]
    texts = [None, "", " ", "the the the the " * 300, "x" * 5000, "🙂" * 300] + ["".join(random.choices(parts, k=random.randint(1, 30))) for _ in range(300)]
    texts += texts[6:30]
    docs = spark.createDataFrame([(i, text, "mine") for i, text in enumerate(texts)], "doc_id long, text string, stretch string").repartition(20)  # each partition has stretches of its own
    found = A.Alignment(docs, *files(), digest=True)
    got = {r.id: tuple(r)[1:] for r in found.scored_documents().collect()}
    want = list(brute(texts))
    assert sum(row[0] > 0 for row in want) > 150
    assert [got[i] for i in range(len(texts))] == want
    totals = found.pairs().groupBy().sum("links").first()[0]
    assert totals == sum(row[3] for row in want)


def test_empty_table_and_written_groups(spark):
    docs = spark.createDataFrame([(1, "the cat"), (None, None)], "doc_id long, text string")
    assert A.Alignment(docs.limit(0), *files()).scored_documents().count() == 0
    rows = A.Alignment(docs, *files()).scored_documents().collect()
    assert sorted((r.id or 0, r.groups.count(";"), r.n_a) for r in rows) == [(0, 0, 0), (1, 1, 2)]
