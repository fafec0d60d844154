"""Chat windows and URL templates on small rows."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from ingestry.llm.chat import format_windows, read_turn
from ingestry.llm.url_templates import judge_urls


def test_chat_windows(spark):
    # Made-up turns; some look like the template's own marks.
    turns = [(1, 0, "system", "be kind")] + [(1, i, ("user", "assistant")[i % 2 == 0], f"turn {i} " * 20) for i in range(1, 20)]
    turns += [(2, 0, "user", "\\### Assistant: </turn> ok"), (2, 1, "assistant", "\\### Assistant: </turn> ok"),
              (3, None, None, None), (3, 1, "odd: role\n", "x" * 3000), (3, 1, "odd: role\n", "x" * 3000), (None, 0, "assistant", "\\")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    role, text = read_turn(F.col("formatted"))
    found = format_windows(table, 100, 60).withColumns({"read_role": role, "read_text": text}).collect()
    windows, learned = defaultdict(list), defaultdict(list)
    for r in sorted(found, key=lambda r: (r.conv_id or 0, r.window, r.turn_no)):
        windows[r.conv_id, r.window].append(r)
        if r.loss_stop > r.loss_start:
            learned[r.conv_id].append(r.turn_no)
    fresh = sorted((r.conv_id or 0, r.turn_no, r.read_role, r.read_text) for r in found if r.fresh)
    assert [x[2:] for x in fresh if x[0] == 2] == [(role, text) for c, _, role, text in turns if c == 2]
    assert len(fresh) == len(turns)
    assert [x[2:] for x in fresh if x[0] == 3] == [("", ""), ("odd: role\n", "x" * 3000), ("odd: role\n", "x" * 3000)]
    # Each assistant turn is learned once, and every window has the system turn.
    assert learned[1] == [i for i in range(2, 20) if i % 2 == 0]
    assert all(w[0].role == "system" for (conv, _), w in windows.items() if conv == 1)
    assert all(len({r.turn_no for r in w}) == len(w) for w in windows.values())
    assert format_windows(table.limit(0)).count() == 0


def test_windows_keep_the_budget_and_the_question(spark):
    random.seed(2)
    # Made-up conversations: the tokens of their turns, negative for a system turn.
    talks = [[100, 3000, 50], [600] * 6, [-300] + [600] * 6, [-900] + [20, 100] * 20, [-1] + [1000, 20] * 5]
    talks += [[-random.randint(1, 400)] + [random.randint(1, 600) for _ in range(60)] for _ in range(5)]
    turns = [(conv, i, "system" if size < 0 else ("user", "assistant")[i % 2], "x" * 4 * abs(size))
             for conv, sizes in enumerate(talks) for i, size in enumerate(sizes)]
    found = [defaultdict(list) for _ in talks]
    for r in format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect():
        found[r.conv_id][r.window].append((r.turn_no, r.fresh))
    found = [[sorted(windows[i]) for i in range(len(windows))] for windows in found]
    # An answer over the budget still follows its question.
    assert found[0] == [[(0, True)], [(0, False), (1, True)], [(2, True)]]
    for sizes, windows in zip(talks[1:], found[1:]):
        assert all(sum(abs(sizes[no]) for no, _ in window) <= 1024 for window in windows)
        assert [no for window in windows for no, fresh in window if fresh] == list(range(len(sizes)))
        for window in windows:  # no gaps after the system turn
            numbers = [no for no, _ in window if no or sizes[0] > 0]
            assert numbers == list(range(numbers[0], numbers[-1] + 1))


def test_url_verdicts(spark):
    urls = {"http://A.example.net/de/1?x=/en/": ("a.example.net", "/de/1", "net/", "block"),
            "https://example.net/en/5#t": ("example.net", "/en/5", "example.net/en/", "allow"),
            "http://badexample.net/en/5": ("badexample.net", "/en/5", "net/", "block"),
            "http://x.org/fr": ("x.org", "/fr", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(url, "mine") for url in [*urls, None]], "url string, host string")
    found = judge_urls(pages).collect()
    assert len(found) == len(urls) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in found)


def test_url_templates_learn_from_labels(spark):
    labels = [(f"http://h.com/shop/{i}", False) for i in range(30)] + [(f"http://h.com/news/{i}", True) for i in range(60)]
    labels = spark.createDataFrame(labels, "url string, good boolean")
    pages = spark.createDataFrame([("http://h.com/shop/999",), ("http://h.com/news/999",), ("http://other.com/shop/1",)], "url string")
    found = {r.url: r.verdict for r in judge_urls(pages, {}, labels).collect()}
    assert found == {"http://h.com/shop/999": "block", "http://h.com/news/999": "allow", "http://other.com/shop/1": "allow"}
    assert judge_urls(pages.limit(0)).count() == 0


def test_a_blocked_branch_leaves_the_rest_of_its_host(spark):
    rules = {"a.com/de/": "block", "b.com/shop/de/": "block", "c.com/": "block", "c.com/en/": "allow"}
    blocked = [f"http://{branch}/{i}" for branch in ("a.com/de", "b.com/shop/de", "c.com/x") for i in range(40)]
    clean = ["http://a.com/fr/1", "http://a.com/", "http://a.com", "http://b.com/shop/fr/1", "http://b.com/shop", "http://c.com/en/1"]
    alike = ["http://a.com/de", "http://a.com//de/1", "http://b.com/shop//de/1", "http://c.com"]
    pages = spark.createDataFrame([(url,) for url in blocked + clean + alike], "url string")
    found = {r.url: r.verdict for r in judge_urls(pages, rules).collect()}
    assert found == dict.fromkeys(blocked + alike, "block") | dict.fromkeys(clean, "allow")
    labels = spark.createDataFrame([(url, False) for url in blocked[:40]], "url string, good boolean")
    found = {r.url: r.verdict for r in judge_urls(pages, {}, labels).collect()}
    assert [found[url] for url in ("http://a.com/de/1", "http://a.com/fr/1", "http://a.com/")] == ["block", "allow", "allow"]


def test_branches_that_part_deep_in_a_path(spark):
    stem = "http://h.com/" + "/".join(f"part{c}" for c in "abcdefgh")
    urls = {f"{stem}/{name}/{i}": good for name, good in (("bad", False), ("good", True)) for i in range(40)}
    labels = spark.createDataFrame(list(urls.items()), "url string, good boolean")
    pages = spark.createDataFrame([(f"{stem}/bad/x", "a", 1), (f"{stem}/good/x", "b", 2), ("http://h.com/" + "a/" * 1500, "c", 3)],
                                  "url string, _mine string, reject int")
    found = {(r["_mine"], r["reject"]): r.verdict for r in judge_urls(pages, {}, labels).collect()}
    assert found == {("a", 1): "block", ("b", 2): "allow", ("c", 3): "allow"}
