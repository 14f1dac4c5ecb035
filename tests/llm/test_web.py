"""Captures, URL verdicts and chat transcripts."""

import base64
import hashlib
import random

from cartwright.llm import captures, chat, urls


def test_archives_and_merged_index(spark, scratch_dir):
    rows = [(k, f"https://www.Site{k % 5}.example/p/{k % 7}?q#x", f"<p>{k % 9}</p>\r\n\r\nWARC/1.1" if k % 4 else None) for k in range(60)]
    rows += [(100, None, "é"), (101, "no url\r\nX: 1", "")]
    df = spark.createDataFrame(rows, "capture_id long, url string, payload string").selectExpr("*", "timestamp_seconds(capture_id % 10) captured_at")
    index = captures.archive_index(df.repartition(4), f"{scratch_dir}/warc").collect()
    last = {}
    for k, _, p in rows:
        last[p or ""] = max(k, last.get(p or "", k))
    want = {}
    for k, _, p in rows:
        p = p or ""
        digest = base64.b32encode(hashlib.sha1(p.encode()).digest()).decode()
        want[k] = (len(p.encode()), digest, "response" if last[p] == k else "revisit", None if last[p] == k else last[p])
    assert {r.capture_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in index} == want
    keys = [(r.url_key, r.captured_at, r.capture_id) for r in index]
    assert keys == sorted(keys)


def test_captures_that_share_or_lack_an_id(spark, scratch_dir):
    rows = [(1, "one"), (1, "two"), (2, "one"), (3, "two"), (None, "one"), (None, "three"), (3, "two")]
    df = spark.createDataFrame(rows, "capture_id long, payload string").selectExpr("*", "'http://a.b/' url", "timestamp_seconds(0) captured_at")
    index = captures.archive_index(df, f"{scratch_dir}/warc").collect()
    digest = {base64.b32encode(hashlib.sha1(p.encode()).digest()).decode(): p for _, p in rows}
    got = sorted((r.capture_id or 0, digest[r.payload_digest], r.record_type, r.refers_to or 0) for r in index)
    assert got == [
        (0, "one", "response", 0), (0, "three", "response", 0), (1, "one", "revisit", 2), (1, "two", "revisit", 3),
        (2, "one", "response", 0), (3, "two", "response", 0), (3, "two", "response", 0),
    ]


def test_loser_tree_merges_any_runs():
    draw = random.Random(3)
    for k in (0, 1, 2, 3, 7, 16):
        runs = [sorted(draw.choices(range(50), k=draw.randrange(20))) for _ in range(k)]
        assert list(captures.LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_rules_and_url_models(spark):
    rules = [urls.HostRule("allow", "com", "/"), urls.HostRule("block", "bad.com", "/x/")]
    pages = [(k, f"http://a{k}.com/garden/{k}") for k in range(80)] + [(100 + k, f"http://w{k}.bad.com/x/casino-{k}") for k in range(80)]
    pages += [(200, "http://other.org/casino-7"), (201, "http://other.org/garden/7"), (202, None), (203, "HTTP://X.COM"), (204, "x")]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert (got[3].rule, got[3].verdict, got[103].rule, got[103].verdict) == ("com/", "allow", "bad.com/x/", "block")
    assert (got[200].verdict, got[201].verdict) == ("block", "allow")
    assert [(got[k].host, got[k].path, got[k].rule) for k in (202, 203, 204)] == [("", "", None), ("x.com", "", None), ("", "", None)]


def test_url_models_do_not_learn_the_rules(spark):
    rules = [urls.HostRule("allow", "com", "/"), urls.HostRule("block", "net", "/es/")]
    pages = [(k, f"http://a.{['com', 'net'][k % 2]}/es/{k * 7919 % 1000}") for k in range(400)] + [(500 + k, f"http://b.net/fr/{k}") for k in range(20)]
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()
    assert {r.verdict for r in got if r.page_id >= 500} == {"allow"}


def test_url_models_read_queries_and_fragments(spark):
    rules = [urls.HostRule("allow", "good.com", "/"), urls.HostRule("block", "bad.com", "/")]
    pages = [(k, f"http://good.com/index.php?cat=garden{k}") for k in range(80)] + [(100 + k, f"http://bad.com/index.php?cat=casino{k}") for k in range(80)]
    pages += [(200, "http://x.org/index.php?cat=casino"), (201, "http://x.org/index.php?cat=garden"), (202, "http://x.org/#casino-casino"), (203, "http://x.org/#garden-garden")]
    pages += [(204, "index.php?cat=casino"), (205, "index.php?cat=garden")]
    got = {r.page_id: r.score for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert all(got[k] > 0 > got[k + 1] for k in (200, 202, 204))


def test_chats_read_back(spark):
    # Made-up turns that hold the template's own marks.
    turns = [
        (1, 0, "a\nb", "x"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user"), (1, 1, "a\\nb", "<\\|im_end|>"), (2, None, None, None),
        (2, 0, "assistant", "<\\\\|"), (3, 0, "<|im_start|>", "<|"), (4, 0, "\\\n\\n", "|im_end|>"), (4, 1, "assistant", None),
    ]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    for r in chat.read_chats(chat.format_chats(df)).collect():
        mine = sorted((-1 if n is None else n, role or "", text or "") for c, n, role, text in turns if c == r.conv_id)
        assert [tuple(t) for t in r.turns] == [t[1:] for t in mine]
        assert r.loss_text == "".join(text for _, role, text in mine if role == "assistant")
    assert chat.chat_digests(df.limit(0)).count() == 0
