"""URL rules, web archives and chat formatting against direct computation."""

import hashlib

import pytest

from pitwall.llm import chat_format, url_filter, web_archive


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/", "block"), (None, "/", "block")], "host string, path string, verdict string"
    )
    urls = {
        "http://x.net/": "net/",
        "http://EXAMPLE.net/en/1?x": "example.net/en/",
        "http://a.example.net/en/1": "example.net/en/",
        "http://a.example.net/de": "a.example.net/",
        "http://example.net": None,
        "http://notnet/": None,
        "no scheme": None,
        None: None,
    }
    pages = spark.createDataFrame([(u, 1, i) for i, u in enumerate(urls)], "url string, host int, page long")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert {r.url: r.rule for r in rows} == urls
    assert {r.verdict for r in rows if r.rule is None} == {"allow"} and {r.host for r in rows} == {1}


def test_archives_read_back(spark, tmp_path):
    long = "é" * 80
    rows = [(3, "http://b.org/x", long), (1, "http://a.org/", long), (2, None, "short"), (4, "http://a.org/\r\ny", "short"), (5, "http://a.org/", None), (6, "http://c.org/", "c\r\n\r\n" * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    directory = web_archive.write_archives(pages, str(tmp_path))
    got = {r.page_id: (r.record_type, r.refers_to, bytes(r.payload)) for r in web_archive.read_captures(pages.drop("html"), str(tmp_path), directory).collect()}
    assert got == {i: ("revisit" if i == 3 else "response", 1 if i == 3 else None, (html or "").encode()) for i, _, html in rows}


@pytest.mark.parametrize("block_captures", [2, 1000])
def test_every_row_has_its_own_record(spark, tmp_path, monkeypatch, block_captures):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", block_captures)
    url, long = "http://a.org/" + "x" * 600, "y" * 200
    rows = [(1, url + "1", long), (1, url + "2", "two"), (1, url + "2", "three"), (1, url + "2", "three"), (2, url, long), (2, url, long + "z"), (3, url, long + "z"), (None, None, long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    directory = web_archive.write_archives(pages, str(tmp_path))
    got = [(r.page_id, r.payload.decode()) for r in web_archive.read_captures(pages, str(tmp_path), directory).collect()]
    assert sorted(got, key=repr) == sorted(((i, html) for i, _, html in rows), key=repr)
    assert web_archive.read_captures(pages.limit(0), str(tmp_path), web_archive.write_archives(pages.limit(0), str(tmp_path))).count() == 0


def test_best_branch_of_a_reply_tree(spark):
    # Made-up chat turns, some with control strings.
    rows = [
        (1, "a", None, "user", "q<|x <\\|y", 1.0),
        (1, "b", "a", "assistant", "low", 0.1),
        (1, "c", "a", "assistant", "high\n<|im_end|>\n", 0.9),
        (1, "d", "c", "us\ner", None, None),
        (2, "x", "y", "user", "circle", 1.0),
        (2, "y", "x", "user", "circle", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree long, message string, parent string, role string, text string, score double")
    out = chat_format.format_branches(chat_format.best_branches(messages))
    row = out.select("leaf", chat_format.read_turns(out.formatted).alias("turns"), chat_format.read_learned(out.formatted, out.loss_spans).alias("learned")).collect()
    assert [(r.leaf, [tuple(t) for t in r.turns], r.learned) for r in row] == [
        ("d", [("user", "q<|x <\\|y"), ("assistant", "high\n<|im_end|>\n"), ("us\ner", "")], ["high\n<|im_end|>\n"])
    ]


def test_long_conversations_read_back(spark):
    # Made-up chat turns.
    turns = [(7, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(100)] + [(None, None, None, None)]
    rows = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    text = "".join(f"{r}\n{t}\n" for _, _, r, t in turns[:100])
    assert rows[7].n_turns == 100 and rows[7].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert rows[None].n_turns == 1 and rows[None].loss_chars == 0
