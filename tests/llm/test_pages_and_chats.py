"""URL rules, main text and chat formatting."""

import pytest
from pyspark.sql import functions as F

from matchlens.llm import chat_log, main_text, url_filter


def test_longest_fitting_rule_wins(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", None, "block"), (None, "/", "block"), ("org", "/", "other")], "host string, path string, action string")
    expected = {
        "http://a.b.com/x": ("a.b.com", "/x", "com/", "allow"),
        "https://EXAMPLE.com/en/1?q#f": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://myexample.com/EN/": ("myexample.com", "/EN/", "com/", "allow"),
        "http://x.net": ("x.net", "", "net", "block"), "http://x.com?a/b": ("x.com", "", None, "allow"),
        "http://x.org/": ("x.org", "/", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*expected, "no url"]], "url string, host string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == len(expected) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == expected[r.url] for r in rows)
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(rows)


SENTENCE = "The cat is in the house with the dog, and it is fine that the bird is out of the cage."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<!-- never closed", ""), ("<script>if (a<b) x()", ""),
    (f"<nav><a href=x>Home</a></nav><h1>Title</h1><p>{SENTENCE}</p><footer>{SENTENCE}</footer>", f"Title\n{SENTENCE}"),
    ("<body><article><h1>A &amp; B</h1><p>x\n &lt;y&gt;&nbsp; <b>z</b><p>###</article>", "A & B\nx <y> z\n###"),
    (f"<article><p>{SENTENCE}</p><section class='comments'><article>{SENTENCE}</article></section></article>", SENTENCE),
    (f"<div class='cookie-notice'>{SENTENCE}</div><main><p title='a>b'>Short.</p></main><aside>{SENTENCE}</aside>", "Short."),
    (f"<article><svg class='icon'/><p>{SENTENCE}</p><svg><text>no</text></svg><p>End.</p></article>", f"{SENTENCE}\nEnd."),
    (f"<article><canvas><p>{SENTENCE}</p><object data=x><canvas><p>End.</p></article>", f"{SENTENCE}\nEnd."),
    (f"<article><p>{SENTENCE}</p><script/>var x = 1", SENTENCE),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


def test_extraction_keeps_all_rows(spark):
    pages = spark.createDataFrame([(1, "<article>été</article>", "clash"), (1, None, "clash")],
                                  "page_id long, html string, text string")
    rows = main_text.extract_text(pages).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in rows) == [(1, "", 0), (1, "été", 3)]


def test_events_fold_into_final_messages(spark):
    # Made-up log: a streamed answer, an edit of the question, and a new answer.
    events = spark.createDataFrame([
        (1, 1, 0, "message", "user", "helo"), (1, 2, 1, "delta", "assistant", "Hi"), (1, 3, 1, "delta", "assistant", " you"),
        (1, 4, 0, "edit", "user", "hello"), (1, 5, 1, "regenerate", None, None), (1, 6, 1, "delta", "assistant", "Good "),
        (1, 7, 1, "delta", "assistant", "day"), (2, 1, 0, None, None, None), (2, 1, 0, None, None, None),
    ], "conv_id long, seq long, turn long, kind string, role string, text string")
    rows = chat_log.fold_events(events).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.role, r.text) for r in rows] == [
        (1, "user", "hello"), (1, "assistant", "Good day"), (2, "", ""), (2, "", "")]


def test_control_strings_in_texts_come_back(spark):
    # Made-up texts that imitate the markers of chat templates.
    given = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|text|>", "<\\|end|>", "<\\\\|", "\\", "<", "|x", "", "a\nb"]
    messages = spark.createDataFrame([(1, i, "assistant" if i % 2 else "us<|er", t) for i, t in enumerate(given)],
                                     "conv_id long, position long, role string, text string")
    row = chat_log.parse(chat_log.render(messages)).first()
    assert [t.text for t in row.turns] == given and row.turns[0].role == "us<|er"
    assert row.loss_texts == given[1::2]
    assert row.formatted.count("<|turn|>") == len(given) and "[INST]" not in row.formatted
    assert chat_log.conversation_digests(messages.withColumn("turn", F.col("position")).limit(0)).count() == 0


def test_linked_and_oddly_named_parts_of_an_article_stay():
    # Made-up pages.
    body = "This is a paragraph of the article, and it is long enough to be read as running text of the page."
    page = f"""<nav><a href=x>Home</a></nav><article><h1><a href=x>A linked title</a></h1><p><a href=y>{body}</a></p>
      <div class="social-history"><p>{body} One.</p></div><section id="comment-on-law"><p>{body} Two.</p></section>
      <div class="share-buttons"><p>{body} Three.</p></div><ul class="comment-list"><li>{body} Four.</li></ul></article>"""
    assert main_text.main_text(page).split("\n") == ["A linked title", body, f"{body} One.", f"{body} Two."]


def test_a_page_without_known_stop_words_keeps_its_long_blocks():
    text = "Hosszú bekezdés egy ötödik nyelven, amelynek szavait senki sem sorolta fel. " * 4
    assert main_text.main_text(f"<body><div><a href=x>Kezdőlap</a></div><p>{text}</p></body>") == text.strip()


def test_url_rules_take_any_column_name(spark):
    pages = spark.createDataFrame([("https://a.com/x", 5)], "url string, best int")
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, action string")
    assert [tuple(r) for r in url_filter.judge_urls(pages, rules).collect()] == [("https://a.com/x", 5, "a.com", "/x", "com/", "block")]
