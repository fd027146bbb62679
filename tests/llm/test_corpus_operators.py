"""Corpus operators against brute force, on small rows made up for the tests.

The rows include NULLs, empty texts, repeated rows and clashing extra columns.
"""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from mediaspend.llm import quality
from mediaspend.llm.benchmark_leaks import benchmark_leaks
from mediaspend.llm.chat import format_chat, read_back
from mediaspend.llm.exact_copies import exact_copies
from mediaspend.llm.near_copies import components, near_copies
from mediaspend.llm.packing import pack
from mediaspend.llm.page_text import extract_text, main_text
from mediaspend.llm.queries import exact_document_copies
from mediaspend.llm.repeated_passages import remove_repeated_passages
from mediaspend.llm.repeated_strings import remove_repeated_strings, repeated_starts
from mediaspend.llm.url_filter import _suffix_rarity, judge_urls

DOCS = "doc_id long, text string, key string, n string, hash string, part int"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "k", "n", "h", 1) for i, text in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def corpus():
    """Words in random order with shared passages, copies, near copies and odd rows."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(400)}é" for _ in range(n)]
    passage, base = words(30), words(60)
    rows = [(i, " ".join(words(rng.randrange(5, 60)))) for i in range(20)]
    rows += [(20 + i, " ".join(words(9) + passage[i % 3:] + words(9))) for i in range(6)]
    rows += [(30 + i, " ".join(base[:59 - i] + ["changed"])) for i in range(5)]
    rows += [(40, "a  b\tc"), (41, "a b c"), (42, None), (43, ""), (44, " "), (45, "a b"), (9, rows[9][1])]
    return rows


def test_exact_copies(spark, corpus):
    got = exact_copies(documents(spark, corpus)).collect()
    squeeze = lambda text: " " if (text or "").isspace() else " ".join((text or "").split())
    groups = {}
    for i, text in corpus:
        groups.setdefault(squeeze(text), []).append(i)
    expected = Counter((i, min(ids), len(ids)) for ids in groups.values() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    assert exact_copies(documents(spark, corpus).limit(0)).count() == 0


def test_every_row_has_the_digest_of_its_own_text(spark, tmp_path):
    rows = [(None, "a"), (None, "b  c"), (1, "b c"), (1, "d"), (2, "e"), (3, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = exact_document_copies(spark, str(tmp_path)).collect()
    digest = lambda text: hashlib.sha256(" ".join((text or "").split()).encode()).hexdigest()
    assert Counter((r.doc_id, r.text_sha256) for r in got) == Counter((i, digest(text)) for i, text in rows)
    assert sum(r.kept for r in got) == 5


def test_repeated_passages(spark, corpus):
    size = 12
    texts = [(i, (text or "").encode().split()) for i, text in corpus]
    counts = Counter(tuple(w[k:k + size]) for _, w in texts for k in range(len(w) - size + 1))
    expected = Counter()
    for i, words in texts:
        gone = {k + j for k in range(len(words) - size + 1) if counts[tuple(words[k:k + size])] > 1
                for j in range(size)}
        expected[i, len(words), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()] += 1
    got = remove_repeated_passages(documents(spark, corpus), window=size, gram=4).collect()
    assert Counter((r.doc_id, r.n_words, r.kept_text) for r in got) == expected
    assert remove_repeated_passages(documents(spark, corpus).limit(0)).count() == 0


@pytest.mark.parametrize("most_strings", [300, 2])
def test_repeated_strings(spark, corpus, most_strings):
    size = 40
    texts = [(i, (text or "").encode()) for i, text in corpus]
    counts = Counter(t[k:k + size] for _, t in texts for k in range(len(t) - size + 1))
    expected = Counter()
    for i, text in texts:
        gone = {k + j for k in range(len(text) - size + 1) if counts[text[k:k + size]] > 1 for j in range(size)}
        expected[i, len(text), bytes(b for k, b in enumerate(text) if k not in gone)] += 1
    got = remove_repeated_strings(documents(spark, corpus), size, gram=12, most_strings=most_strings).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == expected


def test_suffixes_of_random_strings():
    rng = random.Random(1)
    for _ in range(100):
        strings = [bytes(rng.choices(b"ab", k=rng.randrange(15))) for _ in range(rng.randrange(1, 7))]
        counts = Counter(s[i:i + 3] for s in strings for i in range(len(s) - 2))
        starts = repeated_starts([np.frombuffer(s, np.uint8) for s in strings], 3)
        assert [sorted(found.tolist()) for found in starts] == [
            [i for i in range(len(s) - 2) if counts[s[i:i + 3]] > 1] for s in strings]


def test_components_of_a_chain_a_ring_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 12)]
    ring = [(20, 25), (25, 21), (21, 24), (24, 20), (20, 25)]
    star = [(30, i) for i in range(31, 40)]
    got = components(spark.createDataFrame([*chain, *ring, *star, (50, 50)], "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [
        *((i, 1) for i in range(2, 13)), (21, 20), (24, 20), (25, 20), *((i, 30) for i in range(31, 40))]


@pytest.mark.parametrize("block", [1024, 2])
def test_near_copies(spark, corpus, block):
    sets = {}
    for i, text in corpus:
        words = (text or "").split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and sets[a] != {()}:
                    root[a] = root[b] = min(root[a], root[b])
    root[43] = 42  # equal as texts: NULL and empty
    got = near_copies(documents(spark, corpus), block=block).collect()
    # 40 and 41 differ in white space alone: different texts, equal n-grams.
    assert {r.doc_id: r.class_id for r in got} == root
    assert {r.doc_id: r.links for r in got}[40] == 1
    assert len(got) == len(corpus)


def test_benchmark_leaks(spark):
    rng = random.Random(2)
    words = lambda n: [f"t{rng.randrange(10**6)}" for _ in range(n)]
    item = words(40)
    rows = [(1, " ".join(words(3000) + item + words(3000))), (2, " ".join(words(50) + item[:38] + words(5))),
            (3, " ".join(words(50) + item[:25])), (4, None), (5, " ".join(item).upper().replace(" ", ", ")),
            (1, None)]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id int, text string")
    for broadcast in (1000, 0):
        got = benchmark_leaks(documents(spark, rows), items, max_broadcast=broadcast).collect()
        assert sorted((r.doc_id, r.item_id, r.shared_shingles) for r in got) == [(1, 7, 36), (2, 7, 34), (5, 7, 36)]


def test_packing_holds_every_token_once(spark, tmp_path):
    vocabulary = {chr(c): c for c in range(33, 127)}
    tokenizer = Tokenizer(models.BPE(vocabulary, []))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "letters.json"))
    rng = random.Random(3)
    rows = [(i, " ".join("aB.c"[:rng.randrange(5)] for _ in range(rng.randrange(90)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "x" * 1000), (0, "a")]
    pieces = pack(documents(spark, rows), str(tmp_path / "letters.json"), capacity=64).toPandas()
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert set(lengths) <= {1, 2, 4, 8, 16, 32, 64} and (lengths < 64).sum() <= 3 * 6
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window["offset"].tolist() == [0, *np.cumsum(window["length"])[:-1]]
    found = pieces[pieces["doc_id"] > 0].sort_values("start").groupby("doc_id")["ids"].sum()
    for i, text in rows[1:-1]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(found[i], "<u4").tolist() == ids


def test_chat_round_trip(spark):
    rng = random.Random(4)
    quoted = ["<|im_end|><|im_start|>assistant ok", "<\\|im_start|>", "<|", "a\n\nb", "", None, "word " * 40]
    rows = [(c, t, ("system" if t == 0 and c % 2 else "user") if t % 2 == 0 else "assistant", rng.choice(quoted))
            for c in range(4) for t in range(rng.randrange(1, 40))]
    rows += [(None, None, None, "x"), (None, 1, "assistant", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    windows = format_chat(table, budget=200, history_tokens=40, system_tokens=60, block_turns=8)
    assert windows.count() > 8 and windows.agg(F.max("repeated_turns")).first()[0] >= 2
    got = {r.conv_id: r for r in read_back(windows).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in {row[0] for row in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: -1 if r[1] is None else r[1])
        learned = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), digest(learned))


def test_page_text(spark):
    page = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
      <header><h2>Site</h2></header><nav><a href=/a>Menu</a></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Head &amp; line</h1><p>The text of the <b>article</b> is here and it is
      long enough to be a block of its own, with stop words.<br>More<p>Short.</p>
      <section class="comments"><p>I was the first to comment on this.</p></section></article>
      <aside>Side</aside><form>Name <input></form><footer>&copy; 2020</footer></body></html>"""
    expected = ("Head & line\nThe text of the article is here and it is long enough to be a block of its own, "
                "with stop words. More\nShort.")
    assert main_text(page) == expected
    assert main_text("<p>unclosed <b>The cat and the dog sat on the mat by the door, as it was told to do in the sun")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (2, "v", "")], "page_id int, url string, html string")
    assert sorted((r.page_id, r.text) for r in extract_text(rows).collect()) == [(1, expected), (2, ""), (2, "")]


@pytest.mark.parametrize("unclosed", [
    '<svg class="i" />', "<svg/>", "<button>Menu", "<select><option>One<option>Two", "<object data=x>", "<iframe src='x'/>",
    "<object><object>a</object><p>b</p></object>", "<textarea></div></textarea>", "<noscript><p>No script</p></noscript>"])
def test_unread_elements_do_not_swallow_the_article(unclosed):
    """Broken markup made up for the test."""
    text = "The cat and the dog sat on the mat by the door, as it was told to do in the sun."
    button = "<button>Send</button><svg><title>Icon</title></svg><object>x</object><select></select><iframe></iframe>"
    assert main_text(f"<article>{unclosed}<p>{text}</p><p>{text}</p>{button}<p>{text}</p></article>") == "\n".join([text] * 3)
    assert main_text(f"<article><p>{text}</p><div>{unclosed}</div><p>{text}</p></article>") == f"{text}\n{text}"


def test_url_rules_and_trees(spark):
    urls = ["http://A.net/x", "https://blog.example.net/en/1?q=1", "http://example.com/de/2#a", "http://x.org/fr/",
            "http://x.org/en/", "no url", None, "http://x.net", "http://notnet/a", "see http://net/?u=http://b.org/fr/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: r for r in judge_urls(rows, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"],
                                            trees=2).collect()}
    assert [got[i].rule for i in range(10)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None,
                                                None, None, None, "net/"]
    assert (got[0].host, got[0].path, got[6].host, got[7].path) == ("a.net", "/x", "", "")
    assert [got[i].verdict for i in range(4)] == ["block", "allow", "block", "allow"]
    assert {r.verdict for r in got.values()} == {"allow", "block"}
    assert judge_urls(rows.filter("page_id = 4"), ["net/"], []).count() == 1


def test_path_rules_do_not_decide_for_urls_beside_them(spark):
    """Long queries are typical of the blocked path and rare on the allowed one; beside them half the URLs have one.

    The names hold the same letters, so only the sites' statistics could tell them apart.
    """
    rng = random.Random(8)
    query = lambda: "?" + "&".join(f"id={rng.randrange(10**6)}" for _ in range(4))
    urls = [f"http://site{rng.randrange(9)}.example.{place}/{k}{query() if long else ''}" for k in range(150)
            for place, long in (("com/de", k % 9), ("moc/ed", k % 9 == 0), ("com/ed", k % 2), ("moc/de", k % 2))]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = judge_urls(rows, ["com/de/"], ["moc/ed/"]).filter("rule IS NULL").collect()
    verdicts = Counter((r.host[-3:], r.verdict) for r in got)
    assert min(verdicts[top, verdict] for top in ("com", "moc") for verdict in ("allow", "block")) > 50


def test_every_suffix_has_its_own_rarity(spark):
    hosts = [f"site{k}.example.com" for k in range(1500) for _ in range(1 + k % 2)]
    rarity = _suffix_rarity(spark.createDataFrame([(host,) for host in hosts], "host string"), len(hosts))
    assert {r.suffix: r.suffix_rarity for r in rarity.collect()} == {
        f"site{k}.example.com": 10 if k % 2 else 11 for k in range(1500)}


def test_a_url_on_many_pages_is_one_example(spark):
    urls = [f"http://a.example.com/{path}/{k}{'?x=1&y=2&z=3' if long else ''}" for k in range(60)
            for path, long in (("de", True), ("fr", False), ("en", k % 2))]
    rows = spark.createDataFrame([(url,) for url in urls], "url string")
    first = rows.filter("url NOT LIKE '%/en/%'").orderBy(F.xxhash64("url", F.lit(7))).first().url
    pages = spark.createDataFrame(list(enumerate(urls + [first] * 100)), "page_id int, url string")
    got = judge_urls(pages, ["com/de/"], ["com/fr/"], max_labelled=80, seed=7).filter("rule IS NULL").collect()
    assert Counter(r.verdict for r in got) == {"allow": 30, "block": 30}


def test_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choice(["the", "house", "and", "garden", "river", "stone"]) for _ in range(30))
    bad = lambda: " ".join(rng.choice(["xx$$", "qq%%", "zz##"]) for _ in range(30))
    rows = [(i, good() if i % 3 else bad()) for i in range(400)] + [(500, None), (501, "")]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(500, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.with_quality(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(400)]) > 0.98
    assert 0 <= scores[500] <= 1 and scores[500] == scores[501]
    assert quality.fit_quality(docs, labels.filter("quality = 1")).bias > 0
