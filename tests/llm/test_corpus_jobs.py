"""Corpus jobs against plain Python versions, on made-up rows with odd cases: NULLs, empty, repeated and very long texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playtrace.llm import (exact_copies, main_text, packing, repeated_passages, secrets, similar_documents,
                           source_mix, url_filter, web_archives)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Made-up texts: random words, copies with edits, a shared passage, white-space variants and edge cases."""
    pick = random.Random(5)
    names = ["".join(pick.choices("abcdefgé", k=pick.randint(1, 7))) for _ in range(400)]
    passage = pick.choices(names, k=60)
    texts: list[str | None] = [None, "", " \n ", "one two", "One  two", "a " * 60, "x" * 50_000, "Ünï " * 3000, "last\n"]
    for _ in range(12):
        words = pick.choices(names, k=pick.randint(5, 200))
        texts.append(" ".join(words))
        for edits in (1, 2, 9):
            copy = list(words)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = pick.choice(names)
            texts.append("\n".join(copy).upper() if edits == 1 else " ".join(copy))
        texts.append(" ".join(words[:40] + passage + words[40:]))
    return texts + texts[3:14]


TEXTS = _texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "en", i, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size long, known long")


@pytest.fixture(scope="module")
def pages(spark):
    start = "WARC/1.0\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"  # made up to look like a record inside a page
    rows = [(1, "http://A.example.org/en/12?x=1", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "no host\r\nWARC/1.0\r\n", None), (4, "x://a.com/de/", ""),
            (5, "http://www.bad.net/p/?utm_source=f#top", "before " + start + start), (6, "https://bad.net/p", "é" * 9 + start), (7, "http://com", "end")]
    return spark.createDataFrame([(*r, "w") for r in rows], "page_id long, url string, html string, block string")


def test_exact_copies(documents):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r[1:]) for r in exact_copies.exact_copies(documents, capacity=5).collect()} == expected
    # Hashes that collide are told apart by the texts.
    assert {r[0]: tuple(r[1:]) for r in exact_copies.exact_copies(documents, 5, F.length("text") % 3).collect()} == expected
    assert exact_copies.without_copies(documents).count() == len(groups)


def test_directory_splits_only_overfull_buckets():
    owner = exact_copies.split_buckets({0: 6, 1: 6, 4000: 3}, 8)
    assert owner[0] != owner[1] and owner[2048] == owner[4095] == 2048


def test_repeated_passages(documents):
    words = [WORD.findall(t or "") for t in TEXTS]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in repeated_passages.without_repeated_passages(documents).collect()}
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        assert got[i].kept_text == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert {j for s in got[i].spans for j in range(s.start, s.end)} == gone and got[i].n_words == len(w)


def test_similar_documents(documents):
    def shingles(text):
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 4 * len(a & sets[j]) >= 3 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_documents(documents).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_source_mix_is_near_its_targets(documents):
    rows = source_mix.source_mix(documents).collect()
    assert sorted(rows) == sorted(source_mix.source_mix(documents).collect())
    taken, target, size = Counter(), {}, {r.doc_id: len(WORD.findall(TEXTS[r.doc_id] or "")) for r in rows}
    for r in rows:
        assert r.size == size[r.doc_id] and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1
    assert all(abs(taken[s] - t) <= 2 * source_mix.BLOCK_WORDS for s, t in target.items())


def test_source_mix_keeps_tiny_sources(spark):
    rows = [(0, "large", "word " * 20_000), *((i, f"tiny{i}", "word " * i) for i in range(1, 60))]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert all(r.taken == 2 * r.size == r.target for r in source_mix.source_mix(documents).collect() if r.doc_id)
    assert {r.doc_id for r in source_mix.mixed_documents(documents).collect()} == set(range(60))


def test_apportionment_gives_seats_to_highest_quotients(spark):
    votes = [(1, 53), (2, 24), (3, 23), (4, 0)]
    quotients = sorted(((v / (2 * k - 1), -p) for p, v in votes for k in range(1, 20)), reverse=True)
    for seats in (0, 1, 7, 15):
        won = Counter(-p for _, p in quotients[:seats])
        df = spark.createDataFrame([(0, p, v, seats) for p, v in votes], "g long, p long, votes long, seats long")
        assert {r.p: r.won for r in source_mix.apportion(df, ["g"], ["p"]).collect()} == {p: won[p] for p, _ in votes}


def test_packing(documents):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = [np.array(e.ids + [0], "<u4") for e in Tokenizer.from_file(file).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]
    sequences, pieces = defaultdict(list), Counter()
    for r in packing.pack(documents, file).collect():
        assert r.start == 2048 * r.piece and zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        pieces[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces == {i: len(x) for i, x in enumerate(ids)}
    for parts in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:])) and sum(n for _, n in parts) <= 2048
    assert len(sequences) <= 1 - -sum(map(len, ids)) // 2048


def test_packing_fills_a_sequence_with_several_short_pieces():
    sizes = np.array([1948, 1940, 45, 40, 35, 35, 30, 23])
    assert np.bincount(packing.complete_bins(sizes, 2048), weights=sizes).tolist() == [2048, 2048]


def test_secrets(spark):
    # Made-up credentials.
    texts = [None, "é token = 'abc123' x", "api-key: zzzzzzzz apikey:short", "AKIA" + "Q7" * 8 + " AKIA123", "f0" * 12 + "g", "Xk9vQ2mZ7rT4bL8wN1cJ5h",
             "aninventedlongwordwithoutdigits", "password: token: abcdefgh", "12345678901234567890123"]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    got = [r[0] for r in rows.select(secrets.spans_text(F.col("spans"))).collect()]
    assert got == ["", "assign:2:17", "", "access:0:20", "hex:0:24", "random:0:22", "", "", ""]


def _plain_spans(text):
    """Known secrets by Python's own regular expressions."""
    kinds = [("assign", re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)),
             ("access", re.compile("AKIA[A-Z0-9]+")), ("hex", re.compile("[0-9a-f]+"))]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, form) in enumerate(kinds) for m in form.finditer(text)
             if (len(m[2]) >= 6 if kind == "assign" else len(m[0]) >= (20 if kind == "access" else 24))]
    return sorted(found)


def test_known_secrets_match_plain_search(spark):
    # Random pieces of made-up credentials, so that kinds meet and overlap.
    dice = random.Random(8)
    pieces = ["token", "Password", "api_key", "apikey", " ", "=", ": ", '"', "'", "AKIA", "Q7", "f0a1" * 3, "0123456789abcdef", "é\U0001f600", "\n", "Zk3-", "x."]
    texts = ["".join(dice.choices(pieces, k=dice.randint(1, 60))) for _ in range(600)]
    for r in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        assert [tuple(s) for s in r.known] == _plain_spans(texts[r.doc_id])
        assert set(r.known) <= set(r.spans) and r.spans == sorted(r.spans)
        new = [s for s in r.spans if s.kind == "random"]
        assert not any(a.start < b.end and b.start < a.end for a in new for b in r.spans if a is not b)


def test_a_text_of_very_many_secrets(spark):
    # Made-up keys and assignments.
    text = " ".join(f"n{i} token=abc{i:06} Xk9vQ2mZ7rT4bL8wN1c{i:05}" for i in range(30_000))
    started = time.monotonic()
    (row,) = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert len(row.known) == 30_000 and len(row.spans) == 60_000 and row.spans[0].start == 3 and row.spans[-1].end == len(text)
    assert time.monotonic() - started < 60


def test_secrets_of_lower_case_letters_and_digits(spark):
    # Made-up keys.
    pick = random.Random(3)
    before = ["", "key-", "x=", "my_", "a/b+"]
    keys = [(b, "".join(pick.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20 + i % 21))) for b in before for i in range(420)]
    words = ["internationalization2024", "a-title-of-several-words-from-2024", "the/path/to/some/page_12"]
    texts = [f"é {b}{k} z" for b, k in keys] + words
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in rows.collect()}
    found = Counter(b for i, (b, k) in enumerate(keys) if any(s.start <= 2 + len(b) and s.end == 2 + len(b + k) for s in spans[i]))
    assert all(found[b] >= 0.98 * 420 for b in before)
    assert not any(spans[len(keys) + i] for i in range(len(words)))


def test_url_verdicts(spark, pages):
    unwanted = spark.createDataFrame([("http://bad.net/p/",), (None,), ("http://bad.net/p",)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, unwanted).collect()}
    assert got == {1: ("a.example.org", "/en/12", "example.org/en/1", "block"), 2: ("", "", None, "allow"), 3: ("", "", None, "allow"),
                   4: ("a.com", "/de/", "com/de/", "block"), 5: ("www.bad.net", "/p/", None, "block"), 6: ("bad.net", "/p", None, "block"),
                   7: ("com", "", None, "allow")}


def test_archives_keep_payloads_that_look_like_records(pages):
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    got = {r.page_id: r for r in web_archives.archive_round_trip(pages).collect()}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in got.items()} == {
        i: (len(h), base64.b32encode(hashlib.sha1(h).digest()).decode()) for i, h in html.items()}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 1, 4: 3}


def test_records_of_an_archive_are_found_in_one_pass(spark):
    # The record at 0 has something like a record at 10 inside, which points past the true one at 50.
    rows = [("a", 0, 50), ("a", 10, 60), ("a", 50, 90), ("a", 60, 95), ("b", 0, 10), ("b", 10, 20), ("c", 5, 10), ("c", 10, 20)]
    records = spark.createDataFrame(rows, "path string, start long, next long")
    spark.sparkContext.setJobGroup("records of an archive", "")
    try:
        found = web_archives.reachable(records)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("records of an archive")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, found.collect())) == [("a", 0), ("a", 50), ("b", 0), ("b", 10)]


def test_main_text():
    page = """<html><head><title>T</title></head><body><header><a href=/>Home</a></header><div class="cookie-notice">A long notice on the cookies
        that this site keeps.</div>%s<h1>A  title</h1><p>First &amp; long paragraph, with <b>bold</b><br>words.<p>Ok.%s<div class=sidebar>More links</div>
        <section id=comments><p>I like this text very much, thank you!</p></section><footer>&copy; someone</footer>"""
    for around in (("<article>", "</article>"), ("<div>", "</div>")):
        assert main_text.main_text(page % around) == "A title\n\nFirst & long paragraph, with bold words.\n\nOk."
    assert main_text.main_text("") == main_text.main_text("<nav>a</nav>") == ""


def test_main_text_keeps_short_lines_around_a_long_paragraph():
    long = "A long paragraph of many words. " * 16
    page = f"<body><div><a href=/>Home</a></div><div><a href=/n>News</a></div><div><h1>My title</h1><p>{long}</p><p>Short end.</p></div></body>"
    assert main_text.main_text(page) == f"My title\n\n{long.strip()}\n\nShort end."


@pytest.mark.parametrize("around", [
    '<div class="elementor-widget-container">%s</div>', '<div class="layout has-sidebar">%s</div>', '<article class="post no-sidebar">%s</article>',
    '<div class="widget">%s</div>', '<main class="banner"><div class="menu">%s</div></main>', '<div id="sidebar"><article>%s</article></div>'])
def test_main_text_in_wrappers_named_after_other_parts(around):
    text = "<h1>My title</h1><p>The first paragraph of the text.</p><p>The second paragraph of the text.</p>"
    others = '<div class="site-footer">About us</div><div class="related-posts"><article>Another text</article></div>'
    comments = f'<div id="comments">{"<article class=comment><p>I like this text very much, thank you!</p></article>" * 9}</div>'
    page = "<body>" + around % text + others + comments + "</body>"
    assert main_text.main_text(page) == "My title\n\nThe first paragraph of the text.\n\nThe second paragraph of the text."


def test_page_in_a_form():
    story = "<p>" + "A long sentence of the story goes on. " * 6 + "</p>"
    text = " ".join(("A long sentence of the story goes on. " * 6).split())
    around = "<form action=x><div class=menu>Home</div>{}<input><select><option>de</select></form>"
    assert main_text.main_text(around.format(f"<article>{story}</article>")) == text
    assert main_text.main_text(around.format(f"<div>{story * 3}</div>")) == "\n\n".join([text] * 3)
    assert main_text.main_text(f"<article>{story}<form><label>Your mail</label></form>{story}</article>") == "\n\n".join([text] * 2)


def test_table_rows_without_end_tags_stay_side_by_side():
    page = main_text._Lines()
    page.feed("<table>" + "<tr><td>one<td>two" * 500 + "</table>")
    assert len(page.lines) == 1000 and max(len(around) for _, _, around, _ in page.lines) == 3
