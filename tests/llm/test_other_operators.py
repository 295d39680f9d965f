"""Operators on vectors, tokens, pages and archives."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendlens.llm import embedding_dedup
from trendlens.llm.embedding_dedup import near_duplicate_vectors
from trendlens.llm.packing import WordIds, pack_documents, packing_plan
from trendlens.llm.page_text import extract_main_text, main_text, minimum_cut
from trendlens.llm.web_archives import read_arc, read_warc, write_warc

LONG = "A paragraph of the article that says something in many words, and so counts as text of its own. "


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 40)
    draw = np.random.default_rng(1)
    base = draw.normal(size=(20, 16))
    rows = [(k, (base[k % 20] + draw.normal(scale=0.12 * (k % 3), size=16)).tolist()) for k in range(150)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(500 + k, v) for k, v in enumerate(odd)]
    got = {r[0]: tuple(r)[1:] for r in near_duplicate_vectors(spark.createDataFrame(rows, "id int, v array<double>"), "id", "v").collect()}
    unit = np.array([v for k, v in rows if k < 500])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    label = np.arange(150)
    for _ in range(150):
        label = np.where(linked, label[None], 999).min(axis=1)
    expected = {k: (int(linked[k].sum()) - 1, int(label[k]), int(label[k]) == k) for k in range(150)}
    assert got == expected | {500 + k: (0, 500 + k, True) for k in range(len(odd))}


def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_word_ids_equal_the_tokenizer():
    whole, words = Tokenizer.from_file(vocabulary()), WordIds(vocabulary())
    odd = ["", "  ", " a  b\n c\t\td ", "x <|endoftext|> y", "a  b 　c", "it's  we'll\n\n  x = 1 ", "\x1f a \x1c b", "日本 語 🙂  🙂"]
    for text in odd:
        assert np.frombuffer(words.of(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_is_exact(spark):
    texts = {k: " ".join(["word"] * (k * 37 % 2500)) for k in range(150)} | {150: None, 151: ""}
    rows = pack_documents(spark.createDataFrame(list(texts.items()), "id int, text string"), "id", "text", vocabulary()).collect()
    whole = Tokenizer.from_file(vocabulary())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in texts.items():
        ids, at = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted(pieces[k], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 1024


def test_plan_uses_every_piece_with_little_padding():
    counts = np.random.default_rng(2).poisson(30, 1025)
    plan = packing_plan(counts, 1024)
    used = np.zeros(1025, int)
    for lengths, n in plan:
        assert sum(lengths) <= 1024
        np.add.at(used, list(lengths), n)
    counts[0] = 0
    assert (used == counts).all()
    filled = sum(sum(lengths) * n for lengths, n in plan)
    assert filled / (1024 * sum(n for _, n in plan)) > 0.98


def test_main_text_of_a_page_without_article_element(spark):
    page = f"""<html><body class="has-sidebar"><header><a href=/>Home</a> Site</header><div id="cookie-notice">{LONG}</div>
    <div id=wrap><div class=menu><a href=1>One</a></div><div class="post-body"><h1>Title &amp; more</h1><p>{LONG}<p>Short.
    <p>{LONG}<br>x<ul><li>one<li>two</ul><script>"</p>{LONG}"</script><div class="ad">{LONG}</div><p>{LONG}</div>
    <div class=sidebar><p>{LONG}</div><div id=comments><p>{LONG}</div><form><p>{LONG}<input></form></div><footer>&copy; x</footer>"""
    text = LONG.strip()
    expected = f"Title & more\n{text}\nShort.\n{text} x\none\ntwo\n{text}"
    rows = [(1, page, "u"), (2, None, None), (3, "", "u"), (4, "<p>Only a line", "u"), (5, "<nav>x</nav>", "u")]
    table = spark.createDataFrame(rows, "text int, html string, url string")
    got = extract_main_text(table, "html", ["url"]).collect()
    assert sorted(r.text for r in got) == ["", "", "", "Only a line", expected]
    assert all(r.n_chars == len(r.text) for r in got)
    assert main_text("<div>" * 3000 + "deep text here") == "deep text here"


@pytest.mark.parametrize("name", ["overflow-hidden", "content-sidebar-wrap", "no-sidebar", "sidebar", "comments"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_a_name_around_the_article_does_not_remove_it(name, tag):
    title, text = "What the article says in many more words", (4 * LONG).strip()
    page = f"""<body><div class=menu><a href=1>One</a></div><div class="{name}"><{tag}><h1>{title}</h1>
    <p>{text}</p><p>Short.</p><p>{text}</p><p class=notice>{text}</p><p>{text}</p></{tag}></div><div class="related-posts"><article><p>{LONG}</p></article></div></body>"""
    assert main_text(page) == f"{title}\n{text}\nShort.\n{text}\n{text}"


@pytest.mark.parametrize("name", ["advert", "notice", "ad-box", "newsletter-signup"])
def test_adverts_that_are_a_paragraph_go(name):
    text = (4 * LONG).strip()
    for article in ("article", "div"):
        page = f"<body><{article}><h1>Title</h1><p>{text}</p><p class='{name}'>{text} Buy!</p><p>{text}</p><p id={name}>{LONG}</p></{article}>"
        assert main_text(page) == f"Title\n{text}\n{text}"


def test_comments_longer_than_the_text_go():
    text = (4 * LONG).strip()
    comments = "".join(f"<div class=comment><p>{text} {k}</p></div>" for k in range(9))
    page = f"<body><div class=post><h1>Title</h1><p>{text}</p><p>Short.</p></div><div id=comments><h3>9 comments</h3>{comments}</div>"
    assert main_text(page) == f"Title\n{text}\nShort."


def test_formulas_stay_and_unclosed_elements_hide_nothing():
    text = LONG.strip()
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding=tex>x=2</annotation></math>"
    assert main_text(f"<article><p>{text} {formula}</p></article>") == f"{text} x=2"
    page = f"<body><div class=menu><button class=b>Menu</div><article><p>{text}</p><button>Buy</button><p>{text}</p></article><SELECT><option>a"
    assert main_text(page) == f"{text}\n{text}"


def test_minimum_cut_is_the_best_of_all_labellings():
    draw = np.random.default_rng(5)
    for _ in range(200):
        n = int(draw.integers(1, 8))
        scores = [float(s) for s in draw.integers(-4, 5, n)]
        edges = [(a, b, float(draw.integers(0, 4))) for a in range(n) for b in range(a) if draw.random() < 0.6]

        def cost(kept):
            wrong = sum(abs(s) for s, k in zip(scores, kept, strict=True) if (s > 0) != k)
            return wrong + sum(w for a, b, w in edges if kept[a] != kept[b])

        assert cost(minimum_cut(scores, edges)) == min(cost(k) for k in product((False, True), repeat=n))


def test_payloads_of_one_address_and_second_are_all_kept(spark, scratch_dir):
    """Made-up captures; every payload can be read back, and equal long ones only once."""
    draw = np.random.default_rng(4)
    long = [bytes(draw.integers(0, 256, 1000 + k, np.uint8)) for k in range(4)]
    payloads = [*long, b"", b"short", "é\r\n\r\nWARC/1.1".encode() * 100]
    rows = [
        (f"1997-01-01T00:00:0{draw.integers(2)}Z", f"http://{'ab'[draw.integers(2)]}/", "0.0.0.0", "text/html", b"HTTP/1.1 200 OK", payloads[draw.integers(len(payloads))])
        for _ in range(60)
    ]
    shape = "date string, uri string, ip string, mime string, http binary, payload binary"
    write_warc(spark.createDataFrame(rows, shape).repartition(3), f"{scratch_dir}/warc")
    got = read_warc(spark, f"{scratch_dir}/warc", with_payload=True).collect()
    digest = {p: hashlib.sha1(p).hexdigest() for p in payloads}
    assert sorted((r.date, r.uri, r.payload_digest, r.payload_bytes) for r in got) == sorted((r[0], r[1], digest[r[5]], len(r[5])) for r in rows)
    whole = {(r.date, r.uri, r.payload_digest) for r in got if r.record_type == "response"}
    for payload in payloads:
        captures = [(r[0], r[1]) for r in rows if r[5] == payload]
        latest, equal = max(captures), [r for r in got if r.payload_digest == digest[payload]]
        kinds = [r.record_type == "revisit" for r in equal]
        assert sum(kinds) == (sum(c < latest for c in captures) if len(payload) >= 1000 else 0)
        for r in equal:
            if r.record_type == "revisit":
                assert (r.refers_to_date, r.refers_to_uri, r.payload_digest) in whole
            else:
                assert r.payload == payload


def test_archives_are_converted_and_read_back(spark, scratch_dir):
    # Captures made up for the test; payloads hold the line breaks that part records.
    body = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + b"<p>\r\n\r\nWARC/1.1\r\n" * 90
    two = b"2 0 x\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    old = b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"

    def arc(about: bytes, extra: bytes, captures) -> bytes:
        head = b"filedesc://x 0.0.0.0 19970101000000 text/plain " + extra + b"%d\n%s" % (len(about), about)
        return head + b"".join(b"\n%s 1.2.3.4 %s text/html %s%d\n%s" % (u, d, extra, len(c), c) for u, d, c in captures)

    first = arc(old, b"", [(b"http://a/ b", b"19970102030405", body), (b"dns:a", b"19970102030406", b"1.2.3.4\r\n\r\n")])
    second = arc(two, b"200 - - 0 x ", [(b"http://a/", b"19980102030405", body)])
    archives = spark.createDataFrame([(bytearray(first),), (bytearray(second),), (None,)], "content binary")
    write_warc(read_arc(archives), f"{scratch_dir}/warc")
    rows = {r.uri: r for r in read_warc(spark, f"{scratch_dir}/warc", with_payload=True).collect()}
    assert {u: r.record_type for u, r in rows.items()} == {"http://a/ b": "revisit", "dns:a": "resource", "http://a/": "response"}
    kept, again = rows["http://a/"], rows["http://a/ b"]
    assert bytes(kept.payload) == body.partition(b"\r\n\r\n")[2] and again.payload is None
    assert (again.refers_to_uri, again.refers_to_date) == (kept.uri, kept.date) == ("http://a/", "1998-01-02T03:04:05Z")
    assert (again.payload_bytes, again.payload_digest) == (kept.payload_bytes, kept.payload_digest)
    assert bytes(rows["dns:a"].payload) == b"1.2.3.4\r\n\r\n"
