"""Quality rules, language identification, byte-level BPE, page text and URL filter on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from riskloom.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, Encoder, decode_ids, encode_texts, read_ranks, sentencepiece_model
from riskloom.llm.language_id import fit_languages, identify_languages
from riskloom.llm.page_text import extract_main_text, fit_labeller, labelled_pages, leaf_blocks, main_text
from riskloom.llm.quality_rules import COMMON_WORDS, judge_quality
from riskloom.llm.url_filter import filter_urls, fit_url_model, labelled_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string, lang string"


def prose(lang: str, n_words: int, seed: int) -> str:
    """Made-up sentences from a language's common words and some longer ones."""
    rng = random.Random(f"{lang}{seed}")
    longer = {"en": "washing thinking harbour", "de": "entscheidung schiffe gesellschaft", "fr": "bateaux lumière château", "es": "corazón señales caminos"}
    words = COMMON_WORDS[lang].split() + 3 * longer[lang].split()
    return " ".join(rng.choice(words) + ("." if k % 9 == 8 else "") for k in range(n_words))


def counts(text: str | None) -> tuple[int, ...]:
    """The five counts, stated one by one."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(spark):
    clean = [(k, prose("en", 300, k), "en") for k in range(30)]
    odd = [
        (100, None, "en"), (101, "", None), (102, "é ü\u00a0ß\tx\n\n x", "xx"), (103, "a b c d e " * 9, "en"), (104, " \n \n", "en"),
        (105, "one\ntwo\none\n\ntwo\nthree one\n", "en"), (None, "short", None), (0, clean[0][1], "en"),
        (106, " ".join(f"###{k}%%% |&&" for k in range(200)), "en"), (107, "x" * 100_000 + " y", "en"),
    ]
    rows = judge_quality(spark.createDataFrame(clean + odd, DOC)).collect()
    assert len(rows) == len(clean) + len(odd)
    texts = {doc_id: text for doc_id, text, _ in clean + odd}
    for row in rows:
        n_words, *_, repeated = expected = counts(texts[row["doc_id"]])
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (n_words < 10 or 100 * repeated > 20 * n_words)
    kept = {row["doc_id"] for row in rows if row["kept"]}
    assert kept == set(range(30))
    assert judge_quality(spark.createDataFrame([], DOC)).count() == 0


def test_junk_is_not_its_own_reference(spark):
    clean = [(k, prose("en", 300, k), "en") for k in range(30)]
    junk = [(100 + k, " ".join(f"#{k}{j}%% |&" for j in range(200)), lang) for k, lang in enumerate(["xx", None, "yy"])]
    found = {row["doc_id"]: row["kept"] for row in judge_quality(spark.createDataFrame(clean + junk, DOC)).collect()}
    assert {doc_id for doc_id, kept in found.items() if kept} == set(range(30))


def test_languages_are_told_apart_on_held_out_texts(spark):
    langs = ["de", "en", "es", "fr"]
    fit = [(k, prose(lang, 60, k), lang) for k, lang in enumerate(langs * 40)]
    model = fit_languages(spark.createDataFrame(fit, DOC))
    held_out = [(1000 + k, prose(lang, 60, 1000 + k), lang) for k, lang in enumerate(langs * 20)]
    odd = [(1, None, "en"), (2, "", None), (3, "12 + 30 = 42!", "en"), (4, "12", None)]
    docs = spark.createDataFrame([(*row, "old") for row in held_out + odd], DOC + ", score string")
    found = {row["doc_id"]: row for row in identify_languages(docs, model).collect()}
    assert len(found) == len(held_out) + len(odd)
    assert sum(found[doc_id]["lang_pred"] == lang for doc_id, _, lang in held_out) >= 0.97 * len(held_out)
    assert all(found[k]["lang_pred"] == "und" and found[k]["score"] == 0 for k in (1, 2, 3, 4))
    assert all(0 <= row["score"] <= 1 for row in found.values())


def test_no_labels_leave_every_language_undetermined(spark):
    docs = spark.createDataFrame([(1, "some words", None)], DOC)
    assert identify_languages(docs, fit_languages(docs)).first()["lang_pred"] == "und"


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def test_ids_equal_the_reference_tokenizer_and_decode_exactly(spark, rank_file):
    import tiktoken

    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks={token: k for k, token in enumerate(read_ranks(rank_file))}, special_tokens={}
    )
    rng = random.Random(5)
    alphabet = ["a", "the", "é", "ß", "中", "\U0001f600", " ", "  ", "\n", "\t", "\x00", "'s", "7", "<|endoftext|>", "\u00a0", "ñ", "!"]
    texts = [None, "", " ", "x" * 20_000, *("".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(300))]
    docs = spark.createDataFrame([(k, text, "old") for k, text in enumerate(texts)], "doc_id long, text string, ids string")
    for row in decode_ids(encode_texts(docs, rank_file), rank_file).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == reference.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_texts_are_encoded_together_by_one_thread(rank_file):
    encoder, calls = Encoder(sentencepiece_model(read_ranks(rank_file)), SPLIT_PATTERN), []

    class Counted:
        def encode(self, names, num_threads=-1):
            calls.append(num_threads)
            return pieces.encode(names, num_threads=num_threads)

    pieces, encoder.pieces = encoder.pieces, Counted()
    texts = ["one two", "", "two three"]
    together = encoder.encode(texts)
    assert calls == [1]
    assert together == [encoder.encode([text])[0] for text in texts]


def test_labelled_pages_are_relabelled_as_marked():
    labeller = fit_labeller(labelled_pages())
    wrong = total = 0
    for page in labelled_pages():
        blocks = leaf_blocks(page)
        marked = [any(entry.endswith("!") for entry in ancestors) for ancestors, _, _ in blocks]
        wrong += sum(bool(a) != b for a, b in zip(labeller.decode(blocks), marked, strict=True))
        total += len(blocks)
    assert wrong <= 0.03 * total


def test_text_behind_a_self_closed_svg_stays():
    for icon in ('<svg class="i"/>', "<SVG/>", '<svg aria-label="a > b" />', "<svg><path d='M0'/><text>no</text></svg>", '<svg class="i"><svg/>no</svg>'):
        assert [text for _, text, _ in leaf_blocks(f"<p>One.</p>{icon}<p>Two.</p><svg>no</svg><p>Three.</p>")] == ["One.", "Two.", "Three."]


def test_article_text_of_unseen_pages(spark):
    page = (
        '<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>'
        '<div class="cookie-banner">We store cookies on this site.</div><article><h1>Ships &amp; sails</h1>'
        "<p>The  first\n ship <b>left</b> at&nbsp;dawn, and the others followed it.<br>Slowly.<p>It came back.</p></article>"
        '<section class="comments"><h2>Comments</h2><p>I was there and saw the first ship leave the harbour.</p></section>'
        "<aside>Read more about ships in our shop.</aside><footer>&copy; ships</footer></body></html>"
    )
    expected = "Ships & sails\nThe first ship left at dawn, and the others followed it. Slowly.\nIt came back."
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (None, "u", page), (4, "u", "<nav>Menu</nav><!-- open"), (1, "u", page), (5, "u", "<p a='>" * 2000)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    for row in found:
        if row["page_id"] in (1, None):
            assert row["text"] == expected
        elif row["page_id"] in (2, 3, 4):
            assert row["text"] == ""
        assert row["n_chars"] == len(row["text"])
    assert main_text("", fit_labeller(labelled_pages()[:3])) == ""


def test_url_parts_rules_and_model(spark):
    expected = {
        1: ("WWW.Example.COM/x", None), 2: ("http://Shop.Example.COM/en/1?q=/es/", ("shop.example.com", "/en/1", "example.com/en/", "block")),
        3: ("http://a.www.example.com/en/", ("a.www.example.com", "/en/", "www.example.com/en/", "allow")),
        4: ("https://x.example.net/es/5#a?b", ("x.example.net", "/es/5", "net/es/", "block")),
        5: ("https://other.com/en/", ("other.com", "/en/", "com/", "allow")), 6: ("https://notexample.org", ("notexample.org", "", None, "allow")),
        7: ("https://grand-casino.example.org/en/8", ("grand-casino.example.org", "/en/8", None, "block")),
        8: (None, None), 9: ("", None), 10: ("ftp://com?x", ("com", "", None, None)), 11: ("a://ÀB.net/fr/://c", ("Àb.net", "/fr/://c", "net/fr/", "block")),
    }
    pages = spark.createDataFrame([(k, url, "x") for k, (url, _) in expected.items()], "page_id long, url string, verdict string")
    found = {row["page_id"]: row for row in filter_urls(pages, fit_url_model(labelled_urls(spark))).collect()}
    assert len(found) == len(expected)
    for page_id, (_, parts) in expected.items():
        row = found[page_id]
        host, path, rule, verdict = parts or ("", "", None, None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")


def test_url_model_on_words_that_it_never_saw(spark):
    """Made-up URLs; most of their words are in no label. The model is right on most of them, not on all."""
    unwanted = ["http://freebets.win/promo", "https://nakedladies.tv/videos", "https://adtech-banners.net/serve", "https://quickloans.biz/approved",
                "http://keygen-zone.org/crack", "https://casino-estrella.es/bono", "http://wettanbieter.bet/bonus", "http://pornhive.net/watch",
                "https://cheap-perfume-outlet.shop/discount"]
    harmless = ["https://www.villagechoir.org/rehearsals", "https://beekeeping.net/hives/winter", "https://stadtbibliothek-linden.de/oeffnungszeiten",
                "https://www.dentist-harris.co.uk/contact", "https://philosophy.westbrook.edu/seminars/kant", "https://papers.robotics.org/2020/grasping",
                "https://quilting-bee.org/blocks", "https://musee-du-jouet.fr/visite", "https://novelist.net/drafts"]
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(unwanted + harmless)], "page_id long, url string")
    blocked = {row["page_id"] for row in filter_urls(pages, fit_url_model(labelled_urls(spark))).collect() if row["verdict"] == "block"}
    assert len(blocked & set(range(len(unwanted)))) >= 7
    assert len(blocked - set(range(len(unwanted)))) <= 2
