"""Corpus operators against plain versions on small rows, and on rows with nulls, repeats and odd columns."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sportlake.llm.html import USUAL_TAGS, best_region, main_text
from sportlake.llm.language_model import score_texts
from sportlake.llm.mixing import mix_documents
from sportlake.llm.near_duplicates import near_duplicates
from sportlake.llm.packing import pack_documents
from sportlake.llm.quality import judge_quality
from sportlake.llm.substrings import drop_repeated_passages, repeated_passages
from sportlake.llm.toxicity import score_toxicity, train_toxicity
from sportlake.llm.urls import Rule, WordSplitter, judge_urls
from sportlake.llm.vectors import near_duplicate_vectors

SCHEMA = "doc_id long, text string, lang string, source string, tokens string, kept int"


def prose(seed: int, n: int) -> list[str]:
    """Invented words, as the tests need many texts that share nothing by chance."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghiklmnoprstuvw", k=draw.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    base = prose(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (3, " ".join(base)), (4, None), (5, ""),
            (None, "two words"), (6, " \n\t "), (7, " ".join(prose(2, 40_000))), (8, "one"), (9, " ".join(prose(3, 120)))]
    return spark.createDataFrame([(i, text, None if i == 1 else "en", "web", "x", 1) for i, text in rows], SCHEMA)


OPERATORS = {
    "packing": pack_documents,
    "near duplicates": near_duplicates,
    "quality": judge_quality,
    "passages": repeated_passages,
    "cut passages": drop_repeated_passages,
    "mixing": lambda d: mix_documents(d, {"source": 0.5, "lang": {"en": 1.0}}),
    "language model": lambda d: score_texts(d, F.col("doc_id") == 2),
    "toxicity": lambda d: score_toxicity(d, train_toxicity(d, d.select("doc_id", F.lit(0).alias("toxic")))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd_documents, name):
    found = OPERATORS[name](odd_documents)
    if name not in ("packing", "passages"):
        assert found.count() == odd_documents.count()
    assert OPERATORS[name](odd_documents.limit(0)).count() == 0


def test_near_duplicates_match_pairwise_comparison(spark):
    draw, texts = random.Random(5), []
    for group in range(12):
        base = prose(100 + group, 80)
        for changes in (0, 0, 2, 5, 8, 12):
            words = list(base)
            for place in draw.sample(range(80), changes):
                words[place] = f"new{draw.random()}"
            texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(76)} for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == dict(enumerate(root))


def test_packed_pieces_give_back_the_tokens(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    words = sorted(set(prose(7, 200)))
    tokenizer = Tokenizer(models.WordLevel({w: i + 2 for i, w in enumerate(words)} | {"?": 0}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(path := tmp_path / "words.json"))
    texts = {i: " ".join(random.Random(i).choices(words, k=i * 7)) for i in range(30)}
    pieces = pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4),
                            str(path), length=64).collect()
    back: dict[int, dict[int, list[int]]] = {}
    for piece in pieces:
        back.setdefault(piece.doc_id, {})[piece.start] = np.frombuffer(piece.ids, "<u4").tolist()
    for i, text in texts.items():
        assert [t for start in sorted(back[i]) for t in back[i][start]] == tokenizer.encode(text).ids + [1]
    filled = [0] * (1 + max(piece.sequence_id for piece in pieces))
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled[piece.sequence_id]
        filled[piece.sequence_id] += piece.length
    assert set(filled[:-1]) == {64}


def test_vector_links_match_all_cosines(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(300, 16))
    vectors = np.repeat(centres, 10, axis=0) + rng.normal(scale=0.18, size=(3000, 16))
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    wrong = sum(found[i].n_links != n for i, n in enumerate(links))
    assert links.sum() > 5000 and wrong <= 3
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_language_model_prefers_its_own_language(spark):
    draw = random.Random(4)
    follow = {w: draw.sample(prose(8, 50), 3) for w in prose(8, 50)}

    def text(ordered: bool) -> str:
        words = [draw.choice(list(follow))]
        while len(words) < 60:
            words.append(draw.choice(follow[words[-1]] if ordered else list(follow)))
        return " ".join(words)

    rows = [(i, text(i != 0)) for i in range(200)]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"),
                                              F.col("doc_id") < 20).collect()}
    assert all(found[i].score > found[i].base_score + 20 for i in range(1, 20))
    assert found[0].score < min(found[i].score for i in range(1, 20))
    assert {r.train_tokens for r in found.values()} == {180 * 61}


def test_repeated_passage_is_cut_from_all_but_the_first(spark):
    passage = prose(50, 70)
    changed = [*passage[:30], "other", *passage[31:]]
    rows = [(i, " ".join([*prose(60 + i, 90), *(changed if i == 2 else passage), *prose(80 + i, 90)])) for i in range(4)]
    rows.append((9, " ".join(prose(99, 200))))
    cut = {r.doc_id: r.text for r in
           drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cut[0] == rows[0][1] and cut[9] == rows[4][1]
    for i in (1, 2, 3):
        assert " ".join(passage[40:60]) not in cut[i]
        assert " ".join(prose(60 + i, 90)) in cut[i] and " ".join(prose(80 + i, 90)) in cut[i]


def test_passage_is_found_whole_though_its_parts_came_first_elsewhere(spark):
    passage = prose(51, 58)
    shared = [passage[:29], passage[29:], passage, passage[:29], passage[29:], passage]
    rows = [(i, " ".join([*prose(300 + i, 40), *words, *prose(400 + i, 40)])) for i, words in enumerate(shared)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    covered = {place for r in found if r.doc_id == 5 for place in range(r.start, r.end)}
    assert {r.first_doc_id for r in found} == {2} and {r.doc_id for r in found} == {5}
    assert covered == set(range(40, 98))


def test_changed_passage_is_found_though_its_parts_came_first_and_last_elsewhere(spark):
    passage = prose(55, 58)
    changed = [f"new{i}" if i % 10 == 7 else word for i, word in enumerate(passage)]
    shared = [passage[:29], passage[29:], changed, passage[:29], passage[29:], passage]
    rows = [(i, " ".join([*prose(500 + i, 40), *words, *prose(600 + i, 40)])) for i, words in enumerate(shared)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(5, 2)]
    # The words before the first change and after the last are too few to be sure of a seed.
    assert 40 <= found[0].start == found[0].first_start <= 48 and 87 <= found[0].end <= 98


def test_passage_in_very_many_documents_is_found_in_each(spark):
    passage = " ".join(prose(52, 60))
    rows = [(i, passage) for i in range(3000)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(1, 3000))
    assert {r.first_doc_id for r in found} == {0}


def test_phrases_around_different_words_are_no_passage(spark):
    rows = []
    for i in range(300):
        first, last = prose(1000 + i, 5), prose(2000 + i, 5)
        rows += [(2 * i + j, " ".join([*prose(3000 + 2 * i + j, 20), *first, *prose(5000 + 2 * i + j, 20), *last,
                                       *prose(7000 + 2 * i + j, 20)])) for j in range(2)]
    # A passage of forty words, one of them changed, near a phrase that both have too.
    passage, phrase = prose(53, 40), prose(54, 12)
    rows += [(900 + j, " ".join([*prose(9000 + j, 30), *passage[:20], f"new{j}", *passage[21:], *prose(9100 + j, 25), *phrase,
                                 *prose(9200 + j, 30)])) for j in range(2)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.start, r.end, r.first_doc_id, r.first_start) for r in found] == [(901, 30, 70, 900, 30)]


def test_quality_keeps_prose_and_rejects_symbols_and_repeats(spark):
    rows = [(i, " ".join(prose(200 + i, 150)), "en", "web") for i in range(300)]
    rows += [(900, " ".join(f"{w}###$$" for w in prose(1, 150)), "en", "web"), (901, "again and again so " * 40, "en", "web")]
    found = {r.doc_id: r for r in judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert sum(found[i].kept for i in range(300)) >= 299
    assert not found[900].kept and not found[900].base_failed and found[901].base_failed


def test_small_sources_are_judged_by_their_whole_language(spark):
    rows = [(i, " ".join(prose(200 + i, 150)), "en", "web") for i in range(300)]
    symbols = " ".join(f"{w}###$$" for w in prose(1, 150))
    rows += [(900, symbols, "en", "small"), (901, symbols, None, "web"), (902, " ".join(prose(2, 150)), "en", "other")]
    found = {r.doc_id: r.kept for r in judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not found[900] and not found[901] and found[902]


def test_mixture_meets_its_targets(spark):
    rows = [(i, "some words here", "en" if i % 4 else "de", "a" if i % 3 else "b") for i in range(6000)]
    mixed = mix_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"),
                          {"lang": {"en": 0.5, "de": 0.5}, "source": 0.0}, share=0.3)
    total = mixed.agg(F.sum("probability")).first()[0]
    for column in ("lang", "source"):
        for row in mixed.groupBy(column).agg(F.sum("probability").alias("p"), F.avg(F.col("sampled").cast("int"))).collect():
            assert row.p / total == pytest.approx(0.5, abs=0.01)
    assert mixed.where("sampled").count() == pytest.approx(1800, rel=0.1)


def test_mixture_keeps_all_that_its_targets_allow(spark):
    rows = [(i, "some words here", "en" if i % 4 else "de") for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for wanted in (0.5, 0.75, 0.9):
        share = min(0.75 / wanted, 0.25 / (1 - wanted))
        mixed = mix_documents(documents, {"lang": {"en": wanted, "de": 1 - wanted}})
        sums = {row.lang: row.p for row in mixed.groupBy("lang").agg(F.sum("probability").alias("p")).collect()}
        assert sum(sums.values()) / 4000 == pytest.approx(share, abs=0.01)
        assert sums["en"] / sum(sums.values()) == pytest.approx(wanted, abs=0.01)


def test_toxicity_finds_unseen_spellings(spark):
    # "grumblat" is an invented insult; its endings vary between training and test.
    rows = [(i, " ".join([*prose(i, 30), f"grumblat{'abcdefgh'[i % 8]}" if i % 2 else "fine", *prose(i + 5000, 30)]), i % 2)
            for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(labelled.drop("toxic"), labelled.drop("text"))
    test = [(i, " ".join([*prose(i + 9000, 40), "grumblatxy" if i % 2 else "fine"])) for i in range(60)]
    found = score_toxicity(spark.createDataFrame(test, "doc_id long, text string"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in found) >= 57


def test_urls_follow_the_longest_rule_then_their_words(spark):
    urls = ["https://a.example.com/en/x?y", "http://www.example.com/en/", "http://news.net/es/1", "no url", None,
            "https://Best-Casino.org/play", "https://casinoplay.org/", *(f"https://garden{i}.org/plants" for i in range(9))]
    rules = [Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"), Rule("net/es/", "block")]
    found = {r.page_id: r for r in judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [found[i].rule for i in range(5)] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None]
    assert [found[i].verdict for i in range(7)] == ["block", "allow", "block", "allow", "allow", "block", "block"]
    assert found[5].host == "best-casino.org" and found[5].path == "/play" and found[8].verdict == "allow"
    assert WordSplitter({"cheap": 5, "pills": 5}).split("cheappills") == ["cheap", "pills"]


def test_rare_host_words_count_beside_many_frequent_ones(spark):
    # Two made-up hosts share 60,000 words in their paths; one other host has an unwanted word of its own.
    letters = "bcdfghklmnprstvwxz"
    words = ["".join(word) for word in itertools.islice(itertools.product(letters, repeat=4), 60_000)]
    urls = [f"http://{host}.org/" + "/".join(words[i:i + 2000]) for host in ("garden", "meadow") for i in range(0, 60_000, 2000)]
    rows = [*enumerate([*urls, "http://warez-x.org/", "http://warez-x.org/", "http://10.0.0.1/a", "", None]), (None, "http://.")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), []).collect()
    assert len(found) == len(rows)
    assert [r.host for r in found if r.verdict == "block"] == ["warez-x.org"] * 2
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(empty, []).collect() == []


def test_main_text_leaves_out_what_surrounds_it():
    html = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First  <b>bold</b>
    words.</p><script>var a = "<p>no</p>";</script><p>Second.<div id="comments"><p>me too</p></div></article>
    <footer>About us</footer></body></html>"""
    assert main_text(html, USUAL_TAGS) == "Head & line\nFirst bold words.\nSecond."
    assert main_text("", USUAL_TAGS) == main_text("<nav>a b</nav>", USUAL_TAGS) == ""
    for name in ('class="content has-sidebar"', 'class="post no-ads"', 'id="share-price-report"'):
        page = f"<body><div {name}><article><p>Some long words here.</p><ul><li>a<li>b<li>c</ul></article></div></body>"
        assert main_text(page, USUAL_TAGS) == "Some long words here.\na\nb\nc"
    assert main_text('<p>Words in a row.</p><div class="site-footer ad-box">Buy</div>', USUAL_TAGS) == "Words in a row."
    assert best_region([-1, 2, -1, 3, -5, 1]) == (1, 4)
