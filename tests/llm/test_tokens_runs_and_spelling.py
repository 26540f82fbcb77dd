"""Byte tokens, periodic runs and spelling variants against plain versions on small rows the tests make up."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from sportlake.llm.byte_tokens import SPLIT, byte_tokens, decode_tokens, default_vocabulary, encode_and_decode, encode_texts
from sportlake.llm.packing import WordTokens
from sportlake.llm.periodic_runs import find_runs, lyndon_lengths, periodic_runs
from sportlake.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string, n int, ids string, runs int"
#: Rows with nulls, repeats, white space only and one long word; the other columns clash with what the operators return.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "two words"), (5, "y" * 30_000), (6, "ab " * 2000)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    return spark.createDataFrame([(i, text, "x", 1, "y", 2) for i, text in ODD], SCHEMA)


def test_byte_tokens_equal_the_library_and_decode_back(spark):
    draw = random.Random(1)
    parts = ["a", "b", "the", "in", "ing", "'s", "'", "é", "1", "!", "漢", "😀", "_", "\x00", " ", " ", "  ", "\n", "\t", "\r\n", "　"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    texts += ["".join(map(chr, range(start, start + 40))) for start in range(0, 0xD7C8, 40)]
    texts += ["<|endoftext|> stays text", "a" * 5000, " " * 900 + "b", "=" * 700, "abcab" * 300, None]
    ranks = byte_tokens(default_vocabulary()).ranks
    library = tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    rows = decode_tokens(encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_byte_tokens_of_odd_and_empty_tables(odd_documents):
    rows = decode_tokens(encode_texts(odd_documents)).collect()
    assert sorted((row.doc_id or 0, bytes(row.decoded).decode()) for row in rows) == sorted((i or 0, t or "") for i, t in ODD)
    assert sorted(map(str, encode_and_decode(odd_documents).collect())) == sorted(map(str, rows))
    assert encode_and_decode(odd_documents.limit(0)).count() == 0


def test_lyndon_lengths_match_their_definition():
    draw = random.Random(3)
    for _ in range(500):
        word = [draw.randint(0, draw.randint(1, 3)) for _ in range(draw.randint(0, 24))]
        longest = [max(end - start for end in range(start + 1, len(word) + 1)
                       if all(word[start:end] < word[cut:end] for cut in range(start + 1, end))) for start in range(len(word))]
        assert lyndon_lengths(np.array(word, dtype=np.int64)) == longest


def plain_runs(words: list, least: int) -> set[tuple[int, int, int]]:
    """All runs by comparing the words with themselves at every distance."""
    found, covered = set(), set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            # The same stretch at a multiple of its smallest period is no run of its own.
            if length >= 2 * period and (start, length) not in covered:
                covered.add((start, length))
                if length >= max(least, 3 * period):
                    found.add((start, length, period))
            start = end + 1
    return found


def repetitive(draw: random.Random, size: int) -> list[int]:
    words: list[int] = []
    while len(words) < size:
        words += [draw.randint(0, draw.randint(0, 3)) for _ in range(draw.randint(1, 9))] * draw.randint(1, 7)
    return words


def test_runs_match_a_search_at_every_distance(spark):
    draw = random.Random(4)
    texts = [repetitive(draw, draw.randint(1, 90)) for _ in range(1500)]
    for words in texts[:500]:
        assert find_runs(np.array(words), 12, 3) == plain_runs(words, 12)
    rows = [(i, "\n ".join(f"w{word}" for word in words)) for i, words in enumerate(texts)]
    for row in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"), least=12).collect():
        words, expected = texts[row.doc_id], plain_runs(texts[row.doc_id], 12)
        assert [tuple(run) for run in row.runs] == sorted(expected, key=lambda run: (run[0], run[2]))
        gone = {place for start, length, period in expected for place in range(start + period, start + length)}
        assert row.collapsed == " ".join(f"w{word}" for place, word in enumerate(words) if place not in gone)


def test_runs_of_odd_and_empty_tables(odd_documents):
    rows = periodic_runs(odd_documents).collect()
    assert Counter(row.collapsed for row in rows) == Counter({"": 3, "one": 2, "two words": 1, "y" * 30_000: 1, "ab": 1})
    assert [tuple(run) for row in rows for run in row.runs] == [(0, 2000, 1)]
    assert periodic_runs(odd_documents.limit(0)).count() == 0


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return any(longer[:cut] + longer[cut + 1:] == shorter for cut in range(len(longer)))


def test_spelling_variants_match_pairwise_comparison(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abcdeÀéz", k=draw.randint(4, 7))) for _ in range(250)} | {"q" * 3000, "q" * 2999}
    for word in sorted(words):
        cut = draw.randrange(len(word))
        words |= {word[:cut] + word[cut + 1:], word[:cut] + "x" + word[cut + 1:]}
    counts = {word: draw.choice([1, 2, 3, 4, 6, 6, 12, 30]) for word in sorted(words)}
    tokens = [word.upper() if word.isascii() and draw.random() < 0.3 else word for word, n in counts.items() for _ in range(n)]
    draw.shuffle(tokens)
    rows = [(" 7,".join(tokens[start:start + 50]),) for start in range(0, len(tokens), 50)]
    known = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    near = {word: [other for other in known if abs(len(word) - len(other)) < 2 and one_apart(word, other)] for word in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-known[other], other), default=None)
        if best and known[best] >= 2 * known[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    found = spelling_variants(spark.createDataFrame(rows, "text string")).collect()
    assert {row.word: (row.n, row.form, row.form_n, row.root, row.n_near) for row in found} == {
        word: (n, form.get(word), known.get(form.get(word)), root(word), len(near[word])) for word, n in known.items()}
    assert len(found) == len(known) and len(form) > 50


def test_spelling_variants_of_odd_and_empty_tables(odd_documents):
    assert spelling_variants(odd_documents).count() == 0
    assert spelling_variants(odd_documents.limit(0)).count() == 0


def test_words_tokenised_together_equal_whole_texts():
    words = WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    texts = ["İstanbul İ, naïve. ﬁne ǅ ª x² don't it's, ... ,. a, b. éa", "ñ̃  x\t日本語,  y ʼn 0 é.", "", " ", "new, new. New a, b",
             " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(6000))]
    # In two calls, so that the second meets words of the first.
    for part in (texts[:3], texts[3:], texts):
        ids, sizes = words.encode([text.encode() for text in part])
        whole = [[*words.tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in part]
        assert sizes.tolist() == [len(each) for each in whole]
        assert ids.tolist() == [number for each in whole for number in each]
