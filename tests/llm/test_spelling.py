"""Spelling variants against a comparison of all words, on made-up ones."""

from __future__ import annotations

import random
from collections import Counter

from tallyspark.llm import spelling
from tallyspark.llm.spelling import last_forms, spelling_variants, text_words


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    close = {w: [v for v in kept if near(w, v)] for w in kept}
    form = {}
    for w in kept:
        best = min(close[w], key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best and kept[best] >= 2 * kept[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), kept[w], len(close[w]), kept.get(form[w])) for w in kept}


def test_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 40)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeé×ö", k=rng.randint(4, 9))) for _ in range(60)]
    for _ in range(240):
        word = rng.choice(words)
        i = rng.randrange(len(word))
        words.append(word[:i] + rng.choice(["", rng.choice("abcß"), word[i] + rng.choice("abcß")]) + word[i + 1:])
    # Anagrams, which no split by letter counts can part; letters repeated beyond all bits; long words.
    words += ["".join(rng.sample("abcdefgh", 8)) for _ in range(150)] + ["a" * n for n in range(5, 14)] + ["a" * 6 + "b", "z" * 300, "z" * 301, "y" + "z" * 299]
    counts = Counter({w: rng.choice([1, 2, 3, 4, 7, 15, 40]) for w in words})
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")] * 5 + [("", "x")] * 5
    got = spelling_variants(spark.createDataFrame(rows, "word string, form string").repartition(5)).collect()
    assert len(got) == len({r["word"] for r in got})
    assert {tuple(r) for r in got} == expected(counts)


def test_more_letters_than_columns(spark):
    # Rare letters share a column, so their words look alike until letters are compared.
    words = [chr(0x4E00 + i) + "abcd" for i in range(80)] + ["abcd" + chr(0x4E00 + i) for i in range(80)]
    counts = {w: 3 + i for i, w in enumerate(words)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    assert {tuple(r) for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()} == expected(counts)


def test_words_of_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Été, don't STOP×2 ÀB"), (2, None), (3, ""), (None, "x")], "doc_id long, text string")
    assert sorted(r["word"] for r in text_words(docs).collect()) == sorted(["Été", "don", "t", "stop×", "Àb", "x"])
    assert spelling_variants(text_words(docs.limit(0))).count() == 0


def test_last_forms_of_a_long_chain(spark):
    forms = spark.createDataFrame([(str(i), str(i + 1)) for i in range(40)] + [("x", "7")], "word string, form string")
    assert {r["word"]: r["root"] for r in last_forms(forms).collect()} == {str(i): "40" for i in range(40)} | {"x": "40"}
