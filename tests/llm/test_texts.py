"""Text operators against plain Python, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tallyspark.llm.bpe import default_vocabulary, encode_and_decode
from tallyspark.llm.licenses import NOTICES, PHRASES, compile_template, scan_licenses, scanner
from tallyspark.llm.mixing import mix_sources, mixed_rows
from tallyspark.llm.personal_data import find_personal_data, mask_personal_data
from tallyspark.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, lang string, source string, size long"


def made_up_rows() -> list[tuple]:
    """Random words with near copies, exact copies, a shared passage and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=4)) for _ in range(500)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(40)]
    for i in range(30):
        base = rng.choice(texts[:10]).split(" ")
        for _ in range(rng.randint(0, 4)):
            base[rng.randrange(len(base))] = rng.choice(words)
        texts.append(" ".join(base))
    texts += [f"{rng.choice(words)} {passage} {' '.join(rng.choices(words, k=50))}" for _ in range(8)]
    texts += [None, None, "", " \n", "one", "one", "a b c d", "a b c d e", "x " * 3000, "日本語 " * 90]
    rows = [(i, text, "en", f"s{i % 4}" if i % 9 else None, 7) for i, text in enumerate(texts)]
    return rows + [rows[3], (None, texts[1], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_repeats_match_every_window(docs, empty):
    texts = [(r[1] or "").encode() for r in made_up_rows()]
    seen: dict[bytes, int] = {}
    for text in texts:
        for i in range(len(text) - 199):
            seen[text[i:i + 200]] = seen.get(text[i:i + 200], 0) + 1
    want = []
    for row, text in zip(made_up_rows(), texts):
        cut = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                cut[i:i + 200] = True
        spans = int((np.diff(cut.astype(int), prepend=0) == 1).sum())
        want.append((row[0], len(text), int(cut.sum()), spans, bytes(b for b, c in zip(text, cut) if not c)))
    got = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert remove_repeats(empty).count() == 0


def test_tokens_match_the_vocabulary_library(spark, docs, empty):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(default_vocabulary())
    plain.no_truncation()
    plain.no_padding()
    odd = [(-1, "It's  10 000\t\n\n x​<|endoftext|> ٣٤ 👩‍👩 ", None, None, 0), (-2, "a" * 30_000, None, None, 0)]
    for row in encode_and_decode(docs.union(spark.createDataFrame(odd, SCHEMA))).collect():
        ids = plain.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == plain.decode(ids, skip_special_tokens=False)
    assert encode_and_decode(empty).count() == 0


def test_license_templates(spark):
    texts = ["Released under the MIT License.", "apache license, version 2", None, "",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this to deal in it without restriction",
             "GNU General Public License as published by the Free Software Foundation; either version 3"]
    rows = scan_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")).collect()
    found = {r["doc_id"]: r["licenses"] for r in rows}
    assert [found[i]["base_labels"] for i in range(6)] == ["mit", "apache", "", "", "", "gpl"]
    assert [found[i]["labels"] for i in range(6)] == ["mit,mit-notice", "apache", "", "", "mit-text", "gpl,gpl-3.0"]
    assert (found[0]["n_words"], found[0]["first_word"], found[2]["first_word"]) == (5, 3, None)
    template = compile_template("t", "a [[b c]] {{x:1-2}} d")
    accepts = {s: template.accepts(s.encode().split(), 0) for s in ("a b c x d", "a x d", "a x y d", "a d", "a x y z d", "a b c")}
    assert list(accepts.values()) == [True, True, True, False, False, False]


def test_license_wording_in_full():
    find = scanner(PHRASES, NOTICES)
    cc, gpl = "licensed under a Creative Commons Attribution", "General Public License as published by the Free Software Foundation, either version"
    bsd = re.sub(r"\[\[|\]\]", "", NOTICES["bsd-3-clause"]).replace("{{holder:1-12}}", "the copyright holder")
    want = {f"{cc} 4.0 International License": "cc-by", f"{cc}-ShareAlike 2.5 License": "cc-by", f"{cc}-NonCommercial-NoDerivs 3.0": "cc-by-nc",
            f"{cc}-NoDerivatives 4.0": "cc-by-nd", f"GNU Lesser {gpl} 3": "gpl,lgpl-3.0", f"GNU Lesser {gpl} 2.1": "gpl,lgpl-2.1",
            f"GNU Affero {gpl} 3": "agpl-3.0,gpl", f"GNU {gpl} 3": "gpl,gpl-3.0", NOTICES["mit-whole"].replace("[[including the next paragraph]]", ""): "mit-text,mit-whole",
            bsd: "bsd,bsd-3-clause", bsd.replace("endorse", "praise"): "bsd"}
    assert {text: find(text.encode())[5] for text in want} == want


def test_personal_data(spark, empty):
    # Invented contact data; the card and account numbers are published test numbers.
    text = "é mail ann@example.org, card 4111 1111 1111 1111 not 4111 1111 1111 1112, ip 10.0.0.255 or 10.0.0.256, +1 (555) 010-9999, GB82 WEST 1234 5698 7654 32"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 50_000)], "doc_id int, text string")
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found[1]] == [
        ("email", "ann@example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert not found[2] and not found[3] and not found[4]
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked[1].startswith("é mail <email>, card <card> not 4111") and masked[2] is None
    assert mask_personal_data(empty).count() == 0


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers in made-up sentences; the second is cut short on purpose.
    gb, de, no = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO9386011117947"
    texts = {f"{gb} Thanks": [gb], f"{gb} EUR 50": [gb], f"Pay {gb} {de} 7 or {no} A": [gb, de, no],
             f"GB82 WEST 1234 5698 76 {de} OK": [de], f"{gb}EUR": [], f"{gb[:-1]}3 Thanks": []}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["text"]: [r["text"][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "iban"]
             for r in find_personal_data(docs).collect()}
    assert found == texts
    assert {r["text"] for r in mask_personal_data(docs.where("doc_id < 2")).collect()} == {"<iban> Thanks", "<iban> EUR 50"}


def test_mixture_meets_targets_and_repeats_itself(docs, empty):
    rows = mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    again = mix_sources(docs.repartition(5)).select("doc_id", "source", "mix.*").collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    taken, target, largest = {}, {}, {}
    for r in rows:
        assert len(r["shards"]) <= 2
        taken[r["source"]] = taken.get(r["source"], 0) + len(r["shards"]) * r["size"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest.get(r["source"], 0), r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in taken)
    assert mixed_rows(docs).count() == sum(len(r["shards"]) for r in rows)
    assert mixed_rows(empty).count() == 0
