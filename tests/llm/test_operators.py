"""Each operator against a plain Python version, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import fuzzy_lines, licenses, near_dup, nearest, packing, pieces, preferences, quality, repeats, wrappers

DOCS = "doc_id long, text string, kept string"  # an extra column whose name an operator uses too
ODD = [None, "", " \n\t ", "one", "É x", "same words here", "same words here"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random texts, near copies of some, a passage that several share, and odd ones."""
    rng = random.Random(5)
    base = [words(rng, rng.randint(60, 150)) for _ in range(25)]
    passage = " ".join(words(rng, 90))
    found = [" ".join(w) for w in base]
    for w in base[:8]:
        for share in (0.02, 0.06, 0.12):
            found.append(" ".join(rng.choice(w) if rng.random() < share else x for x in w))
    found += [f"{' '.join(words(rng, 30))}\n{passage}\n{' '.join(words(rng, 30))}" for _ in range(5)]
    return found + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS).repartition(3).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def test_quality_counts_and_filter(docs, texts, nothing):
    found = by_id(quality.quality_counts(docs))
    for i, text in enumerate(texts):
        w = (text or "").encode().split()
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {j + k for j, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(w), len(repeated))
        assert not found[i].kept or len(w) >= 50
    good = quality.keep_good_documents(docs)
    assert good.columns == docs.columns
    assert {r.doc_id for r in good.collect()} == {i for i, r in found.items() if r.kept}
    assert quality.quality_counts(nothing).count() == 0


def test_rules_are_ordered_by_rejections_per_cost():
    costly = quality.Rule("costly", lambda t: sum(range(3000)) < 0)
    cheap = quality.Rule("cheap", lambda t: t.n_words < 3)
    cascade = quality.Cascade([costly, cheap], sample_size=4)
    assert [cascade.keeps(t) for t in (b"a", b"a b c", b"b", b"c")] == [False, True, False, False]
    assert cascade.rules == [cheap, costly]


def test_packing_keeps_every_token_once(docs, texts, nothing):
    capacity = packing.Capacity(tokens=100, documents=3)
    rows = packing.pack_documents(docs, capacity=capacity).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert len(own) <= 3 and sum(r.length for r in own) <= 100
        assert [r.offset for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
    assert packing.pack_documents(nothing).count() == 0


def test_placing_respects_attention_cost():
    lengths = np.array([50, 50, 40, 30, 10, 10])
    for by in ("residual", "dot"):
        bins, _ = packing.place(lengths, packing.Capacity(100, attention=3000, weights=(1, 1, 1), by=by))
        assert all((lengths[bins == b] ** 2).sum() <= 3000 for b in set(bins))


def shingles(text: str | None, size: int) -> frozenset:
    w = (text or "").encode().lower().split()
    return frozenset(zip(*(w[i:] for i in range(size)))) if len(w) >= size else frozenset([tuple(w)] if w else [])


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    sets = [shingles(t, 2) for t in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = by_id(near_dup.near_duplicates(docs, words=2))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(sets))}
    assert near_dup.keep_one_of_each_group(nothing).columns == nothing.columns


def test_bin_sizes_rule_out_only_sets_that_are_not_similar():
    rng = np.random.default_rng(3)
    for n in (5, 400, 100_000):
        one = rng.integers(0, 2**64, n, np.uint64)
        for share in (0.0, 0.5, 0.88, 0.9, 1.0):
            other = np.concatenate([one[:int(n * share)], rng.integers(0, 2**64, n - int(n * share), np.uint64)])
            bins = [np.frombuffer(near_dup.bin_sizes(x), np.uint8)[None] for x in (one, other)]
            common = len(np.intersect1d(one, other))
            possible = near_dup.may_be_similar(*bins, 80)[0]
            assert possible or 100 * common < 80 * (2 * n - common)
            assert not possible or share or n > 10_000


def test_repeated_strings_match_a_count_of_all_windows(docs, texts, nothing):
    length = 60
    data = [(t or "").encode() for t in texts]
    times = Counter(d[p:p + length] for d in data for p in range(len(d) - length + 1))
    found = by_id(repeats.remove_repeats(docs, length, batches=3).select("doc_id", "kept", "removed"))
    for i, d in enumerate(data):
        covered = {q for p in range(len(d) - length + 1) if times[d[p:p + length]] > 1 for q in range(p, p + length)}
        assert bytes(found[i].kept) == bytes(b for p, b in enumerate(d) if p not in covered)
    assert repeats.cut_repeats(docs).columns == docs.columns
    assert repeats.remove_repeats(nothing).count() == 0


def test_only_windows_at_the_edge_of_a_repeat_are_counted_one_by_one(spark, monkeypatch):
    text = " ".join(words(random.Random(6), 600))
    rows = [(1, text, ""), (2, f"{text[:1500]}#{text[1501:]}", "")]
    counted, count = [], repeats.window_hashes

    def windows(*args):
        counted.append(count(*args).count())
        return count(*args)

    monkeypatch.setattr(repeats, "window_hashes", windows)
    found = by_id(repeats.remove_repeats(spark.createDataFrame(rows, DOCS), 400))
    assert [len(found[i].removed) for i in (1, 2)] == [2, 2]
    assert 0 < sum(counted) <= 8 * repeats.STEP


def test_lines_repeated_exactly_or_nearly(spark, nothing):
    rng = random.Random(2)
    line, other = " ".join(words(rng, 60)), " ".join(words(rng, 40))
    rows = [(1, f"{line}\n{other}", ""), (2, f"  {line.upper()} \nnew", ""), (3, line + "s", ""), (4, None, ""), (5, " \n", "")]
    left = by_id(fuzzy_lines.remove_repeated_lines(spark.createDataFrame(rows, DOCS)))
    assert left[1].text == f"{line}\n{other}" and left[4].text is None and left[5].text == " \n"
    assert left[2].text == "new" and 3 not in left
    assert fuzzy_lines.remove_repeated_lines(nothing).count() == 0


def edited(rng: random.Random, line: str, edits: int) -> str:
    """The line with some characters replaced, left out or added."""
    found = list(line)
    for at in rng.sample(range(len(line)), edits):
        found[at] = rng.choice(["", "x", found[at] + "y"])
    return "".join(found)


def test_lines_alike_are_found_among_all_pairs(spark):
    """Lines of 5 to 60 words and copies with one changed word or up to a tenth of edits, all made up for the test."""
    rng = random.Random(8)
    lines = []
    for i in range(240):
        w = words(rng, 5 + i % 56)
        changed = rng.randrange(len(w))
        line = " ".join(w)
        lines += [line, " ".join(w[:changed] + words(rng, 1) + w[changed + 1:]), edited(rng, line, rng.randint(1, len(line) // 10))]
    df = spark.createDataFrame([(i, line, "") for i, line in enumerate(lines)], DOCS).cache()
    a, b = df.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), df.select(F.col("doc_id").alias("b"), F.col("text").alias("y"))
    pairs = a.repartition(8).join(b, F.expr("a < b and 10 * abs(length(x) - length(y)) <= greatest(length(x), length(y))"))
    root = list(range(len(lines)))
    for r in sorted(pairs.where("levenshtein(x, y, int(greatest(length(x), length(y)) / 10)) >= 0").select("a", "b").collect()):
        old, new = max(root[r.a], root[r.b]), min(root[r.a], root[r.b])
        root = [new if x == old else x for x in root]
    want = {i for i, r in enumerate(root) if r != i}
    found = {r.doc_id for r in fuzzy_lines.repeated_lines(df).collect()}
    df.unpersist()
    assert len(want) > 350 and found <= want and len(found) >= 0.99 * len(want)


def test_license_phrases_and_notices(spark, nothing):
    rows = [(1, "Under the MIT license. (Licensed under the Apache License, Version 2.0)", ""), (2, None, ""),
            (3, "x\nThis work is licensed under the GNU General Public License, version 3.", ""), (4, "mit nc license", "")]
    found = by_id(licenses.licenses(spark.createDataFrame(rows, DOCS)))
    assert found[1][1:7] == (12, 2, 0, 7, "apache-2,mit", "apache-2,mit")
    assert found[2][1:7] == (0, 0, None, None, "", "") and found[4].labels == ""
    assert (found[3].base_labels, found[3].labels) == ("", "gpl-3") and 0 < found[3].score <= 1
    assert licenses.licenses(nothing).count() == 0


def test_licenses_are_told_from_their_neighbours(spark):
    gpl = "under the terms of the GNU General Public License as published by the Free Software Foundation; either version {} of the License"
    texts = {
        gpl.format(2): "gpl-2", gpl.format(3): "gpl-3", "GNU General Public License version 2": "gpl-2",
        "GNU General Public License, version 3": "gpl-3", "Creative Commons Attribution 4.0 International License": "cc-by",
        "Creative Commons Attribution 3.0 Unported": "cc-by", "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa", "Creative Commons Attribution-NoDerivatives 4.0": "cc-by-nd",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd"}
    found = by_id(licenses.licenses(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)))
    assert {t: found[i].labels for i, t in enumerate(texts)} == texts


def test_nearest_vectors_find_nine_in_ten(spark):
    rng = np.random.default_rng(4)
    made = rng.standard_normal((2000, 16))
    made[:200] = made[0]  # equal vectors: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(df, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for query in range(0, 2000, 100):
        scores = made @ made[query]
        want = [i for i in np.lexsort((np.arange(2000), -scores.round(9))) if i != query][:20]
        hits += len({*want} & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 400 and len(found) == 400
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == list(range(1, 21))


def test_pieces_equal_the_library_and_decode_back(docs, texts):
    model = pieces.read_pieces()
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = by_id(pieces.decode_ids(pieces.encode_texts(docs, model), model))
    for i, text in enumerate(texts):
        assert found[i].text == text and found[i].ids == (None if text is None else library.encode(text))


def test_preference_pairs_share_their_prompt(spark):
    hello, good, bad = ("user", "hi"), ("assistant", "good"), ("assistant", None)
    df = spark.createDataFrame([(1, [hello, good], [hello, bad]), (2, None, [hello]), (3, [hello], [hello])],
                               f"pair_id long, chosen {preferences.TURNS}, rejected {preferences.TURNS}")
    found = by_id(preferences.preference_examples(df))
    assert found[1].prompt == "<|user|>\nhi<|end|>\n"
    assert [tuple(x) for x in found[1].chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [tuple(x) for x in found[1].rejected] == [("<|assistant|>\n", False), ("<|end|>\n", True)]
    assert (found[2].prompt, found[2].chosen, found[3].chosen, found[3].n_shared) == ("", [], [], 1)


def test_main_text_without_what_surrounds_it(spark):
    page = ("<body><header><h1>Site</h1></header><div class=menu><a href=/>Home</a></div><div class='cookie-notice'>We use</div>"
            "<div class=story><h2>Ti<b>tle</b> {0}</h2><p>One &lt;two&gt;<p>Three<br>four&nbsp; x{1}</div><aside>a</aside>"
            "<form>Mail</form><div class=comments><p>nice</div><footer>f</footer>")
    rows = [(i, "http://a.example/x", page.format(i, "<ul><li>a<li>b</ul>" * (i % 2))) for i in range(4)]
    rows += [(9, None, None), (10, "http://b.example", "plain &amp; simple")]
    found = by_id(wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert found[0].text == "Title 0\nOne <two>\nThree four x"
    assert found[1].text == "Title 1\nOne <two>\nThree four x\na\nb"
    assert (found[9].text, found[10].text) == ("", "plain & simple")


def test_pages_of_one_host_with_and_without_an_article(spark):
    pages = ["<article><p>One</p></article><div><p>More</p></div>", "<div class=story><p>Two</p></div>", "<p>Three</p>"]
    rows = [(i, url, page) for i, (url, page) in enumerate((u, p) for u in ("http://a.example/x", None) for p in pages)]
    found = by_id(wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")))
    assert [found[i].text for i in range(6)] == ["One", "Two", "Three"] * 2


def test_links_in_an_article_stay(spark):
    page = ("<ul><li><a href=/>Home</a></ul><article><h1><a href=/x>Title</a></h1><p>Some text</p>"
            "<ul><li><a href=/y>Source</a></ul><nav><a href=/z>Next</a></nav></article>")
    found = wrappers.extract_text(spark.createDataFrame([(1, "http://a.example/x", page)], "page_id long, url string, html string"))
    assert found.first().text == "Title\nSome text\nSource"


def test_a_mark_between_all_words_does_not_make_lines_alike():
    """The words are made up for the test."""
    lines = [" | ".join(f"{name}{i}" for i in range(12)) for name in ("ash", "birch", "cedar")]
    _, number, _, _, line, key, _ = fuzzy_lines.line_windows(["\n\n".join(lines).encode()])
    assert sorted(number) == [0, 2, 4]
    found = [{*key[line == i]} for i in range(3)]
    assert all(found) and not any(a & b for a, b in combinations(found, 2))


def test_trees_with_few_vectors_and_long_queries():
    rng = np.random.default_rng(4)
    for n in (1, 3, 900):
        vectors, queries = rng.normal(size=(n, 12)), 50 * rng.normal(size=(40, 12))
        rows, scores = nearest.Tree(vectors).nearest(queries, 5)
        assert rows.shape == (40, min(n, 5))
        best = -np.sort(-(queries @ vectors.T), axis=1)[:, :5]
        assert np.isclose(-np.sort(-scores, axis=1), best).mean() > 0.95
        assert np.allclose(np.einsum("qkd,qd->qk", vectors[rows], queries), scores)


def test_no_vectors_have_no_neighbours(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, score int")
    assert nearest.nearest(none, F.lit(True)).count() == 0
