"""Personal data and revealing words, on texts made up for the test."""

from __future__ import annotations

import re

import pytest

from tillroll.llm import disclosure

DOCS = "doc_id long, text string, email string, doc string"  # extra columns whose names the operator uses too

# Plain forms as a person would state them, tried against invented texts only.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_valid(kind: str, value: str) -> bool:
    number = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        double = [sum(map(int, str(2 * int(c)))) for c in number[-2::-2]]
        return 16 <= len(number) <= 19 and (sum(double) + sum(map(int, number[::-2]))) % 10 == 0
    return kind == "email" or 8 <= len(number) <= 15


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def test_forms_match_their_plain_statement(spark):
    texts = [
        None, "", "é😀 a@b.c then a@b.com_x@y.org", "x@y z@w.", "a..b%+@c-d.e.f.", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.255", "1.2.3",
        "4111 1111 1111 1111", "4111-1111-1111-1112 4111111111111111", "5  5 5", "+1 (743) 555-3824.", "+1 2", "+44 20 7946 0000 0000 00 +1234567",
        "9" * 20_000, "a" * 20_000 + "@", "a@" + "b." * 10_000 + "c", "+" + "1 " * 10_000, "1.1.1.1 " * 2_000]
    rows = disclosure.find_personal_data(docs_of(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.doc.text or ""
        for kind, form in PLAIN.items():
            want = [(m.start(), m.end(), m[0]) for m in re.finditer(form, text) if plain_valid(kind, m[0])]
            assert [(s.start, s.end, s.value) for s in row[kind]] == want


def people(n: int = 6) -> list[str]:
    """Invented people: Quillon is named only beside one phone number, Ash beside many."""
    places = ["harbour", "museum", "library", "bakery", "station", "garden"]
    texts = [f"At the {places[i]} ask for Quillon, room 9041, on +1 (555) 010-0007 please, says {places[-i]}" for i in range(n)]
    return texts + [f"Ash from the {place} has +1 (555) 010-01{i}{i}" for i, place in enumerate(places)] + ["Quillon wrote this without a number"]


def test_words_that_reveal_a_number_are_generalised(spark):
    rows = {r.doc.doc_id: r for r in disclosure.find_personal_data(docs_of(spark, people())).collect()}
    assert [s.value for s in rows[0].term] == ["ask", "for", "Quillon", "room", "9041", "please", "says"]
    assert rows[0].sanitised == "At the harbour   <name>,  <number>, on <phone> ,  harbour"
    assert rows[6].sanitised == "Ash from the harbour has <phone>" and rows[6].term == []
    assert rows[12].sanitised == "<name> wrote this without a number"


def test_a_copied_passage_reveals_nothing(spark):
    rows = disclosure.find_personal_data(docs_of(spark, [people()[0]] * 9)).collect()
    assert len(rows) == 9 and all(r.term == [] and len(r.phone) == 1 for r in rows)


@pytest.mark.parametrize("bits,found", [(0.0, False), (0.3, True)])
def test_the_threshold_is_what_a_word_leaves_unknown(spark, bits, found):
    """Quillon stands beside the number in six documents of seven: log2(7 / 6) = 0.22 bits are unknown."""
    words = disclosure.revealing_words(docs_of(spark, people()).select("text"), most_bits=bits).collect()
    assert ("quillon" in {w.word for w in words}) == found
    assert disclosure.revealing_words(docs_of(spark, []).select("text")).count() == 0


def test_where_spans_overlap_one_label_stands_for_both(spark):
    row = disclosure.find_personal_data(docs_of(spark, ["call +4 111 111-111 11 and 1.2.3.4@example.com now"])).first()
    assert row.sanitised == "call <phone> and <email> now"
