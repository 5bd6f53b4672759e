r"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by their form: e-mail and IP addresses, payment cards and phone
numbers. Each distinct value is an entity to protect. A word can reveal one without being
part of it, as a name does that always stands beside the same phone number. How strongly
it does is read off the corpus: of the documents that hold the word, some hold it beside the
entity, and minus the logarithm of their share is what the word leaves unknown about the
entity, in bits. Words that leave too little unknown are marked wherever they occur and
generalised (names and numbers) or removed.

A word counts as evidence only if it stands beside the entity in ``least_documents`` documents
with different surroundings, so a passage that was copied reveals nothing by itself.
Surroundings are ``WINDOW`` characters on either side, up to the next value of the same kind.

A null text is an empty one. Rows may repeat; each counts as a document.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.graph import stored

#: Forms of personal data. Matches start where a run of their characters does, or where the
#: match before ended, and never give characters back: long runs take linear time.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD = r"[^\x00-/:-@\[-`{-\x7F]+"
WINDOW = 80
SPANS = "array<struct<start: bigint, `end`: bigint, value: string, around: array<string>>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Every second digit from the right is doubled, and the digits of all results add up to a multiple of ten."""
    backwards = F.reverse(number)
    single, double = F.regexp_replace(backwards, "(.).?", "$1"), F.regexp_replace(backwards, ".(.?)", "$1")
    every = F.concat(single, F.translate(double, "0123456789", "0246813579"))
    values = F.transform(F.sequence(F.lit(1), F.length(every)), lambda i: F.ascii(F.substr(every, i, F.lit(1))) - 48)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits(value)).between(16, 19), passes_luhn(digits(value))).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    return F.lit(True)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def running_totals(values: Column, block: int = 256) -> Column:
    """Sums of the first 1, 2, 3... values. Arrays are copied when they grow, so sums are gathered in blocks."""

    def add(state: Column, value: Column) -> Column:
        return let(state["total"] + value, lambda total: F.struct(
            total.alias("total"), F.array_append(state["sums"], total).alias("sums")))

    def add_block(state: Column, i: Column) -> Column:
        start = F.struct(state["total"].alias("total"), F.array().cast("array<bigint>").alias("sums"))
        return let(F.aggregate(F.slice(values, i * block + 1, F.lit(block)), start, add), lambda done: F.struct(
            done["total"].alias("total"), F.array_append(state["sums"], done["sums"]).alias("sums")))

    blocks = F.sequence(F.lit(0), F.floor(F.size(values) / block).cast("int"))
    start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<array<bigint>>").alias("sums"))
    return F.flatten(F.aggregate(blocks, start, add_block, lambda s: s["sums"]))


def located(text: str, pattern: str, keep: Callable[[Column], Column], with_around: bool = False) -> Column:
    """An array of ``SPANS``: the matches of a pattern that ``keep`` accepts, in order.

    The text is split at the matches; what lies between gives their places and surroundings.
    """

    def placed(found: Column, between: Column, ends: Column) -> Column:
        around = lambda i: F.array(F.right(F.get(between, i), F.lit(WINDOW)), F.left(F.get(between, i + 1), F.lit(WINDOW)))
        return F.transform(found, lambda v, i: F.struct(
            (F.get(ends, i) - F.length(v)).alias("start"), F.get(ends, i).alias("end"), v.alias("value"),
            (around(i) if with_around else F.lit(None).cast("array<string>")).alias("around")))

    def spans(found: Column) -> Column:
        def of_parts(between: Column) -> Column:
            lengths = F.transform(found, lambda v, i: F.length(F.get(between, i)) + F.length(v))
            return let(let(lengths, lambda v: running_totals(v)), lambda ends: placed(found, between, ends))

        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), of_parts))

    matches = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)
    return F.coalesce(F.filter(matches, lambda s: keep(s["value"])).cast(SPANS), F.array().cast(SPANS))


def personal(text: str, with_around: bool = False) -> list[Column]:
    return [located(text, form, partial(is_valid, kind), with_around).alias(kind) for kind, form in FORMS.items()]


def distinct_words(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def revealing_words(docs: DataFrame, least_documents: int = 3, most_bits: float = 0.3, least_chars: int = 3) -> DataFrame:
    """Words that reveal an entity: kind, value, word and bits (what the word leaves unknown).

    ``docs`` has one column, text.
    """
    found = docs.select(F.xxhash64("text", F.monotonically_increasing_id()).alias("doc"), *personal("text", True))
    entity = lambda kind: F.transform(kind, lambda s: F.struct(
        F.lit(kind).alias("kind"), (F.lower(s["value"]) if kind == "email" else s["value"] if kind == "ip" else digits(s["value"])).alias("value"),
        s["around"].alias("around")))
    beside = found.select("doc", F.explode(F.concat(*map(entity, FORMS))).alias("e")).select("doc", "e.*")
    # neither other personal data nor what the window cuts through are words beside the entity
    whole = F.concat(F.when(F.length(F.col("around")[0]) == WINDOW, F.regexp_replace(F.col("around")[0], r"^\S+", "")).otherwise(F.col("around")[0]), F.lit(" "),
                     F.when(F.length(F.col("around")[1]) == WINDOW, F.regexp_replace(F.col("around")[1], r"\S+$", "")).otherwise(F.col("around")[1]))
    other = "|".join([*(form for kind, form in FORMS.items() if kind != "card"), "[0-9](?:[ -]?[0-9]){15,}+"])
    beside = beside.select("doc", "kind", "value", F.regexp_replace(whole, other, " ").alias("text"))
    words = beside.select("doc", "kind", "value", F.xxhash64("text").alias("around"), F.explode(distinct_words("text")).alias("word"))
    words = words.where(F.length("word") >= least_chars)
    pairs = words.groupBy("doc", "kind", "value", "word").agg(F.min("around").alias("lo"), F.max("around").alias("hi"))
    pairs = pairs.groupBy("kind", "value", "word").agg(F.count("*").alias("n_beside"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    pairs = stored(pairs.where((F.col("n_beside") >= least_documents) & (F.col("lo") != F.col("hi"))).drop("lo", "hi"), "beside")
    anywhere = docs.select(F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    bits = F.log2(F.col("n") / F.col("n_beside"))
    return pairs.join(anywhere, "word").select("kind", "value", "word", bits.alias("bits")).where(F.col("bits") <= most_bits)


def generalised(value: Column) -> Column:
    """What stands for a revealing word: its kind if it is a number or a name, else nothing."""
    return F.when(value.rlike("^[0-9]+$"), "<number>").when(value.rlike(r"^\p{Lu}"), "<name>").otherwise("")


def find_personal_data(docs: DataFrame, text: str = "text", **thresholds: float) -> DataFrame:
    """``docs`` as a struct ``doc``, with the spans of each kind and of revealing words (term), and ``sanitised``,
    the text with all of them replaced. Places count characters from 0; ``end`` is behind the last.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = stored(revealing_words(rows.select("text"), **thresholds).select("word").distinct(), "revealing")
    rows = rows.withColumn("id", F.xxhash64("text"))
    held = rows.select("id", F.explode(distinct_words("text")).alias("word")).join(words, "word")
    held = stored(held.groupBy("id").agg(F.collect_set("word").alias("words")), "holders")
    rows = rows.join(held, "id", "left").drop("id")
    # only texts that hold a revealing word are searched word by word
    term = F.when(F.col("words").isNotNull(), located("text", WORD, lambda value: F.array_contains("words", F.lower(value))))
    rows = rows.select("doc", "text", *personal("text"), F.coalesce(term, F.array().cast(SPANS)).alias("term"))
    apart = lambda a: ~F.exists("base", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))
    rows = rows.withColumn("base", F.concat(*FORMS)).withColumn("term", F.filter("term", apart))
    return rows.select("doc", *FORMS, "term", sanitised_text().alias("sanitised"))


def sanitised_text() -> Column:
    """The text between all spans, with a label for each. Where spans overlap, the label of the first, or of the longer one, stands for both."""
    label = lambda s, text: F.struct(s["start"].alias("start"), (-s["end"]).alias("minus_end"), text.alias("label"))
    base = [F.transform(kind, lambda s: label(s, F.lit(f"<{kind}>"))) for kind in FORMS]
    terms = F.transform("term", lambda s: label(s, generalised(s["value"])))
    length = F.length("text").cast("long")
    rest = F.struct(length.alias("start"), (-length).alias("minus_end"), F.lit("").alias("label"))

    def add(state: Column, span: Column) -> Column:
        before = F.substr("text", (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        stands = F.when(span["start"] >= state["at"], span["label"]).otherwise("")
        return F.struct(F.greatest(state["at"], -span["minus_end"]).alias("at"), F.concat(state["parts"], F.array(before, stands)).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    spans = F.array_sort(F.concat(*base, terms, F.array(rest)))
    return F.aggregate(spans, start, add, lambda state: F.array_join(state["parts"], ""))
