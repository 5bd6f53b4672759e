"""Keys compare without the blanks that typing leaves in them."""

from __future__ import annotations

from tillroll.functions.text import normalised_key


def test_outer_white_space_goes_and_inner_line_breaks_stay(spark):
    rows = [("\u2003Home \t\u00a0Garden\u2003\n",), ("a\nb",), ("\u200b Toys",), (None,)]
    found = spark.createDataFrame(rows, "k string").select(normalised_key("k")).collect()
    assert [r[0] for r in found] == ["home garden", "a\nb", "toys", None]
