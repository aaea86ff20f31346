"""Fill-in-the-middle examples: the middle of a text moves behind its surroundings.

A text is cut at two random places between its units, such as lines.  One match of a
pattern made for the row takes all three parts: the counts of units stand in it as
possessive quantifiers, so Java's matcher walks the text once and never backtracks.
Everything runs inside Spark's own functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its line break, or the last line without one.
LINE = r"[^\n]*+\n|[^\n]++"
#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


def fill_in_middle(
    docs: DataFrame, unit: str = LINE, seed: int = 7, share: int = 100, suffix_first: int = 50, markers: Sequence[str] = MARKERS
) -> DataFrame:
    """(doc_id, n, form, output, prefix_chars, middle_chars) of every document.

    ``unit`` is a Java pattern whose matches, one after the other, make up the whole text;
    ``n`` counts them.  ``share`` percent of the texts are cut, and ``suffix_first``
    percent of those have form ``spm`` (suffix, prefix, middle), the others ``psm``.  A hash
    of ``seed`` and doc_id decides, so reruns agree; a null doc_id counts as an empty one.
    A text keeps form ``plain`` and stays as it is if it isn't drawn, is empty or null, or
    contains a marker.  Repeated rows each give a row.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n", F.regexp_count("text", F.lit(unit)).cast("long"))
    marked = F.lit(False)
    for marker in markers:
        marked |= F.contains("text", F.lit(marker))
    form = F.when((F.col("text") == "") | marked | (draw[2] % 100 >= share), "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    cuts = [draw[k] % (F.col("n") + 1) for k in range(2)]
    drawn = texts.select("*", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("last"))

    before = F.format_string(rf"\A((?:{_formatted(unit)}){{%d}}+)((?:{_formatted(unit)}){{%d}}+)((?s:.*))\z", "first", F.col("last") - F.col("first"))
    prefix, suffix, middle = (_replacement(m) + f"${group}" for m, group in zip(markers, (1, 3, 2), strict=True))
    order = F.when(F.col("form") == "spm", suffix + prefix + middle).otherwise(prefix + suffix + middle)
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", before, order))
    made = drawn.select("doc_id", "n", "form", output.alias("output"))
    prefix, _, middle = parts("output", "form", markers)
    return made.select("*", F.length(prefix).cast("long").alias("prefix_chars"), F.length(middle).cast("long").alias("middle_chars"))


def parts(output: str, form: str, markers: Sequence[str] = MARKERS) -> tuple[Column, Column, Column]:
    """Prefix, suffix and middle of a finished example; nulls for form ``plain``."""
    cut = F.when(F.col(form) != "plain", F.split(output, "|".join(map(_quoted, markers))))
    suffix_first = F.col(form) == "spm"
    return F.when(suffix_first, cut[2]).otherwise(cut[1]), F.when(suffix_first, cut[1]).otherwise(cut[2]), cut[3]


def restored(output: str, form: str, markers: Sequence[str] = MARKERS) -> Column:
    """The text that an example was made from."""
    prefix, suffix, middle = parts(output, form, markers)
    return F.coalesce(F.concat(prefix, middle, suffix), F.col(output))


def _formatted(pattern: str) -> str:
    return pattern.replace("%", "%%")


def _quoted(text: str) -> str:
    """The text as a Java pattern that matches only itself."""
    return re.sub(r"([^\w\s])", r"\\\1", text)


def _replacement(text: str) -> str:
    """The text as it must stand in a Java replacement."""
    return re.sub(r"([\\$])", r"\\\1", text)
