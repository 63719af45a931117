"""Fill-in-the-middle training strings, cut between lines.

Two ranks drawn from a hash of the document's id say after how many lines the
prefix and the middle end.  An indexable skip list turns ranks into characters:
every link carries the lines and the characters it passes, and express lanes pass
many lines at once, so a descent adds up few widths and reaches a rank exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import ship_package

FAN = 8  # links that one link of the next lane passes


class Marks(NamedTuple):
    """Strings that open the parts of a training string; none may hold another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class SkipList:
    """Units in order, to be found by rank; a link is (units, characters) passed."""

    def __init__(self, sizes: Sequence[int]):
        self.lanes = [[(1, size) for size in sizes]]
        while len(lane := self.lanes[-1]) > FAN:
            groups = (lane[k : k + FAN] for k in range(0, len(lane), FAN))
            self.lanes.append([(sum(u for u, _ in links), sum(c for _, c in links)) for links in groups])

    def characters(self, rank: int) -> int:
        """Characters in the first ``rank`` units."""
        units = characters = link = 0
        for lane in reversed(self.lanes):
            link *= FAN
            while link < len(lane) and units + lane[link][0] <= rank:
                units += lane[link][0]
                characters += lane[link][1]
                link += 1
        return characters


def line_sizes(text: str) -> list[int]:
    """Code points of every line with its line feed; a line feed at the end opens no further line."""
    sizes = [len(line) + 1 for line in text.split("\n")]
    sizes[-1] -= 1
    return sizes if sizes[-1] else sizes[:-1]


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, marks: Marks = Marks()) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs`` (doc_id, text).

    n counts the text's lines.  ``percent`` of the texts become prefix, suffix and
    middle (psm), ``suffix_first`` percent of those suffix, prefix and middle
    (spm).  The others, empty texts and texts that hold a mark stay as they are
    (plain, with null lengths).  A null text counts as empty and a null doc_id as
    an empty id; equal rows are cut alike.  Other columns are ignored.  A text is
    cut as a whole in one row, whatever its length.
    """
    ship_package(docs.sparkSession)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draws = [F.conv(F.substring(F.sha2(name, 256), 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.array(*draws).alias("draws"))
    rows = rows.withColumn("cut", _cutter()("text", F.col("draws")[0], F.col("draws")[1]))

    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (F.pmod(F.col("draws")[2], F.lit(100)) >= percent)
    form = F.when(plain, "plain").when(F.pmod(F.col("draws")[3], F.lit(100)) < suffix_first, "spm").otherwise("psm")
    before, within = F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    prefix = F.substring("text", F.lit(1), before.cast("int"))
    middle = F.substring("text", (before + 1).cast("int"), within.cast("int"))
    suffix = F.substring("text", (before + within + 1).cast("int"), F.lit(2**31 - 1))
    opened = [F.concat(F.lit(mark), part) for mark, part in zip(marks, (prefix, suffix, middle), strict=True)]
    output = F.when(F.col("form") == "psm", F.concat(*opened)).when(F.col("form") == "spm", F.concat(opened[1], opened[0], opened[2]))
    kept = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(kept, before).alias("prefix_chars"),
        F.when(kept, within).alias("middle_chars"),
        F.coalesce(output, "text").alias("output"),
    )


def _cutter():
    kind = pa.struct([("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])

    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, first, second in batches:
            found = []
            for text, *draws in zip(texts, first.to_pylist(), second.to_pylist(), strict=True):
                sizes = line_sizes(text.as_py())
                lines = SkipList(sizes)
                start, end = sorted(lines.characters(draw % (len(sizes) + 1)) for draw in draws)
                found.append({"n": len(sizes), "prefix_chars": start, "middle_chars": end - start})
            yield pa.array(found, kind)

    return F.arrow_udf(cut, "struct<n long, prefix_chars long, middle_chars long>")


def restored(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that a training string was made from."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle_digest(docs: DataFrame) -> DataFrame:
    """Checksums of every document's training string and of the text rebuilt from it."""
    found = fill_in_middle(docs)
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
