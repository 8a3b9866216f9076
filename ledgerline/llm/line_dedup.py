"""Remove lines that an earlier line of the corpus repeats, up to one changed word.

Lines are compared in lower case with single spaces. Equal lines are found by their hash. Lines
one word apart are found by their deletion neighbourhoods: a line and each of its variants with
one word left out are hashed, and lines with a common hash meet. A word's hash covers its place,
so that lines with a common variant are one word apart, and all of them only need to be held
against the earliest.

Only lines that share a half with another line can be one word apart, so variants are made for
those alone. Every step is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.joins import small_side
from ledgerline.sources.sinks import cut_lineage


def duplicate_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8) -> DataFrame:
    """Find the lines that repeat an earlier one exactly or with one word added, left out or changed.

    Earlier means a smaller document id, then a smaller line number. A line goes if any earlier
    line is that close, whether or not that one goes as well. Lines of fewer than min_words
    words go only if they repeat one exactly, as short lines are one word apart by chance. Lines
    without a word stay, as they part paragraphs. Returns id_col and removed_lines, the numbers (from 0)
    of the lines to remove, for each document that has any. Null texts have no lines. Rows with
    a null id are not looked at. Rows that repeat an id count as one document: a line counts as
    repeated only if it stands under another id or line number too.
    """
    rows = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.split(text_col, "\n").alias("lines"))
    words = rows.select("id", F.posexplode(F.transform("lines", _words)).alias("line_no", "words")).where(F.size("words") > 0)
    halves = F.when(F.size("words") >= min_words, _half_hashes("words"))
    lines = cut_lineage(words.select("id", "line_no", F.xxhash64("words").alias("line"), halves.alias("halves")), "lines")
    texts = rows.select("id", F.posexplode("lines").alias("line_no", "text"))
    at = F.struct("id", "line_no")
    distinct = lines.groupBy("line").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    repeated = distinct.where("first <> last").select("line", "first")
    later = _one_word_apart(lines, texts).withColumn("near", F.lit(True))
    gone = small_side(cut_lineage(repeated.join(later, "line", "full"), "repeated-lines"))
    removed = lines.select("id", "line_no", "line").join(gone, "line").where(F.coalesce("near", F.lit(False)) | (at != F.col("first")))
    return removed.groupBy(F.col("id").alias(id_col)).agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))


def remove_duplicate_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8) -> DataFrame:
    """The documents without the lines that duplicate_lines finds, and with the column removed_lines.

    All rows and other columns stay as they are, except a column removed_lines, which is
    replaced. A text that loses all its lines is empty; a null text stays null.
    """
    found = small_side(cut_lineage(duplicate_lines(documents, id_col, text_col, min_words), "removed-lines"))
    kept = F.expr(f"array_join(filter(split(`{text_col}`, '\\n'), (line, i) -> NOT array_contains(removed_lines, i)), '\\n')")
    joined = documents.drop("removed_lines").join(found, id_col, "left")
    text = F.when(F.col("removed_lines").isNull(), F.col(text_col)).otherwise(kept)
    return joined.withColumn(text_col, text).select(*documents.drop("removed_lines").columns, "removed_lines")


def _words(text: Column) -> Column:
    """Words of a line in lower case; white space of any kind parts them."""
    plain = F.when(text.rlike(r"[\t\r\f\x0B]"), F.regexp_replace(text, r"\s", " ")).otherwise(text)
    return F.array_remove(F.split(F.lower(plain), " "), "")


def _half_hashes(words: str) -> Column:
    """Hashes of the first and last half of a line, and of the halves that it has as a line one word shorter.

    Of two lines one word apart, the one half or the other is the same in both.
    """
    n = F.size(words)

    def halves(size: Column) -> list[Column]:
        half = F.floor(size / 2).cast("int")
        return [F.xxhash64(F.lit("first"), size, F.slice(words, F.lit(1), half)), F.xxhash64(F.lit("last"), size, F.slice(words, -half, half))]

    return F.array(*halves(n), *halves(n - 1))


def _one_word_apart(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Distinct lines that have an earlier one at a distance of one word."""
    halves = lines.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high")
    shared = small_side(cut_lineage(shared.select("half"), "shared-halves"))
    candidates = lines.select("id", "line_no", "line", F.explode("halves").alias("half")).join(shared, "half")
    candidates = candidates.groupBy("line").agg(F.min(F.struct("id", "line_no")).alias("at")).select("line", "at.*")
    candidates = small_side(cut_lineage(candidates, "candidate-lines"))
    found = texts.join(candidates, ["id", "line_no"]).select("line", F.struct("id", "line_no").alias("at"), "text").dropDuplicates(["line"])
    found = cut_lineage(found.select("line", "at", _words(F.col("text")).alias("words")), "candidate-words")
    # words are hashed with their place, and once more with the place they have after a word before them is left out
    here, moved = "xxhash64(w, i)", "xxhash64(w, i - 1)"
    # the joint hashes have a step of their own: beside the explode they would be made again for each word
    whole = found.select("line", "at", "words", F.size("words").alias("n"), _joint(here).alias("all"), _joint(moved).alias("all_moved"))

    def by_word(rows: DataFrame) -> DataFrame:
        words = rows.select("line", "at", "n", "all", "all_moved", F.posexplode("words").alias("i", "w"))
        return words.select("line", "at", "n", "all", "all_moved", "i", F.expr(here).alias("here"), F.expr(moved).alias("moved"))

    # same number of words: without the word in place i, both lines are the same
    changed = by_word(whole).select("line", "at", F.xxhash64("n", "i", F.expr("all ^ here")).alias("variant"))
    earliest = changed.groupBy("variant").agg(F.min("at").alias("before"), F.max("at").alias("last")).where("before < last")
    changed = changed.join(earliest, "variant").where("before < at").select("line")
    # one word more: without it, the longer line is the shorter one
    halves = found.select("line", _half_hashes("words").alias("halves"))
    own = halves.select(F.explode(F.slice("halves", 1, 2)).alias("half")).distinct()
    shortened = halves.select("line", F.explode(F.slice("halves", 3, 2)).alias("half"))
    can_be_longer = small_side(cut_lineage(shortened.join(own, "half").select("line").distinct(), "longer-lines"))
    words = by_word(whole.join(can_be_longer, "line", "left_semi"))
    so_far = Window.partitionBy("line").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words = words.withColumn("left", F.bit_xor(F.expr("here ^ moved")).over(so_far))
    longer = words.select("line", "at", F.lit(True).alias("long"), F.xxhash64(F.col("n") - 1, F.expr("left ^ here ^ all_moved")).alias("variant"))
    both = longer.union(whole.select("line", "at", F.lit(False).alias("long"), F.xxhash64("n", "all").alias("variant")))
    firsts = both.groupBy("variant").agg(F.min(F.when(F.col("long"), F.col("at"))).alias("longer"), F.min(F.when(~F.col("long"), F.col("at"))).alias("shorter"))
    met = both.join(firsts.where("longer IS NOT NULL AND shorter IS NOT NULL"), "variant")
    return changed.union(met.where("at > if(long, shorter, longer)").select("line")).distinct()


def _joint(word_hash: str) -> Column:
    """One hash of all words of a line, from which each word's own can be taken out again."""
    return F.expr(f"aggregate(transform(words, (w, i) -> {word_hash}), 0L, (joint, h) -> joint ^ h)")
