"""Delete later copies of repeated runs of lines.

Every line position starts a suffix of its document. Prefix doubling names the suffixes by their first 1, 2, ...
lines, up to ``min_lines``: the name of a longer run is made from two names of shorter ones, so no text is compared
after the first round. Suffixes that share a name have at least that many lines in common. A longer repeated run
is a chain of such suffixes, one line apart, so deeper names would not change which lines are repeated, and the doubling stops
there. Shorter runs count where their lines hold ``min_words`` words, as a long passage often is a single line. Names have
128 bits, so that no text goes because of a chance collision, even among 10^12 lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensio.llm.storage import stored


def _name(*parts: Column) -> Column:
    """A name of 128 bits for the values ``parts``, from two hashes with different seeds."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit("second"), *parts).alias("b"))


def suffix_names(hashes: Column, depth: int) -> Column:
    """Name of each run of ``depth`` lines, by its place in the array ``hashes`` of single lines' names."""
    names, known = hashes, 1
    while known < depth:
        step = min(known, depth - known)
        size = F.greatest(F.size(names) - step, F.lit(0))
        pairs = F.zip_with(F.slice(names, 1, size), F.slice(names, 1 + step, size), lambda a, b: _name(a, b))
        names, known = pairs, known + step
    return names


def _suffixes(depth: int, min_lines: int, min_words: int) -> Column:
    """(start, n, name) of the runs of ``depth`` lines that are long enough to go."""
    runs = F.transform(
        suffix_names(F.col("hashes"), depth),
        lambda name, i: F.struct(i.alias("start"), F.lit(depth).alias("n"), name.alias("name")),
    )
    if depth == min_lines:
        return runs
    return F.filter(runs, lambda r: sum(F.get("words", r["start"] + i) for i in range(depth)) >= min_words)


def later_copies(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """(doc_id, runs): start and number of lines of long enough runs that also start earlier.

    Earlier means in a document with a smaller doc_id, or further up in the same one.
    """
    lines = docs.select("doc_id", F.split(F.col("text"), "\n", -1).alias("lines"))
    named = lines.select(
        "doc_id",
        F.transform("lines", lambda line: _name(line)).alias("hashes"),
        F.transform("lines", lambda line: F.regexp_count(line, F.lit(r"\S+"))).alias("words"),
    )
    every = F.concat(*[_suffixes(depth, min_lines, min_words) for depth in range(1, min_lines + 1)])
    suffixes = stored(named.select("doc_id", F.inline(every)), "suffixes")
    place = F.struct("doc_id", "start")
    shared = suffixes.groupBy("n", "name").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    # written first, so that the join shuffles both sides itself and can split a very frequent line
    later = suffixes.join(stored(shared, "shared-runs"), ["n", "name"]).where(place > F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("runs"))


def _without_copies(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """(row, lines, removed, text): each whole row, its lines, the numbers of those that go, and what is left."""
    own = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(later_copies(docs, min_lines, min_words), "doc_id", "left")
    lines = F.coalesce(F.split(F.col("row.text"), "\n", -1), F.array().cast("array<string>"))
    covered = F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["n"] - 1)))
    removed = F.array_distinct(F.coalesce(covered, F.array().cast("array<int>")))
    own = own.select("row", lines.alias("lines"), removed.alias("removed"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    text = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    return own.withColumn("text", F.when(F.size("removed") > 0, text).otherwise(F.col("row.text")))


def remove_repeated_lines(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """(doc_id, text, n_lines, n_removed, n_runs) of every document, without later copies of repeated runs.

    Lines end at line feeds. A line goes if it lies in a run of at least ``min_lines`` lines, or of at least
    ``min_words`` words, that starts at an earlier place too, in another document or the same; so of any repeated
    run the first copy stays, and of lines that repeat one another only the first ones. ``n_runs`` counts the
    maximal runs removed. A document that is a copy from end to end keeps the empty text. Null texts stay null and
    have no lines. Rows that share a doc_id lose the same lines.
    """
    return _without_copies(docs, min_lines, min_words).select(
        "row.doc_id",
        "text",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed"),
        F.size(F.array_except("removed", F.transform("removed", lambda i: i + 1))).cast("long").alias("n_runs"),
    )


def keep_first_runs(docs: DataFrame, min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """The documents without later copies of repeated runs, in the columns of ``docs``.

    ``n_chars``, where there is such a column, follows the text. Documents that are copies from end to end go.
    """
    own = _without_copies(docs, min_lines, min_words).where(F.size("removed").isin(0) | (F.size("removed") < F.size("lines")))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("removed") > 0, length).otherwise(F.col("row.n_chars"))
    return own.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
