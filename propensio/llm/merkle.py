"""Merkle trees over the paragraphs and sections of documents.

A paragraph ends at a line feed and a section holds eight paragraphs. The leaves are short pieces of a paragraph, cut
where the words say so, not at fixed places, so an insertion changes the pieces around it only. The digest of a paragraph covers
its pieces, that of a section its paragraphs, and the root covers the sections. Equal roots mean equal texts; where roots differ,
only sections with differing digests need a look to find the edited paragraphs.

A fingerprint is the root and a sketch of the leaves: the smallest of their hashes. Two fingerprints alone tell how
much of their texts is alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from propensio.operators.ordering import count_below

SECTION = 8
#: Text in one range of doc_id, about.
RANGE_BYTES = 128 << 20
#: A piece ends after a word that ends in one of a few frequent letters or a mark, or else after so many characters.
LONGEST_PIECE = 32
PIECE = rf"[^\n]{{1,{LONGEST_PIECE}}}?(?:[adeghinouy\p{{P}}]\s|$)|[^\n]{{1,{LONGEST_PIECE}}}"
#: Leaf hashes in a fingerprint at most. It has 64 hexadecimal digits for the root, then eight for the number of leaves and for each hash.
SKETCH = 96
#: Likeness of different texts with the same leaves, such as sentences in another order.
REORDERED = 0.999


def tree(text: Column) -> Column:
    """Struct of root, sections and paragraphs (hexadecimal SHA-256 digests) of a text."""
    paragraphs = F.transform(F.split(text, "\n", -1), lambda p: F.sha2(p, 256))
    firsts = F.sequence(F.lit(1), F.size(paragraphs), F.lit(SECTION))

    def grown(leaves: Column) -> Column:
        return F.transform(firsts, lambda i: F.sha2(F.array_join(F.slice(leaves, i, SECTION), ""), 256))

    sections = grown(paragraphs)
    return F.struct(F.sha2(F.array_join(sections, ""), 256).alias("root"), sections.alias("sections"), paragraphs.alias("paragraphs"))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the paragraphs of tree ``b`` that differ from those of ``a`` at the same place."""
    sections = F.filter(
        F.transform(b["sections"], lambda s, i: F.when(~s.eqNullSafe(F.get(a["sections"], i)), i)), lambda i: i.isNotNull()
    )
    places = F.flatten(F.transform(sections, lambda i: F.sequence(i * SECTION, F.least((i + 1) * SECTION, F.size(b["paragraphs"])) - 1)))
    return F.when(a["root"] == b["root"], F.array().cast("array<int>")).otherwise(
        F.filter(places, lambda i: ~F.get(b["paragraphs"], i).eqNullSafe(F.get(a["paragraphs"], i)))
    )


def _once(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column) -> Column:
    """How many different leaves a text has (``number``), and the smallest of their hashes (``least``)."""
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    leaves = F.array_sort(F.array_distinct(F.transform(pieces, lambda p: F.shiftrightunsigned(F.xxhash64(p), 32))))
    return _once(leaves, lambda x: F.struct(F.size(x).cast("long").alias("number"), F.slice(x, 1, SKETCH).alias("least")))


def fingerprint(root: Column, sketch: Column) -> Column:
    """A tree's root and a text's sketch as one string."""
    numbers = F.concat(F.array(sketch["number"]), sketch["least"])
    return F.concat(root, F.array_join(F.transform(numbers, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def read_sketch(fingerprint: Column) -> Column:
    """The sketch that a fingerprint holds."""
    digits = F.regexp_extract_all(F.substring(fingerprint, 65, 8 * SKETCH + 8), F.lit(".{8}"), F.lit(0))
    numbers = F.transform(digits, lambda d: F.conv(d, 16, 10).cast("long"))
    return _once(numbers, lambda x: F.struct(x[0].alias("number"), F.slice(x, 2, SKETCH).alias("least")))


def likeness(a: Column, b: Column, same: Column) -> Column:
    """How alike two texts are by their sketches: 1 if they are the ``same``, else the share of common leaves in the text that has more.

    Exact up to ``SKETCH`` different leaves. With more, the smallest hashes of both are a random sample of the leaves.
    """
    def share(x: Column) -> Column:
        common = x["shared"] * (a["number"] + b["number"]) / F.greatest(x["sampled"] + x["shared"], F.lit(1))
        return F.least(common / F.greatest(a["number"], b["number"], F.lit(1)), F.lit(REORDERED))

    def compared(sample: Column) -> Column:
        both = F.array_intersect(F.array_intersect(sample, a["least"]), b["least"])
        return F.struct(F.size(sample).alias("sampled"), F.size(both).alias("shared"))

    sample = F.slice(F.array_sort(F.array_union(a["least"], b["least"])), 1, SKETCH)
    return F.when(same, F.lit(1.0)).otherwise(_once(_once(sample, compared), share))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document with the one that follows by doc_id, the first after the last.

    Documents are dealt into ranges of doc_id, and the first of each range also goes to the range before, so no
    window spans more than one range. The number of ranges follows the bytes of text. Null texts count as empty.
    """
    spark = docs.sparkSession
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    shares = [i / parts for i in range(1, parts)]
    row = own.agg(F.percentile_approx("doc_id", shares, min(10 * parts, 1_000_000)).alias("cuts")).first()
    cuts = sorted(set(row.cuts or []))
    part = count_below(F.array(*map(F.lit, cuts)), F.col("doc_id"), len(cuts)) if cuts else F.lit(0)
    dealt = own.withColumn("part", part.cast("int"))
    firsts = dealt.groupBy("part").agg(F.min("doc_id").alias("doc_id")).orderBy("part").collect()
    before = [(r.doc_id, firsts[i - 1].part, i == 0) for i, r in enumerate(firsts)]
    small = spark.createDataFrame(before, "doc_id long, part int, wrapped boolean")
    # one row for each range, so the copies of the first documents are few
    borrowed = own.join(F.broadcast(small), "doc_id").dropDuplicates(["doc_id"])
    rows = dealt.select("doc_id", "text", "part", F.lit(0).alias("turn")).union(
        borrowed.select("doc_id", "text", "part", F.lit(1).alias("turn"))
    )
    order = Window.partitionBy("part").orderBy("turn", "doc_id")
    return rows.withColumn("next_text", F.lead("text").over(order)).where("turn = 0").drop("part", "turn")


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, text, tree) of every document; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), tree(text).alias("tree"))


def half_edits(docs: DataFrame) -> DataFrame:
    """Each document against a version whose last half is replaced by the start of the next document.

    Columns: doc_id, n_chars (code points), edited_sha256, fingerprint and edited_fingerprint, near_edited
    and near_next (likeness of the document's fingerprint to that of its edited version and of the next document, from 0 to 1) and
    edited_paragraphs. The last floor(n_chars / 2) code points are replaced by as many of the next document, by
    ascending doc_id (whole numbers), or by all it has. A single document is followed by itself. Of rows that share a doc_id,
    each follows the other.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    texts = with_next(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int"))
    texts = texts.withColumn("edited", F.concat(kept, F.substring("next_text", F.lit(1), half)))
    # columns first: an expression in place of a tree would be computed again for each use
    trees = texts.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        tree(F.col("text")).alias("own"),
        tree(F.col("edited")).alias("other"),
        tree(F.col("next_text"))["root"].alias("next_root"),
        *[sketch(F.col(c)).alias(f"{c}_sketch") for c in ("text", "edited", "next_text")],
    )
    own, other = F.col("text_sketch"), F.col("edited_sketch")
    return trees.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own.root"), own).alias("fingerprint"),
        fingerprint(F.col("other.root"), other).alias("edited_fingerprint"),
        likeness(own, other, F.col("own.root") == F.col("other.root")).alias("near_edited"),
        likeness(own, F.col("next_text_sketch"), F.col("own.root") == F.col("next_root")).alias("near_next"),
        edited_paragraphs(F.col("own"), F.col("other")).alias("edited_paragraphs"),
    )
