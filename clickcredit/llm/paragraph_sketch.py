"""Document fingerprints that tell which sentences differ between two versions.

A sketch is a row of invertible Bloom lookup tables. Each sentence's digest is
added to three cells of one table, and each cell keeps the number and the
exclusive or of its digests. Subtracting two sketches leaves only the digests
that differ. Cells holding a single one reveal it, and removing it from its
other cells reveals more. Where that stops early, larger tables are made from
the sentences concerned.

All steps are DataFrame expressions on one row, so they need no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.common import read_table

#: A sketch has a table for at most this many digests on average, so that long texts take time in proportion.
TABLE_DIGESTS = 6
#: Cells in each third of a sketch's tables, and of the larger ones made where those cannot be peeled.
TABLE_CELLS, LARGER_CELLS = 10, (20, 64)
#: Peeling steps; each removes all digests that stand alone in a cell.
STEPS = 8
SENTENCE_END = r"[.!?]+\s+|\n+"
#: The lowest bits of a digest check the others, which tells a digest from several mixed ones.
CHECK_BITS = 20

#: Rows in a range of neighbouring documents, and most ranges.
RANGE_ROWS, MOST_RANGES = 1_000, 65_536

DIGESTS = "array<struct<digest:bigint,number:int>>"


def _with(value: Column, use) -> Column:
    """``use`` of a value computed once, however often and deep in functions of elements it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _checked(digest: Column) -> Column:
    """``digest`` with the lowest bits that belong to its other ones."""
    low = F.lit((1 << CHECK_BITS) - 1).cast("bigint")
    high = digest.bitwiseAND(F.bitwise_not(low))
    return high.bitwiseOR(F.xxhash64(F.shiftright(digest, CHECK_BITS)).bitwiseAND(low))


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of the sentences of ``text``."""
    parts = F.filter(F.split(text, SENTENCE_END), lambda x: x != "")
    return F.array_distinct(F.transform(parts, lambda x: _checked(F.xxhash64(x))))


def _cells_of(digest: Column, cells: int) -> Column:
    """The digest's cell in each third of a table."""
    return _with(F.xxhash64(digest, F.lit(cells)), lambda places: F.array(*(
        (F.pmod(F.shiftrightunsigned(places, 20 * i), F.lit(cells)) + i * cells).cast("int") for i in range(3)
    )))


def _sum(cell: Column, other: Column, sign: int = 1) -> Column:
    """``cell`` with what ``other`` holds added, or taken away."""
    return F.struct(
        (cell["number"] + sign * other["number"]).cast("int").alias("number"),
        cell["digest"].bitwiseXOR(other["digest"]).alias("digest"),
    )


def _apply(table: Column, entries: Column, cells: int, sign: int) -> Column:
    """``table`` with struct(digest, number) ``entries`` added to, or taken from, their cells."""
    placed = F.transform(entries, lambda e: F.struct(
        e["digest"].alias("digest"), e["number"].alias("number"), _cells_of(e["digest"], cells).alias("cells")
    ))
    return _with(placed, lambda placed: F.transform(table, lambda cell, i: F.aggregate(
        F.filter(placed, lambda e: F.array_contains(e["cells"], i)), cell, lambda c, e: _sum(c, e, sign)
    )))


def _empty(cells: int) -> Column:
    return F.array_repeat(F.struct(F.lit(0).alias("number"), F.lit(0).cast("bigint").alias("digest")), 3 * cells)


def _signed(entries: Column, number: int) -> Column:
    return F.transform(entries, lambda d: F.struct(d.alias("digest"), F.lit(number).alias("number")))


def _table(entries: Column, cells: int) -> Column:
    """Lookup table of ``entries``, an array of digests."""
    return _apply(_empty(cells), _signed(entries, 1), cells, 1)


def subtract(a: Column, b: Column) -> Column:
    """Table of what ``a`` has more than ``b`` (number 1) and less (number -1)."""
    return F.zip_with(a, b, lambda x, y: _sum(x, y, -1))


def peel(table: Column, cells: int) -> Column:
    """Array of struct(digest, number) that a subtracted ``table`` holds, or null if some stay hidden."""
    def step(state: Column, _: Column) -> Column:
        alone = F.filter(state["table"], lambda c: (F.abs(c["number"]) == 1) & (c["digest"] == _checked(c["digest"])))
        new = F.array_distinct(
            F.transform(alone, lambda c: F.struct(c["digest"].alias("digest"), c["number"].alias("number")))
        )
        return _with(new, lambda new: F.when(F.size(new) == 0, state).otherwise(F.struct(
            _apply(state["table"], new, cells, -1).alias("table"), F.concat(state["found"], new).alias("found")
        )))

    start = F.struct(table.alias("table"), F.array().cast(DIGESTS).alias("found"))
    hidden = lambda state: F.exists(state["table"], lambda c: (c["number"] != 0) | (c["digest"] != 0))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(STEPS)), start, step, lambda s: F.when(~hidden(s), s["found"])
    )


def _dealt(entries: Column, parts: Column, key) -> Column:
    """``entries`` dealt to ``parts`` arrays by ``key``.

    They are sorted by array, together with a null that opens each array, so
    even the many arrays of a very long text are cut out at once.
    """
    place = lambda part, digest: F.struct(part.cast("int").alias("part"), digest.cast("bigint").alias("digest"))
    opened = F.concat(
        F.transform(entries, lambda d: place(F.pmod(key(d), parts), d)),
        F.transform(F.sequence(F.lit(0), parts - 1), lambda i: place(i, F.lit(None))),
    )

    def cut(ordered: Column) -> Column:
        starts = F.array_compact(F.transform(ordered, lambda d, i: F.when(d.isNull(), i + 1)))
        return _with(starts, lambda starts: F.transform(starts, lambda start, i: F.slice(
            ordered, start + 1, F.coalesce(F.get(starts, i + 1), F.size(ordered) + 1) - start - 1
        )))

    return _with(F.sort_array(opened)["digest"], cut)


def sketch(entries: Column) -> Column:
    """The tables of a text's distinct ``entries``: a power of two of them, and a digest's remainder names its table."""
    needed = F.greatest(F.ceil(F.size(entries) / TABLE_DIGESTS), F.lit(1))
    parts = F.pow(F.lit(2), F.length(F.bin(2 * needed - 1)) - 1).cast("int")
    return _with(parts, lambda parts: F.transform(
        _dealt(entries, parts, lambda d: d), lambda part: _table(part, TABLE_CELLS)
    ))


def _folded(tables: Column, parts: Column) -> Column:
    """A sketch brought to ``parts`` tables, by adding those that its digests would have shared."""
    added = F.aggregate(
        F.sequence(F.lit(0), F.size(tables) - 1, parts),
        F.array_repeat(_empty(TABLE_CELLS), parts),
        lambda sums, first: F.zip_with(
            sums, F.slice(tables, first + 1, parts), lambda x, y: F.zip_with(x, y, lambda c, d: _sum(c, d))
        ),
    )
    return F.when(F.size(tables) == parts, tables).otherwise(added)


def difference(a: Column, b: Column) -> Column:
    """What two sketches tell of their difference, from nothing but the sketches.

    For each table an array of struct(digest, number): digests only in ``a`` (1)
    or only in ``b`` (-1). It is null where more differ than the table can tell.
    """
    return _with(F.least(F.size(a), F.size(b)), lambda parts: F.zip_with(
        _folded(a, parts), _folded(b, parts), lambda x, y: peel(subtract(x, y), TABLE_CELLS)
    ))


def _by_larger_tables(a: Column, b: Column) -> Column:
    """The difference of two arrays of digests, by tables that grow until they can be peeled.

    Should even the largest fail, which takes two digests that share all three of
    its cells, the part is compared directly.
    """
    def compared(ours: Column, theirs: Column) -> Column:
        tries = [peel(subtract(_table(ours, n), _table(theirs, n)), n) for n in LARGER_CELLS]
        direct = F.concat(_signed(F.array_except(ours, theirs), 1), _signed(F.array_except(theirs, ours), -1))
        return F.coalesce(*tries, direct)

    parts = F.greatest(F.lit(1), *(F.ceil(F.size(x) / TABLE_DIGESTS) for x in (a, b))).cast("int")
    key = lambda d: F.shiftright(d, CHECK_BITS)
    return F.flatten(_with(parts, lambda parts: F.zip_with(_dealt(a, parts, key), _dealt(b, parts, key), compared)))


def differing(a: Column, b: Column, a_digests: Column, b_digests: Column) -> Column:
    """Array of struct(digest, number): digests only in ``a`` (1) or only in ``b`` (-1).

    The sketches ``a`` and ``b`` are subtracted. Only digests whose table cannot
    be peeled are taken from the texts' own digests, for larger tables.
    """
    def completed(told: Column) -> Column:
        untold = lambda entries: F.filter(entries, lambda d: F.get(told, F.pmod(d, F.size(told)).cast("int")).isNull())
        known = F.flatten(F.filter(told, lambda t: t.isNotNull()))
        both = F.struct(untold(a_digests).alias("a"), untold(b_digests).alias("b"))
        return F.when(F.forall(told, lambda t: t.isNotNull()), known).otherwise(
            F.concat(known, _with(both, lambda both: _by_larger_tables(both["a"], both["b"])))
        )

    return _with(difference(a, b), completed)


def fingerprint(tables: Column) -> Column:
    """A sketch's short name: 32 hexadecimal digits, equal for equal sketches."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.xxhash64(tables, F.lit(i))), 16, "0") for i in range(2))))


def _held(tables: Column) -> Column:
    """Number of digests in a sketch, each of which is once in the first third of a table."""
    return F.aggregate(tables, F.lit(0), lambda n, table: F.aggregate(
        F.slice(table, 1, TABLE_CELLS), n, lambda n, cell: n + cell["number"]
    ))


def likeness(a: Column, b: Column, a_digests: Column, b_digests: Column) -> Column:
    """Shared share (0 to 1) of two sketches' sentences, from those that differ. Two empty texts are alike."""
    counted = F.struct(
        (_held(a) + _held(b)).alias("all"), F.size(differing(a, b, a_digests, b_digests)).alias("apart")
    )
    return _with(counted, lambda n: F.when(n["all"] == 0, 1.0).otherwise(
        (n["all"] - n["apart"]) / (n["all"] + n["apart"])
    ))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``next_text``: the text with the next smaller id, after the smallest the largest's.

    Ids are cut into ranges at ids that occur, and each range's largest is also
    sent to the range above it. So one shuffle brings every text to its neighbour.
    """
    count, last = docs.agg(F.count("*"), F.max("doc_id")).first()
    if not count:
        return docs.withColumn("next_text", F.col("text"))
    ranges = min(MOST_RANGES, math.ceil(count / RANGE_ROWS))
    shares = [i / ranges for i in range(1, ranges)]
    inner = docs.agg(F.percentile_approx("doc_id", shares, 10 * ranges + 1_000)).first()[0] if shares else []
    bounds = sorted({*inner, last})
    size = math.isqrt(len(bounds) - 1) + 1
    chunks = [bounds[i : i + size] for i in range(0, len(bounds), size)]

    below = lambda found: F.size(F.filter(found, lambda b: b < F.col("doc_id")))
    chunk = below(F.lit([c[-1] for c in chunks]))
    near = F.get(F.array(*(F.lit(c) for c in chunks)), chunk)
    own = F.struct((chunk * size + below(near)).alias("range"), F.lit(False).alias("lent"))
    above = F.struct(F.pmod(own["range"] + 1, F.lit(len(bounds))).alias("range"), F.lit(True).alias("lent"))
    places = F.when(F.array_contains(near, F.col("doc_id")), F.array(own, above)).otherwise(F.array(own))
    order = Window.partitionBy("range").orderBy("lent", F.desc("doc_id"))
    return (
        docs.select("doc_id", "text", F.explode(places).alias("place"))
        .select("doc_id", "text", "place.*")
        .withColumn("next_text", F.lead("text").over(order))
        .where("not lent")
        .select("doc_id", "text", "next_text")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text of ``docs`` (doc_id, text) and of an edited version, and their likeness.

    The edit replaces the second half of a text by the beginning of the next
    document's. Null texts count as empty. ``sketch`` and ``edited_sketch`` are
    what the fingerprints name: ``difference`` subtracts any two of them later,
    without their texts.
    """
    texts = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    texts = texts.select("doc_id", n.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    versions = ("text", "edited", "next_text")
    split = texts.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *(digests(F.col(v)).alias(v) for v in versions)
    )
    # Plain columns, as Spark computes the fields of a struct again for every use.
    made = split.select("*", *(sketch(F.col(v)).alias(f"{v}_sketch") for v in versions))
    near = lambda other: likeness(*(F.col(c) for c in ("text_sketch", f"{other}_sketch", "text", other)))
    return made.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("text_sketch")).alias("fingerprint"),
        fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        near("edited").alias("near_edited"),
        near("next_text").alias("near_next"),
        F.col("text_sketch").alias("sketch"),
        "edited_sketch",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited version and with the next document."""
    return compare_with_edits(read_table(spark, folder, "documents"))
