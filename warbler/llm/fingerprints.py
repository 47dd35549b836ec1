"""I-Match fingerprints: hashes of the informative terms of a text, over random sub-lexicons.

Only built-in functions run here. The lexicon holds the terms whose share of documents lies in a
band, so neither rare slips nor words that every text has count. Where one text has very many near
copies, its own words lie above the band; such texts also take the rarest of those. A fingerprint has the hash of all
lexicon terms of a text and hashes of those in random sub-lexicons of falling size. Small
sub-lexicons still agree when much of a text has changed, large ones only on near copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warbler.llm.tables import read_documents, written

#: The band: terms of at least and at most these shares of all documents.
LEAST_SHARE, MOST_SHARE = 0.001, 0.2
#: The lexicon is a bitmap over hashed terms. A text has a few hundred distinct terms, so those with
#: a share of at least 0.001 are a few hundred thousand at any size of the corpus.
LEXICON_BITS = 22
#: Sub-lexicons by their share of the lexicon, 4**-level, and as many of each.
LEVELS, DRAWS = 5, 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def terms(text: Column) -> Column:
    """The distinct lower-cased words of a text as 64-bit hashes; none for null."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x20\x09-\x0D]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def build_lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """One row with two arrays of longs: bit b of ``bitmap`` is set if a term of the band has a hash
    ending in b, and ``frequent`` lists the terms above the band, rarest first. Those are few: their
    number is at most that of an average text's terms, divided by ``most``. Document frequencies
    cover all texts and are summed before the shuffle."""
    n_docs = docs.count()
    frequency = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    frequency = written(frequency.where(F.col("count") >= least * n_docs), "term-frequencies")
    band = frequency.where(F.col("count") <= most * n_docs)
    rising = F.sort_array(F.collect_list(F.struct("count", "term")))
    frequent = frequency.where(F.col("count") > most * n_docs).agg(F.transform(rising, lambda x: x["term"]).alias("frequent"))
    bit = F.col("term").bitwiseAND(F.lit((1 << LEXICON_BITS) - 1))
    words = band.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(term & 63 as int))")).alias("bits")
    )
    every = docs.sparkSession.range(1 << (LEXICON_BITS - 6)).withColumnRenamed("id", "at")
    filled = every.join(words, "at", "left").select("at", F.coalesce("bits", F.lit(0)).alias("bits"))
    ordered = F.sort_array(F.collect_list(F.struct("at", "bits")))
    return written(filled.agg(F.transform(ordered, lambda x: x["bits"]).alias("bitmap")).crossJoin(frequent), "lexicon")


def with_fingerprint(df: DataFrame, text: str, lexicon: DataFrame, name: str) -> DataFrame:
    """``df`` with the array column ``name``: the hash of the sorted lexicon terms of ``text``, then
    one for each sub-lexicon, null where it has none of the terms. A text with fewer terms of the band
    than above it also takes the rarest of those above, until it has half of both. A text with
    neither is named by its own hash."""
    df = df.withColumns({"_lexicon": lexicon.select("bitmap").scalar(), "_terms": terms(F.col(text))})
    known = F.filter(
        "_terms",
        lambda t: F.getbit(
            F.element_at("_lexicon", F.shiftright(t.bitwiseAND(F.lit((1 << LEXICON_BITS) - 1)), 6).cast("int") + 1),
            t.bitwiseAND(F.lit(63)).cast("int"),
        )
        == 1,
    )
    above = F.array_intersect(lexicon.select("frequent").scalar(), F.col("_terms"))
    df = df.withColumns({"_terms": known, "_above": above}).drop("_lexicon")
    missing = F.ceil((F.size("_above") - F.size("_terms")) / 2).cast("int")
    filled = F.when(missing > 0, F.array_union("_terms", F.slice("_above", 1, missing))).otherwise(F.col("_terms"))
    df = df.withColumn("_terms", F.array_sort(filled)).drop("_above")
    df = df.withColumns({f"_draw{d}": F.filter("_terms", _drawn(d, 1)) for d in range(DRAWS)})
    subsets = []
    for level in range(1, LEVELS + 1):
        for d in range(DRAWS):
            own = F.filter(f"_draw{d}", _drawn(d, level)) if level > 1 else F.col(f"_draw{d}")
            subsets.append(F.when(F.size(own) > 0, F.xxhash64(own).bitwiseAND(F.lit(0xFFFFFFFF))))
    whole = F.when(F.size("_terms") > 0, F.xxhash64("_terms")).otherwise(
        F.xxhash64(F.lit("text"), F.coalesce(F.col(text), F.lit("")))
    )
    return df.withColumn(name, F.array(whole, *subsets)).drop("_terms", *[f"_draw{d}" for d in range(DRAWS)])


def _drawn(draw: int, level: int) -> Callable[[Column], Column]:
    """Whether a term is in a draw's sub-lexicon: two bits of the draw's own hash must be zero for
    each level."""
    zero = F.lit((1 << 2 * level) - 1)
    return lambda term: F.xxhash64(term, F.lit(draw)).bitwiseAND(zero) == 0


def likeness(one: str, other: str) -> Column:
    """1 for fingerprints with the same terms; else the largest share of sub-lexicons of one size
    that agree."""
    agree = [F.coalesce((F.col(one)[i] == F.col(other)[i]).cast("int"), F.lit(0)) for i in range(1, 1 + LEVELS * DRAWS)]
    shares = [sum(agree[i : i + DRAWS], F.lit(0)) / DRAWS for i in range(0, len(agree), DRAWS)]
    return F.when(F.col(one)[0] == F.col(other)[0], 1.0).otherwise(F.greatest(*shares))


def readable(fingerprint: str) -> Column:
    """A fingerprint as text: hexadecimal hashes, joined by dashes."""
    return F.array_join(F.transform(fingerprint, lambda h: F.coalesce(F.hex(h), F.lit(""))), "-")


def with_successor(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the column ``next``: a struct of ``columns`` of the row with the next smaller
    ``doc_id``; the row with the smallest has the one with the largest.

    Rows are dealt into ranges of ``doc_id`` bounded by ids that occur. The row at a bound also goes
    to the range above, where it follows the last one, so no range needs another. Among rows with
    the same ``doc_id``, the order follows ``columns``.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / parts for i in range(1, parts)] or [1.0]
    largest, found = df.agg(F.max("doc_id"), F.percentile_approx("doc_id", steps, 100 * parts)).first()
    if largest is None:
        return df.withColumn("next", F.struct(*columns))
    bounds = sorted({*found, largest})
    step = math.isqrt(len(bounds)) + 1
    # Count the bounds below the id: first in steps, then within one.
    coarse = F.size(F.filter(F.lit(bounds[::step]), lambda b: b < F.col("doc_id")))
    from_here = F.greatest(coarse - 1, F.lit(0)) * step
    own = from_here + F.size(F.filter(F.slice(F.lit(bounds), from_here + 1, F.lit(step)), lambda b: b < F.col("doc_id")))
    above = F.pmod(F.col("_range") + 1, F.lit(len(bounds)))
    at_bound = F.col("doc_id") == F.element_at(F.lit(bounds), F.col("_range") + 1)
    rows = df.withColumn("_range", F.coalesce(own, F.lit(0))).withColumn(
        "_copy",
        F.explode(
            F.when(at_bound, F.array(F.struct(F.col("_range").alias("at"), F.lit(0).alias("guest")), F.struct(above.alias("at"), F.lit(1).alias("guest"))))
            .otherwise(F.array(F.struct(F.col("_range").alias("at"), F.lit(0).alias("guest"))))
        ),
    )
    order = Window.partitionBy("_copy.at").orderBy("_copy.guest", F.desc("doc_id"), *columns)
    return rows.withColumn("next", F.struct(*[F.lead(c).over(order).alias(c) for c in columns])).where("_copy.guest = 0").drop("_range", "_copy")


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document its fingerprint, that of an edited text whose second half comes from the
    start of the next document by falling ``doc_id``, and how much its fingerprint is like that of the
    edited text and like that of the next document. A null text counts as empty."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    lexicon = build_lexicon(docs)
    rows = with_successor(with_fingerprint(docs, "text", lexicon, "own"), ["text", "own"])
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next.text", F.lit(""))
    n, half = F.char_length(text), F.floor(F.char_length(text) / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), n - half), F.substring(following, F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "own", F.col("next.own").alias("other"), edited.alias("edited"))
    rows = with_fingerprint(rows, "edited", lexicon, "changed")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        readable("own").alias("fingerprint"),
        readable("changed").alias("edited_fingerprint"),
        likeness("own", "changed").cast("double").alias("near_edited"),
        likeness("own", "other").cast("double").alias("near_next"),
    )
