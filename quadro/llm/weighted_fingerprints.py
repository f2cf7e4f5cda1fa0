"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its words, each weighing the characters that
all its occurrences cover.  For each of a fixed number of samples, every term gets a value that
depends on the term, its weight and random gamma variables seeded by the term
alone; the smallest value is the sample.  Two texts share a sample with a
probability equal to their generalised Jaccard similarity: the weight they have
in common over the weight of both together.

All steps are DataFrame expressions.  Texts are dealt once, by ranges of ids, so
that the next document is at hand; every later step keeps that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 32
#: Ranges of ids per shuffle partition; more make partitions more even.
RANGES = 8
#: Longer words count as several terms, so that an edit changes only a part of them.
TERM = r"[^\x20\x09-\x0D]{1,16}"


def sample_value(term: str, weight: str, sample: int) -> Column:
    """Logarithm of a term's value in one sample (Ioffe's scheme); ``term`` and ``weight`` name columns."""
    first = f"xxhash64({term}, {sample})"
    second = f"xxhash64({first})"

    def uniform(bits: str, shift: int, width: int) -> str:
        return f"((shiftrightunsigned({bits}, {shift}) & {2**width - 1}) + 0.5D) / {float(2**width)}D"

    rate = f"-ln({uniform(first, 0, 21)} * {uniform(first, 21, 21)})"  # gamma(2, 1)
    height = f"ln(-ln({uniform(second, 0, 31)} * {uniform(second, 31, 31)}))"  # logarithm of another
    offset = uniform(first, 42, 22)
    return F.expr(f"{height} - ({rate}) * (floor(ln({weight}) / ({rate}) + {offset}) - {offset} + 1)")


def _id_range(order: Column, starts: list[int]) -> Column:
    """The last of the ascending ``starts`` that is not above ``order``, by a search over every few and then between two."""
    step = max(1, round(len(starts) ** 0.5))
    coarse = F.size(F.filter(F.lit(starts[::step]), lambda s: s <= order)) - 1
    return coarse * step + F.size(F.filter(F.slice(F.lit(starts), coarse * step + 1, step), lambda s: s <= order)) - 1


def with_next_text(docs: DataFrame) -> DataFrame:
    """Rows of ``docs(doc_id, text)`` with the text of the next id (after the last: the first) as ``next_text``.

    Rows lie in ranges of ids, ``id_range``, numbered there by ``place``.  Each
    range ends with a copy of the next one's first row, marked ``borrowed``.
    Null ids come first; equal ids are ordered by text.
    """
    order = F.coalesce("doc_id", F.lit(-(2**63)))
    ranges = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = docs.agg(F.percentile_approx(order, [i / ranges for i in range(ranges)], 20 * ranges)).first()[0] or [0]
    starts = sorted(set(starts))
    own = _id_range(F.col("sort_id"), starts)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), order.alias("sort_id")).withColumn("own", own)
    first = F.col("sort_id") == F.get(F.lit(starts), F.col("own"))
    before = (F.col("own") + len(starts) - 1) % len(starts)
    home = F.struct(F.col("own").alias("id_range"), F.lit(False).alias("borrowed"))
    there = F.struct(before.alias("id_range"), F.lit(True).alias("borrowed"))
    dealt = rows.select("doc_id", "text", "sort_id", F.inline(F.when(first, F.array(home, there)).otherwise(F.array(home))))
    in_order = Window.partitionBy("id_range").orderBy("borrowed", "sort_id", "text")
    return dealt.select("*", F.lead("text").over(in_order).alias("next_text"), F.row_number().over(in_order).alias("place")).drop("sort_id")


def _entry(part: Column, term: Column, weight: Column) -> Column:
    return F.struct(part.cast("int").alias("part"), term.alias("term"), weight.cast("double").alias("weight"))


def with_terms(versions: DataFrame) -> DataFrame:
    """Add ``terms``, the different terms of ``version``, each with the characters that it covers in the text.

    A term is a number: a hash with the length in its lowest four bits.  In
    ascending order equal terms are neighbours, so the places where they end
    say how often each occurs.
    """
    found = F.regexp_extract_all("version", F.lit(TERM), F.lit(0))
    number = F.transform(found, lambda t: F.xxhash64(t).bitwiseAND(~15).bitwiseOR((F.char_length(t) - 1).cast("long")))
    ordered = versions.withColumn("ordered", F.sort_array(number))
    ends = F.filter(F.transform("ordered", lambda t, k: F.when(F.get("ordered", k + 1) == t, 0).otherwise(k + 1)), lambda end: end > 0)
    counted = ordered.withColumn("ends", ends)

    def entry(end: Column, k: Column) -> Column:
        term = F.get("ordered", end - 1)
        times = end - F.coalesce(F.get("ends", k - 1), F.lit(0))
        return _entry(F.lit(None), term, times * (term.bitwiseAND(15) + 1))

    return counted.withColumn("terms", F.transform("ends", entry)).drop("ordered", "ends")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited form, whose last quarter is the start of the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (eight hexadecimal digits per sample),
    ``near_edited`` and ``near_next``: the share of equal samples.  A null text
    counts as empty.  Texts without words share one fingerprint.  Repeated rows
    are neighbours.
    """
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.expr("left(text, char_length(text) - int(floor(char_length(text) / 4)))"), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    keys = ["id_range", "place", "borrowed", "doc_id", "n_chars"]
    texts = with_next_text(docs).select("id_range", "place", "borrowed", "doc_id", F.char_length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
    texts = texts.withColumn("digest", F.sha2("edited", 256))
    # The digest travels with the terms, as four numbers marked by their part.
    digest = F.array(*(_entry(F.lit(k), F.conv(F.substring("digest", 16 * k + 1, 16), 16, -10).cast("long"), F.lit(1.0)) for k in range(4)))
    versions = texts.select(*keys, F.expr("inline(array(struct(false AS is_edited, text AS version), struct(true AS is_edited, edited AS version)))"), digest.alias("digest"))
    versions = with_terms(versions)
    none = F.array(_entry(F.lit(4), F.lit(0).cast("long"), F.lit(1.0)))  # keeps texts without words
    terms = versions.select(*keys, "is_edited", F.inline(F.concat("terms", F.when(F.col("is_edited"), F.col("digest")).otherwise(none))))
    # Entries of the digest never are the smallest.  A condition around the values would keep Spark from sharing their parts.
    terms = terms.withColumn("above", F.when(F.col("part").isNull(), 0.0).otherwise(float("inf")))
    samples = [F.min(sample_value("term", "weight", k) + F.col("above")).alias(f"s{k}") for k in range(SAMPLES)]
    digests = [F.max(F.when(F.col("part") == k, F.col("term"))).alias(f"d{k}") for k in range(4)]
    signed = terms.groupBy(*keys, "is_edited").agg(*samples, *digests)
    in_order = Window.partitionBy("id_range").orderBy("place", "is_edited")
    own = F.array(*(F.xxhash64(F.coalesce(f"s{k}", F.lit(0.0))).bitwiseAND(0xFFFFFFFF) for k in range(SAMPLES)))
    signed = signed.select(*keys, "is_edited", own.alias("own"), *(f"d{k}" for k in range(4)))
    after = [F.lead(c, n).over(in_order).alias(name) for c, n, name in (("own", 1, "edited"), ("own", 2, "next"), *((f"d{k}", 1, f"e{k}") for k in range(4)))]
    rows = signed.select(*keys, "is_edited", "own", *after).where("NOT is_edited AND NOT borrowed")

    def text_of(samples: str) -> Column:
        return F.lower(F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s), 8, "0")), ""))

    def likeness(other: str) -> Column:
        return F.aggregate(F.zip_with("own", other, lambda a, b: F.when(a == b, 1.0).otherwise(0.0)), F.lit(0.0), lambda s, x: s + x) / SAMPLES

    digest = F.lower(F.concat(*(F.lpad(F.hex(f"e{k}"), 16, "0") for k in range(4))))
    return rows.select(
        "doc_id", "n_chars", digest.alias("edited_sha256"), text_of("own").alias("fingerprint"), text_of("edited").alias("edited_fingerprint"),
        likeness("edited").alias("near_edited"), likeness("next").alias("near_next"),
    )
