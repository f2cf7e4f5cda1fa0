"""Secrets in texts: three fixed patterns, and strings that pass a battery of randomness tests.

Everything is DataFrame expressions.  The fixed patterns find assigned
passwords and tokens, access keys and long hexadecimal strings.  Further
candidates are unbroken runs of letters, digits and encoding marks.  For each,
the encoding it seems to be in sets the alphabet, and three tests follow:
chi-squared for an even use of the alphabet, runs above and below its middle,
and the correlation of neighbouring symbols.

A key is random, ordinary words and names are not.  So a candidate must first be
compatible with random symbols in every test.  Then its p-value says how often
an ordinary string of its length would use the alphabet as evenly and change
between capitals, small letters and digits as often; among all candidates of a
length band, the Benjamini-Hochberg rule keeps the expected share of false
findings under a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.llm.tables import free_name, numbered, written

#: Kinds in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "random")
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    # At least 20 characters, of which "=" can only be padding at the end: after a name it starts a value.
    "random": r"[A-Za-z0-9+/_-]{18}(?:[A-Za-z0-9+/_-]{2,}+(?:=++(?![A-Za-z0-9+/_-]))?|(?:[A-Za-z0-9+/_-]=|==)(?![A-Za-z0-9+/_=-]))",
}
ASSIGNED_LENGTH = 6
FALSE_SHARE = 0.01
#: Encodings by their pattern without padding, the first that matches, with their symbols in order.  Plain numbers and words are none.
_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = {
    r"^([0-9]+|[A-Za-z]+|([0-9]+|[A-Za-z]*)[_/+-][^0-9]*)$": "",
    r"^([0-9a-f]+|[0-9A-F]+)$": _DIGITS + "abcdef",
    r"^[A-Z2-7]+$": _UPPER + "234567",
    r"^([A-Z0-9]+|[a-z0-9]+)$": _DIGITS + _UPPER.lower(),
    r"^[A-Za-z0-9+/_-]+$": _UPPER + _UPPER.lower() + _DIGITS + "+/",
}
#: The chance that two symbols of ordinary text are equal, and that neighbours differ in being a capital, small letter or digit.
TEXT_REPEAT, TEXT_CHANGE = 0.066, 0.12
#: Largest deviation from randomness, in standard deviations, that a test lets pass.
RANDOM_LIMIT = 3.3


def _matches(kind: str) -> Column:
    """Each match with the number of characters between it and the one before."""
    found = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
    between = F.when(F.size(found) > 0, F.transform(F.split("text", PATTERNS[kind], -1), lambda x: F.char_length(x))).otherwise(F.array())
    return F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: F.struct(F.lit(KINDS.index(kind)).alias("kind"), gap.alias("gap"), m.alias("match")))


def _normal_below(z: Column) -> Column:
    """The normal distribution function, to about three digits."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def randomness_tests(candidates: DataFrame) -> DataFrame:
    """Add ``looks_random`` and ``p_ordinary`` to strings in ``match``; see the module's text."""
    body, symbols = F.regexp_replace("match", "=+$", ""), F.lit("")
    for pattern, own in reversed(ENCODINGS.items()):
        symbols = F.when(body.rlike(pattern), own).otherwise(symbols)
    df = candidates.withColumn("symbols", symbols).withColumn("body", F.when(F.length("symbols") <= 36, F.lower(body)).otherwise(F.translate(body, "-_", "+/")))
    df = df.withColumn("symbols", F.when(F.length("symbols") <= 36, F.lower("symbols")).otherwise(F.col("symbols")))
    df = df.withColumn("codes", F.expr("transform(split(body, ''), c -> CAST(locate(c, symbols) AS double))")).withColumn("n", F.size("codes").cast("double"))
    m = F.length("symbols").cast("double")
    squares = F.expr("aggregate(transform(array_distinct(split(body, '')), c -> n - length(replace(body, c, ''))), 0D, (s, k) -> s + k * k)")
    df = df.withColumn("m", m).withColumn("chi", F.col("m") / F.col("n") * squares - F.col("n"))
    n, chi, m = F.col("n"), F.col("chi"), F.col("m")
    even = (chi - (m - 1)) / F.sqrt(2 * (m - 1))
    neighbours = "zip_with(slice(codes, 1, size(codes) - 1), slice(codes, 2, size(codes) - 1), (a, b) -> {})"
    crossings = F.expr(f"aggregate({neighbours.format('IF((a > m / 2) <> (b > m / 2), 1D, 0D)')}, 0D, (s, x) -> s + x)")
    runs = (crossings - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    mean, variance = (m + 1) / 2, (m * m - 1) / 12
    df = df.withColumn("mean", mean)
    products = F.expr(f"aggregate({neighbours.format('(a - mean) * (b - mean)')}, 0D, (s, x) -> s + x)")
    serial = products / variance / F.sqrt(n - 1)
    passes = (m > 0) & (even <= RANDOM_LIMIT) & (F.abs(runs) <= RANDOM_LIMIT) & (F.abs(serial) <= RANDOM_LIMIT)
    # Ordinary text repeats letters: its chi-squared is larger by this much per symbol.
    excess = F.greatest(m * TEXT_REPEAT - 1, F.lit(1.0))
    evener = ((m - 1) + n * excess - chi) / F.sqrt(2 * (m - 1) + 4 * n * excess)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("match", "[0-9]", "0"), "[A-Z]", "A"), "[a-z]", "a")
    changes = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
    livelier = (changes - TEXT_CHANGE * (n - 1)) / F.sqrt(TEXT_CHANGE * (1 - TEXT_CHANGE) * (n - 1))
    p = _normal_below(-(evener + livelier) / F.sqrt(F.lit(2.0)))
    return df.select(*candidates.columns, F.coalesce(passes, F.lit(False)).alias("looks_random"), F.when(m > 0, p).otherwise(1.0).alias("p_ordinary"))


def false_discovery_control(tested: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Keep the rows of ``tested`` that are findings by the Benjamini-Hochberg rule within their length band.

    P-values are rounded up to a tenth of a power of ten, so the rule needs
    only a small histogram of them.
    """
    band = F.floor(F.log2(F.length("match")) * 2)
    step = F.floor(-10 * F.log10(F.greatest("p_ordinary", F.lit(1e-300))))
    tested = tested.withColumn("band", band).withColumn("step", F.when(F.col("looks_random"), step).otherwise(0))
    counts = tested.groupBy("band", "step").count()
    smaller = Window.partitionBy("band").orderBy(F.desc("step"))
    ranked = counts.select("band", "step", F.sum("count").over(smaller).alias("rank"), F.sum("count").over(Window.partitionBy("band")).alias("all"))
    limit = ranked.where((F.col("step") > 0) & (F.pow(10.0, -F.col("step") / 10) <= false_share * F.col("rank") / F.col("all")))
    return tested.join(limit.groupBy("band").agg(F.min("step").alias("least_step")), "band").where("step >= least_step").drop("band", "step", "least_step")


def _all_matches() -> Column:
    """Every pattern's matches in ``text``; a null text has none."""
    return F.when(F.col("text").isNotNull(), F.concat(*(_matches(kind) for kind in KINDS))).otherwise(F.array())


def _spans(scanned: DataFrame) -> DataFrame:
    """``row`` and ``spans`` of the rows of ``scanned(row, matches)`` that hold a secret; see :func:`find_secrets`."""
    each = scanned.where(F.size("matches") > 0).select("row", F.posexplode("matches").alias("place", "found")).select("row", "place", "found.*")
    ended = F.sum(F.col("gap") + F.char_length("match")).over(Window.partitionBy("row", "kind").orderBy("place"))
    each = each.withColumn("end", ended).withColumn("start", F.col("end") - F.char_length("match"))
    assigned = F.length(F.regexp_extract("match", PATTERNS["assign"], 1)) >= ASSIGNED_LENGTH
    each = written(each.where((F.col("kind") != 0) | assigned).select("row", "kind", "start", "end", "match"), "secret-candidates")
    # A candidate that overlaps a fixed pattern's span is not tested.
    fixed = F.col("kind") < KINDS.index("random")
    in_order = Window.partitionBy("row").orderBy("start", "kind")
    before = F.max(F.when(fixed, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(fixed, F.col("start"))).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    candidates = each.withColumn("apart", apart).where(~fixed & F.col("apart")).drop("apart")
    random = false_discovery_control(randomness_tests(candidates)).select("row", "kind", "start", "end")
    spans = each.where(fixed).select("row", "kind", "start", "end").union(random)
    return spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs(doc_id, text)``.

    ``spans`` lists ``(start, kind, end)`` in characters, ends exclusive, by
    start and then kind, an index into ``KINDS``.  Findings of the tests that
    touch a fixed pattern's are left to it.  A null or empty text has none.
    Repeated rows and ids are separate rows.
    """
    scanned, row = numbered(docs.select("doc_id", _all_matches().alias("matches")))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return scanned.join(_spans(scanned), row, "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other columns and rows stay as they are.

    Most texts match no pattern.  They stay where they are; only the others are shuffled to meet their spans.
    """
    matches = free_name(docs, "matches")
    rows, row = numbered(docs.withColumn(matches, _all_matches()))
    own = free_name(rows, "spans")
    found = _spans(rows.select(F.col(row).alias("row"), F.col(matches).alias("matches")))
    matched = F.size(matches) > 0
    joined = rows.where(matched).join(found.select(F.col("row").alias(row), F.col("spans").alias(own)), row, "left")
    # From the last span to the first, so that earlier positions stay valid; a span reaching into a later one ends where that began.
    clean = F.expr(
        f"""aggregate(reverse({own}), struct(text AS text, CAST(char_length(text) AS bigint) AS later),
        (s, x) -> struct(concat(left(s.text, int(x.start)), IF(x.end > s.later, '', '{mark}'), substring(s.text, int(least(x.end, s.later)) + 1)) AS text, x.start AS later)).text"""
    )
    redacted = joined.withColumn("text", F.when(F.col(own).isNotNull(), clean).otherwise(F.col("text")))
    return rows.where(~matched).select(*docs.columns).union(redacted.select(*docs.columns))
