"""Document fingerprints: SimHash, and the search for fingerprints that differ in a few bits.

Every pair of neighbouring words is a term.  Each of its occurrences votes on all 128 bits of the
fingerprint, for 1 or for 0 by the bits of the term's hash.  Texts that share most of their terms
agree in most bits; unrelated texts agree in about half of them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import words

BITS = 128
#: Bits in which near copies may differ.  Of text pairs that share three quarters of their five-word runs, 98 %
#: lie within it, as do nearly all texts with 2 % of their words changed; unrelated texts start at about 40.
RADIUS = 23
#: Changed bits up to which a block of a fingerprint is still found.
FLIPS = 2
#: Votes are summed 32 bits apart, two sums in a long: room for 4 billion terms in a document.
_LANE = 0x0000000100000001


def _digits(half: Column) -> Column:
    """64 bits as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(half)), 16, "0")


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One fingerprint per row of ``texts``: the ``keys`` and ``fingerprint``, 32 lowercase hex digits.

    ``keys`` must tell the rows apart; rows with equal keys are read as one document.  Equal texts
    have equal fingerprints.  A text of one word has that word as its only term.  NULL and blank
    texts have no terms and the fingerprint 0.  Other columns are ignored.

    Votes are summed while the words are read, so only one row per document is shuffled however
    long its text is.
    """
    pairs = (texts.select(*keys, words(F.col(text)).alias("_words"))
             .select(*keys, F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1))).alias("_terms"))
             .select(*keys, F.explode_outer("_terms").alias("_high"))
             .withColumn("_low", F.xxhash64("_high")))
    sums = [F.sum(F.shiftrightunsigned(half, bit).bitwiseAND(F.lit(_LANE))).alias(f"{half}{bit}")
            for half in ("_high", "_low") for bit in range(32)]
    votes = pairs.groupBy(*keys).agg(F.count("_high").alias("_n"), *sums)

    def bit_of(half: str, bit: int) -> Column:
        total = F.col(f"{half}{bit % 32}")
        ones = F.shiftrightunsigned(total, 32) if bit >= 32 else total.bitwiseAND(F.lit(0xFFFFFFFF))
        return F.shiftleft((ones * 2 > F.col("_n")).cast("long"), bit)

    def half_of(half: str) -> Column:
        return _digits(reduce(Column.bitwiseOR, [bit_of(half, b) for b in range(64)]))

    return votes.select(*keys, F.coalesce(F.concat(half_of("_high"), half_of("_low")), F.lit("0" * 32))
                        .alias("fingerprint"))


def _half(fingerprint: Column, start: int) -> Column:
    """64 bits of a fingerprint as a long."""
    quarters = [F.conv(F.substring(fingerprint, start + at, 8), 16, 10).cast("long") for at in (0, 8)]
    return F.shiftleft(quarters[0], 32).bitwiseOR(quarters[1])


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(_half(a, at).bitwiseXOR(_half(b, at))) for at in (1, 17)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits that two fingerprints have in common, from 0 to 1."""
    return 1 - distance(a, b) / float(BITS)


def near_fingerprints(queries: DataFrame, all_of_them: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All fingerprints within ``radius`` bits of each query fingerprint, itself included.

    Both tables have a column ``fingerprint``; equal ones count once and NULL is left out.  Returns
    ``query, fingerprint, bits``.

    The 128 bits are cut into so many blocks that ``radius`` changed bits leave at least one block with
    no more than ``FLIPS`` of them.  Every fingerprint is filed under each of its blocks; a query looks
    under each of its own and all that differ from it in up to ``FLIPS`` bits.  So no match is missed,
    and the keys stay long enough to tell most others apart.  A match counts in its first such block
    only.  It is best to have the smaller table as ``queries``, as each of its rows has many keys.
    """
    in_half = max(2, -(-(radius + 1) // (2 * (FLIPS + 1))))
    edges = [round(i * 64 / in_half) for i in range(in_half + 1)]
    blocks = [(half, a, b - a) for half in (0, 1) for a, b in zip(edges, edges[1:])]

    def bits_of(halves: list[Column], block: tuple[int, int, int]) -> Column:
        half, start, width = block
        return F.shiftrightunsigned(halves[half], start).bitwiseAND(F.lit((1 << width) - 1))

    def keyed(df: DataFrame, name: str, flips: int) -> DataFrame:
        halves = [F.col(f"{name}0"), F.col(f"{name}1")]

        def keys(n: int, block: tuple[int, int, int]) -> Column:
            changes = [sum(1 << bit for bit in chosen) for k in range(flips + 1) for chosen in combinations(range(block[2]), k)]
            own = bits_of(halves, block)
            return F.transform(F.lit(changes).cast("array<long>"),
                               lambda change: F.shiftleft(own.bitwiseXOR(change), 8).bitwiseOR(F.lit(n)))

        return (df.where("fingerprint is not null").select("fingerprint").distinct()
                .select(_half(F.col("fingerprint"), 1).alias(f"{name}0"), _half(F.col("fingerprint"), 17).alias(f"{name}1"))
                .select(*halves, F.explode(F.flatten(F.array(*[keys(n, block) for n, block in enumerate(blocks)]))).alias("_key")))

    changed = [F.col(f"query{half}").bitwiseXOR(F.col(f"other{half}")) for half in (0, 1)]
    bits = F.bit_count(changed[0]) + F.bit_count(changed[1])
    first = F.coalesce(*[F.when(F.bit_count(bits_of(changed, block)) <= FLIPS, n) for n, block in enumerate(blocks)])
    # Keys are many for each row, which the planner doesn't see: a broadcast of them would grow with the table.
    found = keyed(queries, "query", FLIPS).hint("merge").join(keyed(all_of_them, "other", 0), "_key").where(
        (bits <= radius) & (first == F.col("_key").bitwiseAND(F.lit(255))))
    return found.select(F.concat(_digits(F.col("query0")), _digits(F.col("query1"))).alias("query"),
                        F.concat(_digits(F.col("other0")), _digits(F.col("other1"))).alias("fingerprint"), bits.alias("bits"))
