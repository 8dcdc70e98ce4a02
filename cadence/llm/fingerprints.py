"""Fixed-size fingerprints of texts by one-permutation MinHash, in DataFrame functions only.

Every five-word shingle is hashed once; the top bits choose a bin and the smallest
hash of each bin stays. Bins that no shingle reached borrow from a filled bin, which
each empty bin picks in an order of its own (optimal densification). Only the low
eight bits of each bin are kept, and the share of chance matches this adds is taken
out of the estimated similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.sharding import find_boundaries, part_of
from cadence.llm.tables import fresh, stored, with_fields

BINS = 128
BIN_SHIFT = 57  # 64 - log2(BINS)
BITS = 8
WORDS = 5

# For each bin, an order of its own over all bins: step * bin + start, modulo BINS.
_STEPS = [(b * 86 + 45) % BINS | 1 for b in range(BINS)]
_STARTS = [(b * b * 37 + b * 11 + 5) % BINS for b in range(BINS)]
_INVERSES = [pow(s, -1, BINS) for s in _STEPS]


def word_hashes(text: Column) -> Column:
    """A hash of each word (letters and digits, case ignored) of ``text``."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(words: Column) -> Column:
    """Hashes of every run of five words, sorted; of the whole text if it is shorter."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0)))
    return F.sort_array(F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)])))


def smallest_by_bin(hashes: Column) -> Column:
    """The first of each bin in sorted ``hashes``."""
    def first(x: Column, i: Column) -> Column:
        return (i == 0) | (F.shiftright(x, BIN_SHIFT) != F.shiftright(F.get(hashes, i - 1), BIN_SHIFT))
    return F.filter(hashes, first)


def packed_bins(bins: Column, minima: Column) -> Column:
    """The low bits kept for every bin; ``bins`` holds the filled bins' numbers, in the order of ``minima``."""
    steps, starts, inverses = (F.lit(x).cast("array<int>") for x in (_STEPS, _STARTS, _INVERSES))

    def donor(b: Column) -> Column:
        step, start = F.get(steps, b), F.get(starts, b)
        nearest = F.array_min(F.transform(bins, lambda j: (j * step + start).bitwiseAND(BINS - 1)))
        return ((nearest - start) * F.get(inverses, b)).bitwiseAND(BINS - 1)

    def low_bits(b: Column) -> Column:
        source = F.when(F.array_contains(bins, b), b).otherwise(donor(b))
        return F.get(minima, (F.array_position(bins, source) - 1).cast("int")).bitwiseAND((1 << BITS) - 1).cast("int")

    return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), low_bits)


def with_bins(df: DataFrame, text: Column, name: str) -> DataFrame:
    """``df`` with the fingerprint of ``text`` as an array of ``BINS`` small numbers.

    Null texts count as empty; equal texts have equal fingerprints. Each step is a column of
    its own, so that no step is worked out again for every element of the next.
    """
    a, b, c, d = (fresh(df, f"_{x}") for x in ("words", "shingles", "minima", "bins"))
    df = df.withColumn(a, word_hashes(text)).withColumn(b, shingles(F.col(a)))
    df = df.withColumn(c, smallest_by_bin(F.col(b)))
    df = df.withColumn(d, F.transform(F.col(c), lambda x: (F.shiftright(x, BIN_SHIFT) + BINS // 2).cast("int")))
    return df.withColumn(name, packed_bins(F.col(d), F.col(c))).drop(a, b, c, d)


def as_text(bins: Column) -> Column:
    """A fingerprint as hexadecimal digits, two for each bin."""
    return F.array_join(F.transform(bins, lambda v: F.lpad(F.hex(v), 2, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints, 0 to 1.

    Bins of unlike texts agree by chance once in 2 ** BITS; that share is subtracted.
    """
    equal = F.size(F.filter(F.zip_with(left, right, lambda x, y: x == y), lambda same: same)) / F.lit(BINS)
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), (equal - chance) / (1 - chance)))


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as text; a column called ``name`` is replaced."""
    held = fresh(docs, "_bins")
    return with_fields(with_bins(docs, F.col(text), held), F.struct(as_text(F.col(held)).alias(name)),
                       [name]).drop(held)


def beside_next(docs: DataFrame, order: str, columns: list[str], bytes_per_task: int = 16 << 20,
                most_tasks: int = 20_000) -> DataFrame:
    """``docs`` with ``next_<c>`` for each of ``columns``: its value in the next row by ``order``.

    The last row is followed by the first. Rows are cut into ranges of ``order`` of about equal
    text bytes; each range also gets a copy of the row that starts the next one, so every
    range finds its rows' followers alone. Null orders come first. Rows of equal order follow each
    other in the order of their values. ``order`` must be an integer column. The ranges are found from a stored table
    of orders and sizes, so texts are read twice, however many ranges there are. Beyond ``most_tasks`` ranges, each grows
    and is sorted on disk.
    """
    key_name, part, place = (fresh(docs, f"_{x}") for x in ("key", "part", "place"))
    key = F.coalesce(F.col(f"`{order}`").cast("bigint"), F.lit(-(1 << 63)))
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in columns if c == "text"), F.lit(16))
    sizes = stored(docs.select(key.alias("key"), size.cast("bigint").alias("size")), "row_sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = min(most_tasks, -(-total // bytes_per_task))
    cuts = find_boundaries(sizes, F.col("key"), F.col("size"), parts, tolerance=0.25).keys
    firsts = sorted((r.part, r.key) for r in sizes.groupBy(part_of(F.col("key"), cuts).alias("part"))
                    .agg(F.min("key").alias("key")).collect())
    if not firsts:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    held = docs.select("*", key.alias(key_name), part_of(key, cuts).alias(part))
    first_keys, before = dict(firsts), {p: firsts[i - 1][0] for i, (p, _) in enumerate(firsts)}
    keys = F.lit([first_keys.get(p) for p in range(firsts[-1][0] + 1)]).cast("array<bigint>")
    earlier = F.lit([before.get(p, 0) for p in range(firsts[-1][0] + 1)]).cast("array<int>")
    own = F.struct(F.col(part).alias("part"), F.lit(False).alias("copy"))
    copy = F.struct(F.get(earlier, F.col(part)).alias("part"), F.lit(True).alias("copy"))
    dealt = held.withColumn(place, F.explode(F.when(F.col(key_name) == F.get(keys, F.col(part)), F.array(own, copy))
                                             .otherwise(F.array(own))))
    window = Window.partitionBy(f"{place}.part").orderBy(f"{place}.copy", key_name, *columns)
    followed = dealt.select(*[f"`{c}`" for c in docs.columns], place,
                            *[F.lead(c).over(window).alias(f"next_{c}") for c in columns])
    return followed.where(~F.col(f"{place}.copy")).drop(place)


def edited_copies(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edit of it that ends like the next document.

    ``docs`` has an integer ``doc_id`` and ``text``. The edited text swaps the last half of the
    code points for the first as many of the next document by ``doc_id`` (all of it, if shorter).
    Null texts count as empty.
    """
    texts = with_bins(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), F.col("text"), "bins")
    pairs = beside_next(texts, "doc_id", ["text", "bins"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    pairs = with_bins(pairs.withColumn("edited", edited).withColumn("n_chars", n.cast("bigint"))
                      .drop("text", "next_text"), F.col("edited"), "edited_bins")
    return pairs.select("doc_id", "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"),
                        as_text(F.col("bins")).alias("fingerprint"),
                        as_text(F.col("edited_bins")).alias("edited_fingerprint"),
                        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
                        likeness(F.col("bins"), F.col("next_bins")).alias("near_next"))
