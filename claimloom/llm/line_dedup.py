"""Removing lines that repeat, exactly or nearly, a line that comes earlier in the corpus.

This is an exact set-similarity join (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008) in DataFrame functions alone. A line is the set of its words, ordered by their
rarity in the whole corpus. Two similar lines must share one of their few rarest words (the prefix
filter), early enough in both (the positional filter), and have similar sizes (the length filter).
Parity bitmaps of the sets bound their difference, which rejects chance meetings inside the join.
Only the pairs that remain are verified, on 64-bit hashes of all their words.

The pairs of a large group are never listed. Identical lines enter the join once. Edited copies of
one line are first verified against a few anchors from their crowd; a line that is settled in this
way needs no second match, though later lines can still match it.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.tables import ROW_KEY, select_keyed_texts, row_sort_keys
from claimloom.operators.skew import join_per_key
from claimloom.scratch import materialise_lookup, materialise, materialised_for_now

_OTHER_BLANKS = "\t\v\f\r"
# A token is the grade of a word's rarity, followed by this many bits of the word's hash. Words
# that agree in those can add candidates, but never hide a pair.
_HASH_BITS = 25
# Rarity is counted in a hash table that every task holds. It has a slot for about every so many
# lines, within limits. Any table orders all lines alike, so its size never changes the result.
_LINES_PER_SLOT = 32
_MIN_SLOTS = 2**16
_MAX_SLOTS = 2**22
# Large sets would saturate a 64-bit bitmap, so parts of them get their own: the tokens that have
# a value under a mask, in sets above a size.
_PARTS = {
    "half": (64, 64, 80),
    "upper_quarter": (192, 192, 170),
    "lower_quarter": (128, 192, 170),
}
# For each such number of words that two lines must share, their prefixes must share one more.
_WORDS_PER_EXTRA_HIT = 100
# Smaller families are left to the join, where their few pairs cost less than settling them.
_CROWDED_FAMILY = 8
# Arrays of hashes do not compress, and ORC writes them several times faster than Parquet.
_HASH_STORAGE = {"format": "orc", "compression": "none"}


def remove_duplicate_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove from ``documents`` (``doc_id``, ``text``) each line that matches an earlier one.

    Lines end at ``\\n`` and are ordered by their integer id, then by position. Two match if the
    Jaccard similarity of their sets of words, split at ASCII white space, is at least
    ``threshold``, whether or not the earlier one stays.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` before the
    removal, ``n_removed`` and ``removed_lines``, their numbers from 0.

    Blank lines always stay, and a null text is empty. Null ids come last. Rows that repeat both id
    and text are the same document, so each gets the same result. Texts of any length are read
    whole, other columns are ignored, and an empty table gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    least = Fraction(threshold).limit_denominator(10**6)
    texts = select_keyed_texts(documents)
    with materialised_for_now(_hash_lines(texts), **_HASH_STORAGE) as lines:
        slots = 2 ** (lines.count() // _LINES_PER_SLOT).bit_length()
        slots = min(max(slots, _MIN_SLOTS), _MAX_SLOTS)
        firsts, copies = _split_exact_duplicates(lines)
        sets = materialise(_sketch_lines(firsts, slots, least), **_HASH_STORAGE)

    settled = materialise_lookup(
        _verify_candidate_pairs(_find_anchor_pairs(sets, least), sets, texts, least)
    )
    matched = _verify_candidate_pairs(
        _find_prefix_pairs(sets, settled, least), sets, texts, least
    )
    removed = (part.select(*ROW_KEY, "line_no") for part in (copies, settled, matched))
    return _remove_lines(texts, reduce(DataFrame.union, removed))


def _split_lines() -> Column:
    """A text's lines with only spaces between their words, at which splitting is fastest."""
    text = F.col("text")
    spaced = F.regexp_replace(text, f"[{_OTHER_BLANKS}]", " ")
    has_others = reduce(or_, map(text.contains, _OTHER_BLANKS))
    return F.split(F.when(has_others, spaced).otherwise(text), "\n")


def _hash_distinct_words(line: Column) -> Column:
    hashes = F.transform(F.split(line, " "), lambda word: F.xxhash64(word))
    return F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))


def _line_sort_key(*then: str) -> Column:
    return F.struct(*row_sort_keys("line_no", *then))


def _line_ordinal() -> Column:
    """A number that never falls in the order of the lines."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("turn")


def _ceil_fraction(size: Column, share: Fraction) -> Column:
    """``ceil(share * size)`` without rounding errors."""
    above = size.cast("long") * share.numerator + (share.denominator - 1)
    return F.call_function("div", above, F.lit(share.denominator)).cast("int")


def _extra_prefix_matches(size: Column, least: Fraction) -> Column:
    return _ceil_fraction(size, least / _WORDS_PER_EXTRA_HIT) - 1


def _prefix_length(size: Column, shared: Fraction, least: Fraction) -> Column:
    return size - _ceil_fraction(size, shared) + 1 + _extra_prefix_matches(size, least)


def _is_within_difference_bound(
    words: Column, total: Column, least: Fraction
) -> Column:
    """Whether two similar sets of ``total`` words can differ in so many ``words``."""
    share = (1 - least) / (1 + least)
    return (
        words.cast("long") * share.denominator <= total.cast("long") * share.numerator
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Each line that has words, with a number, digests, its ``size`` and its words' ``hashes``."""
    identity = F.xxhash64("content").alias("digest"), F.crc32("content").alias(
        "checksum"
    )
    shortened = F.transform("words", lambda word: word.bitwiseAND(2**_HASH_BITS - 1))
    return (
        texts.select(*ROW_KEY, F.posexplode(_split_lines()).alias("line_no", "content"))
        .filter(F.ltrim("content") != "")
        .select(
            *ROW_KEY,
            "line_no",
            *identity,
            _hash_distinct_words(F.col("content")).alias("words"),
        )
        .withColumns({"size": F.size("words"), "hashes": shortened.cast("array<int>")})
        .withColumn("line", F.monotonically_increasing_id())
        .drop("words")
    )


def _split_exact_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first of every group of identical lines, and the lines that come after such a one."""
    identical = ["digest", "checksum"]
    groups = lines.groupBy(*identical).agg(
        F.min(F.struct(_line_sort_key().alias("place"), "line")).alias("first"),
        F.count("*").alias("lines"),
    )
    copied = materialise_lookup(groups.filter(F.col("lines") > 1).drop("lines"))
    repeats = materialise(
        join_per_key(lines, copied, identical)
        .filter(F.col("line") != F.col("first.line"))
        .select(
            *ROW_KEY,
            "line_no",
            "line",
            (_line_sort_key() > F.col("first.place")).alias("is_later"),
        )
    )
    firsts = lines.join(materialise_lookup(repeats.select("line")), "line", "left_anti")
    return firsts, repeats.filter("is_later")


def _build_frequency_table(lines: DataFrame, slots: int) -> Column:
    """An array with the top bits of each slot's tokens, which grow with its words' count."""
    words = lines.select(F.explode("hashes").alias("word"))
    used = words.groupBy(F.col("word").bitwiseAND(slots - 1).alias("slot")).count()
    every_slot = lines.sparkSession.range(slots).select(
        F.col("id").cast("int").alias("slot")
    )
    grade = F.least(F.floor(2 * F.log2(F.coalesce("count", F.lit(1)))), F.lit(63))
    in_order = F.sort_array(F.collect_list(F.col("slot") * 64 + grade))
    grades = F.transform(
        in_order, lambda entry: (entry % 64 * 2**_HASH_BITS).cast("int")
    )
    return every_slot.join(used, "slot", "left").agg(grades).scalar()


def _sketch_lines(lines: DataFrame, slots: int, least: Fraction) -> DataFrame:
    """Each line's ``size``, bitmaps, ``prefix`` and ``family``, but not its words."""
    tokens = F.col("tokens")
    size = F.col("size")
    length = F.col("length")
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def flipped(bits: Column, token: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", one, token))

    def bitmap_of_part(value: int, mask: int, above: int) -> Column:
        its_tokens = F.filter(tokens, lambda token: token.bitwiseAND(mask) == value)
        return F.when(size > above, F.aggregate(its_tokens, zero, flipped))

    def token_of(word: Column) -> Column:
        # Arrays that cannot hold null are sorted as plain integers.
        return F.coalesce(
            F.col("rarity")[word.bitwiseAND(slots - 1)].bitwiseOR(word), F.lit(0)
        )

    ranked = F.sort_array(F.transform("hashes", token_of))
    # Edits mostly bring rare words, so they leave alike what follows the prefix. A short line
    # needs all of that to be told from others, and a long one has too many edits for more than two.
    behind = F.slice(tokens, length + 1, F.when(length <= 4, size).otherwise(2))
    return (
        lines.withColumn("rarity", _build_frequency_table(lines, slots))
        .select(*ROW_KEY, "line_no", "line", size, ranked.alias("tokens"))
        .withColumn("length", _prefix_length(size, least, least))
        .select(
            *ROW_KEY,
            "line_no",
            "line",
            size,
            F.aggregate(tokens, zero, flipped).alias("bits"),
            *(bitmap_of_part(*part).alias(name) for name, part in _PARTS.items()),
            F.slice(tokens, 1, length).alias("prefix"),
            F.xxhash64(behind, size).alias("family"),
        )
    )


def _find_anchor_pairs(sets: DataFrame, least: Fraction) -> DataFrame:
    """Each line beside the earlier anchors that share a prefix token with it and look alike.

    Crowded families reveal where edited copies gather, and their earliest members stand for them.
    Each token has two anchors at most: the earliest of those, and the one of the largest family.
    """
    heads = materialise_lookup(
        sets.groupBy("family")
        .agg(
            F.min_by("line", _line_ordinal()).alias("line"),
            F.count("*").alias("members"),
        )
        .filter(F.col("members") >= _CROWDED_FAMILY)
        .drop("family")
    )
    sketch = ("line", _line_ordinal(), "size", "bits")
    anchor = F.col("anchor")
    # The family counts as one more token, so that every member also meets its own head.
    token = F.explode(
        F.array_append(F.col("prefix").cast("array<long>"), F.col("family"))
    )
    anchors = materialise_lookup(
        sets.join(heads, "line")
        .select(token.alias("token"), "members", F.struct(*sketch).alias("anchor"))
        .groupBy("token")
        .agg(
            F.array(F.min_by(anchor, anchor.turn), F.max_by(anchor, "members")).alias(
                "chosen"
            )
        )
        .select("token", F.explode(F.array_distinct("chosen")).alias("anchor"))
    )
    apart = F.bit_count(F.col("bits").bitwiseXOR(anchor.bits))
    return (
        sets.select(token.alias("token"), *sketch)
        .join(anchors, "token")
        .filter((anchor.turn <= F.col("turn")) & (anchor.line != F.col("line")))
        .filter(_is_within_difference_bound(apart, F.col("size") + anchor.size, least))
        .select("line", anchor.line.alias("other"))
        .distinct()
    )


def _build_postings(
    sets: DataFrame, prefix: Column, largest_partner: Column
) -> DataFrame:
    """A row per token of ``prefix`` and size class from the line's own to its largest partner's."""

    def size_class(size: Column) -> Column:
        return F.floor(F.log(3.0, size)).cast("int")

    classes = F.sequence(size_class(F.col("size")), size_class(largest_partner))
    sketch = "line", "turn", "settled", "size", "bits", *_PARTS
    word = F.col("token").bitwiseAND(2**_HASH_BITS - 1)
    return (
        sets.select("*", _line_ordinal(), F.explode(classes).alias("size_class"))
        .select(*sketch, "size_class", F.posexplode(prefix).alias("at", "token"))
        .select(*sketch, "at", (word * 32 + F.col("size_class")).alias("key"))
    )


def _find_prefix_pairs(
    sets: DataFrame, settled: DataFrame, least: Fraction
) -> DataFrame:
    """The pairs that pass all filters and whose later line may still lack a match."""

    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"large.{name}"), F.col(f"small.{name}")

    def bits_of(whole: Column, part: Column) -> Column:
        return F.bit_count(part) + F.bit_count(whole.bitwiseXOR(part))

    size = F.col("size")
    sets = sets.join(
        settled.select("line", F.lit(True).alias("settled")), "line", "left"
    )
    # The smaller set of a pair must share more of its words, so a shorter prefix of it suffices.
    short_prefix = F.slice(
        "prefix", 1, _prefix_length(size, 2 * least / (1 + least), least)
    )
    probes = _build_postings(sets, F.col("prefix"), size).alias("large")
    index = _build_postings(sets, short_prefix, _ceil_fraction(size, 1 / least)).alias(
        "small"
    )

    (large, small), (line, other), (at, other_at) = (
        both("size"),
        both("line"),
        both("at"),
    )
    (turn, other_turn), (done, other_done) = both("turn"), both("settled")
    overlap = _ceil_fraction(large + small, least / (1 + least))
    extra = _extra_prefix_matches(small, least)
    whole, half, upper, lower = (
        a.bitwiseXOR(b) for a, b in map(both, ("bits", *_PARTS))
    )
    by_quarters = bits_of(half, upper) + bits_of(whole.bitwiseXOR(half), lower)
    by_parts = F.coalesce(by_quarters, bits_of(whole, half), F.lit(0))
    filters = [
        F.col("large.key") == F.col("small.key"),
        _is_within_difference_bound(F.bit_count(whole), large + small, least),
        _is_within_difference_bound(by_parts, large + small, least),
        (small < large) | ((small == large) & (other < line)),
        small >= overlap,
        F.least(large - at, small - other_at) + extra >= overlap,
        (done.isNull() & (turn >= other_turn))
        | (other_done.isNull() & (other_turn >= turn)),
    ]
    return (
        probes.join(index.hint("merge"), filters)
        .groupBy(line.alias("line"), other.alias("other"), extra.alias("extra"))
        .count()
        .filter(F.col("count") > F.col("extra"))
        .select("line", "other")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, texts: DataFrame, least: Fraction
) -> DataFrame:
    """The later line of each pair whose words are similar enough."""
    pairs = materialise(pairs)
    involved = pairs.select(
        F.explode(F.array("line", "other")).alias("line")
    ).distinct()
    wanted = materialise_lookup(
        sets.join(materialise_lookup(involved), "line", "left_semi")
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct("line", "line_no")).alias("wanted"))
    )
    content = F.col("contents")[F.col("line_no")]
    sides = materialise(
        join_per_key(texts, wanted, ROW_KEY)
        .withColumn("contents", _split_lines())
        .select(*ROW_KEY, "contents", F.inline("wanted"))
        .select(*ROW_KEY, "line_no", "line", content.alias("content"))
        .distinct()
        .select(
            "line",
            _line_sort_key("line").alias("place"),
            _hash_distinct_words(F.col("content")).alias("words"),
        )
    )
    shared = F.size(F.array_intersect("words", "other_words"))
    return (
        pairs.join(sides, "line")
        .join(sides.toDF("other", "other_place", "other_words"), "other")
        .filter(
            shared
            >= _ceil_fraction(
                F.size("words") + F.size("other_words"), least / (1 + least)
            )
        )
        .select(F.greatest("place", "other_place").alias("later"))
        .select("later.*")
        .distinct()
    )


def _remove_lines(texts: DataFrame, removed: DataFrame) -> DataFrame:
    numbers = F.sort_array(F.collect_set("line_no")).alias("gone")
    per_document = materialise_lookup(removed.groupBy(*ROW_KEY).agg(numbers))
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    lines = F.col("lines")
    stretches = F.zip_with(
        F.concat(F.array(F.lit(-1)), gone),
        F.concat(gone, F.array(F.size(lines))),
        lambda after, before: F.slice(lines, after + 2, before - after - 1),
    )
    rest = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.flatten(stretches), "\n")
    )
    return (
        join_per_key(texts, per_document, ROW_KEY, "left")
        .withColumn("lines", F.split("text", "\n"))
        .select(
            "doc_id",
            rest.alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(gone).cast("long").alias("n_removed"),
            gone.alias("removed_lines"),
        )
    )
