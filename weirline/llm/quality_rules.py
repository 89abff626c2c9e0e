"""Quality rules by distribution divergence, in built-in functions alone.

A document's histograms of character classes and of common words are compared with those of its language by
the Jensen-Shannon distance. The references come from the whole corpus. Documents are judged where they lie:
only counts are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    first,
    from_json,
    get,
    greatest,
    grouping,
    inline,
    isnull,
    least,
    length,
    lit,
    log2,
    median,
    regexp_replace,
    shiftleft,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from weirline.llm.corpus import Workspace, spread, store, text_or_empty
from weirline.llm.expressions import WHITESPACE_CLASS, let, split_words, total
from weirline.operators.lookup import join_lookup
from weirline.operators.ranking import top_n_per_group

# Capitals, digits and the punctuation of prose. Three more classes are counted: other letters, blanks and the rest.
_RARE_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:!?'"()\p{Pd}\p{Pi}\p{Pf}¡¿…、。，""",
)
_PLAIN_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_SYMBOLS = r"#*$%&|<>"
_REPEAT_WORDS = 5
_START_BITS = 31

_REPORT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)


@dataclass(frozen=True)
class DistanceThreshold:
    """How far a histogram of n items may lie from its reference: ``sqrt(distance ** 2 + noise / n)``.

    A short sample diverges by chance, in proportion to 1 / n. Below ``min_items`` it is not judged at all.
    """

    distance: float
    noise: float
    min_items: int

    def exceeded(self, distance: Column, items: Column) -> Column:
        too_far = distance * distance > self.distance**2 + self.noise / greatest(
            items, lit(1)
        )
        return (items >= self.min_items) & coalesce(too_far, lit(False))


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 10
    max_repeat_percent: int = 20
    characters: DistanceThreshold = DistanceThreshold(
        distance=0.2, noise=25.0, min_items=100
    )
    words: DistanceThreshold = DistanceThreshold(distance=0.3, noise=4.0, min_items=30)
    common_words: int = 16
    min_reference_docs: int = 10


def _count_chars(text: Column, characters: str) -> Column:
    return length(regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _extract_rare_chars(text: Column) -> Column:
    """The few characters that are neither plain letters nor blanks; the rarer classes are counted among these."""
    return regexp_replace(text, f"[{WHITESPACE_CLASS}{_PLAIN_LETTERS}]+", "")


def _count_char_classes(text: Column, word_chars: Column, unusual: Column) -> Column:
    def histogram(marked: Column) -> Column:
        others = array(
            word_chars - length(unusual),
            length(text) - word_chars,
            length(unusual) - total(marked),
        )
        return concat(marked, others)

    return let(
        array(
            *(_count_chars(unusual, characters) for characters in _RARE_CHAR_CLASSES)
        ),
        histogram,
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CLASS}]")
    )
    return let(
        lines, lambda worded: F.size(worded) - F.size(array_distinct(worded))
    ).cast("long")


def _find_duplicate_entries(
    entries: Column, alike: Callable[[Column, Column], Column]
) -> Column:
    """The entries that are ``alike`` a neighbour once all are sorted."""

    def with_twin(in_order: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            return alike(own, get(in_order, place - 1)) | alike(
                own, get(in_order, place + 1)
            )

        return F.filter(in_order, has_twin)

    return let(sort_array(entries), with_twin)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text holds twice.

    Numbers that pack a window's hash with its start find the suspects cheaply; only those are compared word by word.
    """

    def packed(word: Column, start: Column) -> Column:
        following = (get(words, start + shift) for shift in range(1, _REPEAT_WORDS))
        return shiftleft(xxhash64(word, *following), _START_BITS).bitwiseOR(start)

    def unpacked(number: Column) -> Column:
        start = number.bitwiseAND(2**_START_BITS - 1).cast("int")
        window = concat_ws(" ", F.slice(words, start + 1, _REPEAT_WORDS))
        return struct(window.alias("window"), start.alias("start"))

    def covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(_REPEAT_WORDS)),
        )
        return total(gains)

    # The last four windows are cut short, each to a length of its own, so none of them has a twin.
    numbers = transform(words, packed)
    suspects = _find_duplicate_entries(
        numbers, lambda own, other: shiftright(own.bitwiseXOR(other), _START_BITS) == 0
    )
    repeats = _find_duplicate_entries(
        transform(suspects, unpacked),
        lambda own, other: own["window"] == other["window"],
    )
    return let(sort_array(repeats["start"]), covered)


def _count_common_words(words: Column, common: Column) -> Column:
    """How often each of the ``common`` words occurs, followed by the count of all other words."""

    def histogram(hits: Column) -> Column:
        counts = transform(
            common, lambda word: F.size(hits) - F.size(array_remove(hits, word))
        )
        return array_append(counts, F.size(words) - F.size(hits))

    return let(F.filter(words, lambda word: array_contains(common, word)), histogram)


def _normalize_counts(counts: Column) -> Column:
    def divide(bins: Column) -> Column:
        return let(
            total(bins, "double"),
            lambda size: transform(bins, lambda count: try_divide(count, size)),
        )

    return let(counts, divide)


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Between two histograms with the same bins: 0 if proportional, 1 if disjoint, null if one is null or empty."""

    def divergence(own: Column, other: Column) -> Column:
        middle = (own + other) / 2
        return sum(
            when(share == 0, 0.0).otherwise(share * log2(share / middle))
            for share in (own, other)
        )

    return sqrt(
        F.abs(
            total(
                zip_with(
                    _normalize_counts(counts), _normalize_counts(reference), divergence
                ),
                "double",
            )
            / 2
        )
    )


def _extract_text_features(docs: DataFrame) -> DataFrame:
    """Each ``document`` with its ``words``, ``word_chars``, ``unusual`` characters and character ``classes``.

    The one-row generators keep a later filter from being pushed below these columns, which would compute them anew.
    """
    rows = spread(docs).select(
        struct("*").alias("document"), "lang", text_or_empty().alias("text")
    )
    text = col("text")
    parts = struct(
        split_words(text).alias("words"), _extract_rare_chars(text).alias("unusual")
    )
    return (
        rows.select("*", inline(array(parts)))
        .withColumn("word_chars", length(concat_ws("", "words")).cast("long"))
        .withColumn(
            "classes",
            explode(
                array(_count_char_classes(text, col("word_chars"), col("unusual")))
            ),
        )
    )


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """For each ``lang`` with enough documents: ``class_shares``, its ``common`` words and their ``common_counts``.

    A class's share is the median over documents, which junk does not shift. The row whose ``lang`` is null has
    the shares of the whole corpus and no words.
    """
    # Shares are rounded, so that a median needs at most 1,001 counters.
    long_enough = length("text") >= rules.characters.min_items
    shares = when(
        long_enough,
        transform(_normalize_counts(col("classes")), lambda share: F.round(share, 3)),
    )
    medians = array(
        *(
            median(col("shares")[number])
            for number in range(len(_RARE_CHAR_CLASSES) + 3)
        )
    )
    classes = (
        _extract_text_features(docs)
        .select("lang", F.size("words").alias("n_words"), shares.alias("shares"))
        .rollup("lang")
        .agg(
            grouping("lang").alias("pooled"),
            medians.alias("class_shares"),
            F.count("shares").alias("n_docs"),
            F.sum("n_words").alias("n_words"),
        )
        .filter(
            expr("pooled = 1 OR lang IS NOT NULL")
            & (col("n_docs") >= rules.min_reference_docs)
        )
    )
    words = spread(docs).select(
        "lang", explode(split_words(text_or_empty())).alias("word")
    )
    counts = words.groupBy("lang", "word").count()
    leaders = top_n_per_group(
        counts, ["lang"], [desc("count"), "word"], rules.common_words
    )
    common = leaders.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "word", "count"))).alias("top")
    )
    with Workspace() as work:
        references = work.store(classes).join(work.store(common), "lang", "left")
        histogram = array_append("top.count", col("n_words") - total(col("top.count")))
        return store(
            references.select(
                "lang",
                "class_shares",
                col("top.word").alias("common"),
                histogram.alias("common_counts"),
            )
        )


def _nearest_word_distance(words: Column, references: DataFrame) -> Column:
    """The smallest distance from the common words of any language; null if none has a reference."""
    known = references.filter("common IS NOT NULL").agg(
        collect_list(struct("common", "common_counts")).alias("all")
    )
    languages = from_json(
        lit(known.select(to_json("all")).first()[0]), known.schema["all"].dataType
    )

    def distance(language: Column) -> Column:
        return jensen_shannon_distance(
            _count_common_words(words, language["common"]), language["common_counts"]
        )

    return array_min(transform(languages, distance))


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules, references: DataFrame | None
) -> DataFrame:
    references = references or build_language_references(docs, rules)
    pooled = references.filter("lang IS NULL").agg(first("class_shares")).first()[0]
    rows = _extract_text_features(docs).withColumn("doc_id", col("document.doc_id"))
    words, n_words = col("words"), col("n_words")
    class_shares = coalesce("class_shares", lit(pooled).cast("array<double>"))
    own_distance = jensen_shannon_distance(
        _count_common_words(words, col("common")), col("common_counts")
    )
    measures = {
        "n_words": F.size(words).cast("long"),
        "n_chars": length("text"),
        "n_symbols": _count_chars(col("unusual"), _SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(col("text")),
        "n_repeat_words": _count_repeated_words(words),
        "class_distance": jensen_shannon_distance(col("classes"), class_shares),
        "word_distance": when(
            isnull("lang"), _nearest_word_distance(words, references)
        ).otherwise(own_distance),
    }
    measured = inline(
        array(struct(*(value.alias(name) for name, value in measures.items())))
    )
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    odd_characters = rules.characters.exceeded(col("class_distance"), col("n_chars"))
    odd_words = rules.words.exceeded(col("word_distance"), n_words)
    return (
        join_lookup(rows, references, ["lang"], "left", spread_by=["doc_id"])
        .select("document", "doc_id", "word_chars", measured)
        .withColumns(
            {
                "base_failed": base_failed,
                "kept": ~(base_failed | odd_characters | odd_words),
            }
        )
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Each row's counts, its ``class_distance`` and ``word_distance``, and whether it is ``kept``.

    ``base_failed`` marks texts that are too short, as empty ones are, or too repetitive. The others are kept unless
    a distance exceeds its limit. Where ``lang`` is null or has no reference, the character classes are compared
    with the whole corpus. The words are compared with the nearest language where ``lang`` is null, and not at all
    where it names a language without a reference. ``references`` defaults to those of ``docs`` themselves.
    """
    return _evaluate_rules(docs, rules, references).select(
        "doc_id", *_REPORT_COLUMNS, "class_distance", "word_distance"
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """The rows that ``assess`` keeps, unchanged."""
    return _evaluate_rules(docs, rules, references).filter("kept").select("document.*")
