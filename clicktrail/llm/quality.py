"""Document quality filters based on text statistics and distance from reference distributions.

Menus, tables, all-caps text and keyword lists differ from prose in their proportions of letters,
digits and symbols, or lack its common words. Both are measured as Jensen-Shannon distances, from 0
to 1. Scoring uses only built-in row-level expressions, so it needs no shuffle or Python worker.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    log1p,
    lower,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from clicktrail.llm.frames import (
    compute_once,
    restore_input_columns,
    alias_input_columns,
)
from clicktrail.llm.language_references import (
    BUILT_IN_REFERENCES,
    CHARACTER_PATTERNS,
    PROSE_CHARACTER_DISTRIBUTION,
    LanguageReference,
)
from clicktrail.llm.text import WORD_PATTERN, text_or_empty, split_words

MARKUP_SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 3
START_BITS = 31
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = (
    "base_failed",
    "kept",
    "nearest_lang",
    "character_distance",
    "word_distance",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting low-quality documents.

    The two distances share a combined limit: each is divided by its maximum, and the sum of squares
    must not exceed 1. A text that deviates moderately on both can therefore be rejected.

    Attributes:
        min_words: Minimum word count to pass the base rules and compute the word distance.
        max_repeat_percent: Maximum percentage of words in repeated trigrams to pass the base rules.
        min_characters: Minimum character count to compute the character distance.
        max_character_distance: Maximum distance for the character class distribution.
        max_word_distance: Maximum distance for the common word distribution of a long text. Shorter
            texts get extra tolerance for sampling noise.
        references: Language profiles to compare against. Use `fit_references` to build others.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_characters: int = 100
    max_character_distance: float = 0.25
    max_word_distance: float = 0.35
    references: Sequence[LanguageReference] = BUILT_IN_REFERENCES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add full-text statistics, distances from the nearest language, and a pass/fail flag.

    - `n_words`, `word_chars`: number of words and of code points in those words.
    - `n_symbols`: number of characters matching `MARKUP_SYMBOLS`.
    - `n_dup_lines`: number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a repeated trigram.
    - `base_failed`: the text is too short or too repetitive. Null and empty texts are too short.
    - `nearest_lang`: the reference with the closest word distribution, with ties broken by name. It
      may differ from the document's `lang`, so mislabelled documents are not penalized.
    - `character_distance`, `word_distance`: null if the text is too short to measure.
    - `kept`: the base rules pass and the distances are within the limit. Word distance applies only
      if the document's `lang` has a reference, so it is ignored when `lang` is null or missing.

    Rows are evaluated independently, so duplicate rows do not affect the result.
    """
    return restore_input_columns(
        _evaluate_quality(docs, rules), docs, *COUNT_COLUMNS, *VERDICT_COLUMNS
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all input columns unchanged."""
    return restore_input_columns(_evaluate_quality(docs, rules).filter("kept"), docs)


def fit_references(trusted_docs: DataFrame, words: int = 20) -> list[LanguageReference]:
    """Fit a reference profile per `lang` from the full text of known-good documents.

    Rows with a null `lang` or no letters are ignored. Word count ties are broken alphabetically.
    """
    df = _with_histograms(trusted_docs.select("lang", text_or_empty().alias("text")))
    df = df.filter(isnotnull("lang") & (size("tokens") > 0))
    class_counts = [
        F.sum(col("classes")[i]) for i in range(len(PROSE_CHARACTER_DISTRIBUTION))
    ]
    totals = df.groupBy("lang").agg(F.sum(size("tokens")), array(*class_counts))

    word_counts = (
        df.select("lang", explode("tokens").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    # Spark applies the top-k limit within each task before shuffling for this window.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words_df = word_counts.withColumn("rank", rank).filter(col("rank") <= words)
    ranked_words = sort_array(collect_list(struct("rank", "word", "count")))
    language_stats = totals.join(
        top_words_df.groupBy("lang").agg(ranked_words), "lang"
    ).collect()
    return [
        LanguageReference(
            lang,
            words={word: count / n_tokens for _, word, count in top_words},
            characters={
                name: n / sum(class_counts)
                for name, n in zip(PROSE_CHARACTER_DISTRIBUTION, class_counts)
            },
        )
        for lang, n_tokens, class_counts, top_words in sorted(language_stats)
    ]


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays that each sum to 1."""

    def compute_overlap(p: Column, q: Column) -> Column:
        overlap = p * log1p(q / p) + q * log1p(p / q)
        return when((p > 0) & (q > 0), overlap).otherwise(0.0)

    # The divergence in bits is 1 minus the overlap, so the many empty bins can be skipped.
    overlaps = array_remove(zip_with(left, right, compute_overlap), 0.0)
    return sqrt(greatest(1 - _array_sum(overlaps) / math.log(4), lit(0.0)))


def _evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    lang = col("lang") if "lang" in map(str.lower, docs.columns) else lit(None)
    df = _with_histograms(
        alias_input_columns(docs, text=text_or_empty(), lang=lang.cast("string"))
    )
    df = _with_nearest_language(_with_counts(df), rules.references)

    n_words = col("n_words")
    nearest = col("nearest")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive

    n_characters = col("n_characters")
    char_distribution = transform("classes", lambda count: count / n_characters)
    char_distance = jensen_shannon_distance(char_distribution, nearest["characters"])
    has_enough_words = col("n_tokens") >= rules.min_words
    metrics_df = compute_once(
        df,
        base_failed=base_failed,
        nearest_lang=when(has_enough_words, nearest["lang"]),
        character_distance=when(
            n_characters >= max(1, rules.min_characters), char_distance
        ),
        word_distance=when(has_enough_words, nearest["distance"]),
    )

    # A sample of n words from the reference itself has a squared distance of about bins / (5 n).
    sampling_noise = try_divide(nearest["bins"], 5 * col("n_tokens"))
    excess_divergence = greatest(col("word_distance") ** 2 - sampling_noise, lit(0.0))
    has_reference = col("lang").isin([reference.lang for reference in rules.references])
    word_penalty = when(
        has_reference, excess_divergence / rules.max_word_distance**2
    ).otherwise(0.0)
    char_penalty = (
        zeroifnull("character_distance") ** 2 / rules.max_character_distance**2
    )
    return metrics_df.withColumn(
        "kept", ~col("base_failed") & (word_penalty + char_penalty <= 1)
    )


def _with_histograms(df: DataFrame) -> DataFrame:
    """Add `words`, `tokens` (lowercased letter runs) and `classes` (character class counts)."""
    tokens = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}]+"), 0)
    df = compute_once(
        df, words=split_words(), tokens=tokens, n_characters=F.length("text")
    )

    # Strip character classes one at a time, most frequent first, to minimize rescanning.
    remainders = [array_join("words", "")]
    for name, pattern in CHARACTER_PATTERNS.items():
        df = df.withColumn(f"with_{name}", remainders.pop())
        remainders += [col(f"with_{name}"), regexp_replace(f"with_{name}", pattern, "")]
    lengths = array("n_characters", *map(F.length, remainders), lit(0)).cast(
        "array<long>"
    )
    df = compute_once(df, lengths=lengths)
    class_counts = [
        col("lengths")[i] - col("lengths")[i + 1]
        for i in range(len(PROSE_CHARACTER_DISTRIBUTION))
    ]
    return df.withColumns(
        {"classes": array(*class_counts), "word_chars": col("lengths")[1]}
    )


def _with_counts(df: DataFrame) -> DataFrame:
    def get_word_positions(ngram: Column) -> Column:
        return array(*(ngram["start"] + offset for offset in range(WINDOW_WORDS)))

    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    df = compute_once(_with_candidate_repeats(df), lines=lines)
    repeat_positions = flatten(
        transform(
            _adjacent_duplicates(col("windows"), itemgetter("words")),
            get_word_positions,
        )
    )
    counts = {
        "n_words": size("words"),
        "n_symbols": regexp_count("with_punctuation", lit(MARKUP_SYMBOLS)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(repeat_positions)),
    }
    return compute_once(
        df, **{name: count.cast("long") for name, count in counts.items()}
    )


def _with_candidate_repeats(df: DataFrame) -> DataFrame:
    """Add `windows`, the sorted word n-grams with a repeated hash, each with its `start` index.

    The hash and start index are packed into one long, since longs sort much faster than strings.
    """
    words = col("words")

    def slice_words(length: int, start: Column) -> list[Column]:
        return [words[start], *(words[start + offset] for offset in range(1, length))]

    def pack_ngram(last_word: Column, start: Column) -> Column:
        ngram_hash = xxhash64(*slice_words(WINDOW_WORDS - 1, start), last_word)
        return shiftleft(ngram_hash, START_BITS).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**START_BITS - 1).cast("int")
        text = concat_ws(" ", *slice_words(WINDOW_WORDS, start))
        return struct(text.alias("words"), start.alias("start"))

    last_words = _drop_first(WINDOW_WORDS - 1, words)
    # Sort in a separate projection: only codegen sorts unboxed values, and expressions inside a
    # generator are interpreted.
    df = df.withColumn("sorted", sort_array(transform(last_words, pack_ngram)))
    df = compute_once(df, numbers=col("sorted"))
    candidates = _adjacent_duplicates(
        col("numbers"), lambda packed: shiftright(packed, START_BITS)
    )
    return compute_once(df, windows=sort_array(transform(candidates, unpack_ngram)))


def _adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return elements of a sorted array that share a `key` with a neighbour, in any order."""

    def index_if_duplicate(next_element: Column, index: Column) -> Column:
        return when(key(sorted_array[index]) == key(next_element), index).otherwise(-1)

    def get_pair_indices(index: Column) -> Column:
        return array(index, index + 1)

    pair_starts = array_remove(
        transform(_drop_first(1, sorted_array), index_if_duplicate), -1
    )
    indices = array_distinct(flatten(transform(pair_starts, get_pair_indices)))
    return transform(indices, lambda index: sorted_array[index])


def _drop_first(count: int, elements: Column) -> Column:
    return F.slice(elements, count + 1, greatest(size(elements) - count, lit(0)))


def _with_nearest_language(
    df: DataFrame, references: Sequence[LanguageReference]
) -> DataFrame:
    """Add `nearest`, the reference with the closest word distribution.

    Each distribution has one bin per common word and a single bin for all other words.
    """
    vocabulary = sorted({word for reference in references for word in reference.words})
    common_words = col("common")
    run_ends = col("ends")

    def index_if_run_end(word: Column, index: Column) -> Column:
        return when(~word.eqNullSafe(get(common_words, index + 1)), index)

    def to_frequency_entry(end: Column, run_index: Column) -> Column:
        count = end - coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(common_words[end], count / col("n_tokens"))

    def get_frequency(word: Column) -> Column:
        return coalesce(try_element_at("shares", word), lit(0.0))

    def score_reference(reference: Column, frequencies: Column) -> Column:
        distribution = concat(
            frequencies, array(1 - _array_sum(array_remove(frequencies, 0.0)))
        )
        return struct(
            jensen_shannon_distance(distribution, reference["shares"]).alias(
                "distance"
            ),
            reference["lang"].alias("lang"),
            size(reference["shares"]).alias("bins"),
            reference["characters"].alias("characters"),
        )

    in_vocab_tokens = F.filter("tokens", lambda token: token.isin(vocabulary))
    df = compute_once(
        df, common=sort_array(in_vocab_tokens), n_tokens=size("tokens").cast("long")
    )
    df = compute_once(df, ends=array_compact(transform(common_words, index_if_run_end)))
    df = compute_once(
        df, shares=map_from_entries(transform(run_ends, to_frequency_entry))
    )
    languages = array(*map(_reference_to_struct, references))
    histograms = transform(
        languages["words"], lambda words: transform(words, get_frequency)
    )
    return compute_once(
        df, nearest=array_min(zip_with(languages, histograms, score_reference))
    )


def _reference_to_struct(reference: LanguageReference) -> Column:
    distribution = [
        *reference.words.values(),
        max(0.0, 1 - sum(reference.words.values())),
    ]
    return struct(
        lit(reference.lang).alias("lang"),
        lit(list(reference.words)).alias("words"),
        lit(distribution).alias("shares"),
        lit(
            [float(reference.characters[name]) for name in PROSE_CHARACTER_DISTRIBUTION]
        ).alias("characters"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
