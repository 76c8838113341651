"""A toxicity classifier that mitigates identity-term bias with counterfactual logit pairing.

Some identity terms are overrepresented in abusive text, so a standard classifier learns to treat
them as toxic. Here each labelled sentence with an identity term is paired with a counterfactual for
every other term in its category, and training penalizes score differences within each pair.

The model is linear in a text's words and word stems. Feature extraction, feature selection,
counterfactual generation and corpus scoring all use built-in Spark expressions.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    avg,
    broadcast,
    col,
    concat,
    count,
    exp,
    explode,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clicktrail.llm.frames import (
    compute_once,
    restore_input_columns,
    alias_input_columns,
    checkpoint_to_storage,
)
from clicktrail.llm.logit_pairing import (
    TrainingExamples,
    FeatureSwap,
    fit_paired_logits,
)
from clicktrail.llm.text import text_or_empty
from clicktrail.llm.workers import make_arrow_udf

# Identity terms, one category per string. Terms in a category are interchangeable in a sentence.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "gay lesbian bisexual queer homosexual heterosexual straight transgender trans nonbinary",
    "gays lesbians bisexuals homosexuals heterosexuals",
    "black white asian african european arab latino hispanic indigenous",
    "american mexican chinese indian german french nigerian turkish",
    "americans mexicans asians africans europeans arabs immigrants refugees foreigners",
    "woman man girl boy",
    "women men girls boys",
    "female male",
    "deaf blind disabled autistic elderly young",
)
STEM_LENGTHS = (4, 5, 6)
SENTENCE_END = r"[.!?\n]+"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the toxicity classifier.

    Attributes:
        max_examples: Maximum number of labelled documents, sampled by a hash of their ID.
        counterfactual_weight: Logit pairing penalty per identity mention; 0 disables it.
        identity_terms: Categories of interchangeable terms, each lowercase and space-separated.
        min_evidence: Feature selection threshold: the minimum z-score for a word or stem's
            overrepresentation in toxic texts.
        l1: L1 regularization strength, which encourages sparse weights.
        l2: L2 regularization strength, which shrinks large weights.
    """

    max_examples: int = 30_000
    counterfactual_weight: float = 1.0
    identity_terms: Sequence[str] = IDENTITY_TERMS
    min_evidence: float = 3.5
    l1: float = 0.5
    l2: float = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A text's logit is `bias` plus the `weights` of its distinct words and stems (`stem-`)."""

    weights: Mapping[str, float]
    bias: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on the documents in `labels` (`doc_id`, `toxic` as 0 or 1).

    Labels with a null ID, a null value or no matching document are ignored. A document with
    multiple labels is toxic if any of them is, and duplicate texts count once. Without toxic
    examples, the model classifies everything as non-toxic.
    """
    sample_df = checkpoint_to_storage(
        _sample_labelled_docs(docs, labels, config.max_examples)
    )
    feature_scores = _select_features(sample_df, config.min_evidence).toArrow()
    selected_features = feature_scores.sort_by(
        [("evidence", "descending"), ("feature", "ascending")]
    )["feature"]
    swaps = sorted(_build_feature_swaps(sample_df, config.identity_terms).collect())

    feature_names = selected_features.to_pylist()
    feature_names += sorted(
        {name for swap in swaps for name in swap.lost + swap.gained}
        - set(feature_names)
    )
    index_by_feature = {name: index for index, name in enumerate(feature_names)}

    def to_indices(features: list[str]) -> list[int]:
        return [index_by_feature[name] for name in features]

    weights, bias = fit_paired_logits(
        _build_training_examples(sample_df, selected_features),
        [
            FeatureSwap(
                to_indices(removed),
                to_indices(added),
                weight * config.counterfactual_weight,
            )
            for removed, added, weight in swaps
        ],
        len(feature_names),
        config.l1,
        config.l2,
    )
    return ToxicityModel(
        {name: w for name, w in zip(feature_names, weights.tolist()) if w}, bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` from 0 to 1, and `predicted`: 1 if the score is at least `threshold`, else 0.

    Only the text is used, without truncation. Scores are not normalized by length, so an insult
    counts as much in a long text as on its own. Null and empty texts are scored on the bias alone.
    """
    weights = from_json(lit(json.dumps(dict(model.weights))), "map<string, double>")
    features_df = _with_features(
        alias_input_columns(docs, text=text_or_empty()), among=list(model.weights)
    )
    logit = aggregate(
        "features", lit(model.bias), lambda acc, name: acc + weights[name]
    )
    scored_df = compute_once(features_df, score=1 / (1 + exp(-logit)))
    predictions_df = scored_df.withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
    return restore_input_columns(predictions_df, docs, "score", "predicted")


def generate_counterfactuals(
    docs: DataFrame, identity_terms: Sequence[str] = IDENTITY_TERMS
) -> DataFrame:
    """Pair the `words` of each sentence containing an identity term with a `swapped` version.

    Returns one row per mentioned term and replacement from the same category. The `share` values
    sum to 1 for each mentioned term.
    """
    categories = [line.split() for line in identity_terms]
    pairs = [
        (*pair, 1 / (len(category) - 1))
        for category in categories
        for pair in permutations(category, 2)
    ]
    replacements_df = docs.sparkSession.createDataFrame(
        pairs, "term string, other string, share double"
    )
    terms = sorted({term for term, _, _ in pairs})

    sentences_df = docs.select(
        explode(split(text_or_empty(), SENTENCE_END)).alias("text")
    )
    mentioned_terms = array_distinct(F.filter("words", lambda word: word.isin(terms)))
    mentions_df = compute_once(sentences_df, words=_extract_words()).withColumn(
        "term", explode(mentioned_terms)
    )

    def swap_term(word: Column) -> Column:
        return when(word == col("term"), col("other")).otherwise(word)

    swapped = transform("words", swap_term).alias("swapped")
    return mentions_df.join(broadcast(replacements_df), "term").select(
        "words", swapped, "share"
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    toxic = F.max(col("toxic").cast("boolean").cast("int")).alias("toxic")
    valid_labels_df = labels.groupBy("doc_id").agg(toxic).dropna()
    matched_labels_df = valid_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    deduplicated_df = texts_df.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return deduplicated_df.select("text", "toxic").distinct()


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _extract_features(words: Column | str, among: list[str] | None = None) -> Column:
    def extract_stems(length: int) -> Column:
        return transform(words, lambda word: concat(word.substr(1, length), lit("-")))

    features = concat(words, *map(extract_stems, STEM_LENGTHS))
    return array_distinct(
        features if among is None else F.filter(features, lambda f: f.isin(among))
    )


def _with_features(df: DataFrame, among: list[str] | None = None) -> DataFrame:
    """Add `features`. If `among` is given, filter words by its prefixes before stemming."""
    words = _extract_words()
    prefix_length = min(STEM_LENGTHS)
    if among is not None:
        prefixes = sorted({name.removesuffix("-")[:prefix_length] for name in among})
        words = F.filter(
            words, lambda word: word.substr(1, prefix_length).isin(prefixes)
        )
    tokenized_df = compute_once(df, words=array_distinct(words))
    return compute_once(tokenized_df, features=_extract_features("words", among))


def _select_features(sample_df: DataFrame, min_z_score: float) -> DataFrame:
    """Return the features that are overrepresented in toxic texts, with their z-scores."""
    features_df = _with_features(sample_df).select(
        "toxic", explode("features").alias("feature")
    )
    base_rate = sample_df.agg(avg("toxic")).first()[0] or 0.0
    stddev = sqrt(count("*") * base_rate * (1 - base_rate))
    z_score = try_divide(F.sum("toxic") - count("*") * base_rate, stddev).alias(
        "evidence"
    )
    return (
        features_df.groupBy("feature")
        .agg(z_score)
        .filter(col("evidence") >= min_z_score)
    )


def _build_training_examples(
    sample_df: DataFrame, vocabulary: pa.ChunkedArray
) -> TrainingExamples:
    """Encode the sample as sets of int32 indices into `vocabulary`, in deterministic order.

    The sample size bounds both the broadcast vocabulary and the examples collected to the driver.
    """
    spark = sample_df.sparkSession
    vocabulary_broadcast = spark.sparkContext.broadcast(vocabulary.combine_chunks())

    def encode_batch(feature_lists: pa.Array) -> pa.Array:
        indices = pc.index_in(feature_lists.flatten(), vocabulary_broadcast.value)
        row_indices = (
            pc.list_parent_indices(feature_lists).filter(indices.is_valid()).to_numpy()
        )
        offsets = pa.array(
            row_indices.searchsorted(range(len(feature_lists) + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, indices.drop_null())

    feature_indices = sort_array(
        make_arrow_udf(spark, encode_batch, "array<int>")("features")
    )
    # Add an empty text as a non-toxic example. This also makes the bias negative without labels.
    empty_example_df = spark.range(1).select(array(), lit(0))
    labelled_df = (
        _with_features(sample_df)
        .select(feature_indices.alias("features"), "toxic")
        .union(empty_example_df)
    )
    counts_df = labelled_df.groupBy("features", "toxic").count()
    table = (
        counts_df.withColumn("order", xxhash64("features", "toxic"))
        .toArrow()
        .sort_by("order")
    )
    return TrainingExamples(
        table["features"], table["toxic"].to_numpy(), table["count"].to_numpy()
    )


def _build_feature_swaps(
    sample_df: DataFrame, identity_terms: Sequence[str]
) -> DataFrame:
    """Return each distinct counterfactual feature change (`lost`, `gained`) with its weight."""
    pairs_df = generate_counterfactuals(sample_df, identity_terms)
    pairs_df = compute_once(
        pairs_df, before=_extract_features("words"), after=_extract_features("swapped")
    )
    removed = sort_array(array_except("before", "after")).alias("lost")
    added = sort_array(array_except("after", "before")).alias("gained")
    return pairs_df.groupBy(removed, added).agg(F.round(F.sum("share"), 6))
