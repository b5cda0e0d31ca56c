"""Word-based language identification with backoff to progressively shorter character n-grams.

The cost of an in-vocabulary word is its negative log frequency in each language. An
out-of-vocabulary (OOV) word gets the mean cost of its known 4-grams, falling back to 3-grams, and
so on. A feature missing from a language gets a fixed penalty, and the lowest-cost language is
predicted. The method is HeLI (Jauhiainen, Lindén and Jauhiainen, 2016).

A text is classified from its score vector (the `tally` column), the sum of its words' vectors.
The vector holds the word count, the number of words with a known feature, each language's gain
(penalty minus cost), and each language's fit.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.llm.support.arrays import (
    counts_to_offsets,
    code_points,
    to_list_array,
    expand_runs,
    window_hashes,
)
from tallyfleet.llm.support.rows import join_results, alias_columns, text_or_empty
from tallyfleet.llm.support.slices import map_slices, with_arrow_columns
from tallyfleet.operators.joins import lookup
from tallyfleet.sources.scratch import Scratch

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# The `order` value for whole-word features; an n-gram has order n.
WORD_FEATURE_ORDER = 0
# Longer words, e.g. in scripts written without spaces, are represented only by their n-grams.
MAX_WORD_LENGTH = 32
# Features beyond this limit are joined to the texts instead, with identical results.
FEATURES_IN_MEMORY = 500_000
MIN_SCORE = 0.3
# A language's common features are its most frequent ones, covering this share of its text.
COMMON_FEATURE_SHARE = 0.9
# Shorter n-grams occur in any text of the same script, so they carry no signal about fit.
MIN_INFORMATIVE_NGRAM_LENGTH = 3
# Pseudocount of fitting words added to every text, so a proper name or two cannot disqualify it.
CREDITED_WORDS = 3
MIN_FIT = 0.5
PREDICTION_SCHEMA = "lang_pred string, score double, fit double"


def train_language_model(docs: DataFrame, max_features: int | None = None) -> DataFrame:
    """Train a model (`lang`, `order`, `feature`, `cost`) on all rows with `text` and `lang`.

    Words are lower-cased runs of letters and marks. All features are retained by default. If
    `max_features` is set, each language and order retains an equal quota of its most frequent.
    A feature's `fit`, from 0 to 1, measures how typical it is of the language.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        partial_counts = map_slices(
            labelled, _count_words, "lang string, word string, count long"
        )
        word_counts = scratch.keep(
            partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
        )
        counts = scratch.keep(_count_features(word_counts))
        return Scratch(docs.sparkSession).keep(
            _with_fit_scores(_with_costs(counts, max_features))
        )


def identify_language(
    docs: DataFrame, model: DataFrame, max_in_memory: int = FEATURES_IN_MEMORY
) -> DataFrame:
    """Add `lang_pred` with its `score` and `fit` (0 to 1), using only the full `text` as input.

    The fit is the share of words that are common in the predicted language or match its spelling,
    relative to that share in its training data. Unlike the score, it is low if no language matches.

    The score is the language's probability times the share of words with a known feature, so an
    unknown script scores 0. Ties are broken by language name. Null text, text without letters,
    and any text scored with an empty model get `und` with score 0. Rows are scored independently,
    so null ids and duplicate rows need no special handling. Empty input returns no rows, and
    other columns pass through. At most `max_in_memory` model rows are sent to each task.
    """
    profiles = _build_language_profiles(model)
    if profiles["features"].sum() <= max_in_memory:
        predict = _Scorer(model.toArrow(), profiles).predict
        return with_arrow_columns(docs, text_or_empty(), predict, PREDICTION_SCHEMA)
    classify = _Scorer(model.limit(0).toArrow(), profiles).judge_lists
    join_key = {
        "high": F.xxhash64(text_or_empty()),
        "low": F.xxhash64(F.lit(1), text_or_empty()),
    }
    texts = docs.select(*alias_columns(join_key), text_or_empty().alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        vectors = _score_texts_by_join(texts, model, profiles, max_in_memory, scratch)
        predictions = with_arrow_columns(
            vectors, F.col("tally"), classify, PREDICTION_SCHEMA
        )
        return join_results(
            docs, Scratch(docs.sparkSession).keep(predictions.drop("tally")), join_key
        )


def filter_by_language_confidence(
    docs: DataFrame,
    model: DataFrame,
    min_score: float = MIN_SCORE,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Return rows that meet `min_score` and `min_fit`, filling a null `lang` with the prediction.

    An empty model cannot classify anything, so only texts without letters are dropped.
    """
    if model.isEmpty():
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_confident = (F.col("score") >= min_score) & (F.col("fit") >= min_fit)
    accepted = predictions.where((F.col("lang_pred") != UNDETERMINED) & is_confident)
    row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return accepted.select(row.alias("row")).select("row.*")


class _Vocabulary:
    """Vocabulary of a batch of texts. Each distinct whitespace-delimited token is split once."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded_tokens = tokens.flatten().dictionary_encode()
        runs = pc.split_pattern_regex(
            pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM]+"
        )
        is_word = pc.match_substring_regex(runs.flatten(), r"\pL")
        words = runs.flatten().filter(is_word).dictionary_encode()
        self.words = words.dictionary.cast(pa.string())
        self._word_of_run = words.indices.to_numpy()
        self._token_of_run = runs.value_parent_indices().filter(is_word).to_numpy()
        self._tokens = encoded_tokens.indices.to_numpy()
        self._token_count = len(runs)
        self._text_of_token = tokens.value_parent_indices().to_numpy()
        self._text_count = len(texts)

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each word."""
        per_run = np.bincount(self._tokens)[self._token_of_run]
        return np.bincount(self._word_of_run, per_run, len(self.words)).astype(np.int64)

    def sum_per_text(self, per_word: np.ndarray) -> np.ndarray:
        """Sum a per-word value over the words of each text."""
        per_token = np.bincount(
            self._token_of_run, per_word[self._word_of_run], self._token_count
        )
        return np.bincount(
            self._text_of_token, per_token[self._tokens], self._text_count
        )

    def words_per_text(self, word_mask: np.ndarray) -> pa.Array:
        """Return all occurrences of the words selected by `word_mask`, as one list per text."""
        runs = np.flatnonzero(word_mask[self._word_of_run])
        per_token = np.bincount(self._token_of_run[runs], minlength=self._token_count)
        occurrences, offsets = expand_runs(per_token[self._tokens])
        runs = runs[counts_to_offsets(per_token)[self._tokens[occurrences]] + offsets]
        per_text = np.bincount(
            self._text_of_token[occurrences], minlength=self._text_count
        )
        return to_list_array(
            self.words.take(self._word_of_run[runs]), counts_to_offsets(per_text)
        )


def _count_words(docs: pa.RecordBatch) -> Iterator[tuple]:
    for lang in docs["lang"].unique():
        vocab = _Vocabulary(docs["text"].filter(pc.equal(docs["lang"], lang)))
        yield pa.repeat(lang, len(vocab.words)), vocab.words, vocab.counts()


def _count_features(word_counts: DataFrame) -> DataFrame:
    """Count words and the n-grams of the space-padded words, excluding the space unigram."""
    word_features = word_counts.where(F.length("word") <= MAX_WORD_LENGTH).select(
        "lang",
        F.lit(WORD_FEATURE_ORDER).alias("order"),
        F.col("word").alias("feature"),
        "count",
    )
    # Count the longest n-gram at each position first, then derive shorter ones as its prefixes.
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    longest_ngrams = F.regexp_extract_all(
        padded, F.lit(f"(?=(.{{2,{MAX_NGRAM_LENGTH}}})).")
    )
    longest_counts = (
        word_counts.select("lang", "count", F.explode(longest_ngrams).alias("longest"))
        .groupBy("lang", "longest")
        .agg(F.sum("count").alias("count"))
    )
    ngrams = (
        longest_counts.withColumn(
            "order", F.explode(F.sequence(F.lit(1), F.length("longest")))
        )
        .groupBy("lang", "order", F.left("longest", "order").alias("feature"))
        .agg(F.sum("count").alias("count"))
    )
    return word_features.unionByName(ngrams.where(F.col("feature") != " "))


def _with_costs(counts: DataFrame, max_features: int | None) -> DataFrame:
    """Compute costs, taking totals and cutoffs from a count histogram per language and order."""
    group_cols = ["lang", "order"]
    by_count_desc = Window.partitionBy(*group_cols).orderBy(F.desc("count"))
    within_quota = F.lit(True)
    if max_features is not None:
        quota = max_features // max(counts.select(*group_cols).distinct().count(), 1)
        within_quota = F.sum("features").over(by_count_desc) <= quota
    freq = F.col("count") * F.col("features")
    preceding_share = (F.sum(freq).over(by_count_desc) - freq) / F.sum(freq).over(
        Window.partitionBy(*group_cols)
    )
    cutoffs = (
        counts.groupBy(*group_cols, "count")
        .agg(F.count("*").alias("features"))
        .withColumns(
            {"fits": within_quota, "is_usual": preceding_share < COMMON_FEATURE_SHARE}
        )
        .groupBy(*group_cols)
        .agg(
            F.min(F.when(F.col("fits"), F.col("count"))).alias("least"),
            F.min(F.when(F.col("is_usual"), F.col("count"))).alias("least_usual"),
            F.sum(freq).alias("total"),
        )
        .where(F.col("least").isNotNull())
    )
    # Safe to broadcast: there is only one row per language and order.
    retained = counts.join(F.broadcast(cutoffs), group_cols).where(
        F.col("count") >= F.col("least")
    )
    return retained.select(
        *group_cols,
        "feature",
        F.log(F.col("total") / F.col("count")).alias("cost"),
        # Exclude features seen once, which would only inflate the fit of their own training text.
        (F.col("count") >= F.greatest("least_usual", F.lit(2))).alias("is_usual"),
    )


def _with_fit_scores(model: DataFrame) -> DataFrame:
    """Add each feature's `fit`.

    Common words and common informative n-grams get 1. Rare words get their share of common n-grams.
    """
    is_word = F.col("order") == WORD_FEATURE_ORDER
    is_common = F.col("is_usual")
    is_rare_word = is_word & ~is_common
    common_ngrams = model.where(
        (F.col("order") == MAX_NGRAM_LENGTH) & is_common
    ).select("lang", F.col("feature").alias("ngram"), F.lit(1.0).alias("fit"))
    padded = F.concat(F.lit(" "), "feature", F.lit(" "))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?=(.{{{MAX_NGRAM_LENGTH}}}))."))
    word_ngrams = model.where(is_rare_word).withColumn("ngram", F.explode_outer(ngrams))
    if common_ngrams.count() <= FEATURES_IN_MEMORY:
        word_ngrams = word_ngrams.join(
            F.broadcast(common_ngrams), ["lang", "ngram"], "left"
        )
    else:
        word_ngrams = lookup(word_ngrams, common_ngrams, ["lang", "ngram"])
    rare_words = word_ngrams.groupBy(*model.columns).agg(
        (F.count("fit") / F.count("*")).alias("fit")
    )
    fit = is_common & (is_word | (F.col("order") >= MIN_INFORMATIVE_NGRAM_LENGTH))
    return (
        model.where(~is_rare_word)
        .withColumn("fit", fit.cast("double"))
        .unionByName(rare_words)
    )


def _build_language_profiles(model: DataFrame) -> pd.DataFrame:
    """Return one row of summary statistics per language, sorted by language name."""
    common_freq = F.when(
        (F.col("order") == WORD_FEATURE_ORDER) & F.col("is_usual"),
        F.exp(-F.col("cost")),
    ).otherwise(0)
    metrics = {
        "features": F.count("*"),
        "cost": F.max("cost"),
        "usual_share": F.sum(common_freq),
    }
    return (
        model.groupBy("lang")
        .agg(*alias_columns(metrics))
        .toArrow()
        .sort_by("lang")
        .to_pandas()
    )


def _most_frequent_words(model: DataFrame, row_budget: int) -> DataFrame:
    """Return the most frequent words that fit in `row_budget`, with their rows for all languages."""
    rarity = F.floor(100 * F.min("cost").over(Window.partitionBy("feature")))
    words = model.where(F.col("order") == WORD_FEATURE_ORDER).withColumn(
        "rarity", rarity
    )
    # Safe to collect: even a trillion-word corpus has fewer than 3000 rarity buckets.
    for bucket, row_count in sorted(words.groupBy("rarity").count().collect()):
        row_budget -= row_count
        if row_budget < 0:
            return words.where(F.col("rarity") < bucket)
    return words


def _score_texts_by_join(
    texts: DataFrame,
    model: DataFrame,
    profiles: pd.DataFrame,
    max_in_memory: int,
    scratch: Scratch,
) -> DataFrame:
    """Compute each distinct text's score vector: frequent words in memory, the rest by join."""
    scorer = _Scorer(_most_frequent_words(model, max_in_memory).toArrow(), profiles)
    key_cols = ["high", "low"]
    schema = "high long, low long, tally array<double>, rare array<string>"
    partial_scores = map_slices(texts, scorer.begin_tallies, schema).dropDuplicates(
        key_cols
    )
    partial_scores = scratch.keep(
        partial_scores.withColumn("id", F.monotonically_increasing_id())
    )
    rare_words = partial_scores.select("id", F.explode("rare").alias("word"))
    per_language = [
        F.sum(F.when(F.col("lang") == lang, value).otherwise(0.0))
        for value in (scorer.penalty - F.col("cost"), F.col("fit"))
        for lang in scorer.languages
    ]
    # The word count is 0 because the partial scores already count the rare words.
    vector = F.array(F.lit(0.0), F.lit(1.0), *per_language)
    features = model.groupBy("order", "feature").agg(vector.alias("tally"))
    known_words = features.where(F.col("order") == WORD_FEATURE_ORDER).select(
        F.col("feature").alias("word"), "tally"
    )
    oov_words = (
        rare_words.select("word").distinct().join(known_words, "word", "left_anti")
    )
    ngrams = model.where(F.col("order") != WORD_FEATURE_ORDER)
    if ngrams.count() <= max_in_memory:
        backoff_fn = _Scorer(ngrams.toArrow(), profiles).tally_rare_words
        oov_scores = with_arrow_columns(
            oov_words, F.col("word"), backoff_fn, "tally array<double>"
        )
    else:
        oov_scores = _score_with_ngram_backoff(oov_words, features, scorer, scratch)
    word_scores = scratch.keep(known_words.unionByName(oov_scores))
    contributions = (
        rare_words.join(word_scores, "word")
        .drop("word")
        .unionByName(partial_scores.select("id", "tally"))
    )
    sums = (F.sum(F.col("tally")[i]) for i in range(scorer.width))
    text_scores = contributions.groupBy("id").agg(F.array(*sums).alias("tally"))
    return partial_scores.select("id", *key_cols).join(text_scores, "id").drop("id")


def _score_with_ngram_backoff(
    words: DataFrame, features: DataFrame, scorer: "_Scorer", scratch: Scratch
) -> DataFrame:
    """Compute each word's score vector from its longest known n-grams; omit words with none."""
    # Words can be very long, so the exploded n-gram rows carry only a word id.
    words = scratch.keep(words.withColumn("id", F.monotonically_increasing_id()))
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    ngrams = F.regexp_extract_all(padded, F.format_string("(?=(.{%d})).", "order"))
    # Gains are averaged over the known n-grams, and fits over all n-grams.
    values = [F.col("tally")[i] for i in range(scorer.width)]
    num_langs = len(scorer.languages)
    means = [
        *map(F.avg, values[:-num_langs]),
        *(F.sum(fit / F.col("size")) for fit in values[-num_langs:]),
    ]

    def score_ngrams(unscored_words: DataFrame, orders: list[int]) -> DataFrame:
        word_ngrams = unscored_words.withColumn(
            "order", F.explode(F.lit(orders))
        ).withColumn("ngrams", ngrams)
        word_ngrams = word_ngrams.withColumn("size", F.size("ngrams"))
        word_ngrams = word_ngrams.select(
            "id", "order", "size", F.explode("ngrams").alias("feature")
        )
        known_ngrams = features.where(F.col("order").isin(orders))
        return (
            lookup(word_ngrams, known_ngrams, ["order", "feature"], "inner")
            .groupBy("id", "order")
            .agg(F.array(*means).alias("tally"))
        )

    max_order_scores = scratch.keep(
        score_ngrams(words, [MAX_NGRAM_LENGTH]).drop("order")
    )
    backoff_scores = score_ngrams(
        words.join(max_order_scores, "id", "left_anti"),
        list(range(1, MAX_NGRAM_LENGTH)),
    )
    backoff_scores = backoff_scores.groupBy("id").agg(
        F.max_by("tally", "order").alias("tally")
    )
    return words.join(max_order_scores.unionByName(backoff_scores), "id").drop("id")


class _Scorer:
    """In-memory model that stores each feature's gain (penalty minus cost) per language."""

    def __init__(self, model: pa.Table, profiles: pd.DataFrame):
        self.languages = profiles["lang"].to_numpy(object)
        self.width = 2 + 2 * len(self.languages)
        self._usual_shares = profiles["usual_share"].to_numpy(float)
        # Treat a missing feature as half as frequent as the rarest one.
        self.penalty = max(profiles["cost"], default=0) + math.log(2)
        self._tables = {}
        for order in range(MAX_NGRAM_LENGTH + 1):
            rows = model.filter(pc.equal(model["order"], order)).sort_by("feature")
            features = (
                rows["feature"].combine_chunks().cast(pa.string()).dictionary_encode()
            )
            keys = features.dictionary
            if order != WORD_FEATURE_ORDER:
                characters, bounds = code_points(keys)
                keys = pd.Index(window_hashes(characters, bounds[:-1], order))
            lang_ids = pc.index_in(
                rows["lang"], pa.array(self.languages, pa.string())
            ).to_numpy()
            row_offsets = counts_to_offsets(np.bincount(features.indices))
            gains = self.penalty - rows["cost"].to_numpy()
            self._tables[order] = (
                keys,
                row_offsets,
                lang_ids,
                gains,
                rows["fit"].to_numpy(),
            )

    def predict(self, texts: pa.Array) -> list:
        """Return the predicted language, score and fit of each text."""
        if not len(self.languages):
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            ]
        return self._judge(self._tallies(_Vocabulary(texts))[0])

    def begin_tallies(self, texts: pa.RecordBatch) -> Iterator[tuple]:
        """Yield each text's key, partial score vector and remaining unscored words."""
        vocab = _Vocabulary(texts["text"])
        vectors, is_scored = self._tallies(vocab)
        vector_lists = to_list_array(
            vectors.T.ravel(), np.arange(len(texts) + 1) * self.width
        )
        yield texts["high"], texts["low"], vector_lists, vocab.words_per_text(
            ~is_scored
        )

    def tally_rare_words(self, words: pa.Array) -> list:
        """Return the contribution of each of these distinct words to a partial score vector."""
        gains, fits = self._savings_and_fits(words)
        vectors = np.column_stack(
            [np.zeros(len(words)), gains.any(axis=1), gains, fits]
        )
        return [to_list_array(vectors.ravel(), np.arange(len(words) + 1) * self.width)]

    def judge_lists(self, vectors: pa.Array) -> list:
        """Return the same output as `predict`, given fully aggregated score vectors."""
        return self._judge(vectors.flatten().to_numpy().reshape(-1, self.width).T)

    def _tallies(self, vocab: _Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        gains, fits = self._savings_and_fits(vocab.words)
        is_scored = gains.any(axis=1)
        columns = [np.ones(len(gains)), is_scored, *gains.T, *fits.T]
        return (
            np.stack([vocab.sum_per_text(column) for column in columns], dtype=float),
            is_scored,
        )

    def _judge(self, vectors: np.ndarray) -> list:
        word_counts, (gains, fits) = vectors[0], np.split(vectors[2:], 2)
        coverage = vectors[1] / np.maximum(word_counts, 1)
        probability = 1 / np.exp(gains - gains.max(axis=0)).sum(axis=0)
        best = gains.argmax(axis=0)
        has_words = word_counts > 0
        observed = fits[best, np.arange(len(best))]
        expected = self._usual_shares[best] * word_counts
        fit = (
            np.minimum((observed + CREDITED_WORDS) / (expected + CREDITED_WORDS), 1)
            * has_words
        )
        langs = np.where(has_words, self.languages[best], UNDETERMINED)
        return [langs, probability * coverage, fit]

    def _savings_and_fits(self, words: pa.Array) -> np.ndarray:
        sums = np.zeros((2, len(words), len(self.languages)))
        # This argument order builds the hash table from the slice's words, not the model's.
        positions = (
            pc.index_in(self._tables[WORD_FEATURE_ORDER][0], words)
            .fill_null(-1)
            .to_numpy()
        )
        feature_ids = np.full(len(words), -1)
        feature_ids[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        is_scored = self._add_means(
            sums, WORD_FEATURE_ORDER, np.arange(len(words)), feature_ids
        )
        characters, bounds = code_points(
            pc.binary_join_element_wise("", words, "", " ")
        )
        for order in range(MAX_NGRAM_LENGTH, 0, -1):
            word_ids, positions = expand_runs(
                np.maximum(np.diff(bounds) - order + 1, 0) * ~is_scored
            )
            hashes = window_hashes(characters, bounds[word_ids] + positions, order)
            feature_ids = self._tables[order][0].get_indexer(hashes)
            is_scored |= self._add_means(sums, order, word_ids, feature_ids)
        return sums

    def _add_means(
        self,
        sums: np.ndarray,
        order: int,
        word_ids: np.ndarray,
        feature_ids: np.ndarray,
    ):
        """Add each word's mean gain over known features and mean fit over all features to `sums`.

        Return a mask of the words that have at least one known feature.
        """
        _, row_offsets, lang_ids, feature_gains, feature_fits = self._tables[order]
        gains, fits = sums
        total_counts = np.bincount(word_ids, minlength=len(gains))
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        known_counts = np.bincount(word_ids, minlength=len(gains))
        matches, positions = expand_runs(
            row_offsets[feature_ids + 1] - row_offsets[feature_ids]
        )
        word_ids = word_ids[matches]
        rows = row_offsets[feature_ids[matches]] + positions
        flat_indices = word_ids * gains.shape[1] + lang_ids[rows]
        means = np.bincount(
            flat_indices, feature_gains[rows] / known_counts[word_ids], gains.size
        )
        gains += means.reshape(gains.shape)
        fits += np.bincount(
            flat_indices, feature_fits[rows] / total_counts[word_ids], fits.size
        ).reshape(fits.shape)
        return known_counts > 0
