"""Toxicity scoring with a weighted lexicon, either handwritten or learned from labelled documents.

Texts are normalized (see ``folding``) and matched against all entries in one pass with an Aho-Corasick automaton.
Matches inside an exception phrase are ignored. The remaining weights are summed and divided by the text length, and a
logistic function maps that density to a score.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    greatest,
    least,
    left,
    lit,
    log,
    make_valid_utf8,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from civicspark.llm import arrays, corpus
from civicspark.llm.folding import fold_texts, fold_column, build_folding_table
from civicspark.llm.near_copies import build_shingle_sets
from civicspark.operators.relational import broadcast_if_small, keep_first, skew_join
from civicspark.session import materialize_as_table

# Smoothing term added to every word count, so a single match cannot give a very short text an extreme score.
_EXTRA_WORDS = 20
_STEM_LENGTHS = range(3, 11)
# Minimum toxic count for a stem, excluding its most frequent next letter. Below this, a longer stem works just as well.
_MIN_OTHER_ENDINGS = 3
_MIN_PRECISION = 0.8
_DENSITY_STEPS = 1000


@dataclass(frozen=True)
class Lexicon:
    """Weighted ``terms`` and the ``exceptions`` within which term matches are ignored.

    Both are whole words or phrases; a trailing ``*`` matches any suffix. A text scores 0.5 when its term weight per
    word equals ``threshold``. ``steepness`` controls how fast the score rises with the square root of that density.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.005
    steepness: float = 60.0

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1, where higher is more toxic. Null and empty texts get the minimum score."""
        return 1 / (
            1
            + exp(
                self.steepness * (math.sqrt(self.threshold) - sqrt(self.density(text)))
            )
        )

    def density(self, text: Column) -> Column:
        """Return the matched term weight per word, counting only the highest weight at each start position."""
        folding_table = build_folding_table()
        automaton = _build_automaton(self, folding_table)

        @arrow_udf("double")
        def compute_density(texts: pa.Array) -> pa.Array:
            folded = fold_column(texts, folding_table)
            densities = [
                _sum_match_weights(automaton, doc) / (doc.count(" ") - 1 + _EXTRA_WORDS)
                for doc in folded
            ]
            return pa.array(densities, pa.float64())

        return compute_density(make_valid_utf8(coalesce(text.cast("string"), lit(""))))


def _build_automaton(
    lexicon: Lexicon, folding_table: np.ndarray
) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    terms = sorted(lexicon.terms.items(), key=lambda term: term[1])
    # The digit 1 folds to "i" but can also represent "l". If entries fold to the same key, the last one is kept.
    entries = [(term.replace("l", "1"), weight) for term, weight in terms] + terms
    entries += [(phrase, None) for phrase in lexicon.exceptions]
    for (entry, weight), folded in zip(
        entries, fold_texts([entry for entry, _ in entries], folding_table)
    ):
        if folded.strip():
            key = folded.rstrip() if entry.endswith("*") else folded
            automaton.add_word(key, (len(key), len(folded.rstrip()), weight))
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, text: str
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, end, weight)`` for each match not within an exception. ``start`` indexes the leading space."""
    matches, exceptions = [], []
    for last_index, (key_length, length, weight) in (
        automaton.iter(text) if len(automaton) else ()
    ):
        start = last_index + 1 - key_length
        (exceptions if weight is None else matches).append(
            (start, start + length, weight)
        )
    exceptions.sort(key=lambda span: span[0])
    running_max_end = [0, *accumulate((end for _, end, _ in exceptions), max)]
    for start, end, weight in matches:
        if (
            running_max_end[bisect_right(exceptions, start, key=lambda span: span[0])]
            < end
        ):
            yield start, end, weight


def _sum_match_weights(automaton: ahocorasick.Automaton, text: str) -> float:
    weights = {}
    for start, _, weight in _find_matches(automaton, text):
        weights[start] = max(weight, weights.get(start, 0.0))
    return sum(weights.values())


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon({}),
    max_entries: int = 1_000_000,
) -> Lexicon:
    """Extend ``base_lexicon`` using all documents that ``labels`` (``doc_id``, ``toxic``) marks as 1 or 0.

    A word or stem becomes a term if the toxic fraction of the documents containing it (its precision) is high and
    statistically significant; the precision is its weight. A benign word that starts with such a stem becomes an
    exception, as does a term plus an adjacent word if that phrase is clean by the same test. The logistic curve is then
    calibrated on the same documents. Exact and most near duplicates are removed first; otherwise every rare word in a
    heavily duplicated toxic text would look toxic. The lexicon is serialized with every task, so exceeding
    ``max_entries`` raises an error; the lexicon is never truncated.

    Rows with a null label or id are ignored, and conflicting labels resolve to toxic. Null text is treated as empty.
    Other columns are ignored. Returns ``base_lexicon`` unchanged unless both classes have examples.
    """
    doc_labels = labels.select(
        corpus.doc_id(), (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = broadcast_if_small(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    labelled = docs.select(
        corpus.doc_id(), make_valid_utf8(corpus.text()).alias("text")
    ).join(doc_labels, "doc_id")
    labelled = labelled.withColumn(
        "family", arrow_udf(_min_shingle_hash, "long")("text")
    )
    examples = materialize_as_table(
        keep_first(labelled, ["family", "toxic"], ["doc_id", xxhash64("text")]),
        "examples",
    )
    if examples.select("toxic").distinct().count() < 2:
        return base_lexicon

    lexicon = _extend_lexicon(
        base_lexicon,
        _select_lexicon_entries(
            materialize_as_table(_count_words_by_label(examples), "word-counts")
        ),
        max_entries,
    )
    phrase_counts = materialize_as_table(
        _count_phrases_by_label(lexicon, examples), "phrase-counts"
    )
    return _calibrate(
        _extend_lexicon(lexicon, _select_exception_phrases(phrase_counts), max_entries),
        examples,
    )


def _extend_lexicon(lexicon: Lexicon, entries: DataFrame, max_entries: int) -> Lexicon:
    """Add each ``entry`` with its ``weight``, which is null for an exception."""
    entries = materialize_as_table(entries, "lexicon")
    if len(lexicon.terms) + len(lexicon.exceptions) + entries.count() > max_entries:
        raise ValueError(
            f"the labels give a lexicon of more than {max_entries} entries"
        )
    new_entries = sorted(entries.collect(), key=lambda row: row.entry)
    return replace(
        lexicon,
        terms={entry: weight for entry, weight in new_entries if weight is not None}
        | dict(lexicon.terms),
        exceptions=[
            *lexicon.exceptions,
            *(entry for entry, weight in new_entries if weight is None),
        ],
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    min_hashes = [np.empty(0, np.uint64)]
    for row_slice in arrays.slice_by_bytes(texts, 2**20):
        hashes, offsets = build_shingle_sets(texts[row_slice], 5)
        min_hashes.append(
            np.append(hashes, np.uint64(0))[offsets[:-1]] * (np.diff(offsets) > 0)
        )
    return pa.array(np.concatenate(min_hashes).view(np.int64))


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each folded ``word``."""
    folding_table = build_folding_table()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            tokens = pc.split_pattern(
                pa.array(fold_column(batch["text"], folding_table), pa.string()), " "
            )
            words = tokens.flatten().dictionary_encode()
            pairs, _ = arrays.value_counts(
                tokens.value_parent_indices().to_numpy() << 32
                | words.indices.to_numpy()
            )
            flat_indices = (
                2 * (pairs & 0xFFFFFFFF) + np.asarray(batch["toxic"])[pairs >> 32]
            )
            clean, toxic = (
                np.bincount(flat_indices, minlength=2 * len(words.dictionary))
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {"word": words.dictionary, "toxic": toxic, "clean": clean}
            )

    counts = examples.select("text", "toxic").mapInArrow(
        count_words, "word string, toxic long, clean long"
    )
    return (
        counts.filter("word != ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _select_lexicon_entries(word_counts: DataFrame) -> DataFrame:
    """Select terms and exceptions from word counts as ``entry`` and ``weight``. Exceptions have a null weight."""
    n_words, base_rate = word_counts.selectExpr(
        "count(*)", "(sum(toxic) + 1) / (sum(toxic + clean) + 2)"
    ).first()
    stems = transform(
        F.filter(lit(list(_STEM_LENGTHS)), lambda length: length <= F.length("word")),
        lambda length: concat(left("word", length), lit("*")),
    )
    candidates = word_counts.withColumn(
        "entry", explode(array_append(stems, col("word")))
    )
    toxic, clean = col("toxic"), col("clean")
    precision, is_toxic = _precision_and_significance(
        toxic, clean, base_rate, (n_words + 1) * (len(_STEM_LENGTHS) + 1)
    )
    is_benign = clean > toxic + 1
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    other_toxic = toxic - col("commonest.toxic")
    other_clean = clean - col("commonest.clean")
    is_general_stem = other_toxic >= greatest(
        _MIN_PRECISION * (other_toxic + other_clean), lit(_MIN_OTHER_ENDINGS)
    )
    # If a stem is itself a benign word, that word becomes an exception, so exclude it from the stem's counts.
    terms = (
        candidates.filter(~(is_benign & expr("entry = word || '*'")))
        .groupBy("entry", expr("substring(word, length(entry), 1) as next_letter"))
        .agg(*sums)
        .groupBy("entry")
        .agg(*sums, F.max(struct("toxic", "clean")).alias("commonest"))
        .filter(is_toxic)
        .filter(is_general_stem | ~col("entry").endswith("*"))
        .select("entry", precision.alias("weight"))
    )
    terms = materialize_as_table(terms, "terms")
    exceptions = (
        skew_join(candidates.filter(is_benign), terms, ["entry"], "semi")
        .select("word")
        .distinct()
    )
    return terms.union(exceptions.select("word", lit(None)))


def _count_phrases_by_label(lexicon: Lexicon, examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples containing each ``entry``: a matched term plus an adjacent word."""
    folding_table = build_folding_table()
    automaton = _build_automaton(lexicon, folding_table)

    def extract_phrases(text: str) -> Iterator[str]:
        for start, term_end, _ in _find_matches(automaton, text):
            end = text.index(" ", term_end)
            if start > 0:
                yield text[text.rindex(" ", 0, start) + 1 : end]
            if end + 1 < len(text):
                yield text[start + 1 : text.index(" ", end + 1)]

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            docs = zip(
                fold_column(batch["text"], folding_table), batch["toxic"].to_pylist()
            )
            if batch_counts := Counter(
                (phrase, label)
                for text, label in docs
                for phrase in set(extract_phrases(text))
            ):
                entries, labels = zip(*batch_counts)
                yield pa.record_batch(
                    {
                        "entry": entries,
                        "label": labels,
                        "n": list(batch_counts.values()),
                    }
                )

    counts = (
        examples.select("text", "toxic")
        .mapInArrow(count_phrases, "entry string, label boolean, n long")
        .groupBy("entry")
    )
    return counts.agg(
        expr("sum(if(label, n, 0)) as toxic"), expr("sum(if(label, 0, n)) as clean")
    )


def _select_exception_phrases(phrase_counts: DataFrame) -> DataFrame:
    n_phrases, base_rate = phrase_counts.selectExpr(
        "count(*)", "(sum(clean) + 1) / (sum(toxic + clean) + 2)"
    ).first()
    _, is_clean = _precision_and_significance(
        col("clean"), col("toxic"), base_rate, n_phrases + 1
    )
    return phrase_counts.filter(is_clean).selectExpr("entry", "double(null) as weight")


def _precision_and_significance(
    hits: Column, misses: Column, base_rate: float | None, n_tests: int
) -> tuple[Column, Column]:
    """Return the smoothed precision and whether it is both high and significantly above ``base_rate``.

    The likelihood-ratio test is corrected for ``n_tests`` comparisons.
    """
    base_rate = lit(base_rate).cast("double")
    precision = (hits + base_rate) / (hits + misses + 1)
    log_likelihood_ratio = hits * log(precision / base_rate) + misses * log(
        (1 - precision) / (1 - base_rate)
    )
    return precision, (precision >= _MIN_PRECISION) & (precision > base_rate) & (
        log_likelihood_ratio >= math.log(n_tests)
    )


def _calibrate(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit ``threshold`` and ``steepness`` by logistic regression on a fixed-size histogram of the examples."""
    bin_col = F.round(
        least(sqrt(lexicon.density(col("text"))), lit(1.0)) * _DENSITY_STEPS
    ).alias("step")
    bins, labels, counts = np.array(
        sorted(
            examples.select(bin_col, "toxic").groupBy("step", "toxic").count().collect()
        )
    ).T
    features = np.column_stack([np.ones(len(bins)), bins / _DENSITY_STEPS])
    # Weak L2 regularization towards the current curve keeps the coefficients finite under perfect separation.
    prior = lexicon.steepness * np.array([-math.sqrt(lexicon.threshold), 1])
    penalty = np.diag([0.1, 0.001])
    coefs = np.zeros(2)
    for _ in range(50):
        scores = 0.5 + np.tanh(features @ coefs / 2) / 2
        gradient = features.T @ (counts * (scores - labels)) + penalty @ (coefs - prior)
        coefs -= np.linalg.solve(
            features.T * (counts * scores * (1 - scores)) @ features + penalty, gradient
        )
    intercept, steepness = coefs.tolist()
    if intercept >= 0 or steepness <= 0:
        return lexicon
    return replace(lexicon, threshold=(intercept / steepness) ** 2, steepness=steepness)
