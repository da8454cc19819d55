"""Toxicity scoring with a learned lexicon, fuzzy matching and quotation handling.

Each word that fuzzy-matches a term is a hit, weighted by the term's strength and discounted per
edit. Surrounding words and quotation marks indicate whether it targets someone or is only cited.
A document's score is that of its highest-scoring sliding window of words.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    log,
    min_by,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_digest

from lotledger.functions.columns import or_zero
from lotledger.llm.batches import iter_values, split_by_size
from lotledger.llm.frames import (
    store,
    materialize_with_metrics,
    sanitize_text,
    with_struct_fields,
)
from lotledger.llm.lexicon import STEM_MARKER, TermMatcher

# Letters and digits, plus the symbols used inside words to evade filters.
_WORD_PATTERN = re.compile(r"[^\W_]+(?:[*@$][^\W_]+)*")
# Quotations that close on the same line, and email-style quoted lines.
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|^>.*', re.MULTILINE
)
# Second-person and reported-speech cue words in English, French, German and Spanish.
_SECOND_PERSON_CUES = frozenset(
    "you your yourself toi vous espèce dich dein deine bist eres usted".split()
)
_REPORTED_SPEECH_CUES = frozenset(
    "said says called calling wrote quoted word term insult slur "
    "traité écrit mot insulte sagte nannte schrieb wort dijo llamó escribió palabra".split()
)
_CUE_WINDOW_WORDS = 4
_WINDOW_WORDS = 200
_COMMON_LOOKALIKE_THRESHOLD = 3
# Multipliers applied to a hit's strength per edit, inside a quotation and near reported speech.
_PER_EDIT = 0.65
_IF_QUOTED = 0.15
_IF_REPORTED = 0.5

_STEM_LENGTHS = range(4, 8)
_MIN_EXAMPLES = 3
_MIN_PRECISION = 0.5
_MIN_EVIDENCE = 5.0
_MAX_OVERLAP = 0.9
# Pseudo-count of clean examples per term, so a rare term alone cannot mark a text as toxic.
_SMOOTHING = 4
_BYTES_PER_BATCH = 1 << 20
_WORD_CACHE_SIZE = 1 << 17
_SCORES_TYPE = pa.struct({"score": pa.float64(), "n_hits": pa.int64()})


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms with their toxicity probabilities, and an allowlist of harmless lookalikes."""

    strengths: Mapping[str, float]
    harmless: frozenset[str] = frozenset()


def _extract_features(text: str) -> tuple[bytes, list[str]]:
    """Return a MinHash for grouping near-duplicates, and the text's distinct words and stems."""
    words = _WORD_PATTERN.findall(text.lower())
    shingles = (
        map(" ".join, zip(words, words[1:], words[2:]))
        if words[2:]
        else [" ".join(words)]
    )
    unique_words = set(words)
    stems = {
        word[:n] + STEM_MARKER
        for n in _STEM_LENGTHS
        for word in unique_words
        if len(word) >= n
    }
    return min(map(xxh3_64_digest, map(str.encode, shingles))), [*unique_words, *stems]


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts as (family, toxic, terms) rows, deduplicated by MinHash and label."""
    features_type = pa.struct({"family": pa.binary(), "terms": pa.list_(pa.string())})

    @arrow_udf(from_arrow_type(features_type))
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_by_size(
                batch, pc.binary_length(batch), _BYTES_PER_BATCH
            ):
                yield pa.array(
                    [_extract_features(text) for text in iter_values(chunk)],
                    features_type,
                )

    sampled_labels = (
        labels.where("id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    return (
        texts.join(broadcast(sampled_labels), "id")
        .select("id", "toxic", featurize("text").alias("features"))
        .groupBy("features.family", "toxic")
        .agg(min_by("features.terms", "id").alias("terms"))
    )


def _candidates(term_counts: DataFrame, toxic_rate: float, max_terms: int) -> DataFrame:
    """Return the top `max_terms` terms ranked by `evidence` of toxicity, with their `strength`.

    The evidence is the log-likelihood ratio of a term's examples under its own precision versus
    the corpus-wide toxic rate, weighted by that precision.
    """
    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean)
    clean_log_ratio = or_zero(clean * log((1 - precision) / (1 - toxic_rate)))
    evidence = precision * (toxic * log(precision / toxic_rate) + clean_log_ratio)
    return (
        term_counts.where(
            (toxic >= _MIN_EXAMPLES) & (precision > max(_MIN_PRECISION, toxic_rate))
        )
        .withColumns(
            {"evidence": evidence, "strength": toxic / (toxic + clean + _SMOOTHING)}
        )
        .where(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )


def _get_stems(term: str) -> set[str]:
    """Return the prefix stems of a word, or an empty set if the term is already a stem."""
    if term.endswith(STEM_MARKER):
        return set()
    return {term[:n] + STEM_MARKER for n in _STEM_LENGTHS if len(term) >= n}


def _prune_redundant_terms(candidates: list[Row]) -> dict[str, float]:
    """Return term strengths, dropping candidates that mostly co-occur with a higher-ranked term.

    Ties prefer whole words over stems, then longer terms. A word is never pruned in favour of its
    own stem, which allows fewer edits or has more lookalikes. It is kept alongside the stem, with
    at least the stem's strength.
    """

    def sort_key(row: Row) -> tuple:
        return -row.evidence, row.term.endswith(STEM_MARKER), -len(row.term), row.term

    strengths, terms_by_family = {}, defaultdict(set)
    for row in sorted(candidates, key=sort_key):
        stems = _get_stems(row.term) & strengths.keys()
        cooccurrences = Counter(
            term for family in row.families for term in terms_by_family[family] - stems
        )
        if max(cooccurrences.values(), default=0) < _MAX_OVERLAP * len(row.families):
            strengths[row.term] = max([row.strength, *map(strengths.get, stems)])
            if not stems:
                for family in row.families:
                    terms_by_family[family].add(row.term)
    return strengths


def _look_alikes(
    term_counts: DataFrame, terms: list[str], max_words: int
) -> frozenset[str]:
    """Return the most frequent words in clean texts that would match as misspelled terms."""

    @arrow_udf("boolean")
    def is_fuzzy_match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms)
        for words in batches:
            matches = map(matcher.match, iter_values(words))
            yield pa.array([bool(match and match[0]) for match in matches], pa.bool_())

    clean_words = term_counts.where("clean > toxic").where(
        ~col("term").endswith(STEM_MARKER)
    )
    most_frequent = (
        clean_words.where(is_fuzzy_match("term"))
        .orderBy(desc("clean"), "term")
        .take(max_words)
    )
    return frozenset(row.term for row in most_frequent)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 5_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Lexicon:
    """Learn the words and stems that predict label 1, using at most `max_examples` labels.

    Labels are sampled by id hash. At most `max_terms` candidates and `max_terms` harmless
    lookalikes are collected to the driver. Rows with a null id or label are ignored, and an id with
    several labels takes the highest. The lexicon is empty unless both classes have examples.
    """
    texts = docs.select(id_column, sanitize_text(text_column)).toDF("id", "text")
    labels = labels.select(id_column, col(label_column).cast("int")).toDF("id", "toxic")
    examples, metrics = materialize_with_metrics(
        _sample_examples(texts, labels, max_examples), toxic_share=avg("toxic")
    )
    if not 0 < (toxic_rate := metrics["toxic_share"] or 0) < 1:
        return Lexicon({})
    occurrences = examples.select("family", "toxic", explode("terms").alias("term"))
    term_counts = store(
        occurrences.groupBy("term").agg(
            expr("sum(toxic) AS toxic"), expr("sum(1 - toxic) AS clean")
        )
    )
    candidates = (
        occurrences.where("toxic = 1")
        .join(broadcast(_candidates(term_counts, toxic_rate, max_terms)), "term")
        .groupBy("term", "evidence", "strength")
        .agg(collect_list(xxhash64("family")).alias("families"))
        .collect()
    )
    strengths = _prune_redundant_terms(candidates)
    return Lexicon(strengths, _look_alikes(term_counts, list(strengths), max_terms))


class _ToxicityScorer:
    """Scores one batch of texts using a term matcher and an LRU cache of word strengths."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._matcher = TermMatcher(lexicon.strengths)
        harmless_matches = filter(None, map(self._matcher.match, lexicon.harmless))
        self._look_alikes = Counter(term for _, term in harmless_matches)
        self._strength = lru_cache(_WORD_CACHE_SIZE)(self._look_up)

    def _look_up(self, word: str) -> float:
        match = (
            (0, word) if word in self._lexicon.strengths else self._matcher.match(word)
        )
        if not match or word in self._lexicon.harmless:
            return 0.0
        edits, term = match
        # A fuzzy match on a term with many harmless lookalikes is probably a false positive.
        edit_factor = _PER_EDIT / max(
            1, self._look_alikes[term] / _COMMON_LOOKALIKE_THRESHOLD
        )
        return min(self._lexicon.strengths[term], 0.999) * edit_factor**edits

    def _hits(self, text: str, words: list[str]) -> Iterator[tuple[int, float]]:
        """Yield each hit's word index and the negative log probability that it is harmless."""
        quotation_bounds = [
            offset
            for quote in _QUOTATION_PATTERN.finditer(text)
            for offset in quote.span()
        ]
        for index, word in enumerate(_WORD_PATTERN.finditer(text)):
            if strength := self._strength(word[0]):
                context = words[
                    max(index - _CUE_WINDOW_WORDS, 0) : index + _CUE_WINDOW_WORDS + 1
                ]
                is_quoted = bisect_right(quotation_bounds, word.start()) % 2
                is_targeted = not is_quoted and not _SECOND_PERSON_CUES.isdisjoint(
                    context
                )
                if is_quoted:
                    strength *= _IF_QUOTED
                if not is_targeted and not _REPORTED_SPEECH_CUES.isdisjoint(context):
                    strength *= _IF_REPORTED
                yield index, -math.log1p(-strength) * (2 if is_targeted else 1)

    def score(self, text: str) -> tuple[float, int]:
        text = text.lower()
        words = _WORD_PATTERN.findall(text)
        if not any(map(self._strength, words)):
            return 0.0, 0
        hits = list(self._hits(text, words))
        max_weight = window_weight = 0.0
        window_start = 0
        for index, weight in hits:
            window_weight += weight
            while hits[window_start][0] <= index - _WINDOW_WORDS:
                window_weight -= hits[window_start][1]
                window_start += 1
            max_weight = max(max_weight, window_weight)
        return -math.expm1(-max_weight), len(hits)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, text_column: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1) and `n_hits` (words matching a term), based only on each full text.

    Null and empty texts score 0, as do all texts if the lexicon is empty. Length alone does not
    raise a score, since only hits within a 200-word window are summed. Rows are scored
    independently without a shuffle, so identical texts get identical scores. Duplicate rows and
    other columns are preserved, and empty input produces an empty result.
    """

    @arrow_udf(from_arrow_type(_SCORES_TYPE))
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scorer = _ToxicityScorer(lexicon)
            yield pa.array(
                [scorer.score(text) for text in iter_values(texts)], _SCORES_TYPE
            )

    return with_struct_fields(
        docs, score(sanitize_text(text_column)), _SCORES_TYPE.names
    )
