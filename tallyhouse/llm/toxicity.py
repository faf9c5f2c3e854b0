"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

The grammar weights each hostile word by its clause context. The hostile terms and their weights are learned from
labelled documents on top of a small seed lexicon, so that the same grammar works for other languages and jargons.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.abuse_grammar import (
    Clause,
    Grammar,
    Symbol,
    tokenize_clauses,
    select_scored_clauses,
    find_indices,
)
from tallyhouse.llm.batches import (
    Words,
    combine_hashes,
    limit_batch_bytes,
    sanitize_text,
    start_offsets,
)
from tallyhouse.llm.learning import SparseRows, fit_nonnegative_logistic, sigmoid
from tallyhouse.workspace import materialize_as_parquet, delete_materialized

# Seed lexicon, used before any training: common insults and verbs of violence in English, German, French and Spanish.
INSULTS = """asshole bastard bitch cretin dumb dumbass fool idiot idiots imbecile jerk loser moron morons scumbag stupid
    vermin
    abschaum arschloch dreckskerl dummkopf idioten schlampe schwachkopf trottel versager vollidiot wichser
    abruti connard connasse crétin enfoiré idiote imbécile salaud salope stupide
    cabrón cretino estúpida estúpido gilipollas idiota imbécil pendejo""".split()
VIOLENCE = """behead destroy hurt kill lynch murder shoot stab strangle torture
    abstechen erschießen erwürgen foltern töten umbringen
    égorger étrangler poignarder torturer tuer
    apuñalar estrangular matar torturar""".split()
# A single seed word scores below 0.5 on its own, and above 0.5 when directed at someone.
SEED_WEIGHT, SEED_BIAS = 3.0, -4.0

# A term is a whole word, or a stem such as "idiot*" that matches every longer word with that prefix.
STEM_LENGTHS = range(3, 9)
# A candidate term must occur in this many toxic texts, and be this many times as frequent there as in clean texts.
MIN_TOXIC_TEXTS, MIN_LIFT = 3, 10
NUM_HALF_SAMPLES = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a text's log-odds are ``bias`` plus its clause scores. At most one discounted clause counts."""

    lexicon: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS + VIOLENCE, SEED_WEIGHT)
    )
    bias: float = SEED_BIAS
    grammar: Grammar = Grammar()

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct of the text's overall ``score`` from 0 to 1, and its normalised ``worst_clause``.

        A null or empty text gets the same score as any text without a match, and has a null worst clause.
        """

        @F.arrow_udf("score double, worst_clause string")
        def toxicity(texts: pa.Array) -> pa.Array:
            return self.assess_batch(texts)

        return toxicity(sanitize_text(text))

    def assess_batch(self, texts: pa.Array) -> pa.StructArray:
        words, term_indices, clauses = self._match(texts)
        word_weights = np.array([*self.lexicon.values(), 0.0])[term_indices].sum(axis=0)
        total_scores = np.zeros(len(texts))
        max_scores = np.zeros(len(texts))
        worst_clauses = [None] * len(texts)
        for clause in clauses:
            score = sum(
                word_weights[code] * weight for code, weight in clause.heads.items()
            )
            total_scores[clause.owner] += score
            if score > max_scores[clause.owner]:
                max_scores[clause.owner], worst_clauses[clause.owner] = score, clause
        clause_texts = [clause and clause.spelled(words) for clause in worst_clauses]
        columns = [
            pa.array(sigmoid(self.bias + total_scores)),
            pa.array(clause_texts, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "worst_clause"])

    def term_evidence(self, texts: pa.Array) -> SparseRows:
        """Return one feature row per text: the grammar weight of each lexicon term, summed over the text's clauses.

        The columns for the whole text are followed by those for ``NUM_HALF_SAMPLES`` random halves of its clauses.
        """
        words, term_indices, clauses = self._match(texts)
        matches = [
            (clause.owner, clause.start, term_index, weight)
            for clause in clauses
            for code, weight in clause.heads.items()
            for term_index in term_indices[:, code].tolist()
            if term_index >= 0
        ]
        *index_arrays, weights = np.array(matches).reshape(-1, 4).T
        text_indices, starts, columns = np.array(index_arrays, np.int64)
        clause_hashes = combine_hashes(
            *np.array(
                [
                    words.counts[text_indices] << 32,
                    starts - start_offsets(words.counts)[text_indices],
                ],
                np.uint64,
            )
        )
        sample_indices, entries = np.nonzero(
            (clause_hashes | 1)
            >> np.arange(NUM_HALF_SAMPLES + 1, dtype=np.uint64)[:, None]
            & 1
        )
        columns = columns[entries] + sample_indices * len(self.lexicon)
        return SparseRows.summed(
            len(texts), text_indices[entries], columns, weights[entries]
        )

    def _match(self, texts: pa.Array) -> tuple[Words, np.ndarray, Iterator[Clause]]:
        """Return the words, the lexicon index (or -1) of each form of each distinct word, and the matched clauses."""
        words = tokenize_clauses(texts)
        term_indices = np.array(
            [
                find_indices(form, list(self.lexicon))
                for form in _generate_term_forms(words.vocabulary)
            ]
        )
        hostile_symbols = np.where(
            find_indices(words.vocabulary, VIOLENCE) >= 0,
            Symbol.VIOLENCE,
            Symbol.INSULT,
        )
        head_symbols = np.where(
            (term_indices >= 0).any(axis=0), hostile_symbols, Symbol.WORD
        )
        return (
            words,
            term_indices,
            select_scored_clauses(self.grammar.clauses(words, head_symbols)),
        )


def fit_toxicity(
    sample: DataFrame, grammar: Grammar = Grammar(), max_terms: int = 4000
) -> ToxicityModel:
    """Learn the lexicon from a bounded ``sample`` of ``text`` and ``label``, e.g. from ``sample_training_data``.

    Spark computes each term's document frequency in toxic and clean texts. The ``max_terms`` most informative terms
    become candidates, and a sparse logistic regression on their grammar weights selects among them. Duplicate texts
    count once. Unless the sample has both toxic and clean texts, the seed model is returned.
    """
    limit_batch_bytes(sample.sparkSession)
    seed_model = ToxicityModel(grammar=grammar)
    texts = materialize_as_parquet(
        sample.select(sanitize_text("text").alias("text"), "label").distinct()
    )
    num_toxic, num_clean, num_chars = texts.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)", "sum(length(text))"
    ).first()
    if not (num_toxic and num_clean and num_chars):
        delete_materialized(texts)
        return seed_model
    prior = (
        dict.fromkeys(
            _select_informative_terms(
                texts, num_toxic / (num_toxic + num_clean), num_chars, max_terms
            ),
            0.0,
        )
        | seed_model.lexicon
    )
    candidate_model = ToxicityModel(prior, grammar=grammar)

    @F.arrow_udf(SparseRows.COLUMN_TYPE)
    def term_evidence(batch: pa.Array) -> pa.Array:
        return candidate_model.term_evidence(batch).to_arrow()

    features, labels = SparseRows.collect(texts, term_evidence("text"))
    delete_materialized(texts)
    weights, bias = _fit_weights(features, labels, np.array(list(prior.values())))
    return ToxicityModel(
        {term: weight for term, weight in zip(prior, weights.tolist()) if weight},
        bias,
        grammar,
    )


def _fit_weights(
    features: SparseRows, labels: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit term weights on the texts and their half-samples, then a common scale and the bias on the whole texts only.

    Whole toxic texts have so many hostile words that a few terms would explain them all, and the rest would get no
    weight. Low-weight terms are dropped, because in a long enough clean text they would add up to any score.
    """
    sample_indices, term_indices = np.divmod(features.columns, len(prior))
    augmented_features = SparseRows.summed(
        len(labels) * (NUM_HALF_SAMPLES + 1),
        sample_indices * len(labels) + features.owners,
        term_indices,
        features.values,
    )
    # Scale the L1 penalty with the number of toxic texts: the more there are, the more terms occur in a few by chance.
    augmented_labels = np.tile(labels, NUM_HALF_SAMPLES + 1)
    l1_penalty = max(0.3, 0.01 * labels.sum())
    weights, _ = fit_nonnegative_logistic(
        augmented_features,
        augmented_labels,
        prior,
        SEED_BIAS,
        ridge=0.3,
        lasso=l1_penalty,
        least_weight=1.0,
    )
    total_scores = SparseRows(
        len(labels),
        np.arange(len(labels)),
        np.zeros_like(labels),
        augmented_features.times(weights)[: len(labels)],
    )
    (scale,), bias = fit_nonnegative_logistic(
        total_scores, labels, np.ones(1), SEED_BIAS, ridge=0.1
    )
    return scale * weights, bias


def _select_informative_terms(
    texts: DataFrame, toxic_fraction: float, num_chars: int, limit: int
) -> list[str]:
    """Return the candidate terms in descending order of log-likelihood ratio.

    With so many terms, some correlate with toxicity by chance, so a term's likelihood ratio against chance must exceed
    the number of characters in the sample. A stem is dropped if one longer term accounts for nearly all its
    occurrences: "pathetic" should not make "path*" a candidate.
    """
    batch_counts = texts.mapInArrow(
        _count_terms, "term string, toxic bigint, clean bigint, toxic_uses double"
    )
    term_counts = (
        batch_counts.groupBy("term")
        .sum()
        .toDF(*batch_counts.columns)
        .filter(F.col("toxic") >= MIN_TOXIC_TEXTS)
    )
    # Repeats within a text are informative but not independent, so cap the count at twice the document frequency.
    toxic = F.least("toxic_uses", 2 * F.col("toxic"))
    clean = F.col("clean") + 0.001
    toxic_lift = toxic / (toxic + clean) / toxic_fraction
    clean_lift = clean / (toxic + clean) / (1 - toxic_fraction)
    log_ratio = toxic * F.log(toxic_lift) + clean * F.log(clean_lift)
    informative_terms = term_counts.filter(
        (toxic_lift >= MIN_LIFT * clean_lift) & (log_ratio >= math.log(num_chars))
    )
    occurrences = dict(
        informative_terms.orderBy(log_ratio.desc(), "term")
        .select("term", "toxic_uses")
        .take(limit)
    )
    stems = (
        (f"{term[:length]}*", term)
        for term in occurrences
        for length in range(len(term.rstrip("*")))
    )
    redundant_stems = {
        stem
        for stem, term in stems
        if occurrences[term] >= 0.8 * occurrences.get(stem, 0)
    }
    return [term for term in occurrences if term not in redundant_stems]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, per batch, each term's document frequency in toxic and clean texts, and its occurrences in toxic texts."""
    for batch in batches:
        words = tokenize_clauses(batch["text"])
        labels = batch["label"].to_numpy()
        for form in _generate_term_forms(words.vocabulary):
            terms = form.dictionary_encode()
            codes, num_terms = terms.indices.fill_null(-1).to_numpy()[words.codes], len(
                terms.dictionary
            )
            term_counts = SparseRows.summed(
                len(batch), words.owners[codes >= 0], codes[codes >= 0]
            )
            is_toxic = labels[term_counts.owners] == 1
            toxic_doc_freq, clean_doc_freq = (
                np.bincount(term_counts.columns[mask], minlength=num_terms)
                for mask in (is_toxic, ~is_toxic)
            )
            toxic_occurrences = np.bincount(
                term_counts.columns, term_counts.values * is_toxic, num_terms
            ).astype(float)
            yield pa.record_batch(
                [terms.dictionary, toxic_doc_freq, clean_doc_freq, toxic_occurrences],
                ["term", "toxic", "clean", "toxic_uses"],
            )


def _generate_term_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole words, then their stems of each length. Single characters and too-short words become null."""
    lengths = pc.utf8_length(vocabulary)
    yield pc.if_else(pc.greater(lengths, 1), vocabulary, None)
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            pc.utf8_slice_codeunits(vocabulary, 0, length), length, length, "*"
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)
