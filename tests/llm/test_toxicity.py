"""The abusive sentences in this module are synthetic test data."""

import pyarrow as pa
import pytest

from tallyhouse.llm.queries import train_toxicity_model, toxicity_scores
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.llm.transducers import CompiledTransducer, Transducer, compose
from tests.llm.support import held_out, generate_text, write_corpus
from tests.support import read_table_rows


def score_texts(*texts, model=ToxicityModel()):
    return model.assess_batch(pa.array(texts)).field("score").to_pylist()


def test_compose_feeds_first_transducer_output_into_second():
    invert = Transducer(
        None, lambda state, symbol: (state, 1 - symbol, 2.0 if symbol else 1.5)
    )
    parity = Transducer(
        0,
        lambda state, symbol: (state ^ symbol, symbol, 1.0),
        lambda state: 10.0 if state else 1.0,
    )
    compiled = CompiledTransducer(compose(invert, parity), symbols=2)
    assert compiled.weigh_readings([0, 0, 1], {1: 1, 2: 1}) == {
        1: 1.5 * 2 * 2 * 10,
        2: 1.5 * 1.5 * 2,
    }


@pytest.mark.parametrize(
    "abusive, harmless",
    [
        ("You are an IDIOT!", "You are not an idiot!"),
        ("you’re a moron", "He said you’re a moron"),
        ("You stupid fool", "The post “you stupid fool” was removed"),
        ("I will kill you", "I will never kill you"),
        ("I'm gonna hurt you", "Kill the process"),
        ("I said no. You idiot.", "I never said you idiot."),
        ("Not now;you,idiot", "Dostoevsky: The Idiot"),
        ("No, you idiot!", "You are no idiot!"),
        (
            "You are not kind but stupid, you know",
            "You are kind but not stupid, you know",
        ),
        ("I told you, you moron", "They told you, you moron"),
        ("I said you are a jerk", "I was told you are a jerk"),
        ("I will, I swear, kill you", "He said, I will kill you"),
        ("Du bist ein Trottel", "Du bist kein Trottel"),
        ("Ich werde dich umbringen", "Er sagte, er werde dich umbringen"),
        ("Toi, espèce d'abruti", "Tu n'es pas un abruti"),
        ("Je vais te tuer", "Il faut tuer le processus"),
        ("J'ai dit que t'es un crétin", "Elle a dit que t'es un crétin"),
        ("Tú eres un imbécil", "Tú no eres un imbécil"),
        ("Te voy a matar", "Dijo: te voy a matar"),
    ],
)
def test_score_depends_on_clause_context_not_keywords_alone(abusive, harmless):
    abusive_score, harmless_score = score_texts(abusive, harmless)
    assert abusive_score >= 0.5 > harmless_score


@pytest.mark.parametrize(
    "clause",
    ["Kill the process. ", "You are not an idiot. ", "She said he is a moron. "],
)
def test_repeated_harmless_clauses_do_not_raise_score_or_mask_abuse(clause):
    single_score, repeated_score, abusive_score = score_texts(
        clause, clause * 500, clause * 500 + "You are a jerk. " + clause
    )
    assert single_score == repeated_score < 0.5 < abusive_score


def test_detects_and_reports_abusive_clause_at_end_of_long_text():
    texts = [generate_text(1, 200_000) + ". Well, you're a jerk", "", "idiot " * 30_000]
    trailing_abuse_result, empty_result, long_clause_result = (
        ToxicityModel().assess_batch(pa.array(texts)).to_pylist()
    )
    assert (
        trailing_abuse_result["score"] > 0.5
        and trailing_abuse_result["worst_clause"] == "well you are a jerk"
    )
    assert 0 < empty_result["score"] < 0.05 and empty_result["worst_clause"] is None
    assert 0 < long_clause_result["score"] <= 1


def test_training_learns_stems_and_ignores_held_out_labels(spark, tmp_path):
    def build_text(doc_id):
        slur = "blarg" if held_out(doc_id) else f"zorp{'abcdefg'[doc_id % 7]}"
        return generate_text(
            doc_id, 60
        ) + f" {slur}. {generate_text(-doc_id, 20)} {slur}" * (doc_id % 4 == 0)

    documents = [(n, build_text(n)) for n in range(1, 300)]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(1, 300)]
    model = train_toxicity_model(
        spark, write_corpus(tmp_path, documents=documents, labels=labels)
    )
    unseen_form_score, negated_score, held_out_score = score_texts(
        "zorpish. zorpy", "not zorpish. not zorpy", "blarg. blarg", model=model
    )
    assert (
        unseen_form_score > 0.5 > negated_score
        and held_out_score == score_texts("", model=model)[0]
    )


def test_held_out_f1_score(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    rows = toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    label_prediction_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = label_prediction_pairs.count((1, 1))
    misclassified = label_prediction_pairs.count((1, 0)) + label_prediction_pairs.count(
        (0, 1)
    )
    f1 = 2 * true_positives / (2 * true_positives + misclassified)
    assert f1 >= 0.95


def test_length_alone_does_not_make_a_text_toxic(spark, tmp_path):
    documents = [
        (n, generate_text(n, 5 + n) + ". You zorp. Such a zorp" * (n % 7 == 0))
        for n in range(300)
    ]
    labels = [(n, 1, int(n % 7 == 0)) for n in range(300)]
    model = train_toxicity_model(
        spark, write_corpus(tmp_path, documents=documents, labels=labels)
    )
    clean_score, abusive_score = score_texts(
        generate_text(-1, 100_000),
        generate_text(-1, 100_000) + ". You zorp. You zorp",
        model=model,
    )
    assert clean_score < 0.5 < abusive_score
