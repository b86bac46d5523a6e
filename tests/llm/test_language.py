"""Test the language identifier's gradients and its accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from netcord.llm import queries
from netcord.llm.gru import PADDING, ByteTagger
from netcord.llm.language import fit_language_identifier
from tests.llm.support import collect_by_id, generate_text, with_conflicting_columns
from tests.support import read_table

SYLLABLES = {"latin": "ta ren mo li sun", "greek": "κα λο μη τρι ον"}


def identify(identifier, docs):
    return collect_by_id(
        docs.select("doc_id", identifier.identify("text").alias("found"))
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteTagger(classes=3, units=4, random=rng)
    for name in ("inputs", "recurrent", "output", "bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    windows = rng.integers(5, size=(7, 4))
    labels = np.array([0, 1, 2, 1])
    windows[4:, 0] = PADDING

    def compute_loss():
        true_class_probs = network.probabilities(windows)[labels, :, np.arange(4)]
        return -np.log(true_class_probs[windows.T != PADDING]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        delta = 1e-6 * rng.normal(size=parameter.shape)
        parameter += delta
        loss_plus = compute_loss()
        parameter -= 2 * delta
        loss_minus = compute_loss()
        parameter += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_padding_does_not_affect_probabilities():
    network = ByteTagger(classes=2, units=4, random=np.random.default_rng(0))
    unpadded = network.probabilities(np.array([[1], [2], [3]]))
    padded = network.probabilities(np.array([[1], [2], [3], [PADDING], [PADDING]]))
    assert padded[:, :3] == pytest.approx(unpadded, abs=1e-6)
    assert not padded[:, 3:].any()


def test_accuracy_on_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_table(sample, "documents")}
    predictions = collect_by_id(queries.language_id(spark, sample))
    assert predictions.keys() == labels.keys()
    assert all(
        r.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, r in predictions.items()
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert (
        np.mean(
            [
                r.lang_pred == labels[doc_id]
                for doc_id, r in predictions.items()
                if r.held_out
            ]
        )
        >= 0.98
    )


def test_handles_edge_case_rows_and_classifies_full_text(documents):
    examples = [
        (n, generate_text(n, 60, SYLLABLES[lang]), lang)
        for n in range(20)
        for lang in SYLLABLES
    ]
    examples += [
        examples[0],
        (None, None, "latin"),
        (50, "", "silent"),
        (51, "unlabelled", None),
    ]
    identifier = fit_language_identifier(
        with_conflicting_columns(documents(examples), "count score"), steps=60
    )

    mostly_greek = generate_text(1, 2_000, SYLLABLES["latin"]) + generate_text(
        2, 60_000, SYLLABLES["greek"]
    )
    texts = [
        None,
        "",
        " 12 + 3 ?",
        mostly_greek,
        generate_text(99, 30, SYLLABLES["latin"]),
    ]
    predictions = identify(identifier, documents(enumerate(texts)))
    assert [predictions[n].found.lang for n in range(5)] == [
        "und",
        "und",
        "und",
        "greek",
        "latin",
    ]
    assert predictions[0].found.score == 0


@pytest.mark.parametrize(
    "examples, expected", [([], ("und", 0)), ([(1, "one", "xx")], ("xx", 1))]
)
def test_handles_zero_or_one_training_language(documents, examples, expected):
    identifier = fit_language_identifier(documents(examples))
    assert identify(identifier, documents([(1, "word")]))[1].found == expected
    assert identify(identifier, documents([])) == {}
