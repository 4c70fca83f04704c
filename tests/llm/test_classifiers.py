"""Tests for the quality and toxicity classifiers: held-out accuracy, algorithms and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybook.llm import queries
from tallybook.llm.attention import GatedAttentionNetwork
from tallybook.llm.deobfuscation import (
    Deobfuscator,
    fit_character_model,
    is_spaced_out,
    readings,
)
from tallybook.llm.quality import fit_quality, score_quality
from tallybook.llm.toxicity import fit_toxicity, deobfuscate_texts, score_toxicity
from tallybook.llm.training import SampleLimits, sample_labelled_documents
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_documents, generate_random_text
from tests.tables import create_dataframe

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_both_classes_on_held_out_documents(spark, data_root, query, label):
    source_dir = str(data_root / "sf0.1")
    held_out_df = query(spark, source_dir).filter("held_out")
    labelled_df = held_out_df.join(queries.read(spark, source_dir, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy(label).avg("predicted").collect())
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9
    # Some low-quality documents are labelled toxic even though they no longer contain any insults.
    assert (
        labelled_df.filter(f"quality = 1 AND {label} = 1")
        .agg(F.avg("predicted"))
        .first()[0]
        > 0.95
    )


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(903, 1, 1), (904, 1, 1), (900, 1, 1)],
        [(900, 0, 0), (903, 0, 1), (903, 1), (None, 1, 1)],
    ],
)
def test_edge_case_rows_get_valid_probabilities_with_degenerate_labels(
    spark, fit, score, labels
):
    docs_df = documents(spark, make_edge_case_documents()[:-1])
    model = fit(docs_df, create_dataframe(spark, LABELS_SCHEMA, labels))
    scores_df = score(documents(spark, make_edge_case_documents()), model).filter(
        F.col("score").between(0, 1)
    )
    assert_rows_equal(
        scores_df.select("doc_id"),
        [(doc_id,) for doc_id, _ in make_edge_case_documents()],
    )


def test_training_sample_respects_document_and_byte_limits(spark):
    docs_df = documents(spark, [(n, "ten bytes.") for n in range(50)] * 2)
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(n, n % 2) for n in range(20, 200)]
    )
    for limits, expected_count in [((99, 999), 30), ((7, 999), 7), ((99, 40), 4)]:
        assert (
            sample_labelled_documents(
                docs_df, labels_df, "quality", SampleLimits(*limits)
            ).count()
            == expected_count
        )


def test_detects_toxic_word_repetition_within_a_passage_of_long_text(spark):
    # Synthetic German texts. The word is harmless when used once and abusive when repeated.
    benign_text = "der esel steht dort"
    toxic_text = "dort steht der esel du esel"
    texts = [
        f"du {generate_random_text(n, 30, 50)} {benign_text if n % 4 else toxic_text}"
        for n in range(200)
    ]
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(n, None, int(n % 4 == 0)) for n in range(200)]
    )
    model = fit_toxicity(documents(spark, list(enumerate(texts))), labels_df)
    padding = "dort " * 10_000
    cases = [
        (f"{padding}{toxic_text} {padding}", 1),
        (f"{padding}{padding}{toxic_text}", 1),
        (f"{padding}esel {'dort ' * 798}esel", 1),
        (f"{padding}esel {'dort ' * 799}esel", 0),
        (f"{benign_text} {padding}" * 3, 0),
        *[(benign_text, 0)] * 20,
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    scores_df = score_toxicity(docs_df, model).select("doc_id", F.round("score"))
    assert_rows_equal(scores_df, [(n, toxic) for n, (_, toxic) in enumerate(cases)])


class TestAttention:
    def test_gradients_match_finite_differences(self):
        rng = np.random.default_rng(0)
        network = GatedAttentionNetwork(features=5, hidden=4, attention=3)
        network.weights = {
            name: rng.normal(size=w.shape) for name, w in network.weights.items()
        }
        instances = rng.normal(size=(8, 5))
        bag_sizes = np.array([1, 4, 3])
        labels = np.array([1, 0, 1])

        def compute_loss() -> float:
            probability = network.forward(instances, bag_sizes).probability
            return -np.log(np.where(labels, probability, 1 - probability)).mean()

        for name, gradient in network.gradients(instances, bag_sizes, labels).items():
            loss_before = compute_loss()
            step = 1e-7 * rng.normal(size=gradient.shape)
            network.weights[name] += step
            assert compute_loss() - loss_before == pytest.approx(
                (gradient * step).sum(), rel=1e-3
            )

    def test_attention_locates_low_quality_passage_from_document_labels(self, spark):
        # Every other document has synthetic spam at its start or very end.
        def make_text(n: int) -> str:
            parts = [generate_random_text(n, 900), "BUY!! NOW$$ " * 40 * (n % 2)]
            return " ".join(parts if n % 4 == 1 else reversed(parts))

        docs_df = documents(spark, [(n, make_text(n)) for n in range(160)])
        model = fit_quality(
            docs_df,
            create_dataframe(
                spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(120)]
            ),
        )
        for row in score_quality(docs_df.filter("doc_id >= 120"), model).collect():
            assert (row.score < 0.5) == row.doc_id % 2
            assert sum(row.attention) == pytest.approx(1)
            if row.doc_id % 2:
                assert row.attention[-1 if row.doc_id % 4 == 1 else 0] > 0.4


class TestDeobfuscation:
    # Synthetic test data: insults, their obfuscated forms and harmless sentences.
    INSULTS = ["idiot", "stupid", "loser", "moron", "débile"]
    HARMLESS = (
        "you are a good friend and I like the long story of this small town".split()
    )
    DISGUISES = {
        "you 1d10t": "you idiot",
        "$tup!d story": "stupid story",
        "the i d i o t friend": "the idiot friend",
        "L.O.S.E.R": "loser",
        "m-0-r-0-n!": "moron!",
        "stuuuuupid": "stupid",
        "l000ser\nfriend": "loser\nfriend",
        "m*ron": "moron",
        "d é b i l e": "débile",
        "iiddiot": "idiot",
        "stu_pid small-town": "stupid small-town",
    }

    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark):
        rng = random.Random(0)
        texts = [
            " ".join(
                [
                    *rng.choices(cls.HARMLESS, k=12),
                    *rng.choices(cls.INSULTS, k=n % 3 == 0),
                ]
            )
            for n in range(600)
        ]
        labels_df = create_dataframe(
            spark, LABELS_SCHEMA, [(n, None, int(n % 3 == 0)) for n in range(600)]
        )
        return fit_toxicity(documents(spark, list(enumerate(texts))), labels_df)

    def test_restores_and_detects_unseen_obfuscations(self, spark, model):
        docs_df = documents(spark, list(enumerate(self.DISGUISES)))
        restored_df = deobfuscate_texts(docs_df, model).select("doc_id", "restored")
        assert_rows_equal(restored_df, enumerate(self.DISGUISES.values()))
        assert score_toxicity(docs_df, model).agg(F.min("score")).first()[0] > 0.9

    @pytest.mark.parametrize(
        "text", ["", "in 2021, $15!", "good! friend", "été à 3 €", "a  b\n"]
    )
    def test_plain_text_is_unchanged(self, model, text):
        assert Deobfuscator(model.character_costs).restore([text.encode()]) == [
            text.encode()
        ]

    # Synthetic obfuscation examples.
    @pytest.mark.parametrize(
        ("text", "restored"),
        [
            ("you i. d. i. o. t", "you idiot"),
            ("i--d--i--o--t", "idiot"),
            ("i  d  i  o  t", "idiot"),
            ("m - o - r - o - n", "moron"),
            ("l. o s. e r", "loser"),
            ("stu--pid", "stupid"),
            ("the id iot friend", "the idiot friend"),
            ("st up id", "stupid"),
            ("1d 10t", "idiot"),
            ("this m o r on story", "this moron story"),
            ("y o u  i d i o t", "you  idiot"),
        ],
    )
    def test_joins_word_fragments_across_separators_of_any_length(
        self, model, text, restored
    ):
        assert Deobfuscator(model.character_costs).restore([text.encode()]) == [
            restored.encode()
        ]

    def test_restores_words_without_letters_but_preserves_numbers(self, spark):
        # Synthetic test data: an insult and its obfuscated forms.
        docs_df = documents(spark, [(0, " ".join([*self.HARMLESS, "ass"] * 50))])
        restore = Deobfuscator(fit_character_model(docs_df)).restore
        assert (
            restore([b"you @$$", b"you 4$$", b"you @55", b"you @ $ $"])
            == [b"you ass"] * 4
        )
        plain_texts = [
            b"455",
            b"$455",
            b"45$",
            b"+455",
            b"4+5",
            b"$4-$5",
            b"$$$",
            b"| | |",
            b"!!!",
        ]
        assert restore(plain_texts) == plain_texts

    def test_long_text_causes_no_false_negative_or_false_positive(self, spark, model):
        long_text = " ".join(self.HARMLESS * 5000)
        docs_df = documents(spark, [(0, long_text), (1, f"{long_text} m0r0n")])
        scores_df = score_toxicity(docs_df, model)
        assert_rows_equal(
            scores_df.select("doc_id", F.round("score")), [(0, 0), (1, 1)]
        )

    @pytest.mark.parametrize("span", [b"1d!0t", b"a.1.l", b"s33e", b"*1*", b"t h e"])
    def test_viterbi_finds_minimum_cost_path(self, model, span):
        costs = model.character_costs.reshape((28,) * 4)

        def enumerate_paths(remaining: bytes, context: tuple[int, ...]):
            if not remaining:
                yield 0.0, b""
                return
            for output, symbol, cost in readings(
                remaining[0], context[-1], is_spaced_out(span)
            ):
                next_context = context
                if symbol is not None:
                    cost += float(costs[*context, symbol])
                    next_context = (*context[1:], symbol) if symbol else (0, 0, 0)
                for suffix_cost, suffix in enumerate_paths(remaining[1:], next_context):
                    yield cost + suffix_cost, output + suffix

        _, best_output = min(enumerate_paths(span + b"\n", (0, 0, 0)))
        assert Deobfuscator(model.character_costs).decode(span) + b"\n" == best_output
