"""The arithmetic inside tasks, against numerical derivatives and textbook formulas."""

import pickle
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wordloom.network import gradient, model, prediction
from wordloom.network.gradient import Batch, ForwardPass
from wordloom.network.model import Network, NetworkShape
from wordloom.network.prediction import Predictor, SamplingConfig, searchsorted_segments
from wordloom.network.screening import ScreeningSampler


def random_network(shape):
    return Network(
        shape, np.random.default_rng(0).normal(scale=0.5, size=shape.parameters)
    )


@pytest.mark.parametrize(
    "shape",
    [
        NetworkShape(5, 4, 1, (6, 3, 5)),
        NetworkShape(5, 4, 3, (6, 5)),
        NetworkShape(5, 4, 1, (5,), attends=False),
    ],
)
@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_gradient_matches_finite_differences(monkeypatch, shape, dropout):
    monkeypatch.setattr(gradient, "PIECE", 10)
    contexts = np.array([[1, 1, 4], [2, -1, -1], [-1, -1, -1], [1, 0, -1]])[
        :, : shape.window
    ]
    batch = Batch(
        contexts,
        np.array([0, 0, 1, 2, 3]),
        np.array([0, 3, 3, 4, 1]),
        np.array([2, 1, 5, 1, 1]),
    )
    network = random_network(shape)

    def forward(params):
        return ForwardPass(
            Network(shape, params), batch, dropout, np.random.default_rng(1)
        )

    exact = np.zeros(shape.parameters)
    for place, values in forward(network.params).backward_with_embeddings(1.0):
        exact[place] += values
    nudges = np.eye(shape.parameters) * 1e-6
    numeric = [
        (forward(network.params + h).loss_sum - forward(network.params - h).loss_sum)
        / 2e-6
        for h in nudges
    ]
    np.testing.assert_allclose(exact, numeric, atol=1e-6)


@pytest.mark.parametrize("table_cells", [0, 1000])
def test_predictions_do_not_depend_on_keeping_a_table(monkeypatch, table_cells):
    monkeypatch.setattr(prediction, "TABLE_CELLS", table_cells)
    monkeypatch.setattr(prediction, "BLOCK_CELLS", 10)
    network = random_network(NetworkShape(5, 4, 1, (6, 5)))
    contexts = np.array([[4], [-1], [0], [4], [2], [1]])
    labels = np.array([0, 1, 2, 3, 4, 0])
    expected = network.log_probs(contexts)
    log_prob, tokens, _ = Predictor(network).rank(contexts, labels, count=9)
    np.testing.assert_allclose(log_prob, expected[np.arange(6), labels])
    np.testing.assert_array_equal(tokens, np.argsort(-expected, kind="stable"))


@pytest.mark.parametrize("temperature", [0.01, 0.1, 0.7, 5])
@pytest.mark.parametrize("scale", [0.3, 1, 4])
def test_draws_next_to_a_border_fall_as_in_double_precision(temperature, scale):
    network = random_network(NetworkShape(150, 4, 3, (6, 150)))
    rng = np.random.default_rng(1)
    network.params *= scale
    contexts = rng.integers(150, size=(3000, 3))
    sampling = SamplingConfig("exp", temperature)
    sums = sampling.running_sums(network.log_probs(contexts))
    gaps = rng.choice([-1, 1], 3000) * 10 ** rng.uniform(-12, -1, 3000)
    draws = (sums[np.arange(3000), rng.integers(150, size=3000)] + gaps).clip(
        0, 1 - 2**-32
    )[:, None]
    tokens, _ = Predictor(network).continuation(contexts, draws, sampling)
    np.testing.assert_array_equal(tokens[:, 0], (sums >= draws).argmax(axis=1))


def test_few_steps_of_a_wide_window_need_a_softmax_in_double_precision(monkeypatch):
    network = random_network(NetworkShape(150, 4, 3, (6, 150)))
    rng = np.random.default_rng(1)
    contexts = rng.integers(150, size=(50, 3))
    draws = rng.random((50, 40))
    expected, _ = Predictor(network).continuation(contexts, draws, SamplingConfig())
    monkeypatch.setattr(model, "log_softmax", Mock(wraps=model.log_softmax))
    tokens, _ = Predictor(network).continuation(
        contexts, draws, SamplingConfig(), scored=False
    )
    np.testing.assert_array_equal(tokens, expected)
    assert (
        sum(len(call.args[0]) for call in model.log_softmax.call_args_list)
        < draws.size / 10
    )


def test_a_draw_does_not_weigh_every_token():
    network = random_network(NetworkShape(4000, 4, 3, (6, 4000)))
    rng = np.random.default_rng(1)
    screen = ScreeningSampler(network)
    contexts = rng.integers(4000, size=(60, 3))
    draws = rng.random(60)
    screen.choose(contexts, draws, 0.7)
    tracemalloc.start()
    screen.choose(contexts, draws, 0.7)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.75 * network.logits(contexts).astype(np.float32).nbytes


@pytest.mark.parametrize("width", [1, 63, 64, 65, 128, 150])
@pytest.mark.parametrize("favourite", [0, -1])
def test_draws_fall_as_in_double_precision_in_full_and_short_groups(width, favourite):
    network = random_network(NetworkShape(width, 4, 3, (6, width)))
    rng = np.random.default_rng(1)
    network.layers[-1].bias[favourite] += 6
    contexts = rng.integers(width, size=(2000, 3))
    draws = np.linspace(0, 1 - 2**-32, 2000)[:, None]
    contexts[::3, 1:] = -1
    tokens, _ = Predictor(network).continuation(contexts, draws, SamplingConfig())
    sums = SamplingConfig().running_sums(network.log_probs(contexts))
    np.testing.assert_array_equal(tokens[:, 0], (sums >= draws).argmax(axis=1))


def test_tied_tokens_rank_lowest_first():
    predictor = Predictor(Network(NetworkShape(5, 4, 1, (5,))))
    assert predictor.rank(np.array([[3]]), np.array([0]), count=3)[1].tolist() == [
        [0, 1, 2]
    ]
    assert predictor.continuation(
        np.array([[3]]), np.ones((1, 2)), SamplingConfig("greedy")
    )[0].tolist() == [[0, 0]]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(0, 20)
        ),
        min_size=1,
    )
)
def test_first_reaching_matches_a_scan(cases):
    stretches = [np.cumsum(weights) for weights, _ in cases]
    stops = np.cumsum([len(stretch) for stretch in stretches])
    starts = np.append(0, stops[:-1])
    targets = np.array([target for _, target in cases])
    expected = [
        (stretch >= target).argmax() for stretch, target in zip(stretches, targets)
    ]
    assert (
        searchsorted_segments(np.concatenate(stretches), starts, stops, targets)
        - starts
    ).tolist() == expected


def test_layers_stay_views_of_the_parameters_after_pickling():
    network = pickle.loads(pickle.dumps(random_network(NetworkShape(5, 4, 1, (6, 5)))))
    network.params[:] = 0
    assert not network.layers[1].weights.any()


def test_a_network_too_large_for_a_task_is_refused():
    with pytest.raises(ValueError, match="exceed"):
        NetworkShape(10**7, 32, 1, (128, 10**7))
