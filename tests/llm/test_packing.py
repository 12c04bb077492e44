"""Plans for small histograms of lengths against bounds and known optima."""

import random
from collections import Counter

import numpy as np
import pytest

from logweave.llm import packing


def sequences(histogram, capacity=2048):
    """The number of sequences of a plan that places every piece once."""
    plan = packing.plan_sequences(histogram, capacity)
    placed = Counter()
    for filling, copies in plan:
        assert sum(filling) <= capacity and copies > 0
        for length in filling:
            placed[length] += copies
    assert placed == Counter({length: n for length, n in histogram.items() if n})
    return sum(copies for _, copies in plan)


def test_fillings_that_best_fit_misses():
    assert sequences({1040: 1000, 550: 1000, 528: 1000, 470: 2000}) == 1500
    assert sequences({1040: 1000, 550: 1000, 528: 1000, 470: 2000, 2048: 7}) == 1507


def test_plans_come_close_to_the_bound_of_the_program():
    draw = random.Random(2)
    for _ in range(30):
        histogram = {draw.randrange(200, 1500): draw.randrange(1, 3000) for _ in range(draw.randrange(1, 6))}
        left = np.zeros(2049, dtype=np.int64)
        for length, n in histogram.items():
            left[length] = n
        # Any prices at which no filling is worth more than 1 bound the number of sequences.
        bound = 0.0
        for prices in (np.arange(2049.0), *(left / (1 + left) * np.random.default_rng(i).random(2049) for i in range(3))):
            prices = np.where(left > 0, prices, 0)
            bound = max(bound, left @ prices / packing.best_fillings(prices)[0][-1])
        lengths, fillings, uses, values = packing.solve_program(left)
        assert ((uses @ fillings) >= left[lengths] * 0.999).all() and values.max() <= 1 + 1e-9
        assert bound <= sequences(histogram) + 1e-6 <= 1.01 * uses.sum() + 5


@pytest.mark.parametrize("lengths", [[3, 5, 7], [1, 2, 3, 4, 5, 6, 7, 8, 9, 30]])
def test_best_fillings_equal_a_plain_knapsack(lengths):
    draw = np.random.default_rng(4)
    prices = np.zeros(41)
    prices[lengths] = draw.random(len(lengths))
    value, last = packing.best_fillings(prices)
    best = [0.0] * 41
    for room in range(1, 41):
        best[room] = max([best[room - 1], *(best[room - n] + prices[n] for n in lengths if n <= room)])
        total, left = 0.0, room
        while last[left]:
            total += prices[last[left]]
            left -= last[left]
        assert value[room] == pytest.approx(best[room]) and total == pytest.approx(best[room])
