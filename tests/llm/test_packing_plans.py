"""Packing plans against plain best-fit decreasing and the optimum, on made-up piece lengths."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from ridelake.llm.packing import best_fit_decreasing, plan_patterns, reduce_instance


def plain_best_fit(sizes: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for size in sorted(sizes, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= size]
        if not fitting:
            rooms.append(capacity)
            fitting = [len(rooms) - 1]
        rooms[min(fitting, key=rooms.__getitem__)] -= size
    return len(rooms)


def optimum(sizes: list[int], capacity: int) -> int:
    sizes, best = sorted(sizes, reverse=True), len(sizes)

    def place(i: int, rooms: tuple) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= sizes[i]}:
            k = rooms.index(room)
            place(i + 1, rooms[:k] + (room - sizes[i],) + rooms[k + 1 :])
        place(i + 1, (*rooms, capacity - sizes[i]))

    place(0, ())
    return best


def sequences(plan: list[tuple[Counter, int]]) -> int:
    return sum(times for _, times in plan)


def test_plans_are_no_worse_than_best_fit_and_the_reduction_keeps_the_optimum():
    made = random.Random(1)
    for _ in range(1500):
        capacity = made.choice([10, 20, 37])
        sizes = [made.randint(1, capacity) if made.random() < 0.5 else made.randint(capacity // 4, capacity // 2 + 2) for _ in range(made.randint(1, 9))]
        left = np.bincount(sizes, minlength=capacity + 1)
        plan = plan_patterns(Counter(sizes), capacity)
        assert sum((Counter({s: n * times for s, n in p.items()}) for p, times in plan), Counter()) == Counter(sizes)
        assert all(sum(p.elements()) <= capacity for p, _ in plan)
        assert sequences(best_fit_decreasing(left, capacity)) == plain_best_fit(sizes, capacity) >= sequences(plan)
        rest = left.copy()
        fixed = reduce_instance(rest, capacity)
        assert sequences(fixed) + optimum(np.repeat(np.arange(capacity + 1), rest).tolist(), capacity) == optimum(sizes, capacity)
