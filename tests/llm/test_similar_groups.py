"""Which sets of shingles are brought together to be compared; all sets are made up."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm.set_join import class_keys, sets_that_meet


@pytest.mark.parametrize("percent", [80, 85])
def test_a_common_phrase_alone_brings_no_sets_together(percent):
    rng = np.random.default_rng(3)
    phrase = rng.integers(0, 2**63, 4).astype(np.uint64)
    sets = [np.unique(np.append(phrase, rng.integers(0, 2**63, 250).astype(np.uint64))) for _ in range(2000)]
    owner, keys = class_keys(sets, percent)
    _, place, holders = np.unique(keys, return_inverse=True, return_counts=True)
    assert len(np.unique(owner[holders[place] > 1])) < 20


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("size", [1, 4, 20, 45, 60, 100, 250, 700])
def test_sets_that_are_just_similar_share_a_class(percent, size):
    rng = np.random.default_rng(4)
    for _ in range(100):
        union = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        apart = size * (100 - percent) // 100
        own = rng.permutation(size)[:apart]
        one, other = np.delete(union, own[: apart // 2]), np.delete(union, own[apart // 2 :])
        owner, keys = class_keys([one, other], percent)
        assert np.intersect1d(keys[owner == 0], keys[owner == 1]).size


def test_keys_are_dealt_to_small_tasks_before_they_are_grouped(spark):
    rows = [(k, [-k - 1, k // 3, 10**6]) for k in range(90)] + [(90, [-91]), (91, []), (92, None)]
    sets = spark.createDataFrame(rows, "first long, keys array<long>")
    met = sets_that_meet(sets, most=50)
    plan = met._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.split("\n") if "Exchange" in line]
    assert shuffles and all("REPARTITION_BY_NUM" in line for line in shuffles)
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]
    assert set(map(tuple, met.collect())) == {(k, k // 3 * 3) for k in range(90)} | {(k, 0) for k in range(90)}
