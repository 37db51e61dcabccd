"""Leave-one-owner-out errors against a loop over all values."""

import math

import numpy as np

from tablelens.operators.leave_out import leave_one_out_errors


def test_errors_equal_a_loop_with_repeated_and_hot_owners(spark):
    random = np.random.default_rng(3)
    rows = [("x", int(random.integers(0, 4)), f"o{random.integers(0, 30)}", float(random.integers(1, 9))) for _ in range(200)]
    rows += [("x", 1, "hot", float(i % 3)) for i in range(150)] + [("x", 9, "alone", 4.0), ("y", 0, "alone", 1.0), ("x", 1, "o1", None), ("x", 1, "o1", math.nan)]
    found = {r.kind: r for r in leave_one_out_errors(spark.createDataFrame(rows, "kind string, cell int, owner string, value double"), "kind", "cell", "owner", "value").collect()}
    known = [r for r in rows if r[0] == "x" and r[3] is not None and r[3] == r[3]]
    near, far = [], []
    for _, cell, owner, value in known:
        others = [v for _, c, o, v in known if o != owner and c == cell]
        if others:
            near.append(value - np.mean(others))
            far.append(value - np.mean([v for _, _, o, v in known if o != owner]))
    want = (len(near), len(known) - len(near), np.sqrt(np.mean(np.square(near))), np.mean(np.abs(near)), np.sqrt(np.mean(np.square(far))), np.mean(np.abs(far)))
    np.testing.assert_allclose([float(x) for x in found["x"][1:]], want, rtol=1e-12)
    assert tuple(found["y"]) == ("y", 0, 1, None, None, None, None)
