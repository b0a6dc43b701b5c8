"""Test per-task memory usage when shortlisting candidate businesses."""

import tracemalloc

import numpy as np
import pyarrow as pa

from patronlens.operators.prediction import recommend


def test_peak_memory_is_bounded_when_scoring_full_batch_for_all_cells(
    frame, monkeypatch
):
    rng = np.random.default_rng(0)
    n_cells = recommend.MAX_CELLS
    n_businesses = 10_000
    lower_bounds = rng.uniform(-1, 1, (n_cells, 2))
    cells = pa.table(
        {
            "cell": np.arange(n_cells),
            "low": lower_bounds.tolist(),
            "high": (lower_bounds + 0.01).tolist(),
        }
    )
    ids = list(map(str, range(n_businesses)))
    factors = rng.normal(size=(n_businesses, 2)).tolist()
    batch = pa.record_batch({"business_id": ids, "business_factors": factors})
    businesses = frame(
        [("b", [1.0, 0.0])], "business_id string, business_factors array<double>"
    )
    captured_funcs = []
    map_in_arrow = type(businesses).mapInArrow
    monkeypatch.setattr(
        type(businesses),
        "mapInArrow",
        lambda df, func, schema: captured_funcs.append(func)
        or map_in_arrow(df, func, schema),
    )
    recommend._build_cell_shortlists(businesses, cells, 2, 30)
    tracemalloc.start()
    try:
        n_candidates = sum(map(len, captured_funcs[0](iter([batch] * 2))))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_candidates >= 30 * n_cells
    assert peak_bytes < 30e6
