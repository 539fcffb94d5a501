"""Training-curve and sweep jobs against sequential Python and numpy."""

from collections import defaultdict

import numpy as np
import pytest

from tables import data_dir
from tokenmill.plans import sweeps
from tokenmill.sources.tables import read_table


def test_isoflop_and_power_laws_match_numpy(spark):
    base = data_dir("sf0.1")
    runs = defaultdict(list)
    for r in sweeps.sweep_ingest(spark, base).collect():
        runs[(r.label, r.flops_budget)].append(r)
    got = {(r.label, r.flops_budget): r for r in sweeps.isoflop_fit(spark, base).collect()}
    assert set(got) == {k for k, v in runs.items() if len(v) >= 3}
    for k, rows in runs.items():
        if len(rows) < 3:
            continue
        x = np.log10([r.n_params for r in rows])
        y = np.array([r.val_bpb for r in rows])
        a, b, c = np.polyfit(x, y, 2)
        g = got[k]
        assert (g.a, g.b, g.c) == pytest.approx((a, b, c), rel=1e-6)
        if a > 0:
            xs = -b / (2 * a)
            order = np.argsort(x)
            ld = np.interp(xs, x[order], np.log10([rows[i].tokens for i in order]))
            assert g.n_opt == pytest.approx(10 ** xs, rel=1e-6)
            assert g.d_opt == pytest.approx(10 ** ld, rel=1e-6)
            assert not g.fallback
    laws = {r.label: r for r in sweeps.powerlaw_fit(spark, base).collect()}
    for label, law in laws.items():
        pts = [g for (lab, _), g in got.items() if lab == label]
        lc = np.log10([p.flops_budget for p in pts])
        ns, ni = np.polyfit(lc, np.log10([p.n_opt for p in pts]), 1)
        assert (law.n_slope, law.n_intercept) == pytest.approx((ns, ni), rel=1e-6)


def test_fallback_takes_best_run_when_curve_opens_down(spark):
    # Made-up sweep rows: the loss is concave in size, so no minimum exists.
    rows = [("s", 1e18, d, n, 1000 * n, bpb, 0.0) for d, n, bpb in
            [(4, 10 ** 7, 1.0), (6, 10 ** 8, 1.2), (8, 10 ** 9, 1.05), (10, 10 ** 10, 0.5)]]
    df = spark.createDataFrame(rows, "label string, flops_budget double, depth int, n_params long, "
                                     "tokens long, val_bpb double, core_score double")
    r = sweeps.fit_isoflops(df).first()
    assert r.fallback and r.best_bpb == 0.5 and r.n_opt == 1e10
