"""Checks on the shared test tables: jobs agree with a plain pandas recomputation from the written ledger."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
import pytest

from bridgework.plans import loading, weekly


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def ledger(spark, folder) -> pd.DataFrame:
    parts = [loading.ledger_from_workbook(spark, folder), loading.ledger_from_table(spark, folder)]
    current = weekly.default_weeks(spark, folder).toPandas()
    frames = []
    for p in parts:
        df = p.toPandas()
        frames.append(df)
    long = pd.concat(frames)
    versions = loading.classify_dataset(spark, folder).toPandas()
    ok = versions[versions.kind != "error"].groupby("dataset_id").version.max().reset_index()
    long = long.merge(ok, on=["dataset_id", "version"])
    return long.merge(current, on="dataset_id")


def test_revenue_bridge_matches_recomputation(spark, folder, ledger):
    got = {r["dataset_id"]: r for r in weekly.revenue_bridge(spark, folder).collect()}
    assert got, "the test tables hold weekly datasets"
    for ds, g in ledger.groupby("dataset_id"):
        p = g[g.week == g.prev_week].set_index("row_id").amount
        c = g[g.week == g.curr_week].set_index("row_id").amount
        lines = pd.DataFrame({"p": p, "c": c}).fillna(Decimal(0))
        new = sum(max(x - y, Decimal(0)) for x, y in zip(lines.c, lines.p))
        red = sum(max(y - x, Decimal(0)) for x, y in zip(lines.c, lines.p))
        r = got[ds]
        assert r["previous_week_total"] == round(sum(lines.p, Decimal(0)), 2)
        assert r["current_week_total"] == round(sum(lines.c, Decimal(0)), 2)
        assert r["new_opportunities"] == round(new, 2)
        assert r["reduction"] == round(red, 2)


def test_merchant_bridge_matches_recomputation(spark, folder, ledger):
    got = {r["dataset_id"]: r for r in weekly.merchant_bridge(spark, folder).collect()}
    for ds, g in ledger.groupby("dataset_id"):
        p = g[g.week == g.prev_week].set_index("row_id")
        c = g[g.week == g.curr_week].set_index("row_id")
        lines = pd.DataFrame({"m": p.merchant, "p": p.amount, "c": c.amount})
        prev = lines[lines.p > 0].m.nunique()
        curr = lines[lines.c > 0].m.nunique()
        new = lines[(lines.c > 0) & (lines.p <= 0)].m.nunique()
        assert (int(got[ds]["previous_week_total"]), int(got[ds]["current_week_total"]), int(got[ds]["new_opportunities"])) == (prev, curr, new)


def test_trend_matches_recomputation(spark, folder, ledger):
    got = {(r["dataset_id"], r["week"]): r["value"] for r in weekly.trend_revenue(spark, folder).collect()}
    expected = ledger.groupby(["dataset_id", "week"]).amount.apply(lambda s: round(sum(s, Decimal(0)), 2))
    for key, value in expected.items():
        assert got[key] == value


def test_bridge_law(spark, folder):
    for r in weekly.revenue_bridge(spark, folder).collect():
        assert abs(r["previous_week_total"] + r["new_opportunities"] - r["reduction"] - r["current_week_total"]) <= Decimal("0.02")
        assert r["subtotal"] == r["previous_week_total"] + r["new_opportunities"] or abs(r["subtotal"] - r["previous_week_total"] - r["new_opportunities"]) <= Decimal("0.01")


def test_csv_fields_match_pandas_reader(spark, data_dir):
    import io

    folder = f"{data_dir}/sf0.01"
    lines = pd.read_parquet(f"{folder}/csv_lines.parquet")
    got = loading.scan_csv(spark, folder).toPandas()
    checked = 0
    for (ds, ver), g in got.groupby(["dataset_id", "version"]):
        text = "\n".join(lines[(lines.dataset_id == ds) & (lines.version == ver)].sort_values("line_no").line)
        df = pd.read_csv(io.StringIO(text), dtype=str)
        assert list(g.sort_values("col_idx").drop_duplicates("col_idx").header) == list(df.columns)
        for j, col in enumerate(df.columns, 1):
            ours = list(g[g.col_idx == j].sort_values("line_no").value)
            theirs = [None if pd.isna(v) else v for v in df[col]]
            assert ours == theirs
        checked += 1
    assert checked > 0


def test_aggregates_match_pandas(spark, data_dir):
    from bridgework.plans.folder import ExportFolder

    folder = f"{data_dir}/sf0.01"
    f = ExportFolder.read(spark, folder)
    lines = f.lines.toPandas()
    meta = {r["dataset_id"]: (list(r["weeks"]), list(r["fields"])) for r in f.current_weekly.collect()}
    def amt(m, w):
        return dict(m).get(w, Decimal(0))

    zero = Decimal(0)

    def bridge_of(g, p_week, c_week):
        p = g.amounts.apply(lambda m: amt(m, p_week))
        c = g.amounts.apply(lambda m: amt(m, c_week))
        new = sum((max(b - a, zero) for a, b in zip(p, c)), zero)
        red = sum((max(a - b, zero) for a, b in zip(p, c)), zero)
        return [round(x, 2) for x in (sum(p, zero), new, sum(p, zero) + new, red, sum(c, zero))]

    totals = ["previous_week_total", "new_opportunities", "subtotal", "reduction", "current_week_total"]
    # facets at the latest week
    got = {(r["dataset_id"], r["field"], r["name"]): (r["merchants"], r["stores"]) for r in weekly.facet_counts(spark, folder).collect()}
    want = {}
    for ds, g in lines.groupby("dataset_id"):
        weeks, fields = meta[ds]
        live = g[g.amounts.apply(lambda m: amt(m, weeks[-1]) != 0)]
        for field in ("team", "segment", "rh", "city", "region", "product"):
            if field not in fields:
                continue
            for name, h in live.groupby(field):
                stores = int(sum(h.store, zero)) if "store" in fields else len(h)
                want[(ds, field, name)] = (h.merchant.nunique(), stores)
    assert got == want
    # team and segment bridges at the default weeks
    got = {(r["dataset_id"], r["field"], r["value"]): [r[c] for c in totals] for r in weekly.tab_bridges(spark, folder).collect()}
    for ds, g in lines.groupby("dataset_id"):
        weeks, fields = meta[ds]
        prev, curr = (weeks[-2] if len(weeks) > 1 else weeks[-1]), weeks[-1]
        for field in ("team", "segment"):
            if field not in fields:
                continue
            for value in g[field].unique():
                sel = g[g[field].str.lower() == value.lower()]
                assert got[(ds, field, value)] == bridge_of(sel, prev, curr), (ds, field, value)
    # period bridges
    for r in weekly.period_bridge(spark, folder).collect():
        g = lines[lines.dataset_id == r["dataset_id"]]
        assert [r[c] for c in totals] == bridge_of(g, r["prev_week"], r["curr_week"]), (r["dataset_id"], r["label"])
    # regional-head breakdown of revenue over all lines
    got = {(r["dataset_id"], r["rh"]): (r["current"], r["merchants"], r["stores"]) for r in weekly.head_breakdown_revenue(spark, folder).collect()}
    for (ds, rh), h in lines.groupby(["dataset_id", "rh"]):
        weeks, fields = meta[ds]
        c = sum(h.amounts.apply(lambda m: amt(m, weeks[-1])), zero)
        stores = int(sum(h.store, zero)) if "store" in fields else len(h)
        assert got[(ds, rh)] == (round(c, 2), h.merchant.nunique(), stores)
    # detail order: current-week amount descending, then row id
    detail = weekly.top_detail(spark, folder).toPandas()
    for ds, g in lines.groupby("dataset_id"):
        weeks, _ = meta[ds]
        prev, curr = (weeks[-2] if len(weeks) > 1 else weeks[-1]), weeks[-1]
        g = g.assign(p=g.amounts.apply(lambda m: amt(m, prev)), c=g.amounts.apply(lambda m: amt(m, curr)))
        moving = g[(g.p != 0) | (g.c != 0)].sort_values(["c", "row_id"], ascending=[False, True], kind="stable").head(500)
        assert list(detail[detail.dataset_id == ds].sort_values("detail_rank").row_id) == list(moving.row_id)
