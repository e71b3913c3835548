import os

import numpy as np
import pandas as pd
import pytest

from mulewatch import jobs
from mulewatch.plans import nightly
from mulewatch.sources.tables import SCHEMAS

TABLES = [[f"{name}{landing}" for landing in ("", "_landing_2", "_landing_3")]
          for name in ("transactions", "transactions_additional")]


def _read(paths):
    return pd.concat([pd.read_parquet(p) for p in paths], ignore_index=True)


def _counting(transactions, side):
    """The rows that count, by the rules told in plain pandas."""
    time = transactions.transaction_timestamp.fillna("").str.replace("T", " ", n=1).str[:19]
    transactions = transactions.assign(ts=pd.to_datetime(time, format="%Y-%m-%d %H:%M:%S", errors="coerce"))
    good = (transactions.ts.notna() & transactions.txn_type.isin(["C", "D"]) & transactions.amount.notna()
            & transactions.account_id.str.fullmatch(r"ACCT_\d{10}"))
    last = transactions[good].drop_duplicates("transaction_id", keep="last")
    return last.merge(side.drop_duplicates("transaction_id", keep="last"), on="transaction_id", how="left")


def _features(rows):
    epoch = rows.ts.astype("datetime64[s]").astype("int64")
    rows = rows.assign(t=epoch, credit=rows.amount.where(rows.txn_type == "C", 0.0),
                       debit=rows.amount.abs().where(rows.txn_type == "D", 0.0)).sort_values("t")
    by = rows.groupby("account_id")
    return pd.DataFrame({
        "txn_count": by.size(), "total_credit_amt": by.credit.sum(), "total_debit_amt": by.debit.sum(),
        "n_unique_cp": by.counterparty_id.nunique(), "first_ts": by.t.min(), "last_ts": by.t.max(),
        "dormancy_gap_days": by.t.apply(lambda t: t.diff().max() / 86400 if len(t) > 1 else 0.0),
        "bal_max": by.balance_after_transaction.max()})


def _expected(before, after):
    both = before.merge(after, on="transaction_id", how="outer", suffixes=("", "_new"), indicator=True)
    same = both._merge == "both"
    for c in before.columns:
        if c not in ("transaction_id", "ts"):
            old, new = both[c], both[f"{c}_new"]
            same &= (old == new) | (old.isna() & new.isna())
    changed = both[~same]
    touched = sorted(set(changed.account_id.dropna()) | set(changed.account_id_new.dropna()))
    out = _features(after).reindex(touched)
    out["txn_count"] = out.txn_count.fillna(0)
    out["change"] = ["removed" if n == 0 else "updated" if a in set(before.account_id) else "new"
                     for a, n in out.txn_count.items()]
    return out


def _same(got, want):
    got = got.toPandas().set_index("account_id").sort_index()
    assert list(got.index) == sorted(want.index)
    for c in want.columns:
        a, b = got[c], want.sort_index()[c]
        if c == "change":
            assert list(a) == list(b)
        else:
            np.testing.assert_allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-6, err_msg=c)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_comparison_of_whole_histories(spark, data_root, folder):
    files = [[os.path.join(data_root, folder, f"{t}.parquet") for t in names] for names in TABLES]
    before, after = (_counting(*(_read(f[:n]) for f in files)) for n in (1, 3))
    want = _expected(before, after)
    assert set(want.change) >= {"new", "updated"}
    for _ in range(2):  # the second run finds nothing new
        _same(jobs.nightly_refresh(spark, os.path.join(data_root, folder)), want)


def _row(i, account, time="2025-01-01 00:00:00", amount=5.0, kind="C", other="CP_1"):
    return i, account, time, "5411", "UPC", amount, kind, other


def _write(spark, path, rows, table="transactions"):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(path)
    return path


def test_one_night_at_a_time_equals_recomputation(spark, tmp_path):
    a, b, c, d = (f"ACCT_{i:010}" for i in range(4))
    nights = [
        [_row("1", a), _row("2", a, "2025-03-01 00:00:00"), _row("3", b), _row("4", c, kind="x")],
        [_row("3", a), _row("1", a), _row("4", c)],                   # 3 moves: b is left without rows
        [_row("2", a, "bad"), _row("5", d), _row("5", d, amount=7.0)],  # a bad correction replaces nothing
        [_row("3", b), _row("1", a)],                                 # 3 moves back
    ]
    side = [_write(spark, f"{tmp_path}/side-{i}", [("2", None, None, None, None, x, None, None, None)],
                   "transactions_additional") for i, x in enumerate((10.0, None, 30.0))]
    files, state, want = [], str(tmp_path / "state"), [{a: "new", b: "new"}, {a: "updated", b: "removed", c: "new"},
                                                       {a: "updated", d: "new"}, {a: "updated", b: "new"}]
    for i, rows in enumerate(nights):
        files.append(_write(spark, f"{tmp_path}/night-{i}", rows))
        (tmp_path / "state").mkdir(exist_ok=True)
        (tmp_path / "state" / f"run-{i:05}-stopped").mkdir()           # an earlier try without manifest
        got = nightly.take_in(spark, state, files, side[:i + 1])
        assert {r.account_id: r.change for r in got.collect()} == want[i]
        runs = sorted(os.listdir(state))
        assert nightly.take_in(spark, state, files, side[:i + 1]).count() == len(want[i])
        assert sorted(os.listdir(state)) == runs
        at_once = str(tmp_path / f"whole-{i}")
        nightly.take_in(spark, at_once, files, side[:i + 1])
        tables = [sorted(map(tuple, nightly.feature_table(spark, s).collect())) for s in (state, at_once)]
        assert tables[0] == tables[1]
    assert {r.account_id: r.bal_max for r in nightly.feature_table(spark, state).collect()} == {a: 30.0, b: None, c: None, d: None}
    assert nightly.Runs(spark, state).current("quarantine", "transaction_id").count() == 2


def test_first_run_takes_all_rows_without_looking_up_accounts(spark, sf0001, tmp_path, monkeypatch):
    plans, features = [], nightly.history_features
    monkeypatch.setattr(nightly, "history_features", lambda rows, side: plans.append(
        rows._jdf.queryExecution().optimizedPlan().toString()) or features(rows, side))
    files = [[os.path.join(sf0001, f"{name}.parquet") for name in names[:2]] for names in TABLES]
    nightly.take_in(spark, str(tmp_path / "state"), *(f[:1] for f in files))
    nightly.take_in(spark, str(tmp_path / "state"), *files)
    assert "Join" not in plans[0] and "Join" in plans[1]
