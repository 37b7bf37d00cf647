"""Recorder runs day after day against a plain loop over all messages."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assembly_model import gate
from marketlake.plans import feed
from marketlake.plans.streams import recorder_daily_runs_job
from marketlake.streaming import recorders as R


def expected(messages):
    """(route, symbol, date) -> messages, ticks, last id and open fields, message by message."""
    out, states, ids = {}, {}, {}
    for m in sorted(messages, key=lambda m: m.seq):
        key = (m.route, m.symbol)
        state = states.setdefault(key, set())
        state |= set(m.fields)
        row = out.setdefault((*key, (m.recv_ts + dt.timedelta(hours=5, minutes=30)).date()), [0, 0, 0, 0])
        row[0] += 1
        if gate(m.route, state, m.update_kind):
            ids[key] = ids.get(key, 0) + 1
            row[1] += 1
            state.clear()
        row[2:] = ids.get(key, 0), len(state)
    return out


@pytest.mark.parametrize("late", [False, True])
def test_runs_go_on_from_the_last_one(spark, data_root, monkeypatch, late):
    """In order, no run reads older messages; with rows landing late, the outcome is the same."""
    source, landing, out = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="daily-")
    shutil.copy(f"{source}/master_files.parquet", landing)
    os.makedirs(f"{landing}/feed_messages.parquet")
    table = pq.read_table(f"{source}/feed_messages.parquet")
    if not late:
        table = table.sort_by("seq")
        monkeypatch.setattr(R, "late_messages", lambda *_: pytest.fail("a run in order read older messages"))
    step = -(-len(table) // 2)
    for part in range(2):
        # each run repeats some rows of the one before
        pq.write_table(pa.concat_tables([table.slice(part * step, step), table.slice(max(part * step - 20, 0), 20 if part else 0)]), f"{landing}/feed_messages.parquet/{part}.parquet")
        got = recorder_daily_runs_job(spark, landing, out)
    want = expected(feed.delivered(spark, source, with_fields=True).collect())
    assert {(r.route, r.symbol, r.trade_date): [r.n_messages, r.n_ticks, r.last_id, r.open_keys] for r in got.collect()} == want
