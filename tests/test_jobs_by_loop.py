"""Jobs over tables with nulls, repeated rows and repeated keys, against plain loops over their rows.

Verdicts in the loops come from the rules module, which published move counts test.
"""

import collections
import datetime
import decimal
import os
import re
import types
import unicodedata

import pyarrow.parquet as pq
import pytest

from plyscrub import jobs
from plyscrub.functions.notation import TURN_KEYS

MOVE = re.compile(r"(([NBKRQ]?[a-h]?[1-8]?[-x]?[a-h][1-8](=?[nbrqkNBRQK])?|O-O|O-O-O|0-0|0-0-0)[+#]?|--|Z0|0000|@@@@)")
COUNT = re.compile(r"\s*([+-]?[0-9]+)(\.[0-9]+)?\s*", re.ASCII)


def plain(value):
    """Lists as tuples, so that rows can be counted."""
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def same(frame, want):
    """Whether ``frame`` has exactly the rows ``want``, in any order, repeated ones as often."""
    got, want = collections.Counter(plain(tuple(r)) for r in frame.collect()), collections.Counter(plain(tuple(r)) for r in want)
    assert want and not (got - want or want - got), (list((got - want).items())[:3], list((want - got).items())[:3])


def percent(part, whole):
    return float((decimal.Decimal(100 * part) / whole).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP))


def turn(ply):
    return f"{'BW'[ply % 2]}{(ply + 1) // 2}"


def handle(raw):
    return unicodedata.normalize("NFC", (raw or "").strip()).lower() or None


def grouped(rows, key):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


def table_rows(base, name):
    return [types.SimpleNamespace(**r) for r in pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()]


def first_received(messages):
    kept = {}
    for m in sorted(messages, key=lambda m: m.received_at):
        kept.setdefault(m.msg_id, m)
    return kept


def test_broadcasts(spark, base):
    messages = first_received(table_rows(base, "ply_feed"))
    assembled, gaps = [], []
    for game, rows in grouped(messages.values(), lambda m: m.game_id).items():
        slots, ends = {}, [m for m in rows if m.kind == "end"]
        for m in sorted(rows, key=lambda m: (m.received_at, m.msg_id)):
            if m.kind == "move" and m.ply is not None:
                slots.setdefault(m.ply, m.san)
        last = max(slots, default=0)
        moves, missing = [slots.get(p) for p in range(1, last + 1)], [p for p in range(1, last + 1) if p not in slots]
        result = min(ends, key=lambda m: (m.received_at, m.msg_id)).result if ends else None
        assembled.append((game, last, sum(m is not None for m in moves), moves, bool(ends), result))
        if missing:
            gaps.append((game, missing[0], len(missing), last, bool(ends)))
    same(jobs.feed_assemble_games(spark, base), assembled)
    if gaps:
        same(jobs.feed_gap_report(spark, base), gaps)
    same(jobs.feed_invalid_tokens(spark, base), [(m.msg_id, m.game_id, m.ply, m.san, "malformed" if m.san else "missing") for m in messages.values()
                                                 if m.kind == "move" and not MOVE.fullmatch(m.san or "")])


@pytest.mark.parametrize("name, table, key, order, token, job", [
    ("chat", "conversations", "conv_id", ["turn", "role", "text"], "role", jobs.validate_chat_sequences),
    ("funnel", "events", "user_id", ["ts", "event_id", "event_type", "value", "props"], "event_type", jobs.validate_funnel_sequences),
    ("feed", "ply_feed", "game_id", ["sent_at", "msg_id"], "kind", jobs.validate_feed_sequences)])
def test_sequences(spark, base, name, table, key, order, token, job):
    rules = {(r.from_state, r.token): (r.to_state, r.terminal) for r in table_rows(base, "sequence_rules") if r.rule_set == name}
    rows = table_rows(base, table)
    distinct = first_received(rows) if name == "feed" else {tuple(vars(r).values()): r for r in rows if getattr(r, key) is not None}
    want = []
    for k, log in grouped(distinct.values(), lambda r: getattr(r, key)).items():
        log.sort(key=lambda r: [(getattr(r, c) is not None, getattr(r, c)) if getattr(r, c) is not None else (False,) for c in order])
        state, steps, ended, reason = "start", 0, False, None
        for r in log:
            if ended:
                break
            tok = getattr(r, token)
            if (state, tok) not in rules:
                reason = "missing_token" if tok is None else "bad_transition"
                break
            (state, ended), steps = rules[state, tok], steps + 1
        want.append((k, not reason, reason, steps + 1 if reason else None, steps, state))
    columns = [key, "is_valid", "reason", "fail_pos", "steps_applied", "final_state"]
    same(job(spark, base).select(columns), want)
