"""Properties of the chain rule over random histories."""

import datetime as dt
import random

from hypothesis import given, settings, strategies as st

from restorekit.operators import chain, entries
from tests.conftest import BASE_TIME, history_rows, log_frame

TOKENS = ["F", "D", "L", "Fc", "Lc", "U", "X", "F!", "L?", "D~"]
histories = st.lists(st.sampled_from(TOKENS), min_size=1, max_size=8).map(" ".join)


def _chain(spark, rows, include_copy_only=True):
    classified = entries.classify_backups(entries.completed_backups(log_frame(spark, rows)), include_copy_only)
    return sorted((r.server_name, r.database_key, r.step, r.id, r.backup_type)
                  for r in chain.restore_chain(classified).collect())


def _brute_force(history, include_copy_only=True):
    """The chain rule written directly over the history, in plain Python."""
    typed = []
    for i, token in enumerate(history.split(), start=1):
        code = token.rstrip("!?~")
        if token != code or code == "X":
            continue
        kind = {"F": "Full", "D": "Diff", "L": "Log", "U": None}.get(code)
        if code in ("Fc", "Lc"):
            kind = ("Full" if code == "Fc" else "Log") if include_copy_only else None
        typed.append((i, kind))
    fulls = [i for i, k in typed if k == "Full"]
    if not fulls:
        return []
    f = max(fulls)
    m = max(i for i, k in typed if k in ("Full", "Diff"))
    return [i for i, _ in typed if i == f or i >= m]


@settings(max_examples=15, deadline=None)
@given(histories, st.booleans())
def test_chain_matches_brute_force(spark, history, copy_only):
    got = _chain(spark, history_rows(history), copy_only)
    assert [r[3] for r in got] == _brute_force(history, copy_only)
    kinds = [r[4] for r in got]
    if got:
        assert kinds[0] == "Full" and kinds.count("Full") == 1
        assert kinds.count("Diff") <= 1 and ("Diff" not in kinds or kinds.index("Diff") == 1)
        assert [r[2] for r in got] == list(range(1, len(got) + 1))


@settings(max_examples=8, deadline=None)
@given(histories, histories, st.randoms())
def test_input_order_and_other_servers_change_nothing(spark, history, other, rnd):
    rows = history_rows(history)
    shuffled = rows + history_rows(other, server="srv1")
    rnd.shuffle(shuffled)
    got = [r for r in _chain(spark, shuffled) if r[0] == "srv0"]
    assert got == _chain(spark, rows)


@settings(max_examples=8, deadline=None)
@given(histories, st.integers(min_value=0, max_value=8), st.randoms())
def test_state_fold_law(spark, history, cut, rnd):
    rows = history_rows(history)
    rnd.shuffle(rows)
    first, second = rows[:cut], rows[cut:]

    def as_set(df):
        return sorted(tuple(r) for r in df.select("server_name", "id").collect())

    def classified(part):
        done = entries.completed_backups(log_frame(spark, part))
        return entries.with_database_key(entries.classify_backups(done)).drop("backup_type_order")

    whole = chain.chain_state(classified(rows))
    folded = chain.chain_state(chain.chain_state(classified(first)).unionByName(classified(second)))
    assert as_set(folded) == as_set(whole)
    from_state = sorted((r.id, r.step) for r in chain.restore_chain(folded).collect())
    direct = sorted((r.id, r.step) for r in chain.restore_chain(classified(rows)).collect())
    assert from_state == direct


def test_random_fleet_against_brute_force(spark):
    rnd = random.Random(7)
    rows, expected = [], {}
    for db in range(12):
        history = " ".join(rnd.choice(TOKENS) for _ in range(rnd.randint(1, 15)))
        name = f"db{db}"
        rows += history_rows(history, database=name, first_id=db * 100 + 1)
        expected[name] = [db * 100 + i for i in _brute_force(history)]
    got = {}
    for r in _chain(spark, rows):
        got.setdefault(r[1], []).append(r[3])
    assert got == {k: v for k, v in expected.items() if v}


def test_chains_at_random_moments_against_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for number in range(8):
        history = " ".join(rnd.choice(["F", "D", "L", "L", "U"]) for _ in range(12))
        # Ids far apart lie in several blocks; end times need not follow the ids.
        found = [list(r) for r in history_rows(history, f"db{number}", server=f"srv{number % 2}", first_id=100 * number + 1)]
        for row in found:
            row[1] = row[1] * 400_000
            row[14] = BASE_TIME + dt.timedelta(hours=rnd.randrange(60))
        rows += map(tuple, found)
    moments = {(f"srv{rnd.randrange(3)}", BASE_TIME + dt.timedelta(hours=rnd.randrange(-2, 65))) for _ in range(25)}
    classified = entries.classify_backups(entries.completed_backups(log_frame(spark, rows))).cache()
    known = [(r.server_name, r.database_name, r.id, r.backup_type, r.end_time) for r in classified.collect()]
    expected = set()
    for server, moment in moments:
        for name in {k[1] for k in known if k[0] == server}:
            seen = sorted((i, kind) for s, n, i, kind, end in known if s == server and n == name and end <= moment)
            fulls = [i for i, kind in seen if kind == "Full"]
            if fulls:
                bound = max(i for i, kind in seen if kind in ("Full", "Diff"))
                chosen = [i for i, _ in seen if i == fulls[-1] or i >= bound]
                expected |= {(server, moment, name, step, i) for step, i in enumerate(chosen, 1)}
    snapshots = spark.createDataFrame([*moments, *list(moments)[:3], ("srv0", None)], "server_name string, as_of timestamp_ntz")
    got = chain.restore_chain_as_of(classified, snapshots)
    rows = [(r.server_name, r.as_of, r.database_key, r.step, r.id) for r in got.collect()]
    assert len(rows) == len(expected) > 50 and set(rows) == expected
