"""The stored summary after each version, against a plain rebuild, with a replay and a stop half-way."""

from decimal import Decimal

import pytest

from tessera.plans import ledger, ledger_sql
from tessera.streaming import bucketed, summaries
from tests.conftest import data_root
from tests.oracle import assert_same

NAMES = dict(key="id", groups=["country", "category"], amount="amount")

# Made up for this test: (id, country, category, amount, is_delete) of each version.
VERSIONS = {
    1: [(1, "FR", "a", "5.00", False), (2, "FR", "a", "9.50", False), (3, None, "b", None, False), (4, "UK", "b", "1.00", False)],
    2: [(2, "FR", "a", "9.50", True), (9, "XX", "z", "1.00", True)],
    3: [(1, "UK", "b", "5.00", False), (3, None, "b", "-2.00", False)],
    4: [(1, "UK", "b", "5.00", True), (4, "UK", "b", None, False), (5, "FR", "a", "0.00", False), (5, "FR", "a", "0.00", False)],
}


def rebuilt(upto):
    state, last = {}, {}
    for version in range(1, upto + 1):
        for key, country, category, amount, gone in VERSIONS[version]:
            if key in state:
                last[state[key][:2]] = version
            state.pop(key, None)
            if not gone:
                last[country, category] = version
                state[key] = (country, category, amount and Decimal(amount))
    groups = {}
    for country, category, amount in state.values():
        groups.setdefault((country, category), []).append(amount)
    known = {g: [a for a in amounts if a is not None] for g, amounts in groups.items()}
    return {(*g, len(groups[g]), sum(a) if a else None, max(a, default=None), last[g]) for g, a in known.items()}


def test_equals_a_rebuild_after_each_version(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/summary"

    def take_in(version):
        rows = [(k, a, b, n and Decimal(n), gone) for k, a, b, n, gone in VERSIONS[version]]
        changes = spark.createDataFrame(rows, "id long, country string, category string, amount decimal(10,2), is_delete boolean")
        return summaries.apply_version(changes, version, path, buckets=2, **NAMES)

    def stored():
        return {tuple(r) for r in summaries.read_summary(spark, path, NAMES["groups"], NAMES["amount"]).collect()}

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    for version in VERSIONS:
        if version == 3:
            with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
                m.setattr(bucketed, "_publish", stop)
                take_in(version)
            assert stored() == rebuilt(2)
        assert take_in(version)
        assert stored() == rebuilt(version)
    assert not take_in(2) and not take_in(4)
    assert stored() == rebuilt(4)


def test_ledger_summary_matches_sql(spark):
    root = data_root("odd")
    assert_same(ledger.ledger_summary_view(spark, root), root, ledger_sql.LEDGER_SUMMARY_VIEW)
