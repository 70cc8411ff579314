"""Repair rounds against a plain loop over the stores."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from compare import sf_dir
from evlog.plans.heal import ALL_TARGETS, stale_pairs_per_round
from evlog.sources import read_table

LONG = {"Order": "Core.Order", "Catalog": "Core.Catalog"}


def plain_rounds(spark, data, max_rounds):
    rows = lambda name: read_table(spark, data, name).collect()
    expected = {(s.entity_type, s.entity_id): s.expected_version for s in rows("entity_state")}
    log, events, newest_write = defaultdict(set), defaultdict(set), {}
    for r in rows("change_log"):
        log[LONG.get(r.entity_type, r.entity_type), r.entity_id].add(r.entity_version)
    stores = {(r.target, r.entity_type, r.entity_id): r.stored_version for r in rows("store_versions")}
    for e in rows("domain_events"):
        events[e.entity_type, e.entity_id].add(e.version)
    for r in sorted(rows("entity_records"), key=lambda r: r.written_seq):
        newest_write[r.entity_type, r.entity_id, r.version] = r.order_record is not None or r.catalog_record is not None

    def stale():
        for key, version in expected.items():
            for target in ALL_TARGETS:
                held = stores.get((target, *key))
                if not set(range(1, version + 1)) <= log[key] if target == "LogStore" else held is None or held < version:
                    yield (*key, target)

    out, now = [], set(stale())
    for n in range(1, max_rounds + 1):
        if not now:
            break
        sent = {}
        for kind, entity, target in now:
            versions = events[kind, entity] if target == "LogStore" else set(sorted(events[kind, entity])[-1:])
            sent[kind, entity, target] = arrived = sorted(v for v in versions if target == "VersionTracker" or newest_write.get((kind, entity, v)))
            if target == "LogStore":
                log[kind, entity].update(arrived)
            elif arrived:
                stores[target, kind, entity] = max(arrived[0], stores.get((target, kind, entity)) or arrived[0])
        after = set(stale())
        out += [(n, *pair, pair not in after, tuple(sent[pair])) for pair in now]
        if after == now:
            break
        now = after
    return sorted(out)


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("max_rounds", [1, 10])
def test_rounds_equal_those_of_a_plain_loop(spark, data, max_rounds):
    folder = os.path.join(os.path.dirname(sf_dir()), data)
    got = sorted((r.round, r.entity_type, r.entity_id, r.target, r.healed, tuple(r.resent_versions)) for r in stale_pairs_per_round(spark, folder, max_rounds).collect())
    want = plain_rounds(spark, folder, max_rounds)
    assert got == want and want
