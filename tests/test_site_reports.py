"""Reports without a SQL form against brute force: templates, networks, and changes of a site's traffic."""

import collections
import datetime as dt
import ipaddress
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.operators.backlog import backlog_over_time
from accesslens.operators.networks import heavy_networks
from accesslens.operators.templates import address_templates, page_templates
from accesslens.plans import over_tables

T0 = dt.datetime(2026, 3, 2, 0, 0)


def templates_by_hand(addresses, limit):
    """One site's addresses, each with its template."""
    out = {}

    def walk(some, template):
        branches = collections.defaultdict(list)
        for address, rest in some:
            if rest:
                branches[rest[0][0] if rest[0][0] in "/?&=" else ""].append((address, rest))
            else:
                out[address] = template
        for mark, rows in branches.items():
            star = len({rest[0] for _, rest in rows}) > limit
            groups = collections.defaultdict(list)
            for address, rest in rows:
                groups[mark + "*" if star else rest[0]].append((address, rest[1:]))
            for piece, below in groups.items():
                walk(below, template + piece)

    walk([(a, re.findall(r"[/?&=][^/?&=]*|^[^/?&=]+", a)) for a in addresses], "")
    return out


@pytest.mark.parametrize("limit", [0, 2, 20])
def test_templates(spark, test_data_dir, limit):
    stored = over_tables.access_archive(spark, f"{test_data_dir}/odd").select("domain", "request_uri")
    # Made-up addresses: without a mark, empty, and marks side by side.
    odd = [("A.example", x) for x in ("", "x", "y", "z", "x/1", "x/2", "x/3", "//", "/?=&", "/a?q=1&r=2", "/a?q=2&r=2", "/a?q=3", None)]
    odd += [(None, "/a"), ("", "/a"), ("a.EXAMPLE", "x")]
    rows = stored.union(spark.createDataFrame(odd, stored.schema))
    by_site = collections.defaultdict(collections.Counter)
    for r in rows.filter("request_uri IS NOT NULL").select(F.lower("domain").alias("site"), "request_uri").collect():
        by_site[r.site][r.request_uri] += 1
    want = {}
    for site, counts in by_site.items():
        for address, template in templates_by_hand(counts, limit).items():
            want[site, address] = (template, counts[address])
    found = address_templates(rows, limit).collect()
    assert len(found) == len(want) and {(r.site, r.request_uri): (r.template, r.requests) for r in found} == want
    total = page_templates(rows, limit).agg(F.sum("requests"), F.sum("addresses")).first()
    assert tuple(total) == (sum(n for _, n in want.values()), len(want))


def networks_by_hand(counts, percent):
    out = []
    for hour, clients in counts.items():
        total, own = sum(clients.values()), collections.Counter(clients)
        for level in range(4):
            up, all_ = collections.Counter(), collections.Counter()
            for address, n in own.items():
                bits = ((32, 24, 16, 8), (128, 64, 48, 32))[address.version == 6][level]
                up[ipaddress.ip_network((address, bits), strict=False)] += n
            for address, n in clients.items():
                bits = ((32, 24, 16, 8), (128, 64, 48, 32))[address.version == 6][level]
                all_[ipaddress.ip_network((address, bits), strict=False)] += n
            heavy = {x for x, n in up.items() if n * 100 >= total * percent and n}
            out += [(hour, str(x), all_[x], up[x]) for x in heavy]
            own = {a: 0 if any(a in x for x in heavy if x.version == a.version) else n for a, n in own.items()}
    return sorted(out)


def test_heavy_networks(spark):
    rng = random.Random(4)
    rows, counts = [], collections.defaultdict(collections.Counter)
    for _ in range(1500):
        at = T0 + dt.timedelta(minutes=rng.randrange(120))
        kind = rng.randrange(6)
        text = f"10.{rng.randrange(2)}.{rng.randrange(3)}.{rng.randrange(9)}" if kind < 4 else f"2001:DB8:{rng.randrange(2)}::{rng.randrange(4):04x}"
        rows.append((f" {text}" if kind == 0 else text, at, kind + 1))
        counts[at.replace(minute=0)][ipaddress.ip_address(text)] += kind + 1
    # Made-up texts that are no addresses.
    rows += [(x, T0, 10_000) for x in ("-", "unknown", "10.0.0.01", "10.0.0", "fe80::1%eth0", "", "1.2.3.256")]
    df = spark.createDataFrame(rows, "remote_ip string, start timestamp, count long")
    for percent in (2, 7):
        got = heavy_networks(df, percent).collect()
        assert sorted((r.hour, r.network, r.requests, r.own) for r in got) == networks_by_hand(counts, percent)


def cost(counts, cuts, penalty):
    total = 0
    for a, b in itertools.pairwise([*cuts, len(counts)]):
        n = sum(counts[a:b])
        total += penalty - (n * math.log(n / (b - a)) if n else 0)
    return total


def test_backlog_with_append_times_out_of_order(spark):
    rng = random.Random(2)
    stamp = lambda: T0 + dt.timedelta(seconds=rng.randrange(3000))
    messages = [(p, 65_500 + k, stamp()) for p in range(2) for k in range(150)]
    commits = [(g, p, 65_490 + rng.randrange(170), stamp()) for g in "ab" for p in range(3) for _ in range(12)]
    found = backlog_over_time(
        spark.createDataFrame(commits, "group_id string, kafka_partition int, committed_offset long, committed_at timestamp"),
        spark.createDataFrame(messages, "kafka_partition int, kafka_offset long, kafka_ts timestamp"),
    ).collect()
    want = set()
    for g, p in {(g, p) for g, p, *_ in commits}:
        own = sorted((t, o) for a, b, o, t in commits if (a, b) == (g, p))
        minutes = {t.replace(second=0) for t, _ in own} | {t.replace(second=0) for q, _, t in messages if q == p}
        for minute in (m for m in minutes if m >= own[0][0].replace(second=0)):
            end = minute + dt.timedelta(minutes=1)
            position = max((t, o) for t, o in own if t < end)[1]
            behind = [t for q, o, t in messages if q == p and t < end and o >= position]
            want.add((g, p, minute, position, len(behind), min(behind, default=None)))
    assert len(found) == len(want) and {tuple(r) for r in found} == want
