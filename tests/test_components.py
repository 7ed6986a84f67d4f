"""Graph components against a plain union-find over the same rows."""

import os

import pytest

from domusight.operators.components import connected_components
from domusight.plans import dedup
from tests.conftest import data_root


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def brute_clusters(rows, node, links):
    uf = UnionFind()
    first = {}
    for r in rows:
        uf.find(r[node])
        for link in links:
            if r[link] is not None:
                if (link, r[link]) in first:
                    uf.union(first[(link, r[link])], r[node])
                else:
                    first[(link, r[link])] = r[node]
    members = {}
    for n in list(uf.parent):
        members.setdefault(uf.find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, tables):
    d = os.path.join(data_root(), tables)
    ads = spark.read.parquet(f"{d}/listing_ads.parquet")
    rows = [r.asDict() for r in ads.select("ad_id", "listing_fingerprint", "url").collect()]
    want = brute_clusters(rows, "ad_id", ["listing_fingerprint", "url"])
    got = {r.ad_id: (r.cluster_id, r.cluster_size) for r in dedup.listing_identity_clusters(ads).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_agency_components_match_union_find(spark, tables):
    d = os.path.join(data_root(), tables)
    ads = spark.read.parquet(f"{d}/listing_ads.parquet")
    rows = [r.asDict() for r in ads.where("agency_name is not null and agency_name <> ''")
            .select("agency_name", "listing_fingerprint").collect()]
    want = brute_clusters(rows, "agency_name", ["listing_fingerprint"])
    got = {r.agency_name: (r.component, r.component_size) for r in dedup.agency_network_components(ads).collect()}
    assert got == want


def test_long_chain_converges(spark):
    n = 300
    nodes = spark.range(n).withColumnRenamed("id", "node")
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, n - 1)], "a long, b long")
    labels = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {0} and len(labels) == n
