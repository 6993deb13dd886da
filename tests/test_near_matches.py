"""Contracts that the exact match key misses, against a comparison of all pairs in plain Python."""

from __future__ import annotations

import re
import unicodedata

from tenderflow.operators import linkage
from tenderflow.plans import regional_jobs

FEED = "id string, title string, folder_id string, region string, buyer_name string"
REGIONAL = "row_no long, key string, title string, folder_id string, region string, buyer_name string"


def words(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", (text or "").lower()) if not unicodedata.combining(c))
    return re.findall(r"[^\W_]+", plain)


def expected(feed_rows, regional, at_least=0.5):
    found = {}
    for f in feed_rows:
        fits = []
        for r in regional:
            a, b = set(words(f["title"])), set(words(r["title"]))
            alike = len(a & b) / len(a | b) if a | b else 0.0
            number = "".join(words(f["folder_id"]))
            same = lambda name: words(f[name]) == words(r[name]) or not words(f[name]) or not words(r[name])
            if number and number == "".join(words(r["folder_id"])) and same("region") and same("buyer_name") and alike >= at_least:
                fits.append((-alike, r["row_no"], r["key"]))
        if fits:
            best = min(fits)
            found[f["id"]] = (best[1], best[2], -best[0], len(fits))
    return found


def test_spelling_does_not_matter(spark):
    # made-up contracts
    mine = [("a", "Compra d'ordinadors, Màlaga", "EXP-1/2020", "ES51", "Servei Català"), ("b", "Años de compra", "exp 2", None, "X"),
            ("c", "", "3", "ES51", "X"), ("d", "Obres", " - ", "ES51", "X"), ("e", "Obres", "5", "ES51", "X"), ("f", None, None, None, None)]
    theirs = [(7, "k7", "COMPRA D ORDINADORS MALAGA", "exp1 2020", "es51", "SERVEI CATALA"), (3, "k3", "compra d’ordinadors màlaga", "EXP12020", "", None),
              (4, "k4", "compra d’ordinadors màlaga", "EXP12020", "", None), (5, "k5", "anos de venta", "EXP2", "ES51", " x "),
              (6, "k6", None, "3", "ES51", "X"), (8, "k8", "Obres", "-", "ES51", "X"), (9, "k9", "Obres", "5", "ES52", "X")]
    feed_rows, regional = spark.createDataFrame(mine, FEED), spark.createDataFrame(theirs, REGIONAL)
    want = expected(*([r.asDict() for r in rows.collect()] for rows in (feed_rows, regional)))
    assert want == {"a": (3, "k3", 1.0, 3), "b": (5, "k5", 0.5, 1)}
    assert {r.id: tuple(r)[1:] for r in linkage.near_matches(feed_rows, regional).collect()} == want


def test_unmatched_contracts_are_compared(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sides = {"feed": set(), "regional": set()}
    for r in regional_jobs.unmatched_rows(spark, folder).collect():
        sides[r.side].add(r.id if r.side == "feed" else r.key)
    feed_rows = [r.asDict() for r in regional_jobs.outsider_contracts(spark, folder).collect() if r.id in sides["feed"]]
    regional = [dict(row_no=r.row_no, key=r.key, title=r.objecte_contracte, folder_id=r.codi_expedient, region=r.codi_nuts, buyer_name=r.nom_organ)
                for r in regional_jobs.first_per_key(spark, folder).collect() if r.key in sides["regional"]]
    got = {r.id: tuple(r)[1:] for r in regional_jobs.near_matches(spark, folder, at_least=0.1).collect()}
    assert got == expected(feed_rows, regional, 0.1)
    assert got
