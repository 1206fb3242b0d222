"""Vendor names one typing error apart, against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

from ledgerlens.plans import governance as G


def _one_error(a, b):
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1
                                    and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_pairs_equal_a_comparison_of_all_names(spark):
    # Names made up for this test: short ones over few letters, so that every kind of error occurs.
    rng = random.Random(5)
    rows = [(f"V{rng.randrange(40)}", "".join(rng.choices("abé𝄞 ", k=rng.randrange(7)))) for _ in range(150)]
    rows += [("V1", "Acme  Ltd"), ("V2", " acme ltd"), ("V3", "Acme Ldt"), ("V1", "acme ltds"), (None, "acme lt"), ("V4", None)]
    ids = {}
    for vendor, name in rows:
        if vendor and name and name.strip():
            ids.setdefault(" ".join(name.lower().split()), set()).add(vendor)
    want = {(a, b, len(ids[a]), len(ids[b]), min(ids[a]), min(ids[b]))
            for a, b in itertools.combinations(sorted(ids), 2) if _one_error(a, b) and len(ids[a] | ids[b]) > 1}
    vendors = spark.createDataFrame(rows * 2, "vendor_id string, vendor_name string")
    got = [tuple(r) for r in G.vendor_name_typos(vendors).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert G.vendor_name_typos(vendors.limit(0)).count() == 0
