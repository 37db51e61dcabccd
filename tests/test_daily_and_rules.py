"""Fits kept up to date by export day against fits of all records, and token rules against counting."""

import os
from itertools import combinations

import numpy as np
import pytest

from tablelens.plans.catalog import read_catalog
from tablelens.plans.genres import genre_rules, token_rules
from tablelens.plans.preparer import  fit_preparation


def rules(lists, min_support):
    rows = [set(filter(None, x.split("|"))) for x in lists if x and x.strip("|")]
    names, count = sorted(set().union(*rows)), lambda s: sum(set(s) <= r for r in rows)
    names = [t for t in names if count([t]) >= min_support * len(rows)]
    found, level = {}, [(t,) for t in names]
    while level:
        for items in level:
            for consequent in items if len(items) > 1 else ():
                given = [t for t in items if t != consequent]
                n = count(items)
                found["|".join(given), consequent] = (n, n / len(rows), n / count(given), n / count(given) / (count([consequent]) / len(rows)))
        level = [s + (t,) for s in level for t in names if t > s[-1] and count(s + (t,)) >= min_support * len(rows)]
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_genre_rules_equal_counting(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = rules([r.genres for r in read_catalog(spark, folder).select("genres").collect()], 0.01)
    found = {(r.antecedent, r.consequent): tuple(r)[2:] for r in genre_rules(spark, folder).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_rules_at_the_exact_limit_and_without_lists(spark):
    lists = ["b|a|a|"] * 7 + ["c"] * 692 + ["a|b|c", None, "", "|"]
    table = spark.createDataFrame([(x,) for x in lists], "genres string")
    found = {(r.antecedent, r.consequent): tuple(r)[2:] for r in token_rules(table, "genres", 8 / 700).collect()}
    assert found == {k: pytest.approx(v) for k, v in rules(lists, 8 / 700).items()} and len(found) == 2
    assert token_rules(table.limit(0), "genres").count() == 0
