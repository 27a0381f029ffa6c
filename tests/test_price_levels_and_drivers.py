"""Price indexes, shifts of level, the price model, hazard ratios, rank correlations and similar names."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_analytics.operators.hazards import hazard_ratios
from listing_analytics.operators.name_matching import similar_names
from listing_analytics.operators.rank_correlation import rank_correlations
from listing_analytics.plans import price_levels, quality
from listing_analytics.sources.tables import ListingTables, load_tables
from tests.conftest import location
from tests.helpers import build_tables, flat, listing, padded_flats
from tests.test_plans import plan_text


def with_prices(tables: ListingTables, price) -> ListingTables:
    changed = tables.advertisement.withColumn("last_price", price)
    return ListingTables(changed, tables.flats, tables.city, tables.settlement_type)


def monthly_tables(spark, prices: dict[str, float]):
    """One core-city listing per month at the given prices; larger unlisted flats lift the outlier limits."""
    listings = [listing(i, f"{month}-05", price=price * 50) for i, (month, price) in enumerate(prices.items())]
    return build_tables(spark, listings, [flat(i) for i in range(len(listings))] + padded_flats(1000, 40, total_area=500, rooms=9, balcony=9))


def test_planted_price_breaks_are_found(spark):
    months = [f"{year}-{month:02}" for year in (2015, 2016) for month in range(1, 13)]
    prices = {month: (100 if i < 7 else 150 if i < 20 else 120) * (1.01 if i % 2 else 1) for i, month in enumerate(months)}
    rows = price_levels.price_change_points(monthly_tables(spark, prices)).orderBy("first_month").collect()
    assert [(str(r.first_month)[:7], str(r.last_month)[:7], r.month_count) for r in rows] == [
        ("2015-01", "2015-07", 7), ("2015-08", "2016-08", 13), ("2016-09", "2016-12", 4)
    ]
    assert rows[0].change_pct is None and rows[1].change_pct == pytest.approx(50, abs=1) and rows[2].change_pct == pytest.approx(-20, abs=1)
    assert rows[0].price_level == pytest.approx(math.exp(np.mean([math.log(100), math.log(101)] * 3 + [math.log(100)]) ))


def test_runs_have_the_smallest_cost_of_all_divisions():
    rng = random.Random(1)
    for size in range(1, 10):
        for strength in (0, 0.5, 3):
            y = np.array([rng.choice([0.0, 0.1, 1.0, 1.1]) for _ in range(size)])
            noise = np.mean(np.diff(y) ** 2) / 2 if size > 1 else 0.0
            divisions = []
            for breaks in itertools.chain.from_iterable(itertools.combinations(range(1, size), k) for k in range(size)):
                starts = [0, *breaks]
                runs = [y[a:b] for a, b in zip(starts, [*breaks, size])]
                divisions.append((sum(((run - run.mean()) ** 2).sum() for run in runs) + strength * noise * len(runs), len(runs), starts))
            best = min(cost for cost, _, _ in divisions)
            expected = min((runs, starts) for cost, runs, starts in divisions if cost <= best + 1e-12)[1]
            assert price_levels.steady_runs(y, strength) == expected


def test_the_index_ignores_the_mix_and_the_unit_of_prices(spark):
    dear = [i % 10 < i // 5 for i in range(40)]  # more and more of each month's ten listings
    flats = [flat(i, rooms=1 if dear[i] else 2) for i in range(40)] + padded_flats(1000, 40, total_area=500, rooms=9, balcony=9)
    constant = [listing(i, f"2016-{1 + i // 10:02}-01", price=50 * (300 if dear[i] else 100)) for i in range(40)]
    rows = price_levels.mix_adjusted_price_index(build_tables(spark, constant, flats)).collect()
    assert len(rows) > 3 and all(r.price_index == pytest.approx(100) for r in rows)
    assert len({r.median_price_per_sqm for r in rows}) > 1
    tables = load_tables(spark, location("odd"))
    index = lambda t: {r.month_start: r.price_index for r in price_levels.mix_adjusted_price_index(t).collect()}
    assert index(with_prices(tables, F.col("last_price") * 4)) == pytest.approx(index(tables))


def test_the_price_model_never_sees_later_prices(spark):
    tables = load_tables(spark, location("sf0.001"))
    later = F.col("first_day_exposition") >= "2018-01-01"
    changed = with_prices(tables, F.when(later, F.col("last_price") * (1 + F.col("id") % 5)).otherwise(F.col("last_price")))
    predictions = lambda t: {r.id: r.predicted_price_per_sqm for r in price_levels.unit_price_model(t).collect()}
    first = predictions(tables)
    assert first and first == pytest.approx(predictions(changed))
    assert all(math.isfinite(value) and value > 0 for value in first.values())
    nothing = price_levels.unit_price_model(tables, test_from="2010-01-01")
    assert nothing.where("predicted_price_per_sqm IS NOT NULL").isEmpty() and not nothing.isEmpty()


def test_the_price_model_beats_the_median(spark):
    tables = load_tables(spark, location("sf0.01"))
    rows = price_levels.unit_price_model(tables).toPandas()
    earlier = price_levels._priced_rows(tables).where("first_day_exposition < '2018-01-01'").select("price_per_sqm").toPandas()
    error = lambda estimate: (estimate / rows["price_per_sqm"] - 1).abs().median()
    assert error(rows["predicted_price_per_sqm"]) < 0.9 * error(earlier["price_per_sqm"].median())


def survival_rows(size: int, ratio: float, seed: int = 3):
    """Made-up waiting times in whole days: ``a`` multiplies the hazard by ``ratio``, ``b`` has no effect; a fifth is censored."""
    rng = np.random.default_rng(seed)
    a, b = rng.integers(0, 2, size), rng.normal(size=size)
    days = np.ceil(rng.exponential(60, size) / ratio**a)
    return [("x", float(t), bool(e), float(i), float(j)) for t, e, i, j in zip(days, rng.random(size) < 0.8, a, b)]


def test_hazard_ratios_are_recovered_and_maximise_the_likelihood(spark):
    rows = survival_rows(4000, 2.0)
    found = hazard_ratios(spark.createDataFrame(rows, "g string, t double, e boolean, a double, b double"), "t", "e", ["a", "b"], "g")
    found = {r.factor: r for r in found.collect()}
    assert found["a"].hazard_ratio == pytest.approx(2, rel=0.1) and found["b"].hazard_ratio == pytest.approx(1, abs=0.06)
    t, e = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    x = np.array([r[3:] for r in rows])

    def likelihood(beta):
        risk = np.exp(x @ beta)
        return sum((x[i] @ beta) - math.log(risk[t >= t[i]].sum()) for i in np.flatnonzero(e))

    best, step = np.log([found[c].hazard_ratio for c in "ab"]), 1e-3
    highest = likelihood(best)
    for i, c in enumerate("ab"):
        move = np.eye(2)[i] * step
        up, down = likelihood(best + move), likelihood(best - move)
        assert abs(up - down) / (2 * step) < 1e-2
        assert (2 * highest - up - down) / step**2 > 0
        # With nearly unrelated factors the error is close to that of each factor alone.
        assert found[c].std_error == pytest.approx(((2 * highest - up - down) / step**2) ** -0.5, rel=0.05)


def test_groups_without_a_finite_maximum_have_no_ratio(spark):
    constant = [("constant", t, e, 1.0, b) for _, t, e, _, b in survival_rows(50, 1)]
    decided = [("decided", 1.0 if i % 2 else 5.0, True, float(i % 2), float(i % 7)) for i in range(40)]
    waiting = [("waiting", t, False, a, b) for _, t, _, a, b in survival_rows(50, 1)]
    df = spark.createDataFrame(constant + decided + waiting + survival_rows(200, 1), "g string, t double, e boolean, a double, b double")
    rows = hazard_ratios(df, "t", "e", ["a", "b"], "g").collect()
    assert len(rows) == 8 and {r.g for r in rows if r.hazard_ratio is not None and r.std_error is not None} == {"x"}


def test_rank_correlation_shares_ranks_of_equal_values(spark):
    rng = random.Random(5)
    rows = [("a", float(rng.randint(0, 30)), float(rng.randint(0, 5))) for _ in range(500)] + [("b", 1.0, 2.0), ("b", None, 3.0), ("c", 1.0, 2.0), ("c", 1.0, 3.0)]
    found = rank_correlations(spark.createDataFrame(rows, "g string, x double, y double"), ["x"], "y", ["g"])
    found = {r.g: (r.row_count, r.rank_correlation) for r in found.collect()}

    def ranks(values):
        return np.array([sum(v < w for v in values) + (sum(v == w for v in values) + 1) / 2 for w in values])

    x, y = zip(*[r[1:] for r in rows if r[0] == "a"])
    assert found["a"] == (500, pytest.approx(np.corrcoef(ranks(x), ranks(y))[0, 1]))
    assert found["b"] == (1, None) and found["c"] == (2, None)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2])
def test_similar_names_equal_a_comparison_of_all_pairs(spark, most):
    rng = random.Random(most)
    names = {"".join(rng.choice("абё") for _ in range(rng.randint(0, 6))) for _ in range(150)} | {"Гатчина", "Гатчино", "Гатчин"}
    found = similar_names(spark.createDataFrame([(n,) for n in [*names, None, "аб"]], "name string"), most)
    assert "NestedLoop" not in plan_text(found) and "Cartesian" not in plan_text(found)
    rows = found.collect()
    expected = {frozenset(p): edits(*p) for p in itertools.combinations(names | {"аб"}, 2) if edits(*p) <= most}
    assert len(rows) == len(expected) and {frozenset((r.shorter, r.longer)): r.edits for r in rows} == expected


def test_the_settlement_with_fewer_flats_is_the_typo(spark):
    cities = [("A", "Тосно"), ("B", " тосна"), ("C", "ТОСНО"), ("D", None), ("E", "Мга")]
    tables = build_tables(spark, [], [flat(1, "A"), flat(2, "A"), flat(3, "B")], cities)
    rows = {(r.city_id, r.similar_city_id): (r.city, r.flat_count, r.similar_flat_count, r.edits) for r in quality.settlement_name_typos(tables).collect()}
    assert rows == {("B", "A"): (" тосна", 1, 2, 1), ("C", "B"): ("ТОСНО", 0, 1, 1)}
