"""Products ordered together, on small baskets made up for the test."""

from itertools import combinations

from tillroll.operators.baskets import product_pairs


def test_pairs_match_brute_force(spark):
    baskets = {
        "1": ["A", "B", "C", "B"], "2": ["A", "B"], "3": ["A", ""], "4": ["C"], "5": ["B", "C", "D", "A"], "6": ["", "A", None],
    }
    rows = [(no, code, "order") for no, codes in baskets.items() for code in codes]
    rows += [("7", "A", "cancel"), ("7", "B", "cancel"), (None, "A", "order"), (None, "B", "order")]
    got = product_pairs(spark.createDataFrame(rows, "invoice_no string, stock_code string, event_type string"), 2)

    sets = [{c for c in codes if c is not None} for codes in baskets.values()]
    held = lambda *codes: sum(set(codes) <= s for s in sets)
    want = {
        (a, b): (held(a, b), round(held(a, b) * len(sets) / (held(a) * held(b)), 9))
        for a, b in combinations(sorted(set().union(*sets)), 2) if held(a, b) >= 2
    }
    assert {(r.stock_code_a, r.stock_code_b): (r.invoice_cnt, round(r.lift, 9)) for r in got.collect()} == want
    assert ("", "A") in want and len(want) == 4


def test_pairs_are_counted_without_their_codes(spark):
    """Long codes would otherwise be shuffled with every pair of every task."""
    rows = [(no, code, "order") for no in "12" for code in ("B", "A")]
    got = product_pairs(spark.createDataFrame(rows, "invoice_no string, stock_code string, event_type string"), 2)
    counts = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "AS invoice_cnt" in line]
    assert len(counts) == 1 and "stock_code" not in counts[0]
    assert [tuple(r) for r in got.collect()] == [("A", "B", 2, 1.0)]
