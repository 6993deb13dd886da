"""Nesting, flattening and appending tables with differing shapes and types."""

from __future__ import annotations

from decimal import Decimal

from tenderflow.operators import shape


def test_nest_then_flatten_is_identity(spark):
    df = spark.createDataFrame(
        [("k1", "a", "b", "c", "d"), ("k2", None, "x", None, "y")],
        "key string, `A/B` string, `A/B/C` string, `A/D` string, E string")
    nested = shape.nest_columns(df, ["A/B", "A/B/C", "A/D", "E"], ["key"])
    assert nested.schema["A"].dataType["B"].dataType.fieldNames() == ["_VALUE", "C"]
    flat = shape.flatten_columns(nested, sep="/", keep=["key"])
    assert sorted(flat.columns) == sorted(df.columns)
    assert sorted(map(tuple, flat.select(*df.columns).collect())) == sorted(map(tuple, df.collect()))


def test_stack_tables_fills_missing_nested_fields(spark):
    a = spark.createDataFrame([("1", ("x",))], "id string, s struct<p:string>")
    b = spark.createDataFrame([("2", ("y", "z"), 5)], "id string, s struct<p:string,q:string>, n int")
    out = {r.id: r for r in shape.stack_tables([a, b]).collect()}
    assert out["1"].s.q is None and out["1"].n is None
    assert out["2"].s.q == "z"


def test_union_harmonized_casts_conflicting_types(spark):
    a = spark.createDataFrame([("1", 1200.0, Decimal("3.50"))], "w string, amount double, d decimal(18,2)")
    b = spark.createDataFrame([(["2", None], "12 días", "x")], "w array<string>, amount string, d string")
    out = shape.union_harmonized([a, b])
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types == {"w": "array<string>", "amount": "string", "d": "string"}
    rows = sorted(out.collect(), key=lambda r: r.w[0])
    assert rows[0].w == ["1"] and rows[0].amount == "1200.0" and rows[0].d == "3.50"
    assert rows[1].w == ["2", None]


def test_fill_blanks_and_counts(spark):
    from tenderflow.operators import linkage
    pairs = [("codi_expedient", "folder"), ("nom_organ", "buyer"), ("identificacio_adjudicatari", "winner")]
    rows = spark.createDataFrame(
        [("1", None, "B", None, "F1", "Other", ["W1", None]),
         ("2", "", None, "x", "F2", None, [None]),
         ("3", "kept", "", None, None, "N3", None)],
        "id string, folder string, buyer string, winner string, codi_expedient string, nom_organ string, "
        "winner_ids array<string>")
    filled = {r.id: r for r in linkage.fill_blanks(rows, pairs).collect()}
    assert (filled["1"].folder, filled["1"].buyer, filled["1"].winner) == ("F1", "B", "W1")
    assert (filled["2"].folder, filled["2"].buyer, filled["2"].winner) == ("F2", None, "x")
    assert (filled["3"].folder, filled["3"].buyer, filled["3"].winner) == ("kept", "N3", None)
    assert sorted(filled["1"].filled) == ["folder", "winner"]
    counts = {r.column: r.filled_rows for r in linkage.fill_counts(linkage.fill_blanks(rows, pairs)).collect()}
    assert counts == {"folder": 2, "winner": 1, "buyer": 1}


def test_nest_then_flatten_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    names = st.sampled_from(["a", "b", "c", "ID"])
    paths = st.lists(st.lists(names, min_size=1, max_size=3).map("/".join), min_size=1, max_size=6, unique=True)

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(paths)
    def check(ps):
        cols = ", ".join(f"`{p}` string" for p in ps)
        df = spark.createDataFrame([tuple(f"{p}-{i}" for p in ps) for i in range(2)], cols)
        flat = shape.flatten_columns(shape.nest_columns(df, ps, []), sep="/")
        assert sorted(flat.columns) == sorted(ps)
        assert sorted(map(tuple, flat.select(*[f"`{p}`" for p in ps]).collect())) == sorted(map(tuple, df.collect()))

    check()
