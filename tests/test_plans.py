"""Plan shapes: one parse per value, no Python in the hot path, no nested loops."""

from cartwright.plans import carts, checkout


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_parses_each_value_once(spark, sf0001):
    plan = _plan(carts.cart_sales_backfill(spark, sf0001))
    assert plan.count("from_json(") == 1


def test_no_python_evaluation(spark, sf0001):
    for df in (carts.backfill_category_report(spark, sf0001), checkout.cart_assemble(spark, sf0001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_weighted_draw_avoids_nested_loops(spark, sf0001):
    plan = _plan(checkout.weighted_product_assign(spark, sf0001))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "HashJoin" in plan


def test_backfill_shuffles_once_by_key(spark, sf0001):
    plan = _plan(carts.cart_sales_backfill(spark, sf0001))
    assert plan.count("hashpartitioning(") == 1


def _window_lines(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Window [" in line]


def test_user_ordering_is_chunked(spark):
    from cartwright.plans.cart_reports import purchase_gaps

    df = spark.createDataFrame([("u", "c1", 0)], "userId STRING, cardId STRING, issuedTimestamp BIGINT")
    windows = _window_lines(_plan(purchase_gaps(df)))
    # The per-cart window is partitioned by user, day and cardId prefix, not by user alone.
    assert any("_prefix" in w and "_day" in w for w in windows)


def test_sample_orders_only_the_cut_bucket(spark):
    from cartwright.operators.sampling import stratified_sample

    df = spark.createDataFrame([("s", "c1")], "stratum STRING, cardId STRING")
    plan = _plan(stratified_sample(df, "stratum", "cardId", 0.5, "1"))
    assert "_cut" in plan and "NestedLoop" not in plan and "Cartesian" not in plan

