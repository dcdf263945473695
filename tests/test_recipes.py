"""Recipe and modifier reports: names, labels, positional and corrected ingredient lists."""

from __future__ import annotations

from helpers import as_dict, rows

from orderlens.operators import recipes as R


def test_standard_components(kitchen):
    got = as_dict(R.standard_components(kitchen["pizza_recipes"], kitchen["pizza_toppings"],
                                        kitchen["pizza_names"]), "pizza_name", "components")
    assert got == {
        "Meatlovers": "Bacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami",
        "Vegetarian": "Cheese, Mushrooms, Onions, Peppers, Tomatoes, Tomato Sauce",
    }


def test_top_modifiers(kitchen):
    co, pt = kitchen["customer_orders"], kitchen["pizza_toppings"]
    assert rows(R.top_extra(co, pt)) == [(1, "Bacon", 4)]
    assert rows(R.top_exclusion(co, pt)) == [(4, "Cheese", 4)]
    counts = {r.topping_id: (r.times_added, r.times_removed) for r in R.component_modifier_counts(co, pt).collect()}
    assert counts[1] == (4, 0) and counts[4] == (1, 4) and counts[3] == (0, 0) and len(counts) == 12


def test_order_line_labels(kitchen):
    k = kitchen
    labels = rows(R.order_line_labels(k["customer_orders"], k["pizza_names"], k["pizza_toppings"]))
    assert (9, "Meatlovers - Exclude Cheese - Extras Bacon, Chicken") in labels
    assert (10, "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extras Bacon, Cheese") in labels
    assert labels.count((4, "Meatlovers - Exclude Cheese")) == 2
    assert len(labels) == 14


def test_labels_drop_unknown_and_repeated_ids(spark, kitchen):
    # Made-up line with a repeated extra, an unknown id and a non-integer piece.
    line = spark.createDataFrame([(1, 1, 1, "99", "5, 5, x, 1", None)],
                                 "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, "
                                 "extras string, order_time timestamp_ntz")
    got = rows(R.order_line_labels(line, kitchen["pizza_names"], kitchen["pizza_toppings"]))
    assert got == [(1, "Meatlovers - Extras Bacon, Chicken")]


def test_line_components_both_ways(kitchen):
    k = kitchen
    args = (k["customer_orders"], k["pizza_names"], k["pizza_recipes"], k["pizza_toppings"])
    asked = rows(R.line_components(*args))
    positional = rows(R.line_components_positional(*args))
    assert len(asked) == len(positional) == 14
    assert (9, "Meatlovers: 2xBacon, BBQ Sauce, Beef, 2xChicken, Mushrooms, Pepperoni, Salami") in asked
    assert (10, "Meatlovers: 2xBacon, Beef, 2xCheese, Chicken, Pepperoni, Salami") in asked
    assert (7, "Vegetarian: Bacon, Cheese, Mushrooms, Onions, Peppers, Tomato Sauce, Tomatoes") in asked
    assert (9, "Meatlovers: 2x BBQ Sauce, 2x Bacon, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami") in positional
    assert (7, "Vegetarian: 2x Cheese, Mushrooms, Onions, Peppers, Tomato Sauce, Tomatoes") in positional


def test_delivered_component_usage(kitchen):
    k = kitchen
    got = R.delivered_component_usage(k["customer_orders"], k["runner_orders"], k["pizza_recipes"],
                                      k["pizza_toppings"]).collect()
    used = {r.topping_id: r.times_used for r in got}
    assert used[1] == 12 and used[4] == 10 and used[6] == 11
    assert [r.times_used for r in got] == sorted(used.values(), reverse=True)
