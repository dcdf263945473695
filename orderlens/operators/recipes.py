"""Recipe and modifier reports: component names, popular extras, line labels.

Component lists are text of comma separated ids (``'1, 4, 7'`` or
``'1,4,7'``). They are parsed once into arrays with
``orderlens.functions.id_list`` and resolved to names by exploding the ids and
joining ``pizza_toppings``; no per-row Python runs.

Scale notes. A line's label or ingredient list depends only on its
(product id, exclusions text, extras text). Those combinations are far fewer
than lines, so values are built once per distinct combination. Lines without
any modifier, the bulk of all lines and the hottest keys, take their value
from a one-row-per-product table built from the catalog and broadcast; only
lines with modifiers, whose combinations are diverse, are grouped and joined
back on the combination (broadcast by adaptive execution when small,
shuffled otherwise). Catalog tables (names, recipes, components) are broadcast
where Spark finds them small enough.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import id_list, missing_as_empty
from orderlens.operators.orders import delivered_lines
from orderlens.sources.shared import task_count

_COMBO = ["pizza_id", "exc_text", "ext_text"]


def _with_combo(lines: DataFrame) -> DataFrame:
    return lines.withColumn("exc_text", missing_as_empty("exclusions")).withColumn(
        "ext_text", missing_as_empty("extras")
    )


def _combos(lines: DataFrame) -> DataFrame:
    return _with_combo(lines).select(*_COMBO).distinct()


def _positional_ids(c: Column | str) -> Column:
    """Ids by list position; a piece that is not an integer stays as NULL."""
    text = missing_as_empty(c)
    pieces = F.transform(F.split(text, ","), lambda p: F.trim(p))
    ids = F.transform(pieces, lambda p: F.when(p.rlike(r"^-?[0-9]+$"), p.try_cast("bigint")))
    return F.when(text == F.lit(""), F.array().cast("array<bigint>")).otherwise(ids)


def standard_components(recipes: DataFrame, toppings: DataFrame, names: DataFrame) -> DataFrame:
    """Each product name's standard recipe as component names in ascending id order.

    Products sharing a name merge their lists. Unknown ids and products are
    dropped. Columns: pizza_name string, components string.
    """
    ids = recipes.select("pizza_id", F.explode(id_list("toppings")).alias("topping_id"))
    named = ids.join(toppings.select("topping_id", "topping_name"), "topping_id").join(
        names.select("pizza_id", "pizza_name"),
        "pizza_id",
    )
    return named.groupBy("pizza_name").agg(
        F.array_join(
            F.array_sort(F.collect_list(F.struct("topping_id", "topping_name")))["topping_name"],
            ", ",
        ).alias("components")
    )


def _modifier_counts(lines: DataFrame, column: str) -> DataFrame:
    """Occurrences of each listed id in ``column``, all lines included."""
    per_text = lines.groupBy(F.col(column).alias("text")).agg(F.count(F.lit(1)).alias("lines"))
    ids = per_text.select(F.explode(id_list("text")).alias("topping_id"), "lines")
    return ids.groupBy("topping_id").agg(F.sum("lines").alias("times"))


def _top_modifier(lines: DataFrame, toppings: DataFrame, column: str, label: str) -> DataFrame:
    counts = _modifier_counts(lines, column).join(toppings.select("topping_id", "topping_name"), "topping_id")
    return (
        counts.orderBy(F.col("times").desc(), F.col("topping_id").asc())
        .limit(1)
        .select("topping_id", "topping_name", F.col("times").alias(label))
    )


def top_extra(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The component most often added, ties to the smallest id.

    Columns: topping_id bigint, topping_name string, times_added bigint.
    """
    return _top_modifier(lines, toppings, "extras", "times_added")


def top_exclusion(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The component most often removed, ties to the smallest id.

    Columns: topping_id bigint, topping_name string, times_removed bigint.
    """
    return _top_modifier(lines, toppings, "exclusions", "times_removed")


def component_modifier_counts(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """How often each component was added and removed (0 when never).

    Lines are first counted per distinct (exclusions, extras) text pair, so
    the lists are parsed once per pair and both are exploded in one pass.
    Columns: topping_id bigint, topping_name string, times_added bigint,
    times_removed bigint.
    """
    pairs = lines.groupBy("exclusions", "extras").agg(F.count(F.lit(1)).alias("lines"))
    tagged = F.concat(
        F.transform(id_list("extras"), lambda x: F.struct(x.alias("id"), F.lit(True).alias("added"))),
        F.transform(id_list("exclusions"), lambda x: F.struct(x.alias("id"), F.lit(False).alias("added"))),
    )
    ids = pairs.select(F.explode(tagged).alias("item"), "lines")
    counts = ids.groupBy(F.col("item.id").alias("topping_id")).agg(
        F.sum(F.when(F.col("item.added"), F.col("lines"))).alias("times_added"),
        F.sum(F.when(~F.col("item.added"), F.col("lines"))).alias("times_removed"),
    )
    return toppings.select("topping_id", "topping_name").join(counts, "topping_id", "left").select(
        "topping_id",
        "topping_name",
        F.coalesce("times_added", F.lit(0)).cast("bigint").alias("times_added"),
        F.coalesce("times_removed", F.lit(0)).cast("bigint").alias("times_removed"),
    )


def _per_line(
    lines: DataFrame, names: DataFrame, build: Callable[[DataFrame], DataFrame], value: str
) -> DataFrame:
    """Attach a value built once per (product, exclusions, extras) combination to every line.

    ``build`` turns distinct combinations (pizza_id, exc_text, ext_text) into
    the same keys plus ``value``. Lines without modifiers, the bulk of all
    lines, take their value from a table with one row per product, built from
    the catalog and broadcast after a size check, so the commonest
    combinations never go through a shuffle. Lines with modifiers are reduced
    to their distinct combinations, built once each and joined back. These are
    dealt to tasks by the number of lines, as each is exploded into its components.
    """
    keyed = _with_combo(lines).select("order_id", *_COMBO)
    plain = (F.col("exc_text") == F.lit("")) & (F.col("ext_text") == F.lit(""))
    products = names.select("pizza_id").distinct().select(
        "pizza_id", F.lit("").alias("exc_text"), F.lit("").alias("ext_text")
    )
    per_product = build(products).select("pizza_id", value)
    plain_lines = keyed.where(plain).join(per_product, "pizza_id").select("order_id", value)
    modified = keyed.where(~plain)
    per_combo = build(modified.select(*_COMBO).distinct().repartition(task_count(lines), *_COMBO))
    modified_lines = modified.join(per_combo, _COMBO).select("order_id", value)
    return plain_lines.unionByName(modified_lines)


def _sorted_names(items: Column) -> Column:
    """Names of ``array<struct<topping_id, name>>`` in ascending id order, joined by ', '."""
    return F.array_join(F.array_sort(items)["name"], ", ")


def order_line_labels(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """One label per line: ``Name[ - Exclude a, b][ - Extras c, d]``.

    Each list shows its distinct known ids in ascending id order. Both lists
    of a combination are exploded together and named in one grouped pass.
    Columns: order_id bigint, order_item string.
    """

    def build(combos: DataFrame) -> DataFrame:
        named_combos = combos.join(names.select("pizza_id", "pizza_name"), "pizza_id")
        tagged = F.concat(
            F.transform(F.array_distinct(id_list("exc_text")),
                        lambda x: F.struct(F.lit(True).alias("exc"), x.alias("id"))),
            F.transform(F.array_distinct(id_list("ext_text")),
                        lambda x: F.struct(F.lit(False).alias("exc"), x.alias("id"))),
        )
        exploded = named_combos.select(*_COMBO, "pizza_name", F.explode_outer(tagged).alias("item"))
        named = exploded.join(
            toppings.select(F.col("topping_id"), F.col("topping_name").alias("name")),
            F.col("item.id") == F.col("topping_id"), "left",
        )
        known = F.col("name").isNotNull()
        entry = F.struct("topping_id", "name")
        grouped = named.groupBy(*_COMBO, "pizza_name").agg(
            F.collect_list(F.when(known & F.col("item.exc"), entry)).alias("exc"),
            F.collect_list(F.when(known & ~F.col("item.exc"), entry)).alias("ext"),
        )
        return grouped.select(
            *_COMBO,
            F.concat(
                F.col("pizza_name"),
                F.when(F.size("exc") > 0, F.concat(F.lit(" - Exclude "), _sorted_names(F.col("exc"))))
                .otherwise(F.lit("")),
                F.when(F.size("ext") > 0, F.concat(F.lit(" - Extras "), _sorted_names(F.col("ext"))))
                .otherwise(F.lit("")),
            ).alias("order_item"),
        )

    return _per_line(lines, names, build, "order_item")


def _recipe_ids(recipes: DataFrame) -> DataFrame:
    return recipes.select("pizza_id", id_list("toppings").alias("recipe_ids"))


def _modified_recipe() -> Column:
    """``recipe_ids`` without any id in ``exc_ids``, followed by every id in ``ext_ids``."""
    return F.concat(
        F.filter("recipe_ids", lambda x: ~F.array_contains(F.col("exc_ids"), x)), F.col("ext_ids")
    )


def line_components(lines: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per line, the alphabetical ingredient list after exclusions and extras.

    Recipe ids lose every occurrence of each excluded id, then each extra
    occurrence is added; unknown ids are dropped and each name is counted.
    Items read ``nxName`` for a count above 1, sorted by lower-cased then
    binary name: ``'Smoky Trio: 2xBasil, Feta'``.
    Columns: order_id bigint, ingredients string.
    """

    def build(combos: DataFrame) -> DataFrame:
        with_recipe = combos.join(names.select("pizza_id", "pizza_name"), "pizza_id").join(
            _recipe_ids(recipes),
            "pizza_id",
        )
        keys = [*_COMBO, "pizza_name"]
        parsed = with_recipe.select(*keys, "recipe_ids", id_list("exc_text").alias("exc_ids"),
                                    id_list("ext_text").alias("ext_ids"))
        exploded = parsed.select(*keys, F.explode_outer(_modified_recipe()).alias("topping_id"))
        named = exploded.join(toppings.select("topping_id", "topping_name"), "topping_id", "left")
        counted = named.groupBy(*keys, "topping_name").agg(F.count(F.lit(1)).alias("n"))
        item = F.when(
            F.col("n") > 1, F.concat(F.col("n").cast("string"), F.lit("x"), F.col("topping_name"))
        ).otherwise(F.col("topping_name"))
        items = counted.groupBy(*keys).agg(
            F.array_sort(
                F.collect_list(
                    F.when(
                        F.col("topping_name").isNotNull(),
                        F.struct(F.lower("topping_name").alias("k1"), F.col("topping_name").alias("k2"),
                                 item.alias("item")),
                    )
                )
            )["item"].alias("items")
        )
        return items.select(
            *_COMBO,
            F.concat(F.col("pizza_name"), F.lit(": "), F.array_join("items", ", ")).alias("ingredients"),
        )

    return _per_line(lines, names, build, "ingredients")


def line_components_positional(
    lines: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Per line ingredient list where extras mark recipe items by list position.

    This reproduces a common reading of the question in SQL that unnests the
    recipe, exclusions and extras lists side by side: the i-th extra is paired
    with the i-th recipe item, and when that extra's name is the name of any
    recipe item of any ordered product, the i-th recipe item is written
    ``'2x Name'``. Exclusions are never applied, extras are never added, and
    lines whose recipe is empty give no row. Items are sorted in binary order.
    ``line_components`` is the corrected computation.
    Columns: order_id bigint, ingredients string.
    """
    topping_names = toppings.select("topping_id", "topping_name")
    positional = recipes.select("pizza_id", _positional_ids("toppings").alias("recipe_ids"))
    # Names of every recipe item of every ordered product: at most one row per component.
    ordered = lines.select("pizza_id").distinct()
    recipe_names = (
        ordered.join(names.select("pizza_id"), "pizza_id")
        .join(positional, "pizza_id")
        .select(F.explode("recipe_ids").alias("topping_id"))
        .join(topping_names, "topping_id")
        .select(F.col("topping_name").alias("recipe_name"))
        .distinct()
    )
    extra_names = topping_names.select(
        F.col("topping_id").alias("extra_id"), F.col("topping_name").alias("extra_name")
    )

    def build(combos: DataFrame) -> DataFrame:
        with_recipe = combos.join(names.select("pizza_id", "pizza_name"), "pizza_id").join(positional, "pizza_id")
        slots = with_recipe.select(
            *_COMBO,
            "pizza_name",
            F.posexplode("recipe_ids").alias("pos", "topping_id"),
            _positional_ids("ext_text").alias("ext_ids"),
        ).withColumn("extra_id", F.get(F.col("ext_ids"), F.col("pos")))
        with_names = slots.join(topping_names, "topping_id")
        with_extra = with_names.join(extra_names, "extra_id", "left")
        flagged = with_extra.join(
            recipe_names, F.col("extra_name") == F.col("recipe_name"), "left"
        )
        item = F.when(
            F.col("recipe_name").isNotNull(), F.concat(F.lit("2x "), F.col("topping_name"))
        ).otherwise(F.col("topping_name"))
        return flagged.groupBy(*_COMBO, "pizza_name").agg(
            F.array_join(F.array_sort(F.collect_list(item)), ", ").alias("items")
        ).select(*_COMBO, F.concat(F.col("pizza_name"), F.lit(": "), F.col("items")).alias("ingredients"))

    return _per_line(lines, names, build, "ingredients")


def delivered_component_usage(
    lines: DataFrame, runner_orders: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Total quantity of each component used in delivered lines, most used first.

    Per delivered line with a recipe: recipe ids minus every occurrence of
    each excluded id, plus each extra occurrence.
    Columns: topping_id bigint, topping_name string, times_used bigint.
    """
    delivered = delivered_lines(lines.select("order_id", "pizza_id", "exclusions", "extras"), runner_orders)
    per_combo = _with_combo(delivered).groupBy(*_COMBO).agg(F.count(F.lit(1)).alias("lines"))
    with_recipe = per_combo.join(_recipe_ids(recipes), "pizza_id").select(
        "recipe_ids", id_list("exc_text").alias("exc_ids"), id_list("ext_text").alias("ext_ids"), "lines"
    )
    exploded = with_recipe.select(F.explode(_modified_recipe()).alias("topping_id"), "lines")
    used = exploded.groupBy("topping_id").agg(F.sum("lines").alias("times_used"))
    named = used.join(toppings.select("topping_id", "topping_name"), "topping_id")
    return named.select("topping_id", "topping_name", "times_used").orderBy(
        F.col("times_used").desc(), F.col("topping_id").asc()
    )
