"""Business rules that define stored columns, and the load-time repairs.

Each operator keeps one output row per input row (repeated rows included)
and is a projection or a filter, so it fuses into the scan's whole-stage
code with no shuffle, except ``assign_surrogate_keys`` which needs a sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions.dates import date_from_key, is_month_end, is_month_start, is_weekday
from ledgerline.functions.numeric import round_money
from ledgerline.operators.ordering import global_row_number
from ledgerline.sources.schemas import DEFAULTS, FACT_IDS, FACT_ORDER, loaded_schema


def calendar_filter(df: DataFrame, date_col: str = "datekey", kind: str = "month_end") -> DataFrame:
    """Keep rows whose integer date key is a month end, a month start or a weekday."""
    d = date_from_key(date_col)
    tests = {"month_end": is_month_end, "month_start": is_month_start, "weekday": is_weekday}
    if kind not in tests:
        raise ValueError(f"unknown calendar filter {kind!r}; expected one of {sorted(tests)}")
    return df.where(tests[kind](d))


def sales_line_measures(
    lines: DataFrame,
    discount_rate: Column | None = None,
    cost_rate: Column | None = None,
) -> DataFrame:
    """Invoice-line discount, net sales, cost of goods and gross margin.

    discount = price x qty x discount rate; net = price x qty - discount;
    cogs = net x cost rate; margin = net - cogs. Exact decimal arithmetic,
    each step rounded half away from zero to 2 places. The rates default to
    stand-ins built from the keys: discount (customer mod 21) / 100 and cost
    0.50 + 0.01 x (product mod 31).
    """
    if discount_rate is None:
        discount_rate = (F.col("customerkey") % 21).cast("decimal(4,0)") / F.lit(Decimal(100))
    if cost_rate is None:
        cost_rate = F.lit(Decimal("0.50")) + F.lit(Decimal("0.01")) * (F.col("productkey") % 31).cast("decimal(4,0)")
    gross = (F.col("listprice") * F.col("quantity")).cast("decimal(30,6)")
    out = lines.select(
        "datekey",
        "invoicenumber",
        "invoicelineno",
        "customerkey",
        "productkey",
        "quantity",
        "listprice",
        discount_rate.cast("decimal(4,2)").alias("discount_rate"),
        cost_rate.cast("decimal(4,2)").alias("cost_rate"),
        gross.alias("_gross"),
    )
    out = out.withColumn("discountamount", round_money(F.col("_gross") * F.col("discount_rate")))
    out = out.withColumn("netsales", round_money(F.col("_gross") - F.col("discountamount")))
    out = out.withColumn("cogs", round_money(F.col("netsales") * F.col("cost_rate")))
    out = out.withColumn("grossmargin", (F.col("netsales") - F.col("cogs")).cast("decimal(18,2)"))
    return out.drop("_gross")


def order_service_flags(orders: DataFrame, in_full_threshold: float | str | Decimal = "0.98") -> DataFrame:
    """Cancelled quantity and on-time / in-full flags of each order line.

    cancelled = max(0, ordered - shipped); on time = ship date <= promised
    date; in full = shipped >= threshold x ordered, compared exactly in
    decimal. Unknown inputs give NULL, never a guessed value.
    """
    threshold = F.lit(Decimal(str(in_full_threshold)))
    ordered, shipped = F.col("orderedqty"), F.col("shippedqty")
    known = ordered.isNotNull() & shipped.isNotNull()
    return orders.select(
        "ordernumber",
        "orderlineno",
        "orderdatekey",
        "orderedqty",
        "shippedqty",
        "promiseddeliverydate",
        "actualshipdate",
        F.when(known, F.greatest(F.lit(Decimal("0.00")), ordered - shipped))
        .cast("decimal(18,2)")
        .alias("cancelled_qty"),
        (F.col("actualshipdate") <= F.col("promiseddeliverydate")).alias("is_on_time"),
        (shipped >= threshold * ordered).alias("is_in_full"),
    )


def inventory_roll_forward(
    inventory: DataFrame,
    unit_cost: Column | None = None,
    provision_rate: Column | None = None,
) -> DataFrame:
    """Closing stock, stock value and provision of each snapshot.

    closing = max(0, opening + inbound - outbound); value = closing x unit
    cost; provision = value x rate, both rounded to 2 places. NULL inputs give
    NULL. Closing stock does not carry to the next period. The cost and rate
    default to stand-ins built from the keys.
    """
    if unit_cost is None:
        unit_cost = F.lit(Decimal("1.00")) + F.lit(Decimal("0.50")) * (F.col("productkey") % 40).cast("decimal(4,0)")
    if provision_rate is None:
        provision_rate = F.lit(Decimal("0.01")) * (F.col("warehousekey") % 11).cast("decimal(4,0)")
    o, i, x = F.col("openingqty"), F.col("inboundqty"), F.col("outboundqty")
    closing = F.when(
        o.isNotNull() & i.isNotNull() & x.isNotNull(),
        F.greatest(F.lit(Decimal("0.00")), o + i - x),
    ).cast("decimal(18,2)")
    out = inventory.select("datekey", "productkey", "warehousekey", closing.alias("closing_qty"),
                           unit_cost.alias("_cost"), provision_rate.alias("_rate"))
    out = out.withColumn("inventory_value", round_money(F.col("closing_qty") * F.col("_cost")))
    out = out.withColumn("provision_amount", round_money(F.col("inventory_value") * F.col("_rate")))
    return out.drop("_cost", "_rate")


def coerce_nullable_key(c: Column | str) -> Column:
    """Text key exported as ``12.0`` back to an integer key.

    After trimming, a number with a zero fraction becomes that integer;
    NULL, empty or non-numeric text becomes NULL; a number with a non-zero
    fraction raises an error, failing the job.
    """
    c = F.col(c) if isinstance(c, str) else c
    num = F.trim(c).try_cast("decimal(38,10)")
    return (
        F.when(num.isNull(), F.lit(None).cast("bigint"))
        # The text is tested too, as the number is rounded to ten places.
        .when((num != F.floor(num)) | F.trim(c).rlike(r"^[+-]?[0-9]*\.[0-9]*[1-9][0-9]*$"), F.raise_error(F.concat(F.lit("key has a fraction: "), c)).cast("bigint"))
        .otherwise(num.cast("bigint"))
    )


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """A drop table in its declared types, see ``conformed_columns``."""
    return df.select(*conformed_columns(df, table))


def conformed_columns(df: DataFrame, table: str) -> list[Column]:
    """The columns of a drop table cast to their declared types.

    Decimal columns are rounded half away from zero to their declared scale;
    a value too large for its type fails the job. Columns the drop omits
    take their declared default (currency EUR, isactive true) or NULL;
    explicit NULLs stay NULL. The fact id is left to ``assign_surrogate_keys``.
    """
    present = set(df.columns)
    id_col = FACT_IDS.get(table)
    cols = []
    for field in loaded_schema(table).fields:
        if field.name == id_col:
            if field.name in present:
                cols.append(F.col(field.name).cast("bigint"))
            continue
        if field.name not in present:
            default = DEFAULTS.get(field.name)
            cols.append(F.lit(default).cast(field.dataType).alias(field.name))
            continue
        src = F.col(field.name)
        if field.name == "regionkey" and dict(df.dtypes)[field.name] == "string":
            cols.append(coerce_nullable_key(src).alias(field.name))
        elif isinstance(field.dataType, DecimalType):
            cols.append(F.round(src, field.dataType.scale).cast(field.dataType).alias(field.name))
        else:
            cols.append(src.cast(field.dataType).alias(field.name))
    return cols


def row_order(df: DataFrame, id_col: str, order_by: Sequence[str]) -> list[Column]:
    """The order in which rows get their ids: by ``order_by``, then every other column in table order, NULLs last."""
    rest = [c for c in df.columns if c not in order_by and c != id_col]
    return [F.col(c).asc_nulls_last() for c in (*order_by, *rest)]


def assign_surrogate_keys(df: DataFrame, id_col: str, order_by: Sequence[str], start: int = 1) -> DataFrame:
    """Number rows 1..n by ``order_by`` then every other column in table order, NULLs last.

    The numbering is reproducible: the same rows always get the same ids,
    and rows equal in every column get consecutive ids. The id comes first.
    """
    numbered = global_row_number(df.drop(id_col), row_order(df, id_col, order_by), id_col, start)
    return numbered.select(id_col, *[c for c in df.columns if c != id_col])


def load_fact(df: DataFrame, table: str) -> DataFrame:
    """Conform a fact drop to its declared types and give it surrogate ids."""
    return assign_surrogate_keys(conform_schema(df, table), FACT_IDS[table], FACT_ORDER[table])
