"""Data-quality checks: each returns its violations as a DataFrame.

No rows (or zero counts) means a pass. Checks on keys aggregate first and
join later: the child's distinct keys are compared with the parent's, so a
relationship check shuffles one row per key, not one per fact row, and a
hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from ledgerline.functions.dates import date_from_key
from ledgerline.sources import schemas
from ledgerline.sources.warehouse import cut_lineage

#: So many keys take some tens of megabytes and can be sent to every task.
FEW_KEYS = 500_000


def _stack(df_one_row: DataFrame, labels: Sequence[tuple], names: Sequence[str], value: str) -> DataFrame:
    """Turn one row of counts ``_c0.._cN`` into N rows of ``(*labels[i], count)``."""
    structs = [
        F.struct(*[F.lit(v).alias(n) for v, n in zip(lab, names)], F.col(f"_c{i}").cast("bigint").alias(value))
        for i, lab in enumerate(labels)
    ]
    return df_one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, the number of rows where it is NULL (a pass is 0)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(columns)])
    return _stack(counts, [(c,) for c in columns], ["column_name"], "null_rows")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str], table_name: str) -> DataFrame:
    """Values outside the accepted list (exact, case-sensitive); NULL passes."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child values with no parent, per value: ``(column_name, missing_key, row_count)``."""
    return check_relationships_of(child, [(column, parent, key)])


def check_relationships_of(child: DataFrame, rels: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Missing parents of several key columns of one child, with one scan of the child.

    The key columns are unpivoted and counted per distinct value, then meet
    every parent's keys (labelled by column) in one anti-join.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.col(col).cast("bigint").alias("missing_key"))
        for col, _, _ in rels
    ])).alias("_r")
    keys = (
        child.select(pairs).select("_r.*")
        .where(F.col("missing_key").isNotNull())
        .groupBy("column_name", "missing_key")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = None
    for col, parent, key in rels:
        p = parent.select(F.lit(col).alias("column_name"), F.col(key).cast("bigint").alias("missing_key"))
        parents = p if parents is None else parents.unionByName(p)
    return keys.join(parents, ["column_name", "missing_key"], "left_anti")


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations occurring in more than one row; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_natural_keys(customers: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """Repeated natural keys in cleaned, not yet deduplicated dimensions.

    NULL and '' differ here, and NULLs group together; a NULL part of a
    region triple is written ``<null>``.
    """
    def part(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("<null>"))

    sets = [
        ("dimcustomer", customers, F.col("customercode")),
        ("dimproduct", products, F.col("productcode")),
        ("dimregion", regions, F.concat_ws("|", part("countrycode"), part("regionname"), part("cityname"))),
    ]
    out = None
    for name, df, key in sets:
        dup = (
            df.groupBy(key.alias("natural_key"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("table_name"), "natural_key", "occurrences")
        )
        out = dup if out is None else out.unionByName(dup)
    return out


# Declared constraints -------------------------------------------------------


def _rule_terms(df: DataFrame, table: str) -> list[tuple[str, str, Column]]:
    """(column, rule, violating-row predicate) for every row-level rule of a table."""
    terms: list[tuple[str, str, Column]] = []
    for c in schemas.NOT_NULL.get(table, ()):
        terms.append((c, "not_null", F.col(c).isNull()))
    types = {f.name: f.dataType for f in df.schema.fields}
    for c, t in types.items():
        if isinstance(t, StringType):
            terms.append((c, "max_length", F.length(c) > schemas.text_limit(c)))
    for c, (p, s) in schemas.numeric_limits(table).items():
        if c not in types:
            continue
        if isinstance(types[c], DecimalType) and types[c].precision - types[c].scale <= p - s:
            continue
        bound = F.lit(10.0 ** (p - s))
        terms.append((c, "precision", F.abs(F.round(F.col(c).cast("double"), s)) >= bound))
    return terms


def _duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_c0"))
    )


def check_table_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking each declared rule, per table and column; only rules with violations.

    Rules: primary_key (dimension keys unique; every row of a repeated key
    counts), not_null, max_length in characters, and precision (the value
    fits its declared decimal type). All row-level rules of a table are
    counted in one aggregate over one scan.
    """
    parts = []
    for table, df in tables.items():
        terms = _rule_terms(df, table)
        if terms:
            counts = df.agg(*[F.count_if(pred).alias(f"_c{i}") for i, (_, _, pred) in enumerate(terms)])
            parts.append(
                _stack(counts, [(table, c, r) for c, r, _ in terms], ["table_name", "column_name", "rule"],
                       "violations")
            )
        if table in schemas.PRIMARY_KEYS:
            key = schemas.PRIMARY_KEYS[table]
            parts.append(
                _stack(_duplicate_key_rows(df, key), [(table, key, "primary_key")],
                       ["table_name", "column_name", "rule"], "violations")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)


def check_foreign_keys(children: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan rows for every declared relationship (NULL passes; repeats counted).

    ``parents`` maps a parent table name (``calendar`` for dates) to its
    table; a relationship whose child table is absent is skipped. Each child
    table is scanned once: its foreign-key columns are unpivoted and counted
    per distinct key, and all relationships meet the parents' keys in one
    join, so only distinct keys are shuffled.
    """
    rels = [r for r in schemas.FOREIGN_KEYS if r[0] in children]
    by_child: dict[str, list[tuple]] = {}
    for rel in rels:
        by_child.setdefault(rel[0], []).append(rel)
    keyed = None
    for child, rs in by_child.items():
        pairs = F.explode(F.array(*[
            F.struct(F.lit(col).alias("child_column"), F.lit(parent).alias("parent_table"),
                     F.col(col).cast("bigint").alias("key"))
            for _, col, parent, _ in rs
        ])).alias("_fk")
        counted = (
            children[child].select(pairs)
            .select("_fk.*")
            .where(F.col("key").isNotNull())
            .groupBy("child_column", "parent_table", "key")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("child_table", F.lit(child))
        )
        keyed = counted if keyed is None else keyed.unionByName(counted)
    parent_keys = None
    for name in sorted({r[2] for r in rels}):
        key = next(r[3] for r in rels if r[2] == name)
        p = parents[name].select(F.lit(name).alias("parent_table"), F.col(key).cast("bigint").alias("key"))
        parent_keys = p if parent_keys is None else parent_keys.unionByName(p)
    orphans = (
        # Spark would push an anti-join below the union and repeat it, with all parents, for every child.
        keyed.join(parent_keys.withColumn("_known", F.lit(True)), ["parent_table", "key"], "left")
        .where(F.col("_known").isNull())
        .groupBy("child_table", "child_column")
        .agg(F.sum("rows").alias("_orphans"))
    )
    spark = next(iter(children.values())).sparkSession
    listed = spark.createDataFrame(
        [(c, col, p) for c, col, p, _ in rels], "child_table string, child_column string, parent_table string"
    )
    return listed.join(orphans, ["child_table", "child_column"], "left").select(
        "child_table", "child_column", "parent_table",
        F.coalesce(F.col("_orphans"), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def orphan_keys(df: DataFrame, table: str, parents: Mapping[str, DataFrame]) -> DataFrame | None:
    """Keys of a table that no parent has, per column; reads only its key columns."""
    rels = [(col, parents[parent], key) for child, col, parent, key in schemas.FOREIGN_KEYS
            if child == table and parent in parents and parent != "calendar"]
    return cut_lineage(check_relationships_of(df, rels)) if rels else None


def _with_fault_terms(df: DataFrame, table: str, orphans: DataFrame | None) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """The rows with what their tests need, and (column, test) for every declared rule and relationship.

    A date key needs no parent table: any real calendar day will do. Other
    relationships need a join only where ``orphans`` has keys of that column.
    Spark expects as many orphans as the table has keys and would shuffle all
    rows once per column. So orphans are counted, and few ones broadcast.
    """
    terms = [(c, test) for c, _, test in _rule_terms(df, table)]
    terms += [(c, F.col(c).isNotNull() & date_from_key(c).isNull()) for child, c, parent, _ in schemas.FOREIGN_KEYS
              if child == table and parent == "calendar"]
    if table in schemas.PRIMARY_KEYS:
        key = schemas.PRIMARY_KEYS[table]
        dups = df.groupBy(F.col(key).alias("_dk")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        df = df.join(dups.select("_dk", F.lit(True).alias("_fault_dup")), df[key] == F.col("_dk"), "left").drop("_dk")
        terms.append((key, F.col("_fault_dup").isNotNull()))
    for row in orphans.groupBy("column_name").count().collect() if orphans is not None else []:
        col = row["column_name"]
        own = orphans.where(F.col("column_name") == col).select(
            F.col("missing_key").alias("_missing"), F.lit(True).alias(f"_fault_{col}"))
        if row["count"] <= FEW_KEYS:
            own = F.broadcast(own)
        df = df.join(own, df[col] == F.col("_missing"), "left").drop("_missing")
        terms.append((col, F.col(f"_fault_{col}").isNotNull()))
    return df, terms


def flag_faults(df: DataFrame, table: str, orphans: DataFrame | None) -> DataFrame:
    """Add ``_violation``: whether the row breaks a declared rule or has a key of ``orphans``."""
    out, terms = _with_fault_terms(df, table, orphans)
    violation = F.lit(False)
    for _, test in terms:
        violation = violation | F.coalesce(test, F.lit(False))
    return out.withColumn("_violation", violation).drop(*[c for c in out.columns if c.startswith("_fault_")])


def name_faults(df: DataFrame, table: str, orphans: DataFrame | None) -> DataFrame:
    """Add ``_reasons``: the columns at fault, each once in alphabetical order, joined by commas; '' for a good row."""
    out, terms = _with_fault_terms(df, table, orphans)
    found = F.array_compact(F.array(*[F.when(test, F.lit(c)) for c, test in terms]))
    reasons = F.array_join(F.array_sort(F.array_distinct(found)), ",")
    return out.withColumn("_reasons", reasons).drop(*[c for c in out.columns if c.startswith("_fault_")])


def flag_violations(df: DataFrame, table: str, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``_violation``: the row breaks a declared rule or points to a missing parent."""
    return flag_faults(df, table, orphan_keys(df, table, parents))
